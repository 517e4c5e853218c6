"""Data quality queries that check completeness and consistency across tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from pagejury import schemas
from pagejury.operators import constraints, coverage
from pagejury.operators.constraints import ForeignKey, NotNull, Rule, Unique
from pagejury.plans.inputs import Inputs

DECLARED_RULES = (
    NotNull(
        "news_entries", ["id", "page_id", "url", "title", "full_text", "markdown_text"]
    ),
    NotNull(
        "verdicts",
        [
            "id",
            "title",
            "canceled",
            "revocable",
            "confidence",
            "rationale",
            "dimension",
        ],
    ),
    Unique("news_entries", ["id"]),
    Unique("verdicts", ["id"]),
    Unique("verdicts", ["title"]),
    Unique("wiki_page", ["page_id"]),
    Unique("model_replies", ["instance_id", "page_id"]),
    ForeignKey("news_entries", "page_id", "wiki_page", "page_id"),
    ForeignKey("model_replies", "page_id", "wiki_page", "page_id"),
    ForeignKey("categorylinks", "cl_from", "wiki_page", "page_id"),
    ForeignKey("categorylinks", "cl_target_id", "linktarget", "lt_id"),
)


def check_constraints(
    spark: SparkSession, data_dir: str, rules: Sequence[Rule] = DECLARED_RULES
) -> DataFrame:
    """Count violations of each not-null, unique and foreign-key constraint in the raw tables."""
    inputs = Inputs(spark, data_dir)
    specs = {spec.name: spec for spec in schemas.RAW_TABLES}
    return constraints.check_constraints(lambda name: inputs.read(specs[name]), rules)


def target_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which inputs and results exist for each target."""
    inputs = Inputs(spark, data_dir)
    return coverage.target_coverage(
        inputs.targets(),
        summaries=inputs.read(schemas.PAGE_SUMMARIES),
        records=inputs.read(schemas.DUMP_PAGES),
        news=inputs.read(schemas.NEWS_ENTRIES),
        replies=inputs.read(schemas.MODEL_REPLIES),
        verdicts=inputs.verdicts(),
    )


def stale_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find verdicts with no current target, with a reason and a suggestion for misspelt titles."""
    inputs = Inputs(spark, data_dir)
    pages = inputs.read(schemas.WIKI_PAGE)
    return coverage.stale_verdicts(
        inputs.verdicts(), pages, inputs.members(), inputs.most_viewed()
    )
