"""Individual job steps for inspecting intermediate results. No tables are written."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pagejury import schemas
from pagejury.functions.hashing import DEFAULT_SEED
from pagejury.functions.prompts import minimal_prompts
from pagejury.operators import (
    categories,
    dump,
    enrichment,
    ranking,
    replies,
    targets,
    verdicts,
)
from pagejury.operators.inference import build_requests
from pagejury.plans.inputs import Inputs


def clean_pageviews(
    spark: SparkSession, data_dir: str, project: str | None = None
) -> DataFrame:
    """Return the month, page ID and view count of each valid pageview line."""
    return (
        Inputs(spark, data_dir)
        .clean_lines(project)
        .select(schemas.MONTHLY_VIEWS.columns)
    )


def monthly_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate views by month and page."""
    return Inputs(spark, data_dir).monthly_views()


def total_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate views by page across all months and projects."""
    return Inputs(spark, data_dir).total_views()


def articles(
    spark: SparkSession, data_dir: str, namespace: int = categories.ARTICLE_NAMESPACE
) -> DataFrame:
    """Return the pages in the given namespace."""
    return categories.articles(
        Inputs(spark, data_dir).read(schemas.WIKI_PAGE), namespace
    )


def attach_views(
    spark: SparkSession, data_dir: str, category: str = targets.DEFAULT_CATEGORY
) -> DataFrame:
    """Join all target candidates to their total views."""
    inputs = Inputs(spark, data_dir)
    return targets.attach_views(inputs.members(category), inputs.total_views())


def last_revision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current revision text of each valid dump record."""
    valid_df = Inputs(spark, data_dir).parsed_dump().filter("page_id IS NOT NULL")
    return valid_df.selectExpr(
        "record_no", "page_id", "revision_id", "body AS wiki_text"
    )


def select_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid, parsed dump records for the target pages."""
    inputs = Inputs(spark, data_dir)
    return dump.select_pages(inputs.read(schemas.DUMP_PAGES), inputs.targets()).drop(
        "page_xml"
    )


def with_body(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the recorded summaries that were fetched successfully and are not null."""
    return enrichment.summary_bodies(
        Inputs(spark, data_dir).read(schemas.PAGE_SUMMARIES)
    )


def build_context(
    spark: SparkSession, data_dir: str, page_type: str = enrichment.DEFAULT_PAGE_TYPE
) -> DataFrame:
    """Build the prompt context for each article that has a summary."""
    bodies_df = articles(spark, data_dir).join(with_body(spark, data_dir), "page_title")
    return enrichment.build_context(bodies_df, page_type)


def build_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the chat messages for each article with a summary, in every dimension."""
    requests_df = build_requests(build_context(spark, data_dir), minimal_prompts())
    return requests_df.select("page_id", "dimension", "messages")


def shuffle_rows(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Assign each summary a seeded random position in the processing queue."""
    titles_df = with_body(spark, data_dir).select("page_title")
    return ranking.shuffle_rows(titles_df, "page_title", seed, "queue_position")


def to_verdict(
    spark: SparkSession, data_dir: str, mask_remedy: bool = True
) -> DataFrame:
    """Extract the verdict from each valid reply, including those superseded by later replies."""
    verdicts_df = replies.to_verdict(
        Inputs(spark, data_dir).valid_replies(), mask_remedy
    )
    return replies.deduplicate_replies(verdicts_df, "title", *verdicts.VALUE_COLUMNS)


def split_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each failed reply with its failure reason and raw content."""
    checked_df = replies.check_replies(
        Inputs(spark, data_dir).read(schemas.MODEL_REPLIES)
    )
    return replies.deduplicate_replies(
        replies.split_failures(checked_df)[1], *schemas.FAILED_CALLS.columns
    )


def flagged(
    spark: SparkSession, data_dir: str, dimension: str | None = None
) -> DataFrame:
    """Return the public columns of flagged verdicts, optionally filtered by dimension."""
    return verdicts.select_public_columns(
        verdicts.flagged(Inputs(spark, data_dir).verdicts(), dimension)
    )


def verdict_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute verdict counts and ratios per dimension."""
    return verdicts.compute_statistics(Inputs(spark, data_dir).verdicts(), "dimension")
