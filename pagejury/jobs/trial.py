"""Evaluate candidate models on hand-labelled subjects to select one before a full run."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pagejury import schemas
from pagejury.functions.hashing import surrogate_id
from pagejury.functions.prompts import Prompt
from pagejury.functions.text import display_title
from pagejury.jobs.judging import Judge
from pagejury.operators.categories import articles
from pagejury.operators.enrichment import SummaryService, build_context, enrich
from pagejury.operators.inference import Model
from pagejury.operators.replies import VALID, split_failures, to_verdict
from pagejury.scratch import pin
from pagejury.sources.warehouse import Warehouse


def evaluate_models(
    warehouse: Warehouse,
    wiki: Warehouse,
    name: str,
    *,
    exemplars: DataFrame,
    summaries: SummaryService,
    prompts: Mapping[str, Prompt],
    models: Sequence[Model],
) -> DataFrame:
    """Evaluate each model on the labelled subjects, record one run per model, and rank the models.

    Subjects are articles whose title has exactly one distinct label. Their texts are fetched once.
    Failed calls count against a model's accuracy. The verdict store is not modified.
    """
    if len(prompts) != 1 or len({model.name for model in models}) != max(
        len(models), 1
    ):
        raise ValueError("A trial needs one dimension, and models with distinct names")
    label_bounds = F.min("label").alias("label"), F.max("label").alias("last")
    labels = exemplars.groupBy("title").agg(*label_bounds)
    pages = articles(wiki.read(schemas.WIKI_PAGE)).withColumn("title", display_title())
    subjects = pin(pages.join(labels.filter("label = last"), "title"))
    bodies = warehouse.table(schemas.TRIAL_BODIES).replace(enrich(subjects, summaries))
    contexts = build_context(bodies)
    replies = (
        Judge(model, prompts).ask(warehouse, contexts, f"trial {name}")
        for model in models
    )
    verdicts = pin(to_verdict(reduce(DataFrame.unionByName, replies)).drop("logprobs"))
    model_names = F.explode(F.lit([model.name for model in models])).alias("model")
    candidates = warehouse.spark.range(1).select(model_names)
    _record(warehouse, name, candidates, verdicts)
    return _rank_models(
        candidates, verdicts.join(subjects.select("page_id", "label"), "page_id")
    )


def _record(
    warehouse: Warehouse, name: str, candidates: DataFrame, verdicts: DataFrame
) -> None:
    run_name = F.format_string("trial %s (%s)", F.lit(name), "model")
    # Use negative ids to avoid collisions with runs ingested from reply logs.
    run_cols = {
        "instance_name": run_name,
        "instance_id": F.xxhash64(run_name).bitwiseOR(-(2**62)),
    }
    warehouse.table(schemas.RUNS).append_new(
        candidates.withColumns(run_cols), ["instance_id"]
    )
    valid, failed = split_failures(verdicts)
    results = valid.withColumns(run_cols).withColumn(
        "id", surrogate_id("instance_id", "page_id")
    )
    warehouse.table(schemas.RUN_RESULTS).replace_partitions(results)
    warehouse.table(schemas.TRIAL_FAILURES).replace(failed)


def _rank_models(candidates: DataFrame, labelled_verdicts: DataFrame) -> DataFrame:
    is_valid = F.col("status") == VALID
    prediction = F.when(F.col("canceled"), "canceled").when(
        F.isnotnull("penance"), "undetermined"
    )
    count_exprs = {
        "subject_count": F.count("*"),
        "failed_count": F.count_if(~is_valid),
        "agreed_count": F.count_if(
            is_valid & (prediction.otherwise("safe") == F.col("label"))
        ),
    }
    scores = labelled_verdicts.groupBy("model").agg(
        *(expr.alias(name) for name, expr in count_exprs.items()),
        F.avg("confidence").alias("mean_confidence"),
    )
    rank_window = Window.orderBy(F.desc("agreed_count"), "model")
    return (
        candidates.join(scores, "model", "left")
        .fillna(0, list(count_exprs))
        .select(
            "model",
            *count_exprs,
            F.try_divide("agreed_count", "subject_count").alias("accuracy"),
            "mean_confidence",
            F.row_number().over(rank_window).alias("model_rank"),
        )
    )
