"""Reporting queries over the verdict store."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagejury.functions.hashing import deterministic_rand
from pagejury.functions.text import display_title, null_if_empty
from pagejury.functions.verdicts import (
    NO_TITLE,
    NO_VALUE,
    dimension_label,
    verdict_status,
)
from pagejury.operators.categories import articles, links_of_type
from pagejury.operators.ranking import sample_one_per_group, get_top_n_per_group
from pagejury.schemas import PUBLIC_VERDICTS

VALUE_COLUMNS = (
    "canceled",
    "revocable",
    "confidence",
    "rationale",
    "penance",
    "dimension",
)


def filter_by_dimension(verdicts: DataFrame, dimension: str | None) -> DataFrame:
    """Filter verdicts to one dimension, or return all of them if ``dimension`` is ``None``."""
    return (
        verdicts
        if dimension is None
        else verdicts.filter(F.col("dimension") == dimension)
    )


def flagged(verdicts: DataFrame, dimension: str | None = None) -> DataFrame:
    """Return flagged verdicts, optionally filtered by dimension."""
    return filter_by_dimension(verdicts, dimension).filter("canceled")


def filter_unflagged_with_remedy(verdicts: DataFrame) -> DataFrame:
    """Return inconsistent verdicts that have a remedy but are not flagged."""
    return verdicts.filter("NOT canceled AND penance IS NOT NULL")


def select_public_columns(verdicts: DataFrame) -> DataFrame:
    """Select the public columns, which exclude only ``revocable``."""
    return verdicts.select(PUBLIC_VERDICTS.columns)


def sample_flagged(
    verdicts: DataFrame, seed: int, dimension: str | None = None
) -> DataFrame:
    """Uniformly sample one flagged verdict per dimension and return its public columns."""
    candidates = flagged(verdicts, dimension).filter("dimension IS NOT NULL")
    return sample_one_per_group(
        select_public_columns(candidates), "id", seed, within=["dimension"]
    )


def with_json(df: DataFrame, output_column: str) -> DataFrame:
    """Add a column containing each row serialized as JSON, including null fields."""
    return df.withColumn(
        output_column, F.to_json(F.struct("*"), {"ignoreNullFields": "false"})
    )


def build_cards(verdicts: DataFrame) -> DataFrame:
    """Build each verdict's status and card text, filling in a missing title or rationale."""
    return verdicts.select(
        "id",
        verdict_status().alias("status"),
        F.coalesce(null_if_empty("title"), F.lit(NO_TITLE)).alias("card_title"),
        F.coalesce(null_if_empty("rationale"), F.lit(NO_VALUE)).alias("card_rationale"),
        null_if_empty("penance").alias("card_remedy"),
    )


def count_verdicts(verdicts: DataFrame, *group_keys: str) -> DataFrame:
    """Count total, flagged and revocably flagged verdicts, and compute the mean confidence."""
    return verdicts.groupBy(*group_keys).agg(
        F.count_if("canceled").alias("canceled_count"),
        F.count_if(F.col("canceled") & F.col("revocable")).alias("revocable_count"),
        F.avg("confidence").alias("average_confidence"),
        F.count("*").alias("total_count"),
    )


def with_verdict_ratios(counts: DataFrame) -> DataFrame:
    """Add the flagged-to-total and revocable-to-flagged ratios as percentages."""
    return counts.selectExpr(
        "*",
        "try_divide(100 * canceled_count, total_count) AS cancel_ratio",
        "try_divide(100 * revocable_count, canceled_count) AS revocable_ratio",
    )


def compute_statistics(verdicts: DataFrame, *group_keys: str) -> DataFrame:
    """Compute counts and ratios per group, or as a single row if no keys are given."""
    return with_verdict_ratios(count_verdicts(verdicts, *group_keys))


def get_subject_pages(pages: DataFrame) -> DataFrame:
    """Map each article's ``page_id`` to the ``title`` used as the join key for verdicts.

    Two articles share a title if they differ only in spaces and underscores.
    """
    return articles(pages).select("page_id", display_title().alias("title"))


def compute_statistics_by_category(
    verdicts: DataFrame,
    categorylinks: DataFrame,
    linktarget: DataFrame,
    pages: DataFrame,
) -> DataFrame:
    """Compute statistics per article category, counting each verdict once per category."""
    memberships = (
        verdicts.join(get_subject_pages(pages), "title")
        .join(links_of_type(categorylinks), "page_id")
        .select("lt_id", "id", "canceled", "revocable", "confidence")
        .distinct()
    )
    return compute_statistics(memberships, "lt_id").join(
        linktarget, "lt_id", "left_semi"
    )


def with_subject_views(
    verdicts: DataFrame, pages: DataFrame, view_totals: DataFrame
) -> DataFrame:
    """Add the total ``view_count`` of articles matching each verdict's title, defaulting to 0."""
    views_by_title = (
        get_subject_pages(pages)
        .join(view_totals, "page_id")
        .groupBy("title")
        .agg(F.sum("view_count").alias("view_count"))
    )
    return verdicts.join(views_by_title, "title", "left").fillna({"view_count": 0})


def compute_flag_rate_by_popularity(verdicts: DataFrame) -> DataFrame:
    """Compute the flag rate per dimension, bucketed by the number of digits in ``view_count``."""
    views = F.col("view_count")
    bucket = F.when(views > 0, F.length(views.cast("string"))).otherwise(0)
    return verdicts.groupBy(
        dimension_label().alias("dimension"), bucket.alias("view_band")
    ).agg(
        F.count("*").alias("verdict_count"),
        F.count_if("canceled").alias("canceled_count"),
        (100 * F.count_if("canceled") / F.count("*")).alias("cancel_ratio"),
        F.sum(views).alias("view_count"),
        F.sum(F.when(F.col("canceled"), views).otherwise(0)).alias("canceled_views"),
    )


def sample_for_labelling(
    verdicts: DataFrame, exemplars: DataFrame, per_stratum: int, seed: int
) -> DataFrame:
    """Return a random sample of unlabelled verdicts, stratified by dimension and status.

    ``weight`` is the sampling weight: the stratum size divided by its sample size.
    """
    candidates = verdicts.join(
        exemplars.select("title").distinct(), "title", "left_anti"
    ).select(
        dimension_label().alias("dimension"),
        verdict_status().alias("status"),
        "id",
        "title",
    )
    sort_keys = [deterministic_rand(seed, "id"), "id"]
    sampled = get_top_n_per_group(
        candidates,
        ["dimension", "status"],
        sort_keys,
        per_stratum,
        "draw_no",
        "stratum_size",
    )
    weight = F.col("stratum_size") / F.least("stratum_size", F.lit(per_stratum))
    return sampled.select(
        "dimension",
        "status",
        "draw_no",
        "id",
        "title",
        "stratum_size",
        weight.alias("weight"),
    )


def get_pending_changes(target: DataFrame, source: DataFrame) -> DataFrame:
    """Return the inserts and updates needed to upsert ``source`` into ``target`` by title."""
    existing = target.select(
        "title",
        F.col("id").alias("stored_id"),
        F.struct(*VALUE_COLUMNS).alias("stored"),
    )
    is_new = F.isnull("stored")
    changed_columns = [
        F.when(is_new | ~F.equal_null(name, f"stored.{name}"), name)
        for name in sorted(VALUE_COLUMNS)
    ]
    changes = source.join(existing, "title", "left").select(
        "title",
        F.when(is_new, "insert").otherwise("update").alias("operation"),
        "stored_id",
        F.array_compact(F.array(*changed_columns)).alias("changed_columns"),
        *VALUE_COLUMNS,
    )
    return changes.filter("size(changed_columns) > 0")
