"""Validate news feed entries and collect headlines per page."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagejury.operators.skew import skew_join
from pagejury.scratch import pin

_REQUIRED_FIELDS = ("page_id", "url", "title", "full_text", "markdown_text")


def classify_news(feed: DataFrame, pages: DataFrame) -> DataFrame:
    """Deduplicate entries and add ``load_status``: ``null_field``, ``unknown_page`` or ``loaded``."""
    # There are usually few unknown IDs, so joining against them avoids shuffling the texts again.
    unknown_ids = feed.select("page_id").distinct().join(pages, "page_id", "left_anti")
    unknown_flags = pin(unknown_ids.withColumn("is_unknown", F.lit(True)))
    entries = skew_join(
        feed.dropDuplicates(["id"]),
        unknown_flags,
        ["page_id"],
        spread_by="id",
        how="left",
    )
    has_null = F.expr(" OR ".join(f"{name} IS NULL" for name in _REQUIRED_FIELDS))
    status = F.when(has_null, "null_field").when(F.col("is_unknown"), "unknown_page")
    return entries.select(
        *feed.columns, status.otherwise("loaded").alias("load_status")
    )


def collect_news(contexts: DataFrame, news: DataFrame) -> DataFrame:
    """Populate each context's ``recent_news`` with all its page's headlines, in ascending ID order.

    A context is a single row, so its headlines must be collected in one task. To keep that task
    small, other pages' entries, duplicates and the text columns are dropped first.
    """
    headlines = (
        news.filter("title IS NOT NULL")
        .select("page_id", "id", "title")
        .distinct()
        .join(contexts, "page_id", "left_semi")
        .groupBy("page_id")
        .agg(
            F.sort_array(F.collect_list(F.struct("id", "title")))["title"].alias(
                "headlines"
            )
        )
    )
    joined = contexts.join(headlines, "page_id", "left")
    return joined.withColumn("recent_news", F.coalesce("headlines", F.array())).drop(
        "headlines"
    )
