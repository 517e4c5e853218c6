"""Aggregate raw page-view lines by month and page."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pagejury.functions.filenames import (
    extract_date_stamp,
    month_start,
    month_from_filename,
    is_monthly_filename,
)
from pagejury.operators.skew import split_hot_keys
from pagejury.scratch import pin

AUDITED_LINES_PER_TASK = 500_000

# Low-cardinality fields come first: keeping them adjacent improves shuffle compression.
_LINE_FIELDS = (
    "project",
    "access_method",
    "page_id",
    "page_title",
    "view_count",
    "view_sequence",
)


def dated_lines(lines: DataFrame) -> DataFrame:
    """Keep lines whose ``file_name`` encodes a month, and add that month as ``ds``."""
    return lines.filter(is_monthly_filename("file_name")).withColumn(
        "ds", month_from_filename("file_name")
    )


def clean_pageviews(lines: DataFrame, project: str | None = None) -> DataFrame:
    """Keep dated lines with a non-null ``page_id``, optionally filtered by project.

    Page ids are unique only within a project, so without ``project`` downstream aggregations
    combine pages that share an id.
    """
    if project is not None:
        lines = lines.filter(F.col("project") == project)
    return lines.filter("page_id IS NOT NULL")


def monthly_views(lines: DataFrame) -> DataFrame:
    """Sum views from cleaned lines by month and page."""
    return lines.groupBy("ds", "page_id").agg(sum_views())


def file_views(lines: DataFrame) -> DataFrame:
    """Sum cleaned views by month, page and file, assuming one file if ``file_name`` is absent."""
    file_name = F.col("file_name") if "file_name" in lines.columns else F.lit("")
    return lines.groupBy("ds", "page_id", file_name.alias("file_name")).agg(sum_views())


def total_views(views: DataFrame) -> DataFrame:
    """Sum views by page, from either monthly views or cleaned lines."""
    return views.groupBy("page_id").agg(sum_views())


def compute_total_views_with_months(views: DataFrame) -> DataFrame:
    """Compute each page's total views and number of distinct months (``month_count``)."""
    month_count = F.array_size(F.collect_set("ds"))
    return views.groupBy("page_id").agg(sum_views(), month_count.alias("month_count"))


def sum_views() -> Column:
    """Return an aggregate expression that sums ``view_count``, treating nulls as 0."""
    return F.zeroifnull(F.sum("view_count")).alias("view_count")


def filter_to_matching_months(views: DataFrame, reference: DataFrame) -> DataFrame:
    """Keep the months present in ``reference``, using a literal filter for partition pruning."""
    return views.filter(F.col("ds").isin(reference.agg(F.collect_set("ds")).first()[0]))


def merge_late_views(existing: DataFrame, late_views: DataFrame) -> DataFrame:
    """Merge late-arriving views into existing ones and return the affected months in full.

    Both inputs hold views per file. ``added_views`` is the contribution from ``late_views``, or
    null for rows with no late data.
    """
    late_views = pin(late_views)
    return (
        filter_to_matching_months(existing, late_views)
        .unionByName(
            late_views.withColumn("added_views", F.col("view_count")),
            allowMissingColumns=True,
        )
        .groupBy("ds", "page_id", "file_name")
        .agg(sum_views(), F.sum("added_views").alias("added_views"))
    )


def compute_backfill_impact(totals: DataFrame, merged_views: DataFrame) -> DataFrame:
    """Compute each affected page's total before and after applying ``merge_late_views`` output."""
    month_count = F.array_size(F.collect_set("ds")).alias("months_touched")
    deltas = (
        merged_views.filter("added_views IS NOT NULL")
        .groupBy("page_id")
        .agg(F.sum("added_views").alias("added_views"), month_count)
    )
    return deltas.join(totals, "page_id", "left").select(
        "page_id",
        F.col("view_count").alias("views_before"),
        (F.zeroifnull("view_count") + F.col("added_views")).alias("views_after"),
        "months_touched",
    )


def build_load_audit(lines: DataFrame, pages: DataFrame) -> DataFrame:
    """Report line counts, data quality issues and kept or dropped views per file and project.

    Lines for non-skewed pages are shuffled once on ``page_id``, for both duplicate detection and
    the page table join. Lines for hot keys are pre-aggregated to one row per page, file and
    project to avoid skew in that join.
    """
    hot_key_lines, regular_lines = split_hot_keys(
        lines.select("file_name", *_LINE_FIELDS), "page_id", AUDITED_LINES_PER_TASK
    )
    known_pages = pages.select("page_id", F.lit(True).alias("known"))
    line_counts = _compute_line_counts(regular_lines).join(
        known_pages, "page_id", "left"
    )
    page_counts = _aggregate_page_counts(hot_key_lines).join(
        known_pages, "page_id", "left"
    )
    all_counts = line_counts.unionByName(page_counts)

    def sum_where(condition: Column, column: str) -> Column:
        return F.zeroifnull(F.sum(F.when(condition, F.col(column))))

    has_id = F.col("page_id").isNotNull()
    totals = all_counts.groupBy("file_name", "project").agg(
        F.sum("lines").alias("line_count"),
        sum_where(~has_id, "lines").alias("lines_without_id"),
        sum_where(has_id & F.col("known").isNull(), "lines").alias("lines_unknown_id"),
        F.sum("repeats").alias("repeated_lines"),
        sum_where(has_id, "views").alias("views_with_id"),
        sum_where(~has_id, "views").alias("views_without_id"),
    )
    return totals.withColumn(
        "ds", month_start(extract_date_stamp(F.col("file_name")))
    ).selectExpr(
        "file_name",
        "project",
        "ds",
        "line_count",
        "lines_without_id",
        "lines_unknown_id",
        "repeated_lines",
        "if(ds IS NULL, 0, views_with_id) AS views_kept",
        "if(ds IS NULL, views_with_id, 0) + views_without_id AS views_dropped",
    )


def _compute_line_counts(lines: DataFrame) -> DataFrame:
    """Compute per-line ``lines``, ``repeats`` and ``views``, keyed by file, project and page."""
    # Put page_id first so a join on page_id can reuse this window's sort order.
    other_fields = [field for field in _LINE_FIELDS if field != "page_id"]
    duplicate_window = Window.partitionBy(
        "page_id", "file_name", *other_fields
    ).orderBy("page_id")
    return lines.withColumn(
        "copy_no", F.row_number().over(duplicate_window)
    ).selectExpr(
        "file_name",
        "project",
        "page_id",
        "1 AS lines",
        "int(copy_no > 1) AS repeats",
        "view_count AS views",
    )


def _aggregate_page_counts(lines: DataFrame) -> DataFrame:
    """Sum the ``_compute_line_counts`` metrics in two stages to spread hot keys across tasks."""
    distinct_lines = lines.groupBy("file_name", *_LINE_FIELDS).agg(
        F.count("*").alias("copies")
    )
    return distinct_lines.groupBy("file_name", "project", "page_id").agg(
        F.sum("copies").alias("lines"),
        F.sum(F.col("copies") - 1).alias("repeats"),
        F.sum(F.col("copies") * F.col("view_count")).alias("views"),
    )
