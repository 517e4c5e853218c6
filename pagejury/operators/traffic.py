"""Traffic statistics: peak days, distinct page counts, percentiles and heavy hitters."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PERCENTILES = (50, 75, 90, 95, 99)
ROLLUP_LABEL = "*"
LINES_PER_TASK = 500_000

# One entry of a view_sequence: a day character, from A (day 1) to _ (day 31), and a count.
_DAY_ENTRY_PATTERN = "[A-_][0-9]{1,12}"
# 2**14 HyperLogLog registers give a standard error of 0.8%.
_SKETCH_BITS = 14
_PERCENTILE_ACCURACY = 2000


def compute_daily_views(
    lines: DataFrame, lines_per_task: int = LINES_PER_TASK
) -> DataFrame:
    """Decode the cleaned lines' view sequences into a ``days`` array of views per page and month.

    Malformed sequences are dropped entirely, as are entries for days past the end of the month.

    Monthly aggregates are far larger in memory than in a compressed file or shuffle, so tasks are
    sized by ``lines_per_task`` rather than by bytes. This triggers one eager count of ``lines``.
    """
    cores = lines.sparkSession.sparkContext.defaultParallelism
    num_tasks = max(cores, math.ceil(lines.count() / lines_per_task))
    # Pre-aggregate by input partition so that no single task gets all lines of a hot page.
    sequences = lines.filter(
        F.col("view_sequence").rlike(rf"\A(?:{_DAY_ENTRY_PATTERN})++\z")
    ).select("page_id", "ds", F.spark_partition_id().alias("part"), "view_sequence")
    keys = "page_id", "ds", "part"
    entries = sequences.repartition(num_tasks, *keys).select(
        *keys,
        F.explode(
            F.regexp_extract_all("view_sequence", F.lit(_DAY_ENTRY_PATTERN), 0)
        ).alias("entry"),
    )
    # One row per month instead of per day cuts the aggregate and its shuffle to a tenth the size.
    day_sums = (
        f"sum(if(day = {ord('A') + day}, views, 0)) AS day_{day}" for day in range(31)
    )
    partial_sums = (
        entries.selectExpr(
            "*", "ascii(entry) AS day", "bigint(substr(entry, 2)) AS views"
        )
        .groupBy(*keys)
        .agg(*map(F.expr, day_sums))
    )
    sums_sql = ", ".join(f"sum(day_{day})" for day in range(31))
    return (
        partial_sums.repartition(num_tasks, "page_id")
        .groupBy("page_id", "ds")
        .agg(F.expr(f"slice(array({sums_sql}), 1, day(last_day(ds))) AS days"))
    )


def find_peak_days(daily_views: DataFrame) -> DataFrame:
    """Return each viewed page's total views, active day count and peak day (earliest on ties)."""
    # The aggregate below sorts its input, so drop the daily arrays first.
    monthly_stats = daily_views.withColumn("peak", F.array_max("days")).selectExpr(
        "page_id",
        "peak",
        "date_add(ds, int(array_position(days, peak)) - 1) AS peak_day",
        "aggregate(days, 0L, (total, views) -> total + views) AS total",
        "size(array_remove(days, 0L)) AS active",
    )
    page_stats = monthly_stats.groupBy("page_id").agg(
        F.sum("total").alias("daily_total"),
        F.sum("active").cast("int").alias("active_days"),
        F.min_by("peak_day", F.struct(-F.col("peak"), "peak_day")).alias("peak_day"),
        F.max("peak").alias("peak_views"),
    )
    return page_stats.filter("daily_total > 0")


def estimate_distinct_pages(lines: DataFrame) -> DataFrame:
    """Count lines and estimate distinct pages per month and project, with rollups labeled ``*``.

    A single scan builds one HyperLogLog sketch per month and project; rollups merge the sketches.
    """
    sketches = lines.groupBy("ds", "project").agg(
        F.count("*").alias("lines"),
        F.hll_sketch_agg("page_id", _SKETCH_BITS).alias("pages"),
    )
    return (
        sketches.withColumn("month_stamp", F.date_format("ds", "yyyyMM"))
        .cube("month_stamp", "project")
        .agg(
            F.sum("lines").alias("line_count"),
            F.hll_sketch_estimate(F.hll_union_agg("pages")).alias("distinct_pages"),
        )
        .fillna(ROLLUP_LABEL, ["month_stamp", "project"])
    )


def compute_view_percentiles(
    monthly_views: DataFrame, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Compute approximate page-view percentiles per month, with a rank error of at most 0.05%."""
    fractions = [percentile / 100 for percentile in percentiles]
    monthly_stats = monthly_views.groupBy("ds").agg(
        F.count("*").alias("member_count"),
        F.percentile_approx("view_count", fractions, _PERCENTILE_ACCURACY).alias(
            "values"
        ),
    )
    pairs = F.explode(F.map_from_arrays(F.lit(list(percentiles)), "values"))
    exploded = monthly_stats.select(
        "ds", "member_count", pairs.alias("percentile", "view_count")
    )
    return exploded.select("ds", "percentile", "member_count", "view_count")


def find_heavy_hitters(
    monthly_views: DataFrame, share_denominator: int = 500
) -> DataFrame:
    """Return the pages that account for at least ``1 / share_denominator`` of a month's views."""
    monthly_totals = monthly_views.groupBy("ds").agg(
        F.sum("view_count").alias("month_views")
    )
    # Safe to broadcast: there is only one row per calendar month.
    nonzero_totals = F.broadcast(monthly_totals.filter("month_views > 0"))
    is_heavy_hitter = F.col("view_count").cast(
        "decimal(20,0)"
    ) * share_denominator >= F.col("month_views")
    return monthly_views.join(nonzero_totals, "ds").filter(is_heavy_hitter)
