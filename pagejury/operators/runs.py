"""Health metrics for model runs and verdict drift over time."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pagejury.operators.ordering import OrderedGroups
from pagejury.operators.replies import (
    REPLY_ORDER,
    STATUSES,
    VALID,
    get_latest_replies,
    deduplicate_replies,
)
from pagejury.operators.skew import skew_join
from pagejury.scratch import pin

RUN_KEYS = ["instance_id", "model", "dimension"]


def compute_run_health(checked_df: DataFrame) -> DataFrame:
    """Compute status counts, unanswered pages, token usage and median confidence per run."""
    with_tokens = checked_df.withColumn(
        "tokens", F.zeroifnull(F.array_size("logprobs.logprob"))
    )
    replies = pin(
        deduplicate_replies(
            with_tokens,
            *RUN_KEYS,
            "page_id",
            "replied_at",
            "status",
            "confidence",
            "tokens",
        )
    )
    status_count_cols = [f"{status}_count" for status in STATUSES]
    page_stats = replies.groupBy(*RUN_KEYS, "page_id").agg(
        F.count("*").alias("replies"),
        *(
            F.count_if(F.col("status") == status).alias(f"{status}_count")
            for status in STATUSES
        ),
        F.sum("tokens").alias("tokens"),
        F.min("replied_at").alias("first_at"),
        F.max("replied_at").alias("last_at"),
    )
    run_stats = page_stats.groupBy(*RUN_KEYS).agg(
        F.sum("replies").alias("reply_count"),
        F.count("*").alias("page_count"),
        *(F.sum(name).alias(name) for name in status_count_cols),
        F.count_if(F.col("valid_count") == 0).alias("unanswered_pages"),
        F.sum("tokens").alias("token_count"),
        F.min("first_at").alias("first_reply_at"),
        F.max("last_at").alias("last_reply_at"),
    )
    *leading_cols, first_at, last_at = run_stats.columns
    medians = compute_exact_median(replies, RUN_KEYS, "confidence", "median_confidence")
    return run_stats.join(medians, RUN_KEYS, "left").select(
        *leading_cols, "median_confidence", first_at, last_at
    )


def compute_exact_median(
    df: DataFrame, keys: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Compute the exact median of each group's non-null values.

    Spark's built-in ``median`` collects a group's values in one task; this ranks them in parallel.
    """
    non_null_df = df.filter(F.isnotnull(value_col))
    group_sizes = pin(non_null_df.groupBy(*keys).agg(F.count("*").alias("size")))
    value_counts = skew_join(
        non_null_df.groupBy(*keys, value_col).count(),
        group_sizes,
        keys,
        spread_by=value_col,
    )
    ordered_values = OrderedGroups.of(value_counts, keys, [value_col])
    ranked = ordered_values.with_running_sums(rank=F.col("count")).rows
    median_rows = ranked.filter("2 * rank >= size AND 2 * (rank - count) <= size")
    return median_rows.groupBy(*keys).agg(F.avg(value_col).alias(output_col))


def compute_hourly_health(checked_df: DataFrame) -> DataFrame:
    """Aggregate replies, failures, flags and confidence per model and hour (batch or streaming)."""
    # Avoid date_trunc: it converts through the session time zone, where DST skips some hours.
    hour = F.expr(
        "timestampadd(HOUR, hour(replied_at), CAST(date(replied_at) AS TIMESTAMP_NTZ))"
    )
    return (
        checked_df.select(
            "reply_id",
            "model",
            hour.alias("hour_start"),
            "status",
            "is_toxic",
            "confidence",
        )
        .dropDuplicates(["reply_id"])
        .groupBy("model", "hour_start")
        .agg(
            F.count("*").alias("reply_count"),
            F.count_if(F.col("status") != VALID).alias("failed_count"),
            F.count_if("is_toxic").alias("flagged_count"),
            F.avg("confidence").alias("mean_confidence"),
        )
    )


def compute_run_drift(valid_df: DataFrame) -> DataFrame:
    """Compare each run's results with the previous run of the same model and dimension."""
    results = pin(
        get_latest_replies(valid_df, [*RUN_KEYS, "page_id"], "is_toxic", "confidence")
    )
    # This window stays small: runs are manual or scheduled, so they don't scale with page count.
    run_window = Window.partitionBy("model", "dimension").orderBy("instance_id")
    runs = (
        results.select(*RUN_KEYS)
        .distinct()
        .withColumn("next_id", F.lead("instance_id").over(run_window))
    )
    # Emit each result twice: for its own run and as the baseline for the next run.
    stacked = skew_join(results, pin(runs), RUN_KEYS, spread_by="page_id").selectExpr(
        "model",
        "dimension",
        "page_id",
        "stack(2, instance_id, is_toxic, confidence, NULL, NULL, NULL, "
        "next_id, NULL, NULL, instance_id, is_toxic, confidence) "
        "AS (instance_id, flag, confidence, earlier_id, earlier_flag, earlier_confidence)",
    )
    value_cols = [
        "flag",
        "confidence",
        "earlier_id",
        "earlier_flag",
        "earlier_confidence",
    ]
    pages = (
        stacked.filter("instance_id IS NOT NULL")
        .groupBy(*RUN_KEYS, "page_id")
        .agg(*(F.max(name).alias(name) for name in value_cols))
    )
    current_flag = F.col("flag")
    previous_flag = F.col("earlier_flag")
    confidence_shift = F.abs(F.col("confidence") - F.col("earlier_confidence"))
    drift = pages.groupBy("model", "dimension", "instance_id").agg(
        F.max("earlier_id").alias("previous_instance_id"),
        F.count_if(current_flag.isNotNull() & previous_flag.isNotNull()).alias(
            "shared_pages"
        ),
        F.count_if(previous_flag.isNull()).alias("added_pages"),
        F.count_if(current_flag.isNull()).alias("dropped_pages"),
        F.count_if(current_flag & ~previous_flag).alias("newly_flagged"),
        F.count_if(~current_flag & previous_flag).alias("newly_cleared"),
        F.avg(confidence_shift).alias("mean_confidence_shift"),
    )
    return drift.filter("previous_instance_id IS NOT NULL")


def compute_flag_periods(valid_df: DataFrame) -> DataFrame:
    """Group consecutive replies with the same flag into periods, per title and dimension."""
    subject_keys = ["title", "dimension"]
    replies = deduplicate_replies(
        valid_df, *subject_keys, "replied_at", "model", "is_toxic"
    )
    is_period_start = ~F.equal_null("is_toxic", "earlier_flag")
    numbered = (
        OrderedGroups.of(replies, subject_keys, REPLY_ORDER)
        .with_previous("is_toxic", "earlier_flag")
        .with_running_sums(own_period=is_period_start.cast("int"))
        .rows
    )
    # A reply that starts a period also ends the previous one.
    current_period = F.col("own_period")
    affected_periods = F.array(
        current_period, F.when(is_period_start, current_period - 1)
    )
    in_period = F.col("period_no") == current_period
    return (
        numbered.withColumn("period_no", F.explode(affected_periods.cast("array<int>")))
        .filter("period_no > 0")
        .groupBy(*subject_keys, "period_no")
        .agg(
            F.max(F.when(in_period, F.col("is_toxic"))).alias("canceled"),
            F.min("replied_at").alias("valid_from"),
            F.max(F.when(~in_period, F.col("replied_at"))).alias("valid_to"),
            F.count_if(in_period).alias("reply_count"),
            F.max(F.when(in_period & is_period_start, F.col("model"))).alias(
                "opened_by"
            ),
        )
    )
