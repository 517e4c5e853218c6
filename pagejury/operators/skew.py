"""Utilities for handling data skew and balancing partition sizes."""

from __future__ import annotations

import math
from collections.abc import Sequence

from py4j.java_gateway import JavaObject
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

ROWS_PER_SALT_BUCKET = 10_000

_BUCKETS_PER_PARTITION = 64
_HOT_KEY_PARTITION_FRACTION = 1 / 8
_TINY_TABLE_BYTES = 1 << 19
_MIN_SPLIT_BYTES = 1 << 22


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the number of shuffle partitions before any coalescing."""
    return _get_sql_conf(spark).numShufflePartitions()


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the planner's size estimate, which is based on file sizes for a stored table."""
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def can_broadcast(df: DataFrame) -> bool:
    """Return whether the planner's size estimate is within the session's broadcast threshold."""
    return (
        estimate_size_bytes(df)
        <= _get_sql_conf(df.sparkSession).autoBroadcastJoinThreshold()
    )


def repartition_if_small(df: DataFrame, key: str) -> DataFrame:
    """Repartition a table too small to be scanned in parallel, ahead of expensive per-row work."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    is_small = _TINY_TABLE_BYTES < estimate_size_bytes(df) < cores * _MIN_SPLIT_BYTES
    return df.repartition(cores, key) if is_small else df


def split_hot_keys(
    df: DataFrame, key: str, rows_per_task: int
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into unshuffled hot-key rows and all other rows, partitioned by ``key``.

    No key is in both parts. The first should be aggregated before it is shuffled; the second needs
    no further shuffle for any window, aggregate or join that has ``key`` among its keys.

    Rows are counted once, eagerly, per hash bucket, so the collected result is bounded by the
    shuffle partition count. If a bucket would fill much of a partition, all its keys count as hot.
    """
    num_partitions = get_shuffle_partitions(df.sparkSession)
    num_buckets = _BUCKETS_PER_PARTITION * num_partitions
    bucket = F.pmod(F.xxhash64(key), F.lit(num_buckets))
    bucket_sizes = dict(df.groupBy(bucket).count().collect())
    total_rows = sum(bucket_sizes.values())
    threshold = _HOT_KEY_PARTITION_FRACTION * total_rows / num_partitions
    is_hot = bucket.isin(
        [bucket_id for bucket_id, size in bucket_sizes.items() if size > threshold]
    )
    num_tasks = max(num_partitions, math.ceil(total_rows / rows_per_task))
    return df.filter(is_hot), df.filter(~is_hot).repartition(num_tasks, key)


def skew_join(
    fact_df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    spread_by: str,
    how: str = "inner",
    rows_per_slice: int = ROWS_PER_SALT_BUCKET,
    key_counts: DataFrame | None = None,
) -> DataFrame:
    """Perform an inner or left join on ``keys``, salting the hot keys of ``fact_df``.

    Spark broadcasts a small ``lookup_df``. Otherwise each hot key's fact rows are salted by a
    hash of the ``spread_by`` column, and only those keys' lookup rows are replicated, once per
    salt bucket. The hot key list is capped at the number of shuffle partitions, since no more
    keys than that can exceed the average partition size. All other keys join as usual.

    Keys are counted once, eagerly, unless ``key_counts`` provides their ``count``.
    """
    if can_broadcast(lookup_df):
        return fact_df.join(lookup_df, list(keys), how)

    # Count keys by their hash, which is compact and treats null like any other key.
    key_hash = F.xxhash64(*keys)
    if key_counts is None:
        counts = fact_df.groupBy(key_hash.alias("_hot_key")).count()
    else:
        counts = key_counts.select(key_hash.alias("_hot_key"), "count")
    num_partitions = get_shuffle_partitions(fact_df.sparkSession)
    salts_per_hot_key = F.least(
        F.ceil(F.col("count") / rows_per_slice), F.lit(4 * num_partitions)
    )
    hot_key_rows = (
        counts.filter(F.col("count") > rows_per_slice)
        .orderBy(F.desc("count"), "_hot_key")
        .limit(num_partitions)
        .select("_hot_key", salts_per_hot_key.alias("_slices"))
        .collect()
    )
    if not hot_key_rows:
        return fact_df.join(lookup_df, list(keys), how)
    values_sql = ", ".join(f"({key}L, {count}L)" for key, count in hot_key_rows)
    hot_keys = F.broadcast(
        fact_df.sparkSession.sql(f"VALUES {values_sql} AS hot(_hot_key, _slices)")
    )

    def with_salt(df: DataFrame, salt: Column) -> DataFrame:
        joined = df.join(hot_keys, key_hash == F.col("_hot_key"), "left")
        return joined.withColumn("_slice", salt).drop("_hot_key", "_slices")

    num_salts = F.coalesce("_slices", F.lit(1))
    salted_facts = with_salt(fact_df, F.pmod(F.xxhash64(spread_by), num_salts))
    replicated_lookup = with_salt(
        lookup_df, F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return salted_facts.join(replicated_lookup, [*keys, "_slice"], how).drop("_slice")


def _get_sql_conf(spark: SparkSession) -> JavaObject:
    """Return the session's JVM SQLConf, which resolves units and fallbacks as the planner does."""
    return spark._jsparkSession.sessionState().conf()
