"""Select rows per group without shuffling an entire group to a single task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pagejury.functions.hashing import deterministic_rand
from pagejury.operators.ordering import with_row_number
from pagejury.operators.skew import get_shuffle_partitions

_GROUP_LIMIT_SETTING = "spark.sql.optimizer.windowGroupLimitThreshold"


def get_latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the row with the greatest ``order_by`` for each key. Duplicate rows have no effect.

    Partial aggregation shuffles only one row per key and task, even for hot keys.
    All columns of ``df`` are included in the aggregate, so select the required ones first.
    """
    payload = F.struct(*(name for name in df.columns if name not in keys))
    latest = df.groupBy(*keys).agg(
        F.max_by(payload, F.struct(*order_by)).alias("_latest")
    )
    return latest.select(*keys, "_latest.*")


def get_top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    limit: int,
    rank_col: str,
    size_col: str | None = None,
) -> DataFrame:
    """Return the first ``limit`` rows of each group, numbered from 1 in ``rank_col``.

    Spark applies small window group limits before the shuffle. Limits above its threshold use a
    salted first pass instead. ``size_col`` optionally names a column for the group's total row
    count, which requires a second scan of ``df``.
    """

    def take_top_n(input_df: DataFrame, *partition_cols: Column | str) -> DataFrame:
        row_number = F.row_number().over(
            Window.partitionBy(*partition_cols).orderBy(*order_by)
        )
        return input_df.withColumn(rank_col, row_number).filter(
            F.col(rank_col) <= limit
        )

    spark = df.sparkSession
    candidates = df
    if limit > int(spark.conf.get(_GROUP_LIMIT_SETTING)):
        salt = F.pmod(F.xxhash64(*df.columns), F.lit(get_shuffle_partitions(spark)))
        candidates = take_top_n(df, *keys, salt)
    top_rows = take_top_n(candidates, *keys)
    if size_col is None:
        return top_rows
    return top_rows.join(
        df.groupBy(*keys).agg(F.count("*").alias(size_col)), list(keys)
    )


def shuffle_rows(
    df: DataFrame, key: str, seed: int, position_col: str, within: Sequence[str] = ()
) -> DataFrame:
    """Number each group's rows from 1, in a pseudorandom order determined by the seed and keys."""
    randomized = df.withColumn("_draw", deterministic_rand(seed, *within, key))
    return with_row_number(randomized, within, ["_draw", key], position_col).drop(
        "_draw"
    )


def sample_one_per_group(
    df: DataFrame, key: str, seed: int, within: Sequence[str] = ()
) -> DataFrame:
    """Sample one row uniformly from each group and add the group's ``candidate_count``."""
    sort_key = F.struct(deterministic_rand(seed, key), key)
    samples = df.groupBy(*within).agg(
        F.min_by(F.struct(*df.columns), sort_key).alias("_pick"),
        F.count("*").alias("candidate_count"),
    )
    return samples.filter("candidate_count > 0").select("_pick.*", "candidate_count")
