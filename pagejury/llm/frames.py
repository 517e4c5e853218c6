"""DataFrame helpers shared by the operators."""

from __future__ import annotations

import math
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from pagejury.operators.skew import get_shuffle_partitions


def row_key(id_col: str, *content_cols: str) -> Column:
    """Build a composite key from the id and a content hash, allowing null or duplicate ids.

    Keys sort by id, nulls first.
    """
    return F.struct(
        F.col(id_col).alias("id"), F.xxhash64(*content_cols).alias("content")
    )


def utf8_bytes(text_col: str) -> Column:
    """Cast a text column to binary, replacing null with empty bytes."""
    return F.coalesce(F.col(text_col).cast("binary"), F.lit(b""))


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def join_results(
    df: DataFrame,
    join_key: Column,
    results_df: DataFrame,
    build_columns: Callable[[Column], dict[str, Column]],
) -> DataFrame:
    """Left-join ``results_df`` and add the columns returned by ``build_columns(result)``.

    ``result`` is the matching row as a struct, or null if there is no match. ``results_df`` must
    have a ``key`` column with unique values.
    """
    key_col = unique_column_name(df, "key")
    result_col = unique_column_name(df, "result")
    packed_df = results_df.select(
        F.col("key").alias(key_col), F.struct("*").alias(result_col)
    )
    joined_df = df.withColumn(key_col, join_key).join(packed_df, key_col, "left")
    return joined_df.withColumns(build_columns(F.col(result_col))).drop(
        key_col, result_col
    )


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add each field of a struct as a column."""
    struct_col = unique_column_name(df, "fields")
    df = df.withColumn(struct_col, struct)
    fields = df.schema[struct_col].dataType.fieldNames()
    return df.withColumns({field: F.col(struct_col)[field] for field in fields}).drop(
        struct_col
    )


def rowwise_udf(func: Callable, return_type: pa.DataType) -> Callable[..., Column]:
    """Build an Arrow UDF that applies ``func`` to each row of a batch."""

    def apply(*columns: pa.Array) -> pa.Array:
        rows = zip(*columns, strict=True)
        return pa.array(
            [func(*(value.as_py() for value in row)) for row in rows], return_type
        )

    return F.arrow_udf(apply, from_arrow_type(return_type))


def block_count(spark: SparkSession, total_size: int, block_size: int) -> int:
    """Return the number of blocks needed for ``total_size``, with at least one per core."""
    return max(
        math.ceil(total_size / block_size), spark.sparkContext.defaultParallelism
    )


def hash_block_id(num_blocks: int, *columns: str | Column) -> Column:
    """Hash ``columns`` to a block id in ``[0, num_blocks)``."""
    return F.pmod(F.xxhash64(*columns), F.lit(num_blocks)).cast("int")


def group_by_block(df: DataFrame, block_col: str) -> GroupedData:
    """Group by block id, assigning blocks to partitions round-robin to avoid hash skew."""
    return df.repartitionById(
        get_shuffle_partitions(df.sparkSession), block_col
    ).groupBy(block_col)
