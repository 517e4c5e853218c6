"""Ordered window functions that scale to arbitrarily large groups.

A standard window sorts each group in a single task. This module first range-partitions the rows
by their group and sort keys into similarly sized blocks. The window runs within each block, and
results for groups that span multiple blocks are adjusted using a summary with one row per block.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from pagejury.operators.skew import get_shuffle_partitions
from pagejury.scratch import pin

_BLOCK_COLUMN = "_block"
_GROUP_COLUMN = "_group"


@dataclass(frozen=True)
class OrderedGroups:
    """Rows grouped by ``keys``, in ascending ``order_by`` order. Tied rows share a block.

    ``split_groups`` is the subset of ``blocks`` whose groups may span multiple blocks.
    """

    blocks: DataFrame
    split_groups: DataFrame
    keys: Sequence[str]
    order_by: Sequence[str]

    @classmethod
    def of(
        cls, df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
    ) -> OrderedGroups:
        # Spark resamples the range boundaries on each evaluation, so materialize the blocks.
        partitioned = df.repartitionByRange(*keys, *order_by)
        materialized = pin(
            partitioned.withColumn(_BLOCK_COLUMN, F.spark_partition_id())
        )
        # Wrap the keys in a struct for null-safe equality.
        group_key = F.struct(*(keys or [F.lit(0)])).alias(_GROUP_COLUMN)
        keyed = materialized.select("*", group_key)
        if len(materialized.inputFiles()) <= 1:
            return cls(keyed, keyed.limit(0), keys, order_by)
        # Only the first group in a block can continue from an earlier block.
        first_groups = (
            keyed.groupBy(_BLOCK_COLUMN)
            .agg(F.min(_GROUP_COLUMN).alias(_GROUP_COLUMN))
            .select(_GROUP_COLUMN)
        )
        split_groups = keyed.join(F.broadcast(first_groups), _GROUP_COLUMN, "left_semi")
        return cls(
            _repartition_by_block(materialized).select("*", group_key),
            split_groups,
            keys,
            order_by,
        )

    @property
    def rows(self) -> DataFrame:
        return self.blocks.drop(_BLOCK_COLUMN, _GROUP_COLUMN)

    def with_running_sums(self, **values: Column) -> OrderedGroups:
        """Add a running sum column per keyword argument, including ties and treating nulls as 0."""
        preceding_blocks = self._across_blocks().rowsBetween(
            Window.unboundedPreceding, -1
        )
        block_window = self._within_block()
        block_totals = self._summarise(
            *(F.sum(value).alias(name) for name, value in values.items())
        )
        offsets = F.struct(
            *(F.sum(name).over(preceding_blocks).alias(name) for name in values)
        )
        running_sums = {
            name: F.zeroifnull(F.sum(value).over(block_window))
            + F.zeroifnull(f"_carried.{name}")
            for name, value in values.items()
        }
        return self._extend(block_totals, offsets, running_sums)

    def with_previous(self, input_col: str, output_col: str) -> OrderedGroups:
        """Add the previous row's ``input_col`` value (lag), or null for a group's first row."""
        last_values = self._summarise(
            F.max_by(input_col, F.struct(*self.order_by)).alias("_last")
        )
        block_window = self._within_block()
        is_first_in_block = F.row_number().over(block_window) == 1
        previous = F.when(is_first_in_block, F.col("_carried")).otherwise(
            F.lag(input_col).over(block_window)
        )
        return self._extend(
            last_values,
            F.lag("_last").over(self._across_blocks()),
            {output_col: previous},
        )

    def _within_block(self) -> WindowSpec:
        return Window.partitionBy(_BLOCK_COLUMN, *self.keys).orderBy(*self.order_by)

    def _across_blocks(self) -> WindowSpec:
        return Window.partitionBy(_GROUP_COLUMN).orderBy(_BLOCK_COLUMN)

    def _summarise(self, *aggregates: Column) -> DataFrame:
        """Aggregate ``split_groups`` by group and block, producing at most two rows per block."""
        return self.split_groups.groupBy(_GROUP_COLUMN, _BLOCK_COLUMN).agg(*aggregates)

    def _extend(
        self, summary: DataFrame, carryover: Column, columns: dict[str, Column]
    ) -> OrderedGroups:
        """Add ``columns``, which can read state from a group's preceding blocks via ``_carried``."""
        carryover_lookup = F.broadcast(
            summary.select(_GROUP_COLUMN, _BLOCK_COLUMN, carryover.alias("_carried"))
        )

        def add_columns(df: DataFrame) -> DataFrame:
            return (
                df.join(carryover_lookup, [_GROUP_COLUMN, _BLOCK_COLUMN], "left")
                .withColumns(columns)
                .drop("_carried")
            )

        split_groups = add_columns(_repartition_by_block(self.split_groups))
        return replace(self, blocks=add_columns(self.blocks), split_groups=split_groups)


def with_row_number(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], output_col: str
) -> DataFrame:
    """Add a 1-based row number per group, or globally if ``keys`` is empty.

    The ordering must have no ties.
    """
    groups = OrderedGroups.of(df, keys, order_by)
    return groups.with_running_sums(**{output_col: F.lit(1)}).rows


def _repartition_by_block(df: DataFrame) -> DataFrame:
    """Repartition directly by block ID, since hashing would put several blocks in some tasks."""
    return df.repartitionById(get_shuffle_partitions(df.sparkSession), _BLOCK_COLUMN)
