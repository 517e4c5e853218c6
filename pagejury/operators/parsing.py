"""A predicate pushdown barrier that prevents repeated parsing of the same value."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_pushdown_barrier(df: DataFrame, output_col: str, expr: Column) -> DataFrame:
    """Add an expensive column that is evaluated only once per row.

    The optimizer inlines a regular column's expression into every filter that references it. It
    cannot push those filters below a generator, so the value is exploded from a one-element array.
    """
    return df.select("*", F.explode(F.array(expr)).alias(output_col))
