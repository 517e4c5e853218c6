"""Upsert implemented as a pure transformation of two DataFrames."""

from __future__ import annotations

import operator
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pagejury.functions.hashing import surrogate_id
from pagejury.operators.ranking import get_latest_per_key


def upsert(
    current: DataFrame,
    updates: DataFrame,
    order_by: Sequence[str],
    keys: Sequence[str] = ("title",),
) -> DataFrame:
    """Return the full table after the upsert; ``change_kind`` is ``kept`` for unchanged rows."""
    existing = current.withColumn("change_kind", F.lit("kept"))
    return apply_upsert(
        existing, get_upsert_changes(current, updates, order_by, keys), keys
    )


def get_upsert_changes(
    current: DataFrame,
    updates: DataFrame,
    order_by: Sequence[str],
    keys: Sequence[str],
    supersedes: Callable[[Column, Column], Column] = operator.ge,
) -> DataFrame:
    """Return the rows an upsert writes, with a ``change_kind`` of ``inserted`` or ``updated``.

    Updates are deduplicated per key, keeping the greatest ``order_by``. A matched row keeps its
    ``id`` and all other values are overwritten, even with nulls. A new key gets a surrogate id
    derived from the key.

    If ``current`` also has the ``order_by`` columns, stale updates are ignored, which makes the
    upsert idempotent and order-independent. ``supersedes`` compares the incoming version with
    the existing one.
    """
    latest_updates = get_latest_per_key(
        updates.drop("id", "change_kind"), keys, order_by
    )
    has_order_cols = set(order_by) <= set(current.columns)
    version = F.struct(*(order_by if has_order_cols else [F.lit(0)]))
    existing = current.select(*keys, "id", version.alias("_stamp"))
    is_new = F.col("_stamp").isNull()
    should_apply = is_new | supersedes(version, F.col("_stamp"))
    changes = latest_updates.join(existing, list(keys), "left").filter(should_apply)
    missing_cols = {
        field.name: F.lit(None).cast(field.dataType)
        for field in current.schema
        if field.name not in changes.columns
    }
    aligned_changes = changes.withColumns(
        {**missing_cols, "id": F.coalesce("id", surrogate_id(*keys))}
    )
    return aligned_changes.select(
        *(name for name in current.columns if name != "change_kind"),
        F.when(is_new, "inserted").otherwise("updated").alias("change_kind"),
    )


def apply_upsert(
    current: DataFrame, changes: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Union ``changes`` with the unmatched rows of ``current``. Null keys never match."""
    unchanged = current.join(changes.select(*keys), list(keys), "left_anti")
    return unchanged.unionByName(changes).select(current.columns)
