"""Deterministic, hash-based random values and ids, so task retries produce the same rows."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_SEED = 42


def deterministic_rand(seed: int, *keys: Column | str) -> Column:
    """Return a uniform random value per key. Unlike ``rand``, it is independent of partitioning."""
    return F.xxhash64(F.lit(seed).cast("long"), *keys)


def surrogate_id(*keys: str) -> Column:
    """Build a name-based (version 3) UUID from the key columns' names and values."""
    digest = F.md5(F.to_json(F.struct(*keys)))
    return F.regexp_replace(
        digest, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "$1-$2-3$3-8$4-$5"
    )


def data_split(key: Column | str, label: Column) -> Column:
    """Assign ``train`` (75%) or ``test`` (25%) by key hash, or ``unlabelled`` for a null label."""
    is_holdout = F.md5(key) < "4"
    return (
        F.when(label.isNull(), "unlabelled").when(is_holdout, "test").otherwise("train")
    )
