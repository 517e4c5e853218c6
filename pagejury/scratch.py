"""Checkpointing and caching of intermediate results, resilient to executor loss."""

from __future__ import annotations

import tempfile
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar, copy_context
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from pagejury.session import setting
from pagejury.sources import storage

CHECKPOINT_SETTING = "spark.checkpoint.dir"
SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_cleanup_stack: ContextVar[ExitStack | None] = ContextVar("short_lived", default=None)


def create_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Create an empty folder on shared storage that is deleted when the application exits."""
    folder = storage.TemporaryFolder(spark, _get_shared_root(spark), prefix)
    if exit_stack := _cleanup_stack.get():
        exit_stack.callback(folder.remove_now)
    return folder.path


@contextmanager
def short_lived_scratch() -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Delete the scratch folders created in a ``with`` block or decorated job when it exits.

    Yields a version of ``pin`` for results that must outlive the block.
    """
    pin_in_outer_scope = partial(copy_context().run, pin)
    with ExitStack() as exit_stack:
        exit_stack.callback(_cleanup_stack.reset, _cleanup_stack.set(exit_stack))
        yield pin_in_outer_scope


def pin(rows: DataFrame) -> DataFrame:
    """Eagerly materialize ``rows`` to a temporary Parquet table and read it back.

    This truncates lineage and frees upstream shuffle files. It also gives the planner accurate
    size statistics for deciding whether to broadcast the result.
    """
    spark = rows.sparkSession
    path = create_scratch_folder(spark, "pinned")
    with setting(spark, SHUFFLE_CLEANUP_SETTING, "true"):
        rows.write.parquet(path, mode="append")
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for the duration of a ``with`` block. Lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def _get_shared_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    return tempfile.gettempdir()
