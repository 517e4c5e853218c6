"""Tables that commit each write as a new folder, so an interrupted write loses no data."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, replace

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagejury.operators.ranking import get_latest_per_key
from pagejury.operators.upsert import apply_upsert
from pagejury.schemas import TableSpec
from pagejury.scratch import cached
from pagejury.sources import storage
from pagejury.sources.files import resolve_filesystem
from pagejury.sources.tables import conform_to_schema, create_empty_df

SNAPSHOT_INTERVAL = 16

BatchConverter = Callable[[pa.RecordBatch], pa.RecordBatch]


@dataclass(frozen=True)
class BatchLog:
    """A log of ``batch=<id>`` Parquet folders, each committed by its success marker."""

    spark: SparkSession
    spec: TableSpec
    path: str

    def folder(self, batch_id: int) -> str:
        return f"{self.path}/batch={batch_id}"

    def ids(self, marker: str = storage.SUCCESS_MARKER) -> list[int]:
        """Return the IDs of the batches that have a ``marker`` file, in ascending order."""
        marker_paths = storage.glob_paths(self.spark, f"{self.path}/batch=*/{marker}")
        return sorted(
            int(path.split("/")[-2].removeprefix("batch=")) for path in marker_paths
        )

    def next_id(self) -> int:
        return max(self.ids(), default=-1) + 1

    def read(self, ids: Sequence[int] | None = None) -> DataFrame:
        """Read the given batches (by default, all committed ones) with a ``batch`` column."""
        ids = self.ids() if ids is None else ids
        spec = replace(self.spec, ddl=f"{self.spec.ddl}, batch bigint")
        if not ids:
            return create_empty_df(self.spark, spec)
        reader = self.spark.read.schema(spec.ddl).option("basePath", self.path)
        return reader.parquet(*map(self.folder, ids))

    def write(self, batch_id: int, df: DataFrame) -> DataFrame:
        """Write a batch and read it back. If it is already committed, ``df`` is not evaluated."""
        folder = self.folder(batch_id)
        marker_path = f"{folder}/{storage.SUCCESS_MARKER}"
        if not storage.exists(self.spark, marker_path):
            storage.validate_overwrite_path(self.spark, folder)
            conform_to_schema(df, self.spec).write.parquet(folder, mode="overwrite")
            storage.touch(self.spark, marker_path)
        return self.read([batch_id])

    def append(self, df: DataFrame) -> DataFrame:
        """Write ``df`` as the next batch and read it back."""
        return self.write(self.next_id(), df)

    def write_in_chunks(
        self,
        batch_id: int,
        df: DataFrame,
        converter_factory: Callable[[], BatchConverter],
        chunk_size: int,
    ) -> DataFrame:
        """Apply an expensive conversion to ``df`` and write it as a new batch of atomic chunks.

        Runs as one Spark job, and completed chunks survive an interruption. ``df`` must have
        deterministic partitioning and ordering so that a retried task can skip completed chunks.
        """
        storage.touch(self.spark, f"{self.folder(batch_id)}/{storage.SUCCESS_MARKER}")
        location = storage.qualified(self.spark, self.folder(batch_id))

        def write_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            convert, (filesystem, folder) = converter_factory(), resolve_filesystem(
                location
            )
            chunks = (
                batch.slice(start, chunk_size)
                for batch in batches
                for start in range(0, len(batch), chunk_size)
            )
            for chunk_index, chunk in enumerate(chunks):
                task_context = TaskContext.get()
                file_name = (
                    f"part-{task_context.partitionId():05d}-{chunk_index:05d}.parquet"
                )
                if not filesystem.get_file_info(f"{folder}/{file_name}").is_file:
                    temp_path = f"{folder}/.{file_name}.{task_context.taskAttemptId()}"
                    pq.write_table(
                        pa.table(convert(chunk)), temp_path, filesystem=filesystem
                    )
                    filesystem.move(temp_path, f"{folder}/{file_name}")
                yield pa.record_batch({"name": [file_name]})

        df.mapInArrow(write_partition, "name string").write.save(
            format="noop", mode="append"
        )
        return self.read([batch_id])


class KeyedTable:
    """A merge-on-read table with upserts by key, where commit cost scales with the changed rows.

    Parquet has no ``MERGE``, so each commit is a batch of changed rows that readers merge into the
    latest snapshot. Every ``SNAPSHOT_INTERVAL``-th commit, starting with the first, writes a full
    snapshot; older folders are only history. ``initial`` is the content before the first commit.
    """

    def __init__(
        self,
        spark: SparkSession,
        spec: TableSpec,
        path: str,
        keys: Sequence[str],
        initial: DataFrame | None = None,
    ) -> None:
        self.keys = list(keys)
        self._log = BatchLog(
            spark, replace(spec, ddl=f"{spec.ddl}, version bigint"), path
        )
        self._initial = initial

    def version(self) -> int:
        """Return the zero-based version of the latest commit, or -1 if there are no commits."""
        return self._log.next_id() - 1

    def read(self) -> DataFrame:
        """Read the current rows, each with the ``version`` of the commit that last wrote it."""
        version = self.version()
        if version < 0:
            df = create_empty_df(self._log.spark, self._log.spec)
            if self._initial is None:
                return df
            return df.unionByName(self._initial, allowMissingColumns=True).select(
                df.columns
            )
        snapshot_version = version - version % SNAPSHOT_INTERVAL
        df = self._log.read([snapshot_version])
        if delta_versions := range(snapshot_version + 1, version + 1):
            changes_df = get_latest_per_key(
                self._log.read(delta_versions), self.keys, ["version"]
            )
            df = apply_upsert(df, changes_df, self.keys)
        return df.drop("batch")

    def commit(self, changes_df: DataFrame) -> None:
        """Upsert ``changes_df``, which must have one row per key."""
        version = self.version() + 1
        df = conform_to_schema(
            changes_df.withColumn("version", F.lit(version)), self._log.spec
        )
        if version % SNAPSHOT_INTERVAL == 0:
            with cached(df):
                self._log.write(version, apply_upsert(self.read(), df, self.keys))
        else:
            self._log.write(version, df)
