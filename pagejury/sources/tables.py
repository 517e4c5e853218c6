"""A common interface for Parquet, catalog and JDBC tables with a declared schema."""

from __future__ import annotations

import io
import uuid
from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from pagejury.schemas import TableSpec
from pagejury.scratch import pin, short_lived_scratch
from pagejury.session import setting
from pagejury.sources import storage

JDBC_BATCH_SIZE = 5000

_ATTEMPT_OPTION = "mapreduce.job.application.attempt.id"


def create_empty_df(spark: SparkSession, spec: TableSpec) -> DataFrame:
    """Create an empty DataFrame with the table's schema."""
    return (
        spark.range(0)
        .selectExpr(f"inline(CAST(NULL AS ARRAY<STRUCT<{spec.ddl}>>))")
        .limit(0)
    )


def conform_to_schema(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Select the table's columns in schema order and cast them to their declared types."""
    casts = [
        f"CAST({f.name} AS {f.dataType.simpleString()}) AS {f.name}"
        for f in spec.schema
    ]
    return df.selectExpr(*casts)


@dataclass(frozen=True)
class Table(ABC):
    """A stored table that assumes a single writer. Writes read back and return the table."""

    spark: SparkSession
    spec: TableSpec

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the table with its declared columns in schema order."""

    def read_or_empty(self) -> DataFrame:
        """Read the table, or return an empty DataFrame if it has never been written."""
        self.ensure()
        return self.read()

    def ensure(self, recreate: bool = False) -> None:
        """Create an empty table with the declared schema if missing or if ``recreate`` is set."""
        mode = "overwrite" if recreate else "ignore"
        self._save(self._writer(create_empty_df(self.spark, self.spec)), mode)

    def replace(self, df: DataFrame) -> DataFrame:
        """Overwrite the table with ``df``. Existing data is preserved if computing ``df`` fails."""
        with short_lived_scratch():
            self._save(self._writer(pin(conform_to_schema(df, self.spec))), "overwrite")
        return self.read()

    def append_new(self, df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Append only the rows whose keys are not yet in the table, making loads idempotent."""
        new_rows_df = df.join(self.read_or_empty(), list(keys), "left_anti")
        # With the default attempt ID, Hadoop would also commit leftover output from a killed job.
        attempt_id = uuid.uuid4().int % 2**31
        self._save(
            self._writer(new_rows_df).option(_ATTEMPT_OPTION, attempt_id), "append"
        )
        return self.read()

    @abstractmethod
    def replace_partitions(self, df: DataFrame) -> DataFrame:
        """Overwrite the partitions present in ``df``, leaving the others unchanged."""

    @abstractmethod
    def _save(self, writer: DataFrameWriter, mode: str) -> None: ...

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        return conform_to_schema(df, self.spec).write


@dataclass(frozen=True)
class ParquetTable(Table):
    """A table stored as a Parquet file or a folder of Parquet files.

    A full overwrite is staged in a hidden sibling folder and then swapped with the table, leaving
    the previous version in that folder. A partitioned table stores its schema in the Parquet
    summary file, because it has no data files when empty.
    """

    path: str

    def read(self) -> DataFrame:
        df = self.spark.read.schema(self.spec.ddl).load(self.path, "parquet")
        return df.select(self.spec.columns) if self.spec.partition_by else df

    def read_or_empty(self) -> DataFrame:
        return (
            self.read()
            if self._is_present()
            else create_empty_df(self.spark, self.spec)
        )

    def ensure(self, recreate: bool = False) -> None:
        if self._is_present():
            if recreate:
                self.replace(create_empty_df(self.spark, self.spec))
        elif self.spec.partition_by:
            self._write_schema()
        else:
            super().ensure()

    def replace(self, df: DataFrame) -> DataFrame:
        table_exists = self._is_present()
        storage.validate_overwrite_path(self.spark, self.path)
        staging_table = ParquetTable(self.spark, self.spec, self._beside("other"))
        staging_table._save(self._writer(df), "overwrite")
        if table_exists:
            storage.rename(self.spark, self.path, self._beside("leaving"))
            self._finish_switch()
        else:
            storage.rename(self.spark, staging_table.path, self.path)
        return self.read()

    def replace_partitions(self, df: DataFrame) -> DataFrame:
        self._save(
            self._writer(df).option("partitionOverwriteMode", "dynamic"), "overwrite"
        )
        return self.read()

    def _save(self, writer: DataFrameWriter, mode: str) -> None:
        if mode == "overwrite":
            storage.validate_overwrite_path(self.spark, self.path)
        writer.parquet(self.path, mode=mode, partitionBy=list(self.spec.partition_by))
        if self.spec.partition_by:
            self._write_schema()

    def _write_schema(self) -> None:
        buffer = io.BytesIO()
        pq.write_metadata(to_arrow_schema(self.spec.schema), buffer)
        storage.write_bytes(
            self.spark, f"{self.path}/_common_metadata", buffer.getvalue()
        )

    def _is_present(self) -> bool:
        """Complete any interrupted folder swap, then return whether the table exists."""
        if storage.exists(self.spark, self._beside("leaving")):
            self._finish_switch()
        return storage.exists(self.spark, self.path)

    def _finish_switch(self) -> None:
        if not storage.exists(self.spark, self.path):
            storage.rename(self.spark, self._beside("other"), self.path)
        storage.rename(self.spark, self._beside("leaving"), self._beside("other"))

    def _beside(self, suffix: str) -> str:
        parent, separator, name = self.path.rstrip("/").rpartition("/")
        return f"{parent}{separator}.{name}.{suffix}"


@dataclass(frozen=True)
class CatalogTable(Table):
    """A table in a database of the session's catalog."""

    database: str

    @property
    def name(self) -> str:
        return f"{self.database}.{self.spec.name}"

    def read(self) -> DataFrame:
        return conform_to_schema(self.spark.table(self.name), self.spec)

    def replace_partitions(self, df: DataFrame) -> DataFrame:
        self.ensure()
        # insertInto matches columns by position, and the catalog puts partition columns last.
        reordered_df = conform_to_schema(df, self.spec).select(
            self.spark.table(self.name).columns
        )
        with setting(
            df.sparkSession, "spark.sql.sources.partitionOverwriteMode", "dynamic"
        ):
            reordered_df.write.insertInto(self.name, overwrite=True)
        return self.read()

    def _save(self, writer: DataFrameWriter, mode: str) -> None:
        writer.saveAsTable(
            self.name, mode=mode, partitionBy=list(self.spec.partition_by)
        )


@dataclass(frozen=True)
class JdbcTable(Table):
    """A database table. ``options`` are Spark's JDBC options, such as ``partitionColumn``."""

    url: str = field(repr=False)
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    @property
    def connection(self) -> dict[str, str]:
        batch_options = {
            "batchsize": str(JDBC_BATCH_SIZE),
            "fetchsize": str(JDBC_BATCH_SIZE),
        }
        return {
            "url": self.url,
            "dbtable": self.spec.name,
            **batch_options,
            **self.options,
        }

    def read(self) -> DataFrame:
        return conform_to_schema(
            self.spark.read.load(format="jdbc", **self.connection), self.spec
        )

    def replace_partitions(self, df: DataFrame) -> DataFrame:
        """Replace partitions by rewriting the whole table; Spark cannot delete rows over JDBC."""
        df = pin(conform_to_schema(df, self.spec))
        partitions_df = df.select(*self.spec.partition_by).distinct()
        unchanged_df = self.read_or_empty().join(
            partitions_df, partitions_df.columns, "left_anti"
        )
        return self.replace(unchanged_df.unionByName(df))

    def _save(self, writer: DataFrameWriter, mode: str) -> None:
        writer.save(format="jdbc", mode=mode, **self.connection)
