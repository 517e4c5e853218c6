"""Table lookup by name in a folder, catalog database or JDBC database."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from pagejury.schemas import TableSpec
from pagejury.scratch import create_scratch_folder
from pagejury.sources.commits import BatchLog, KeyedTable
from pagejury.sources.tables import CatalogTable, JdbcTable, ParquetTable, Table

CATALOG_PREFIX = "catalog:"
JDBC_PREFIX = "jdbc:"


@dataclass(frozen=True)
class Warehouse:
    """A collection of tables at ``location``: a folder, ``catalog:<database>`` or a JDBC URL.

    ``jdbc_options`` maps table names to Spark JDBC options, and ``names`` overrides physical table
    names. Batch logs, keyed tables and streaming checkpoints require a folder location.
    """

    spark: SparkSession
    location: str = field(repr=False)
    jdbc_options: Mapping[str, Mapping[str, str]] = field(
        default_factory=dict, repr=False
    )
    names: Mapping[str, str] = field(default_factory=dict)

    @classmethod
    def at(cls, spark: SparkSession, location: str | None = None) -> Warehouse:
        """Return the warehouse at ``location``, or a temporary one deleted on application exit."""
        return cls(spark, location or create_scratch_folder(spark, "warehouse"))

    def table(self, spec: TableSpec) -> Table:
        if spec.name in self.names:
            spec = spec.named(self.names[spec.name])
        if self.location.startswith(JDBC_PREFIX):
            return JdbcTable(
                self.spark, spec, self.location, self.jdbc_options.get(spec.name, {})
            )
        if self.location.startswith(CATALOG_PREFIX):
            return CatalogTable(
                self.spark, spec, self.location.removeprefix(CATALOG_PREFIX)
            )
        return ParquetTable(self.spark, spec, self.path(f"{spec.name}.parquet"))

    def read(self, spec: TableSpec) -> DataFrame:
        return self.table(spec).read()

    def log(self, spec: TableSpec) -> BatchLog:
        return BatchLog(self.spark, spec, self.path(spec.name))

    def keyed(
        self, spec: TableSpec, keys: Sequence[str], initial: DataFrame | None = None
    ) -> KeyedTable:
        return KeyedTable(self.spark, spec, self.path(spec.name), keys, initial)

    def path(self, name: str) -> str:
        if self.location.startswith((JDBC_PREFIX, CATALOG_PREFIX)):
            raise ValueError(f"{name} can only be kept in a warehouse that is a folder")
        return f"{self.location.rstrip('/')}/{name}"
