"""Export and import of tables in JSON Lines format."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagejury.schemas import TableSpec
from pagejury.sources import storage


def export_json(df: DataFrame, path: str) -> None:
    """Write one UTF-8 JSON object per line, including nulls. Overwrite any previous export."""
    storage.validate_overwrite_path(df.sparkSession, path)
    df.write.json(path, mode="overwrite", ignoreNullFields=False)


def read_json(spark: SparkSession, path: str, spec: TableSpec) -> DataFrame:
    """Read exported rows, adding ``key_count`` to distinguish null values from missing keys."""
    return spark.read.text(path).select(
        F.inline(F.array(F.from_json("value", spec.ddl, {"mode": "FAILFAST"}))),
        F.array_size(F.json_object_keys("value")).alias("key_count"),
    )
