"""Streaming file sources that process new files in a folder, oldest first."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from pagejury.schemas import TableSpec

# By default, Spark ignores new files that are over a week older than the latest one it has seen.
_MAX_FILE_AGE = "36500d"


def build_stream_reader(
    spark: SparkSession, files_per_batch: int | None = None
) -> DataStreamReader:
    """Build a stream reader that ingests every new file, regardless of its age."""
    reader = spark.readStream.option("maxFileAge", _MAX_FILE_AGE)
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    )


def read_stream(
    spark: SparkSession,
    folder: str,
    spec: TableSpec,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read the Parquet files arriving in ``folder`` as a streaming DataFrame."""
    return build_stream_reader(spark, files_per_batch).schema(spec.ddl).parquet(folder)
