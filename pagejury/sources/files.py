"""Distributed file listing and copying, with one row per file."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from fnmatch import fnmatchcase
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_type

from pagejury.sources import storage

_MANIFEST_SCHEMA = pa.struct(
    {
        "path": pa.string(),
        "length": pa.int64(),
        "modificationTime": pa.timestamp("us", "UTC"),
    }
)


def list_files(
    spark: SparkSession, folders: str | Sequence[str], glob: str = "*"
) -> DataFrame:
    """List the files in ``folders`` non-recursively, without opening them. Skip missing folders.

    Listing runs on the executors, with one bulk request per folder. Unlike Spark's ``binaryFile``
    source, this includes empty files and names that start with ``.`` or ``_``.
    """
    folders = [folders] if isinstance(folders, str) else folders
    locations = [storage.qualified(spark, folder) for folder in folders]

    def scan_folders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for location in (
            locations[i] for batch in batches for i in batch["id"].to_pylist()
        ):
            filesystem, path = resolve_filesystem(location)
            files = [
                (f"{location}/{file.base_name}", file.size, file.mtime_ns // 10**3)
                for file in filesystem.get_file_info(
                    fs.FileSelector(path, allow_not_found=True)
                )
                if file.is_file and fnmatchcase(file.base_name, glob)
                # Skip the checksum files that Hadoop writes alongside local files.
                if not fnmatchcase(file.base_name, ".*.crc")
            ]
            yield pa.RecordBatch.from_struct_array(pa.array(files, _MANIFEST_SCHEMA))

    folder_indices_df = spark.range(
        len(locations), numPartitions=max(1, len(locations))
    )
    return folder_indices_df.mapInArrow(scan_folders, from_arrow_type(_MANIFEST_SCHEMA))


def resolve_filesystem(location: str) -> tuple[fs.FileSystem, str]:
    """Return the Arrow filesystem and path for an unescaped, Spark-style location."""
    return fs.FileSystem.from_uri(
        location if location[0] == "/" else quote(location, safe=":/@")
    )


def copy_files(df: DataFrame) -> int:
    """Copy each row's ``source`` to its ``destination`` on the executors and return the count.

    Each file is copied to a temporary path and then renamed, so readers never see a partial file.
    """

    def copy_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                _copy_file(row["source"], row["destination"])
            yield batch

    num_partitions = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(num_partitions, "source")
        .mapInArrow(copy_partition, df.schema)
        .count()
    )


def _copy_file(source: str, destination: str) -> None:
    source_filesystem, source_path = resolve_filesystem(source)
    dest_filesystem, dest_path = resolve_filesystem(destination)
    folder, _, file_name = dest_path.rpartition("/")
    temp_path = f"{folder}/.{file_name}.copying"
    dest_filesystem.create_dir(folder)
    fs.copy_files(source_path, temp_path, source_filesystem, dest_filesystem)
    dest_filesystem.move(temp_path, dest_path)
