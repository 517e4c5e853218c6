"""Metadata operations on any filesystem that Spark supports. No table data is read or written."""

from __future__ import annotations

import re
import uuid
from contextlib import closing

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

SUCCESS_MARKER = "_SUCCESS"

# Matches Spark output: data files, partition folders and hidden metadata files.
_SPARK_OUTPUT = re.compile(r"part-|[_.]|\w+=")


class TemporaryFolder:
    """A new, randomly named folder that is deleted when the application exits."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str) -> None:
        self._system, self._folder = resolve_hadoop_path(
            spark, f"{parent}/{prefix}-{uuid.uuid4().hex}"
        )
        self._system.mkdirs(self._folder)
        self._system.deleteOnExit(self._folder)
        self.path = self._system.makeQualified(self._folder).toString()

    def remove_now(self) -> None:
        self._system.delete(self._folder, True)
        self._system.cancelDeleteOnExit(self._folder)


def exists(spark: SparkSession, path: str) -> bool:
    filesystem, hadoop_path = resolve_hadoop_path(spark, path)
    return filesystem.exists(hadoop_path)


def qualified(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme."""
    filesystem, hadoop_path = resolve_hadoop_path(spark, path)
    return filesystem.makeQualified(hadoop_path).toString()


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths that match a glob pattern."""
    filesystem, hadoop_path = resolve_hadoop_path(spark, pattern)
    return [
        status.getPath().toString()
        for status in filesystem.globStatus(hadoop_path) or ()
    ]


def write_bytes(spark: SparkSession, path: str, data: bytes) -> None:
    """Write a small metadata file."""
    filesystem, hadoop_path = resolve_hadoop_path(spark, path)
    with closing(filesystem.create(hadoop_path)) as file:
        file.write(data)


def rename(spark: SparkSession, path: str, new_path: str) -> None:
    filesystem, hadoop_path = resolve_hadoop_path(spark, path)
    if not filesystem.rename(hadoop_path, resolve_hadoop_path(spark, new_path)[1]):
        raise OSError(f"Could not rename {path} to {new_path}")


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file if the path does not already exist."""
    filesystem, hadoop_path = resolve_hadoop_path(spark, path)
    filesystem.createNewFile(hadoop_path)


def validate_overwrite_path(spark: SparkSession, path: str) -> None:
    """Raise if ``path`` exists and is not Spark output, to avoid overwriting a mistyped path."""
    filesystem, hadoop_path = resolve_hadoop_path(spark, path)
    if not filesystem.exists(hadoop_path) or exists(spark, f"{path}/{SUCCESS_MARKER}"):
        return
    for status in filesystem.listStatus(hadoop_path):
        name = status.getPath().getName()
        if not _SPARK_OUTPUT.match(name):
            raise FileExistsError(f"Not replacing {path}: Spark did not write {name}")


def resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
