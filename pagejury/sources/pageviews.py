"""Readers for the monthly page-view files."""

from __future__ import annotations

from collections.abc import Iterable
from functools import cache, partial
from posixpath import split

import pyarrow as pa
from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from pagejury.functions.filenames import month_start
from pagejury.operators.views import dated_lines
from pagejury.schemas import PAGEVIEW_FILE_DDL, TableSpec
from pagejury.sources import storage
from pagejury.sources.arrivals import build_stream_reader
from pagejury.sources.tables import create_empty_df

# Disable quoting: fields are never quoted, and a title can start with a quotation mark.
_FILE_FORMAT = {"sep": " ", "quote": "", "nullValue": "null"}
_PAGEVIEW_FILE_GLOB = "pageviews-*-user.{bz2,csv}"


def read_pageviews(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Read bzip2 or uncompressed page-view files, or folders of them, adding the month as ``ds``.

    Files without a valid month in their name are skipped without being opened.
    """
    return _read_pageview_csv(spark.read, paths)


def read_pageview_stream(
    spark: SparkSession, folder: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the files arriving in ``folder``, oldest first, parsed as in ``read_pageviews``."""
    return _read_pageview_csv(build_stream_reader(spark, files_per_batch), folder)


def read_monthly_pageviews(
    spark: SparkSession, files: Iterable[tuple[str, str]]
) -> DataFrame:
    """Read arbitrarily named page-view files, given as ``(YYYYMM, path)`` pairs.

    All files are read in a single scan. A file that is listed twice is counted twice.
    """
    qualify_path = cache(partial(storage.qualified, spark))
    parts = ((month, *split(path)) for month, path in files)
    manifest = [
        (month, f"{qualify_path(folder or '.')}/{name}")
        for month, folder, name in parts
    ]
    if not manifest:
        ddl = f"file_name string, {PAGEVIEW_FILE_DDL}, ds date"
        return create_empty_df(spark, TableSpec("lines", ddl))
    months, paths = zip(*manifest)
    months_df = F.broadcast(
        spark.createDataFrame(pa.table({"stamp": months, "path": paths}))
    )
    raw_df = (
        spark.read.schema(PAGEVIEW_FILE_DDL)
        .options(**_FILE_FORMAT)
        .csv(sorted(set(paths)))
    )
    path = "url_decode(replace(_metadata.file_path, '+', '%2B')) AS path"
    df = raw_df.selectExpr("_metadata.file_name", "*", path).join(
        months_df, "path", "left"
    )
    month = F.expr(
        "coalesce(stamp, raise_error(path || ' must be listed by its own name'))"
    )
    return (
        df.withColumn("ds", month_start(month))
        .drop("path", "stamp")
        .filter("ds IS NOT NULL")
    )


def _read_pageview_csv(
    reader: DataFrameReader | DataStreamReader, paths: str | list[str]
) -> DataFrame:
    reader = reader.schema(PAGEVIEW_FILE_DDL).options(
        pathGlobFilter=_PAGEVIEW_FILE_GLOB, **_FILE_FORMAT
    )
    return dated_lines(reader.csv(paths).select("_metadata.file_name", "*"))
