"""Parse and query the dump index, which maps each page to its compressed stream."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagejury.operators.ordering import OrderedGroups


def parse_index(lines: DataFrame, drop_colon_titles: bool = False) -> DataFrame:
    """Parse ``line_text`` values of the form ``offset:id:title``, skipping all other lines.

    ``file_name`` is preserved if present, for indexes that cover several dump files.
    """
    entries = (
        lines.filter(F.col("line_text").rlike(r"\A[0-9]{1,18}:[0-9]{1,18}:"))
        .withColumn("pieces", F.split("line_text", ":", 3))
        .selectExpr(
            *_file_column(lines),
            "try_cast(get(pieces, 0) AS BIGINT) AS stream_offset",
            "try_cast(get(pieces, 1) AS BIGINT) AS page_id",
            "get(pieces, 2) AS title",
        )
    )
    return (
        entries.filter(~F.col("title").contains(":")) if drop_colon_titles else entries
    )


def seek_ranges(index: DataFrame, targets: DataFrame) -> DataFrame:
    """Return the byte range and target ``page_ids`` of each stream that contains a target."""
    file_cols = _file_column(index)
    target_ids = targets.selectExpr("page_id", "page_id AS target_id")
    entries = index.select(*file_cols, "stream_offset", "page_id").distinct()
    streams = (
        entries.join(target_ids, "page_id", "left")
        .groupBy(*file_cols, "stream_offset")
        .agg(
            F.sort_array(F.collect_list("target_id")).alias("page_ids"),
            F.count("*").alias("pages_in_stream"),
        )
    )
    with_sort_key = streams.withColumn("falling", -F.col("stream_offset"))
    return (
        OrderedGroups.of(with_sort_key, file_cols, ["falling"])
        .with_previous("stream_offset", "end_offset")
        .rows.filter("size(page_ids) > 0")
        .select(
            *file_cols, "stream_offset", "end_offset", "page_ids", "pages_in_stream"
        )
    )


def _file_column(df: DataFrame) -> list[str]:
    return [name for name in df.columns if name == "file_name"]
