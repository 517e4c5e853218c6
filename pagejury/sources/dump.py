"""Readers for the XML dump and its index."""

from __future__ import annotations

import bz2
from collections.abc import Iterator
from contextlib import suppress

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pagejury.operators.dump_index import parse_index
from pagejury.operators.skew import get_shuffle_partitions
from pagejury.sources import storage
from pagejury.sources.files import resolve_filesystem

# Record numbering allows for up to 2**12 records per stored byte.
_ROW_BITS = 12
_BZIP2_MAGIC = b"BZh"
_DECOMPRESSED_CHUNK_BYTES = 1 << 22
_PAGE_START = "<page>"
_PAGE_END = "</page>"


def read_dump_pages(spark: SparkSession, path: str) -> DataFrame:
    """Read a dump's unparsed ``<page>`` records as ``record_no`` and ``page_xml``.

    Spark's XML source reads each file in a single task and stops at the first malformed record.
    Reading text delimited by the closing tag parallelizes even a single bzip2 file and isolates
    malformed records. The files of a multi-file dump are ordered by path.
    """
    raw_df = spark.read.text(path, lineSep=_PAGE_END)
    has_multiple_files = len(raw_df.inputFiles()) > 1
    raw_df = raw_df.select(
        "value", "_metadata.file_path", _get_position_in_file().alias("record_no")
    )
    if has_multiple_files:
        # Safe to broadcast: one row per file, and the scan's plan already holds the file list.
        raw_df = raw_df.join(
            F.broadcast(_compute_file_offsets(spark, path)), "file_path"
        )
        raw_df = raw_df.withColumn(
            "record_no", F.col("file_start") + F.col("record_no")
        )
    record = F.substr("value", F.instr("value", _PAGE_START))
    return raw_df.filter(F.col("value").contains(_PAGE_START)).select(
        "record_no", F.concat(record, F.lit(_PAGE_END)).alias("page_xml")
    )


def read_dump_ranges(ranges_df: DataFrame, folder: str) -> DataFrame:
    """Read only the given byte ranges, returning each ``page_xml`` with its range's ``page_ids``.

    A range covers whole bzip2 streams in ``file_name``, from ``stream_offset`` to ``end_offset``
    (or EOF if null). A range that does not start on a stream boundary yields no records.
    """
    spark = ranges_df.sparkSession
    folder = storage.qualified(spark, folder)

    def decompress_ranges(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for row in batch.to_pylist()):
            filesystem, path = resolve_filesystem(f"{folder}/{row['file_name']}")
            with filesystem.open_input_file(path) as file:
                for records in _iter_record_batches(
                    file, row["stream_offset"], row["end_offset"]
                ):
                    page_ids = pa.repeat(pa.scalar(row["page_ids"]), len(records))
                    yield pa.record_batch({"page_ids": page_ids, "page_xml": records})

    num_partitions = max(
        spark.sparkContext.defaultParallelism, get_shuffle_partitions(spark)
    )
    range_keys = "file_name", "stream_offset"
    sorted_df = ranges_df.repartition(num_partitions, *range_keys).sortWithinPartitions(
        *range_keys
    )
    return sorted_df.mapInArrow(
        decompress_ranges, "page_ids array<bigint>, page_xml string"
    )


def read_dump_index(
    spark: SparkSession, path: str, drop_colon_titles: bool = False
) -> DataFrame:
    """Read an ``offset:id:title`` index file, skipping malformed entries."""
    return parse_index(spark.read.text(path).toDF("line_text"), drop_colon_titles)


def _get_position_in_file() -> Column:
    """Build an increasing position in a file from the split's byte offset and task row index."""
    row_in_task = F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1)
    return F.shiftleft("_metadata.file_block_start", _ROW_BITS) + row_in_task


def _compute_file_offsets(spark: SparkSession, path: str) -> DataFrame:
    """Compute an offset for each file that exceeds all record numbers in the preceding files."""
    files_df = spark.read.load(path, "binaryFile").select(
        "_metadata.file_path", "length"
    )
    preceding_bytes = F.sum("length").over(Window.orderBy("file_path")) - F.col(
        "length"
    )
    return files_df.select(
        "file_path", F.shiftleft(preceding_bytes, _ROW_BITS).alias("file_start")
    )


def _iter_record_batches(
    file: pa.NativeFile, start: int, end: int | None
) -> Iterator[list[str]]:
    """Decompress a byte range and yield its records in batches of bounded size."""
    length = min(end or file.size(), file.size()) - start
    if length <= 0 or file.read_at(len(_BZIP2_MAGIC), start) != _BZIP2_MAGIC:
        return
    remainder = b""
    # An incorrect offset for the next range can truncate this range's last stream.
    with bz2.open(file.get_stream(start, length)) as reader, suppress(EOFError):
        while chunk := reader.read1(_DECOMPRESSED_CHUNK_BYTES):
            *raw_records, remainder = (remainder + chunk).split(_PAGE_END.encode())
            parts = (
                raw.decode(errors="replace").partition(_PAGE_START)
                for raw in raw_records
            )
            if records := [
                tag + content + _PAGE_END for _, tag, content in parts if tag
            ]:
                yield records
