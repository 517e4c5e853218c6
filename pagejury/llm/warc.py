"""Indexed WARC archives that support random access without a full scan.

Executors write the files and emit the offset, length, URL and digest of every record. The index is
a Parquet table, so records are selected with ordinary filters and joins. Reads sort the selected
entries by file and offset and coalesce nearby byte ranges into a single request.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from itertools import chain, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.taskcontext import TaskContext

from pagejury.llm.arrays import chunk_by_size, iter_rows, to_batch
from pagejury.llm.frames import block_count, utf8_bytes
from pagejury.llm.warc_records import Capture, Record, RecordWriter, parse_record
from pagejury.operators.skew import skew_join
from pagejury.scratch import pin, short_lived_scratch
from pagejury.sources.files import resolve_filesystem

MIN_REVISIT_BYTES = 1000
FILE_BYTES = 1 << 28
READ_BYTES = 1 << 22
GAP_BYTES = 1 << 16

_RECORDS_PER_TASK = 20_000
_INDEX_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
        "url": pa.string(),
        "payload_digest": pa.string(),
        "page_id": pa.int64(),
        "record_type": pa.string(),
    }
)
_RECORDS_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "record_type": pa.string(),
        "refers_to": pa.int64(),
        "payload_digest": pa.string(),
        "payload": pa.binary(),
    }
)


@dataclass(frozen=True)
class WarcArchive:
    """``.warc.gz`` files and their index, stored in a ``folder`` accessible to all executors.

    The index is committed last and is the source of truth for which files belong to the archive.
    """

    spark: SparkSession
    folder: str

    def write(
        self,
        pages: DataFrame,
        revisit_from_bytes: int = MIN_REVISIT_BYTES,
        captured_at: datetime | None = None,
        file_bytes: int = FILE_BYTES,
        compression_level: int = 1,
    ) -> DataFrame:
        """Write one record per row of ``page_id``, ``url`` and ``html``, and return the index.

        Payloads of at least ``revisit_from_bytes`` are deduplicated: the row with the highest id is
        written as a response and the rest as revisits. Null ids sort lowest, and rows tied for the
        highest id are all responses. Null html is treated as empty, a missing URL becomes
        ``about:blank``, and spaces and control characters in URLs are percent-encoded. Fails if the
        folder already contains an index.
        """
        date = (
            f"{(captured_at or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
        )
        writer = _RollingFileWriter(
            self.folder, RecordWriter(date, compression_level), file_bytes
        )
        captures = pages.select("page_id", "url", utf8_bytes("html").alias("payload"))
        captures = captures.withColumn("digest", F.sha1("payload"))
        is_large = F.length("payload") >= revisit_from_bytes
        latest = F.max(F.when(is_large, F.struct("page_id", "url"))).alias("latest")
        duplicates = captures.groupBy("digest").agg(latest, F.count("*").alias("count"))
        is_earlier = ~F.col("page_id").eqNullSafe(F.col("latest.page_id"))
        with short_lived_scratch():
            duplicates = pin(duplicates.where("count > 1"))
            records = skew_join(
                captures,
                duplicates,
                ["digest"],
                "page_id",
                "left",
                key_counts=duplicates,
            )
            original = F.when(is_earlier, F.col("latest")).alias("original")
            records = records.select("page_id", "url", "digest", "payload", original)
            index = records.mapInArrow(writer.write, from_arrow_schema(_INDEX_SCHEMA))
            index.write.parquet(f"{self.folder}/index")
        return self.index()

    def index(self) -> DataFrame:
        """Return each record's file, offset, length, URL, payload digest, page id and type."""
        return self.spark.read.schema(from_arrow_schema(_INDEX_SCHEMA)).parquet(
            f"{self.folder}/index"
        )

    def responses_for(self, entries: DataFrame) -> DataFrame:
        """Return the index entries of the responses that contain the payloads of ``entries``."""
        responses = self.index().where("record_type = 'response'")
        return responses.join(
            entries.select("payload_digest").distinct(), "payload_digest", "semi"
        )

    def read(self, entries: DataFrame, gap_bytes: int = GAP_BYTES) -> DataFrame:
        """Read the records for index ``entries``, coalescing ranges up to ``gap_bytes`` apart."""
        folder = self.folder

        def read_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            records = _read_ranges(folder, iter_rows(batches), gap_bytes)
            for chunk in chunk_by_size(
                records, lambda rec: len(rec.payload or rec.url), READ_BYTES
            ):
                yield to_batch(chunk, _RECORDS_SCHEMA)

        ranges = entries.select("file", "offset", "length")
        num_partitions = block_count(self.spark, ranges.count(), _RECORDS_PER_TASK)
        partitioned = ranges.repartitionByRange(num_partitions, "file", "offset")
        sorted_ranges = partitioned.sortWithinPartitions("file", "offset")
        return sorted_ranges.mapInArrow(
            read_partition, from_arrow_schema(_RECORDS_SCHEMA)
        )

    def audit(self) -> DataFrame:
        """Compute every record's payload size and digest, resolving revisits to their responses.

        ``payload_bytes`` and ``payload_digest`` are null for a revisit whose response is missing.
        """
        with_sizes = self.read(self.index()).withColumns(
            {
                "stated": F.col("payload_digest"),
                "payload_bytes": F.length("payload").cast("long"),
            }
        )
        records = pin(
            with_sizes.withColumn("payload_digest", F.sha1("payload")).drop("payload")
        )
        responses = records.where("record_type = 'response'")
        originals = responses.selectExpr(
            "page_id AS refers_to",
            "payload_digest AS stated",
            "payload_digest",
            "payload_bytes",
        ).distinct()
        revisits = records.where("record_type = 'revisit'").drop(
            "payload_digest", "payload_bytes"
        )
        resolved = skew_join(
            revisits, originals, ["refers_to", "stated"], "page_id", "left"
        )
        return responses.unionByName(resolved).drop("stated")


def coalesce_ranges(
    ranges: Iterable[tuple[int, int]], gap_bytes: int, read_bytes: int = READ_BYTES
) -> Iterator[list[tuple[int, int]]]:
    """Group sorted ``(start, end)`` ranges into reads of at most ``read_bytes``.

    A single range that exceeds the limit gets its own read.
    """
    group = []
    for start, end in ranges:
        if group and (
            start - group[-1][1] > gap_bytes or end - group[0][0] > read_bytes
        ):
            yield group
            group = []
        group.append((start, end))
    if group:
        yield group


def _read_ranges(
    folder: str, entries: Iterable[tuple[str, int, int]], gap_bytes: int
) -> Iterator[Record]:
    for file_name, file_entries in groupby(entries, itemgetter(0)):
        fs, path = resolve_filesystem(f"{folder}/{file_name}")
        with fs.open_input_file(path) as file:
            ranges = ((offset, offset + length) for _, offset, length in file_entries)
            for group in coalesce_ranges(ranges, gap_bytes):
                base, limit = group[0][0], group[-1][1]
                data = file.read_at(limit - base, base)
                yield from (
                    parse_record(data[start - base : end - base])
                    for start, end in group
                )


@dataclass(frozen=True)
class _RollingFileWriter:
    """Writes one task's records, rolling over to a new file at about ``file_bytes``."""

    folder: str
    records: RecordWriter
    file_bytes: int

    def write(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = iter_rows(batches)
        for first_row in rows:
            yield to_batch(self._write_file(chain([first_row], rows)), _INDEX_SCHEMA)

    def _write_file(self, rows: Iterator[tuple]) -> list[tuple]:
        """Write one WARC file and return its index entries.

        File names are unique per task attempt, and a file stays hidden until it is fully written.
        """
        file_name = f"{TaskContext.get().partitionId():05d}-{uuid.uuid4().hex}.warc.gz"
        fs, folder = resolve_filesystem(self.folder)
        fs.create_dir(folder)
        entries = []
        with fs.open_output_stream(f"{folder}/.{file_name}", None, READ_BYTES) as file:
            offset = file.write(self.records.warcinfo())
            for page_id, url, digest, payload, original in rows:
                capture = Capture(page_id, url, digest)
                if original is None:
                    record_type, record = "response", self.records.response(
                        capture, payload
                    )
                else:
                    original = Capture(**original, digest=digest)
                    record_type, record = "revisit", self.records.revisit(
                        capture, len(payload), original
                    )
                entries.append(
                    (
                        file_name,
                        offset,
                        len(record),
                        capture.target,
                        digest,
                        page_id,
                        record_type,
                    )
                )
                offset += file.write(record)
                if offset >= self.file_bytes:
                    break
        fs.move(f"{folder}/.{file_name}", f"{folder}/{file_name}")
        return entries
