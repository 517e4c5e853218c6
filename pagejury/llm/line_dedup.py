"""Corpus-wide line deduplication, by exact match or bounded edit distance.

Lines within k edits of each other become equal when up to k characters are deleted from each. All
such deletion variants are hashed, lines are joined on those hashes, the edit distance is verified,
and the earliest line is kept.

A line has about as many variants as characters, so two lossless pruning steps run first. Exact
duplicates are collapsed into one line. Then, since k edits leave at least one of k + 1 segments
unchanged, a line that shares no segment with another line of similar length cannot have a
near-duplicate and needs no variants.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import batched, groupby
from operator import itemgetter
from os.path import commonprefix

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from pagejury.llm.arrays import (
    HASH_BASE,
    concatenated_ranges,
    iter_rows,
    sorted_distinct,
)
from pagejury.llm.corpus_counts import FingerprintCounter
from pagejury.llm.frames import row_key, unique_column_name, utf8_bytes, join_results
from pagejury.operators.skew import skew_join
from pagejury.scratch import pin, short_lived_scratch

_CANDIDATES_SCHEMA = pa.schema(
    {"line_no": pa.int32(), "digest": pa.binary(), "line": pa.binary()}
)
_VARIANTS_SCHEMA = pa.schema({"variant": pa.int64(), "line": pa.binary()})
_BYTES_PER_VARIANT = 8
_ROWS_PER_BATCH = 10_000


@dataclass(frozen=True)
class LineDedup:
    """Removes a line if any earlier line, kept or not, is within ``max_edits`` character edits.

    Texts are split on line feeds, and lines are stripped of surrounding whitespace for comparison.
    Blank lines are always kept, and lines shorter than ``min_length`` only match exactly. Lines
    are ordered by document id (nulls last), text hash and line number. Rows with the same id and
    text count as one document and all get the same result. The cost per line grows as its length
    to the power of ``max_edits``.
    """

    max_edits: int = 1
    min_length: int = 10
    id_col: str = "doc_id"
    text_col: str = "text"

    def __post_init__(self) -> None:
        if not 0 <= self.max_edits < self.min_length:
            raise ValueError("max_edits must be at least 0 and less than min_length")

    def annotate(self, docs: DataFrame) -> DataFrame:
        """Add ``removed_lines`` (zero-based numbers) and ``kept_text``; null text stays null."""

        def build_columns(result: Column) -> dict[str, Column]:
            line_numbers = F.coalesce(result["lines"], F.array())
            return {
                "removed_lines": line_numbers,
                "kept_text": self._without(result["lines"]),
            }

        return join_results(docs, self._key, self._removals(docs), build_columns)

    def apply(self, docs: DataFrame) -> DataFrame:
        """Remove duplicate lines from each text and drop rows that become blank as a result."""
        modified_col = unique_column_name(docs, "emptied")

        def build_columns(result: Column) -> dict[str, Column]:
            return {
                self.text_col: self._without(result["lines"]),
                modified_col: result.isNotNull(),
            }

        deduped = join_results(docs, self._key, self._removals(docs), build_columns)
        return deduped.filter(
            ~F.col(modified_col) | F.col(self.text_col).rlike(r"\S")
        ).drop(modified_col)

    @property
    def _key(self) -> Column:
        return row_key(self.id_col, self.text_col)

    def _without(self, removed_lines: Column) -> Column:
        def join_remaining_lines(lines: Column) -> Column:
            kept_indices = F.array_except(
                F.sequence(F.lit(0), F.size(lines) - 1), removed_lines
            )
            return F.array_join(
                F.transform(kept_indices, lambda line_no: lines[line_no]), "\n"
            )

        # Wrap the split in a single-element array so that it is evaluated only once.
        deduped_text = F.transform(
            F.array(F.split(self.text_col, "\n")), join_remaining_lines
        )[0]
        return F.when(removed_lines.isNull(), F.col(self.text_col)).otherwise(
            deduped_text
        )

    def _removals(self, docs: DataFrame) -> DataFrame:
        """Return the line numbers to remove, as ``lines``, for each affected document."""
        texts = docs.select(
            self._key.alias("key"), utf8_bytes(self.text_col).alias("text")
        )
        sort_key = F.struct(F.isnull("key.id").alias("nameless"), "key", "line_no")
        prefilter = _CandidateFilter(self.max_edits, self.min_length)
        with short_lived_scratch() as persist_result:
            candidates = pin(
                FingerprintCounter(
                    prefilter.keys, prefilter.suspects, _CANDIDATES_SCHEMA
                ).run(texts)
            )
            agg_exprs = F.min(sort_key).alias("first"), F.first("line").alias("line")
            lines = pin(
                candidates.groupBy("digest").agg(
                    *agg_exprs, F.count("*").alias("count")
                )
            )
            near_duplicates = self._near_repeats(lines).withColumn(
                "is_echo", F.lit(True)
            )
            line_status = lines.select("digest", "first").join(
                near_duplicates, "digest", "left"
            )
            flagged = skew_join(
                candidates.drop("line"),
                line_status,
                ["digest"],
                "key",
                key_counts=lines,
            )
            duplicates = flagged.filter(F.col("is_echo") | (sort_key != F.col("first")))
            line_numbers = F.sort_array(F.collect_set("line_no"))
            return persist_result(
                duplicates.groupBy("key").agg(line_numbers.alias("lines"))
            )

    def _near_repeats(self, lines: DataFrame) -> DataFrame:
        """Return the digests of distinct lines within ``max_edits`` of an earlier line."""
        max_edits = self.max_edits

        def hash_variants(line: bytes) -> np.ndarray:
            return deletion_variants(line.decode(), max_edits)

        def select_shared_variants(
            line: bytes, hashes: np.ndarray, counts: np.ndarray
        ) -> list[tuple]:
            return [
                (variant, line)
                for variant in hashes[counts > 1].view(np.int64).tolist()
            ]

        def verify_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for digests in batched(
                _find_later_near_duplicates(iter_rows(batches), max_edits),
                _ROWS_PER_BATCH,
            ):
                yield pa.record_batch({"digest": digests})

        candidates = lines.filter("line IS NOT NULL").select(
            F.struct("first", "digest").alias("key"), F.col("line").alias("text")
        )
        estimated_bytes = _BYTES_PER_VARIANT * F.pow(F.octet_length("text"), max_edits)
        matches = FingerprintCounter(
            hash_variants, select_shared_variants, _VARIANTS_SCHEMA
        ).run(candidates, estimated_bytes)
        sorted_matches = matches.repartition("variant").sortWithinPartitions(
            "variant", "key"
        )
        rows = sorted_matches.select("variant", "line", "key.digest")
        return rows.mapInArrow(verify_batches, "digest binary").distinct()


@dataclass(frozen=True)
class _CandidateFilter:
    """Finds lines that are exact duplicates or share a segment with another line."""

    max_edits: int
    min_length: int

    @cached_property
    def _segments(self) -> list[tuple[int, int, int]]:
        """Possible alignments with a near-duplicate of equal or shorter length.

        Each is a tuple of (length difference, index of the unchanged segment, segment shift).
        """
        edits = self.max_edits
        return [
            (length_diff, segment, shift)
            for length_diff in range(edits + 1)
            for segment in range(edits + 1)
            for shift in range(-segment, segment + 1)
            if abs(length_diff - shift) <= edits - segment
        ]

    def keys(self, text: bytes) -> np.ndarray:
        """Return each line's full hash, followed by one hash per entry of ``_segments``."""
        n_segments, keys = self.max_edits + 1, []
        for _, line in _numbered_lines(text):
            keys.append(xxh3_64_intdigest(line))
            if len(line) < self.min_length:
                keys.extend(
                    xxh3_64_intdigest(line, ~seed)
                    for seed in range(len(self._segments))
                )
                continue
            for length_diff, segment, shift in self._segments:
                length = len(line) - length_diff
                start = segment * length // n_segments
                end = (segment + 1) * length // n_segments
                seed = length * n_segments + segment
                keys.append(xxh3_64_intdigest(line[start + shift : end + shift], seed))
        return np.array(keys, np.uint64)

    def suspects(
        self, text: bytes, _: np.ndarray, counts: np.ndarray
    ) -> Iterator[tuple]:
        """Yield candidate duplicate lines, including the text only for possible near-duplicates."""
        counts = counts.reshape(-1, 1 + len(self._segments)).tolist()
        for (line_no, line), (line_count, *segment_counts) in zip(
            _numbered_lines(text), counts, strict=True
        ):
            if max(segment_counts) > 1:
                may_have_near_duplicate = max(segment_counts) > line_count
                yield line_no, xxh3_128_digest(line), (
                    line.encode() if may_have_near_duplicate else None
                )


def deletion_variants(line: str, max_deletions: int) -> np.ndarray:
    """Return the distinct hashes of ``line`` with up to ``max_deletions`` characters deleted.

    The hash is polynomial, so each substring between deletions is a difference of prefix sums,
    shifted left by dividing by the base once per preceding deletion.
    """
    char_codes = np.frombuffer(line.encode("utf-32-le"), np.uint32) + np.uint64(1)
    prefix_sums = np.zeros(len(line) + 1, np.uint64)
    np.cumsum(
        char_codes * np.cumprod(np.full(len(line), HASH_BASE, np.uint64)),
        out=prefix_sums[1:],
    )
    starts = np.zeros(1, int)
    partial_hashes = prefix_sums[:1]
    variants = []
    for deletions in range(max_deletions + 1):
        shift = np.uint64(pow(HASH_BASE, -deletions, 2**64))
        partial_hashes = partial_hashes - prefix_sums[starts] * shift
        variants.append(partial_hashes + prefix_sums[-1:] * shift)
        if deletions < max_deletions:
            deleted = concatenated_ranges(starts, len(line))
            partial_hashes = (
                np.repeat(partial_hashes, len(line) - starts)
                + prefix_sums[deleted] * shift
            )
            starts = deleted + 1
    return sorted_distinct(np.concatenate(variants))


def within_edits(left: str, right: str, max_edits: int) -> bool:
    """Return whether the Levenshtein distance is at most ``max_edits``."""
    if max_edits == 0 or abs(len(left) - len(right)) > max_edits:
        return left == right
    prefix_length = len(commonprefix([left, right]))
    left = left[prefix_length:]
    right = right[prefix_length:]
    suffix_pairs = (left[1:], right[1:]), (left[1:], right), (left, right[1:])
    return any(within_edits(*pair, max_edits - 1) for pair in suffix_pairs)


def _numbered_lines(text: bytes) -> list[tuple[int, str]]:
    lines = enumerate(map(bytes.strip, text.split(b"\n")))
    return [(line_no, line.decode(errors="replace")) for line_no, line in lines if line]


def _find_later_near_duplicates(
    rows: Iterable[tuple[int, bytes, bytes]], max_edits: int
) -> Iterator[bytes]:
    """Yield the digests of lines within ``max_edits`` of an earlier line with the same variant.

    The lines that share a variant are distinct, so group size does not grow with the corpus.
    """
    for _, group in groupby(rows, itemgetter(0)):
        seen_lines = []
        for _, encoded, digest in group:
            line = encoded.decode()
            if any(within_edits(line, other, max_edits) for other in seen_lines):
                yield digest
            seen_lines.append(line)
