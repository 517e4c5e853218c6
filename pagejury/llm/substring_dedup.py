"""Exact deduplication of long byte substrings, using sharded suffix arrays.

1. Each minimum-length window has an *anchor*: its minimizer, the substring with the smallest hash.
   Consecutive windows that share an anchor form a *piece*. Identical windows have the same anchor
   at the same offset, so sharding pieces by anchor loses no matches, and pieces with a unique
   anchor can be skipped.
2. Each shard splits its pieces into multi-byte symbols aligned to the anchor and builds their
   suffix array by external induced sorting, so a shard can be much larger than memory.
3. Suffixes with a long common prefix (LCP) locate the *cores* of duplicate windows, i.e. their
   symbol-aligned middle parts. The bytes flanking each core determine exactly which windows match.

At most two copies of each distinct piece are sorted. If an anchor is still skewed, its pieces are
split again with longer anchors, up to the window size, so shard size does not grow with the
frequency of a passage.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import batched, chain, groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from pagejury.llm.arrays import (
    iter_rows,
    run_bounds,
    to_batch,
    window_hashes,
    window_minima,
)
from pagejury.llm.corpus_counts import FingerprintCounter
from pagejury.llm.frames import (
    block_count,
    rowwise_udf,
    row_key,
    utf8_bytes,
    join_results,
)
from pagejury.llm.induced_sort import sorted_suffixes
from pagejury.llm.spill import SpillContext, without_cycle_collection
from pagejury.operators.skew import skew_join
from pagejury.scratch import pin, create_scratch_folder, short_lived_scratch

# Number of windows processed at a time when computing anchors for long texts.
_CHUNK_SIZE = 1 << 16
_ROWS_PER_BATCH = 20_000
_PIECES_SCHEMA = pa.schema(
    {
        "starts": pa.list_(pa.int32()),
        "digest": pa.binary(),
        "anchor": pa.int64(),
        "anchor_at": pa.int32(),
        "text": pa.binary(),
    }
)
_MATCHES_SCHEMA = pa.schema(
    {"digest": pa.binary(), "start": pa.int32(), "end": pa.int32()}
)
_SPAN_TYPE = pa.struct({"start": pa.int32(), "end": pa.int32()})
_REMOVAL_RESULT_TYPE = pa.struct(
    {"removed_spans": pa.list_(_SPAN_TYPE), "kept_bytes": pa.binary()}
)


@dataclass(frozen=True)
class SubstringDedup:
    """Removes every substring of at least ``min_bytes`` bytes that occurs more than once.

    All occurrences are removed, including overlapping ones and those within a single text. Matches
    never span texts and are computed on the original input. A null text is treated as empty. Ids
    may be null, and duplicate rows match each other. The remaining fields affect only execution:
    the symbol width, the shard size and anchor skew threshold (both in pieces), and the number of
    tuples a queue holds in memory.
    """

    min_bytes: int = 400
    id_col: str = "doc_id"
    text_col: str = "text"
    symbols_per_window: int = 8
    pieces_per_shard: int = 15_000
    pieces_per_anchor: int = 10_000
    queue_capacity: int = 200_000

    def annotate(self, docs: DataFrame) -> DataFrame:
        """Add ``removed_spans`` (maximal duplicate byte ranges) and ``kept_bytes`` (the remainder).

        A range can end inside a multi-byte character, so ``kept_bytes`` may not be valid UTF-8.
        """
        key = row_key(self.id_col, self.text_col)
        text = utf8_bytes(self.text_col)
        with short_lived_scratch() as keep:
            texts = docs.select(key.alias("key"), text.alias("text"))
            duplicates = self._repeats(texts, max(1, self.min_bytes // 4))
            parts = F.collect_set(F.struct("starts", "start", "end")).alias("parts")
            duplicates = keep(duplicates.groupBy("key").agg(parts))

        def build_columns(result: Column) -> dict[str, Column]:
            removal = rowwise_udf(_remove_spans, _REMOVAL_RESULT_TYPE)(
                F.when(result.isNotNull(), text), result["parts"]
            )
            kept_bytes = F.coalesce(removal["kept_bytes"], text)
            return {"removed_spans": removal["removed_spans"], "kept_bytes": kept_bytes}

        return join_results(docs, key, duplicates, build_columns)

    def _repeats(self, texts: DataFrame, anchor_bytes: int) -> DataFrame:
        """Find duplicate ranges, with ``start`` and ``end`` relative to each offset in ``starts``."""
        splitter = _AnchorSplitter(self.min_bytes, anchor_bytes)
        weight = F.octet_length("text") * splitter.spread / 2
        pieces = pin(
            FingerprintCounter(
                splitter.hashes, splitter.shared_pieces, _PIECES_SCHEMA
            ).run(texts, weight)
        )
        distinct_pieces = pin(
            pieces.groupBy("digest").agg(
                F.count("*").alias("count"),
                F.least(F.sum(F.size("starts")), F.lit(2)).cast("int").alias("copies"),
                *(
                    F.first(name).alias(name)
                    for name in ("anchor", "anchor_at", "text")
                ),
            )
        )
        # Any two windows in a piece overlap, so its duplicate windows merge into a single range.
        ranges = self._matches(distinct_pieces, anchor_bytes).groupBy("digest")
        ranges = pin(
            ranges.agg(F.min("start").alias("start"), F.max("end").alias("end"))
        )
        occurrences = pieces.select("key", "starts", "digest")
        return skew_join(
            occurrences, ranges, ["digest"], "key", key_counts=distinct_pieces
        )

    def _matches(self, pieces: DataFrame, anchor_bytes: int) -> DataFrame:
        hot_keys = (
            pieces.groupBy("anchor")
            .count()
            .filter(F.col("count") > self.pieces_per_anchor)
        )
        pieces = pieces.drop("count").withColumn(
            "copy", F.expr("explode(sequence(1, copies))")
        )
        if anchor_bytes == self.min_bytes or hot_keys.isEmpty():
            return self._sort_shards(pieces)
        pieces = pin(
            skew_join(
                pieces, hot_keys, ["anchor"], "digest", "left", key_counts=hot_keys
            )
        )
        skewed = pieces.filter("count IS NOT NULL").selectExpr("digest AS key", "text")
        skewed_ranges = self._repeats(
            skewed, self.min_bytes - (self.min_bytes - anchor_bytes) // 8
        )
        return self._sort_shards(pieces.filter("count IS NULL")).union(
            skewed_ranges.selectExpr(
                "key", "array_min(starts) + start", "array_max(starts) + end"
            )
        )

    def _sort_shards(self, pieces: DataFrame) -> DataFrame:
        spark = pieces.sparkSession
        spill = SpillContext(
            create_scratch_folder(spark, "queues"), self.queue_capacity
        )
        shard = _Shard(
            self.min_bytes, max(1, self.min_bytes // self.symbols_per_window), spill
        )

        def find_matches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            with without_cycle_collection():
                for matches in batched(
                    shard.matches(iter_rows(batches)), _ROWS_PER_BATCH
                ):
                    yield to_batch(matches, _MATCHES_SCHEMA)

        shard_count = block_count(spark, pieces.count(), self.pieces_per_shard)
        sharded = pieces.repartition(shard_count, "anchor").select(
            "digest", "anchor_at", "text"
        )
        return sharded.mapInArrow(find_matches, "digest binary, start int, end int")


@dataclass(frozen=True)
class _AnchorSplitter:
    window: int
    anchor_bytes: int

    @property
    def spread(self) -> float:
        """The replication factor: the approximate number of pieces that contain each byte."""
        return 1 + 2 * self.window / (self.window - self.anchor_bytes + 2)

    def hashes(self, text: bytes) -> np.ndarray:
        """Return the anchor hash of each piece."""
        parts = [hashes for *_, hashes in self._stretches(text)]
        return np.concatenate(parts or [np.zeros(0, np.uint64)])

    def shared_pieces(
        self, text: bytes, _: np.ndarray, counts: np.ndarray
    ) -> Iterator[tuple]:
        """Yield distinct pieces whose anchors occur more than once, as ``_PIECES_SCHEMA`` rows."""
        if counts.max(initial=0) <= 1:
            return
        starts, stops, positions, hashes = (
            np.concatenate(parts)[counts > 1] for parts in zip(*self._stretches(text))
        )
        columns = (
            starts,
            stops + self.window - 1,
            hashes.view(np.int64),
            positions - starts,
        )
        starts_by_piece = defaultdict(list)
        for start, end, anchor, anchor_offset in zip(
            *(column.tolist() for column in columns)
        ):
            starts_by_piece[anchor, anchor_offset, text[start:end]].append(start)
        for (anchor, anchor_offset, piece), piece_starts in starts_by_piece.items():
            yield piece_starts, xxh3_128_digest(piece), anchor, anchor_offset, piece

    def _stretches(self, text: bytes) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield four arrays per chunk, each with one element per piece.

        The arrays hold the first window, end window (exclusive), anchor position and anchor hash.
        """
        data = np.frombuffer(text, np.uint8)
        length = _CHUNK_SIZE + self.window - 1
        position_mask = np.uint64((1 << length.bit_length()) - 1)
        for offset in range(0, len(text) - self.window + 1, _CHUNK_SIZE):
            hashes = window_hashes(data[offset : offset + length], self.anchor_bytes)
            sort_keys = hashes & ~position_mask | np.arange(
                len(hashes), dtype=np.uint64
            )
            minimizers = window_minima(sort_keys, self.window - self.anchor_bytes + 1)
            bounds = run_bounds(minimizers)
            positions = (minimizers[bounds[:-1]] & position_mask).astype(int)
            yield bounds[:-1] + offset, bounds[1:] + offset, positions + offset, hashes[
                positions
            ]


@dataclass(frozen=True)
class _Shard:
    window: int
    symbol_bytes: int
    spill: SpillContext

    @property
    def _middle(self) -> int:
        """The core length: the number of whole symbols every window is guaranteed to contain."""
        return (self.window + 1) // self.symbol_bytes - 1

    def matches(self, pieces: Iterable[tuple[bytes, int, bytes]]) -> Iterator[tuple]:
        """Yield (digest, start, end) of duplicate windows, given (digest, anchor offset, text)."""
        pieces = self.spill.tape(pieces)
        strings = enumerate(
            self._symbols(text, anchor_offset) for _, anchor_offset, text in pieces
        )
        cores = self.spill.sort(
            self._long_matches(sorted_suffixes(strings, self.spill))
        )
        for _, interval in groupby(
            self.spill.sort(self._flanked(cores, pieces)), itemgetter(0)
        ):
            interval = list(interval)
            offsets_by_flanks = self._matching_leads(
                Counter(flanks for *_, flanks in interval)
            )
            for _, digest, start, flanks in interval:
                if offsets := offsets_by_flanks.get(flanks):
                    yield digest, start - max(offsets), start - min(
                        offsets
                    ) + self.window

    def _symbols(self, text: bytes, anchor_offset: int) -> tuple[int, ...]:
        width = self.symbol_bytes
        starts = range(anchor_offset % width, len(text) - width + 1, width)
        return tuple([int.from_bytes(text[start : start + width]) for start in starts])

    def _long_matches(
        self, suffixes: Iterator[tuple]
    ) -> Iterator[tuple[int, int, int]]:
        """Yield (piece id, position, LCP interval id) of suffixes sharing a neighbour's core."""
        core_length, interval_id = self._middle, 0
        for (piece_id, position, prev_lcp), (*_, next_lcp) in pairwise(
            chain(suffixes, [(0,)])
        ):
            interval_id += prev_lcp < core_length
            if prev_lcp >= core_length or next_lcp >= core_length:
                yield piece_id, position, interval_id

    def _flanked(
        self, cores: Iterator[tuple], pieces: Iterable[tuple]
    ) -> Iterator[tuple]:
        """Yield each core's interval id, digest, start and flanking bytes a window may include."""
        width = self.symbol_bytes
        indexed_pieces = enumerate(pieces)
        current_id = -1
        for piece_id, position, interval_id in cores:
            while current_id < piece_id:
                current_id, (digest, anchor_offset, text) = next(indexed_pieces)
            start = anchor_offset % width + position * width
            left = text[max(0, start - width + 1) : start]
            right = text[start + self._middle * width : start + self.window]
            yield interval_id, digest, start, (len(left), left + right)

    def _matching_leads(
        self, counts: Counter
    ) -> dict[tuple[int, bytes], Iterable[int]]:
        """Map the flanks of identical cores to the core's offsets within duplicate windows."""
        flank_size = self.window - self._middle * self.symbol_bytes
        candidates = {
            (split, data): range(max(0, split + flank_size - len(data)), split + 1)
            for split, data in counts
        }
        matches = {
            flanks: candidates[flanks] for flanks, count in counts.items() if count > 1
        }
        if len(matches) < len(counts):
            windows = {
                (split, data): [
                    (offset, data[split - offset : split - offset + flank_size])
                    for offset in offsets
                ]
                for (split, data), offsets in candidates.items()
            }
            window_counts = Counter(chain.from_iterable(windows.values()))
            for flanks in counts.keys() - matches.keys():
                matches[flanks] = [
                    window[0] for window in windows[flanks] if window_counts[window] > 1
                ]
        return matches


def _remove_spans(
    text: bytes | None, parts: list[dict] | None
) -> tuple[list[tuple], bytes | None]:
    if parts is None:
        return [], None
    bounds = []
    ranges = (
        (pos + part["start"], pos + part["end"])
        for part in parts
        for pos in part["starts"]
    )
    for start, end in sorted(ranges):
        if bounds and start <= bounds[-1]:
            bounds[-1] = max(bounds[-1], end)
        else:
            bounds += start, end
    kept_bytes = b"".join(
        text[start:end] for start, end in batched([0, *bounds, len(text)], 2)
    )
    return list(batched(bounds, 2)), kept_bytes
