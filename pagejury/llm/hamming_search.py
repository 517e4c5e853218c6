"""Exact nearest-neighbour search on binary codes using multi-index hashing (Norouzi et al. 2012).

Each code is split into m segments, each with its own hash table. The search probes the tables in
turn at an increasing radius. After r + 1 probes every code within Hamming distance r has been seen,
so the search stops as soon as k verified codes are within r.

Codes are hash-partitioned into shards and queries into blocks, both of bounded size. Each task
searches one shard for one block of queries, and the top k results from each shard are merged.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from pagejury.llm.arrays import concatenated_ranges, to_batch
from pagejury.llm.frames import block_count, hash_block_id, group_by_block
from pagejury.scratch import pin

SHARD_ROWS = 500_000
BLOCK_QUERIES = 20_000

_MIN_SEGMENT_WIDTH = 4
_HITS_SCHEMA = pa.schema(
    {
        "query_id": pa.int64(),
        "code": pa.binary(),
        "neighbour_id": pa.int64(),
        "distance": pa.int32(),
    }
)


def sign_code(vector: Column) -> Column:
    """Quantize a vector to one bit per component, set if the component is positive.

    Return null if the vector is null, empty, or contains a null or NaN.
    """

    def encode_hex_byte(start: Column) -> Column:
        bits = (
            F.when(F.get(vector, start + bit) > 0, 128 >> bit).otherwise(0)
            for bit in range(8)
        )
        return F.lpad(F.hex(sum(bits)), 2, "0")

    is_valid = (F.size(vector) > 0) & F.forall(
        vector, lambda x: x.isNotNull() & ~F.isnan(x)
    )
    starts = F.sequence(F.lit(0), F.size(vector) - 1, F.lit(8))
    return F.when(
        is_valid, F.unhex(F.array_join(F.transform(starts, encode_hex_byte), ""))
    )


def nearest_codes(
    queries_df: DataFrame,
    corpus_df: DataFrame,
    k: int = 10,
    id_col: str = "vec_id",
    code_col: str = "code",
    shard_rows: int = SHARD_ROWS,
    block_queries: int = BLOCK_QUERIES,
) -> DataFrame:
    """Find the ``k`` nearest corpus rows for each query by Hamming distance.

    The output columns are ``query_id``, ``rank`` (1-based), ``neighbour_id`` and ``distance``.
    Ties are broken by lowest id, and a query that is in the corpus matches itself. Only codes of
    equal length are compared. Both inputs are deduplicated, and rows without an id or a code are
    dropped.
    """
    queries_df, corpus_df = (
        pin(
            df.select(
                F.col(id_col).cast("long").alias("id"), F.col(code_col).alias("code")
            )
        )
        for df in (queries_df, corpus_df)
    )
    num_shards = block_count(corpus_df.sparkSession, corpus_df.count(), shard_rows)
    num_blocks = max(1, math.ceil(queries_df.count() / block_queries))

    def replicate_to_tasks(
        df: DataFrame, first_task: Column, num_tasks: int, step: int
    ) -> GroupedData:
        task_ids = F.sequence(
            first_task, first_task + (num_tasks - 1) * step, F.lit(step)
        )
        valid_df = df.where("id IS NOT NULL AND length(code) > 0").distinct()
        return group_by_block(valid_df.withColumn("task", F.explode(task_ids)), "task")

    hits_df = (
        replicate_to_tasks(
            queries_df, hash_block_id(num_blocks, "id"), num_shards, num_blocks
        )
        .cogroup(
            replicate_to_tasks(
                corpus_df, hash_block_id(num_shards, "id") * num_blocks, num_blocks, 1
            )
        )
        .applyInArrow(
            lambda block, shard: _search(block, shard, k),
            from_arrow_schema(_HITS_SCHEMA),
        )
    )
    rank_window = Window.partitionBy("query_id", "code").orderBy(
        "distance", "neighbour_id"
    )
    ranked_df = hits_df.withColumn("rank", F.row_number().over(rank_window))
    return ranked_df.where(F.col("rank") <= k).select(
        "query_id", "rank", "neighbour_id", "distance"
    )


class MultiIndex:
    """Per-segment hash tables over equal-length codes. Duplicate codes are indexed once."""

    def __init__(self, rows: Iterable[tuple[int, bytes]]) -> None:
        ids_by_code = defaultdict(list)
        for row_id, code in sorted(rows):
            ids_by_code[code].append(row_id)
        self._holders = list(ids_by_code.values())
        self._copies = np.array([len(ids) for ids in self._holders])
        self._codes = np.frombuffer(b"".join(ids_by_code), np.uint8).reshape(
            len(ids_by_code), -1
        )
        self._seen = np.zeros(len(ids_by_code), bool)
        self._bits = 8 * self._codes.shape[1]
        # Segments of about log2(n) bits give about one code per bucket.
        num_segments = math.ceil(
            self._bits / max(len(ids_by_code).bit_length(), _MIN_SEGMENT_WIDTH)
        )
        segments = np.array_split(np.arange(self._bits), num_segments)
        self._tables = [_Table(self._codes, segment) for segment in segments]

    def nearest(self, code: bytes, k: int) -> list[tuple[int, int]]:
        """Return ``(distance, id)`` for the ``k`` nearest rows."""
        query = np.frombuffer(code, np.uint8)
        probes = [table.rings(query) for table in self._tables]
        distance_counts = np.zeros(self._bits + 1)
        results = []
        for radius in range(self._bits + 1):
            candidates = next(probes[radius % len(probes)])
            candidates = candidates[~self._seen[candidates]]
            self._seen[candidates] = True
            distances = np.bitwise_count(self._codes[candidates] ^ query).sum(
                axis=1, dtype=int
            )
            results.append((candidates, distances))
            distance_counts += np.bincount(
                distances, self._copies[candidates], len(distance_counts)
            )
            if distance_counts[: radius + 1].sum() >= k:
                break
        candidates, distances = map(np.concatenate, zip(*results))
        self._seen[candidates] = False
        hits = zip(
            candidates[distances <= radius], distances[distances <= radius].tolist()
        )
        return sorted(
            (dist, row_id) for idx, dist in hits for row_id in self._holders[idx][:k]
        )[:k]


class _Table:
    """Hash table of codes, keyed by the bits in ``segment``."""

    def __init__(self, codes: np.ndarray, segment: np.ndarray) -> None:
        self._segment = segment
        keys = self._values(codes)
        all_keys = np.arange(1 << len(segment))
        self._order = np.argsort(keys)
        self._starts = np.append(
            0, np.cumsum(np.bincount(keys, minlength=len(all_keys)))
        )
        popcounts = np.bitwise_count(all_keys)
        self._flips = [
            all_keys[popcounts == radius] for radius in range(len(segment) + 1)
        ]

    def rings(self, query: np.ndarray) -> Iterator[np.ndarray]:
        """Yield indices of codes whose segment differs from the query's by 0, 1, 2, ... bits."""
        query_key = self._values(query)
        for flip_masks in self._flips:
            buckets = flip_masks ^ query_key
            yield self._order[
                concatenated_ranges(self._starts[buckets], self._starts[buckets + 1])
            ]

    def _values(self, codes: np.ndarray) -> np.ndarray:
        bits = (
            codes[..., self._segment // 8] >> (self._segment % 8).astype(np.uint8) & 1
        )
        return bits @ (1 << np.arange(len(self._segment)))


def _search(queries: pa.Table, shard: pa.Table, k: int) -> pa.Table:
    rows_by_length = defaultdict(list)
    for row_id, code in _iter_id_code_pairs(shard):
        rows_by_length[len(code)].append((row_id, code))
    indexes = {length: MultiIndex(rows) for length, rows in rows_by_length.items()}
    hits = [
        (query_id, code, row_id, distance)
        for query_id, code in _iter_id_code_pairs(queries)
        if len(code) in indexes
        for distance, row_id in indexes[len(code)].nearest(code, k)
    ]
    return pa.table(to_batch(hits, _HITS_SCHEMA))


def _iter_id_code_pairs(table: pa.Table) -> Iterator[tuple[int, bytes]]:
    return zip(table["id"].to_pylist(), table["code"].to_pylist(), strict=True)
