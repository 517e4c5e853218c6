"""Compute the corpus-wide frequency of each fingerprint in each text.

An explode, count and join would shuffle one row per fingerprint three times. Instead, texts are
hash-partitioned into blocks, and the hash range is split into the same number of buckets. Each
block sends each bucket one packed row of distinct fingerprints and partial counts, and receives
the totals in the same order. Even a very frequent fingerprint is shuffled only once per block.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from pagejury.llm.arrays import (
    pack_binary,
    iter_rows,
    run_bounds,
    to_batch,
    unpack_binary,
)
from pagejury.llm.frames import block_count, hash_block_id, group_by_block
from pagejury.operators.skew import skew_join
from pagejury.scratch import pin

BLOCK_BYTES = 8 << 20

# Per-row overhead on top of the text size; this limits the number of rows per block.
_ROW_BYTES = 32


@dataclass(frozen=True)
class FingerprintCounter:
    """Counts fingerprints across a corpus and builds per-text results from the counts.

    ``fingerprints(text)`` returns 64-bit hashes. ``describe(text, fingerprints, counts)`` returns
    zero or more rows matching ``schema``. With ``code_type=np.uint32``, only half of each hash is
    shuffled; collisions inflate about one count in a few thousand, equally for all texts.
    """

    fingerprints: Callable[[bytes], np.ndarray]
    describe: Callable[[bytes, np.ndarray, np.ndarray], Iterable[tuple]]
    schema: pa.Schema
    code_type: type = np.uint64

    def run(self, texts_df: DataFrame, weight: Column | None = None) -> DataFrame:
        """Return the ``describe`` rows for each binary ``text``, with the input row's ``key``.

        Blocks are sized to ``BLOCK_BYTES`` of ``weight``, which defaults to the text length.
        Rows with equal keys must have equal texts. If one row's duplicates would exceed the block
        size, rows are deduplicated before counting and the results are joined back.
        """
        weight = F.sum(
            (F.octet_length("text") if weight is None else weight) + _ROW_BYTES
        )
        copy_count = F.count("*").alias("copies")
        key_stats_df = texts_df.groupBy(F.xxhash64("key")).agg(
            copy_count, weight.alias("weight")
        )
        is_hot_key = (F.col("copies") > 1) & (F.col("weight") > BLOCK_BYTES)
        total_weight, needs_dedup = key_stats_df.agg(
            F.sum("weight"), F.bool_or(is_hot_key)
        ).first()
        if not needs_dedup:
            return self._described(
                texts_df.withColumn("copies", F.lit(1)), total_weight or 0
            )
        deduped_df = pin(texts_df.groupBy("key", "text").agg(copy_count))
        results_df = pin(self._described(deduped_df, deduped_df.agg(weight).first()[0]))
        keys_df = texts_df.select("key", F.spark_partition_id().alias("origin"))
        counts_df = deduped_df.selectExpr("key", "copies AS count")
        return skew_join(
            keys_df, results_df, ["key"], "origin", key_counts=counts_df
        ).drop("origin")

    def _described(self, df: DataFrame, total_weight: float) -> DataFrame:
        """Count fingerprints, weighting each row by ``copies``, and apply ``describe``."""
        fingerprints = self.fingerprints
        code_type = self.code_type
        describe_args = fingerprints, self.describe, self.schema
        num_blocks = block_count(df.sparkSession, total_weight, BLOCK_BYTES)
        blocks_df = df.select(
            hash_block_id(num_blocks, "key").alias("block"), "key", "text", "copies"
        )
        blocks = group_by_block(blocks_df, "block")
        partial_counts_df = blocks.applyInArrow(
            lambda block: _release_unused_memory(
                _count_block_fingerprints(block, fingerprints, code_type, num_blocks)
            ),
            "bucket int, block int, codes binary, counts binary",
        )
        total_counts_df = group_by_block(partial_counts_df, "bucket").applyInArrow(
            lambda bucket: _release_unused_memory(
                _sum_bucket_counts(bucket, code_type)
            ),
            "bucket int, block int, counts binary",
        )
        return blocks.cogroup(group_by_block(total_counts_df, "block")).applyInArrow(
            lambda block, totals: _release_unused_memory(
                _conclude(block, totals, *describe_args)
            ),
            StructType([df.schema["key"], *from_arrow_schema(self.schema)]),
        )


def _count_block_fingerprints(
    block: pa.Table, fingerprints: Callable, code_type: type, num_buckets: int
) -> pa.Table:
    text_counts = Counter()
    for text, count in iter_rows(block.select(["text", "copies"]).to_batches()):
        text_counts[text] += count
    hashes_per_text = [fingerprints(text) for text in text_counts]
    unique_hashes, counts = np.unique(
        np.concatenate(hashes_per_text), return_counts=True
    )
    for hashes, count in zip(hashes_per_text, text_counts.values(), strict=True):
        if count > 1:
            np.add.at(counts, np.searchsorted(unique_hashes, hashes), count - 1)
    buckets = ((unique_hashes >> 32) * num_buckets >> 32).astype(np.int32)
    offsets = run_bounds(buckets)
    return pa.table(
        {
            "bucket": buckets[offsets[:-1]],
            "block": pa.repeat(block["block"][0], len(offsets) - 1),
            "codes": pack_binary(unique_hashes.astype(code_type), offsets),
            "counts": pack_binary(_clip_to_uint32(counts), offsets),
        }
    )


def _sum_bucket_counts(bucket: pa.Table, code_type: type) -> pa.Table:
    codes, offsets = unpack_binary(bucket["codes"], code_type)
    counts, _ = unpack_binary(bucket["counts"], np.uint32)
    inverse = np.unique_inverse(codes).inverse_indices
    totals = _clip_to_uint32(np.bincount(inverse, counts))
    partition_keys = bucket.select(["bucket", "block"])
    return partition_keys.append_column("counts", pack_binary(totals[inverse], offsets))


def _conclude(
    block: pa.Table,
    answers: pa.Table,
    fingerprints: Callable,
    describe: Callable,
    schema: pa.Schema,
) -> pa.Table:
    texts = block["text"].to_pylist()
    hashes_by_text = {text: fingerprints(text) for text in dict.fromkeys(texts)}
    _, inverse = np.unique(
        np.concatenate(list(hashes_by_text.values())), return_inverse=True
    )
    totals, _ = unpack_binary(answers.sort_by("bucket")["counts"], np.uint32)
    counts = np.split(
        totals[inverse], np.cumsum([len(hashes) for hashes in hashes_by_text.values()])
    )
    rows_by_text = {
        text: list(describe(text, hashes, hash_counts))
        for (text, hashes), hash_counts in zip(hashes_by_text.items(), counts)
    }
    key_indices = np.repeat(
        np.arange(len(texts)), [len(rows_by_text[text]) for text in texts]
    )
    batch = to_batch([row for text in texts for row in rows_by_text[text]], schema)
    return pa.table(batch).add_column(
        0, block.schema.field("key"), block["key"].take(key_indices)
    )


def _clip_to_uint32(counts: np.ndarray) -> np.ndarray:
    return counts.clip(max=2**32 - 1).astype(np.uint32)


def _release_unused_memory(result: pa.Table) -> pa.Table:
    """Release freed memory to the OS so a reused worker does not hold it through later stages.

    NumPy shares its allocator with Arrow's system pool.
    """
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()
    return result
