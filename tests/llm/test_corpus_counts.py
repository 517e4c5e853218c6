"""Tests for corpus-wide counts against a Python reference, including heavily duplicated rows."""

from __future__ import annotations

from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from pagejury.llm import corpus_counts
from pagejury.llm.arrays import hash_values
from pagejury.llm.corpus_counts import FingerprintCounter
from pagejury.llm.frames import row_key, utf8_bytes
from pagejury.llm.jaccard_join import JaccardJoin
from pagejury.llm.line_dedup import LineDedup
from pagejury.llm.substring_dedup import SubstringDedup
from tests.helpers import assert_rows_equal
from tests.llm.corpus import documents, replace_random_words, generate_text

BLOCK_BYTES = 2000
COMMON_TEXT = generate_text(0, 100, "ab")
EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    *((id_, generate_text(id_, 20, "ab")) for id_ in range(3, 30)),
    (30, COMMON_TEXT),
]


@pytest.fixture(autouse=True)
def small_blocks(monkeypatch):
    monkeypatch.setattr(corpus_counts, "BLOCK_BYTES", BLOCK_BYTES)


@pytest.mark.parametrize(
    "crowd",
    [
        [(None, COMMON_TEXT)] * 1000,
        [(None, None)] * 1000,
        [(-id_, "") for id_ in range(1000)],
    ],
    ids=["one row", "null rows", "empty texts"],
)
def test_skewed_input_is_counted_in_bounded_blocks(
    spark, as_if_large, monkeypatch, crowd
):
    original_conclude = corpus_counts._conclude

    def conclude_with_size_limit(block, *args):
        if len(block) >= 100:
            raise MemoryError(f"A block of {len(block)} rows")
        return original_conclude(block, *args)

    monkeypatch.setattr(corpus_counts, "_conclude", conclude_with_size_limit)
    counter = FingerprintCounter(
        lambda text: hash_values(text.split()),
        lambda _, __, counts: [(counts.tolist(),)],
        pa.schema({"counts": pa.list_(pa.int64())}),
    )
    key_col = row_key("doc_id", "text").alias("key")
    text_col = utf8_bytes("text").alias("text")
    result_df = counter.run(
        documents(spark, EDGE_CASE_ROWS + crowd).select(key_col, text_col)
    )
    tokenized_docs = [
        (id_, (text or "").split()) for id_, text in EDGE_CASE_ROWS + crowd
    ]
    word_counts = Counter(word for _, words in tokenized_docs for word in words)
    expected = [
        (id_, [word_counts[word] for word in words]) for id_, words in tokenized_docs
    ]
    assert_rows_equal(result_df.select("key.id", "counts"), expected)


def test_returns_result_for_each_duplicate_row(spark):
    docs_df = documents(
        spark, [(2, COMMON_TEXT)] * 20 + [(1, replace_random_words(COMMON_TEXT, 0, 1))]
    )
    groups_df = (
        JaccardJoin().groups(docs_df).select("doc_id", "component_id", "n_links")
    )
    assert_rows_equal(groups_df, [(2, 1, 20)] * 20 + [(1, 1, 20)])
    deduplicated_df = (
        SubstringDedup().annotate(docs_df.filter("doc_id = 2")).select("kept_bytes")
    )
    assert_rows_equal(deduplicated_df, [(b"",)] * 20)
    duplicate_lines_df = documents(spark, [(2, f"{COMMON_TEXT}\n{COMMON_TEXT}!")] * 20)
    assert_rows_equal(
        LineDedup().apply(duplicate_lines_df).select("text"), [(COMMON_TEXT,)] * 20
    )
