"""Tests for connected components and corpus-wide counts, which several operators depend on."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pyarrow as pa

from pagejury.llm.arrays import hash_values, window_hashes, window_minima
from pagejury.llm.components import connected_components
from pagejury.llm.corpus_counts import FingerprintCounter
from tests.helpers import assert_rows_equal, create_df, rows
from tests.llm.corpus import generate_text


def test_finds_components_of_paths_stars_and_pairs(spark):
    rng = random.Random(1)
    shuffled_nodes = rng.sample(range(1000, 1300), 300)
    edge_groups = [
        list(zip(range(-50, 250), range(-49, 251))),
        list(zip(shuffled_nodes, shuffled_nodes[1:])),
        [(2999, leaf) for leaf in range(2000, 2400)],
        [(3000, leaf) for leaf in range(3001, 3400)] * 2,
        [(2**62, -(2**62))],
    ]
    edges = [edge for group in edge_groups for edge in group] + [
        (7000, 7000),
        (None, 1),
    ]
    components = [{node for edge in group for node in edge} for group in edge_groups]
    result_df = connected_components(create_df(spark, "a bigint, b bigint", edges))
    assert_rows_equal(
        result_df, [(node, min(nodes)) for nodes in components for node in nodes]
    )


def test_empty_graph_has_no_components(spark):
    assert rows(connected_components(create_df(spark, "a bigint, b bigint", []))) == []


def test_returns_corpus_wide_counts_for_each_text(spark):
    texts = [generate_text(seed % 40, seed % 30, "ab").encode() for seed in range(150)]
    counter = FingerprintCounter(
        lambda text: hash_values(text.split()),
        lambda text, _, counts: zip(text.split(), counts.tolist()),
        pa.schema({"word": pa.binary(), "count": pa.int64()}),
    )
    word_counts = Counter(word for text in texts for word in text.split())
    expected = [
        (key, word, word_counts[word])
        for key, text in enumerate(texts)
        for word in text.split()
    ]
    assert_rows_equal(
        counter.run(create_df(spark, "key bigint, text binary", enumerate(texts))),
        expected,
    )


def test_sliding_window_hashes_and_minima():
    values = np.random.default_rng(0).integers(3, size=3000).astype(np.uint8)
    for width in (1, 2, 5, 8, 11, 4000):
        windows = [
            bytes(values[start : start + width])
            for start in range(len(values) - width + 1)
        ]
        hashes = window_hashes(values, width).tolist()
        assert (
            len(set(windows))
            == len(set(hashes))
            == len(set(zip(windows, hashes, strict=True)))
        )
        assert window_minima(values, width).tolist() == [
            min(window) for window in windows
        ]
