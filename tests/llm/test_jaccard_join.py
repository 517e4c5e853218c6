"""Tests for the Jaccard similarity join against a brute-force all-pairs comparison."""

from __future__ import annotations

import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from pagejury.llm.jaccard_join import JaccardJoin
from pagejury.llm.prefixes import CLASS_BOUNDS, signatures
from tests.helpers import assert_rows_equal, rows
from tests.llm.corpus import (
    assert_preserves_other_columns,
    documents,
    replace_random_words,
    brute_force_connected_components,
    generate_text,
    with_clashing_columns,
)

BASE = generate_text(1, 120)
BOILERPLATE = generate_text(2, 60)
LONG = generate_text(3, 60_000)
TEXTS = [
    *(replace_random_words(BASE, seed, seed % 5) for seed in range(150)),
    *(f"{BOILERPLATE}\n{generate_text(100 + seed, seed % 25)}" for seed in range(90)),
    *(generate_text(500 + seed, 40) for seed in range(20)),
    *(generate_text(4, length) for length in (7, 8, 19, 24, 25)),
    *[LONG, replace_random_words(LONG, 0, 900)],
    *[
        None,
        None,
        "",
        " \n",
        "one two",
        "ONE\ttwo ",
        "one two three",
        "École",
        "école",
        "a\xa0b",
        "a b",
    ],
]
EDGE_CASE_ROWS = [
    (None, BASE),
    (None, "alone"),
    (900, "twice over"),
    (900, "twice over"),
    (5, "other"),
]


def get_shingles(text):
    words = (text or "").encode().lower().split()
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} - {()}


def jaccard(left, right):
    overlap = len(left & right)
    return Fraction(overlap, len(left) + len(right) - overlap) if overlap else 0


@pytest.mark.parametrize(("threshold", "tile_shingles"), [(0.75, 100_000), (0.6, 3000)])
def test_groups_match_brute_force(spark, as_if_large, threshold, tile_shingles):
    records = [*enumerate(TEXTS), *EDGE_CASE_ROWS]
    ids = [doc_id for doc_id, _ in records]
    shingle_sets = [get_shingles(text) for _, text in records]
    min_similarity = Fraction(str(threshold))
    groups = brute_force_connected_components(
        ids, lambda a, b: jaccard(shingle_sets[a], shingle_sets[b]) >= min_similarity
    )
    expected = [
        (doc_id, len(shingles), group_id, n_links, group_id == doc_id)
        for doc_id, shingles, (n_links, group_id) in zip(ids, shingle_sets, groups)
    ]
    docs = with_clashing_columns(documents(spark, records))
    assert_rows_equal(
        JaccardJoin(threshold, tile_shingles=tile_shingles).groups(docs), expected
    )


@pytest.mark.parametrize("threshold", [0.75, 0.6])
def test_components_match_brute_force_with_skewed_buckets(
    spark, as_if_large, threshold
):
    records = [*enumerate(TEXTS), *EDGE_CASE_ROWS]
    ids = [doc_id for doc_id, _ in records]
    shingle_sets = [get_shingles(text) for _, text in records]
    min_similarity = Fraction(str(threshold))
    groups = brute_force_connected_components(
        ids, lambda a, b: jaccard(shingle_sets[a], shingle_sets[b]) >= min_similarity
    )
    expected = [
        (doc_id, len(shingles), group_id, group_id == doc_id)
        for doc_id, shingles, (_, group_id) in zip(ids, shingle_sets, groups)
    ]
    join = JaccardJoin(threshold, tile_shingles=1500, crowd_tiles=2)
    assert_rows_equal(
        join.components(with_clashing_columns(documents(spark, records))), expected
    )


def test_large_cluster_verifies_no_more_tile_pairs_than_tiles(
    spark, as_if_large, monkeypatch
):
    counts, original_verify = [], JaccardJoin._verify

    def verify_spy(self, tiles, tile_pairs, *args):
        counts.append((tiles.count(), tile_pairs.count()))
        return original_verify(self, tiles, tile_pairs, *args)

    monkeypatch.setattr(JaccardJoin, "_verify", verify_spy)
    near_duplicates = documents(
        spark, [(seed, replace_random_words(BASE, seed, 1)) for seed in range(4000)]
    )
    assert rows(
        JaccardJoin(tile_shingles=3000).drop_duplicates(near_duplicates), "doc_id"
    ) == [(0,)]
    n_tiles = counts[0][0]
    assert n_tiles > 400 and sum(n_pairs for _, n_pairs in counts) <= n_tiles


def test_similar_pairs_uses_one_representative_per_shingle_set(spark):
    texts = TEXTS[:40]
    first_ids = {frozenset(get_shingles(text)): texts.index(text) for text in texts}
    expected = [
        (*sorted((first_ids[left], first_ids[right])), float(jaccard(left, right)))
        for left, right in combinations(first_ids, 2)
        if jaccard(left, right) >= 0.75
    ]
    assert_rows_equal(
        JaccardJoin().similar_pairs(documents(spark, enumerate(texts))), expected
    )


def test_drop_duplicates_keeps_one_row_per_group(spark):
    records = [
        (7, BASE),
        (3, replace_random_words(BASE, 1, 1)),
        (8, None),
        (9, None),
        *EDGE_CASE_ROWS,
    ]
    deduped_df = JaccardJoin().drop_duplicates(
        with_clashing_columns(documents(spark, records))
    )
    assert_rows_equal(
        deduped_df.select("doc_id"), [(3,), (8,), (9,), (None,), (900,), (5,)]
    )
    assert_preserves_other_columns(deduped_df)


def test_empty_input_returns_no_rows(spark):
    assert rows(JaccardJoin().groups(documents(spark, []))) == []


@pytest.mark.parametrize("threshold", [Fraction(3, 4), Fraction(1, 2), Fraction(1)])
def test_sets_at_the_threshold_share_a_signature(threshold):
    rng = random.Random(0)
    for _ in range(1500):
        overlap = rng.choice([1, 3, 6, 12, 24, 47, 48, 200])
        n_unshared = int(overlap / threshold) - overlap
        split = rng.choice([0, rng.randint(0, n_unshared)])
        classes = rng.choice([[2, *CLASS_BOUNDS], CLASS_BOUNDS, CLASS_BOUNDS[1:]])
        counts = {rng.getrandbits(64): rng.choice(classes) + 1 for _ in range(overlap)}
        counts |= {
            rng.getrandbits(64): rng.choice([1, *classes]) for _ in range(n_unshared)
        }
        tokens = list(counts)
        token_sets = sorted(tokens[: overlap + split]), sorted(
            tokens[:overlap] + tokens[overlap + split :]
        )
        left, right = (
            signatures(
                np.array(token_set, np.uint64),
                np.array([counts[t] for t in token_set]),
                threshold,
            )
            for token_set in token_sets
        )
        assert set(left.tolist()) & set(right.tolist())


def test_single_shared_frequent_token_yields_no_shared_signature():
    tokens = (
        np.random.default_rng(0).integers(10, 2**63, size=(2, 127)).astype(np.uint64)
    )
    left, right = np.sort(np.column_stack([tokens, np.ones(2, np.uint64)]))

    def count_shared_signatures(frequency):
        signature_sets = (
            signatures(token_set, np.full(128, frequency), Fraction(3, 4))
            for token_set in (left, right)
        )
        return len(np.intersect1d(*signature_sets))

    assert count_shared_signatures(2) > 0
    assert [count_shared_signatures(frequency) for frequency in CLASS_BOUNDS] == [0, 0]
