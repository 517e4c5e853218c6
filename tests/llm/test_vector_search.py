"""Tests for embedding deduplication and Hamming k-NN search against all-pairs comparison."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from pagejury.llm.clustering import prune_similar_vectors, normalize_rows
from pagejury.llm.embedding_dedup import EmbeddingDedup
from pagejury.llm.hamming_search import MultiIndex, nearest_codes, sign_code
from pagejury.llm.product_grid import ProductGrid
from tests.helpers import assert_rows_equal, create_df, rows
from tests.llm.corpus import brute_force_connected_components, with_clashing_columns

VECTOR_SCHEMA = "vec_id bigint, embedding array<double>"
CODE_SCHEMA = "vec_id bigint, code binary"


def rotate_vectors(vectors, cosine, rng):
    noise = rng.normal(size=vectors.shape)
    orthogonal = normalize_rows(
        noise - vectors * (noise * vectors).sum(axis=1, keepdims=True)
    )
    return cosine * vectors + math.sqrt(1 - cosine**2) * orthogonal


def brute_force_knn(query, records, k):
    def hamming_distance(code):
        return (int.from_bytes(code) ^ int.from_bytes(query)).bit_count()

    return sorted(
        {
            (hamming_distance(code), id_)
            for id_, code in records
            if len(code) == len(query)
        }
    )[:k]


def test_nearest_cells_are_sorted_by_distance():
    vectors = normalize_rows(np.random.default_rng(0).normal(size=(200, 9)))
    grid = ProductGrid.fit(vectors, 6)
    centroids = np.array(
        [np.append(first, second) for first in grid.first for second in grid.second]
    )
    distances = np.linalg.norm(vectors[:, None] - centroids, axis=2)
    assert (grid.nearest_cells(vectors, 36) == distances.argsort(axis=1)).all()


def test_recall_of_pairs_just_above_the_threshold(spark):
    rng = np.random.default_rng(1)
    base_vectors = normalize_rows(rng.normal(size=(3000, 64)))
    vectors = np.concatenate(
        [
            base_vectors,
            rotate_vectors(base_vectors[:2000], 0.901, rng),
            rotate_vectors(base_vectors[2000:], 0.899, rng),
        ]
    )
    df = create_df(spark, VECTOR_SCHEMA, enumerate((3 * vectors).tolist()))
    groups = EmbeddingDedup().groups(df)
    matched = rows(groups.filter("n_links > 0"))
    assert all(
        (n_links, group_id) == (1, id_ % 3000) and group_id < 2000
        for id_, n_links, group_id, _ in matched
    )
    assert len(matched) / 4000 > 0.94
    assert (
        EmbeddingDedup().measure_recall(df, groups, queries=6000) == len(matched) / 4000
    )


def test_skewed_cell_is_sharded_without_losing_links(spark, as_if_large):
    rng = np.random.default_rng(2)
    centroids = normalize_rows(rng.normal(size=(400, 32)))
    dense_cluster = rotate_vectors(np.repeat(centroids[:1], 250, axis=0), 0.99, rng)
    vectors = np.concatenate(
        [
            centroids,
            dense_cluster,
            dense_cluster[:9],
            rotate_vectors(centroids[1:60], 0.995, rng),
        ]
    )
    is_similar = vectors @ vectors.T >= 0.9
    groups = brute_force_connected_components(
        range(len(vectors)), lambda i, j: is_similar[i, j]
    )
    df = create_df(spark, VECTOR_SCHEMA, enumerate(vectors.tolist()))
    expected = [
        (id_, n_links, group_id, group_id == id_)
        for id_, (n_links, group_id) in enumerate(groups)
    ]
    assert_rows_equal(EmbeddingDedup(shard_values=32 * 40).groups(df), expected)


@pytest.mark.parametrize("cosine", [0.999, 0.95])
def test_recall_in_large_near_duplicate_cluster(spark, cosine):
    rng = np.random.default_rng(3)
    vectors = normalize_rows(rng.normal(size=(6000, 32)))
    vectors[:2500] = rotate_vectors(np.repeat(vectors[:1], 2500, axis=0), cosine, rng)
    expected = (vectors @ vectors.T >= 0.9).sum(axis=1) - 1
    df = create_df(spark, VECTOR_SCHEMA, enumerate(vectors.tolist()))
    # rows_per_cell=1 produces the same grid size as 192,000 rows with the default setting.
    groups = EmbeddingDedup(rows_per_cell=1).groups(df)
    actual = np.array(
        [n_links for _, n_links in sorted(rows(groups, "vec_id", "n_links"))]
    )
    assert (actual <= expected).all()
    assert actual.sum() / expected.sum() > 0.96
    if cosine == 0.999:
        assert (actual == expected).all()


def test_pruning_keeps_first_of_near_duplicates():
    rng = np.random.default_rng(4)
    centroids = normalize_rows(rng.normal(size=(700, 32)))
    near_duplicates = rotate_vectors(np.tile(centroids, (3, 1)), 0.99, rng)
    assert np.array_equal(
        prune_similar_vectors(np.concatenate([centroids, near_duplicates]), 0.9),
        centroids,
    )


@pytest.mark.parametrize("cosine", [0.99, 0.89])
def test_probe_recall_for_cluster_spanning_many_cells(cosine):
    rng = np.random.default_rng(5)
    background = normalize_rows(rng.normal(size=(4000, 64)))
    cluster = rotate_vectors(np.repeat(background[:1], 22_000, axis=0), cosine, rng)
    sample = rng.permutation(np.concatenate([background, cluster[:2000]]))
    held_out = cluster[2000:]
    grid = ProductGrid.fit(sample[2000:], 100)
    n_probes = grid.cells_for_links(sample[:2000], 0.9, 0.97)
    hits = []
    for batch in np.split(held_out[:10_000], 20):
        pairs = np.argwhere(batch @ held_out[10_000:].T >= 0.9)
        pairs = pairs[:: 1 + len(pairs) // 100]
        left_cells = grid.nearest_cells(batch[pairs[:, 0]], n_probes)
        right_cells = grid.nearest_cells(held_out[10_000 + pairs[:, 1]], n_probes)
        hits.extend(
            (
                (left_cells == right_cells[:, :1]) | (right_cells == left_cells[:, :1])
            ).any(axis=1)
        )
    assert len(hits) > 200 and np.mean(hits) > 0.95


def test_handles_edge_case_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [-math.inf, 1.0],
    ] * 2
    records = [
        *enumerate(invalid_vectors, 100),
        *[
            (1, [1.0, 0.0]),
            (2, [1e300, 4e299]),
            (3, [1e-300, 9e-301]),
            (None, [2.0, 0.0]),
        ],
        *[(4, [1.0, 0.0, 0.0]), (5, [-2.0]), (5, [-2.0]), (6, [-3.0]), (7, [1.0])],
    ]
    expected = [
        *((id_, 0, id_, True) for id_ in range(100, 112)),
        *[(1, 2, 1, True), (2, 3, 1, False), (3, 1, 1, False), (None, 2, 1, False)],
        *[
            (4, 0, 4, True),
            (5, 2, 5, True),
            (5, 2, 5, True),
            (6, 2, 5, False),
            (7, 0, 7, True),
        ],
    ]
    df = with_clashing_columns(create_df(spark, VECTOR_SCHEMA, records))
    assert_rows_equal(EmbeddingDedup().groups(df), expected)


def test_empty_input_returns_no_rows(spark):
    assert rows(EmbeddingDedup().groups(create_df(spark, VECTOR_SCHEMA, []))) == []
    empty_df = create_df(spark, CODE_SCHEMA, [])
    single_row_df = create_df(spark, CODE_SCHEMA, [(1, b"a")])
    assert (
        rows(nearest_codes(empty_df, single_row_df))
        == rows(nearest_codes(single_row_df, empty_df))
        == []
    )


@pytest.mark.parametrize(("size", "count"), [(1, 700), (3, 5), (8, 3000), (40, 200)])
def test_multi_index_matches_brute_force(size, count):
    rng = random.Random(size)
    records = [(id_, rng.randbytes(size)) for id_ in range(count)]
    index = MultiIndex(records)
    for query in [records[0][1], *(rng.randbytes(size) for _ in range(20))]:
        for k in (1, 10):
            assert index.nearest(query, k) == brute_force_knn(query, records, k)


def test_sharded_search_with_query_blocks_matches_brute_force(spark):
    rng = random.Random(0)
    records = [(id_, rng.randbytes(4) if id_ % 3 else b"same") for id_ in range(900)]
    records += [(1000, b"ab"), (1001, b"ac"), *records[:50]]
    df = with_clashing_columns(
        create_df(
            spark, CODE_SCHEMA, [*records, (None, b"same"), (2000, None), (2020, b"")]
        )
    )
    result = nearest_codes(
        df.filter("vec_id % 20 = 0"), df, 5, shard_rows=70, block_queries=20
    )
    expected = [
        (query_id, rank, id_, distance)
        for query_id, code in set(records)
        if query_id % 20 == 0
        for rank, (distance, id_) in enumerate(brute_force_knn(code, records, 5), 1)
    ]
    assert_rows_equal(result, expected)


def test_sign_codes(spark):
    vectors = [
        [1.0, -1.0, 0.0, 2.0, 0.0, 0.0, 0.0, 0.5, math.inf],
        None,
        [],
        [None],
        [math.nan],
    ]
    codes_df = create_df(spark, VECTOR_SCHEMA, enumerate(vectors)).select(
        "vec_id", sign_code(F.col("embedding"))
    )
    assert rows(codes_df) == [
        (0, b"\x91\x80"),
        (1, None),
        (2, None),
        (3, None),
        (4, None),
    ]
