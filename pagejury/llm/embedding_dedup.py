"""Near-duplicate vector detection using an inverted multi-index with exact verification.

Each vector is indexed in one cell of a ``ProductGrid`` and probes enough of the nearest cells to
reach the target recall. Consecutive cells form equal-sized shards, so an oversized cell is split
across several. A vector is shuffled once to each shard it probes; the shard's task keeps only its
indexed vectors in memory and streams the query vectors.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import groupby, pairwise, product
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from pagejury.llm.arrays import (
    concatenated_ranges,
    merge_batches,
    run_bounds,
    sorted_distinct,
    to_matrix,
)
from pagejury.llm.clustering import prune_similar_vectors, normalize_rows
from pagejury.llm.components import (
    LINK_SUMMARY_SCHEMA,
    label_components,
    summarise_links,
)
from pagejury.llm.frames import block_count
from pagejury.llm.product_grid import ProductGrid
from pagejury.operators.skew import skew_join, get_shuffle_partitions
from pagejury.schemas import TableSpec
from pagejury.scratch import pin, short_lived_scratch
from pagejury.sources.tables import create_empty_df

MAX_CODEWORDS = 1024

_VECTORS_PER_BATCH = 2048
_MATRIX_CELLS = 1 << 20


@dataclass(frozen=True)
class EmbeddingDedup:
    """Links vectors whose cosine similarity, in double precision, is at least ``threshold``.

    There are no false positives. Recall is about ``target_recall`` for pairs at the threshold and
    higher for more similar pairs. Codebooks are fitted on a sample of at most ``sample_values``
    vector components and sized for ``rows_per_cell``; every vector is both indexed and queried.

    Null vectors, zero vectors and vectors with a null or non-finite component are never linked,
    nor are vectors of different dimensions. Repeated rows count as duplicates, and a null id sorts
    last in its group.
    """

    threshold: float = 0.9
    target_recall: float = 0.97
    id_col: str = "vec_id"
    vector_col: str = "embedding"
    rows_per_cell: int = 32
    sample_values: int = 2_000_000
    shard_values: int = 4_000_000

    def groups(self, df: DataFrame) -> DataFrame:
        """Return each row's id, ``n_links``, ``component_id`` (min reachable id) and ``kept``."""
        vector = self._usable_vector()
        hashes = (F.xxhash64(F.lit(seed), "vector").alias(seed) for seed in "ab")
        vectors_df = df.select(F.col(self.id_col).alias("id"), vector.alias("vector"))
        vectors_df = vectors_df.withColumn("digest", F.struct(*hashes))
        nodes_df = vectors_df.groupBy("digest").agg(
            F.min("id").alias("first_id"),
            F.count("*").alias("copies"),
            F.first("vector").alias("vector"),
        )
        with short_lived_scratch() as persist_result:
            nodes_df = pin(nodes_df.withColumn("node", F.monotonically_increasing_id()))
            valid_df = nodes_df.filter("vector IS NOT NULL")
            groups_df = label_components(valid_df.drop("vector"), self._links(valid_df))
            counts_df = nodes_df.selectExpr("digest", "copies AS count")
            joined_df = skew_join(
                vectors_df, groups_df, ["digest"], "id", "left", key_counts=counts_df
            )
            return persist_result(
                joined_df.select(
                    F.col("id").alias(self.id_col),
                    F.zeroifnull("n_links").alias("n_links"),
                    F.coalesce("component_id", "id").alias("component_id"),
                    F.expr("node IS NULL OR leads AND id <=> first_id").alias("kept"),
                )
            )

    def measure_recall(
        self, df: DataFrame, groups_df: DataFrame, queries: int = 1000
    ) -> float:
        """Estimate the link recall of ``groups_df`` on a sample; 1 if it has no true links.

        At most ``queries`` sampled rows are compared with all rows. Ids must be unique.
        """
        vectors_df = df.select(
            self.id_col, self._usable_vector().alias("vector")
        ).dropna()
        sample_df = (
            vectors_df.join(groups_df, self.id_col)
            .orderBy(F.xxhash64(self.id_col))
            .limit(queries)
        )
        sample = sorted(sample_df.collect(), key=_vector_dim)
        expected = 0
        for dim, dim_rows in groupby(sample, _vector_dim):
            hits = _hit_counter([row.vector for row in dim_rows], self.threshold)(
                "vector"
            )
            expected += (
                vectors_df.filter(F.size("vector") == dim).agg(F.sum(hits)).first()[0]
            )
        expected -= len(sample)
        return sum(row.n_links for row in sample) / expected if expected else 1.0

    def _usable_vector(self) -> Column:
        vector = F.col(self.vector_col)
        # Spark orders NaN above infinity.
        is_finite = F.forall(vector, lambda value: F.abs(value) < math.inf)
        return F.when(is_finite & F.exists(vector, lambda value: value != 0), vector)

    def _links(self, nodes_df: DataFrame) -> DataFrame:
        """Compute link summaries using a separate index for each vector dimension."""
        dim_counts = (
            nodes_df.groupBy(F.size("vector")).count().filter("count > 1").collect()
        )
        link_dfs = (
            self._search(nodes_df.filter(F.size("vector") == dim), dim, num_nodes)
            for dim, num_nodes in dim_counts
        )
        empty_df = create_empty_df(
            nodes_df.sparkSession, TableSpec("links", LINK_SUMMARY_SCHEMA)
        )
        return reduce(DataFrame.union, link_dfs, empty_df)

    def _search(self, nodes_df: DataFrame, dim: int, num_nodes: int) -> DataFrame:
        spark = nodes_df.sparkSession
        threshold = self.threshold
        grid, num_probes = self._fit(nodes_df, dim, num_nodes)

        def find_nearest_cells(batch: pa.Array) -> pa.Array:
            cells = np.concatenate(
                [
                    grid.nearest_cells(chunk, num_probes)
                    for chunk in _normalize_and_split(batch)
                ]
            )
            return _to_list_array(cells.ravel(), np.arange(len(batch) + 1) * num_probes)

        assigned_df = pin(
            nodes_df.withColumn(
                "cells", F.arrow_udf(find_nearest_cells, "array<int>")("vector")
            )
        )
        # Safe to collect: the grid has at most MAX_CODEWORDS squared cells.
        cells, sizes = assigned_df.groupBy(F.col("cells")[0]).count().toArrow().columns
        num_shards = block_count(spark, num_nodes * dim, self.shard_values)
        sizes = np.bincount(cells.to_numpy(), sizes.to_numpy(), grid.cell_count).astype(
            np.int64
        )
        layout = _ShardLayout(sizes, math.ceil(num_nodes / num_shards))

        def assign_slots(cells: pa.Array, salts: pa.Array) -> pa.Array:
            return layout.slots(to_matrix(cells, int), salts.to_numpy())

        slot = F.explode(
            F.arrow_udf(assign_slots, "array<int>")("cells", "digest.a")
        ).alias("slot")
        sharded_df = assigned_df.select(
            slot, "node", "copies", "vector", "cells"
        ).repartitionById(get_shuffle_partitions(spark), F.shiftright("slot", 1))
        return sharded_df.sortWithinPartitions("slot").mapInArrow(
            lambda batches: merge_batches(_verify(batches, threshold)),
            LINK_SUMMARY_SCHEMA,
        )

    def _fit(
        self, nodes_df: DataFrame, dim: int, num_nodes: int
    ) -> tuple[ProductGrid, int]:
        """Fit the grid and choose the number of cells to probe using a held-out sample.

        Near-duplicates are pruned before fitting; otherwise a large group would attract many
        codewords and span more cells than its members probe. The probe count must reach the target
        recall both for pairs at the threshold, anywhere in the space, and for the sample's actual
        links, which such groups dominate.
        """
        sample_df = nodes_df.orderBy("digest").limit(max(2, self.sample_values // dim))
        sample = _to_unit_vectors(sample_df.select("vector").toArrow()["vector"])
        held_out, train = np.split(sample, [max(1, len(sample) // 8)])
        num_codewords = min(
            math.ceil(math.sqrt(num_nodes / self.rows_per_cell)), MAX_CODEWORDS
        )
        threshold = self.threshold
        recall = self.target_recall
        grid = ProductGrid.fit(prune_similar_vectors(train, threshold), num_codewords)
        return grid, max(
            grid.cells_for_recall(
                prune_similar_vectors(held_out, threshold), threshold, recall
            ),
            grid.cells_for_links(held_out, threshold, recall),
        )


@dataclass(frozen=True)
class _ShardLayout:
    """Range-partitions consecutive cells of the given ``sizes`` into shards.

    Slot ``2 * shard`` holds a shard's indexed vectors, and the next slot holds its queries.
    """

    sizes: np.ndarray
    shard_rows: int

    def slots(self, cells: np.ndarray, salts: np.ndarray) -> pa.Array:
        """Return each vector's distinct slots, given the cells it probes and a random salt."""
        starts = np.cumsum(self.sizes) - self.sizes
        index_shards = (
            starts[cells[:, 0]] + salts % self.sizes[cells[:, 0]]
        ) // self.shard_rows
        query_rows, _ = np.nonzero(self.sizes[cells])
        probed_cells = cells[self.sizes[cells] > 0]
        shard_starts = starts[probed_cells] // self.shard_rows
        shard_stops = (
            starts[probed_cells] + self.sizes[probed_cells] - 1
        ) // self.shard_rows + 1
        rows = np.concatenate(
            [np.arange(len(cells)), np.repeat(query_rows, shard_stops - shard_starts)]
        )
        slots = np.concatenate(
            [2 * index_shards, 2 * concatenated_ranges(shard_starts, shard_stops) + 1]
        )
        rows, slots = np.divmod(sorted_distinct(rows << 32 | slots), 1 << 32)
        return _to_list_array(slots, run_bounds(rows))


class _Vectors:
    """A batch of nodes with their unit vectors and probed cells, assigned cell first."""

    def __init__(self, batch: pa.Table | pa.RecordBatch) -> None:
        self.nodes = batch["node"].to_numpy()
        self.copies = batch["copies"].to_numpy()
        self.directions = _to_unit_vectors(batch["vector"])
        self.cells = to_matrix(batch["cells"], np.int32)

    def links_from(
        self, queries: _Vectors, threshold: float
    ) -> Iterator[dict[str, np.ndarray]]:
        """Yield link summaries between these indexed vectors and queries probing their cells."""
        queries_by_cell = _group_rows_by_value(queries.cells)
        for cell, cell_rows in _group_rows_by_value(self.cells[:, :1]).items():
            for query_rows, index_rows in _tiles(
                queries_by_cell.get(cell, ()), cell_rows
            ):
                nodes = queries.nodes[query_rows], self.nodes[index_rows]
                linked = (
                    queries.directions[query_rows] @ self.directions[index_rows].T
                    >= threshold
                )
                linked &= nodes[0][:, None] != nodes[1]
                if linked.any():
                    # If two nodes probe each other's cells, emit the link only from the lower id.
                    mutual = self._visit(index_rows, queries.cells[query_rows, 0])
                    linked &= ~mutual | (nodes[0][:, None] < nodes[1])
                    copy_counts = queries.copies[query_rows], self.copies[index_rows]
                    yield summarise_links(linked, nodes, copy_counts)

    def _visit(self, rows: np.ndarray, cells: np.ndarray) -> np.ndarray:
        """Return a boolean mask of which ``rows`` probe each of ``cells``."""
        unique_cells, inverse = np.unique(cells, return_inverse=True)
        probed_cells = self.cells[rows]
        row_idx, probe_idx = np.nonzero(np.isin(probed_cells, unique_cells))
        mask = np.zeros((len(unique_cells), len(rows)), bool)
        mask[
            np.searchsorted(unique_cells, probed_cells[row_idx, probe_idx]), row_idx
        ] = True
        return mask[inverse]


def _verify(
    batches: Iterator[pa.RecordBatch], threshold: float
) -> Iterator[dict[str, np.ndarray]]:
    slot_runs = (
        (batch["slot"][start].as_py(), batch[start:end])
        for batch in batches
        for start, end in pairwise(run_bounds(batch["slot"].to_numpy()))
    )
    index_slot, indexed = None, None
    for slot, chunks in groupby(slot_runs, itemgetter(0)):
        if slot % 2 == 0:
            index_slot = slot
            indexed = _Vectors(pa.Table.from_batches(chunk for _, chunk in chunks))
        elif slot - 1 == index_slot:
            for _, queries in chunks:
                yield from indexed.links_from(_Vectors(queries), threshold)


def _tiles(
    query_rows: np.ndarray, index_rows: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Split all pairs of query and indexed rows into tiles of bounded size.

    Large cells use square tiles because a tile's link summary grows with its side lengths.
    """
    width = min(len(index_rows), math.isqrt(_MATRIX_CELLS))
    height = _MATRIX_CELLS // width
    for top, left in product(
        range(0, len(query_rows), height), range(0, len(index_rows), width)
    ):
        yield query_rows[top : top + height], index_rows[left : left + width]


def _hit_counter(
    queries: list[list[float]], threshold: float
) -> Callable[[str], Column]:
    """Build a UDF that counts, per vector, the queries meeting the similarity threshold."""
    query_matrix = _to_unit_vectors(pa.array(queries)).T

    def count_hits(batch: pa.Array) -> pa.Array:
        hits = [
            (chunk @ query_matrix >= threshold).sum(axis=1)
            for chunk in _normalize_and_split(batch)
        ]
        return pa.array(np.concatenate(hits))

    return F.arrow_udf(count_hits, "long")


def _normalize_and_split(vectors: pa.Array) -> list[np.ndarray]:
    return np.array_split(
        _to_unit_vectors(vectors), 1 + len(vectors) // _VECTORS_PER_BATCH
    )


def _group_rows_by_value(matrix: np.ndarray) -> dict[int, np.ndarray]:
    order = np.argsort(matrix, axis=None)
    values = matrix.ravel()[order]
    offsets = run_bounds(values)
    return dict(
        zip(
            values[offsets[:-1]].tolist(),
            np.split(order // matrix.shape[1], offsets[1:]),
        )
    )


def _to_unit_vectors(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """L2-normalize vectors in double precision, scaling first to avoid overflow and underflow."""
    matrix = to_matrix(vectors, np.float64)
    return normalize_rows(matrix / np.abs(matrix).max(axis=1, keepdims=True))


def _to_list_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(offsets, values.astype(np.int32))


def _vector_dim(row: Row) -> int:
    return len(row.vector)
