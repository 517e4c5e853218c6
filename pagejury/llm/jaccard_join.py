"""Exact Jaccard self-join on word shingles, using prefix filtering with token combinations.

1. Count all shingles. A shingle that occurs in only one text cannot match, so texts with too many
   unique shingles are pruned. The rest keep their shared shingles and get signatures
   (see ``prefixes``).
2. Collapse exact duplicates into one node. Nodes with the same minimum shared shingle are packed
   into tiles of bounded size, so that a group of near-duplicates spans few tiles.
3. Pair up tiles that share a signature, and verify all overlaps between them with one matrix
   product. Document pairs are only shuffled when ``similar_pairs`` is called.

Counting links requires every candidate tile pair. Finding only the connected components does not:
a large cluster of near-duplicates is first connected using one pair per tile, and is then compared
only with tiles outside the cluster.

Shingles are compared by their 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from pagejury.llm.arrays import (
    hash_values,
    merge_batches,
    sorted_distinct,
    window_hashes,
)
from pagejury.llm.components import (
    LINK_SUMMARY_SCHEMA,
    connected_components,
    label_components,
    summarise_links,
)
from pagejury.llm.corpus_counts import FingerprintCounter
from pagejury.llm.frames import row_key, unique_column_name, utf8_bytes
from pagejury.llm.prefixes import signatures
from pagejury.operators.skew import skew_join
from pagejury.scratch import pin, short_lived_scratch

TILE_SHINGLES = 100_000
CLUSTER_TILES = 32

# Per-node overhead added to the shingle count when sizing tiles; this bounds the nodes per tile.
_NODE_WEIGHT = 200
_MATRIX_CELLS = 1 << 21
_TILE_PAIRS_PER_SLICE = 256
_PAIRS_SCHEMA = "a bigint, b bigint, jaccard double"
_SHINGLE_SETS_SCHEMA = pa.schema(
    {
        "digest": pa.binary(),
        "n_shingles": pa.int64(),
        "family": pa.int64(),
        "shared": pa.binary(),
        "signatures": pa.list_(pa.int64()),
    }
)


@dataclass(frozen=True)
class JaccardJoin:
    """Links texts whose shingle sets have a Jaccard similarity of at least ``threshold``.

    Texts are split on ASCII whitespace, A to Z are lowercased, and nothing is truncated. A shingle
    is ``shingle_words`` consecutive words. A shorter text has one shingle; a null or blank text
    has none and never matches. Ids only label rows and groups: repeated rows count as duplicates,
    and a null id sorts last in its group. ``tile_shingles`` and ``crowd_tiles`` (the tile count
    above which a cluster is considered large) affect only the execution plan.
    """

    threshold: float = 0.75
    shingle_words: int = 5
    id_col: str = "doc_id"
    text_col: str = "text"
    tile_shingles: int = TILE_SHINGLES
    crowd_tiles: int = CLUSTER_TILES

    def __post_init__(self) -> None:
        if not 0 < self.threshold <= 1:
            raise ValueError("The threshold must be above 0 and at most 1")

    def groups(self, docs: DataFrame) -> DataFrame:
        """Return each row's id, ``n_shingles``, ``component_id``, ``n_links`` and ``kept``.

        ``component_id`` is the minimum id in the connected component, and ``kept`` flags that row.
        """
        return self._grouped(docs, self._all_links).select(
            F.col("key.id").alias(self.id_col),
            "n_shingles",
            "component_id",
            "n_links",
            "kept",
        )

    def components(self, docs: DataFrame) -> DataFrame:
        """Return ``groups`` without ``n_links``, skipping comparisons within large clusters."""
        return self._grouped(docs, self._connecting_links).select(
            F.col("key.id").alias(self.id_col), "n_shingles", "component_id", "kept"
        )

    def drop_duplicates(self, docs: DataFrame) -> DataFrame:
        """Return the row with the minimum id from each group, unchanged."""
        key_col = unique_column_name(docs, "key")
        grouped = self._grouped(docs, self._connecting_links)
        retained_keys = grouped.filter("kept").select(F.col("key").alias(key_col))
        keyed = docs.withColumn(key_col, row_key(self.id_col, self.text_col))
        return (
            keyed.join(retained_keys, key_col, "left_semi")
            .dropDuplicates([key_col])
            .drop(key_col)
        )

    def similar_pairs(self, docs: DataFrame) -> DataFrame:
        """Return ``left_id``, ``right_id`` and ``jaccard`` for each linked pair of distinct sets.

        Rows with identical shingle sets are represented by their minimum id.
        """
        with short_lived_scratch() as persist_result:
            nodes = _deduplicate_sets(self._shingle_sets(docs))
            tiles = self._tiles(nodes)
            pairs = self._verify(tiles, _all_tile_pairs(tiles), _pairs, _PAIRS_SCHEMA)
            for side in "ab":
                pairs = pairs.join(
                    nodes.selectExpr(f"node AS {side}", f"first_id AS {side}_id"), side
                )
            id_exprs = [
                "least(a_id, b_id) AS left_id",
                "greatest(a_id, b_id) AS right_id",
            ]
            return persist_result(pairs.selectExpr(*id_exprs, "jaccard"))

    def _grouped(
        self, docs: DataFrame, find_links: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        with short_lived_scratch() as persist_result:
            sets = self._shingle_sets(docs)
            nodes = _deduplicate_sets(sets)
            node_metadata = nodes.select("node", "digest", "first_id", "copies")
            groups = label_components(node_metadata, find_links(nodes))
            digest_counts = nodes.selectExpr("digest", "copies AS count")
            members = sets.filter("shared IS NOT NULL").select(
                "key", "digest", "n_shingles"
            )
            grouped = skew_join(
                members, groups, ["digest"], "key", key_counts=digest_counts
            )
            is_kept = F.expr("leads AND key.id <=> first_id").alias("kept")
            grouped = grouped.select(
                "key", "n_shingles", "component_id", "n_links", is_kept
            )
            singletons = sets.filter("shared IS NULL")
            return persist_result(
                grouped.union(
                    singletons.selectExpr("key", "n_shingles", "key.id", "0", "true")
                )
            )

    @property
    def _ratio(self) -> Fraction:
        return Fraction(self.threshold).limit_denominator(10**6)

    def _shingle_sets(self, docs: DataFrame) -> DataFrame:
        """Materialize one ``_SHINGLE_SETS_SCHEMA`` row per document.

        Only ``n_shingles`` is populated for documents that cannot reach the threshold.
        """
        ratio = self._ratio
        shingle_size = self.shingle_words

        def hash_shingles(text: bytes) -> np.ndarray:
            words = hash_values(text.lower().split())
            return sorted_distinct(window_hashes(words, min(shingle_size, len(words))))

        def build_rows(_: bytes, tokens: np.ndarray, counts: np.ndarray) -> list[tuple]:
            shared = tokens[counts > 1].view(np.int64)
            if (
                not len(shared)
                or len(shared) * ratio.denominator < len(tokens) * ratio.numerator
            ):
                return [(None, len(tokens), None, None, None)]
            keys = signatures(tokens, counts, ratio).view(np.int64)
            return [
                (
                    xxh3_128_digest(tokens),
                    len(tokens),
                    shared[0],
                    shared.tobytes(),
                    keys,
                )
            ]

        key = row_key(self.id_col, self.text_col)
        text = utf8_bytes(self.text_col)
        texts = docs.select(key.alias("key"), text.alias("text"))
        return pin(
            FingerprintCounter(
                hash_shingles, build_rows, _SHINGLE_SETS_SCHEMA, np.uint32
            ).run(texts)
        )

    def _all_links(self, nodes: DataFrame) -> DataFrame:
        """Return link summaries that count every link exactly once."""
        tiles = self._tiles(nodes)
        return self._summaries(tiles, _all_tile_pairs(tiles))

    def _connecting_links(self, nodes: DataFrame) -> DataFrame:
        """Return summaries of enough links to connect each group; their counts are not valid."""
        tiles = self._tiles(nodes)
        if (
            tiles.groupBy("family")
            .count()
            .filter(F.col("count") > self.crowd_tiles)
            .isEmpty()
        ):
            return self._summaries(tiles, _all_tile_pairs(tiles))
        initial_links = pin(self._summaries(tiles, _pair_with_largest_tile(tiles)))
        components = connected_components(initial_links.select("node", "root"))
        component_sizes = components.groupBy("component").count()
        clusters = pin(
            component_sizes.filter(F.col("count") * _NODE_WEIGHT > self.tile_shingles)
        )
        clustered = skew_join(
            components, clusters, ["component"], "node", key_counts=clusters
        )
        blocking_key = F.expr(
            "struct(component AS crowd, if(isnull(component), family, NULL) AS least)"
        )
        regrouped = nodes.join(clustered.drop("count"), "node", "left").withColumn(
            "family", blocking_key
        )
        tiles = self._tiles(pin(regrouped))
        return initial_links.union(
            self._summaries(tiles, _cross_cluster_tile_pairs(tiles))
        )

    def _summaries(self, tiles: DataFrame, tile_pairs: DataFrame) -> DataFrame:
        return self._verify(
            tiles, tile_pairs, _summarise_tile_links, LINK_SUMMARY_SCHEMA
        )

    def _verify(
        self,
        tiles: DataFrame,
        tile_pairs: DataFrame,
        compare: Callable[..., dict],
        schema: str,
    ) -> DataFrame:
        """Apply ``compare`` to each tile pair, and within tiles whose nodes share a signature."""
        ratio = self._ratio

        def verify_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return merge_batches(
                compare(*_Tile.pair(left.as_py(), right.as_py()), ratio)
                for batch in batches
                for left, right in zip(*batch.columns, strict=True)
            )

        self_pairs = tiles.filter("meets_itself").selectExpr(
            "members AS left", "NULL AS right"
        )
        return (
            tile_pairs.select("left", "right")
            .union(self_pairs)
            .mapInArrow(verify_batches, schema)
        )

    def _tiles(self, nodes: DataFrame) -> DataFrame:
        weight = F.sum(F.col("n_shingles") + _NODE_WEIGHT)
        blocks = nodes.groupBy("family").agg(
            F.count("*").alias("count"),
            F.ceil(weight / self.tile_shingles).alias("parts"),
        )
        joined = skew_join(
            nodes, blocks.drop("count"), ["family"], "node", key_counts=blocks
        )
        tiles = joined.groupBy("family", F.pmod(F.xxhash64("digest"), "parts")).agg(
            F.collect_list(F.struct("node", "copies", "n_shingles", "shared")).alias(
                "members"
            ),
            F.array_distinct(F.flatten(F.collect_list("signatures"))).alias(
                "signatures"
            ),
            F.sum(F.size("signatures")).alias("postings"),
        )
        needs_self_join = (F.size("signatures") < F.col("postings")).alias(
            "meets_itself"
        )
        tile_id = F.monotonically_increasing_id().alias("tile")
        return pin(
            tiles.select(tile_id, "family", "members", "signatures", needs_self_join)
        )


class _Tile:
    """A batch of nodes and their shared shingles."""

    def __init__(self, members: list[dict]) -> None:
        self.nodes = np.array([member["node"] for member in members])
        self.copies = np.array([member["copies"] for member in members])
        self.sizes = np.array([member["n_shingles"] for member in members])
        sets = [np.frombuffer(member["shared"], np.uint64) for member in members]
        self._tokens = np.concatenate(sets)
        self._owners = np.repeat(np.arange(len(sets)), [len(tokens) for tokens in sets])

    @classmethod
    def pair(cls, left: list[dict], right: list[dict] | None) -> tuple[_Tile, _Tile]:
        """Build a tile pair, pairing the left tile with itself if ``right`` is None."""
        tile = cls(left)
        return tile, tile if right is None else cls(right)

    def links(self, other: _Tile, threshold: Fraction) -> tuple[np.ndarray, np.ndarray]:
        """Return the adjacency matrix, with each pair marked once, and the Jaccard similarities."""
        overlaps = self._overlaps(other)
        unions = self.sizes[:, None] + other.sizes - overlaps
        linked = overlaps * threshold.denominator >= unions * threshold.numerator
        return np.triu(linked, 1) if other is self else linked, overlaps / unions

    def _overlaps(self, other: _Tile) -> np.ndarray:
        """Count the shingles that each node shares with each node of ``other``."""
        vocabulary, indices = np.unique_inverse(
            np.concatenate([self._tokens, other._tokens])
        )
        self_indices, other_indices = np.split(indices, [len(self._tokens)])
        overlaps = np.zeros((len(self.nodes), len(other.nodes)), np.int64)
        chunk_size = max(1, _MATRIX_CELLS // max(overlaps.shape))
        for start in range(0, len(vocabulary), chunk_size):
            width = min(chunk_size, len(vocabulary) - start)
            rows = self._incidence(self_indices - start, width)
            overlaps += (
                rows @ other._incidence(other_indices - start, width).T
            ).astype(np.int64)
        return overlaps

    def _incidence(self, columns: np.ndarray, width: int) -> np.ndarray:
        in_range = (columns >= 0) & (columns < width)
        matrix = np.zeros((len(self.nodes), width), np.float32)
        matrix[self._owners[in_range], columns[in_range]] = 1
        return matrix


def _pairs(left: _Tile, right: _Tile, ratio: Fraction) -> dict[str, np.ndarray]:
    linked, similarity = left.links(right, ratio)
    rows, columns = np.nonzero(linked)
    return {
        "a": left.nodes[rows],
        "b": right.nodes[columns],
        "jaccard": similarity[linked],
    }


def _summarise_tile_links(
    left: _Tile, right: _Tile, ratio: Fraction
) -> dict[str, np.ndarray]:
    linked, _ = left.links(right, ratio)
    return summarise_links(
        linked, (left.nodes, right.nodes), (left.copies, right.copies)
    )


def _deduplicate_sets(sets: DataFrame) -> DataFrame:
    """Materialize one ``node`` per distinct shingle set that may have a link."""
    nodes = (
        sets.filter("shared IS NOT NULL")
        .groupBy("digest")
        .agg(
            F.min("key.id").alias("first_id"),
            F.count("*").alias("copies"),
            *(
                F.first(name).alias(name)
                for name in _SHINGLE_SETS_SCHEMA.names
                if name != "digest"
            ),
        )
    )
    return pin(nodes.withColumn("node", F.monotonically_increasing_id()))


def _build_signature_index(tiles: DataFrame, *extra_exprs: str) -> DataFrame:
    """Build an inverted index with one row per tile and signature, plus the tile's node count."""
    signature = "explode(signatures) AS signature"
    return tiles.selectExpr("tile", "size(members) AS nodes", signature, *extra_exprs)


def _as_join_side(tiles: DataFrame, side: str) -> DataFrame:
    """Alias the tile id and members for one side of a tile-pair join."""
    return tiles.selectExpr(f"tile AS {side}_tile", f"members AS {side}")


def _join_tile_pairs(tiles: DataFrame, pairs: DataFrame) -> DataFrame:
    distinct_pairs = pairs.select("left_tile", "right_tile").distinct()
    with_left_members = distinct_pairs.join(_as_join_side(tiles, "left"), "left_tile")
    return with_left_members.join(_as_join_side(tiles, "right"), "right_tile")


def _all_tile_pairs(tiles: DataFrame) -> DataFrame:
    """Return all pairs of distinct tiles that share a signature, smaller tile on the left."""
    left = _build_signature_index(tiles).toDF("left_tile", "left_nodes", "signature")
    right = _build_signature_index(tiles).toDF("right_tile", "right_nodes", "signature")
    is_ordered = "left_nodes < right_nodes OR left_nodes = right_nodes AND left_tile < right_tile"
    return _join_tile_pairs(tiles, left.join(right, "signature").filter(is_ordered))


def _pair_with_largest_tile(tiles: DataFrame) -> DataFrame:
    """Pair each tile with the largest tile that shares a signature with it, dropping self-pairs.

    Every tile in a cluster may pair with the same tile, so that hot key is split by a skew join.
    """
    index = _build_signature_index(tiles)
    signature_stats = index.groupBy("signature").agg(
        F.max(F.struct("nodes", "tile")).alias("fullest"), F.count("*").alias("count")
    )
    candidates = index.join(signature_stats.filter("count > 1"), "signature").groupBy(
        "tile"
    )
    pairs = candidates.agg(F.max("fullest")["tile"]).toDF("left_tile", "right_tile")
    pairs = pin(pairs.filter("left_tile != right_tile"))
    return skew_join(
        pairs.join(_as_join_side(tiles, "left"), "left_tile"),
        _as_join_side(tiles, "right"),
        ["right_tile"],
        spread_by="left_tile",
        rows_per_slice=_TILE_PAIRS_PER_SLICE,
        key_counts=pairs.groupBy("right_tile").count(),
    )


def _cross_cluster_tile_pairs(tiles: DataFrame) -> DataFrame:
    """Return candidate tile pairs without ever enumerating the pairs within a large cluster.

    ``party`` is the cluster id, with each unclustered tile treated as its own cluster. A tile is
    joined first to the other clusters that share a signature, and only then to their tiles.
    """
    index = _build_signature_index(tiles, "coalesce(family.crowd, -1 - tile) AS party")
    cluster_signatures = index.select("signature", "party").distinct()
    left = index.selectExpr("tile AS left_tile", "signature", "party AS own_party")
    right = index.selectExpr("tile AS right_tile", "signature", "party")
    cluster_matches = left.join(cluster_signatures, "signature").filter(
        "own_party < party"
    )
    return _join_tile_pairs(tiles, cluster_matches.join(right, ["signature", "party"]))
