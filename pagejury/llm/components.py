"""Compute connected components without materializing all pairs within a component.

Exact duplicates are first collapsed into one node. Each task that compares two blocks of nodes
emits only a summary: node degrees and a spanning forest. The forests are then merged.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagejury.llm.frames import block_count, hash_block_id, group_by_block
from pagejury.operators.skew import skew_join
from pagejury.scratch import pin, short_lived_scratch

EDGES_PER_TASK = 1_000_000
LINK_SUMMARY_SCHEMA = "node bigint, root bigint, links bigint"

_FOREST_SCHEMA = (
    "node bigint, parent bigint, root bigint, is_own boolean, is_new boolean"
)


def summarise_links(
    adjacency: np.ndarray,
    nodes: tuple[np.ndarray, np.ndarray],
    copy_counts: tuple[np.ndarray, np.ndarray],
) -> dict[str, np.ndarray]:
    """Build ``LINK_SUMMARY_SCHEMA`` columns from an adjacency matrix that marks each edge once.

    ``nodes`` and ``copy_counts`` each hold one array for the rows and one for the columns. An edge
    to a node is weighted by that node's copy count.
    """
    rows, columns = np.nonzero(adjacency)
    endpoints = np.concatenate([rows, columns + len(adjacency)])
    ids, inverse = np.unique(np.concatenate(nodes), return_inverse=True)
    weights = np.concatenate([copy_counts[1][columns], copy_counts[0][rows]])
    degree = np.bincount(inverse[endpoints], weights, len(ids)).astype(np.int64)
    roots = _local_roots(len(ids), *np.split(inverse[endpoints], 2))
    return {
        "node": ids[degree > 0],
        "root": ids[roots[degree > 0]],
        "links": degree[degree > 0],
    }


def label_components(nodes: DataFrame, summaries: DataFrame) -> DataFrame:
    """Add ``n_links``, ``component_id`` and ``leads`` to materialized ``nodes``.

    Each ``node`` represents ``copies`` identical, mutually linked rows whose minimum id is
    ``first_id``. ``leads`` marks each component's representative: the node with the smallest
    ``first_id``, which becomes the component id. Ties are broken by the smallest ``digest``.
    """
    summaries = pin(summaries)
    degrees = summaries.groupBy("node").agg(F.sum("links").alias("links"))
    components = connected_components(summaries.select("node", "root"))
    sort_key = F.struct(
        F.isnull("first_id").alias("nameless"), "first_id", "digest"
    ).alias("rank")
    members = pin(
        components.join(nodes.select("node", sort_key), "node").join(degrees, "node")
    )
    representatives = members.groupBy("component").agg(F.min("rank").alias("leader"))
    members = skew_join(members, representatives, ["component"], spread_by="node")
    return nodes.join(members, "node", "left").select(
        *nodes.columns,
        (F.zeroifnull("links") + F.col("copies") - 1).alias("n_links"),
        F.coalesce("leader.first_id", "first_id").alias("component_id"),
        F.col("rank").eqNullSafe(F.col("leader")).alias("leads"),
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each non-isolated ``node`` with the minimum node id in its ``component``.

    Nodes are partitioned (``colour``) by id modulo the partition count. In each iteration, a task
    replaces its partition's edges with trees: nodes point to the minimum connected node in their
    partition, and only those minima point to the root. This avoids skew, as no single node collects
    the edges of a giant component. Once no edges change, each task has the roots of its nodes.
    This is the UniStar step of Kim, Lee and Park (2022).
    """
    edges = edges.toDF("node", "parent").filter("node != parent")
    num_partitions = block_count(edges.sparkSession, edges.count(), EDGES_PER_TASK)
    partition_ids = F.array(
        *(F.pmod(c, F.lit(num_partitions)).cast("int") for c in edges.columns)
    )

    def contract(df: DataFrame) -> DataFrame:
        return group_by_block(df, "colour").applyInArrow(
            lambda table: _contract_edges(table, num_partitions), _FOREST_SCHEMA
        )

    def replicate_to_endpoint_partitions(df: DataFrame) -> DataFrame:
        partition_id = F.explode(F.array_distinct(partition_ids)).alias("colour")
        return df.filter("node != parent").select("node", "parent", partition_id)

    # The first pass hashes edges evenly to partitions that own no nodes, to split up hub nodes.
    forest = contract(
        edges.withColumn(
            "colour", num_partitions + hash_block_id(num_partitions, "node", "parent")
        )
    )
    with short_lived_scratch() as keep:
        while True:
            forest = pin(contract(replicate_to_endpoint_partitions(forest)))
            if not forest.agg(F.bool_or("is_new")).first()[0]:
                return keep(
                    forest.filter("is_own").select(
                        "node", F.col("root").alias("component")
                    )
                )


def _contract_edges(edges: pa.Table, num_partitions: int) -> pa.Table:
    endpoints = np.concatenate([edges["node"].to_numpy(), edges["parent"].to_numpy()])
    ids, inverse = np.unique(endpoints, return_inverse=True)
    children, old_parents = np.split(inverse, 2)
    roots = _local_roots(len(ids), children, old_parents)
    _, subtree_roots, subtree_ids = np.unique(
        roots * num_partitions + ids % num_partitions,
        return_index=True,
        return_inverse=True,
    )
    nodes = np.arange(len(ids))
    parents = np.where(
        subtree_roots[subtree_ids] == nodes, roots, subtree_roots[subtree_ids]
    )
    is_unchanged = parents[children] == old_parents
    is_local = ids % num_partitions == edges["colour"][0].as_py()
    # An unchanged edge to a smaller node in another partition is handled by that partition's task.
    delegated_nodes = children[
        is_unchanged & is_local[children] & ~is_local[old_parents]
    ]
    parents[delegated_nodes] = delegated_nodes
    return pa.table(
        {
            "node": ids,
            "parent": ids[parents],
            "root": ids[roots],
            "is_own": is_local,
            "is_new": np.isin(nodes, children[~is_unchanged]),
        }
    )


def _local_roots(num_nodes: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the minimum reachable node for each node in ``range(num_nodes)``."""
    roots = np.arange(num_nodes)
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        left, right = roots[left], roots[right]
        left, right = left[left != right], right[left != right]
    return roots
