"""Connected components by iterative graph contraction.

Each iteration hash-partitions the edges evenly into blocks of bounded size, regardless of node degree. Each
block computes its local components, each node takes its lowest-ranked representative across blocks, and the
edges are rewritten between representatives. Ranks come from a hash that is reseeded every iteration, so even a
long chain shrinks by a constant factor per iteration (Bögeholz, Brand and Todor, "In-database connected
component analysis", 2020). Once the edges fit in a single block, one final iteration completes the labeling.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import min_by

from counterfoil.joins import optimizer_barrier, lookup
from counterfoil.operators.core.slices import get_rows_per_slice
from counterfoil.sources.scratch import materialize


def find_linked_components(
    links: DataFrame, node_column: str, attribute_column: str
) -> DataFrame:
    """Group numeric node ids that are transitively connected by shared attribute values.

    Returns the node column and `component`. Nodes that share no attribute value are omitted.
    """
    anchors = links.groupBy(attribute_column).agg(
        F.min(node_column).alias("anchor"), F.max(node_column).alias("last")
    )
    anchored_links = lookup(
        links, anchors.where("anchor < last").drop("last"), attribute_column
    ).where(f"anchor < {node_column}")
    edges = anchored_links.selectExpr("anchor AS a", f"{node_column} AS b").distinct()
    return connected_components(edges).withColumnRenamed("node", node_column)


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` in the edge list `(a, b)` with a `component` id, which is one of the component's nodes."""
    edges = materialize(edges)
    contractions = []
    while True:
        num_blocks = max(
            1, math.ceil(edges.count() / get_rows_per_slice(edges.sparkSession))
        )
        representatives = materialize(
            _select_representatives(edges, num_blocks, seed=len(contractions))
        )
        if num_blocks == 1:
            break
        contractions.append(representatives)
        edges = materialize(_contract_edges(edges, representatives))

    labels = representatives
    for representatives in reversed(contractions):
        final_labels = labels.selectExpr("node AS component", "component AS final")
        labels = representatives.join(final_labels, "component", "left")
        labels = labels.selectExpr("node", "coalesce(final, component) AS component")
    return materialize(labels) if contractions else labels


def _select_representatives(edges: DataFrame, num_blocks: int, seed: int) -> DataFrame:
    partitioned_edges = edges.selectExpr(
        f"pmod(xxhash64(a, b, {seed}), {num_blocks}) AS block",
        "a",
        "b",
        f"xxhash64(a, {seed}) AS a_rank",
        f"xxhash64(b, {seed}) AS b_rank",
    )
    candidates = partitioned_edges.groupBy("block").applyInArrow(
        _find_block_components, "node bigint, leader bigint, rank bigint"
    )
    return candidates.groupBy("node").agg(min_by("leader", "rank").alias("component"))


def _contract_edges(edges: DataFrame, representatives: DataFrame) -> DataFrame:
    for endpoint in ("a", "b"):
        edges = optimizer_barrier(
            edges.join(
                representatives.toDF(endpoint, f"{endpoint}_leader"), endpoint
            ).drop(endpoint)
        )
    cross_edges = edges.where("a_leader != b_leader")
    return cross_edges.selectExpr(
        "least(a_leader, b_leader) AS a", "greatest(a_leader, b_leader) AS b"
    ).distinct()


def _find_block_components(block: pa.Table) -> pa.Table:
    """Map each node to the lowest-ranked node in its connected component within this block."""
    endpoints = np.concatenate([block["a"].to_numpy(), block["b"].to_numpy()])
    endpoint_ranks = np.concatenate(
        [block["a_rank"].to_numpy(), block["b_rank"].to_numpy()]
    )
    nodes, first_indices, inverse_indices = np.unique(
        endpoints, return_index=True, return_inverse=True
    )
    rank_order = np.argsort(endpoint_ranks[first_indices], kind="stable")
    nodes = nodes[rank_order]
    ranks = endpoint_ranks[first_indices][rank_order]
    left, right = np.split(np.argsort(rank_order)[inverse_indices], 2)

    root = np.arange(len(nodes))
    while (left != right).any():
        np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
        while (root != root[root]).any():
            root = root[root]
        left, right = root[left], root[right]
    return pa.table({"node": nodes, "leader": nodes[root], "rank": ranks[root]})
