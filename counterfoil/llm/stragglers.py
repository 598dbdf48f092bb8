"""Run an exact search for edges that star-based matching missed in buckets that still span multiple components.

Most such buckets only share a passage, so each node is first reduced to its foreign shingles: those that also occur in
another component. A node with too few cannot gain a new edge, however large its buckets are. The removed shingles
also lower the similarity bound for every candidate, which prunes pages that share a template but add unique content.
What remains are families of heavily overlapping texts just below the threshold. Nodes outside a family's largest
component (the stragglers) are compared with the whole family in tiles of bounded size. Candidate pairs are never
materialized as rows: each tile is a matrix product that returns only edges between components.
"""

from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    greatest,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from counterfoil.joins import lookup
from counterfoil.llm.ragged import Ragged
from counterfoil.operators.core.components import find_linked_components
from counterfoil.sources.scratch import materialize

# Approximate number of shingles per side of a tile. Each node counts as at least `_NODE_WEIGHT` shingles.
_TILE_WEIGHT = 1_000_000
_NODE_WEIGHT = 1_000
_PRODUCT_COLUMNS = 2048


def is_similar(
    intersection_size: Column | np.ndarray,
    total_size: Column | np.ndarray,
    threshold: Fraction,
) -> Column | np.ndarray:
    """Check whether two sets meet the Jaccard threshold, given their intersection size and the sum of their sizes."""
    return (
        intersection_size * (threshold.denominator + threshold.numerator)
        >= total_size * threshold.numerator
    )


def find_missed_edges(
    members: DataFrame,
    components: DataFrame,
    shingle_sets: DataFrame,
    threshold: Fraction,
    tile_weight: int = _TILE_WEIGHT,
) -> DataFrame:
    """Return edges `(a, b)` between components that have similar nodes in a shared bucket.

    `members` has `bucket` and `node` columns, `shingle_sets` has the `shingles` of each node, and `components` has
    the `component` of each node that is already linked.
    """
    labelled = members.join(components, "node", "left").withColumn(
        "component", coalesce("component", "node")
    )
    unresolved = materialize(_filter_multi_component_buckets(labelled))
    nodes = materialize(
        shingle_sets.join(unresolved.select("node", "component").distinct(), "node")
    )
    candidates = materialize(_filter_by_foreign_shingles(nodes, threshold))
    remaining = materialize(
        _filter_multi_component_buckets(
            _prune_by_similarity_bound(unresolved, candidates, threshold)
        )
    )
    families = find_linked_components(
        remaining.select("node", "bucket"), "node", "bucket"
    ).toDF("node", "family")

    def find_tile_edges(tile: pa.Table) -> pa.Table:
        return _find_similar_pairs(
            tile.filter(tile["straggles"]),
            tile.filter(pc.invert(tile["straggles"])),
            threshold,
        )

    tiles = _tiles(candidates.join(families, "node"), tile_weight)
    return (
        tiles.groupBy("family", "row", "column")
        .applyInArrow(find_tile_edges, "a bigint, b bigint")
        .distinct()
    )


def _filter_multi_component_buckets(members: DataFrame) -> DataFrame:
    return lookup(
        members, _find_multi_component_keys(members, "bucket"), "bucket", "left_semi"
    )


def _find_multi_component_keys(df: DataFrame, key: str) -> DataFrame:
    """Return the keys that occur in more than one component."""
    return (
        df.groupBy(key)
        .agg((F.min("component") < F.max("component")).alias("mixed"))
        .where("mixed")
        .select(key)
    )


def _filter_by_foreign_shingles(nodes: DataFrame, threshold: Fraction) -> DataFrame:
    exploded = nodes.select("node", "component", explode("shingles").alias("shingle"))
    foreign_shingles = lookup(
        exploded.drop("component"),
        _find_multi_component_keys(exploded, "shingle"),
        "shingle",
        "left_semi",
    )
    foreign_sets = foreign_shingles.groupBy("node").agg(
        collect_list("shingle").alias("shingles")
    )
    with_sizes = foreign_sets.join(
        nodes.select(
            "node", "component", F.size("shingles").cast("bigint").alias("size")
        ),
        "node",
    )
    max_intersection = F.size("shingles").cast("bigint")
    return with_sizes.where(
        is_similar(max_intersection, max_intersection + col("size"), threshold)
    )


def _prune_by_similarity_bound(
    members: DataFrame, candidates: DataFrame, threshold: Fraction
) -> DataFrame:
    """Keep the members whose upper bound on Jaccard similarity within their bucket meets the threshold.

    The bound assumes a match with all of the member's foreign shingles and the bucket's minimum non-foreign count.
    """
    counts = candidates.select(
        "node", "size", F.size("shingles").cast("bigint").alias("n_foreign")
    )
    with_counts = materialize(members.join(counts, "node"))
    size = col("size")
    n_foreign = col("n_foreign")
    with_bounds = lookup(
        with_counts,
        with_counts.groupBy("bucket").agg(F.min(size - n_foreign).alias("least_own")),
        "bucket",
    )
    return with_bounds.where(
        is_similar(n_foreign, size + n_foreign + col("least_own"), threshold)
    ).select(*members.columns)


def _tiles(nodes: DataFrame, tile_weight: int) -> DataFrame:
    """Hash-partition each family's stragglers across the rows of a tile grid, and all its nodes across the columns."""
    weights = nodes.groupBy("family", "component").agg(
        F.sum(greatest("size", lit(_NODE_WEIGHT))).alias("weight")
    )
    grids = weights.groupBy("family").agg(
        F.max(struct("weight", "component"))["component"].alias("largest"),
        ceil((F.sum("weight") - F.max("weight")) / tile_weight).alias("rows"),
        ceil(F.sum("weight") / tile_weight).alias("columns"),
    )
    with_grid = materialize(lookup(nodes, grids, "family"))

    def assign_tiles(
        df: DataFrame, is_straggler: bool, partition_axis: str, replicate_axis: str
    ) -> DataFrame:
        return df.select(
            *("family", "component", "size", "shingles"),
            lit(is_straggler).alias("straggles"),
            pmod(xxhash64("node"), f"{partition_axis}s").alias(partition_axis),
            explode(sequence(lit(0), col(f"{replicate_axis}s") - 1)).alias(
                replicate_axis
            ),
        )

    stragglers = assign_tiles(
        with_grid.where("component != largest"),
        True,
        partition_axis="row",
        replicate_axis="column",
    )
    return stragglers.unionByName(
        assign_tiles(with_grid, False, partition_axis="column", replicate_axis="row")
    )


def _find_similar_pairs(
    stragglers: pa.Table, candidates: pa.Table, threshold: Fraction
) -> pa.Table:
    intersections = _intersection_sizes(
        *(
            Ragged.of_lists(side["shingles"].combine_chunks())
            for side in (stragglers, candidates)
        )
    )
    total_sizes = stragglers["size"].to_numpy()[:, None] + candidates["size"].to_numpy()
    left, right = np.nonzero(is_similar(intersections, total_sizes, threshold))
    a = stragglers["component"].to_numpy()[left]
    b = candidates["component"].to_numpy()[right]
    a, b = np.unique(np.stack([np.minimum(a, b), np.maximum(a, b)])[:, a != b], axis=1)
    return pa.table({"a": a, "b": b})


def _intersection_sizes(left: Ragged, right: Ragged) -> np.ndarray:
    """Return the matrix of pairwise intersection sizes between the left and right sets."""
    shared = np.intersect1d(left.values, right.values)
    sides = [side.where(np.isin(side.values, shared)) for side in (left, right)]
    coordinates = [
        (
            side.row_numbers(),
            *np.divmod(np.searchsorted(shared, side.values), _PRODUCT_COLUMNS),
        )
        for side in sides
    ]
    intersections = np.zeros((len(left), len(right)), np.int64)
    for chunk_id in range(-(-len(shared) // _PRODUCT_COLUMNS)):
        indicators = [
            np.zeros((len(side), min(len(shared), _PRODUCT_COLUMNS)), np.float32)
            for side in sides
        ]
        for matrix, (rows, chunk_ids, columns) in zip(indicators, coordinates):
            matrix[rows[chunk_ids == chunk_id], columns[chunk_ids == chunk_id]] = 1
        intersections += (indicators[0] @ indicators[1].T).astype(np.int64)
    return intersections
