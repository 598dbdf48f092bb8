"""Group near-duplicate documents by the Jaccard similarity of their word shingles.

1. Collapse documents with identical shingle sets into one node, so exact duplicates add no further cost.
2. Assign similar nodes to shared buckets using MinHash LSH.
3. Generate candidate pairs as a star graph per bucket, linking the most central node to every other node
   instead of comparing all pairs. Verify each candidate against the full shingle sets.
4. A star misses pairs that are similar to each other but not to the centre, so buckets that still span
   multiple components are resolved exactly in the `stragglers` module.

No bucket is capped or dropped. With the default 40 bands of 5 rows, the probability that a pair shares no bucket
is about 2e-5 at exactly 75% similarity and about 1e-7 at 80%.
"""

from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    count,
    explode,
    expr,
    min_by,
    monotonically_increasing_id,
    struct,
    xxhash64,
)
from xxhash import xxh3_128_digest

from counterfoil.joins import lookup, broadcast_prefilter
from counterfoil.llm.columns import row_as_struct, apply_text_udf, make_struct_array
from counterfoil.llm.minhash import compute_lsh_buckets, compute_shingle_sets
from counterfoil.llm.ragged import Ragged, matrix_to_arrow
from counterfoil.llm.stragglers import is_similar, find_missed_edges
from counterfoil.operators.core.components import connected_components
from counterfoil.sources.scratch import materialize, scratch_scope


def find_near_duplicate_groups(
    docs: DataFrame,
    threshold: float = 0.75,
    shingle_words: int = 5,
    bands: int = 40,
    band_rows: int = 5,
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` and a `kept` flag for each input row.

    Documents are linked if the Jaccard similarity of their shingle sets is at least `threshold`. `component_id`
    is the minimum id in the connected component, and the document with that id is kept. Texts with no words are
    never linked. Rows with duplicate ids are each evaluated on their own text. Rows with a null id are never
    linked, have a null component and are not kept. Other columns are dropped.
    """
    sketch = partial(
        _compute_sketches, shingle_words=shingle_words, bands=bands, band_rows=band_rows
    )
    sketch = apply_text_udf(
        sketch, "n_shingles bigint, digest binary, buckets array<bigint>"
    )
    texts = docs.select("doc_id", xxhash64("text").alias("text_hash"), "text")
    with scratch_scope(docs.sparkSession) as persist_result:
        sketches = materialize(
            texts.withColumn("text", sketch).select("doc_id", "text_hash", "text.*")
        )
        sketches = sketches.withColumn(
            "digest", expr("if(doc_id IS NOT NULL AND n_shingles > 0, digest, NULL)")
        )
        nodes = materialize(_deduplicate_shingle_sets(sketches))
        bucket_members = materialize(_find_candidate_buckets(nodes))
        shingle_sets = materialize(
            _recompute_shingles(
                texts,
                nodes.join(bucket_members.select("node").distinct(), "node"),
                shingle_words,
            )
        )
        components = _find_components(
            bucket_members, shingle_sets, Fraction(str(threshold))
        )

        labelled = nodes.join(components, "node", "left").withColumn(
            "component", coalesce("component", "node")
        )
        component_ids = labelled.groupBy("component").agg(
            F.min("doc_id").alias("component_id")
        )
        component_by_digest = lookup(
            labelled.select("digest", "component"), component_ids, "component"
        ).drop("component")
        grouped = lookup(
            sketches.select("doc_id", "n_shingles", "digest"),
            component_by_digest,
            "digest",
            "left",
        )
        grouped = grouped.select(
            "doc_id",
            "n_shingles",
            coalesce("component_id", "doc_id").alias("component_id"),
        )
        return persist_result(
            grouped.withColumn("kept", expr("coalesce(doc_id = component_id, false)"))
        )


def deduplicate_by_group(docs: DataFrame, groups: DataFrame) -> DataFrame:
    """Return the documents marked as `kept` by `find_near_duplicate_groups`, preserving all columns.

    Rows that share a kept id are deduplicated to one row. Rows with a null id are dropped.
    """
    id_stats = groups.groupBy("doc_id").agg(
        F.max("kept").alias("kept"), count("*").alias("uses")
    )
    duplicate_ids = materialize(
        id_stats.where("doc_id IS NOT NULL AND (NOT kept OR uses > 1)").select(
            "doc_id", "kept"
        )
    )
    rows = docs.where("doc_id IS NOT NULL").select("doc_id", row_as_struct(docs))
    unique_rows = rows.join(duplicate_ids, "doc_id", "left_anti")
    if duplicate_ids.where("kept").isEmpty():
        return unique_rows.select("row.*")
    duplicate_rows = rows.join(duplicate_ids.where("kept"), "doc_id", "left_semi")
    deduplicated = duplicate_rows.groupBy("doc_id").agg(
        min_by("row", xxhash64("row.text")).alias("row")
    )
    return unique_rows.unionByName(deduplicated).select("row.*")


def _compute_sketches(
    texts: pa.Array, shingle_words: int, bands: int, band_rows: int
) -> pa.Array:
    shingle_sets = compute_shingle_sets(texts, shingle_words)
    digests = pa.array(map(xxh3_128_digest, shingle_sets.rows()), pa.binary())
    buckets = matrix_to_arrow(compute_lsh_buckets(shingle_sets, bands, band_rows))
    return make_struct_array(
        n_shingles=shingle_sets.sizes, digest=digests, buckets=buckets
    )


def _deduplicate_shingle_sets(sketches: DataFrame) -> DataFrame:
    """Assign a `node` id to each distinct shingle set, represented by the document with the lowest `doc_id`."""
    first_doc = F.min(struct("doc_id", "text_hash", "buckets")).alias("first")
    nodes = sketches.where("digest IS NOT NULL").groupBy("digest").agg(first_doc)
    return nodes.select(
        monotonically_increasing_id().alias("node"), "digest", "first.*"
    )


def _find_candidate_buckets(nodes: DataFrame) -> DataFrame:
    """Return `bucket`, `node` and `centrality` for every member of a bucket with more than one node.

    Centrality measures how often a node collides with others. It is highest for the original of a set of edited
    copies, which is the node most likely to match all of them.
    """
    node_buckets = nodes.select("node", explode("buckets").alias("bucket"))
    bucket_sizes = node_buckets.groupBy("bucket").count().where("count > 1")
    centrality = F.sum("count").over(Window.partitionBy("node"))
    return lookup(node_buckets, bucket_sizes, "bucket").select(
        "bucket", "node", centrality.alias("centrality")
    )


def _recompute_shingles(
    texts: DataFrame, nodes: DataFrame, shingle_words: int
) -> DataFrame:
    """Recompute `shingles` for the given nodes, which is cheaper than storing them for every document."""

    def shingle_batch(batch: pa.Array) -> pa.Array:
        shingle_sets = compute_shingle_sets(batch, shingle_words)
        return Ragged(
            shingle_sets.values.view(np.int64), shingle_sets.offsets
        ).to_arrow()

    node_keys = materialize(nodes.select("doc_id", "text_hash", "node"))
    node_texts = texts.transform(broadcast_prefilter(node_keys.select("doc_id"))).join(
        node_keys, ["doc_id", "text_hash"]
    )
    return node_texts.dropDuplicates(["node"]).select(
        "node", apply_text_udf(shingle_batch, "array<bigint>").alias("shingles")
    )


def _find_components(
    bucket_members: DataFrame, shingle_sets: DataFrame, threshold: Fraction
) -> DataFrame:
    centres = bucket_members.groupBy("bucket").agg(
        F.max(struct("centrality", "node"))["node"].alias("a")
    )
    star_edges = (
        lookup(bucket_members.selectExpr("bucket", "node AS b"), centres, "bucket")
        .where("a != b")
        .select("a", "b")
    )
    candidates = (
        star_edges.distinct()
        .join(shingle_sets.toDF("b", "b_set"), "b")
        .join(shingle_sets.toDF("a", "a_set"), "a")
    )
    intersection_size = expr("bigint(size(array_intersect(a_set, b_set)))")
    total_size = expr("bigint(size(a_set)) + size(b_set)")
    edges = materialize(
        candidates.where(is_similar(intersection_size, total_size, threshold)).select(
            "a", "b"
        )
    )
    components = connected_components(edges)
    missed_edges = materialize(
        find_missed_edges(
            bucket_members.select("bucket", "node"), components, shingle_sets, threshold
        )
    )
    return (
        components
        if missed_edges.isEmpty()
        else connected_components(components.toDF("a", "b").unionByName(missed_edges))
    )
