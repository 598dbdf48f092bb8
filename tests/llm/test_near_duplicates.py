import re
from fractions import Fraction
from itertools import combinations
from random import Random
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest

from counterfoil.llm import jobs, stragglers
from counterfoil.llm.minhash import compute_shingle_sets, compute_signatures
from counterfoil.llm.near_duplicates import (
    deduplicate_by_group,
    find_near_duplicate_groups,
)
from counterfoil.llm.stragglers import find_missed_edges
from tests.llm.texts import (
    EDGE_CASE_ROWS,
    to_multiset,
    documents,
    prose,
    read_sample_rows,
    with_conflicting_columns,
)


def shingles(text):
    words = re.findall(rb"[^\x20\x09-\x0d]+", (text or "").encode().lower())
    return {
        tuple(words[start : start + 5]) for start in range(max(1, len(words) - 4))
    } - {()}


def brute_force_near_duplicates(rows):
    shingle_sets = [shingles(text) for _, text in rows]
    groups = [{i} for i in range(len(rows))]
    for a, b in combinations(
        [i for i in range(len(rows)) if shingle_sets[i] and rows[i][0] is not None], 2
    ):
        overlap = len(shingle_sets[a] & shingle_sets[b])
        if groups[a] is not groups[b] and 100 * overlap >= 75 * (
            len(shingle_sets[a]) + len(shingle_sets[b]) - overlap
        ):
            for i in (merged := groups[a] | groups[b]):
                groups[i] = merged
    min_ids = [min(rows[i][0] for i in group) for group in groups]
    return [
        (row[0], len(shingle_set), min_id, min_id is not None and row[0] == min_id)
        for row, shingle_set, min_id in zip(rows, shingle_sets, min_ids)
    ]


def apply_random_edits(text, seed, num_edits):
    rng, words = Random(seed), text.split()
    for i in rng.sample(range(len(words)), num_edits):
        words[i] = f"edit{seed}"
    return " ".join(words)


def make_numbered_words(start, stop):
    return " ".join(f"w{number}" for number in range(start, stop))


def test_groups_match_brute_force(spark, sample_dir):
    variants = [
        apply_random_edits(prose(5, 150), seed, 1 + seed % 4) for seed in range(120)
    ]
    shared_passage = [
        f"{prose(6, 60)} {prose(seed, 5 + seed % 30)}" for seed in range(100, 180)
    ]
    transitive_chain = [
        make_numbered_words(start, start + 104) for start in range(0, 200, 10)
    ]
    at_and_below_threshold = [
        make_numbered_words(1000, stop) for stop in (1079, 1104)
    ] + [make_numbered_words(1026, 1104)]
    short_texts = ["a b c", "A  B\nC", "a b c d", "É b", "é b", " ", None]
    samples = [
        text for (text,) in read_sample_rows(sample_dir("sf0.001"), "documents", "text")
    ]
    texts = (
        variants
        + shared_passage
        + transitive_chain
        + at_and_below_threshold
        + short_texts
        + samples
        + [prose(7, 40)] * 200
    )
    Random(0).shuffle(texts)
    rows = [*enumerate(texts, start=100), *EDGE_CASE_ROWS]
    docs_df = with_conflicting_columns(documents(spark, rows), "kept", "node", "digest")
    groups_df = find_near_duplicate_groups(docs_df)
    expected = brute_force_near_duplicates(rows)
    assert to_multiset(groups_df) == to_multiset(expected)

    deduplicated_df = deduplicate_by_group(docs_df, groups_df)
    assert deduplicated_df.columns == docs_df.columns
    assert to_multiset(deduplicated_df.select("doc_id", "kept")) == to_multiset(
        {(row[0], "mine") for row in expected if row[3]}
    )


@pytest.mark.parametrize("tile_weight", [4000, 700])
def test_tiled_comparison_finds_edges_between_non_central_nodes(spark, tile_weight):
    base = set(range(100))
    shingle_sets = [
        base - set(range(node // 2 * 15, node // 2 * 15 + 15)) | {1000 + node}
        for node in range(12)
    ]
    shingle_sets.append(set(range(50)) | set(range(2000, 2050)))
    members_df = spark.createDataFrame(
        [(7, node) for node in range(13)], "bucket bigint, node bigint"
    )
    shingles_df = spark.createDataFrame(
        list(enumerate(map(list, shingle_sets))), "node bigint, shingles array<bigint>"
    )
    components_df = spark.createDataFrame(
        [(0, 0), (1, 0)], "node bigint, component bigint"
    )
    edges_df = find_missed_edges(
        members_df, components_df, shingles_df, Fraction(3, 4), tile_weight
    )
    assert to_multiset(edges_df) == to_multiset(
        (node, node + 1) for node in range(2, 12, 2)
    )


def test_prunes_templated_pages_that_cannot_reach_threshold(spark):
    # 90 shared shingles and 15 unique per page give a Jaccard similarity of exactly 75%. One more unique drops below it.
    unique_counts = [15, 15, *[16] * 500]
    rows = [
        (node, [*range(90), *range(100 * node + 100, 100 * node + 100 + size)])
        for node, size in enumerate(unique_counts)
    ]
    shingles_df = spark.createDataFrame(rows, "node bigint, shingles array<bigint>")
    empty_components_df = spark.createDataFrame([], "node bigint, component bigint")
    with patch.object(stragglers, "_tiles", wraps=stragglers._tiles) as tiles_spy:
        edges_df = find_missed_edges(
            shingles_df.selectExpr("7L AS bucket", "node"),
            empty_components_df,
            shingles_df,
            Fraction(3, 4),
        )
    assert to_multiset(edges_df) == to_multiset([(0, 1)])
    assert to_multiset(tiles_spy.call_args.args[0].select("node")) == to_multiset(
        [(0,), (1,)]
    )


def test_minhash_estimates_similarity_when_most_bins_are_empty():
    for size in (4, 40, 4000):
        starts = range(0, 10**6, 10**4)
        pairs = [
            [make_numbered_words(start, start + 4 + count) for start in starts]
            for count in (size, size * 3 // 4)
        ]
        left, right = (
            compute_signatures(compute_shingle_sets(pa.array(texts), 5), 200)
            for texts in pairs
        )
        assert abs(np.mean(left == right) - 0.75) < 0.02
        assert not (left[1:] == left[:-1]).any()


def test_empty_corpus_returns_no_rows(spark, corpus):
    assert jobs.near_duplicates(spark, corpus()).collect() == []
