from itertools import accumulate, groupby, pairwise
from zlib import crc32

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from counterfoil.llm import jobs
from counterfoil.llm.packing import (
    BestFitConfig,
    assemble_sequences,
    split_into_pieces,
    pack_pieces,
)
from tests.llm.texts import (
    EDGE_CASE_ROWS,
    pack_token_ids,
    to_multiset,
    encode_with_reference_tokenizer,
    read_sample_rows,
    with_conflicting_columns,
)

FIT_METRICS = st.sampled_from(["dot_product", "residual_norm"])


def sequence_lengths(packed):
    """Return the token count of each sequence, asserting that its pieces are contiguous."""
    totals = []
    for _, pieces in groupby(
        sorted((row.sequence_id, row.offset, row.length) for row in packed),
        lambda row: row[0],
    ):
        _, offsets, lengths = zip(*pieces)
        assert list(offsets) == [0, *accumulate(lengths[:-1])]
        totals.append(sum(lengths))
    return totals


@given(st.lists(st.integers(1, 16), max_size=40), FIT_METRICS)
def test_best_fit_placement_matches_brute_force(lengths, metric):
    capacity, weights = (16, 4, 128), (1, 0.5, 0.25)
    sequences, expected = [], {}
    for piece in sorted(range(len(lengths)), key=lambda piece: -lengths[piece]):
        length, candidates = lengths[piece], []
        for sequence_id, sequence in enumerate(sequences):
            residual = [
                1 - sum(size**power for size in [*sequence, length]) / limit
                for power, limit in zip((1, 0, 2), capacity)
            ]
            multiplier = (
                residual
                if metric == "residual_norm"
                else np.array([length, 1, length**2]) / capacity
            )
            if min(residual) >= 0:
                candidates.append(
                    (np.dot(weights, np.multiply(residual, multiplier)), sequence_id)
                )
        if not candidates:
            sequences.append([])
        best_id = min(candidates)[1] if candidates else len(sequences) - 1
        expected[piece] = best_id, sum(sequences[best_id])
        sequences[best_id].append(length)
    assert (
        dict(
            enumerate(
                zip(
                    *BestFitConfig(*capacity, weights, metric).place(
                        np.array(lengths, np.int64)
                    )
                )
            )
        )
        == expected
    )


def test_packs_every_token_once_with_near_optimal_sequence_count(
    spark, corpus, sample_dir
):
    rows = (
        read_sample_rows(sample_dir("sf0.01"), "documents", "doc_id", "text")
        + EDGE_CASE_ROWS
    )
    rows += [(-count, " a" * count) for count in (2047, 2048, 4095)]
    expected = []
    for doc_id, text in rows:
        ids = [*encode_with_reference_tokenizer(text), 0]
        for piece, (start, stop) in enumerate(
            pairwise([0, *range(len(ids), 0, -2048)[::-1]])
        ):
            expected.append(
                (
                    doc_id,
                    piece,
                    start,
                    stop - start,
                    crc32(pack_token_ids(ids[start:stop])),
                )
            )
    packed = jobs.pack_documents(spark, corpus(documents=rows)).collect()
    assert to_multiset(row[:5] for row in packed) == to_multiset(expected)
    totals = sequence_lengths(packed)
    assert max(totals) <= 2048
    assert len(totals) <= 1.005 * sum(totals) / 2048 + 1
    assert jobs.pack_documents(spark, corpus()).collect() == []


@pytest.mark.parametrize(
    "group_pieces", [100, 10], ids=["a task for each group", "more groups than tasks"]
)
def test_packs_groups_independently_and_assembles_sequences(spark, group_pieces):
    rows = [(doc_id, [doc_id] * (1 + doc_id % 23)) for doc_id in range(200)] + [
        (5, [5, 5])
    ] * 100
    tokens_df = spark.createDataFrame(
        [*rows, (900, None), (901, [])], "doc_id bigint, ids array<int>"
    )
    pieces_df = with_conflicting_columns(
        split_into_pieces(tokens_df, max_tokens=16), "offset", "number", "group"
    )
    packed_df = pack_pieces(pieces_df, BestFitConfig(16), group_pieces)
    assert max(sequence_lengths(packed_df.where("number = 'mine'").collect())) == 16
    sequences = assemble_sequences(packed_df).collect()
    assert sorted(token for row in sequences for token in row.ids) == sorted(
        token for _, ids in rows for token in ids
    )
    assert all(
        [row.ids[offset] for offset in row.offsets] == row.doc_ids for row in sequences
    )


def test_rejects_unsplit_document_exceeding_capacity():
    with pytest.raises(ValueError, match="cut documents"):
        BestFitConfig(16).place(np.array([17]))
