from hashlib import sha256

import numpy as np
import tiktoken
from hypothesis import given
from hypothesis import strategies as st

from counterfoil.llm import bpe, jobs, varints
from counterfoil.llm.tables import resolve_tokenizer_file
from tests.llm.texts import (
    EDGE_CASE_ROWS,
    pack_token_ids,
    to_multiset,
    documents,
    prose,
    read_sample_rows,
    with_conflicting_columns,
)

VOCABULARY = bpe.Vocabulary.load(resolve_tokenizer_file("byte_bpe_multi_50k.tiktoken"))
REFERENCE_ENCODING = tiktoken.Encoding(
    "split",
    pat_str=bpe.SPLIT_PATTERN,
    mergeable_ranks=VOCABULARY.ranks,
    special_tokens={},
)
NO_SPLIT_ENCODING = tiktoken.Encoding(
    "whole", pat_str="(?s).+", mergeable_ranks=VOCABULARY.ranks, special_tokens={}
)


@given(st.text("abenst é日", min_size=1, max_size=60))
def test_word_merge_matches_tiktoken(word):
    assert VOCABULARY.merge(word.encode()) == NO_SPLIT_ENCODING.encode_ordinary(word)


@given(st.lists(st.integers(0, 2**32 - 1)))
def test_varints_round_trip(numbers):
    assert varints.unpack(varints.pack(np.array(numbers, np.int64))).tolist() == numbers


def test_round_trip_matches_tiktoken_on_samples_and_edge_cases(
    spark, corpus, sample_dir
):
    rows = (
        read_sample_rows(sample_dir("sf0.001"), "documents", "doc_id", "text")
        + EDGE_CASE_ROWS
    )
    expected = [
        (
            doc_id,
            len(ids),
            sha256(pack_token_ids(ids)).hexdigest(),
            sha256((text or "").encode()).hexdigest(),
        )
        for doc_id, text in rows
        for ids in [REFERENCE_ENCODING.encode_ordinary(text or "")]
    ]
    assert to_multiset(
        jobs.bpe_round_trip(spark, corpus(documents=rows))
    ) == to_multiset(expected)


def test_each_distinct_word_is_merged_once_across_blocks(spark):
    merge_calls = spark.sparkContext.accumulator(0)

    class CountingVocabulary(bpe.Vocabulary):
        def merge(self, word):
            merge_calls.add(1)
            return [len(word)]

    rows = [(doc_id, f"the same words and {doc_id % 3}") for doc_id in range(30)] + [
        (30, ""),
        (31, None),
    ]
    encoded = bpe.encode(
        with_conflicting_columns(documents(spark, rows), "ids", "block"),
        CountingVocabulary({}),
        block_bytes=1,
    ).collect()
    assert {row.doc_id: row.ids for row in encoded} == dict.fromkeys(
        range(30), [3, 5, 6, 4, 2]
    ) | {30: [], 31: []}
    assert merge_calls.value == 7


def test_decode_preserves_other_columns_and_replaces_unknown_ids(spark, settings):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": 7})
    text = prose(3, 50)
    rows = [
        (1, REFERENCE_ENCODING.encode_ordinary(text)),
        (2, []),
        (3, None),
        (4, [10**6]),
        (4, [10**6]),
        (None, [None]),
    ]
    encoded_df = with_conflicting_columns(
        spark.createDataFrame(rows, "id int, ids array<int>"),
        "decoded",
        "token",
        "position",
    )
    replacement = "\ufffd".encode()
    expected = [
        (1, text.encode()),
        (2, b""),
        (3, b""),
        (4, replacement),
        (4, replacement),
        (None, replacement),
    ]
    decoded_df = bpe.decode(encoded_df.coalesce(1), VOCABULARY).select(
        "id", "decoded", "token"
    )
    assert to_multiset(decoded_df) == to_multiset((*row, "mine") for row in expected)


def test_empty_corpus_returns_no_rows(spark, corpus):
    assert jobs.bpe_round_trip(spark, corpus()).collect() == []
