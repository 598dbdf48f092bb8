from itertools import accumulate
from pathlib import Path
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from counterfoil.llm import jobs, simple8b
from counterfoil.llm.tables import resolve_tokenizer_file
from counterfoil.llm.token_files import ShardReader, read_token_files, write_token_files
from counterfoil.llm.tokenizing import Tokenization, tokenize
from tests.llm.texts import (
    EDGE_CASE_ROWS,
    pack_token_ids,
    to_multiset,
    documents,
    encode_with_reference_tokenizer,
    prose,
    read_sample_rows,
    with_conflicting_columns,
)

RUNS = st.tuples(st.integers(0, 63), st.integers(1, 130), st.sampled_from([1, 1, -1]))


@given(st.lists(RUNS, max_size=8), st.sampled_from([1, 7, 128, 512]))
def test_simple8b_round_trips_from_block_offsets(runs, block_size):
    ids = np.array(
        [
            sign * (2**bits - 1) >> step % 3
            for bits, count, sign in runs
            for step in range(count)
        ],
        np.int64,
    )
    words, offsets = simple8b.encode(ids, block_size)
    assert simple8b.decode(words).tolist() == ids.tolist()
    for block, offset in list(enumerate(offsets))[-3:]:
        assert (
            simple8b.decode(words[offset:]).tolist()
            == ids[block * block_size :].tolist()
        )


def test_simple8b_packs_max_ids_per_word():
    words, _ = simple8b.encode(
        np.array([0] * 120 + [1] * 60 + [4095] * 5 + [50_000, 2, 3] + [-100]), 512
    )
    assert (words >> 60).tolist() == [1, 2, 11, 13, 15, simple8b.ESCAPE_SELECTOR]
    assert words[3] == 13 << 60 | 3 << 40 | 2 << 20 | 50_000


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_token_ids_match_reference_tokenizer(spark, name):
    fragments = [
        " ",
        " ",
        "\n",
        "\t",
        "\u00a0",
        "\u2003",
        "\x1c",
        "a",
        "the",
        "'",
        "'s",
        "ll",
        ".",
        "1",
        "é",
        "日",
        "’",
    ]
    rng = np.random.default_rng(0)
    rows = [
        *EDGE_CASE_ROWS,
        *enumerate("".join(rng.choice(fragments, 12)) for _ in range(3000)),
    ]
    actual = tokenize(
        documents(spark, rows), Tokenization.load(resolve_tokenizer_file(name))
    ).collect()
    assert [row.ids for row in actual] == [
        encode_with_reference_tokenizer(text, name) for _, text in rows
    ]


@pytest.mark.parametrize(
    "filled", [(), (0, 2), (1,)], ids=["all empty", "empty between", "empty around"]
)
def test_token_ids_stay_aligned_across_long_runs_of_empty_texts(spark, filled):
    texts = [prose(seed, 5) if seed // 2100 in filled else "" for seed in range(6300)]
    docs_df = documents(spark, enumerate(texts)).coalesce(1)
    actual = tokenize(
        docs_df, Tokenization.load(resolve_tokenizer_file("byte_bpe_50k.json"))
    ).collect()
    assert [row.ids for row in actual] == [
        encode_with_reference_tokenizer(text) for text in texts
    ]


def test_store_token_ids_orders_documents_by_id_across_shards(
    spark, corpus, sample_dir, settings, work_dir
):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    samples = read_sample_rows(sample_dir("sf0.001"), "documents", "doc_id", "text")
    rows = [(1000 - doc_id, text) for doc_id, text in samples] + EDGE_CASE_ROWS
    report = (
        jobs.store_token_ids(spark, corpus(documents=rows), work_dir)
        .orderBy("start")
        .collect()
    )
    expected = [
        (doc_id, len(ids), crc32(pack_token_ids(ids)))
        for doc_id, text in rows
        for ids in [[*encode_with_reference_tokenizer(text), 0]]
    ]
    assert to_multiset(
        (row.doc_id, row.n_tokens, row.ids_crc32) for row in report
    ) == to_multiset(expected)
    assert [row.doc_id for row in report] == [
        *sorted(doc_id for doc_id, _ in rows if doc_id is not None),
        None,
    ]
    assert [row.start for row in report] == [
        0,
        *accumulate(row.n_tokens for row in report[:-1]),
    ]
    assert len(list(Path(work_dir).glob("*.s8b"))) > 1
    assert jobs.store_token_ids(spark, corpus()).collect() == []


def test_shards_support_random_access_and_orphan_files_are_ignored(spark, work_dir):
    rows = [(7, list(range(100))), (None, [-100, 2**62]), (7, []), (3, None)]
    tokens_df = with_conflicting_columns(
        spark.createDataFrame(rows, "doc_id int, ids array<bigint>"), "start"
    ).coalesce(1)
    write_token_files(tokens_df, work_dir, block_ids=16)
    (shard_path,) = Path(work_dir).glob("*.s8b")
    assert ShardReader(pa.memory_map(str(shard_path))).ids(30, 101).tolist() == [
        *range(30, 100),
        -100,
    ]

    # Simulate a truncated shard left behind by a lost executor.
    orphan_path = shard_path.with_name("tokens-000000-lost.s8b")
    orphan_path.write_bytes(shard_path.read_bytes()[:-8])
    with pytest.raises(ValueError, match="not a complete"):
        ShardReader(pa.memory_map(str(orphan_path)))
    stored_rows = read_token_files(spark, work_dir).collect()
    assert [(row.doc_id, row.ids) for row in stored_rows] == [
        (doc_id, ids or []) for doc_id, ids in rows
    ]
