import corpus_pipeline
from counterfoil.sources.scratch import materialize
from tests.llm.texts import (
    EDGE_CASE_ROWS,
    documents,
    junk,
    encode_with_reference_tokenizer,
    prose,
    with_conflicting_columns,
)

CLEAN_TEXTS = {seed: prose(seed, 80) for seed in range(60)}
JUNK_TEXTS = {seed: junk(seed, 80) for seed in range(60, 100)}
LABELS = [(doc_id, int(doc_id in CLEAN_TEXTS)) for doc_id in range(5, 95)]


def test_applies_all_stages_and_retains_clean_documents(spark, corpus):
    # The email address is synthetic.
    pii_text = f"{prose(200, 200)} jo@mail.example.com {prose(201, 200)}"
    rejected_texts = {
        101: CLEAN_TEXTS[1],
        102: f"{CLEAN_TEXTS[2]} vole",
        103: prose(103, 19),
        104: None,
    }
    texts = CLEAN_TEXTS | JUNK_TEXTS | rejected_texts | {100: pii_text}
    packed = corpus_pipeline.run(
        spark, corpus(documents=list(texts.items()), labels=LABELS)
    ).collect()
    expected_texts = CLEAN_TEXTS | {
        100: pii_text.replace("jo@mail.example.com", "[EMAIL]")
    }
    assert {row.doc_id: row.ids for row in packed} == {
        doc_id: [*encode_with_reference_tokenizer(text), 0]
        for doc_id, text in expected_texts.items()
    }


def test_stages_handle_edge_cases_and_preserve_schema(spark, corpus):
    data_dir = corpus(documents=list((CLEAN_TEXTS | JUNK_TEXTS).items()), labels=LABELS)
    docs_df = documents(spark, [*EDGE_CASE_ROWS, (50, f"{CLEAN_TEXTS[0]} 10.0.0.1")])
    docs_df = docs_df.selectExpr("*", "bigint(length(text)) AS n_chars")
    docs_df = materialize(
        with_conflicting_columns(
            docs_df, "score", "predicted", "kept", "n_words", "spans", "ids", "length"
        )
    )
    for name, stage in corpus_pipeline.STAGES[:-1]:
        result_df = stage(spark, docs_df, data_dir)
        assert result_df.dtypes == docs_df.dtypes, name
        assert all(
            row.kept == "mine" and (row.n_chars or 0) == len(row.text or "")
            for row in result_df.collect()
        ), name
    assert (
        corpus_pipeline.pack_sequences(spark, docs_df, data_dir)
        .where("piece = 0")
        .count()
        == len(EDGE_CASE_ROWS) + 1
    )


def test_empty_corpus_returns_no_rows(spark, corpus):
    assert corpus_pipeline.run(spark, corpus()).collect() == []
