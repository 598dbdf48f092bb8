from zlib import crc32

import pyarrow as pa

from counterfoil.llm import jobs
from counterfoil.llm.language_id import (
    SpectrumFeaturizer,
    fit_language_model,
    identify_language,
)
from tests.llm.texts import (
    EDGE_CASE_ROWS,
    documents,
    prose,
    read_sample_rows,
    with_conflicting_columns,
)

# The first two synthetic languages share an alphabet and differ only in letter order.
SYLLABLES = {"ab": "ka lo mi", "ba": "ak ol im", "ru": "да не по", "zh": "中 文 字 人"}


def test_spectrum_kernel_counts_shared_ngrams_of_all_lengths():
    texts = ["Abab c", "bab éc"]
    padded = [f" {text.lower()} " for text in texts]
    ngrams = [
        {
            text[start : start + length]
            for length in range(1, 5)
            for start in range(len(text))
        }
        for text in padded
    ]
    presence = SpectrumFeaturizer().presence(pa.array(texts)).astype(int)
    assert (presence @ presence.T).tolist() == [
        [len(a & b) for b in ngrams] for a in ngrams
    ]


def test_predicts_held_out_languages_without_label_leakage(spark, corpus, sample_dir):
    rows = read_sample_rows(sample_dir("sf0.01"), "documents", "doc_id", "text", "lang")
    true_labels = {
        doc_id: lang for doc_id, _, lang in rows if crc32(str(doc_id).encode()) % 4 == 2
    }
    masked_rows = [
        (doc_id, text, "xx" if doc_id in true_labels else lang)
        for doc_id, text, lang in rows
    ]
    predictions = jobs.predict_languages(spark, corpus(documents=masked_rows)).collect()
    assert {row.doc_id for row in predictions if row.held_out} == set(true_labels)
    assert sum(
        row.lang_pred == true_labels.get(row.doc_id) for row in predictions
    ) >= 0.98 * len(true_labels)
    assert all(row.lang_pred != "xx" and 0 <= row.score <= 1 for row in predictions)


def test_handles_non_latin_scripts_duplicates_and_edge_cases(spark):
    rows = [
        (seed, prose(seed, 30, SYLLABLES[lang]), lang)
        for lang in SYLLABLES
        for seed in range(20)
    ]
    rows += [(seed, prose(0, 30, SYLLABLES["ab"]), "ab") for seed in range(100, 130)]
    rows += [(1, None, "empty"), (2, "text", None), (None, "ka lo", "ab")]
    model = fit_language_model(
        spark.createDataFrame(rows, "doc_id int, text string, lang string"),
        30,
        landmarks=20,
    )
    assert model.languages == list(SYLLABLES)

    expected = {prose(99, 10, syllables): lang for lang, syllables in SYLLABLES.items()}
    expected |= dict.fromkeys([None, "", " ", "12 + 3 🙂"], "und")
    docs_df = with_conflicting_columns(
        documents(spark, [*EDGE_CASE_ROWS, *enumerate(expected)]), "score", "lang"
    )
    predictions = identify_language(docs_df, model).collect()
    assert len(predictions) == len(EDGE_CASE_ROWS) + len(expected)
    assert {
        row.text: row.lang_pred for row in predictions if row.text in expected
    } == expected
    assert all(
        row.lang == "mine" and (row.score == 0 or row.lang_pred != "und")
        for row in predictions
    )


def test_predicts_undetermined_without_labels(spark, corpus):
    assert jobs.predict_languages(spark, corpus(documents=[(1, "words")])).first()[
        2:
    ] == ("und", 0)
    assert jobs.predict_languages(spark, corpus()).collect() == []
