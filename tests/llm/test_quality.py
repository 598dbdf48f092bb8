import re
from collections import Counter
from zlib import crc32

import numpy as np
import pytest

from counterfoil.llm import jobs
from counterfoil.llm.ngram_classifier import fit_ngram_classifier
from counterfoil.llm.quality_ranker import (
    classify_quality,
    fit_ranker,
    build_preference_pairs,
)
from counterfoil.llm.quality_rules import QualityThresholds, apply_quality_rules
from counterfoil.llm.training import sample_per_label
from tests.llm.texts import (
    EDGE_CASE_ROWS,
    to_multiset,
    documents,
    junk,
    prose,
    read_sample_rows,
    with_conflicting_columns,
)


def compute_reference_counts(text):
    words = re.findall(r"[^\x20\x09-\x0d]+", text)
    lines = [line for line in text.split("\n") if line.strip(" \t\v\f\r")]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    num_repeated_words = len(
        {
            start + offset
            for start, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(8)
        }
    )
    failed = len(words) < 20 or 100 * num_repeated_words > 30 * len(words)
    num_symbols = len(re.findall("[#*$%&|<>]", text))
    return (
        len(words),
        len("".join(words)),
        num_symbols,
        len(lines) - len(set(lines)),
        num_repeated_words,
        failed,
    )


@pytest.fixture
def labelled_sample(corpus, sample_dir):
    """Write sample and edge-case documents with the held-out labels flipped.

    Return the corpus directory, the document rows and the true held-out labels.
    """
    labels = read_sample_rows(sample_dir("sf0.01"), "labels", "doc_id", "quality")
    true_labels = {
        doc_id: label
        for doc_id, label in labels
        if crc32(str(doc_id).encode()) % 4 == 2
    }
    edge_case_texts = [
        "a\n\na\n \n \na \r\na",
        "x " * 8,
        "x " * 9,
        f"{prose(1, 9)} | {prose(2, 41)} {prose(1, 9)}",
    ]
    edge_case_docs = [
        (doc_id and -doc_id, text) for doc_id, text in EDGE_CASE_ROWS[1:]
    ] + [(-50, text) for text in [None, *edge_case_texts]]
    rows = (
        read_sample_rows(sample_dir("sf0.01"), "documents", "doc_id", "text")
        + edge_case_docs
    )
    flipped_labels = [
        (doc_id, label ^ (doc_id in true_labels)) for doc_id, label in labels
    ]
    edge_case_labels = [
        (None, 1),
        (-1, None),
        (-2, 0),
        (-2, 1),
        (-999, 0),
        flipped_labels[0],
    ]
    return (
        corpus(documents=rows, labels=flipped_labels + edge_case_labels),
        rows,
        true_labels,
    )


def test_ranker_predicts_held_out_labels(spark, labelled_sample):
    data_dir, rows, true_labels = labelled_sample
    scored = jobs.score_quality(spark, data_dir).collect()
    assert Counter(row.doc_id for row in scored) == Counter(
        doc_id for doc_id, _ in rows
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.7) for row in scored
    )
    for label in (0, 1):
        held_out_rows = [row for row in scored if true_labels.get(row.doc_id) == label]
        assert (
            np.mean([row.held_out and row.predicted == label for row in held_out_rows])
            > 0.9
        )


def test_ranks_documents_by_preference_and_rejects_bottom_quantile(spark):
    def make_noisy_text(seed, level):
        return f"{prose(seed, 200 - 20 * level)} {junk(3 * seed, 20 * level)}"

    pairs = [
        (make_noisy_text(seed, seed % 9), make_noisy_text(seed, seed % 9 + 1))
        for seed in range(90)
    ] + [(None, "")]
    ranker = fit_ranker(spark.createDataFrame(pairs, "preferred string, other string"))
    docs_df = with_conflicting_columns(
        documents(
            spark, [(level, make_noisy_text(500, level)) for level in range(10)] * 2
        ),
        "score",
        "step",
    )
    for fraction, num_rejected in ((0, 0), (0.3, 3), (0.35, 3), (1, 10)):
        ranked = sorted(
            classify_quality(docs_df, ranker, reject_share=fraction).collect(),
            key=lambda row: -row.score,
        )[::2]
        assert [row.doc_id for row in ranked] == list(range(10))
        assert [row.predicted for row in ranked] == [1] * (10 - num_rejected) + [
            0
        ] * num_rejected


def test_label_samples_and_preference_pairs_respect_size_limits(spark):
    labels_df = spark.range(3000).selectExpr("id AS doc_id", "int(id >= 7) AS label")
    assert to_multiset(
        sample_per_label(labels_df, 50).groupBy("label").count()
    ) == to_multiset([(0, 7), (1, 50)])
    pairs = build_preference_pairs(
        labels_df.selectExpr("doc_id", "string(doc_id) AS text"),
        labels_df,
        50,
        rivals=3,
    ).collect()
    assert len(set(pairs)) == len(pairs) == 150
    assert all(int(preferred) >= 7 > int(other) for preferred, other in pairs)


def test_rules_match_reference_counts_and_retain_good_documents(spark, labelled_sample):
    data_dir, rows, true_labels = labelled_sample
    results = jobs.evaluate_quality_rules(spark, data_dir).collect()
    assert to_multiset(row[:7] for row in results) == to_multiset(
        (doc_id, *compute_reference_counts(text or "")) for doc_id, text in rows
    )
    assert not any(row.kept and row.base_failed for row in results)
    for label in (0, 1):
        held_out_rows = [
            row
            for row in results
            if true_labels.get(row.doc_id) == label and not row.base_failed
        ]
        assert np.mean([row.kept == label for row in held_out_rows]) > 0.95


def test_classifier_probabilities_are_calibrated(spark):
    # 95% of clean texts and 30% of junk texts get a positive label.
    rng = np.random.default_rng(0)
    docs_df = documents(
        spark, [(seed, (prose if seed % 4 else junk)(seed, 40)) for seed in range(6000)]
    )
    rows = [
        (seed, int(rng.random() < (0.95 if seed % 4 else 0.3))) for seed in range(5000)
    ]
    model = fit_ngram_classifier(
        docs_df, spark.createDataFrame(rows, "doc_id bigint, label int")
    )
    held_out_df = with_conflicting_columns(
        docs_df.where("doc_id >= 5000"), "kept", "probability"
    )
    results = apply_quality_rules(
        held_out_df, model, QualityThresholds(min_probability=0.7)
    ).collect()
    assert np.mean(
        [row.probability for row in results if row.doc_id % 4]
    ) == pytest.approx(0.95, abs=0.03)
    assert np.mean(
        [row.probability for row in results if not row.doc_id % 4]
    ) == pytest.approx(0.3, abs=0.1)
    assert all(row.kept == (row.probability >= 0.7) for row in results)


@pytest.mark.parametrize("labels", [[], [(1, 1), (3, 1)]])
def test_models_accept_all_documents_without_negative_examples(spark, corpus, labels):
    data_dir = corpus(
        documents=[(1, prose(1, 50)), (2, junk(2, 50)), (3, prose(3, 50))],
        labels=labels,
    )
    assert [row.predicted for row in jobs.score_quality(spark, data_dir).collect()] == [
        1,
        1,
        1,
    ]
    assert [
        row.kept for row in jobs.evaluate_quality_rules(spark, data_dir).collect()
    ] == [True] * 3


def test_empty_corpus_returns_no_rows(spark, corpus):
    assert (
        jobs.score_quality(spark, corpus()).collect()
        == jobs.evaluate_quality_rules(spark, corpus()).collect()
        == []
    )
