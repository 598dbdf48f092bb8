"""Tests for PII detection and redaction. All names, addresses and numbers are synthetic."""

import re
from dataclasses import replace
from hashlib import sha256
from itertools import product

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from counterfoil.llm import jobs
from counterfoil.llm.pii.crf import SkipChainCrf
from counterfoil.llm.pii.detection import detect_pii, fit_model, redact, starter_model
from counterfoil.llm.pii.examples import generate_synthetic_examples
from counterfoil.llm.pii.mentions import Mentions
from counterfoil.llm.pii.patterns import find_pattern_spans
from tests.llm.texts import (
    EDGE_CASE_ROWS,
    to_multiset,
    documents,
    prose,
    read_sample_rows,
    with_conflicting_columns,
)

REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def is_valid_match(kind, matched_text):
    digits = [int(digit) for digit in re.findall("[0-9]", matched_text)]
    if kind == "ip":
        return max(map(int, matched_text.split("."))) <= 255
    if kind == "card":
        luhn = "".join(
            str(digit * (1 + i % 2)) for i, digit in enumerate(reversed(digits))
        )
        return 14 <= len(digits) <= 19 and sum(map(int, luhn)) % 10 == 0
    return kind == "email" or 10 <= len(digits) <= 15


def find_reference_spans(text):
    kinds = [kind for kind in REFERENCE_PATTERNS if kind != "email" or "@" in text]
    matches = [
        (kind, match)
        for kind in kinds
        for match in re.finditer(REFERENCE_PATTERNS[kind], text)
    ]
    spans = [
        (kind, *match.span())
        for kind, match in matches
        if is_valid_match(kind, match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def found_in(text, model):
    return [
        (kind, text[start:end]) for kind, start, end in model.spans(pa.array([text]))[0]
    ]


TEXT_FRAGMENTS = [
    "a",
    "_",
    "@",
    "b.c",
    ".",
    "1",
    "255",
    "256",
    "007",
    "1.2",
    " ",
    "-",
    "+1 ",
    "(555)",
    "é",
]
TEXT_FRAGMENTS += ["4111111111111111"]


@given(st.lists(st.sampled_from(TEXT_FRAGMENTS), min_size=10, max_size=80).map("".join))
def test_linear_time_patterns_match_reference_patterns(text):
    assert find_pattern_spans(text) == find_reference_spans(text)


def test_long_non_matching_runs_are_scanned_in_linear_time():
    assert (
        find_pattern_spans(f"@ + . {'a' * 10**6} {'1' * 10**6} {'0' * 5000}1.2.3.4")[
            -1
        ].kind
        == "ip"
    )


def test_report_matches_reference_patterns_with_few_false_positives(
    spark, corpus, sample_dir
):
    mixed_pii = "🙂 jo@mail.example.com, 10.0.0.256 10.0.0.1; 4111-1111-1111-1111; +1 (555) 010-9999 1.2.3.4@a.b"
    rows = [
        *read_sample_rows(sample_dir("sf0.01"), "documents", "doc_id", "text"),
        *EDGE_CASE_ROWS,
        (-1, mixed_pii),
    ]
    expected = []
    for doc_id, text in rows:
        spans = find_reference_spans(text or "")
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        counts = [sum(span[0] == kind for span in spans) for kind in REFERENCE_PATTERNS]
        expected.append(
            (
                doc_id,
                *counts,
                sha256(serialized_spans.encode()).hexdigest(),
                serialized_spans,
            )
        )
    report = jobs.personal_data(spark, corpus(documents=rows)).collect()
    assert to_multiset(row[:-1] for row in report) == to_multiset(
        row[:-1] for row in expected
    )
    assert (to_multiset(report) - to_multiset(expected)).total() <= 0.003 * len(rows)
    assert jobs.personal_data(spark, corpus()).collect() == []


def test_skip_edges_propagate_labels_to_distant_and_similar_mentions():
    model = starter_model()
    suffix = f"{prose(1, 3000)} and Okafor left, but OKAFOR signed."
    assert found_in(f"We met Dr. Okafor there. {suffix}", model) == [
        ("name", "Okafor")
    ] * 2 + [("name", "OKAFOR")]
    assert found_in(suffix, model) == []
    assert model.spans(pa.array(["We met Dr. Okafor", "Okafor left."]))[1] == []
    linear_chain_model = replace(
        model,
        edge_potentials=model.edge_potentials * np.array([1, 0, 0])[:, None, None],
    )
    assert found_in(f"We met Dr. Okafor there. {suffix}", linear_chain_model) == [
        ("name", "Okafor")
    ]


def test_model_precision_and_recall_on_held_out_spans():
    texts, true_spans = generate_synthetic_examples(300, seed=1)
    predicted_spans = starter_model().spans(pa.array(texts))
    true_positives = sum(
        len(set(predicted) & set(expected))
        for predicted, expected in zip(predicted_spans, true_spans)
    )
    assert true_positives / sum(map(len, predicted_spans)) > 0.9
    assert true_positives / sum(map(len, true_spans)) > 0.85


def test_loopy_belief_propagation_approximates_exact_inference():
    mentions = Mentions.of(pa.array(["Ada Lind met Ada LIND"]))
    assert [len(a) for a, _ in mentions.edges] == [2, 1, 1]
    rng = np.random.default_rng(0)
    features = np.unique(mentions.features)
    potentials = rng.normal(0, 0.3, (len(features) + 1, 3)), rng.normal(
        0, 0.7, (3, 3, 3)
    )
    model = SkipChainCrf(("x", "y"), features, *potentials)
    unary = model.feature_potentials[np.searchsorted(features, mentions.features)].sum(
        axis=0
    )
    exact = np.zeros((4, 3))
    for labels in map(np.array, product(range(3), repeat=4)):
        pairwise = sum(
            table[labels[a], labels[b]].sum()
            for (a, b), table in zip(mentions.edges, model.edge_potentials)
        )
        exact[range(4), labels] += np.exp(unary[range(4), labels].sum() + pairwise)
    assert (
        np.abs(
            model.marginals(mentions) - exact / exact.sum(axis=1, keepdims=True)
        ).max()
        < 0.02
    )


def test_redaction_changes_only_pii(spark):
    redactions = {
        "Ask Mrs. Quill at q@mail.example.com today.": "Ask Mrs. [NAME] at [EMAIL] today.",
        "from 10.1.2.254 4111111111111111 on": "from [IP] [CARD] on",
    }
    docs_df = with_conflicting_columns(
        documents(spark, [*EDGE_CASE_ROWS, *((-1, text) for text in redactions)]),
        "spans",
    )
    redacted_df = redact(docs_df, starter_model())
    assert redacted_df.columns == docs_df.columns
    assert to_multiset(redacted_df.select("doc_id", "text")) == to_multiset(
        [*EDGE_CASE_ROWS, *((-1, text) for text in redactions.values())]
    )


def test_model_learns_entity_types_from_annotations(spark):
    schema = "text string, spans array<struct<kind string, start int, end int>>"
    rows = [
        (f"bed B{number} in room R{number}", [("bed", 4, 7)])
        for number in range(10, 60)
    ] + [(None, None)]
    rows += [
        (f"room R{number} has bed B{number}", [("bed", 17, 20)])
        for number in range(10, 60)
    ]
    docs_df = with_conflicting_columns(
        documents(spark, [(1, "room R77 has bed B88 in it")]), "spans"
    )
    predicted_spans = (
        detect_pii(docs_df, fit_model(spark.createDataFrame(rows, schema)))
        .first()
        .spans
    )
    assert list(map(tuple, predicted_spans)) == [("bed", 17, 20, False)]
    assert (
        detect_pii(docs_df, fit_model(spark.createDataFrame([], schema))).first().spans
        == []
    )
