"""Detect and redact PII in document DataFrames. Each document is an independent graph, so no shuffle is needed."""

from bisect import bisect_left
from functools import cache, partial
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, xxhash64

from counterfoil.llm.columns import apply_text_udf, sanitize_text
from counterfoil.llm.pii.crf import SkipChainCrf
from counterfoil.llm.pii.examples import generate_synthetic_examples
from counterfoil.llm.pii.patterns import Span, find_pattern_spans

_SPANS_TYPE = (
    "array<struct<kind: string, start: bigint, end: bigint, by_pattern: boolean>>"
)
_SPANS_ARROW_TYPE = pa.list_(
    pa.struct(
        {
            "kind": pa.string(),
            "start": pa.int64(),
            "end": pa.int64(),
            "by_pattern": pa.bool_(),
        }
    )
)


@cache
def starter_model() -> SkipChainCrf:
    """Train a model on synthetic examples to detect names (`name`), local phone numbers (`tel`) and ID numbers (`id`)."""
    texts, spans = generate_synthetic_examples()
    return SkipChainCrf.fit(pa.array(texts), spans)


def fit_model(annotated: DataFrame, max_rows: int = 5000) -> SkipChainCrf:
    """Train on at most `max_rows` hash-sampled rows of `text` and `spans` (each with `kind`, `start` and `end`).

    Null `spans` are treated as empty. A model trained without any spans detects nothing.
    """
    sample = (
        annotated.select(sanitize_text().alias("text"), "spans")
        .orderBy(xxhash64("text"))
        .limit(max_rows)
        .toArrow()
    )
    spans = [
        [Span(*map(span.get, Span._fields)) for span in text_spans or []]
        for text_spans in sample["spans"].to_pylist()
    ]
    return SkipChainCrf.fit(sample["text"].combine_chunks(), spans)


def detect_pii(docs: DataFrame, model: SkipChainCrf) -> DataFrame:
    """Add a `spans` column with each detection's `kind`, `start` and `end` (in code points), sorted by start.

    All matches from `find_pattern_spans` are included and flagged `by_pattern`. Model spans are included unless
    they are contained in a pattern match. Null or empty texts have no spans.
    """
    return docs.withColumn(
        "spans", apply_text_udf(partial(_detect_span_lists, model=model), _SPANS_TYPE)
    )


def redact(docs: DataFrame, model: SkipChainCrf) -> DataFrame:
    """Replace PII in `text` with a placeholder for its kind, such as `[EMAIL]`. Null or PII-free texts are unchanged.

    Overlapping spans are merged into one placeholder. Redacting one number can expose an adjacent match, so the
    patterns are reapplied until nothing matches.
    """
    redacted = apply_text_udf(partial(_redact_batch, model=model), "string")
    return docs.withColumn("text", coalesce(redacted, "text"))


def _detect_span_lists(texts: pa.Array, model: SkipChainCrf) -> pa.Array:
    spans_by_text = []
    for text, model_spans in zip(texts.to_pylist(), model.spans(texts)):
        pattern_spans = find_pattern_spans(text)
        spans = [(*span, True) for span in pattern_spans] + [
            (*span, False) for span in _drop_covered_spans(model_spans, pattern_spans)
        ]
        spans_by_text.append(sorted(spans, key=lambda span: span[1]))
    return pa.array(spans_by_text, _SPANS_ARROW_TYPE)


def _drop_covered_spans(spans: list[Span], covering_spans: list[Span]) -> list[Span]:
    starts = [span.start for span in covering_spans]
    max_ends = [0, *accumulate((span.end for span in covering_spans), max)]
    return [
        span
        for span in spans
        if max_ends[bisect_left(starts, span.start + 1)] < span.end
    ]


def _redact_batch(texts: pa.Array, model: SkipChainCrf) -> pa.Array:
    """Redact a batch of texts, returning null for unchanged ones to avoid serializing them back to the JVM."""
    results = []
    for text, model_spans in zip(texts.to_pylist(), model.spans(texts)):
        pattern_spans = find_pattern_spans(text)
        redacted = None
        spans = sorted(
            pattern_spans + _drop_covered_spans(model_spans, pattern_spans),
            key=lambda span: span.start,
        )
        while spans:
            text = redacted = _mask_spans(text, spans)
            spans = find_pattern_spans(text)
        results.append(redacted)
    return pa.array(results, pa.string())


def _mask_spans(text: str, spans: list[Span]) -> str:
    parts, cursor = [], 0
    for kind, start, end in spans:
        if start >= cursor:
            parts += [text[cursor:start], f"[{kind.upper()}]"]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])
