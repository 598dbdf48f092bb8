"""Check documents against fixed thresholds for length, repetition and classifier probability."""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from counterfoil.llm.columns import apply_text_udf, make_struct_array
from counterfoil.llm.ngram_classifier import NgramClassifier
from counterfoil.llm.ragged import Ragged, code_points, mix64, map_code_points, words

SYMBOLS = "#*$%&|<>"
REPEAT_WINDOW = 8

_COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds that a document must meet. All bounds are inclusive."""

    min_words: int = 20
    max_repeat_percent: int = 30
    min_probability: float = 0.5


def apply_quality_rules(
    docs: DataFrame,
    model: NgramClassifier,
    thresholds: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Add text metrics, the model's `probability` of good quality, and the `base_failed` and `kept` flags.

    Words are split on ASCII whitespace. `n_words` counts them, `word_chars` counts their code points, and
    `n_symbols` counts `SYMBOLS` characters. `n_dup_lines` counts non-blank lines that duplicate an earlier line.
    `n_repeat_words` counts the words covered by any 8-gram that occurs more than once. `base_failed` flags texts
    that are too short or too repetitive; the rest are kept if their probability meets the threshold. Null and
    empty texts have counts of 0 and therefore fail.
    """
    schema = (
        f"{', '.join(f'{name} bigint' for name in _COUNT_COLUMNS)}, probability double"
    )
    metrics = apply_text_udf(partial(_compute_text_metrics, model=model), schema)
    too_repetitive = (
        100 * metrics["n_repeat_words"]
        > thresholds.max_repeat_percent * metrics["n_words"]
    )
    failed = (metrics["n_words"] < thresholds.min_words) | too_repetitive
    flags = {
        "base_failed": failed,
        "kept": ~failed & (metrics["probability"] >= thresholds.min_probability),
    }
    return docs.withColumns(
        {name: metrics[name] for name in (*_COUNT_COLUMNS, "probability")} | flags
    )


def _compute_text_metrics(texts: pa.Array, model: NgramClassifier) -> pa.Array:
    characters, (hashes, lengths) = code_points(texts), words(texts)
    return make_struct_array(
        n_words=hashes.sizes,
        word_chars=hashes.sums(lengths),
        n_symbols=characters.sums(
            map_code_points(characters.values, SYMBOLS.__contains__)
        ),
        n_dup_lines=_count_duplicate_lines(texts),
        n_repeat_words=_count_repeated_words(hashes),
        probability=model.probabilities(hashes, characters),
    )


def _count_duplicate_lines(texts: pa.Array) -> np.ndarray:
    line_lists = pc.split_pattern(texts, "\n")
    lines = Ragged.of_sizes(
        line_lists.flatten().dictionary_encode().indices.to_numpy(),
        line_lists.value_lengths().to_numpy(),
    )
    lines = lines.where(
        pc.binary_length(pc.ascii_trim_whitespace(line_lists.flatten())).to_numpy() > 0
    )
    return lines.sizes - lines.distinct().sizes


def _count_repeated_words(hashes: Ragged) -> np.ndarray:
    ngrams = hashes.ngrams(REPEAT_WINDOW)
    keys = ngrams.values + ngrams.spread(mix64(np.arange(len(ngrams), dtype=np.uint64)))
    key_ids = pa.array(keys).dictionary_encode().indices.to_numpy()
    repeat_starts = np.flatnonzero(hashes.window_starts(REPEAT_WINDOW))[
        np.bincount(key_ids)[key_ids] > 1
    ]
    is_repeated = np.zeros(len(hashes.values), bool)
    for offset in range(REPEAT_WINDOW):
        is_repeated[repeat_starts + offset] = True
    return hashes.sums(is_repeated)
