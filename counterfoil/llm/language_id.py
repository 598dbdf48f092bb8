"""Language identification using kernel ridge regression with a string kernel.

Uses the presence-based blended spectrum kernel: the number of character n-grams, up to a maximum length,
shared by two texts, normalized so that self-similarity is 1 (Ionescu, Popescu and Cahill, "Can characters
reveal your native language?", 2014). The Nyström method approximates the kernel matrix from the columns of
a few landmark texts, so training aggregates small normal equations and scoring takes two matrix products.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from counterfoil.llm.columns import (
    apply_text_udf,
    make_struct_array,
    text_slices,
    sanitize_text,
    with_struct_fields,
)
from counterfoil.llm.ragged import code_points, top_bits
from counterfoil.llm.training import sample_per_label
from counterfoil.sources.scratch import cached

UNDETERMINED = "und"

_LETTER_PATTERN = r"\p{L}"
# Each batch becomes a dense n-gram matrix, so limit it to 256 texts.
_BATCH_BYTES = 2**18
_TRAINING_TASKS = 8


@dataclass(frozen=True)
class SpectrumFeaturizer:
    """Hashes lowercase character n-grams of length 1 to `longest` into `2**bits` binary features."""

    longest: int = 4
    bits: int = 16

    def presence(self, texts: pa.Array) -> np.ndarray:
        """Return a boolean feature row per text. Space padding gives the first and last words normal boundaries."""
        space = pa.scalar(" ", texts.type)
        padded = pc.binary_join_element_wise(
            space, pc.utf8_lower(texts), space, pa.scalar("", texts.type)
        )
        characters = code_points(padded)
        present = np.zeros(len(texts) << self.bits, bool)
        for length in range(1, self.longest + 1):
            ngrams = characters.ngrams(length)
            present[
                ngrams.spread(np.arange(len(texts)) << self.bits)
                + top_bits(ngrams.values, self.bits)
            ] = True
        return present.reshape(len(texts), 1 << self.bits)


@dataclass(frozen=True)
class Landmarks:
    """Spectrum features of the landmark texts, restricted to the `columns` present in at least one landmark."""

    spectrum: SpectrumFeaturizer
    columns: np.ndarray
    presence: np.ndarray

    def unit_rows(self) -> np.ndarray:
        """Return the landmarks' L2-normalized feature vectors."""
        return self.presence / np.sqrt(
            self.presence.sum(axis=1, keepdims=True), dtype=np.float32
        )


@dataclass(frozen=True)
class LanguageModel:
    """One-vs-rest regression per language. `weights` is the product of landmark features and dual coefficients."""

    languages: list[str]
    spectrum: SpectrumFeaturizer
    columns: np.ndarray
    weights: np.ndarray

    def predict(self, texts: pa.Array) -> pa.Array:
        """Return the highest-scoring language for each text, with its score clipped to [0, 1]."""
        best_indices = np.full(len(texts), len(self.languages))
        scores = np.zeros(len(texts))
        if self.languages:
            raw_scores = _project_features(
                self.weights, texts, self.spectrum, self.columns
            )
            has_letter = pc.match_substring_regex(texts, _LETTER_PATTERN).to_numpy(
                zero_copy_only=False
            )
            best_indices[has_letter] = raw_scores.argmax(axis=1)[has_letter]
            scores[has_letter] = raw_scores.max(axis=1).clip(0, 1)[has_letter]
        return make_struct_array(
            lang_pred=pa.array([*self.languages, UNDETERMINED]).take(best_indices),
            score=scores.round(6),
        )


def fit_language_model(
    docs: DataFrame,
    rows_per_language: int = 1000,
    landmarks: int = 256,
    ridge: float = 0.01,
    spectrum: SpectrumFeaturizer = SpectrumFeaturizer(),
) -> LanguageModel:
    """Train on the `text` and `lang` of at most `rows_per_language` documents per language.

    Rows with no language or no letters are ignored. Landmarks are split evenly across languages, so allow a few
    dozen per language. Only the landmark features and the normal equations are collected to the driver.
    """
    labelled = docs.select(
        "doc_id", col("lang").alias("label"), sanitize_text().alias("text")
    )
    sample = sample_per_label(labelled, rows_per_language).where(
        col("text").rlike(_LETTER_PATTERN)
    )
    with cached(sample.repartition(_TRAINING_TASKS)) as sample:
        languages = sorted(
            row.label for row in sample.select("label").distinct().collect()
        )
        if not languages:
            return LanguageModel([], spectrum, np.empty(0, int), np.empty((0, 0)))
        selected_landmarks = _select_landmarks(sample, landmarks, spectrum)
        aggregate_partition = partial(
            _compute_normal_equations, landmarks=selected_landmarks, languages=languages
        )
        partial_sums = (
            sample.select("label", "text")
            .mapInArrow(aggregate_partition, "sums binary")
            .collect()
        )

    features = selected_landmarks.unit_rows()
    n_landmarks = len(features)
    gram, rhs = np.hsplit(
        sum(np.frombuffer(row.sums) for row in partial_sums).reshape(n_landmarks, -1),
        [n_landmarks],
    )
    # Landmarks may be duplicates; diagonal jitter keeps the system nonsingular.
    penalty = features @ features.T + 1e-3 * np.eye(n_landmarks)
    dual_coef = np.linalg.solve(gram + ridge * penalty, rhs)
    return LanguageModel(
        languages,
        spectrum,
        selected_landmarks.columns,
        (features.T @ dual_coef.astype(np.float32)).astype(float),
    )


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add `lang_pred` and its `score` in [0, 1], using only the `text` column.

    Null texts and texts with no letters get `und` and a score of 0, as do all texts if the model has no languages.
    Ties are broken alphabetically by language.
    """
    prediction = apply_text_udf(
        model.predict, "lang_pred string, score double", batch_bytes=_BATCH_BYTES
    )
    return with_struct_fields(docs, prediction, ["lang_pred", "score"])


def _select_landmarks(
    sample: DataFrame, count: int, spectrum: SpectrumFeaturizer
) -> Landmarks:
    def pack_presence_bits(texts: pa.Array) -> pa.Array:
        return pa.array(
            [row.tobytes() for row in np.packbits(spectrum.presence(texts), axis=1)],
            pa.binary(),
        )

    landmark_docs = sample.orderBy("place", "label").limit(count)
    rows = landmark_docs.select(
        apply_text_udf(pack_presence_bits, "binary", batch_bytes=_BATCH_BYTES)
    ).collect()
    presence = np.array(
        [np.unpackbits(np.frombuffer(row[0], np.uint8)) for row in rows], bool
    )
    columns = np.flatnonzero(presence.any(axis=0))
    return Landmarks(spectrum, columns, presence[:, columns])


def _compute_normal_equations(
    batches: Iterator[pa.RecordBatch], landmarks: Landmarks, languages: list[str]
) -> Iterator[pa.RecordBatch]:
    """Accumulate [K'K | K'Y] over a partition, where K is the text-landmark kernel and Y the one-vs-rest targets."""
    features = landmarks.unit_rows()
    sums = np.zeros((len(features), len(features) + len(languages)))
    for batch in batches:
        targets = np.eye(len(languages))[
            pc.index_in(batch["label"], pa.array(languages)).to_numpy()
        ]
        for row_slice in text_slices(batch["text"], _BATCH_BYTES):
            kernel = _project_features(
                features.T,
                batch["text"][row_slice],
                landmarks.spectrum,
                landmarks.columns,
            )
            sums += kernel.T @ np.hstack([kernel, targets[row_slice]])
    yield pa.record_batch({"sums": [sums.tobytes()]})


def _project_features(
    projection: np.ndarray,
    texts: pa.Array,
    spectrum: SpectrumFeaturizer,
    columns: np.ndarray,
) -> np.ndarray:
    """Multiply the texts' L2-normalized features by `projection`, which has rows only for the given `columns`."""
    presence = spectrum.presence(texts)
    norms = np.sqrt([np.count_nonzero(row) for row in presence])
    return (
        presence.take(columns, axis=1).astype(projection.dtype)
        @ projection
        / norms[:, None]
    )
