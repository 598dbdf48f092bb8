"""Logistic regression on hashed word and character n-grams, with calibrated probabilities.

The training sample is class-balanced and the weights are regularized, so the raw margin is uncalibrated.
Part of the sample is therefore held out, reweighted to the true class proportions, and used to fit a slope
and an intercept (Platt, "Probabilistic outputs for support vector machines", 1999).
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from counterfoil.llm.columns import apply_text_udf, make_struct_array
from counterfoil.llm.ragged import Ragged, code_points, run_start_mask, words
from counterfoil.llm.training import sample_labelled_texts, minimize, sigmoid

_CALIBRATION_STRIDE = 4


@dataclass(frozen=True)
class HashedNgrams:
    """Hashes word and character n-grams of the given lengths into `2**bits` feature columns."""

    word_lengths: tuple[int, ...] = (1, 2)
    character_lengths: tuple[int, ...] = (2, 3)
    bits: int = 18

    def features(
        self, word_hashes: Ragged, characters: Ragged
    ) -> tuple[Ragged, np.ndarray]:
        """Return L2-normalized sparse rows as column indices and square roots of relative term frequencies."""
        ngram_groups = [
            *map(word_hashes.ngrams, self.word_lengths),
            *map(characters.ngrams, self.character_lengths),
        ]
        dtype = np.min_scalar_type(max(len(characters) << self.bits, 2**31))
        row_keys = np.arange(len(characters) + 1, dtype=dtype) << self.bits
        keys = [
            ngrams.spread(row_keys[:-1])
            | (ngrams.values >> 64 - self.bits).astype(dtype)
            for ngrams in ngram_groups
        ]
        keys = np.concatenate(keys)
        keys.sort()
        run_starts = np.flatnonzero(run_start_mask(keys))
        columns = Ragged(
            (keys[run_starts] % 2**self.bits).astype(np.int32),
            np.searchsorted(keys[run_starts], row_keys),
        )
        totals = columns.spread(sum(ngrams.sizes for ngrams in ngram_groups))
        return columns, np.sqrt(np.diff(run_starts, append=len(keys)) / totals).astype(
            np.float32
        )


@dataclass(frozen=True)
class NgramClassifier:
    """A calibrated linear classifier. The sigmoid of a text's margin is its probability of label 1."""

    ngrams: HashedNgrams
    weights: np.ndarray
    intercept: float

    def probabilities(self, word_hashes: Ragged, characters: Ragged) -> np.ndarray:
        """Return the probability of label 1 for each text in a batch."""
        columns, values = self.ngrams.features(word_hashes, characters)
        return sigmoid(
            columns.sums(self.weights[columns.values] * values) + self.intercept
        )


def fit_ngram_classifier(
    docs: DataFrame,
    labels: DataFrame,
    rows_per_label: int = 1000,
    l2_penalty: float = 3e-4,
    ngrams: HashedNgrams = HashedNgrams(),
) -> NgramClassifier:
    """Train on the texts of at most `rows_per_label` documents for each `label` (0 and 1).

    If either class is missing, the model predicts the smoothed frequency of label 1 for every text, or 0.5 when
    there are no labels. If a class is too rare to hold out rows, the training rows are reused for calibration.
    """

    def extract_features(texts: pa.Array) -> pa.Array:
        columns, values = ngrams.features(words(texts)[0], code_points(texts))
        return make_struct_array(
            columns=columns.to_arrow(),
            values=Ragged(values, columns.offsets).to_arrow(),
        )

    texts = sample_labelled_texts(docs, labels, rows_per_label)
    texts = texts.withColumn(
        "features",
        apply_text_udf(extract_features, "columns array<int>, values array<float>"),
    )
    sample = texts.select("label", "place", "label_rows", "features.*").toArrow()
    order = pc.sort_indices(
        sample, [("label", "ascending"), ("place", "ascending")]
    ).to_numpy()
    label, rank, class_counts, columns, values = (
        column.to_numpy()[order] for column in sample.columns
    )
    if len(set(label)) < 2:
        odds = (label.sum() + 1) / (len(label) - label.sum() + 1)
        return NgramClassifier(
            ngrams, np.zeros(2**ngrams.bits, np.float32), float(np.log(odds))
        )

    train_mask = rank % _CALIBRATION_STRIDE != _CALIBRATION_STRIDE - 1
    weights = _fit_weights(
        _SparseRows(columns[train_mask], values[train_mask]),
        label[train_mask],
        2**ngrams.bits,
        l2_penalty,
    )
    calibration_mask = ~train_mask if len(set(label[~train_mask])) == 2 else train_mask
    margins = _SparseRows(columns[calibration_mask], values[calibration_mask]).times(
        weights
    )
    slope, intercept = _calibrate(
        margins, label[calibration_mask], class_counts[calibration_mask]
    )
    return NgramClassifier(ngrams, (slope * weights).astype(np.float32), intercept)


class _SparseRows:
    """A sparse feature matrix, processed row by row to keep intermediate arrays small."""

    def __init__(self, columns: np.ndarray, values: np.ndarray):
        self._rows = list(zip(columns, values))

    def times(self, weights: np.ndarray) -> np.ndarray:
        return np.array(
            [weights.take(columns) @ values for columns, values in self._rows]
        )

    def weighted_sum(self, row_weights: np.ndarray, n_features: int) -> np.ndarray:
        total = np.zeros(n_features)
        for weight, (columns, values) in zip(row_weights, self._rows):
            np.add.at(total, columns, weight * values)
        return total


def _fit_weights(
    features: _SparseRows, labels: np.ndarray, n_features: int, l2_penalty: float
) -> np.ndarray:
    """Fit with balanced class weights. The intercept (the last parameter) is dropped, as calibration replaces it."""
    sample_weights = 0.5 / np.bincount(labels)[labels]

    def loss(params: np.ndarray) -> tuple[float, np.ndarray]:
        weights = params[:-1]
        log_loss, residuals = _cross_entropy(
            features.times(weights) + params[-1], labels, sample_weights
        )
        gradient = features.weighted_sum(residuals, n_features) + l2_penalty * weights
        return log_loss + l2_penalty / 2 * weights @ weights, np.append(
            gradient, residuals.sum()
        )

    return minimize(loss, np.zeros(n_features + 1), tolerance=1e-5)[:-1]


def _calibrate(
    margins: np.ndarray, labels: np.ndarray, class_counts: np.ndarray
) -> list[float]:
    """Fit the Platt scaling slope and intercept. Targets are smoothed to keep the slope finite on separable data."""
    sample_counts = np.bincount(labels)[labels]
    targets = np.where(labels == 1, sample_counts + 1, 1) / (sample_counts + 2)
    sample_weights = class_counts / sample_counts / (class_counts / sample_counts).sum()

    def loss(params: np.ndarray) -> tuple[float, np.ndarray]:
        log_loss, residuals = _cross_entropy(
            params[0] * margins + params[1], targets, sample_weights
        )
        return log_loss, np.array([residuals @ margins, residuals.sum()])

    return minimize(loss, np.array([1.0, 0.0]), tolerance=1e-9).tolist()


def _cross_entropy(
    margins: np.ndarray, targets: np.ndarray, sample_weights: np.ndarray
) -> tuple[float, np.ndarray]:
    """Return the weighted cross-entropy loss and its gradient with respect to the margins."""
    return sample_weights @ (
        np.logaddexp(0, margins) - targets * margins
    ), sample_weights * (sigmoid(margins) - targets)
