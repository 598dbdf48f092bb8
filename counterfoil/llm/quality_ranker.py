"""Rank documents with a Bradley-Terry model and reject the lowest quantile.

A document's strength is linear in its text features, and the probability that one document is preferred to
another is the logistic function of their difference in strength. Pairwise preferences define a ranking but no
cutoff between good and bad, so the threshold is a quantile of the strengths across the whole corpus.
"""

import math
import unicodedata
from dataclasses import dataclass
from string import punctuation

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count,
    exp,
    explode,
    expr,
    floor,
    lit,
    xxhash64,
    zip_with,
)

from counterfoil.joins import lookup
from counterfoil.llm.columns import apply_text_udf
from counterfoil.llm.ragged import (
    code_points,
    matrix_to_arrow,
    map_code_points,
    run_start_mask,
    top_bits,
    words,
)
from counterfoil.llm.training import (
    get_binary_labels,
    sample_labelled_texts,
    minimize,
    sigmoid,
)
from counterfoil.sources.scratch import materialize, scratch_scope

ACCEPT_THRESHOLD = 0.7

# These characters are counted individually; all others are counted by Unicode category.
_LITERAL_CHARACTERS = f"{punctuation} \n"
_UNICODE_CATEGORIES = ("Lu", "Ll", "L", "M", "N", "P", "S", "Z", "C")
_MAX_WORD_LENGTH = 20
_WORD_HASH_BITS = 9
# Scaling a feature group down regularizes it more strongly. Unigram features are the most prone to overfitting.
_WORD_SCALE = 0.25
# Bin width of the strength histogram. Features are bounded, so the bin count stays small at any corpus size.
_STEP = 1e-3


@dataclass(frozen=True)
class Ranker:
    """Linear ranking model with one weight per feature from `extract_text_features`."""

    weights: np.ndarray

    def strength(self) -> Column:
        """Return the Bradley-Terry strength of each row's `text`. Empty texts have strength 0."""
        return apply_text_udf(
            lambda texts: pa.array(
                (extract_text_features(texts) * self.weights).sum(axis=1)
            ),
            "double",
        )


@dataclass(frozen=True)
class StrengthCounts:
    """Strength histogram: for each non-empty bin in ascending order, the row count and the counts of labels 1 and 0."""

    steps: np.ndarray
    rows: np.ndarray
    good: np.ndarray
    bad: np.ndarray

    @classmethod
    def of(
        cls, docs: DataFrame, ranker: Ranker, labels: DataFrame | None = None
    ) -> "StrengthCounts":
        """Build the histogram over all documents in a single pass."""
        scored = docs.select("doc_id", floor(ranker.strength() / _STEP).alias("step"))
        if labels is None:
            scored = scored.withColumn("label", lit(None))
        else:
            scored = lookup(scored, get_binary_labels(labels), "doc_id", "left")
        counts = scored.groupBy("step").agg(
            count("*"), expr("count_if(label = 1)"), expr("count_if(label = 0)")
        )
        return cls(
            *(column.to_numpy() for column in counts.toArrow().sort_by("step").columns)
        )

    def quantile(self, fraction: float) -> float:
        """Return a strength threshold with at most `fraction` of the rows below it. Tied rows stay on the same side."""
        if not len(self.steps):
            return 0.0
        cutoff_index = np.searchsorted(
            np.cumsum(self.rows) / self.rows.sum(), fraction, side="right"
        )
        return (
            float(self._padded_steps()[cutoff_index : cutoff_index + 2].mean() + 0.5)
            * _STEP
        )

    def best_share(self) -> float:
        """Return the rejection rate that misclassifies the fewest labelled rows, breaking ties by the widest margin.

        Using the fraction of negative labels instead would reject good documents whenever the labelled sample
        is of lower quality than the corpus. Returns 0 unless both classes are present.
        """
        if not (self.good.any() and self.bad.any()):
            return 0.0
        errors = np.append(0, np.cumsum(self.good - self.bad))
        cutoff_index = np.lexsort([-np.diff(self._padded_steps()), errors])[0]
        return self.rows[:cutoff_index].sum() / self.rows.sum()

    def _padded_steps(self) -> np.ndarray:
        return np.concatenate([self.steps[:1] - 2, self.steps, self.steps[-1:] + 2])


def build_preference_pairs(
    docs: DataFrame, labels: DataFrame, rows_per_label: int = 2000, rivals: int = 2
) -> DataFrame:
    """Pair `preferred` texts (label 1) with `other` texts (label 0) from a bounded sample of the labelled documents.

    Each majority-class text is paired with `rivals` minority-class texts, giving at most
    `rows_per_label * rivals` pairs. The result is empty if either class is missing.
    """
    sample = materialize(sample_labelled_texts(docs, labels, rows_per_label))
    class_counts = {0: 0, 1: 0} | dict(sample.groupBy("label").count().collect())
    class_dfs = [sample.where(col("label") == label) for label in (0, 1)]
    class_dfs = [
        df.select("place", col("text").alias(name))
        for df, name in zip(class_dfs, ("other", "preferred"))
    ]
    minority, majority = sorted(class_counts, key=class_counts.get)
    join_keys = array(
        *(
            (col("place") + offset) % max(1, class_counts[minority])
            for offset in range(rivals)
        )
    )
    pairs = (
        class_dfs[majority]
        .withColumn("place", explode(join_keys))
        .join(class_dfs[minority], "place")
    )
    return pairs.select("preferred", "other")


def fit_ranker(
    pairs: DataFrame, max_pairs: int = 10_000, l2_penalty: float = 1e-3
) -> Ranker:
    """Fit a ranker by minimizing the logistic loss on the feature differences of `preferred` and `other` texts.

    Uses at most `max_pairs` pairs, sampled by hash. With no pairs, all texts get the same strength.
    """
    features = [
        apply_text_udf(_extract_features_arrow, "array<float>", column)
        for column in ("preferred", "other")
    ]
    difference = zip_with(*features, lambda preferred, other: preferred - other).alias(
        "difference"
    )
    hashed_pairs = pairs.select(
        xxhash64("preferred", "other").alias("draw"), difference
    )
    sample = hashed_pairs.orderBy("draw").limit(max_pairs).toArrow()
    n_features = extract_text_features(pa.array([""])).shape[1]
    if not sample.num_rows:
        return Ranker(np.zeros(n_features))
    differences = (
        pc.list_flatten(sample["difference"])
        .to_numpy()
        .reshape(-1, n_features)
        .astype(float)
    )

    def loss_and_gradient(weights: np.ndarray) -> tuple[float, np.ndarray]:
        margins = differences @ weights
        loss = np.logaddexp(0, -margins).mean() + l2_penalty / 2 * weights @ weights
        return loss, l2_penalty * weights - sigmoid(-margins) @ differences / len(
            margins
        )

    return Ranker(minimize(loss_and_gradient, np.zeros(n_features)))


def fit_ranker_to_labels(
    docs: DataFrame, labels: DataFrame, rows_per_label: int = 2000
) -> Ranker:
    """Fit a ranker on pairs from `build_preference_pairs`, using at most `rows_per_label` documents per label."""
    with scratch_scope(docs.sparkSession):
        return fit_ranker(build_preference_pairs(docs, labels, rows_per_label))


def classify_quality(
    docs: DataFrame,
    ranker: Ranker,
    labels: DataFrame | None = None,
    reject_share: float | None = None,
) -> DataFrame:
    """Apply `rank_quality` with the threshold at a corpus quantile: `reject_share`, or else one tuned on the labels."""
    histogram = StrengthCounts.of(docs, ranker, labels)
    return rank_quality(
        docs,
        ranker,
        histogram.quantile(
            histogram.best_share() if reject_share is None else reject_share
        ),
    )


def rank_quality(docs: DataFrame, ranker: Ranker, threshold: float) -> DataFrame:
    """Add a `score` between 0 and 1 that increases with strength, and `predicted` (1 to accept, 0 to reject).

    The score is the probability of being preferred to a fixed baseline, chosen so that a document exactly at
    the threshold scores `ACCEPT_THRESHOLD`. Only the text is used; null and empty texts have strength 0.
    """
    baseline_strength = threshold - math.log(ACCEPT_THRESHOLD / (1 - ACCEPT_THRESHOLD))
    score = 1 / (1 + exp(baseline_strength - ranker.strength()))
    return docs.withColumns(
        {"score": score, "predicted": (score >= ACCEPT_THRESHOLD).cast("int")}
    )


def extract_text_features(texts: pa.Array) -> np.ndarray:
    """Return one feature row per text: length, repetition, and character, word length and hashed word frequencies."""
    characters, (hashes, lengths) = code_points(texts), words(texts)
    word_count = np.maximum(hashes.sizes, 1)
    repeats_previous = ~run_start_mask(hashes.values) & np.roll(
        hashes.window_starts(2), 1
    )
    duplicate_ratios = [
        (ngrams.sizes - ngrams.distinct().sizes) / word_count
        for ngrams in map(hashes.ngrams, (1, 2, 5))
    ]
    char_classes = map_code_points(characters.values, _classify_character)
    return np.column_stack(
        [
            np.log1p(hashes.sizes) / 20,
            hashes.sums(repeats_previous) / word_count,
            *duplicate_ratios,
            _sqrt_frequencies(
                characters.histograms(
                    char_classes, len(_LITERAL_CHARACTERS) + len(_UNICODE_CATEGORIES)
                )
            ),
            _sqrt_frequencies(
                hashes.histograms(
                    np.minimum(lengths, _MAX_WORD_LENGTH) - 1, _MAX_WORD_LENGTH
                )
            )
            / 2,
            _sqrt_frequencies(
                hashes.histograms(
                    top_bits(hashes.values, _WORD_HASH_BITS), 2**_WORD_HASH_BITS
                )
            )
            * _WORD_SCALE,
        ]
    )


def _extract_features_arrow(texts: pa.Array) -> pa.Array:
    return matrix_to_arrow(extract_text_features(texts).astype(np.float32))


def _classify_character(character: str) -> int:
    if character in _LITERAL_CHARACTERS:
        return _LITERAL_CHARACTERS.index(character)
    category = unicodedata.category(character)
    return len(_LITERAL_CHARACTERS) + _UNICODE_CATEGORIES.index(
        category if category in _UNICODE_CATEGORIES else category[0]
    )


def _sqrt_frequencies(counts: np.ndarray) -> np.ndarray:
    return np.sqrt(counts / np.maximum(counts.sum(axis=1, keepdims=True), 1))
