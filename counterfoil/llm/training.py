"""Shared training utilities: the holdout split, bounded stratified sampling and an L-BFGS optimizer."""

from collections import deque
from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    crc32,
    lit,
    pmod,
    row_number,
    xxhash64,
)

from counterfoil.functions.codes import map_codes

MAX_LABELS = 1000

LossFunction = Callable[[np.ndarray], tuple[float, np.ndarray]]


def is_held_out() -> Column:
    """Return whether a row is in the 25% of ids excluded from all training. Null ids are always held out."""
    return coalesce(crc32(col("doc_id").cast("string")) % 4 == 2, lit(True))


def sample_per_label(df: DataFrame, limit: int) -> DataFrame:
    """Sample at most `limit` distinct rows per non-null `label`, using a hash of `doc_id`.

    Adds `place`, a zero-based random rank within the label, and `label_rows`, the label's input row count.
    Rows are downsampled during the scan, so little more than the sample is shuffled. Raises ValueError if
    there are more than `MAX_LABELS` labels.
    """
    hash_fraction = pmod(xxhash64("doc_id"), lit(2**40)) / 2**40
    label_counts = dict(
        df.where("label IS NOT NULL")
        .groupBy("label")
        .count()
        .limit(MAX_LABELS + 1)
        .collect()
    )
    if len(label_counts) > MAX_LABELS:
        raise ValueError(f"There are more than {MAX_LABELS} different labels")
    with_counts = df.withColumn(
        "label_rows", map_codes("label", label_counts).cast("bigint")
    )
    downsampled = with_counts.where(
        hash_fraction * col("label_rows") < 1.25 * limit
    ).distinct()
    window = Window.partitionBy("label").orderBy(hash_fraction, xxhash64(*df.columns))
    return downsampled.withColumn("place", row_number().over(window) - 1).where(
        col("place") < limit
    )


def get_binary_labels(labels: DataFrame) -> DataFrame:
    """Return one `doc_id` and `label` row per document labelled 0 or 1, dropping documents labelled both."""
    valid_labels = labels.where(col("doc_id").isNotNull() & col("label").isin(0, 1))
    label_ranges = valid_labels.groupBy("doc_id").agg(
        F.min("label").cast("int").alias("label"), F.max("label").alias("highest")
    )
    return label_ranges.where("label = highest").drop("highest")


def sample_labelled_texts(
    docs: DataFrame, labels: DataFrame, rows_per_label: int
) -> DataFrame:
    """Apply `sample_per_label` to the output of `get_binary_labels` and join in each document's `text`.

    Only the sampled ids are broadcast, so the corpus is scanned without a shuffle. If an id has multiple
    texts, the lexicographically smallest is used.
    """
    sample = sample_per_label(get_binary_labels(labels), rows_per_label)
    sampled_docs = docs.select("doc_id", "text").join(broadcast(sample), "doc_id")
    texts = sampled_docs.groupBy(*sample.columns).agg(F.min("text").alias("text"))
    return texts.withColumn(
        "place", row_number().over(Window.partitionBy("label").orderBy("place")) - 1
    )


def sigmoid(margins: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return np.exp(-np.logaddexp(0, -margins))


def minimize(
    loss_fn: LossFunction, x0: np.ndarray, max_steps: int = 100, tolerance: float = 1e-6
) -> np.ndarray:
    """Find the minimizer of a smooth convex function with L-BFGS. `loss_fn` must return its value and gradient."""
    x, (loss, gradient) = x0, loss_fn(x0)
    history = deque(maxlen=6)
    for _ in range(max_steps):
        step = -_newton_direction(gradient, history)
        while (trial := loss_fn(x + step))[0] > loss + 1e-4 * (
            gradient @ step
        ) and np.abs(step).max() > 1e-12:
            step = step / 2
        improvement = loss - trial[0]
        grad_diff = trial[1] - gradient
        x, (loss, gradient) = x + step, trial
        if step @ grad_diff <= 0 or (history and improvement < tolerance):
            break
        history.append((step, grad_diff))
    return x


def _newton_direction(gradient: np.ndarray, history: deque) -> np.ndarray:
    """Multiply the gradient by the approximate inverse Hessian, using the L-BFGS two-loop recursion."""
    direction, alphas = gradient.copy(), []
    for step, grad_diff in reversed(history):
        alphas.append(step @ direction / (step @ grad_diff))
        direction -= alphas[-1] * grad_diff
    if history:
        step, grad_diff = history[-1]
        direction *= step @ grad_diff / (grad_diff @ grad_diff)
    for (step, grad_diff), alpha in zip(history, reversed(alphas)):
        direction += step * (alpha - grad_diff @ direction / (step @ grad_diff))
    return direction
