"""Compute shingle sets and one-permutation MinHash signatures for batches of texts.

A single hash assigns each shingle to a bin, and each bin keeps its minimum hash. An empty bin is filled from the
first non-empty bin in its own random probe order (Shrivastava, "Optimal densification for fast and accurate minwise
hashing", 2017). The probability that two sets match in any given bin then equals their Jaccard similarity.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from counterfoil.llm.ragged import GOLDEN_RATIO_64, Ragged, mix64, words

_EMPTY_BIN = np.iinfo(np.uint64).max


def compute_shingle_sets(texts: pa.Array, shingle_words: int) -> Ragged:
    """Return the sorted, distinct 64-bit hashes of each text's word shingles, after ASCII lowercasing.

    A text with fewer than `shingle_words` words becomes a single shingle. A text with no words has no shingles.
    """
    word_hashes, _ = words(pc.ascii_lower(texts))
    shingles = word_hashes.ngrams(shingle_words)
    short_mask = (word_hashes.sizes > 0) & (word_hashes.sizes < shingle_words)
    short_hashes = np.array(
        [
            xxh3_64_intdigest(row)
            for row, is_short in zip(word_hashes.rows(), short_mask)
            if is_short
        ],
        np.uint64,
    )
    values = np.insert(shingles.values, shingles.offsets[:-1][short_mask], short_hashes)
    return Ragged.of_sizes(mix64(values), shingles.sizes + short_mask).distinct()


def compute_signatures(sets: Ragged, n_bins: int) -> np.ndarray:
    """Return a MinHash signature of length `n_bins` for each set. An empty set's signature is not meaningful."""
    minima = np.full(len(sets) * n_bins, _EMPTY_BIN, np.uint64)
    np.minimum.at(
        minima,
        sets.row_numbers() * n_bins
        + ((sets.values >> 32) * n_bins >> 32).view(np.int64),
        sets.values,
    )
    minima = minima.reshape(len(sets), n_bins)

    probe_order = np.argsort(
        mix64(
            np.arange(1, n_bins * n_bins + 1, dtype=np.uint64) * GOLDEN_RATIO_64
        ).reshape(n_bins, n_bins)
    )
    signatures = minima.copy()
    rows, empty_bins = np.nonzero((minima == _EMPTY_BIN) & (sets.sizes > 0)[:, None])
    for attempt in range(n_bins):
        probed_hashes = signatures[rows, empty_bins] = minima[
            rows, probe_order[empty_bins, attempt]
        ]
        rows = rows[probed_hashes == _EMPTY_BIN]
        empty_bins = empty_bins[probed_hashes == _EMPTY_BIN]
        if not len(rows):
            break
    return signatures


def compute_lsh_buckets(sets: Ragged, bands: int, band_rows: int) -> np.ndarray:
    """Return one LSH bucket per band for each set. Sets share a bucket if their signatures match across that band."""
    banded = compute_signatures(sets, bands * band_rows).reshape(
        len(sets), band_rows, bands
    )
    buckets = np.arange(bands, dtype=np.uint64) * GOLDEN_RATIO_64
    for row in range(band_rows):
        buckets = mix64(buckets + banded[:, row])
    return buckets.view(np.int64)
