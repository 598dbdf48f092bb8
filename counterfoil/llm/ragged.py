"""Represent text batches as flat NumPy arrays of words or characters for vectorized processing without Python loops."""

from collections.abc import Callable
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


@dataclass(frozen=True)
class Ragged:
    """An array of variable-length rows. Row `i` is `values[offsets[i]:offsets[i + 1]]`."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_sizes(cls, values: np.ndarray, sizes: np.ndarray) -> "Ragged":
        """Split values into rows of the given sizes."""
        return cls(values, sizes_to_offsets(sizes))

    @classmethod
    def of_lists(cls, lists: pa.Array) -> "Ragged":
        """Build a ragged array from an Arrow list array. Null lists become empty rows."""
        return cls.of_sizes(
            lists.flatten().to_numpy(), lists.value_lengths().fill_null(0).to_numpy()
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    @property
    def sizes(self) -> np.ndarray:
        """The length of each row."""
        return np.diff(self.offsets)

    def rows(self) -> list[np.ndarray]:
        """Return a view of each row."""
        return [
            self.values[start:stop] for start, stop in pairwise(self.offsets.tolist())
        ]

    def spread(self, per_row: np.ndarray) -> np.ndarray:
        """Repeat each entry of `per_row` once for every value in the corresponding row."""
        return np.repeat(per_row, self.sizes)

    def row_numbers(self) -> np.ndarray:
        """Return the row index of each value."""
        return self.spread(np.arange(len(self)))

    def sums(self, per_value: np.ndarray) -> np.ndarray:
        """Return the per-row sums of a numeric or boolean array aligned with `values`."""
        totals = np.zeros(len(self), np.result_type(per_value, np.int64))
        non_empty = self.sizes > 0
        totals[non_empty] = np.add.reduceat(
            per_value, self.offsets[:-1][non_empty], dtype=totals.dtype
        )
        return totals

    def histograms(self, bins: np.ndarray, n_bins: int) -> np.ndarray:
        """Return a histogram with `n_bins` bins for each row, given the bin index of each value."""
        flat_indices = self.spread(np.arange(len(self)) * n_bins) + bins
        return np.bincount(flat_indices, minlength=len(self) * n_bins).reshape(
            len(self), n_bins
        )

    def where(self, mask: np.ndarray) -> "Ragged":
        """Filter the values by a boolean mask, preserving all rows."""
        return Ragged(
            self.values[mask],
            self.offsets - np.searchsorted(np.flatnonzero(~mask), self.offsets),
        )

    def distinct(self) -> "Ragged":
        """Return a copy with each row sorted and deduplicated."""
        sorted_rows = Ragged(self.values.copy(), self.offsets)
        for row in sorted_rows.rows():
            row.sort()
        is_first = run_start_mask(sorted_rows.values)
        is_first[self.offsets[:-1][self.sizes > 0]] = True
        return sorted_rows.where(is_first)

    def window_starts(self, width: int) -> np.ndarray:
        """Return a mask of the start positions at which a window of `width` values fits within the row."""
        mask = np.ones(len(self.values), bool)
        for offset_from_end in range(1, width):
            mask[self.offsets[1:][self.sizes >= offset_from_end] - offset_from_end] = (
                False
            )
        return mask

    def ngrams(self, width: int) -> "Ragged":
        """Return a 64-bit hash of every n-gram of length `width` in each row. The high bits are the best mixed."""
        hashes = (self.values + np.uint64(width)) * GOLDEN_RATIO_64
        for offset in range(1, width):
            hashes[:-offset] += self.values[offset:]
            hashes *= _MIX_MULTIPLIERS[0]
        return Ragged(hashes, self.offsets).where(self.window_starts(width))

    def to_arrow(self) -> pa.ListArray:
        """Convert the rows to an Arrow list array."""
        return pa.ListArray.from_arrays(pa.array(self.offsets, pa.int32()), self.values)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert consecutive segment sizes to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask of the first value in each run of equal values."""
    mask = np.ones(len(values), bool)
    mask[1:] = values[1:] != values[:-1]
    return mask


def mix64(hashes: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a 64-bit bijection in which every output bit depends on all input bits."""
    hashes = (hashes ^ hashes >> 30) * _MIX_MULTIPLIERS[0]
    hashes = (hashes ^ hashes >> 27) * _MIX_MULTIPLIERS[1]
    return hashes ^ hashes >> 31


def top_bits(hashes: np.ndarray, bits: int) -> np.ndarray:
    """Return the high bits of 64-bit hashes as indices into a table of `2**bits` entries."""
    return (hashes >> 64 - bits).view(np.int64)


def matrix_to_arrow(matrix: np.ndarray) -> pa.ListArray:
    """Convert the rows of a matrix to an Arrow list array."""
    return Ragged(
        matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1]
    ).to_arrow()


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string."""
    encoded = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxh3_64_intdigest, encoded), np.uint64, len(strings))


def utf8_bytes(texts: pa.Array) -> Ragged:
    """Return a zero-copy view of the UTF-8 bytes of each text."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return Ragged(
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def utf8_to_strings(utf8: Ragged) -> pa.Array:
    """Convert rows of UTF-8 bytes to Arrow strings without copying."""
    return pa.LargeStringArray.from_buffers(
        len(utf8), pa.py_buffer(utf8.offsets), pa.py_buffer(utf8.values)
    )


def code_points(texts: pa.Array) -> Ragged:
    """Return the Unicode code points of each text."""
    utf32 = str(utf8_bytes(texts).values, "utf-8").encode("utf-32-le")
    return Ragged.of_sizes(
        np.frombuffer(utf32, "<u4"), pc.utf8_length(texts).to_numpy()
    )


def map_code_points(
    points: np.ndarray, func: Callable[[str], int], dtype: type = np.uint8
) -> np.ndarray:
    """Map `func` over the code points using a lookup table, so it is called once per distinct character."""
    present = np.zeros(points.max(initial=127) + 1, bool)
    present[:128] = present[points[points > 127]] = True
    lookup_table = np.zeros(len(present), dtype)
    lookup_table[present] = [func(chr(point)) for point in np.flatnonzero(present)]
    return lookup_table.take(points)


def words(texts: pa.Array) -> tuple[Ragged, np.ndarray]:
    """Split texts on ASCII whitespace and return each word's 64-bit hash and length in code points."""
    word_lists = pc.ascii_split_whitespace(texts)
    encoded = word_lists.flatten().dictionary_encode()
    word_ids = encoded.indices.to_numpy()
    lengths = pc.utf8_length(encoded.dictionary).to_numpy()[word_ids]
    hashes = Ragged.of_sizes(
        hash_strings(encoded.dictionary)[word_ids],
        word_lists.value_lengths().to_numpy(),
    )
    return hashes.where(lengths > 0), lengths[lengths > 0]
