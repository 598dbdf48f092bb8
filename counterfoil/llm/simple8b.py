"""Simple-8b encoding: pack as many integers as fit into each 64-bit word (Anh and Moffat, 2010).

The top four bits of a word select how its 60 payload bits are divided. Selector 0 is an escape that stores only
the top four bits of the preceding value, so any 64-bit id can be encoded, including a negative padding label.
Words never cross a block boundary, so decoding can start at any block's offset.
"""

import numpy as np

from counterfoil.llm.ragged import sizes_to_offsets

# Values per word and bits per value, indexed by selector.
COUNTS = np.array([0, 120, 60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1])
WIDTHS = np.array([0, 0, 1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60], np.uint8)
ESCAPE_SELECTOR = 0

_PAYLOAD_BITS = 60
_MASKS = (1 << WIDTHS.astype(np.uint64)) - 1
# Marks the end of a block with a bit width too large to fit in any word.
_SENTINEL_WIDTH = 255


def encode(ids: np.ndarray, block_ids: int) -> tuple[np.ndarray, np.ndarray]:
    """Encode ids in blocks of size `block_ids`, returning the packed words and the offset of each block's first word."""
    values = ids.astype(np.int64).view(np.uint64)
    starts, selectors = _choose_selectors(values, block_ids)
    shifted = (values & _MASKS[-1]) << _bit_offsets(selectors)
    words = (
        np.bitwise_or.reduceat(shifted, starts)
        | selectors.astype(np.uint64) << _PAYLOAD_BITS
    )

    overflow = values[starts] >> _PAYLOAD_BITS
    escaped = np.flatnonzero(overflow)
    block_offsets = np.searchsorted(starts, np.arange(0, len(ids), block_ids))
    return np.insert(
        words, escaped + 1, overflow[escaped]
    ), block_offsets + np.searchsorted(escaped, block_offsets)


def decode(words: np.ndarray) -> np.ndarray:
    """Decode the ids from any sequence of complete blocks."""
    selectors = (words >> _PAYLOAD_BITS).view(np.int64)
    counts = COUNTS[selectors]
    values = np.repeat(words, counts) >> _bit_offsets(selectors) & np.repeat(
        _MASKS[selectors], counts
    )
    is_escape = selectors == ESCAPE_SELECTOR
    values[np.cumsum(counts)[is_escape] - 1] |= words[is_escape] << _PAYLOAD_BITS
    return values.view(np.int64)


def _choose_selectors(
    values: np.ndarray, block_ids: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each word's first value index and selector, greedily packing as many values per word as possible."""
    bit_widths = np.minimum(
        np.frexp(values.astype(np.float64))[1], _PAYLOAD_BITS
    ).astype(np.uint8)
    block_starts = np.arange(0, len(values), block_ids)
    bit_widths = np.insert(
        bit_widths, np.minimum(block_starts + block_ids, len(values)), _SENTINEL_WIDTH
    )

    best_selectors = np.full(len(bit_widths), len(COUNTS) - 1, np.uint8)
    max_widths = bit_widths
    for selector in range(len(COUNTS) - 2, ESCAPE_SELECTOR, -1):
        n_extra = COUNTS[selector] - COUNTS[selector + 1]
        max_widths = np.maximum(max_widths[:-n_extra], max_widths[n_extra:])
        best_selectors[: len(max_widths)] -= max_widths <= WIDTHS[selector]

    # Each word's start depends on the previous word, so vectorize across blocks with one cursor per block.
    is_start = np.zeros(len(bit_widths), bool)
    cursors = block_starts + np.arange(len(block_starts))
    while len(cursors):
        is_start[cursors] = True
        cursors = cursors + COUNTS[best_selectors[cursors]]
        cursors = cursors[bit_widths[cursors] != _SENTINEL_WIDTH]
    starts = np.flatnonzero(is_start)
    return starts - starts // (block_ids + 1), best_selectors[starts]


def _bit_offsets(selectors: np.ndarray) -> np.ndarray:
    """Return each value's bit offset within its word. The uint8 indices may wrap, but their differences stay correct."""
    counts = COUNTS[selectors]
    offsets = sizes_to_offsets(counts)
    slots = np.arange(offsets[-1]).astype(np.uint8) - np.repeat(
        offsets[:-1].astype(np.uint8), counts
    )
    return slots * np.repeat(WIDTHS[selectors], counts)
