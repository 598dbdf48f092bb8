"""Build the mention graph that the CRF labels, one batch of texts at a time.

Only tokens that start with an uppercase letter or contain a digit can be part of a name or number. These *mentions*
are the nodes; all other tokens are fixed as non-PII and provide context. Chain edges connect adjacent mentions, and
skip edges connect each mention to the next one in the text with identical or similar spelling, at any distance.
"""

import unicodedata
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from counterfoil.llm.ragged import (
    GOLDEN_RATIO_64,
    code_points,
    mix64,
    sizes_to_offsets,
    map_code_points,
)

EDGE_KINDS = ("chain", "equal", "similar")

_SPACE, _MARK, _LOWER, _UPPER, _DIGIT = range(5)
# Each text is padded with this many leading newlines so that context windows never cross into another text.
_CONTEXT_WINDOW = 3
# Names are short, so the number of consecutive mentions is a feature, capped at this value.
_MAX_RUN_LENGTH = 8


@dataclass(frozen=True)
class Mentions:
    """Mention graph: each mention's text `row`, offsets and column of `features`, plus the edges grouped by kind."""

    row: np.ndarray
    start: np.ndarray
    end: np.ndarray
    features: np.ndarray
    edges: tuple[tuple[np.ndarray, np.ndarray], ...]

    @classmethod
    def of(cls, texts: pa.Array) -> "Mentions":
        """Extract the mentions from a batch of complete texts."""
        characters = code_points(texts)
        padded_points = np.insert(
            characters.values, np.repeat(characters.offsets, _CONTEXT_WINDOW), ord("\n")
        )
        text_offsets = characters.offsets + _CONTEXT_WINDOW * np.arange(
            1, len(texts) + 2
        )
        tokens = _Tokens(padded_points)
        indices = np.flatnonzero(tokens.is_mention)
        row = np.searchsorted(text_offsets, tokens.start[indices], side="right") - 1

        chain_src = np.flatnonzero(np.diff(indices) == 1)
        by_word = np.argsort(tokens.word[indices], kind="stable")
        src, dst = by_word[:-1], by_word[1:]
        is_match = (
            (tokens.word[indices[src]] == tokens.word[indices[dst]])
            & (row[src] == row[dst])
            & (tokens.length[indices[src]] > 2)
        )
        is_exact = is_match & (
            tokens.spelling[indices[src]] == tokens.spelling[indices[dst]]
        )
        edges = (
            (chain_src, chain_src + 1),
            (src[is_exact], dst[is_exact]),
            (src[is_match & ~is_exact], dst[is_match & ~is_exact]),
        )
        return cls(
            row,
            tokens.start[indices] - text_offsets[row],
            tokens.end[indices] - text_offsets[row],
            tokens.features(indices),
            edges,
        )


class _Tokens:
    """Words, numbers and single punctuation marks. `word` is a hash that ignores case, accents and inner punctuation."""

    def __init__(self, points: np.ndarray):
        char_classes = map_code_points(points, _classify_character)
        inner_punct = _find_intra_token_punctuation(points, char_classes)
        in_word = char_classes >= _LOWER
        in_word[inner_punct] = True
        continues_token = np.append(False, in_word[:-1] & in_word[1:])
        self.start = np.flatnonzero((char_classes != _SPACE) & ~continues_token)
        self.end = (
            np.flatnonzero((char_classes != _SPACE) & ~np.roll(continues_token, -1)) + 1
        )

        n_punct, n_digits = (
            self._count(positions)
            for positions in (inner_punct, np.flatnonzero(char_classes == _DIGIT))
        )
        self.length = self.end - self.start - n_punct
        hash_mask = char_classes != _SPACE
        hash_mask[inner_punct] = False
        token_chars = points[hash_mask]
        token_offsets = sizes_to_offsets(self.length)[:-1]
        # Hash each word as a sum over its character bigrams to avoid looping over positions.
        char_hashes = map_code_points(
            token_chars, _hash_normalized_character, np.uint32
        )
        prev_hashes = np.roll(char_hashes, 1)
        prev_hashes[token_offsets] = 0
        self.word = np.add.reduceat(
            char_hashes * (prev_hashes >> 7 | 1), token_offsets, dtype=np.uint64
        )
        self.spelling = (
            np.add.reduceat(token_chars, token_offsets, dtype=np.uint32) + n_punct
        )

        self.is_mention = (char_classes[self.start] == _UPPER) | (n_digits > 0)
        size_code = np.where(
            n_digits > 0,
            np.minimum(self.length, 20) + 32 * np.minimum(n_punct, 3),
            self.length == 1,
        )
        self.shape = (
            size_code * 64 + char_classes[self.start] * 8 + char_classes[self.end - 1]
        ).view(np.uint64)

    def features(self, indices: np.ndarray) -> np.ndarray:
        """Return 64-bit feature hashes for the tokens at `indices`, with one row per feature template."""
        word = {
            offset: self.word[indices + offset] for offset in range(-_CONTEXT_WINDOW, 2)
        }
        prev_shape, shape, next_shape = (
            self.shape[indices + offset] for offset in (-1, 0, 1)
        )
        last_char_class = shape % 8
        run_ids = np.cumsum(np.diff(indices, prepend=0) > 1)
        run_length = np.minimum(np.bincount(run_ids)[run_ids], _MAX_RUN_LENGTH).view(
            np.uint64
        )
        is_repeated = (
            (word[0] == word[-1]) | (word[0] == word[1]) | (word[0] == word[-2])
        )
        templates = [
            (shape, last_char_class),
            (word[0], last_char_class),
            (word[-1], last_char_class),
            (word[-2], last_char_class),
            (word[-3], last_char_class),
            (word[1], last_char_class),
            (word[-2], word[-1]),
            (prev_shape, shape),
            (shape, next_shape),
            (run_length, is_repeated),
        ]
        hashes = [
            mix64((first * GOLDEN_RATIO_64 + second) * GOLDEN_RATIO_64 + template_id)
            for template_id, (first, second) in enumerate(templates)
        ]
        return np.stack(hashes)

    def _count(self, positions: np.ndarray) -> np.ndarray:
        return np.bincount(
            np.searchsorted(self.start, positions, side="right") - 1,
            minlength=len(self.start),
        )


def _find_intra_token_punctuation(
    points: np.ndarray, char_classes: np.ndarray
) -> np.ndarray:
    """Return the positions of punctuation that is part of a token, as in Jean-Luc, O'Neill, 030/1234 and (030)."""
    positions = np.flatnonzero(char_classes[:-1] == _MARK)
    punct = points[positions]
    left = char_classes[positions - 1]
    right = char_classes[positions + 1]

    def is_one_of(chars: str) -> np.ndarray:
        return np.isin(punct, [ord(char) for char in chars])

    in_word = (left >= _LOWER) & (
        is_one_of("-") & (right >= _LOWER) | is_one_of("'’") & (right == _UPPER)
    )
    in_number = (left == _DIGIT) & (
        is_one_of("./") & (right == _DIGIT) | is_one_of(")")
    )
    return positions[in_word | in_number | is_one_of("(+") & (right == _DIGIT)]


def _classify_character(character: str) -> int:
    if character.isdigit():
        return _DIGIT
    if unicodedata.category(character)[0] in "LM":
        return _UPPER if character.isupper() else _LOWER
    return _SPACE if character.isspace() and character != "\n" else _MARK


def _hash_normalized_character(character: str) -> int:
    """Return a case- and accent-insensitive 32-bit hash of the character."""
    normalized = ord(unicodedata.normalize("NFD", character.lower())[0]) + 1
    return pow(normalized * int(GOLDEN_RATIO_64), 3, 2**61 - 1) % 2**32
