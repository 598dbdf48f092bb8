"""Fingerprints based on content-defined chunking, used to measure containment between texts.

A rolling gear hash over the last 16 bytes determines chunk boundaries, so an insertion only affects nearby
boundaries. Chunking is normalised as in FastCDC (Xia et al., 2016): a boundary is unlikely before the
target size and likely after it, which keeps chunk sizes close to the target.
"""

from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from xxhash import xxh3_64_intdigest

from counterfoil.llm.columns import apply_text_udf
from counterfoil.llm.ragged import GOLDEN_RATIO_64, Ragged, mix64, utf8_bytes

_WINDOW_SIZE = 16
GEAR_TABLE = mix64(np.arange(1, 257, dtype=np.uint64) * GOLDEN_RATIO_64).astype(
    np.uint16
)
# Factor by which the boundary probability is reduced before the target size and increased after it.
_NORMALISATION_LEVEL = 2
# Each chunk is encoded as a 64-bit integer, with its digest in the high bits and its length in these low bits.
_LENGTH_BITS = 14
_LENGTH_MASK = np.uint64(2**_LENGTH_BITS - 1)


def fingerprint(text_col: str = "text", target_bytes: int = 48) -> Column:
    """Compute a binary fingerprint: the text's sorted, distinct chunks, each as eight bytes of digest and length.

    Identical texts have identical fingerprints, and null or empty text has an empty fingerprint. Chunk sizes
    range from 16 bytes to four times `target_bytes`; only the last chunk may be shorter.
    """
    if not _WINDOW_SIZE <= target_bytes < 2**_LENGTH_BITS // 4:
        raise ValueError(
            f"target_bytes must be from {_WINDOW_SIZE} to {2**_LENGTH_BITS // 4 - 1}"
        )
    return apply_text_udf(
        partial(_compute_fingerprints, target=target_bytes), "binary", text_col
    )


def containment(query: Column, reference: Column) -> Column:
    """Return the fraction (0 to 1) of `query` chunks also found in `reference`, weighted by byte length.

    Duplicate chunks count once. Null fingerprints are treated as empty, and an empty query is contained
    only in an empty reference.
    """

    @arrow_udf("double")
    def containment_udf(queries: pa.Array, references: pa.Array) -> pa.Array:
        return pa.array(
            [
                _containment_ratio(a.as_py() or b"", b.as_py() or b"")
                for a, b in zip(queries, references)
            ],
            pa.float64(),
        )

    return containment_udf(query, reference)


def find_chunk_boundaries(utf8: Ragged, target: int) -> Ragged:
    """Return each text's chunk end offsets into `utf8.values`."""
    hashes = GEAR_TABLE.take(utf8.values)
    for span in (1, 2, 4, 8):
        hashes[span:] += hashes[:-span] << span
    loose_matches = np.flatnonzero(hashes < 2**16 * _NORMALISATION_LEVEL // target)
    strict_matches = loose_matches[
        hashes[loose_matches] < 2**16 // (_NORMALISATION_LEVEL * target)
    ]
    sentinel = len(hashes) + target
    strict_ends, loose_ends = (
        iter([*(matches + 1).tolist(), sentinel])
        for matches in (strict_matches, loose_matches)
    )

    ends, next_strict, next_loose = [], 0, 0
    for start, stop in pairwise(utf8.offsets.tolist()):
        while start < stop:
            while next_strict < start + _WINDOW_SIZE:
                next_strict = next(strict_ends)
            while next_loose < start + target:
                next_loose = next(loose_ends)
            start = min(next_strict, next_loose, start + 4 * target, stop)
            ends.append(start)
    ends = np.array(ends, np.int64)
    return Ragged(ends, np.searchsorted(ends, utf8.offsets, side="right"))


def _compute_fingerprints(texts: pa.Array, target: int) -> pa.Array:
    utf8 = utf8_bytes(texts)
    ends = find_chunk_boundaries(utf8, target)
    data = utf8.values.tobytes()
    digests = [
        xxh3_64_intdigest(data[start:stop])
        for start, stop in pairwise([0, *ends.values.tolist()])
    ]
    chunks = np.array(digests, np.uint64) & ~_LENGTH_MASK | np.diff(
        ends.values, prepend=0
    ).astype(np.uint64)
    chunk_sets = Ragged(chunks, ends.offsets).distinct()
    return pa.array(
        [row.astype(">u8").tobytes() for row in chunk_sets.rows()], pa.binary()
    )


def _containment_ratio(query: bytes, reference: bytes) -> float:
    if not query or not reference:
        return float(query == reference)
    query_chunks, ref_chunks = (
        np.frombuffer(buf, ">u8").astype(np.uint64) for buf in (query, reference)
    )
    lengths = query_chunks & _LENGTH_MASK
    return (
        lengths[
            ref_chunks.take(ref_chunks.searchsorted(query_chunks), mode="clip")
            == query_chunks
        ].sum()
        / lengths.sum()
    )
