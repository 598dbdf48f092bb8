"""Varint encoding for arrays of small integers. Native Spark arrays compress several times worse in a shuffle."""

import numpy as np
import zstandard

from counterfoil.llm.ragged import Ragged


def pack(values: np.ndarray) -> bytes:
    """Encode integers from 0 to 2**32 - 1 as base-128 varints, grouped by byte position and compressed with zstd."""
    planes = [len(values).to_bytes(4, "little")]
    values = values.astype(np.uint32)
    while len(values):
        has_continuation = values > 127
        planes.append(
            (values.astype(np.uint8) | has_continuation.view(np.uint8) << 7).tobytes()
        )
        values = values[has_continuation] >> 7
    return zstandard.compress(b"".join(planes), 1)


def unpack(packed: bytes) -> np.ndarray:
    """Decode the output of `pack`."""
    raw = zstandard.decompress(packed)
    return _decode_digit_planes(
        np.frombuffer(raw, np.uint8)[4:], int.from_bytes(raw[:4], "little")
    )


def pack_rows(rows: Ragged) -> bytes:
    """Encode a ragged array as its packed row sizes followed by its packed values."""
    packed_sizes = pack(rows.sizes)
    return len(packed_sizes).to_bytes(4, "little") + packed_sizes + pack(rows.values)


def unpack_rows(packed: bytes) -> Ragged:
    """Decode the output of `pack_rows`."""
    values_offset = 4 + int.from_bytes(packed[:4], "little")
    return Ragged.of_sizes(
        unpack(packed[values_offset:]), unpack(packed[4:values_offset])
    )


def _decode_digit_planes(planes: np.ndarray, count: int) -> np.ndarray:
    values = (planes[:count] & 127).astype(np.uint32)
    continuation_indices = np.flatnonzero(planes[:count] > 127)
    if len(continuation_indices):
        values[continuation_indices] |= (
            _decode_digit_planes(planes[count:], len(continuation_indices)) << 7
        )
    return values
