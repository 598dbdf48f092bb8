"""Helpers for adding computed columns to DataFrames with any schema."""

from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, make_valid_utf8

# Target text size per batch. Kept small because intermediate NumPy arrays are tens of times larger than the text.
BATCH_BYTES = 2**20
# Minimum size counted per row, which also caps the number of rows per batch.
_ROW_BYTES = 1024


def sanitize_text(text_col: str = "text") -> Column:
    """Replace nulls in a text column with empty strings, and invalid UTF-8 with U+FFFD."""
    return make_valid_utf8(coalesce(col(text_col).cast("string"), lit("")))


def slices_by_size(sizes: np.ndarray, target_size: int) -> Iterator[slice]:
    """Group rows into contiguous slices totalling roughly `target_size` each. Rows are never split."""
    weights = np.maximum(sizes, _ROW_BYTES)
    slice_ids = (np.cumsum(weights) - weights) // target_size
    boundaries = np.flatnonzero(np.diff(slice_ids)) + 1
    return (
        slice(start, stop)
        for start, stop in pairwise([0, *boundaries.tolist(), len(sizes)])
    )


def text_slices(texts: pa.Array, batch_bytes: int = BATCH_BYTES) -> Iterator[slice]:
    """Group texts into contiguous slices of roughly `batch_bytes` each."""
    return slices_by_size(pc.binary_length(texts).to_numpy(), batch_bytes)


def apply_text_udf(
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    text_col: str = "text",
    batch_bytes: int = BATCH_BYTES,
) -> Column:
    """Apply `func` as an Arrow UDF to batches of complete texts. Input is sanitized and never contains nulls."""

    @arrow_udf(return_type)
    def text_udf(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(texts[row_slice]) for row_slice in text_slices(texts, batch_bytes)]
        )

    return text_udf(sanitize_text(text_col))


def make_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Build an Arrow struct array from equal-length arrays."""
    return pa.StructArray.from_arrays(list(fields.values()), names=list(fields))


def with_struct_fields(
    df: DataFrame, struct: Column, field_names: Sequence[str]
) -> DataFrame:
    """Add the given struct fields as top-level columns. The struct is evaluated once."""
    return df.withColumns({name: struct[name] for name in field_names})


def row_as_struct(df: DataFrame, exclude: Sequence[str] = ()) -> Column:
    """Nest the input columns in a `row` struct to avoid name collisions with temporary columns."""
    columns = df.drop(*exclude).columns
    return F.struct(*(f"`{name.replace('`', '``')}`" for name in columns)).alias("row")
