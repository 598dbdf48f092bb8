"""Synthetic text data and helpers for the LLM tests."""

import struct
from collections import Counter
from collections.abc import Iterable
from functools import cache
from random import Random

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from counterfoil.llm.tables import resolve_tokenizer_file


def prose(
    seed: int,
    length: int,
    syllables: str = "ba de fi go hu ka le mi no pu ra se ti vo zu",
) -> str:
    """Generate `length` random pseudo-words, grouped into sentences."""
    rng = Random(seed)
    syllable_pool = syllables.split()
    words = [
        "".join(rng.choices(syllable_pool, k=rng.randint(1, 4))) for _ in range(length)
    ]
    return " ".join(f"{word}." if rng.random() < 0.1 else word for word in words)


def junk(seed: int, length: int) -> str:
    """Generate low-quality text using one of three noise patterns, selected by `seed`."""
    words = prose(seed, length).split()
    return [" | ".join(words), "!! ".join(words).upper(), "### ".join(words)][seed % 3]


EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n \t\r\n",
    "a",
    "It's 12,5 °C -- they'll say \"naïve\"   twice  \n\n  Don't.\x00 end ",
    "日本語のテキスト 🙂🙂 e\u0301 \u00a0 x \u2003\u2003y \x1c z \x85 İ ẞ",
    "<|endoftext|> and more",
    "x" * 30_000,
    prose(1, 40_000),
]
# Also covers an exact duplicate row, a duplicate ID with different text, and a null ID.
EDGE_CASE_ROWS = [
    *enumerate(EDGE_CASE_TEXTS),
    (4, "a"),
    (5, "another text under the same id"),
    (None, "no id at all"),
]


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame with `doc_id` and `text` columns."""
    return spark.createDataFrame(list(rows), "doc_id bigint, text string").coalesce(2)


def with_conflicting_columns(df: DataFrame, *column_names: str) -> DataFrame:
    """Add columns whose names collide with output and intermediate columns, plus one that needs quoting."""
    return df.withColumns(
        {name: lit("mine") for name in ("row", "label", "a.b c", *column_names)}
    )


def read_sample_rows(folder: str, table: str, *columns: str) -> list[tuple]:
    """Read the given columns of a Parquet table as row tuples."""
    return list(
        zip(
            *pq.read_table(f"{folder}/{table}.parquet", columns=list(columns))
            .to_pydict()
            .values()
        )
    )


def pack_token_ids(token_ids: list[int]) -> bytes:
    """Pack token IDs as little-endian unsigned 32-bit integers."""
    return struct.pack(f"<{len(token_ids)}I", *token_ids)


def to_multiset(rows: DataFrame | Iterable[tuple]) -> Counter:
    """Convert rows to a multiset for order-independent comparison."""
    return Counter(map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows))


def run_corpus_sql(folder: str, sql: str) -> list[tuple]:
    """Run a DuckDB query against the `documents` and `pages` tables in `folder`."""
    with duckdb.connect() as connection:
        for table in ("documents", "pages"):
            connection.read_parquet(f"{folder}/{table}.parquet").create_view(table)
        return connection.sql(sql).fetchall()


def encode_with_reference_tokenizer(
    text: str | None, name: str = "byte_bpe_50k.json"
) -> list[int]:
    """Encode the full text with the `tokenizers` library and return its token IDs."""
    return _load_tokenizer(name).encode(text or "", add_special_tokens=False).ids


@cache
def _load_tokenizer(name: str) -> Tokenizer:
    tokenizer = Tokenizer.from_file(str(resolve_tokenizer_file(name)))
    tokenizer.encode_special_tokens = True
    return tokenizer
