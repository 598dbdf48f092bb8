from collections.abc import Callable
from itertools import count
from pathlib import Path

import hypothesis
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

hypothesis.settings.register_profile(
    "repeatable", database=None, deadline=None, derandomize=True, max_examples=200
)
hypothesis.settings.load_profile("repeatable")

_SCHEMAS = {
    "documents": pa.schema(
        {
            "doc_id": pa.int64(),
            "text": pa.string(),
            "lang": pa.string(),
            "n_chars": pa.int64(),
        }
    ),
    "labels": pa.schema({"doc_id": pa.int64(), "quality": pa.int32()}),
    "pages": pa.schema(
        {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()}
    ),
}


@pytest.fixture
def corpus(tmp_path: Path) -> Callable[..., str]:
    """Return a factory that writes null-padded rows to a corpus and returns its directory. Omitted tables are empty."""
    counter = count()

    def write_corpus(**tables: list[tuple]) -> str:
        data_dir = tmp_path / f"corpus-{next(counter)}"
        data_dir.mkdir()
        for name, schema in _SCHEMAS.items():
            rows = [dict(zip(schema.names, row)) for row in tables.get(name, [])]
            pq.write_table(
                pa.Table.from_pylist(rows, schema), data_dir / f"{name}.parquet"
            )
        return str(data_dir)

    return write_corpus
