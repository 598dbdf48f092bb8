"""Compare Spark results with DuckDB results or with expected rows computed in Python."""

import math
import re
from collections.abc import Iterable
from pathlib import Path
from urllib.parse import urlparse

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from counterfoil.plans.catalog import Job, load_equivalent_sql


def collect_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect rows as tuples, with timestamps in UTC regardless of the system time zone."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return list(zip(*[column.to_pylist() for column in table.columns], strict=True))


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run DuckDB SQL over an extract's tables."""
    with duckdb.connect() as connection:
        connection.sql("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(path.stem)
        return connection.sql(sql).to_arrow_table()


def read_table_files(df: DataFrame) -> list[tuple[str, list[dict]]]:
    """Return the URI and rows, in on-disk order, of each Parquet file backing the DataFrame."""
    return [
        (uri, pq.ParquetFile(urlparse(uri).path).read().to_pylist())
        for uri in df.inputFiles()
    ]


def get_partition_filters(df: DataFrame) -> list[str]:
    """Return the partition filters of each file scan in the physical plan. Fail if there are no file scans."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    filters = re.findall(r"PartitionFilters: \[(.*?)\]?, PushedFilters", plan)
    assert filters
    return filters


def assert_matches_sql(
    spark: SparkSession, job: Job, data_dir: str, *arguments: object
) -> list[tuple]:
    """Run a job, assert that its output matches its equivalent SQL in DuckDB, and return its rows."""
    result = job(spark, data_dir, *arguments)
    expected = run_sql(data_dir, load_equivalent_sql(job))
    assert result.columns == expected.column_names
    rows = collect_rows(result)
    assert_same_rows(rows, collect_rows(expected))
    return rows


def assert_same_rows(
    actual: DataFrame | Iterable[tuple], expected: Iterable[tuple]
) -> None:
    """Assert that rows match in any order, including duplicates. Only floats are compared with a tolerance."""
    actual_rows = sorted(
        collect_rows(actual) if isinstance(actual, DataFrame) else actual, key=_sort_key
    )
    expected_rows = sorted(expected, key=_sort_key)
    for got, want in zip(actual_rows, expected_rows, strict=False):
        assert len(got) == len(want) and all(
            map(_values_match, got, want)
        ), f"got {got}, expected {want}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"unmatched: {(actual_rows[len(expected_rows):] or expected_rows[len(actual_rows):])[:3]}"


def _sort_key(row: tuple) -> list:
    return [(0, 0) if value is None else (1, value) for value in row]


def _values_match(got: object, want: object) -> bool:
    if isinstance(got, float) and isinstance(want, float):
        return math.isclose(got, want, rel_tol=1e-12, abs_tol=1e-12)
    return got == want
