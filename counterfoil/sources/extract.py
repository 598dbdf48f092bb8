"""Read and write extracts: directories with one `<table>.parquet` file or directory per input table."""

import posixpath
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, xxhash64
from pyspark.sql.streaming import DataStreamReader

from counterfoil import model
from counterfoil.concurrency import run_concurrently
from counterfoil.functions.times import period_overlaps, in_time_range
from counterfoil.sources.folders import Folder, TemporaryFolder
from counterfoil.sources.layout import (
    BY_MONTH,
    BY_YEAR,
    TIER_COLUMN,
    Table,
    write_files,
)

TABLE_SCHEMAS = {
    "accounts": model.ACCOUNT,
    "account_feed": model.FEED_ACCOUNT,
    "idempotency_keys": model.IDEMPOTENCY_KEY,
    "ledger_transactions": model.TRANSACTION,
    "ledger_lines": model.LINE,
    "payment_commands": model.COMMAND,
    "change_records": model.CHANGE_RECORD,
    "wal_changes": model.LOG_CHANGE,
    "app_users": model.USER,
    "user_links": model.USER_LINK,
    "query_log": model.DATABASE_CALL,
    "server_samples": model.SERVER_SAMPLE,
}

# Table names in `model.Ledger` field order.
LEDGER_TABLES = ("idempotency_keys", "ledger_transactions", "ledger_lines")

# Partition columns assumed to hold the UTC year or month of `created_at`, as written by the storage jobs.
TIME_PARTITION_COLUMNS = (BY_YEAR.name, BY_MONTH.name, TIER_COLUMN)

# Approximate micro-batch size limit, so a failure while processing a backlog only retries one batch.
BATCH_BYTES = 256 * 2**30


def read_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    start: datetime | None = None,
    end: datetime | None = None,
) -> DataFrame:
    """Read a table with its declared schema, optionally filtered to rows created in `[start, end)`.

    Any partitioning is supported. Out-of-range partitions are pruned for columns in `TIME_PARTITION_COLUMNS`.
    """
    rows = spark.read.schema(model.to_ddl(TABLE_SCHEMAS[name])).parquet(
        f"{data_dir}/{name}.parquet"
    )
    if start or end:
        start = start or datetime.min.replace(tzinfo=UTC)
        end = end or datetime.max.replace(tzinfo=UTC)
        rows = rows.where(in_time_range("created_at", start, end))
        for partition_column in TIME_PARTITION_COLUMNS:
            if partition_column in rows.columns:
                rows = rows.where(period_overlaps(partition_column, start, end))
    return rows.select(*TABLE_SCHEMAS[name])


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read multiple tables and return them in the given order."""
    return [read_table(spark, data_dir, name) for name in names]


def read_ledger(spark: SparkSession, data_dir: str) -> model.Ledger:
    """Read the ledger tables used for posting."""
    return model.Ledger(*read_tables(spark, data_dir, *LEDGER_TABLES))


def write_tables(
    spark: SparkSession, data_dir: str, tables: dict[str, DataFrame]
) -> None:
    """Write tables of a new extract, with transactions and lines partitioned by year.

    All are written beside the folder first, so a new extract appears whole or not at all. A table that is there
    already with the same rows, as after a retry, is left alone. One with other rows raises FileExistsError.
    """
    target = Folder(spark, data_dir)
    missing_tables = {
        name: rows
        for name, rows in tables.items()
        if not target.exists(f"{name}.parquet")
    }
    for name in tables.keys() - missing_tables.keys():
        if _compute_checksum(tables[name], name) != _compute_checksum(
            read_table(spark, data_dir, name), name
        ):
            raise FileExistsError(
                f"{target.path(name)}.parquet exists and has other rows"
            )
    with TemporaryFolder(spark, posixpath.dirname(target.root) or ".") as staging:
        staging_path = staging.path("extract")
        run_concurrently(
            spark,
            [
                partial(_write_table, staging_path, name, rows)
                for name, rows in missing_tables.items()
            ],
        )
        if target.exists(""):
            for name in missing_tables:
                staging.hand_over(
                    f"extract/{name}.parquet", target.path(f"{name}.parquet")
                )
        else:
            staging.hand_over("extract", target.root)


def stream_table(
    spark: SparkSession, data_dir: str, name: str, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Read a table as a stream of its existing files and any files added later."""
    folder = Folder(spark, data_dir)
    file_name = f"{name}.parquet"
    if not folder.exists(file_name):
        raise FileNotFoundError(folder.path(file_name))
    reader = build_file_stream_reader(spark, TABLE_SCHEMAS[name]).option(
        "maxBytesPerTrigger", batch_bytes
    )
    # The streaming file source rejects a path to a single file, but accepts a glob that matches it.
    return reader.parquet(
        folder.path(f"{{{file_name}}}" if folder.is_file(file_name) else file_name)
    ).select(*TABLE_SCHEMAS[name])


def build_file_stream_reader(
    spark: SparkSession, schema: model.Columns
) -> DataStreamReader:
    """Build a stream reader that accepts new files of any age. Spark's default `maxFileAge` is one week."""
    return spark.readStream.schema(model.to_ddl(schema)).option("maxFileAge", "36500d")


def _write_table(data_dir: str, name: str, rows: DataFrame) -> None:
    table = Table(
        name,
        TABLE_SCHEMAS[name],
        BY_YEAR if name in ("ledger_transactions", "ledger_lines") else None,
    )
    write_files(rows.select(*table.columns), table, f"{data_dir}/{name}.parquet")


def _compute_checksum(rows: DataFrame, name: str) -> Row:
    return rows.agg(
        count("*"), F.sum(xxhash64(*TABLE_SCHEMAS[name]).cast("decimal(38, 0)"))
    ).first()
