"""Parquet tables with atomic multi-table transactions.

A ledger's keys, transactions and lines must always be mutually consistent, which plain Parquet folders
cannot guarantee. Every write therefore goes to a new folder, and a versioned JSON manifest, created last,
lists the folders that make up each table. Readers use the latest manifest. Files are never modified or
deleted, so readers are isolated from writers, and a failed write is never referenced by a manifest.
"""

import json
import threading
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager, suppress
from copy import deepcopy
from dataclasses import asdict, dataclass, field
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from counterfoil.concurrency import run_concurrently
from counterfoil.joins import semi_join
from counterfoil.model import Columns, to_ddl
from counterfoil.sources.folders import Folder
from counterfoil.sources.layout import Table, write_files
from counterfoil.sources.scratch import new_scratch_path, scratch_scope

_MANIFESTS_DIR = "_manifests"
_UNPARTITIONED_KEY = ""
# Each write is a partition of this column, so that Spark can discover and prune the partitions nested under it.
_WRITE_ID_COLUMN = "write_id"
_COMPACTED_PREFIX = "compacted-"


class ConflictError(RuntimeError):
    """Raised when a concurrent writer has already modified one of a transaction's tables."""


class CheckFailedError(RuntimeError):
    """Raised when rows violate a constraint that is checked before commit."""


@dataclass
class TableState:
    """The manifest metadata for one table."""

    columns: dict[str, str]
    required: list[str] = field(default_factory=list)
    # The folders of each partition, and the subset that may contain duplicate keys.
    folders: dict[str, list[str]] = field(default_factory=dict)
    unmerged: list[str] = field(default_factory=list)


class Warehouse:
    """The tables under one root folder, which defaults to a new path in the cluster's shared folder."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.folder = Folder(spark, root or new_scratch_path(spark, "warehouse"))
        self._lock = threading.RLock()
        self._version = 0
        self._tables: dict[str, TableState] = {}
        self._batches: dict[str, str] = {}

    @property
    def version(self) -> int:
        """How many transactions have been published."""
        self._catch_up()
        return self._version

    def has(self, table: Table) -> bool:
        """Return whether the table exists."""
        self._catch_up()
        return table.name in self._tables

    def last_batch(self, stream_name: str) -> str | None:
        """Return the label of the last batch that the stream committed to this warehouse."""
        self._catch_up()
        return self._batches.get(stream_name)

    def state(self, table: Table) -> TableState:
        """Return the table's current schema, constraints and folders."""
        self._catch_up()
        return self._tables.get(table.name) or TableState(dict(table.columns))

    def versions(
        self, table: Table, partitions: Iterable[object] | None = None
    ) -> DataFrame:
        """Return all row versions in the table or the given partitions, unmerged and with the partition column."""
        folders = self.state(table).folders
        selected_partitions = (
            folders if partitions is None else set(map(str, partitions)) & set(folders)
        )
        return self._scan(
            table,
            [
                path
                for partition in sorted(selected_partitions)
                for path in folders[partition]
            ],
        )

    def read(
        self,
        table: Table,
        partitions: Iterable[object] | None = None,
        with_partition: bool = False,
    ) -> DataFrame:
        """Return the current snapshot of the table or the given partitions; empty if it was never written."""
        state = self.state(table)
        columns = (
            [*state.columns, table.partitioning.name]
            if with_partition
            else list(state.columns)
        )
        selected_partitions = (
            state.folders
            if partitions is None
            else set(map(str, partitions)) & set(state.folders)
        )
        merged_paths, paths_to_merge = [], []
        for partition in sorted(selected_partitions):
            (
                merged_paths
                if set(state.folders[partition]).isdisjoint(state.unmerged)
                else paths_to_merge
            ).extend(state.folders[partition])
        if not paths_to_merge:
            return self._scan(table, merged_paths).select(*columns)
        unchanged_df = self._scan(table, merged_paths)
        to_merge_df = self._scan(table, paths_to_merge)
        delta_paths = [path for path in paths_to_merge if path in state.unmerged]
        if table.key and delta_paths != paths_to_merge:
            join_keys = (
                [*table.key, table.partitioning.name]
                if table.partitioning
                else list(table.key)
            )
            delta_keys_df = self._scan(table, delta_paths).select(*join_keys)
            unchanged_df = unchanged_df.unionByName(
                to_merge_df.join(delta_keys_df, join_keys, "anti")
            )
            to_merge_df = to_merge_df.join(delta_keys_df, join_keys, "semi")
        return (
            table.merge(to_merge_df.select(*columns))
            .select(*columns)
            .union(unchanged_df.select(*columns))
        )

    def lookup(
        self,
        table: Table,
        keys_df: DataFrame,
        join_keys: Sequence[str],
        predicate: str = "true",
    ) -> DataFrame:
        """Return rows that satisfy `predicate` and match `keys_df` on `join_keys`, filtering before the merge."""
        columns = self.state(table).columns
        matched_df = semi_join(
            self.versions(table).where(predicate).select(*columns),
            keys_df.select(*join_keys),
        )
        return (
            table.merge(matched_df) if self.state(table).unmerged else matched_df
        ).select(*columns)

    @contextmanager
    def transaction(
        self, batch_labels: Mapping[str, str] | None = None
    ) -> Iterator["Transaction"]:
        """Stage changes inside the block, then write them concurrently and commit them atomically.

        `batch_labels` updates the `last_batch` of each named stream in the same commit.
        """
        self._catch_up()
        base_states = self._tables
        txn = Transaction(self.folder, base_states)
        with scratch_scope(self.spark):
            yield txn
            new_states = txn.perform(self.spark)
        if new_states or batch_labels:
            self._publish(base_states, new_states, dict(batch_labels or {}))

    def overwrite(self, table: Table, df: DataFrame) -> DataFrame:
        """Overwrite a table and return its new contents."""
        with self.transaction() as txn:
            txn.replace(table, df)
        return self.read(table)

    def create(self, *initial_data: tuple[Table, DataFrame]) -> None:
        """Create tables with their initial rows, skipping any that already exist."""
        with self.transaction() as txn:
            for table, df in initial_data:
                if not self.has(table):
                    txn.replace(table, df)

    def compact(self, table: Table, at_folders: int | None = None) -> list[str]:
        """Compact each unmerged or fragmented partition into one merged folder and return the partition names.

        With `at_folders`, only uncompacted folders are rewritten, in partitions that have at least that many.
        """
        with self.transaction() as txn:
            state = self.state(table)
            to_compact = {
                name: paths
                for name, paths in state.folders.items()
                if paths[1:] or paths[0] in state.unmerged
            }
            if at_folders is not None:
                uncompacted = {
                    name: [path for path in paths if _COMPACTED_PREFIX not in path]
                    for name, paths in to_compact.items()
                }
                to_compact = {
                    name: paths
                    for name, paths in uncompacted.items()
                    if len(paths) >= at_folders
                }
            if input_paths := [path for paths in to_compact.values() for path in paths]:
                txn.rewrite(table, input_paths, self._scan(table, input_paths))
        return list(to_compact)

    def unreferenced_folders(self, table: Table) -> list[str]:
        """List folders left by replaced or failed writes, for a retention job to delete while no jobs are running."""
        referenced = {
            path.split("/")[1]
            for paths in self.state(table).folders.values()
            for path in paths
        }
        unreferenced = set(self.folder.children(table.name)) - referenced
        return sorted(self.folder.path(f"{table.name}/{name}") for name in unreferenced)

    def _scan(self, table: Table, paths: list[str]) -> DataFrame:
        columns = self.state(table).columns
        if paths:
            reader = self.spark.read.schema(
                to_ddl(columns | {_WRITE_ID_COLUMN: "string"})
            )
            reader = reader.option("basePath", self.folder.path(table.name))
            return reader.parquet(*map(self.folder.path, paths)).drop(_WRITE_ID_COLUMN)
        null_exprs = [
            f"cast(NULL AS {data_type}) AS {name}"
            for name, data_type in columns.items()
        ]
        empty_df = self.spark.sql(f"SELECT {', '.join(null_exprs)} LIMIT 0")
        return (
            empty_df.select("*", table.partitioning.value())
            if table.partitioning
            else empty_df
        )

    def _publish(
        self,
        base_states: dict[str, TableState],
        new_states: dict[str, TableState],
        batch_labels: dict[str, str],
    ) -> None:
        """Create the next manifest. If another writer commits that version first, retry on top of it."""
        with self._lock:
            while True:
                self._catch_up()
                if conflicts := [
                    name
                    for name in new_states
                    if self._tables.get(name) != base_states.get(name)
                ]:
                    raise ConflictError(
                        f"Another writer has changed {', '.join(conflicts)}"
                    )
                tables = {
                    name: asdict(state)
                    for name, state in (self._tables | new_states).items()
                }
                manifest = json.dumps(
                    {"tables": tables, "batches": self._batches | batch_labels}
                )
                with suppress(FileExistsError):
                    self.folder.create_text(_manifest_name(self._version + 1), manifest)
                    return

    def _catch_up(self) -> None:
        """Load the latest manifest. Versions are consecutive, so exponential search avoids a directory listing."""
        with self._lock:
            latest_version, stride = self._version, 1
            while stride:
                if self.folder.exists(_manifest_name(latest_version + stride)):
                    latest_version, stride = latest_version + stride, 2 * stride
                else:
                    stride //= 2
            if latest_version > self._version:
                self._load(latest_version)

    def _load(self, version: int) -> None:
        manifest = json.loads(self.folder.read_text(_manifest_name(version)))
        self._tables = {
            name: TableState(**state) for name, state in manifest["tables"].items()
        }
        self._batches = manifest["batches"]
        self._version = version


class Transaction:
    """Changes to multiple tables, staged inside `Warehouse.transaction`."""

    def __init__(self, folder: Folder, base_states: dict[str, TableState]):
        self.tables: dict[str, Table] = {}
        self._folder = folder
        self._before = base_states
        self._after: dict[str, TableState] = {}
        self._actions: list[Callable[[], None]] = []
        self._written: list[tuple[Table, str, bool]] = []

    def append(self, table: Table, df: DataFrame) -> None:
        """Append rows without merging them."""
        self._write(table, df, merged=False)

    def upsert(self, table: Table, df: DataFrame) -> None:
        """Upsert rows into a keyed table. Only these rows are written; they are merged with existing rows on read."""
        self._write(table, df, merged=True, merge=True)

    def replace(
        self, table: Table, df: DataFrame, partitions: Iterable[object] | None = None
    ) -> None:
        """Overwrite the whole table or the given partitions. `df` must have at most one row per key."""
        self.drop_partitions(
            table,
            list(self._state(table).folders) if partitions is None else partitions,
        )
        self._write(table, df, merged=True)

    def rewrite(self, table: Table, paths: Iterable[str], df: DataFrame) -> None:
        """Replace the given folders with a merged copy of their rows, passed as `df`."""
        self.drop_folders(table, paths)
        self._write(
            table,
            df,
            merged=True,
            merge=table.merge is not None,
            label=_COMPACTED_PREFIX,
        )

    def drop_partitions(self, table: Table, partitions: Iterable[object]) -> None:
        """Drop partitions from the table."""
        folders = self._state(table).folders
        self.drop_folders(
            table,
            [
                path
                for partition in partitions
                for path in folders.get(str(partition), [])
            ],
        )

    def drop_folders(self, table: Table, paths: Iterable[str]) -> None:
        """Drop folders from the table metadata. Their files are retained for in-flight readers."""
        state = self._state(table)
        dropped_paths = set(paths)
        remaining = {
            partition: [path for path in folders if path not in dropped_paths]
            for partition, folders in state.folders.items()
        }
        state.folders = {
            partition: folders for partition, folders in remaining.items() if folders
        }
        state.unmerged = [path for path in state.unmerged if path not in dropped_paths]

    def alter(
        self,
        table: Table,
        columns: Columns | None = None,
        required: list[str] | None = None,
    ) -> None:
        """Create the table if it does not exist, and optionally set its schema or non-nullable columns."""
        state = self._state(table)
        state.columns = state.columns if columns is None else dict(columns)
        state.required = state.required if required is None else list(required)

    def require_none(self, violations_df: DataFrame, message: str) -> None:
        """Add a check that aborts the commit if `violations_df` is not empty."""

        def check() -> None:
            if sample_rows := violations_df.take(1):
                raise CheckFailedError(f"{message}, but found {sample_rows[0]}")

        self._actions.append(check)

    def perform(self, spark: SparkSession) -> dict[str, TableState]:
        """Run the writes and checks, and return the new state of each table that changed."""
        run_concurrently(spark, self._actions)
        for table, path, merged in self._written:
            state = self._after[table.name]
            for partition, folder in self._partitions_in(table, path).items():
                if table.merge and (partition in state.folders or not merged):
                    state.unmerged.append(folder)
                state.folders.setdefault(partition, []).append(folder)
        return {
            name: state
            for name, state in self._after.items()
            if state != self._before.get(name)
        }

    def _state(self, table: Table) -> TableState:
        if table.name not in self._after:
            self.tables[table.name] = table
            self._after[table.name] = deepcopy(
                self._before.get(table.name) or TableState(dict(table.columns))
            )
        return self._after[table.name]

    def _write(
        self,
        table: Table,
        df: DataFrame,
        merged: bool,
        merge: bool = False,
        label: str = "",
    ) -> None:
        path = f"{table.name}/{_WRITE_ID_COLUMN}={label}{uuid4().hex}"
        df = _conform_to_schema(df, table, self._state(table))
        self._actions.append(
            lambda: write_files(df, table, self._folder.path(path), merge)
        )
        self._written.append((table, path, merged))

    def _partitions_in(self, table: Table, path: str) -> dict[str, str]:
        if not table.partitioning:
            return {_UNPARTITIONED_KEY: path}
        prefix = f"{table.partitioning.name}="
        partition_dirs = [
            name for name in self._folder.children(path) if name.startswith(prefix)
        ]
        return {
            name.removeprefix(prefix): f"{path}/{name}"
            for name in sorted(partition_dirs)
        }


def _conform_to_schema(df: DataFrame, table: Table, state: TableState) -> DataFrame:
    """Cast `df` to the stored schema. Writers may omit columns added since the table was declared."""
    input_columns = {*df.columns, *table.columns}
    select_exprs = []
    for name, data_type in state.columns.items():
        expr = f"cast({name if name in input_columns else 'NULL'} AS {data_type})"
        if name in state.required:
            expr = f"coalesce({expr}, raise_error('{table.name}.{name} is required'))"
        select_exprs.append(f"{expr} AS {name}")
    return df.selectExpr(*select_exprs)


def _manifest_name(version: int) -> str:
    return f"{_MANIFESTS_DIR}/{version:012d}.json"
