"""Run streaming queries so that each micro-batch is committed to the warehouse exactly once."""

from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass
from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from counterfoil.functions.times import MILLISECOND
from counterfoil.sources.scratch import cached
from counterfoil.sources.warehouse import Transaction, Warehouse

Clock = Callable[[], datetime]

# Each batch adds a folder to the partitions it writes to; compact them once this many have accumulated.
COMPACT_AT_FOLDERS = 64

# State is never evicted, so use RocksDB to keep it off the JVM heap.
_STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def wall_clock() -> datetime:
    """Return the current UTC time."""
    return datetime.now(UTC)


def stream_id(batch_df: DataFrame) -> str:
    """Return the id of the batch's streaming query. It is stable across restarts unless the checkpoint is lost."""
    return batch_df.sparkSession.sparkContext.getLocalProperty("sql.streaming.queryId")


@dataclass(frozen=True)
class StreamJob:
    """A streaming DataFrame (`rows`) and the callback that writes each micro-batch (`store`).

    The checkpoint is stored inside the warehouse under the job's name, so a warehouse cannot be paired
    with another deployment's checkpoint.
    """

    name: str
    warehouse: Warehouse
    rows: DataFrame
    store: Callable[[DataFrame, Transaction], None]
    after_commit: Callable[[], None] | None = None
    shortest_interval: timedelta = timedelta()

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        """Commit a batch together with its label, unless it is a replay of the last committed batch.

        The label includes the query id because batch ids restart from 0 when the checkpoint is lost.
        """
        batch_label = f"{stream_id(batch_df)}/{batch_id}"
        with cached(batch_df):
            # Even a replayed batch must be fully consumed for Spark to commit its state store.
            batch_df.count()
            if self.warehouse.last_batch(self.name) == batch_label:
                return
            with self.warehouse.transaction({self.name: batch_label}) as txn:
                self.store(batch_df, txn)
        for table in txn.tables.values():
            self.warehouse.compact(table, COMPACT_AT_FOLDERS)
        if self.after_commit:
            self.after_commit()

    def start(self, every: timedelta | None = None) -> StreamingQuery:
        """Resume from the checkpoint with trigger interval `every`; if None, process the available data and stop."""
        trigger = {"availableNow": True}
        if every is not None:
            trigger = {
                "processingTime": f"{max(every, self.shortest_interval) // MILLISECOND} milliseconds"
            }
        with _temporary_default_settings(self.rows.sparkSession, _STATE_STORE_SETTINGS):
            return (
                self.rows.writeStream.outputMode("update")
                .foreachBatch(self.process)
                .option(
                    "checkpointLocation",
                    self.warehouse.folder.path(f"progress/{self.name}"),
                )
                .trigger(**trigger)
                .start()
            )


def run(*jobs: StreamJob, every: timedelta | None = None) -> None:
    """Run jobs concurrently until all have terminated. If one fails, the others are stopped too."""
    with running(*jobs, every=every) as queries:
        while queries:
            queries = [query for query in queries if not query.awaitTermination(1)]


@contextmanager
def running(
    *jobs: StreamJob, every: timedelta | None = None
) -> Iterator[list[StreamingQuery]]:
    """Run jobs concurrently for the duration of the block, and stop them all on exit."""
    with ExitStack() as stack:
        queries = []
        for job in jobs:
            queries.append(job.start(every))
            stack.callback(queries[-1].stop)
        yield queries


@contextmanager
def _temporary_default_settings(
    spark: SparkSession, settings: dict[str, str]
) -> Iterator[None]:
    """Apply defaults for unset session configs, just long enough for a starting query to copy them."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
