"""Live gauges and alerts: stuck transactions, lock pile-ups and shared network addresses."""

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit

from counterfoil.functions.times import utc_date
from counterfoil.joins import lookup
from counterfoil.model import ROW_KEY
from counterfoil.operators.changes.decoding import decode, usable
from counterfoil.operators.changes.topics import TRANSACTIONS_TOPIC
from counterfoil.operators.core.versions import combine
from counterfoil.operators.fraud.sharing import (
    get_address_visits,
    find_overshared_addresses,
)
from counterfoil.operators.health.alerts import lock_episodes, lock_readings
from counterfoil.operators.settlement import pending_gauge
from counterfoil.sources.layout import Partitioning, Table
from counterfoil.sources.scratch import materialize
from counterfoil.sources.warehouse import Transaction, Warehouse
from counterfoil.streaming.runner import Clock, StreamJob, wall_clock

GAUGE_INTERVAL = timedelta(seconds=15)

PENDING_TRANSACTIONS = Table(
    "pending_transactions", {"id": "string", "created_at": "timestamp"}
)
PENDING_GAUGE = Table(
    "pending_gauge",
    {
        "reading_no": "bigint",
        "measured_at": "timestamp",
        "pending_count": "bigint",
        "stuck_count": "bigint",
        "oldest_at": "timestamp",
        "warning": "boolean",
    },
)

LOCK_READINGS = Table(
    "lock_readings",
    {"server_name": "string", "ts": "timestamp", "waiters": "bigint"},
    Partitioning("day", "ts", utc_date),
)
LOCK_EPISODES = Table(
    "lock_episodes",
    {
        "server_name": "string",
        "started_at": "timestamp",
        "ended_at": "timestamp",
        "samples": "bigint",
        "peak_waiters": "bigint",
        "cleared_at": "timestamp",
        "alerting": "boolean",
    },
)

_WEEKLY_ADDRESS_COLUMNS = {"week_start": "date", "address": "string"}
_BY_WEEK = Partitioning("week", "week_start")
FIRST_VISITS = Table(
    "first_visits",
    _WEEKLY_ADDRESS_COLUMNS | {"user_id": "bigint", "ts": "timestamp"},
    _BY_WEEK,
    merge=partial(combine, ts="min"),
)
# New logins can only increase `user_count` and move `crossed_at` earlier, so no version column is needed.
SHARED_ADDRESSES = Table(
    "shared_addresses",
    _WEEKLY_ADDRESS_COLUMNS | {"user_count": "bigint", "crossed_at": "timestamp"},
    _BY_WEEK,
    merge=partial(combine, user_count="max", crossed_at="min"),
)


def pending_gauge_job(
    records_df: DataFrame, warehouse: Warehouse, clock: Clock = wall_clock
) -> StreamJob:
    """Build a job that appends a stuck-pending gauge reading on every trigger, even with no new records.

    Spark's state store tracks which transactions have reached a terminal status, so a late PENDING
    record cannot reopen them. The gauge itself reads only transactions that are still pending.
    """

    def write_batch(batch_df: DataFrame, txn: Transaction) -> None:
        unchanged_df = warehouse.read(PENDING_TRANSACTIONS).join(
            batch_df, list(ROW_KEY), "anti"
        )
        pending_df = batch_df.where("NOT ended").select(*ROW_KEY).union(unchanged_df)
        now = clock()
        reading_columns = {
            "reading_no": lit(warehouse.version),
            "measured_at": lit(now),
        }
        txn.replace(PENDING_TRANSACTIONS, pending_df)
        txn.append(
            PENDING_GAUGE, pending_gauge(pending_df, now).withColumns(reading_columns)
        )

    statuses_df = usable(decode(records_df, TRANSACTIONS_TOPIC)).where(
        "status IN ('PENDING', 'SETTLED', 'FAILED')"
    )
    # An idle stream runs no batches, so without a heartbeat the gauge would go stale just when the workers stall.
    heartbeat_reader = records_df.sparkSession.readStream.format(
        "rate-micro-batch"
    ).options(rowsPerBatch=1, numPartitions=1)
    events_df = statuses_df.selectExpr(
        *ROW_KEY, "status != 'PENDING' AS ended"
    ).unionByName(
        heartbeat_reader.load().selectExpr("true AS ended"), allowMissingColumns=True
    )
    state_df = combine(events_df, ended="bool_or")
    return StreamJob(
        PENDING_GAUGE.name,
        warehouse,
        state_df,
        write_batch,
        shortest_interval=GAUGE_INTERVAL,
    )


def lock_alerts_job(samples_df: DataFrame, warehouse: Warehouse) -> StreamJob:
    """Build a job that maintains the table of lock contention episodes.

    A late sample can extend, split or start an episode, so each server's episodes are recomputed
    from its earliest new sample, or from the start of the episode that was open at that time.
    """

    def write_batch(batch_df: DataFrame, txn: Transaction) -> None:
        readings_df = batch_df
        episodes_df = warehouse.read(LOCK_EPISODES)
        if stored_days := warehouse.state(LOCK_READINGS).folders:
            start_times_df = materialize(
                _get_recompute_start_times(batch_df, episodes_df)
            )
            first_day = start_times_df.agg(
                F.min(utc_date("since")).cast("string")
            ).first()[0]
            stored_df = warehouse.read(
                LOCK_READINGS,
                [day for day in stored_days if first_day and day >= first_day],
            )
            readings_df = batch_df.union(
                stored_df.join(start_times_df, "server_name")
                .where("ts >= since")
                .drop("since")
            )
            episodes_df = episodes_df.join(start_times_df, "server_name", "left")
            episodes_df = episodes_df.where("since IS NULL OR started_at < since").drop(
                "since"
            )
        txn.append(LOCK_READINGS, batch_df)
        txn.replace(LOCK_EPISODES, lock_episodes(readings_df).unionByName(episodes_df))

    return StreamJob(
        LOCK_EPISODES.name, warehouse, lock_readings(samples_df), write_batch
    )


def shared_addresses_job(links_df: DataFrame, warehouse: Warehouse) -> StreamJob:
    """Build a job that tracks addresses with too many users in a week, recounting only those in each batch."""

    def write_batch(batch_df: DataFrame, txn: Transaction) -> None:
        week_literals = ", ".join(
            f"DATE '{week}'"
            for (week,) in batch_df.select("week_start").distinct().collect()
        )
        existing_visits_df = warehouse.lookup(
            FIRST_VISITS,
            batch_df,
            list(_WEEKLY_ADDRESS_COLUMNS),
            f"week IN ({week_literals or 'NULL'})",
        )
        txn.upsert(FIRST_VISITS, batch_df)
        txn.upsert(
            SHARED_ADDRESSES,
            find_overshared_addresses(
                FIRST_VISITS.merge(batch_df.unionByName(existing_visits_df))
            ),
        )

    return StreamJob(
        SHARED_ADDRESSES.name, warehouse, get_address_visits(links_df), write_batch
    )


def _get_recompute_start_times(
    batch_df: DataFrame, episodes_df: DataFrame
) -> DataFrame:
    earliest_df = batch_df.groupBy("server_name").agg(expr("min(ts) AS since"))
    affected_episodes_df = lookup(episodes_df, earliest_df, "server_name").where(
        "cleared_at IS NULL OR cleared_at >= since"
    )
    return combine(
        earliest_df.union(affected_episodes_df.select("server_name", "started_at")),
        since="min",
    )
