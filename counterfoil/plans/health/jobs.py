"""Jobs that measure the ledger database against its SLOs."""

from pyspark.sql import DataFrame, SparkSession

from counterfoil.operators.health import alerts, calls, scorecard, servers
from counterfoil.sources.extract import read_table, read_tables, stream_table
from counterfoil.sources.warehouse import Warehouse
from counterfoil.streaming.monitors import LOCK_EPISODES, lock_alerts_job
from counterfoil.streaming.runner import run


def slo_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily SLO compliance for latency, commit rate, replica lag, lock waits and capacity."""
    return scorecard.build_scorecard(
        *read_tables(spark, data_dir, "query_log", "server_samples")
    )


def latency_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check exact p50, p95 and p99 read and write latencies per minute against their targets."""
    return calls.check_latency_targets(read_table(spark, data_dir, "query_log"))


def latency_percentiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute low-cost estimates of p50, p95 and p99 latency per server and day, for dashboards."""
    return calls.estimate_daily_latency(read_table(spark, data_dir, "query_log"))


def throughput_commit_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute transactions per second for each minute and check its commit rate against the 99.9% target."""
    return calls.commit_rate(read_table(spark, data_dir, "query_log"))


def throughput_drops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find minutes where throughput fell by more than half; critical from the third consecutive minute."""
    return calls.throughput_drops(read_table(spark, data_dir, "query_log"))


def write_latency_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find episodes where p99 write latency exceeds 100 ms for five minutes or 250 ms for three minutes."""
    return alerts.find_slow_write_episodes(read_table(spark, data_dir, "query_log"))


def replication_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each replica's hourly replication lag against the p99 target of 50 ms."""
    return servers.replication_lag(read_table(spark, data_dir, "server_samples"))


def lock_contention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report slow lock waits and active lock waiters for each scrape."""
    return servers.lock_contention(read_table(spark, data_dir, "server_samples"))


def capacity_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each server's hourly disk usage, connections and transaction-id age against their limits."""
    return servers.capacity_status(read_table(spark, data_dir, "server_samples"))


def server_alert_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find warning and critical alert episodes for replica lag, connections and transaction-id age."""
    return alerts.find_server_alert_episodes(
        read_table(spark, data_dir, "server_samples")
    )


def stream_lock_alerts(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Return alerts from the scrape stream where more than ten queries waited on locks for over two seconds."""
    warehouse = Warehouse(spark, work_dir)
    run(lock_alerts_job(stream_table(spark, data_dir, "server_samples"), warehouse))
    return (
        warehouse.read(LOCK_EPISODES).where("alerting").drop("alerting", "cleared_at")
    )
