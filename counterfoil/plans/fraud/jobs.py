"""Jobs that identify users linked to known fraud."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from counterfoil.operators.fraud import money_trails, neighbours, rings, sharing
from counterfoil.plans import EXTRACTED_AT
from counterfoil.sources.extract import read_table, read_tables, stream_table
from counterfoil.sources.scratch import frees_its_steps
from counterfoil.sources.warehouse import Warehouse
from counterfoil.streaming.monitors import SHARED_ADDRESSES, shared_addresses_job
from counterfoil.streaming.runner import run

_GRAPH_TABLES = ("app_users", "user_links")


def shared_devices(
    spark: SparkSession, data_dir: str, as_of: datetime = EXTRACTED_AT
) -> DataFrame:
    """Find devices from which more than three users logged in this week."""
    shared_entities = sharing.find_overshared_entities_this_week(
        read_table(spark, data_dir, "user_links"), as_of
    )
    return shared_entities.withColumnRenamed("entity_id", "device_id")


def stream_shared_addresses(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Detect network addresses in the login stream that are shared by more than three users within a week."""
    warehouse = Warehouse(spark, work_dir)
    run(shared_addresses_job(stream_table(spark, data_dir, "user_links"), warehouse))
    return warehouse.read(SHARED_ADDRESSES)


def fraud_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find cleared users who share a card or device with a flagged user, directly or through one other user."""
    return neighbours.find_fraud_neighbours(
        *read_tables(spark, data_dir, *_GRAPH_TABLES)
    )


@frees_its_steps
def fraud_review_queue(spark: SparkSession, data_dir: str, size: int = 50) -> DataFrame:
    """Return the cleared users who share cards and devices with the most flagged users."""
    return neighbours.build_review_queue(
        *read_tables(spark, data_dir, *_GRAPH_TABLES), size
    )


@frees_its_steps
def fraud_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find every user, device, card and address in the same connected component as a flagged user."""
    return rings.find_fraud_rings(*read_tables(spark, data_dir, *_GRAPH_TABLES))


@frees_its_steps
def ring_communities(
    spark: SparkSession, data_dir: str, max_users: int = 50
) -> DataFrame:
    """Split rings connected by hubs (carrier addresses, kiosks) into communities small enough to investigate."""
    return rings.detect_ring_communities(
        *read_tables(spark, data_dir, *_GRAPH_TABLES), max_users
    )


@frees_its_steps
def fraud_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's hop count to the nearest flagged user via shared devices, cards or addresses."""
    return rings.compute_fraud_distance(*read_tables(spark, data_dir, *_GRAPH_TABLES))


@frees_its_steps
def fraud_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum wallet balances by distance from known fraud, to help decide which wallets to freeze."""
    users, links, lines = read_tables(spark, data_dir, *_GRAPH_TABLES, "ledger_lines")
    return rings.compute_exposure(
        users, rings.compute_fraud_distance(users, links), lines
    )


@frees_its_steps
def trace_fraud_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find users reachable from flagged users through time-ordered transfers, with the earliest arrival time."""
    return money_trails.trace_transfers(*read_tables(spark, data_dir, *_GRAPH_TABLES))


def transfer_cycles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find three-user cycles in the transfer graph."""
    return money_trails.find_transfer_cycles(
        *read_tables(spark, data_dir, *_GRAPH_TABLES)
    )
