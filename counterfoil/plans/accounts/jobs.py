"""Jobs that validate and load the raw account feed."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from counterfoil import model
from counterfoil.operators.accounts import (
    validate_feed,
    get_new_accounts,
    get_rejected_rows,
    get_valid_accounts,
)
from counterfoil.operators.core.versions import drop_copies
from counterfoil.sources.extract import read_table, read_tables
from counterfoil.sources.layout import Table
from counterfoil.sources.warehouse import Warehouse

LOADED_AT = datetime(2026, 11, 3, tzinfo=UTC)

ACCOUNTS = Table("accounts", model.ACCOUNT | {"inserted": "boolean"})
VALID_FEED = Table("valid_feed", {"feed_no": "bigint"} | model.ACCOUNT)
REJECTED_FEED = Table(
    "rejected_feed", model.FEED_ACCOUNT | {"reasons": "string"}, merge=drop_copies
)


def conform_account_feed(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    loaded_at: datetime = LOADED_AT,
) -> DataFrame:
    """Split the feed into valid and rejected rows, and report all reasons for each rejection."""
    validated_feed = validate_feed(
        read_table(spark, data_dir, "account_feed"), loaded_at
    )
    with Warehouse(spark, work_dir).transaction() as txn:
        txn.replace(VALID_FEED, get_valid_accounts(validated_feed))
        txn.append(REJECTED_FEED, get_rejected_rows(validated_feed))
    return validated_feed.select(
        "feed_no", "account.id", "account.created_at", "valid", "reasons"
    )


def load_accounts(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    loaded_at: datetime = LOADED_AT,
) -> DataFrame:
    """Insert the feed's valid accounts into the accounts table, skipping ids that already exist."""
    extracted_accounts, feed = read_tables(spark, data_dir, "accounts", "account_feed")
    validated_feed = validate_feed(feed, loaded_at)
    warehouse = Warehouse(spark, work_dir)
    warehouse.create((ACCOUNTS, extracted_accounts.withColumn("inserted", lit(False))))
    with warehouse.transaction() as txn:
        new_accounts = get_new_accounts(
            warehouse.read(ACCOUNTS), get_valid_accounts(validated_feed)
        )
        txn.append(ACCOUNTS, new_accounts.withColumn("inserted", lit(True)))
        txn.append(REJECTED_FEED, get_rejected_rows(validated_feed))
    return warehouse.read(ACCOUNTS)
