"""Validate a raw account feed against the table's rules and load the valid rows."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, isnull, lower, struct, when

from counterfoil.functions.parsing import parse_timestamp
from counterfoil.model import ACCOUNT, FEED_ACCOUNT
from counterfoil.operators.core.versions import keep_first
from counterfoil.operators.rules import (
    ACCOUNT_RULES,
    build_violation_conditions,
    format_violation_reasons,
)


def validate_feed(feed: DataFrame, loaded_at: datetime) -> DataFrame:
    """Validate each raw row, adding all rejection `reasons`, a `valid` flag and a typed `account` struct.

    Ids are lowercased, and a null `created_at` defaults to `loaded_at`. Whitespace is not trimmed.
    """
    parsed = feed.withColumn("given_at", expr(parse_timestamp("created_at")))
    violations = build_violation_conditions(ACCOUNT_RULES) | {
        "created_at_form": expr("created_at IS NOT NULL AND given_at IS NULL")
    }
    account = struct(
        when(~violations["id_form"], lower("id")).alias("id"),
        "name",
        "type",
        "currency",
        when(isnull("created_at"), loaded_at)
        .otherwise(col("given_at"))
        .alias("created_at"),
    )
    validated_feed = parsed.select(
        *FEED_ACCOUNT,
        format_violation_reasons(violations).alias("reasons"),
        account.alias("account")
    )
    return validated_feed.withColumn("valid", expr("reasons = ''"))


def get_valid_accounts(validated_feed: DataFrame) -> DataFrame:
    """Return the rows that passed `validate_feed`, with the accounts table's column types."""
    return validated_feed.where("valid").select("feed_no", "account.*")


def get_rejected_rows(validated_feed: DataFrame) -> DataFrame:
    """Return the raw rows that failed `validate_feed`, with their rejection reasons."""
    return validated_feed.where("NOT valid").select(*FEED_ACCOUNT, "reasons")


def get_new_accounts(accounts: DataFrame, valid_accounts: DataFrame) -> DataFrame:
    """Return the first valid row for each id not already in the accounts table, ignoring case."""
    existing_ids = accounts.selectExpr("lower(id) AS id")
    return (
        keep_first(valid_accounts, ["id"], ["feed_no"])
        .join(existing_ids, "id", "anti")
        .select(*ACCOUNT)
    )
