"""Detect devices and IP addresses with logins from a suspiciously large number of users."""

from datetime import UTC, datetime, time, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, expr

from counterfoil.functions.times import week_start
from counterfoil.joins import optimizer_barrier
from counterfoil.operators.core.slices import SLICE_COLUMN, Slices
from counterfoil.operators.fraud.graph import get_logins

# Up to three users in a week are assumed to be one household.
MAX_USERS_PER_ENTITY = 3


def find_overshared_entities_this_week(
    links: DataFrame,
    as_of: datetime,
    entity_type: str = "Device",
    max_users: int = MAX_USERS_PER_ENTITY,
) -> DataFrame:
    """Return entities with more than `max_users` users since Monday and their sorted user IDs, highest count first.

    Large user lists are sorted in slices, so the final task only has to concatenate presorted chunks.
    """
    today = as_of.astimezone(UTC).date()
    monday = datetime.combine(today - timedelta(days=today.weekday()), time(), UTC)
    recent_logins = get_logins(links, entity_type).where(col("ts") >= monday).drop("ts")
    users_per_slice = (
        Slices.plan(recent_logins, ["entity_id"], "user_id")
        .assign(recent_logins.distinct())
        .groupBy("entity_id", SLICE_COLUMN)
        .agg(
            expr("count(*) AS users"),
            expr(
                "array_join(cast(sort_array(collect_list(user_id)) AS array<string>), ',') AS ids"
            ),
        )
    )
    return (
        users_per_slice.groupBy("entity_id")
        .agg(
            expr("sum(users) AS user_count"),
            expr(
                f"array_join(sort_array(collect_list(struct({SLICE_COLUMN}, ids))).ids, ',') AS user_ids"
            ),
        )
        .where(f"user_count > {max_users}")
        .orderBy(desc("user_count"), "entity_id")
    )


def get_address_visits(links: DataFrame) -> DataFrame:
    """Return each login from an IP address, with the start of its week."""
    visits = get_logins(links, "IPAddress").withColumn("week_start", week_start("ts"))
    return visits.selectExpr("week_start", "entity_id AS address", "user_id", "ts")


def find_overshared_addresses(
    first_visits: DataFrame, max_users: int = MAX_USERS_PER_ENTITY
) -> DataFrame:
    """Return IP addresses with more than `max_users` users in a week, and when the threshold was crossed.

    `first_visits` must contain each user's first `get_address_visits` row per week and address.
    """
    group_keys = ["week_start", "address"]
    visits = optimizer_barrier(first_visits)
    # Spark applies the row_number limit in each task before the shuffle, so a hot key such as a carrier's
    # IP address shuffles only a few rows per task.
    threshold_crossings = (
        visits.selectExpr(
            "*",
            "row_number() OVER (PARTITION BY week_start, address ORDER BY ts) AS arrival",
        )
        .where(f"arrival = {max_users + 1}")
        .selectExpr(*group_keys, "ts AS crossed_at")
    )
    counts = (
        visits.groupBy(*group_keys)
        .agg(expr("count(*) AS user_count"))
        .where(f"user_count > {max_users}")
    )
    return counts.join(threshold_crossings, group_keys)
