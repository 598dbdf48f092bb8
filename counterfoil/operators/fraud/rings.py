"""Fraud rings: connected components of the user-entity graph that contain a flagged user."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, expr, lit, when

from counterfoil.functions.codes import map_codes
from counterfoil.joins import optimizer_barrier, lookup, broadcast_prefilter
from counterfoil.operators.balances import balances
from counterfoil.operators.core.components import find_linked_components
from counterfoil.operators.core.versions import combine, keep_last
from counterfoil.operators.fraud.graph import (
    ENTITY_ID_EXPR,
    ENTITY_TYPE_EXPR,
    get_flagged_users,
    uses,
)
from counterfoil.sources.scratch import (
    materialize,
    read_materialized_tables,
    successive_steps,
)

# User count at which an entity's edge weight is half the maximum. Above it, the weight has inverse-square decay.
HALF_STRENGTH_USERS = {"Card": 12, "Device": 8, "IPAddress": 3}

_GROUP_COLUMNS = ("group_id", "group_users", "group_flagged")


def find_fraud_rings(users: DataFrame, links: DataFrame) -> DataFrame:
    """Return every user and entity in each ring, with the ring's ID, user count and flagged user count."""
    edges = materialize(uses(links))
    members = materialize(_find_ring_members(users, edges))
    entities = (
        edges.join(members, "user_id").select("entity", *_GROUP_COLUMNS).distinct()
    )
    return (
        members.selectExpr("'User'", "string(user_id)", *_GROUP_COLUMNS)
        .union(entities.selectExpr(ENTITY_TYPE_EXPR, ENTITY_ID_EXPR, *_GROUP_COLUMNS))
        .toDF("node_type", "node_id", "ring_id", "ring_users", "ring_flagged")
    )


def detect_ring_communities(
    users: DataFrame,
    links: DataFrame,
    max_users: int,
    min_strength: float = 0.01,
    iterations: int = 2,
) -> DataFrame:
    """Assign each ring member to exactly one community, with their `tie_strength` to that community.

    A ring of up to `max_users` is a single community with null strengths. Larger rings are split by label
    propagation, with each shared entity weighted by its type and user count. A user whose total edge weight to a
    community is below `min_strength`, such as an unrelated user on a carrier's IP address, becomes a singleton.
    A densely connected group is not split even if it exceeds `max_users`.
    """
    edges = materialize(_filter_shared_entities(uses(links)))
    rings = _find_ring_members(users, edges)
    rings = materialize(
        rings.selectExpr(
            "user_id", "flagged", "group_id AS ring_id", "group_users AS ring_users"
        )
    )
    is_small = col("ring_users") <= max_users
    labels = _propagate_labels(
        edges.join(rings.where(~is_small), "user_id", "left_semi"), iterations
    )
    community_label = when(col("strength") >= min_strength, col("label"))
    members = rings.join(labels, "user_id", "left")
    members = members.withColumn(
        "component",
        when(is_small, col("ring_id").cast("string")).otherwise(community_label),
    )
    return _add_group_stats(members).selectExpr(
        *rings.columns,
        "group_id AS community_id",
        "group_users AS community_users",
        "group_flagged AS community_flagged",
        "double(strength) AS tie_strength",
    )


def compute_fraud_distance(users: DataFrame, links: DataFrame) -> DataFrame:
    """Return each reachable user's nearest flagged user and the distance to them in shared-entity hops.

    Runs a multi-source breadth-first search from all flagged users. Each hop aggregates the frontier to one row
    per entity before expanding to that entity's users, which avoids generating user pairs. Traversed edges are
    dropped, so each hop processes only the remaining graph.
    """
    remaining_edges = materialize(_filter_shared_entities(uses(links)).drop("users"))
    frontiers = [
        materialize(
            get_flagged_users(users).selectExpr(
                "user_id", "0 AS hops", "user_id AS nearest_flagged_id"
            )
        )
    ]
    with successive_steps(users.sparkSession) as materialize_step:
        while not frontiers[-1].isEmpty():
            reached_entities = remaining_edges.join(frontiers[-1], "user_id").select(
                "entity", "nearest_flagged_id"
            )
            other_edges = remaining_edges.join(frontiers[-1], "user_id", "anti")
            marked_edges = materialize_step(
                lookup(
                    other_edges,
                    combine(reached_entities, nearest_flagged_id="min"),
                    "entity",
                    "left",
                )
            )
            reached_users = marked_edges.dropna().selectExpr(
                "user_id", f"{len(frontiers)} AS hops", "nearest_flagged_id"
            )
            frontiers.append(
                materialize(combine(reached_users, nearest_flagged_id="min"))
            )
            remaining_edges = marked_edges.where("nearest_flagged_id IS NULL").drop(
                "nearest_flagged_id"
            )
    return read_materialized_tables(frontiers)


def compute_exposure(
    users: DataFrame, distances: DataFrame, lines: DataFrame
) -> DataFrame:
    """Return the number of funded wallets and the total balance that could be frozen, per `hops` and currency.

    A shared wallet is counted once, at the minimum distance among its owners.
    """
    owners = distances.join(users.where("account_id IS NOT NULL"), "user_id")
    wallets = materialize(combine(owners.select("account_id", "hops"), hops="min"))
    positive_balances = balances(
        lines.transform(broadcast_prefilter(wallets.select("account_id")))
    ).where("balance > 0")
    return (
        positive_balances.join(wallets, "account_id")
        .groupBy("hops", "currency")
        .agg(expr("count(*) AS wallets"), expr("sum(balance) AS balance"))
    )


def _filter_shared_entities(edges: DataFrame) -> DataFrame:
    """Keep edges to entities with multiple users and add the `users` count. Other entities cannot connect users."""
    edges = optimizer_barrier(edges)
    return lookup(
        edges,
        edges.groupBy("entity").agg(expr("count(*) AS users")).where("users > 1"),
        "entity",
    )


def _find_ring_members(users: DataFrame, edges: DataFrame) -> DataFrame:
    flagged = get_flagged_users(users).withColumn("flagged", lit(True))
    members = (
        find_linked_components(edges, "user_id", "entity")
        .join(flagged, "user_id", "full")
        .fillna(False, ["flagged"])
    )
    return _add_group_stats(members).where("group_flagged > 0")


def _propagate_labels(edges: DataFrame, iterations: int) -> DataFrame:
    """Return each user's `label` and the total `strength` of their entities where that label is the most common.

    A user's initial label is the entity that connects them most strongly to others. In each iteration, an entity
    takes its users' most common label and a user takes the label with the highest weighted support among their
    entities. This avoids generating user pairs.
    """
    relative_degree = col("users") / map_codes(ENTITY_TYPE_EXPR, HALF_STRENGTH_USERS)
    # Decimal sums are order-independent, which keeps tie-breaking deterministic across runs.
    weighted_edges = materialize(
        edges.withColumn(
            "strength", (1 / (1 + relative_degree**2)).cast("decimal(20, 18)")
        )
    )
    label_scores = weighted_edges.selectExpr(
        "user_id",
        "entity AS label",
        "strength",
        "double(strength) * (users - 1) AS support",
    )
    for _ in range(iterations):
        labels = keep_last(label_scores, ["user_id"], ["support", "label"]).select(
            "user_id", "label"
        )
        label_counts = (
            weighted_edges.join(labels, "user_id").groupBy("entity", "label").count()
        )
        label_scores = lookup(
            weighted_edges,
            keep_last(label_counts, ["entity"], ["count", "label"]),
            "entity",
        )
        label_scores = label_scores.selectExpr(
            "user_id", "label", "strength", "strength * count AS support"
        )
        label_scores = materialize(combine(label_scores, strength="sum", support="sum"))
    return keep_last(label_scores, ["user_id"], ["support", "label"]).drop("support")


def _add_group_stats(members: DataFrame) -> DataFrame:
    """Replace `component` (null for singletons) with its minimum user ID, user count and flagged user count."""
    singleton_id = col("user_id").cast(members.schema["component"].dataType)
    members = optimizer_barrier(
        members.withColumn("component", coalesce("component", singleton_id))
    )
    group_stats = members.groupBy("component").agg(
        expr("min(user_id) AS group_id"),
        expr("count(*) AS group_users"),
        expr("count_if(flagged) AS group_flagged"),
    )
    return lookup(members, group_stats, "component").drop("component")
