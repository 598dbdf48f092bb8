"""Trace funds and detect cycles in the graph of transfers between users."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from counterfoil.joins import optimizer_barrier, lookup
from counterfoil.operators.core.versions import keep_first
from counterfoil.operators.fraud.graph import get_flagged_users, get_transfers
from counterfoil.sources.scratch import (
    materialize,
    read_materialized_tables,
    successive_steps,
)


def trace_transfers(users: DataFrame, links: DataFrame) -> DataFrame:
    """Return users reachable by transfers from a flagged user, with the earliest arrival time and its sender.

    Timestamps must strictly increase along a path, so only a user's earliest arrival matters. Each iteration
    traverses the transfers reachable from the current frontier and drops them from later iterations.
    """
    remaining_edges = get_transfers(links).where("ts IS NOT NULL")
    # Flagged users have a null arrival time. Nulls sort first, so no other arrival ever replaces it.
    seeds = get_flagged_users(users).selectExpr(
        "user_id", "timestamp(NULL) AS reached_at", "bigint(NULL) AS sender_id"
    )
    frontiers = [materialize(seeds)]
    keep_earliest = partial(
        keep_first, keys=["user_id"], order=["reached_at", "sender_id"]
    )
    with successive_steps(users.sparkSession) as materialize_step:
        while not frontiers[-1].isEmpty():
            join_condition = expr(
                "sender = user_id AND (reached_at IS NULL OR ts > reached_at)"
            )
            marked_edges = remaining_edges.join(frontiers[-1], join_condition, "left")
            marked_edges = materialize_step(
                marked_edges.selectExpr(
                    *remaining_edges.columns, "user_id IS NOT NULL AS followed"
                )
            )
            reached_users = (
                marked_edges.where("followed")
                .select("receiver", "ts", "sender")
                .toDF(*seeds.columns)
            )
            frontiers.append(materialize(keep_earliest(reached_users)))
            remaining_edges = marked_edges.where("NOT followed").drop("followed")
    return keep_earliest(read_materialized_tables(frontiers)).where(
        "reached_at IS NOT NULL"
    )


def find_transfer_cycles(users: DataFrame, links: DataFrame) -> DataFrame:
    """Return each directed cycle of three users, starting at the lowest ID, with its flagged user count.

    Each cycle is found only from its lowest-degree vertex, by joining an incoming edge, an outgoing edge
    and the edge that closes the triangle. This avoids pairing up all the neighbours of a high-degree user.
    """
    edges = optimizer_barrier(get_transfers(links).drop("ts").distinct())
    endpoints = edges.selectExpr(
        "explode(array(sender, receiver)) AS user_id", "1 AS partners", "0 AS flagged"
    )
    # Structs compare field by field, so these order users by degree.
    vertices = (
        endpoints.union(get_flagged_users(users).selectExpr("user_id", "0", "1"))
        .groupBy("user_id")
        .agg(
            expr(
                "struct(sum(partners) AS partners, user_id AS id, max(flagged) AS flagged) AS person"
            )
        )
    )
    with_payers = lookup(edges, vertices.toDF("sender", "payer"), "sender")
    ranked_edges = optimizer_barrier(
        lookup(with_payers, vertices.toDF("receiver", "payee"), "receiver")
    )

    outgoing = ranked_edges.where("payer < payee").selectExpr(
        "sender AS pivot_id", "payer AS x", "payee AS y"
    )
    incoming = ranked_edges.where("payee < payer").selectExpr(
        "receiver AS pivot_id", "payer AS z"
    )
    cycles = outgoing.join(incoming, "pivot_id").join(
        edges, expr("sender = y.id AND receiver = z.id"), "left_semi"
    )
    rotations = [
        f"struct({a}.id AS user_a, {b}.id AS user_b, {c}.id AS user_c)"
        for a, b, c in ("xyz", "yzx", "zxy")
    ]
    return cycles.selectExpr(
        f"least({', '.join(rotations)}) AS circle",
        "x.flagged + y.flagged + z.flagged AS flagged",
    ).select("circle.*", "flagged")
