"""Find cleared users who are closely connected to a flagged user through shared cards and devices."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, desc, explode, expr, pmod, xxhash64

from counterfoil.joins import optimizer_barrier, lookup
from counterfoil.operators.core.slices import get_rows_per_slice
from counterfoil.operators.fraud.graph import (
    ENTITY_ID_EXPR,
    ENTITY_TYPE_EXPR,
    PERSONAL_ENTITY_TYPES,
    uses,
)
from counterfoil.sources.scratch import materialize

# An entity with more flagged users than this is a hub. A hub's flagged users are never enumerated individually.
_HUB_FLAGGED_USER_THRESHOLD = 16

_ENTITY_COUNT_COLUMNS = ("entity", "users", "cleared")


def find_fraud_neighbours(users: DataFrame, links: DataFrame) -> DataFrame:
    """Return each cleared user with every entity or intermediate user that connects them to a flagged user.

    Flagged users are only counted per entity. User-to-user joins are used only to produce output rows.
    """
    usage = optimizer_barrier(_get_shared_entity_usage(users, links))
    # A user is a bridge for an entity if they share a different entity with a flagged user other than themselves.
    exposure_expr = "int(flagged > int(is_fraud IS TRUE))"
    user_stats = usage.groupBy("user_id").agg(
        expr(f"sum({exposure_expr}) AS exposures"), expr("count(*) > 1 AS several")
    )
    usage = materialize(
        lookup(
            usage,
            user_stats.join(users.select("user_id", "email"), "user_id", "left"),
            "user_id",
        )
    )
    suspects = usage.where("NOT is_fraud")
    bridge_pairs = _join_suspects_to_bridges(
        suspects, usage.where(f"exposures > {exposure_expr} AND cleared > 0")
    )

    # A pair can repeat only if both users have multiple shared entities, so most skip the deduplication shuffle.
    return (
        suspects.where("flagged > 0")
        .selectExpr(
            "user_id AS suspect_id",
            "email",
            f"{ENTITY_TYPE_EXPR} AS via_type",
            f"{ENTITY_ID_EXPR} AS via_id",
        )
        .union(bridge_pairs.where("NOT may_repeat").drop("may_repeat"))
        .union(bridge_pairs.where("may_repeat").drop("may_repeat").distinct())
    )


def build_review_queue(users: DataFrame, links: DataFrame, size: int = 50) -> DataFrame:
    """Return the top `size` cleared users, ranked by the number of flagged users they share entities with.

    Lower and upper bounds from per-entity counts prune most users. The rest get exact counts, with hub
    users counted by cohort instead of individually.
    """
    exposed_usage = materialize(
        _get_shared_entity_usage(users, links).where(
            "flagged > 0 AND cleared > 0 AND is_fraud IS NOT NULL"
        )
    )
    is_hub = f"flagged > {_HUB_FLAGGED_USER_THRESHOLD}"
    user_stats = materialize(
        exposed_usage.groupBy("user_id", "is_fraud").agg(
            expr(f"sort_array(collect_list(if({is_hub}, entity, NULL))) AS hubs"),
            expr("count(*) AS shared_entities"),
            expr("max(flagged) AS at_least"),
            expr("sum(flagged) AS at_most"),
        )
    )
    cleared = user_stats.where("NOT is_fraud")
    flagged = user_stats.where("is_fraud")
    lower_bounds = cleared.select("at_least").orderBy(desc("at_least")).take(size)
    candidates = cleared.where(
        col("at_most") >= min((row.at_least for row in lower_bounds), default=0)
    )

    counts = _count_non_hub_neighbours(
        candidates,
        flagged,
        exposed_usage.where(f"NOT {is_hub}").select("user_id", "entity"),
    )
    counts = counts.unionByName(_count_hub_neighbours(candidates, flagged))
    totals = counts.groupBy("user_id", "shared_entities").agg(
        expr("sum(neighbours) AS flagged_neighbours")
    )
    top_users = totals.orderBy(
        desc("flagged_neighbours"), desc("shared_entities"), "user_id"
    ).limit(size)
    # At most `size` rows remain, so they can safely be collected into one array.
    sort_key = "struct(-flagged_neighbours, -shared_entities, user_id, flagged_neighbours, shared_entities)"
    ranked = top_users.agg(
        expr(f"sort_array(collect_list({sort_key})) AS queue")
    ).selectExpr("posexplode(queue)")
    return users.join(broadcast(ranked), expr("user_id = col.user_id")).selectExpr(
        "pos + 1 AS place",
        "user_id",
        "email",
        "col.flagged_neighbours",
        "col.shared_entities",
    )


def _get_shared_entity_usage(users: DataFrame, links: DataFrame) -> DataFrame:
    """Return edges to shared entities, with `is_fraud` and the entity's `users`, `flagged` and `cleared` counts."""
    usage = optimizer_barrier(
        uses(links, PERSONAL_ENTITY_TYPES).join(
            users.select("user_id", "is_fraud"), "user_id", "left"
        )
    )
    entity_counts = usage.groupBy("entity").agg(
        expr("count(*) AS users"),
        expr("count_if(is_fraud) AS flagged"),
        expr("count_if(NOT is_fraud) AS cleared"),
    )
    return lookup(usage, entity_counts.where("users > 1"), "entity")


def _join_suspects_to_bridges(suspects: DataFrame, bridges: DataFrame) -> DataFrame:
    """Join suspects to the bridge users they share an entity with, excluding self-matches."""
    suspects = suspects.select(*_ENTITY_COUNT_COLUMNS, "user_id", "email", "several")
    bridges = bridges.selectExpr(
        *_ENTITY_COUNT_COLUMNS, "user_id AS middle_id", "several AS middle_several"
    )
    return (
        _salted_join(suspects, bridges)
        .where("user_id != middle_id")
        .selectExpr(
            "user_id",
            "email",
            "'User'",
            "string(middle_id)",
            "several AND middle_several AS may_repeat",
        )
    )


def _salted_join(cleared: DataFrame, others: DataFrame) -> DataFrame:
    """Join on `entity` with salting. Both sides must include the entity's `users` and `cleared` counts.

    A hot key produces far more output rows than input rows, which adaptive query execution cannot predict.
    Its cleared rows are therefore hashed into salt buckets, and the other side is replicated to each bucket.
    """
    spark = cleared.sparkSession
    num_buckets = (
        f"least(cleared, ceil(double(users) * cleared / {get_rows_per_slice(spark)}))"
    )
    salted = cleared.withColumn(
        "lane", pmod(xxhash64(*cleared.columns), expr(num_buckets))
    )
    replicated = others.withColumn(
        "lane", expr(f"explode(sequence(0, {num_buckets} - 1))")
    )
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    salted, replicated = (
        df.drop("users", "cleared").repartition(num_partitions, "entity", "lane")
        for df in (salted, replicated)
    )
    return salted.join(replicated, ["entity", "lane"])


def _count_non_hub_neighbours(
    candidates: DataFrame, flagged: DataFrame, non_hub_usage: DataFrame
) -> DataFrame:
    """Count the flagged users who share a non-hub entity, but no hub, with each candidate."""
    flagged_usage = non_hub_usage.join(flagged, "user_id").selectExpr(
        "entity", "user_id AS other_id", "hubs AS other_hubs"
    )
    pairs = (
        non_hub_usage.join(candidates, "user_id")
        .join(flagged_usage, "entity")
        .where("NOT arrays_overlap(hubs, other_hubs)")
    )
    return pairs.groupBy("user_id", "shared_entities").agg(
        expr("count(DISTINCT other_id) AS neighbours")
    )


def _count_hub_neighbours(candidates: DataFrame, flagged: DataFrame) -> DataFrame:
    """Count the flagged users who share a hub with each candidate.

    Users with the same hubs form a cohort. Each pair of cohorts is counted once, at their first common hub.
    """
    cohorts = (
        candidates.union(flagged)
        .groupBy("is_fraud", "hubs")
        .count()
        .withColumn("entity", explode("hubs"))
    )
    cohorts = materialize(cohorts)
    hub_counts = cohorts.groupBy("entity").agg(
        expr("count(*) AS users"), expr("count_if(NOT is_fraud) AS cleared")
    )
    cohorts = lookup(cohorts, hub_counts.where("cleared > 0"), "entity")
    flagged_cohorts = cohorts.where("is_fraud").selectExpr(
        *_ENTITY_COUNT_COLUMNS, "hubs AS other_hubs", "count AS members"
    )
    neighbour_counts = (
        _salted_join(
            cohorts.where("NOT is_fraud").select(*_ENTITY_COUNT_COLUMNS, "hubs"),
            flagged_cohorts,
        )
        .where("entity = array_min(array_intersect(hubs, other_hubs))")
        .groupBy("hubs")
        .agg(expr("sum(members) AS neighbours"))
    )
    return lookup(candidates, neighbour_counts, "hubs").select(
        "user_id", "shared_entities", "neighbours"
    )
