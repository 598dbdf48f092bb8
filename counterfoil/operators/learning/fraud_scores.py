"""Predict each user's fraud probability from their neighbours in the link graph."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from counterfoil.joins import optimizer_barrier, lookup
from counterfoil.operators.fraud.graph import (
    ALL_ENTITY_TYPES,
    ENTITY_TYPE_EXPR,
    get_transfers,
    uses,
)
from counterfoil.operators.learning.classifier import fit_classifier
from counterfoil.sources.scratch import materialize

_CHANNELS = (*ALL_ENTITY_TYPES, "Transfer")

# Per-channel features: the fractions of a user's neighbours that are flagged or cleared, and the number of small
# groups and pairs the user belongs to. Dividing by neighbour count downweights high-degree entities like carrier IPs.
_FEATURE_EXPRS = {
    "flagged": "flagged / others",
    "cleared": "cleared / others",
    "circles": "if(others BETWEEN 2 AND 9, 1, 0)",
    "pairs": "if(others = 1, 1, 0)",
}


def predict_fraud_scores(users: DataFrame, links: DataFrame) -> DataFrame:
    """Train on labelled users and score each `user_id` whose `label` is null."""
    agg_exprs = {
        f"{channel}_{name}".lower(): f"log1p(sum(if(channel = '{channel}', {expr}, 0)))"
        for channel in _CHANNELS
        for name, expr in _FEATURE_EXPRS.items()
    }
    neighbours_by_user = _count_neighbour_labels(
        users.where("label IS NOT NULL"), links
    ).groupBy("user_id")
    neighbour_features = neighbours_by_user.agg(
        *[F.expr(f"{expr} AS {name}") for name, expr in agg_exprs.items()]
    )
    features = materialize(
        users.join(neighbour_features, "user_id", "left").fillna(0.0, list(agg_exprs))
    )
    probability = fit_classifier(features.where("label IS NOT NULL"), list(agg_exprs))
    return features.where("label IS NULL").select("user_id", probability.alias("score"))


def _count_neighbour_labels(labels: DataFrame, links: DataFrame) -> DataFrame:
    """Count neighbours (`others`) by label, with one row per user and shared entity or transfer partner.

    The user's own label is excluded to prevent label leakage and keep training and scoring features consistent.
    """
    labelled_edges = optimizer_barrier(uses(links).join(labels, "user_id", "left"))
    entity_counts = labelled_edges.groupBy("entity").agg(
        F.expr("count(*) - 1 AS others"),
        F.expr("count_if(label) AS flagged"),
        F.expr("count_if(NOT label) AS cleared"),
    )
    entity_neighbours = lookup(
        labelled_edges, entity_counts.where("others > 0"), "entity"
    ).selectExpr(
        "user_id",
        f"{ENTITY_TYPE_EXPR} AS channel",
        "others",
        "flagged - int(label IS TRUE) AS flagged",
        "cleared - int(label IS FALSE) AS cleared",
    )
    transfer_neighbours = (
        get_transfers(links)
        .selectExpr(
            "stack(2, sender, receiver, receiver, sender) AS (user_id, partner_id)"
        )
        .distinct()
        .join(labels.withColumnRenamed("user_id", "partner_id"), "partner_id", "left")
        .selectExpr(
            "user_id", "'Transfer'", "1", "int(label IS TRUE)", "int(label IS FALSE)"
        )
    )
    return entity_neighbours.union(transfer_neighbours)
