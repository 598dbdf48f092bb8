"""Predict each hold's failure probability using only information available when it was placed."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import greatest

from counterfoil.functions.money import total
from counterfoil.joins import lookup
from counterfoil.operators.learning.classifier import fit_classifier
from counterfoil.operators.ledger import flag_suspense, get_latest_statuses
from counterfoil.sources.scratch import materialize

# Pseudo-count for smoothing each suspense account's failure rate towards the base rate.
_PRIOR_HOLD_COUNT = 20

_DAY_ANGLE_EXPR = "2 * pi() * pmod(unix_seconds(opened_at), 86400) / 86400"
_TIME_OF_DAY_FEATURES = {
    f"{func}_{n}": f"{func}({n} * {_DAY_ANGLE_EXPR})"
    for func in ("sin", "cos")
    for n in (1, 2, 3)
}


def get_placed_holds(
    accounts: DataFrame, transactions: DataFrame, lines: DataFrame
) -> DataFrame:
    """Return each stored transaction that credited a suspense account, with its status and initial hold details.

    `credit` is the earliest suspense credit. If it is later than the transaction's first line, it was not known
    when the hold was placed, so `suspense_id`, `amount` and `currency` are null.
    """
    placement_times = lines.groupBy("transaction_id").agg(
        F.expr("min(created_at) AS placed_at")
    )
    return (
        flag_suspense(lines, accounts)
        .where("on_suspense AND amount > 0")
        .groupBy("transaction_id")
        .agg(
            F.expr(
                "min(struct(created_at, id, account_id, amount, currency)) AS credit"
            )
        )
        .join(placement_times, "transaction_id")
        .withColumn("known", F.expr("if(credit.created_at = placed_at, credit, NULL)"))
        .join(get_latest_statuses(transactions), "transaction_id")
        .selectExpr(
            "* EXCEPT (known)",
            "known.account_id AS suspense_id",
            "known.amount",
            "known.currency",
        )
    )


def predict_failure_scores(holds: DataFrame, cutoff: datetime) -> DataFrame:
    """Add a `score` to every hold from `get_placed_holds`, training on resolved holds opened before `cutoff`.

    The features are the suspense account's historical failure rate, the log amount relative to the mean
    for its currency, and the time of day.
    """
    holds = materialize(holds).withColumn("label", F.expr("status = 'FAILED'"))
    is_resolved = F.expr("status IN ('FAILED', 'SETTLED') AND amount IS NOT NULL")
    is_training = is_resolved & (greatest("opened_at", "placed_at") < cutoff)
    training_df = holds.where(is_training)
    base_rate = training_df.agg(
        F.expr("(count_if(label) + 1) / (count(*) + 2)")
    ).first()[0]

    smoothed_rate = f"(count_if(label) + {_PRIOR_HOLD_COUNT * base_rate:e}) / (count(*) + {_PRIOR_HOLD_COUNT})"
    failure_rates = training_df.groupBy("suspense_id").agg(
        F.expr(f"{smoothed_rate} AS failure_rate")
    )
    log_means = training_df.groupBy("currency").agg(
        F.expr("avg(ln(amount)) AS usual_size")
    )
    rate = f"coalesce(failure_rate, {base_rate:e})"
    feature_exprs = {
        "account_odds": f"ln({rate} / (1 - {rate}))",
        "size": "coalesce(ln(amount) - usual_size, 0)",
    }
    feature_exprs |= _TIME_OF_DAY_FEATURES
    features = lookup(
        lookup(holds, failure_rates, "suspense_id", "left"),
        log_means,
        "currency",
        "left",
    ).selectExpr("*", *[f"{expr} AS {name}" for name, expr in feature_exprs.items()])
    probability = fit_classifier(features.where(is_training), list(feature_exprs))
    return features.select(*holds.drop("label").columns, probability.alias("score"))


def estimate_refunds(scored_holds: DataFrame) -> DataFrame:
    """Aggregate pending holds and their expected failures and refunds per suspense account and currency."""
    return (
        scored_holds.where("status = 'PENDING'")
        .selectExpr(
            "credit.account_id AS suspense_id",
            "credit.currency",
            "credit.amount",
            "score",
        )
        .groupBy("suspense_id", "currency")
        .agg(
            F.expr("count(*) AS holds"),
            total().alias("held_amount"),
            F.expr("sum(score) AS expected_failures"),
            total("amount * cast(score AS decimal(7, 6))").alias("expected_refund"),
        )
    )
