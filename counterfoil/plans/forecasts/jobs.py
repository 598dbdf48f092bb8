"""Jobs that train models on historical data and score held-out data."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from counterfoil.operators.learning import hold_failures
from counterfoil.operators.learning.fraud_scores import predict_fraud_scores
from counterfoil.operators.learning.payment_rate import forecast_hourly_baseline
from counterfoil.plans import EXTRACTED_AT
from counterfoil.sources.extract import read_table, read_tables
from counterfoil.sources.scratch import frees_its_steps

HOLD_TRAINING_END = datetime(2026, 5, 1, tzinfo=UTC)
FORECAST_START = datetime(2026, 10, 1, tzinfo=UTC)


@frees_its_steps
def fraud_user_scores(
    spark: SparkSession, data_dir: str, holdout: int = 5
) -> DataFrame:
    """Predict the fraud probability of each unreviewed or held-out user.

    Users whose id is a multiple of `holdout` have their labels fully masked, so their scores can be
    used to evaluate the model.
    """
    users, links = read_tables(spark, data_dir, "app_users", "user_links")
    return predict_fraud_scores(
        users.selectExpr(
            "user_id", f"if(user_id % {holdout} != 0, is_fraud, NULL) AS label"
        ),
        links,
    )


@frees_its_steps
def hold_failure_scores(
    spark: SparkSession, data_dir: str, cutoff: datetime = HOLD_TRAINING_END
) -> DataFrame:
    """Predict the failure probability of holds placed at or after `cutoff`, training on earlier resolved holds."""
    return (
        _score_holds(spark, data_dir, cutoff)
        .where(col("opened_at") >= cutoff)
        .select("transaction_id", "score")
    )


@frees_its_steps
def expected_refunds(
    spark: SparkSession, data_dir: str, cutoff: datetime = HOLD_TRAINING_END
) -> DataFrame:
    """Estimate the amount that will be refunded from suspense for pending holds."""
    return hold_failures.estimate_refunds(_score_holds(spark, data_dir, cutoff))


@frees_its_steps
def payment_rate_baseline(
    spark: SparkSession,
    data_dir: str,
    start: datetime = FORECAST_START,
    end: datetime = EXTRACTED_AT,
) -> DataFrame:
    """Forecast hourly payment counts as a baseline for detecting throughput drops."""
    return forecast_hourly_baseline(
        read_table(spark, data_dir, "ledger_transactions"), start, end
    )


def _score_holds(spark: SparkSession, data_dir: str, cutoff: datetime) -> DataFrame:
    tables = read_tables(
        spark, data_dir, "accounts", "ledger_transactions", "ledger_lines"
    )
    return hold_failures.predict_failure_scores(
        hold_failures.get_placed_holds(*tables), cutoff
    )
