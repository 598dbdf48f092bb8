"""Daily compliance scorecard for the database's service-level objectives (SLOs)."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from counterfoil.functions.times import utc_date
from counterfoil.operators.health import objectives
from counterfoil.operators.health.servers import SAMPLE_KEY_COLUMNS

_CAPACITY_LIMIT_REACHED = " OR ".join(
    f"{objectives.CAPACITY_USAGE_EXPRS[metric]} >= {limit}"
    for metric, limit in objectives.CAPACITY_LIMITS.items()
)

# Row-level pass condition for each SLO. Evaluates to null if the row has no measurement for that SLO.
_CALL_SLO_CHECKS = {
    f"{kind}_latency": f"if(kind = '{kind}' AND {objectives.HAS_VALID_LATENCY}, duration_ms < {target}, NULL)"
    for kind, target in objectives.LATENCY_TARGET_MS.items()
} | {"commit_rate": "committed"}
_SAMPLE_SLO_CHECKS = {
    "replica_lag": f"{objectives.REPLICA_LAG_MS_EXPR} < {objectives.REPLICA_LAG_TARGET_MS}",
    "lock_waits": f"{objectives.SLOW_LOCK_WAITS_EXPR} = 0",
    "capacity": f"({_CAPACITY_LIMIT_REACHED}) IS NOT TRUE",
}

# A p99 target is met when at least 99% of the observations pass.
_SLO_MET_EXPR = f"""CASE WHEN objective = 'commit_rate' THEN 1000 * good > {objectives.COMMIT_TARGET_PERMILLE} * observed
               WHEN objective IN ('lock_waits', 'capacity') THEN good = observed
               ELSE 100 * good >= 99 * observed END AS met"""


def build_scorecard(calls: DataFrame, samples: DataFrame) -> DataFrame:
    """Return the total and passing observation counts per day and SLO, and whether the SLO was met."""
    scores = _aggregate_slo_checks(calls, ["query_id"], _CALL_SLO_CHECKS).union(
        _aggregate_slo_checks(samples, SAMPLE_KEY_COLUMNS, _SAMPLE_SLO_CHECKS)
    )
    return scores.where("observed > 0").selectExpr("*", _SLO_MET_EXPR)


def _aggregate_slo_checks(
    df: DataFrame, keys: Sequence[str], checks: Mapping[str, str]
) -> DataFrame:
    check_columns = [
        expr(f"{condition} AS {name}") for name, condition in checks.items()
    ]
    score_exprs = [
        f"struct('{name}' AS objective, count({name}) AS observed, count_if({name}) AS good)"
        for name in checks
    ]
    return (
        df.select(*keys, utc_date("ts").alias("measured_on"), *check_columns)
        .distinct()
        .groupBy("measured_on")
        .agg(expr(f"array({', '.join(score_exprs)}) AS scores"))
        .selectExpr("measured_on", "inline(scores)")
    )
