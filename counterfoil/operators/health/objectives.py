"""Database SLO targets, alert rules and the SQL expressions for their metrics. Missing metrics are null."""

from typing import NamedTuple

# Service-level targets.
LATENCY_TARGET_MS = {"read": 10, "write": 50}
COMMIT_TARGET_PERMILLE = 999
REPLICA_LAG_TARGET_MS = 50
SLOW_LOCK_WAIT_MS = 500
MAX_LOCK_WAITERS = 10
CAPACITY_LIMITS = {"disk": 75, "connections": 80, "txid_age": 1_000_000_000}


def _is_finite_expr(value: str) -> str:
    return f"abs({value}) < double('inf')"


# Expressions evaluated on each call in the query log.
HAS_VALID_LATENCY = f"kind IN ('read', 'write') AND duration_ms >= 0 AND {_is_finite_expr('duration_ms')}"

# Expressions evaluated on each server sample.
REPLICA_LAG_MS_EXPR = "if(server_role = 'replica', (unix_micros(ts) - unix_micros(applied_at)) / 1e3, NULL)"
LOCK_WAITERS_EXPR = "bigint(array_size(filter(sessions, s -> s.state = 'active' AND s.wait_event_type = 'Lock')))"
SLOW_LOCK_WAITS_EXPR = f"""bigint(array_size(filter(sessions, s ->
    s.wait_event_type = 'Lock' AND s.relation IN ('accounts', 'transactions')
    AND s.wait_ms > {SLOW_LOCK_WAIT_MS} AND {_is_finite_expr('s.wait_ms')})))"""
CAPACITY_USAGE_EXPRS = {
    "disk": f"if({_is_finite_expr('disk_used_pct')}, disk_used_pct, NULL)",
    "connections": "if(connections_max > 0, try_divide(100D * connections_active, connections_max), NULL)",
    "txid_age": "double(txid_age)",
}


class ServerAlert(NamedTuple):
    """Fires when consecutive samples satisfy `breach` and their duration in `seconds` satisfies `long_enough`."""

    name: str
    breach: str
    long_enough: str


SERVER_ALERTS = (
    ServerAlert(
        "replica_lag_warning", f"{REPLICA_LAG_MS_EXPR} > 500", "seconds >= 180"
    ),
    ServerAlert(
        "replica_lag_critical", f"{REPLICA_LAG_MS_EXPR} > 5000", "seconds >= 60"
    ),
    ServerAlert(
        "connections_critical",
        f"{CAPACITY_USAGE_EXPRS['connections']} > 90",
        "seconds > 120",
    ),
    ServerAlert("txid_age_warning", "txid_age > 1200000000", "seconds >= 0"),
)
LOCK_ALERT = ServerAlert(
    "lock_waiters_critical", f"waiters > {MAX_LOCK_WAITERS}", "seconds > 2"
)


class LatencyAlert(NamedTuple):
    """Fires when p99 write latency exceeds `p99_ms` for at least `minutes` consecutive minutes."""

    severity: str
    p99_ms: int
    minutes: int


WRITE_LATENCY_ALERTS = (
    LatencyAlert("WARNING", 100, 5),
    LatencyAlert("CRITICAL", 250, 3),
)
