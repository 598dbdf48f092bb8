"""Test physical plan properties that matter at scale but cannot be verified from query results."""

import pytest

from counterfoil.operators.changes.decoding import decode, usable
from counterfoil.operators.changes.topics import LINES_TOPIC
from counterfoil.operators.fraud.sharing import (
    get_address_visits,
    find_overshared_addresses,
)
from counterfoil.plans.catalog import get_all_jobs
from counterfoil.sources.extract import read_table

JOBS = get_all_jobs()


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    ("name", "pushed", "unread"),
    [
        (
            "settled_report",
            ["EqualTo(status,SETTLED)", "GreaterThanOrEqual(created_at"],
            "description",
        ),
        ("balances_as_of", ["LessThan(created_at"], "transaction_id"),
        ("pending_hold_aging", ["In(account_id"], "description"),
        ("stuck_pending_gauge", ["EqualTo(status,PENDING)"], "description"),
        (
            "shared_devices",
            ["EqualTo(entity_type,Device)", "GreaterThanOrEqual(ts"],
            "to_user_id",
        ),
        ("lost_offset_ranges", [], "msg_value"),
        ("server_alert_episodes", [], "sessions"),
    ],
)
def test_scans_use_predicate_pushdown_and_column_pruning(
    spark, sample_dir, plan_of, name, pushed, unread
):
    plan = plan_of(JOBS[name](spark, sample_dir("sf0.001")))
    assert all(predicate in plan for predicate in pushed)
    assert unread not in plan


def test_valid_record_is_parsed_once_after_topic_filter(spark, sample_dir, plan_of):
    records_df = read_table(spark, sample_dir("sf0.001"), "change_records")
    plan = plan_of(
        usable(decode(records_df, LINES_TOPIC)).where("amount > 0 AND currency = 'VND'")
    )
    parse_step, recheck_step = [
        step for step in plan.splitlines() if "from_json" in step
    ]
    assert parse_step.count("from_json") == recheck_step.count("from_json") == 1
    assert recheck_step.index(".fault") < recheck_step.index("from_json")
    assert f"EqualTo(topic,{LINES_TOPIC.name})" in plan and "msg_key" not in plan


def test_rows_per_address_are_limited_before_shuffle(spark, sample_dir, plan_of):
    visits_df = get_address_visits(
        read_table(spark, sample_dir("sf0.001"), "user_links")
    )
    assert "row_number(), 4, Partial" in plan_of(find_overshared_addresses(visits_df))
