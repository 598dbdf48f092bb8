"""Test the core operators against brute-force results on skewed data, where one hot key has a third of the rows."""

import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from counterfoil import joins
from counterfoil.joins import (
    FORCE_SKEW_JOIN_CONF,
    with_membership_flag,
    lookup,
    adaptive_semi_join,
    broadcast_prefilter,
    approx_semi_join,
)
from counterfoil.operators.core.components import (
    connected_components,
    find_linked_components,
)
from counterfoil.operators.core.percentiles import count_values, compute_percentiles
from counterfoil.operators.core.slices import SLICE_COLUMN, Slices, add_as_of_sums
from tests.building import frame
from tests.comparing import assert_same_rows, collect_rows

EVENT_SCHEMA = {"id": "bigint", "name": "string", "place": "bigint", "value": "bigint"}


@pytest.fixture(scope="module")
def events():
    """Generate skewed events: a third share one `name`, and a third of those share one `place`."""
    rng = random.Random(1)
    return [
        (
            event_id,
            "hot" if event_id % 3 == 0 else f"cold-{rng.randrange(200)}",
            500 if event_id % 9 == 0 else rng.randrange(-1000, 1000) ** 3,
            rng.randrange(-50, 50),
        )
        for event_id in range(3000)
    ]


@pytest.fixture(params=[50, 100_000], ids=["sliced", "whole"])
def slices(request, spark, events, slice_at):
    slice_at(request.param)
    return Slices.plan(frame(spark, EVENT_SCHEMA, events), ["name"], "place")


def cumulative_sum(events, group_key, max_position):
    return sum(
        value
        for _, key, position, value in events
        if key == group_key and position <= max_position
    )


def test_only_oversized_groups_are_split_into_balanced_slices(spark, events, slice_at):
    slice_at(100)
    df = frame(spark, EVENT_SCHEMA, events)
    assignments = collect_rows(
        Slices.plan(df, ["name"], "place")
        .assign(df)
        .select("name", "place", SLICE_COLUMN)
    )
    assert {slice_id for name, _, slice_id in assignments if name != "hot"} == {0}
    hot_slice_ids = [
        slice_id for name, _, slice_id in sorted(assignments) if name == "hot"
    ]
    assert hot_slice_ids == sorted(hot_slice_ids)
    assert (
        max(
            size
            for slice_id, size in Counter(hot_slice_ids).items()
            if slice_id % 2 == 0
        )
        < 200
    )


def test_slice_count_is_capped_to_limit_plan_size(spark, slice_at):
    slice_at(1)
    df = spark.range(200_000).selectExpr("'hot' AS name", "id AS place")
    with pytest.warns(UserWarning, match="slices will be 4.0 times"):
        slices = Slices.plan(df, ["name"], "place")
    assert 45_000 < slices.most_cuts < 55_000
    assert slices.assign(df).where(f"{SLICE_COLUMN} = 1").count() == 1
    assert slices.running_sums(df, rank="1").where("rank != place + 1").isEmpty()


def test_running_sums_and_totals(spark, events, slices):
    sums_df = slices.running_sums(
        frame(spark, EVENT_SCHEMA, events), with_totals=True, running="value"
    )
    expected = [
        (
            *row,
            cumulative_sum(events, row[1], row[2]),
            cumulative_sum(events, row[1], 10**10),
        )
        for row in events
    ]
    assert_same_rows(sums_df, expected)


def test_as_of_sums_match_brute_force(spark, events, slices):
    probes = [
        ("hot", 499),
        ("hot", 500),
        ("hot", 500),
        ("hot", -(10**10)),
        ("cold-1", 0),
        ("absent", 0),
    ]
    actual_df = add_as_of_sums(
        frame(spark, {"name": "string", "place": "bigint"}, probes),
        frame(spark, EVENT_SCHEMA, events),
        slices,
        sum="value",
    )
    assert_same_rows(
        actual_df, [(*probe, cumulative_sum(events, *probe)) for probe in probes]
    )


def test_previous_value(spark, events, slices):
    unique_events = sorted(
        {row[1:3]: row for row in events}.values(), key=lambda row: row[1:3]
    )
    previous_values = [
        None,
        *[
            a[3] if a[1] == b[1] else None
            for a, b in zip(unique_events, unique_events[1:], strict=False)
        ],
    ]
    actual_df = slices.previous(
        frame(spark, EVENT_SCHEMA, unique_events), "value", "before"
    )
    assert_same_rows(
        actual_df,
        [
            (*row, value)
            for row, value in zip(unique_events, previous_values, strict=True)
        ],
    )


def test_percentiles_are_exact(spark, events, slices):
    quantiles = {"least": 0.0, "median": 0.5, "p99": 0.99, "greatest": 1.0}
    positions_by_name = defaultdict(list)
    for _, name, position, _ in events:
        positions_by_name[name].append(position)
    actual_df = compute_percentiles(
        count_values(frame(spark, EVENT_SCHEMA, events), ["name"], "place"),
        slices,
        quantiles,
    )
    expected = [
        (name, *np.quantile(values, list(quantiles.values())))
        for name, values in positions_by_name.items()
    ]
    assert_same_rows(actual_df, expected)


@pytest.mark.parametrize("edges_per_block", [150, 100_000])
def test_connected_components_of_chains_stars_and_pairs(
    spark, slice_at, edges_per_block
):
    slice_at(edges_per_block)
    chain = random.Random(2).sample(range(1000), 1000)
    edges = [
        *zip(chain, chain[1:], strict=False),
        *[(-1, -leaf) for leaf in range(2, 500)],
    ]
    edges += [(5000 + pair, 6000 + pair) for pair in range(50)] + [(2**62, 2**62)]
    nodes_by_component = defaultdict(set)
    for node, component in collect_rows(
        connected_components(frame(spark, {"a": "bigint", "b": "bigint"}, edges))
    ):
        nodes_by_component[component].add(node)
    expected = [
        set(chain),
        set(range(-499, 0)),
        {2**62},
        *[{5000 + pair, 6000 + pair} for pair in range(50)],
    ]
    assert sorted(map(sorted, nodes_by_component.values())) == sorted(
        map(sorted, expected)
    )
    assert all(component in nodes for component, nodes in nodes_by_component.items())


def test_linked_components_exclude_isolated_members(spark):
    links_df = frame(
        spark, {"member": "bigint", "thing": "string"}, [(1, "x"), (1, "x"), (2, "y")]
    )
    assert find_linked_components(links_df, "member", "thing").isEmpty()


@pytest.mark.parametrize("forced", ["true", "false"])
def test_lookup_between_aggregations_uses_aqe_skew_join(spark, settings, forced):
    settings(
        {
            FORCE_SKEW_JOIN_CONF: forced,
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )
    df = spark.range(0, 60_000, 1, 8).selectExpr(
        "if(id % 3 = 0, 0, id) AS name", "md5(string(id)) AS text"
    )
    joined_df = (
        lookup(df, df.groupBy("name").count(), "name")
        .distinct()
        .agg(count("text"), F.max("count"))
    )
    assert joined_df.collect()[0] == (60_000, 20_000)
    assert "skew=true" in joined_df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("members", [0, 3, 1000])
def test_membership_flag_is_correct_with_in_list_or_join(spark, members):
    flagged_df = with_membership_flag(spark.range(1200), spark.range(members), "member")
    assert_same_rows(flagged_df, [(row_id, row_id < members) for row_id in range(1200)])


def test_prefilter_applies_only_within_broadcast_key_limit(spark, monkeypatch):
    monkeypatch.setattr(joins, "_MAX_BROADCAST_KEYS", 3)
    assert (
        spark.range(10)
        .transform(broadcast_prefilter(spark.range(3).union(spark.range(3))))
        .count()
        == 3
    )
    assert spark.range(10).transform(broadcast_prefilter(spark.range(4))).count() == 10


def test_small_groups_do_not_count_toward_slice_limit(spark, slice_at):
    slice_at(1)
    df = spark.range(200_000).selectExpr("if(id < 1000, 0, id) AS name", "id AS place")
    assert Slices.plan(df, ["name"], "place").most_cuts == 1000


def test_approx_semi_join_matches_keys_without_shuffling_left_side(spark, settings):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    df = spark.range(6000).selectExpr("string(nullif(id % 2000, 7)) AS name", "id")
    matched_df = approx_semi_join(df, df.where("id < 10").select("name"))
    assert (
        matched_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .count("Exchange hashpartitioning")
        == 1
    )
    assert_same_rows(matched_df, collect_rows(df.where("int(name) < 10")))


def test_saturated_bloom_filter_has_no_false_negatives_and_falls_back_to_join(
    spark, monkeypatch
):
    monkeypatch.setattr(joins, "_SIEVE_WORDS", 4)
    monkeypatch.setattr(joins, "_MAX_SIEVED_KEYS", 32)
    df, keys_df = spark.range(1000), spark.range(100)
    assert set(collect_rows(approx_semi_join(df, keys_df))) > set(collect_rows(keys_df))
    assert_same_rows(adaptive_semi_join(df, keys_df), collect_rows(keys_df))
