import random
from collections import defaultdict

import pytest

from counterfoil.plans.fraud import jobs
from tests.building import (
    MICROSECOND,
    after_noon,
    make_ledger_line,
    make_transfer_edge,
    make_usage_edge,
    user,
    utc_datetime,
)
from tests.comparing import assert_matches_sql, assert_same_rows, collect_rows


def make_skewed_graph():
    """Build a graph with three devices each shared by a third of users, a user with many cards, and a user paid by all users."""
    rng = random.Random(1)
    user_ids = range(-5, 300)
    users = [
        user(user_id, rng.choice([True, False, False, None]))
        for user_id in user_ids
        if user_id % 29
    ]
    edges = [
        make_usage_edge(user_id, f"hub:{hub}")
        for hub in range(3)
        for user_id in rng.sample(user_ids, 100)
    ]
    edges += [make_usage_edge(7, f"e{i}", "Card") for i in range(120)]
    edges += [
        make_transfer_edge(src, 9, after_noon(rng.randrange(30))) for src in user_ids
    ] + [make_transfer_edge(9, dst, after_noon(20)) for dst in range(40)]
    for _ in range(400):
        entity_id = rng.choice([None, *[f"e{rng.randrange(150)}"] * 9])
        edges.append(
            make_usage_edge(
                rng.choice(user_ids),
                entity_id,
                rng.choice(["Device", "Card", "IPAddress", "Other"]),
            )
        )
        edges.append(
            make_transfer_edge(
                rng.randrange(100),
                rng.choice([None, *range(100)]),
                after_noon(rng.randrange(30)),
            )
        )
    return {
        "app_users": users,
        "user_links": [
            *edges,
            *edges[::7],
            make_transfer_edge(1, 2, None),
            make_usage_edge(1, "hub:0", ts=None),
        ],
    }


@pytest.mark.parametrize(
    "job",
    [
        jobs.shared_devices,
        jobs.fraud_neighbours,
        jobs.fraud_review_queue,
        jobs.fraud_rings,
        jobs.fraud_distance,
        jobs.trace_fraud_transfers,
        jobs.transfer_cycles,
    ],
)
def test_job_matches_pairwise_sql_on_skewed_graph_with_invalid_edges(
    spark, extract, slice_at, job
):
    slice_at(30)
    assert assert_matches_sql(spark, job, extract(**make_skewed_graph()))


def test_review_queue_matches_sql_with_many_overlapping_hubs(spark, extract, slice_at):
    slice_at(200)
    rng = random.Random(2)
    edges = [
        make_usage_edge(user_id, f"hub{hub}")
        for hub in range(100)
        for user_id in rng.sample(range(600), 60)
    ]
    data_dir = extract(
        app_users=[user(user_id, user_id % 2 == 0) for user_id in range(600)],
        user_links=edges,
    )
    assert len(assert_matches_sql(spark, jobs.fraud_review_queue, data_dir)) == 50


def test_shared_devices_require_four_users_since_week_start(spark, extract):
    monday = utc_datetime(2026, 10, 26)
    edges = [
        make_usage_edge(user_id, device)
        for device in ("three", "four")
        for user_id in (10, 9, 100)
    ]
    edges += [
        make_usage_edge(1, "three", ts=monday - MICROSECOND),
        make_usage_edge(1, "THREE"),
        make_usage_edge(1, "four", ts=monday),
    ]
    assert collect_rows(jobs.shared_devices(spark, extract(user_links=edges))) == [
        ("four", 4, "1,9,10,100")
    ]


def test_transfer_trace_follows_time_order_and_prefers_earliest_arrival(spark, extract):
    edges = [
        make_transfer_edge(0, 3, after_noon(9)),
        make_transfer_edge(0, 1, after_noon(1)),
        make_transfer_edge(1, 2, after_noon(2)),
        make_transfer_edge(2, 3, after_noon(3)),
        make_transfer_edge(3, 4, after_noon(4)),
    ]
    edges += [
        make_transfer_edge(1, 5, after_noon(1)),
        make_transfer_edge(4, 0, after_noon(8)),
    ]
    reachable_df = jobs.trace_fraud_transfers(
        spark, extract(app_users=[user(0, True)], user_links=edges)
    )
    assert_same_rows(
        reachable_df,
        [(user_id, after_noon(user_id), user_id - 1) for user_id in (1, 2, 3, 4)],
    )


def detect_communities(spark, data_dir, **options):
    members_by_community = defaultdict(list)
    for row in (
        jobs.ring_communities(spark, data_dir, **options).orderBy("user_id").collect()
    ):
        members_by_community[row.community_id, row.community_users].append(row.user_id)
    assert all(
        community_key == (members[0], len(members))
        for community_key, members in members_by_community.items()
    )
    return sorted(members_by_community.values())


def test_communities_preserve_rings_of_any_size_despite_ip_and_device_hubs(
    spark, extract
):
    rings = [
        list(range(start, start + size))
        for start, size in ((0, 6), (10, 12), (30, 40), (100, 70))
    ]
    unrelated_user_ids = range(1000, 1200)
    edges = [
        make_usage_edge(user_id, f"own{ring[0]}", entity_type)
        for ring in rings
        for user_id in ring
        for entity_type in ("Device", "Card")
    ]
    edges += [
        make_usage_edge(user_id, "192.0.2.1", "IPAddress")
        for user_id in (0, 10, 11, *rings[2], 100, *unrelated_user_ids)
    ]
    edges += [
        make_usage_edge(user_id, "kiosk")
        for user_id in (1, 12, *unrelated_user_ids[:120])
    ]
    edges += [make_usage_edge(user_id, "192.0.2.2", "IPAddress") for user_id in (2, 13)]
    edges += [
        make_usage_edge(user_id, "192.0.2.3", "IPAddress") for user_id in (500, 501)
    ] + [make_usage_edge(600, "tablet"), make_usage_edge(601, "tablet")]
    communities = detect_communities(
        spark, extract(app_users=[user(3, True), user(500, True)], user_links=edges)
    )
    assert communities == [
        *rings,
        [500, 501],
        *([user_id] for user_id in unrelated_user_ids),
    ]


def test_long_device_chain_splits_into_one_community_per_device(spark, extract):
    edges = [
        make_usage_edge(3 * device_index + offset, f"phone{device_index}")
        for device_index in range(10)
        for offset in range(4)
    ]
    communities = detect_communities(
        spark, extract(app_users=[user(0, True)], user_links=edges), max_users=8
    )
    assert communities == [
        *(list(range(start, start + 3)) for start in range(0, 27, 3)),
        [27, 28, 29, 30],
    ]


def test_fraud_exposure_counts_shared_wallet_once_at_minimum_distance(spark, extract):
    wallet_by_user = {
        0: "a",
        1: "shared",
        2: "shared",
        3: "overdrawn",
        4: "far",
        9: "unrelated",
    }
    users = [
        user(user_id, user_id == 0) | {"account_id": wallet}
        for user_id, wallet in wallet_by_user.items()
    ]
    edges = [
        make_usage_edge(hop + offset, f"phone{hop}")
        for hop in range(4)
        for offset in (0, 1)
    ]
    balances = {"a": 5, "shared": 7, "overdrawn": -1, "far": 2, "unrelated": 100}
    lines = [
        make_ledger_line("t", wallet, amount) for wallet, amount in balances.items()
    ]
    exposure_df = jobs.fraud_exposure(
        spark, extract(app_users=users, user_links=edges, ledger_lines=lines * 2)
    )
    assert_same_rows(
        exposure_df, [(0, "VND", 1, 5), (1, "VND", 1, 7), (4, "VND", 1, 2)]
    )
