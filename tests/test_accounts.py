from counterfoil.plans.accounts import jobs
from counterfoil.sources.warehouse import Warehouse
from tests.building import NOON, account
from tests.comparing import assert_same_rows

KNOWN, NEW = (f"{letter * 8}-0000-4000-8000-000000000000" for letter in "ab")

# Synthetic feed rows, some deliberately invalid.
ACCOUNT_FEED_ROWS = [
    (1, KNOWN.upper(), "impostor", "SUSPENSE", "USD", None),
    (2, NEW, "🍜" * 256, "t" * 51, " VND", "2026-02-30T00:00:00Z"),
    (3, NEW.upper(), "🍜" * 255, "", "", None),
    (4, NEW, "later", "USER_WALLET", "VND", NOON.isoformat()),
    (5, None, None, None, None, ""),
    (6, f"{NEW} ", "name", "type", "VND", None),
]


def test_reports_all_rejection_reasons(spark, extract):
    assert_same_rows(
        jobs.conform_account_feed(spark, extract(account_feed=ACCOUNT_FEED_ROWS)),
        [
            (1, KNOWN, jobs.LOADED_AT, True, ""),
            (
                2,
                NEW,
                None,
                False,
                "name_length,type_length,currency_length,created_at_form",
            ),
            (3, NEW, jobs.LOADED_AT, True, ""),
            (4, NEW, NOON, True, ""),
            (
                5,
                None,
                None,
                False,
                "id_null,name_null,type_null,currency_null,created_at_form",
            ),
            (6, None, jobs.LOADED_AT, False, "id_form"),
        ],
    )


def test_loads_first_valid_row_per_new_id_idempotently(spark, extract, work_dir):
    data_dir = extract(accounts=[account(KNOWN)], account_feed=ACCOUNT_FEED_ROWS)
    expected = [
        (*account(KNOWN).values(), False),
        (NEW, "🍜" * 255, "", "", jobs.LOADED_AT, True),
    ]
    for _ in range(2):
        assert_same_rows(jobs.load_accounts(spark, data_dir, work_dir), expected)
    rejected_df = Warehouse(spark, work_dir).read(jobs.REJECTED_FEED)
    assert_same_rows(
        rejected_df.drop("reasons"),
        [ACCOUNT_FEED_ROWS[1], ACCOUNT_FEED_ROWS[4], ACCOUNT_FEED_ROWS[5]],
    )


def test_existing_account_takes_precedence_regardless_of_id_case(spark, extract):
    existing_account = account(KNOWN.upper())
    loaded_df = jobs.load_accounts(
        spark, extract(accounts=[existing_account], account_feed=ACCOUNT_FEED_ROWS[:1])
    )
    assert_same_rows(loaded_df, [(*existing_account.values(), False)])
