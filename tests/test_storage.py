import pytest

from counterfoil.model import LINE
from counterfoil.operators.archiving import archive_years
from counterfoil.plans.storage import jobs
from counterfoil.sources.warehouse import Transaction, Warehouse
from tests.building import (
    MICROSECOND,
    add_file,
    frame,
    make_ledger_line,
    transaction,
    utc_datetime,
)
from tests.comparing import assert_matches_sql, collect_rows

BOUNDARIES = [
    utc_datetime(year, 1, 1) - offset
    for year in range(2024, 2028)
    for offset in (MICROSECOND, 0 * MICROSECOND)
]


@pytest.mark.parametrize(
    "job",
    [
        jobs.write_yearly_partitions,
        jobs.write_monthly_sorted,
        jobs.write_tiered_partitions,
        jobs.archive_old_partitions,
    ],
)
def test_year_boundary_rows_are_written_once_across_reruns(
    spark, extract, work_dir, job
):
    lines = [make_ledger_line("t", "a", 1, ts) for ts in BOUNDARIES]
    lines.append(lines[0] | {"created_at": BOUNDARIES[0] - MICROSECOND})
    transactions = [transaction("t", "PENDING", ts) for ts in BOUNDARIES]
    data_dir = extract(ledger_lines=lines * 2, ledger_transactions=transactions * 2)
    job(spark, data_dir, work_dir)
    assert assert_matches_sql(spark, job, data_dir, work_dir)


def test_archiving_recovers_from_failure_and_includes_late_rows(
    spark, tmp_path, monkeypatch
):
    table = jobs.YEARLY_TABLES["ledger_lines"]
    live = Warehouse(spark, str(tmp_path / "live"))
    archive = Warehouse(spark, str(tmp_path / "archive"))
    live.create(
        (
            table,
            frame(
                spark,
                LINE,
                [
                    make_ledger_line("t", "a", year, utc_datetime(year, 3, 1))
                    for year in (2024, 2025)
                ],
            ),
        )
    )

    def get_amounts_by_tier():
        return [
            sorted(
                amount for (amount,) in collect_rows(tier.read(table).select("amount"))
            )
            for tier in (live, archive)
        ]

    with monkeypatch.context() as patch, pytest.raises(AttributeError):
        patch.delattr(Transaction, "drop_partitions")
        archive_years(live, archive, [table], jobs.ARCHIVE_CUTOFF)
    assert get_amounts_by_tier() == [[2024, 2025], [2024]]

    with live.transaction() as txn:
        txn.append(
            table,
            frame(
                spark,
                LINE,
                [make_ledger_line("late", "a", 1, utc_datetime(2024, 5, 1))],
            ),
        )
    archive_years(live, archive, [table], jobs.ARCHIVE_CUTOFF)
    assert get_amounts_by_tier() == [[2025], [1, 2024]]


def test_archiving_rerun_ingests_new_rows(spark, extract, work_dir):
    initial_lines = [make_ledger_line("t", "a", 1, utc_datetime(2024, 3, 1))]
    data_dir = extract(ledger_lines=initial_lines)
    jobs.archive_old_partitions(spark, data_dir, work_dir)
    add_file(
        data_dir,
        "ledger_lines",
        [
            *initial_lines,
            make_ledger_line("t", "a", 1, utc_datetime(2024, 4, 1)),
            make_ledger_line("t", "a", 1, utc_datetime(2025, 1, 1)),
        ],
    )
    tiers_df = jobs.archive_old_partitions(spark, data_dir, work_dir)
    assert dict(collect_rows(tiers_df.select("tier", "row_count"))) == {
        "archive": 2,
        "live": 1,
    }
