import pytest

from counterfoil import cli
from counterfoil.plans.catalog import get_all_jobs
from counterfoil.sources.extract import stream_table
from counterfoil.sources.warehouse import Warehouse
from counterfoil.streaming.monitors import PENDING_GAUGE
from counterfoil.streaming.runner import run
from tests.building import (
    NOON,
    after_noon,
    make_ledger_line,
    make_line_record,
    make_status_record,
)
from tests.comparing import collect_rows


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    help_text = capsys.readouterr().out
    assert all(name in help_text for name in get_all_jobs())


def test_job_accepts_options_and_prints_or_writes_result(
    spark, extract, tmp_path, capsys
):
    data_dir = extract(
        ledger_lines=[
            make_ledger_line("t", "wallet", 5, NOON),
            make_ledger_line("t", "wallet", 7, after_noon(1)),
        ]
    )
    cli.main(
        [
            "balances_as_of",
            data_dir,
            "--as-of",
            "2026-10-28T12:00",
            "--output",
            str(tmp_path / "result"),
        ]
    )
    assert collect_rows(spark.read.parquet(str(tmp_path / "result"))) == [
        ("wallet", "VND", 5, 1, NOON)
    ]
    cli.main(["balances_as_of", data_dir, "--as-of", "2027-01-01"])
    assert "12.0000" in capsys.readouterr().out


def test_follow_command_updates_replica_and_pending_gauge(
    spark, extract, work_dir, tmp_path, monkeypatch
):
    records = [
        make_line_record(1),
        make_status_record(1, "t", "SETTLED"),
        make_status_record(2, "open", "PENDING"),
    ]
    data_dir = extract(change_records=records)
    monkeypatch.setattr(
        cli, "read_kafka", lambda *_: stream_table(spark, data_dir, "change_records")
    )
    monkeypatch.setattr(cli, "run", lambda *jobs, every: run(*jobs))
    forward_args = ["--forward", "orc", "--option", "path", str(tmp_path / "{table}")]
    spark.catalog.dropTempView("v_reporting_settled")
    cli.main(["follow", "broker.example:9092", work_dir, *forward_args])
    assert collect_rows(spark.read.orc(str(tmp_path / "ledger_lines"))) == [
        ("l", "t", "a", 1, "VND", NOON)
    ]
    warehouse = Warehouse(spark, work_dir)
    assert collect_rows(
        spark.table("v_reporting_settled").select("transaction_id")
    ) == [("t",)]
    assert collect_rows(warehouse.read(PENDING_GAUGE).select("pending_count")) == [(1,)]


def test_query_command_reads_replica_without_starting_streams(
    spark, extract, work_dir, tmp_path
):
    data_dir = extract(
        change_records=[make_line_record(1), make_status_record(1, "t", "SETTLED")]
    )
    get_all_jobs()["replicate_to_reporting_view"](spark, data_dir, work_dir)
    spark.catalog.dropTempView("v_reporting_settled")
    cli.main(
        [
            "query",
            work_dir,
            "SELECT created_month FROM v_reporting_settled",
            "--output",
            str(tmp_path / "result"),
        ]
    )
    assert collect_rows(spark.read.parquet(str(tmp_path / "result"))) == [(202610,)]
