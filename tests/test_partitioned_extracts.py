"""Large tables are stored as partitioned directories. Jobs must return the same rows on them and prune unneeded partitions."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, month

from counterfoil.model import LINE
from counterfoil.plans.catalog import get_all_jobs
from counterfoil.sources.extract import TABLE_SCHEMAS, read_table
from counterfoil.sources.layout import BY_MONTH, BY_YEAR, build_tiered_partitioning
from tests.building import MICROSECOND, frame, make_ledger_line, utc_datetime
from tests.comparing import assert_same_rows, get_partition_filters, collect_rows

JOBS = get_all_jobs()


@pytest.fixture(scope="module")
def partitioned(spark, sample_dir, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("partitioned")
    partition_specs = {
        "ledger_lines": (BY_YEAR.name, BY_YEAR.value()),
        "ledger_transactions": (BY_MONTH.name, BY_MONTH.value()),
        "change_records": ("topic", col("topic")),
        "payment_commands": ("kind", col("kind")),
    }
    for table_name, schema in TABLE_SCHEMAS.items():
        partition_column, partition_expr = partition_specs.get(
            table_name, ("shard", F.abs(F.hash(*schema) % 2))
        )
        df = read_table(spark, sample_dir("sf0.001"), table_name).withColumn(
            partition_column, partition_expr
        )
        df.write.partitionBy(partition_column).parquet(
            f"{output_dir}/{table_name}.parquet"
        )
    return str(output_dir)


@pytest.mark.parametrize(
    "name",
    [
        "apply_commands",
        "settle_holds",
        "roll_ledger_forward",
        "replicate_to_reporting_view",
        "stream_account_balances",
        "stream_lock_alerts",
        "route_changes",
    ],
)
def test_posting_and_streaming_jobs_match_unpartitioned_results(
    spark, sample_dir, partitioned, name
):
    assert_same_rows(
        JOBS[name](spark, partitioned),
        collect_rows(JOBS[name](spark, sample_dir("sf0.001"))),
    )


@pytest.mark.parametrize(
    "name", ["settled_transactions_in_range", "balances_as_of", "settled_report"]
)
def test_time_range_reports_prune_partitions(spark, sample_dir, partitioned, name):
    report_df = JOBS[name](spark, partitioned)
    assert any(get_partition_filters(report_df))
    assert_same_rows(report_df, collect_rows(JOBS[name](spark, sample_dir("sf0.001"))))


@pytest.mark.parametrize("layout", ["years", "months", "tiers", "months of the year"])
def test_partition_pruning_preserves_boundary_rows(spark, tmp_path, layout):
    boundaries = [
        utc_datetime(2025, 1, 1),
        utc_datetime(2025, 12, 1),
        utc_datetime(2026, 1, 1),
        utc_datetime(2026, 2, 1),
        utc_datetime(2027, 1, 1),
    ]
    timestamps = [
        boundary - offset
        for boundary in boundaries
        for offset in (MICROSECOND, 0 * MICROSECOND)
    ]
    partition_exprs = {
        "years": BY_YEAR.value(),
        "months": BY_MONTH.value(),
        "tiers": build_tiered_partitioning(2026).value(),
        "months of the year": month("created_at").alias(BY_MONTH.name),
    }
    lines_df = frame(
        spark, LINE, [make_ledger_line("t", "a", 1, ts) for ts in timestamps]
    ).select("*", partition_exprs[layout])
    lines_df.write.partitionBy(lines_df.columns[-1]).parquet(
        f"{tmp_path}/ledger_lines.parquet"
    )
    for start, end in (
        (timestamps[2], timestamps[5]),
        (timestamps[4], timestamps[8]),
        (timestamps[5], timestamps[7]),
    ):
        result_df = read_table(spark, str(tmp_path), "ledger_lines", start, end).select(
            "created_at"
        )
        assert_same_rows(result_df, [(ts,) for ts in timestamps if start <= ts < end])
