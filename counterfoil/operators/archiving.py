"""Move old partitions of year-partitioned tables from the live warehouse to an archive warehouse."""

from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame

from counterfoil.model import ROW_KEY
from counterfoil.sources.layout import Table
from counterfoil.sources.warehouse import Warehouse


def archive_years(
    live: Warehouse, archive: Warehouse, tables: Sequence[Table], cutoff: datetime
) -> None:
    """Archive every year partition that falls entirely before `cutoff`.

    A partition is dropped from the live table only after verifying that the archive contains all its rows.
    Only rows missing from the archive are copied, so neither an interrupted run nor a late-arriving row
    in an already archived year causes data loss or duplicates.
    """
    with live.transaction() as live_tx:
        partitions_to_archive = [
            (
                table,
                [
                    year
                    for year in live.state(table).folders
                    if int(year) < cutoff.astimezone(UTC).year
                ],
            )
            for table in tables
        ]

        def get_unarchived_rows(table: Table, years: list[str]) -> DataFrame:
            return live.read(table, years).join(
                archive.read(table, years), list(ROW_KEY), "anti"
            )

        with archive.transaction() as archive_tx:
            for table, years in partitions_to_archive:
                archive_tx.alter(
                    table,
                    columns=archive.state(table).columns | live.state(table).columns,
                )
                archive_tx.append(table, get_unarchived_rows(table, years))
        for table, years in partitions_to_archive:
            live_tx.require_none(
                get_unarchived_rows(table, years).select(*ROW_KEY),
                "The archive must hold every row",
            )
            live_tx.drop_partitions(table, years)
