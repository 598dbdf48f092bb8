"""CLI with one subcommand per job, plus `follow` to replicate from Kafka and `query` to read the replica."""

import argparse
import inspect
from collections.abc import Mapping, Sequence
from datetime import UTC, datetime, timedelta
from typing import get_args

from pyspark.sql import DataFrame, SparkSession

from counterfoil.operators.changes.topics import LINES_TOPIC, TRANSACTIONS_TOPIC
from counterfoil.operators.reporting import SETTLED_VIEW
from counterfoil.plans.catalog import Job, get_all_jobs
from counterfoil.session import build_session
from counterfoil.sources.connectors import console_sink, format_sink, read_kafka
from counterfoil.sources.warehouse import Warehouse
from counterfoil.streaming.monitors import pending_gauge_job
from counterfoil.streaming.replication import Replica
from counterfoil.streaming.runner import run

_OUTPUT_HELP = "write the result to this new Parquet folder instead of showing it"


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected ledger command."""
    parser, subparsers = build_job_parser(
        "counterfoil", "Jobs for a double-entry payment ledger.", get_all_jobs()
    )
    _add_follow_arguments(
        subparsers.add_parser(
            "follow", help="Keep the replica and its gauge current from Kafka."
        )
    )
    _add_query_arguments(
        subparsers.add_parser(
            "query", help=f"Run SQL on a replica's {SETTLED_VIEW} as it stands."
        )
    )
    run_command(parser, argv)


def build_job_parser(
    prog: str, description: str, jobs: Mapping[str, Job]
) -> tuple[argparse.ArgumentParser, argparse.Action]:
    """Build a parser with one subcommand per job, and return it along with its subparsers action."""
    parser = argparse.ArgumentParser(
        prog=prog,
        description=description,
        epilog="@FILE reads arguments from a file, one per line, which keeps passwords off the command line.",
        fromfile_prefix_chars="@",
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="JOB")
    for name, job in jobs.items():
        job_doc = inspect.getdoc(job)
        summary = job_doc.splitlines()[0].replace("%", "%%")
        _add_job_arguments(
            subparsers.add_parser(name, help=summary, description=job_doc), job
        )
    return parser, subparsers


def run_command(
    parser: argparse.ArgumentParser, argv: Sequence[str] | None = None
) -> None:
    """Run the selected subcommand, then show its result or write it as Parquet."""
    options = vars(parser.parse_args(argv))
    command = options.pop("command")
    action = options.pop("action")
    output = options.pop("output", None)
    result = action(
        SparkSession.getActiveSession() or build_session(f"{parser.prog} {command}"),
        **options,
    )
    if output:
        result.write.parquet(output)
    elif result is not None:
        result.show(truncate=False)


def _run_query(spark: SparkSession, work_dir: str, sql: str) -> DataFrame:
    Replica(Warehouse(spark, work_dir)).publish_view()
    return spark.sql(sql)


def _run_streaming_jobs(
    spark: SparkSession,
    brokers: str,
    work_dir: str,
    every: float,
    show: bool,
    forward: str | None,
    option: list,
) -> None:
    sinks = [console_sink] if show else []
    if forward:
        sinks.append(format_sink(forward, dict(option)))
    replica = Replica(Warehouse(spark, work_dir), sinks, live_view=SETTLED_VIEW)
    replica.publish_view()
    run(
        replica.lines_job(read_kafka(spark, brokers, LINES_TOPIC.name)),
        replica.settled_job(read_kafka(spark, brokers, TRANSACTIONS_TOPIC.name)),
        pending_gauge_job(
            read_kafka(spark, brokers, TRANSACTIONS_TOPIC.name), replica.warehouse
        ),
        every=timedelta(seconds=every),
    )


def _add_query_arguments(parser: argparse.ArgumentParser) -> None:
    parser.set_defaults(action=_run_query)
    parser.add_argument("work_dir", help="the replica's folder")
    parser.add_argument(
        "sql", help="the query; a filter on created_month opens only those months"
    )
    parser.add_argument("--output", help=_OUTPUT_HELP)


def _add_follow_arguments(parser: argparse.ArgumentParser) -> None:
    parser.set_defaults(action=_run_streaming_jobs)
    parser.add_argument("brokers", help="Kafka bootstrap servers")
    parser.add_argument("work_dir", help="folder for the tables and the saved progress")
    parser.add_argument(
        "--every",
        type=float,
        default=0.25,
        help="seconds between batches (default: 0.25)",
    )
    parser.add_argument(
        "--show", action="store_true", help="print the first rows of each batch"
    )
    parser.add_argument(
        "--forward",
        metavar="FORMAT",
        help="also append each batch through this Spark data source",
    )
    parser.add_argument(
        "--option",
        nargs=2,
        action="append",
        default=[],
        metavar=("NAME", "VALUE"),
        help="an option of that data source; {table} stands for the table's name",
    )


def _add_job_arguments(parser: argparse.ArgumentParser, job: Job) -> None:
    """Expose each of the job's optional parameters as a CLI option of the same type."""
    parser.set_defaults(action=job)
    parser.add_argument(
        "data_dir", help="folder with one <table>.parquet per input table"
    )
    parser.add_argument("--output", help=_OUTPUT_HELP)
    for name, parameter in inspect.signature(job).parameters.items():
        if parameter.default is not parameter.empty:
            param_type, *_ = get_args(parameter.annotation) or [parameter.annotation]
            arg_kwargs = {
                "type": {datetime: _parse_timestamp, int: int, float: float}.get(
                    param_type, str
                )
            }
            if param_type is bool:
                arg_kwargs = {"action": argparse.BooleanOptionalAction}
            option = f"--{name.replace('_', '-')}"
            parser.add_argument(
                option,
                default=parameter.default,
                help="default: %(default)s",
                **arg_kwargs,
            )


def _parse_timestamp(text: str) -> datetime:
    """Parse an ISO-8601 date or timestamp, defaulting to UTC if it has no time zone."""
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)
