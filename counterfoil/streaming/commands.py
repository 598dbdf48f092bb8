"""Post a stream of commands to the ledger."""

from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, percentile_approx

from counterfoil.operators.core.versions import combine
from counterfoil.operators.posting.journal import Journal
from counterfoil.sources.inbox import Inbox
from counterfoil.sources.warehouse import Transaction
from counterfoil.streaming.runner import StreamJob, stream_id

_IDENTIFIER_COLUMNS = {
    "name": "string",
    "is_used_key": "boolean",
    "is_closed": "boolean",
    "named_at": "bigint",
}


def posting_job(commands_df: DataFrame, journal: Journal) -> StreamJob:
    """Build a job that applies each batch of commands in `seq` order, on top of all earlier batches.

    A payment cannot be rolled back once a response is issued, so batches must arrive in ascending `seq`
    order; a late command is evaluated on arrival. Redelivered commands are skipped.

    For each idempotency key and transaction id, Spark's state store tracks whether it is in the extract and the
    first command that referenced it. Batches therefore never scan the extract, and search postings only as far
    back as the first reference to their own identifiers.
    """

    def write_batch(batch_df: DataFrame, txn: Transaction) -> None:
        batch_commands_df = (
            batch_df.where("name IS NULL").drop(*_IDENTIFIER_COLUMNS).distinct()
        )
        journal.for_batch(
            stream_id(batch_df), batch_df.where("name IS NOT NULL")
        ).apply(batch_commands_df, txn)

    references_df = commands_df.selectExpr(
        "explode(array_compact(array(idempotency_key, tx_id))) AS name",
        "seq AS named_at",
    )
    state_updates_df = _stream_extract_identifiers(journal).unionByName(
        references_df, allowMissingColumns=True
    )
    identifiers_df = combine(
        state_updates_df, is_used_key="bool_or", is_closed="bool_or", named_at="min"
    ).where("named_at IS NOT NULL")
    # Each batch contains its commands plus one state row per identifier they reference.
    return StreamJob(
        "commands",
        journal.warehouse,
        commands_df.unionByName(identifiers_df, allowMissingColumns=True),
        write_batch,
    )


def split_backlog(commands_df: DataFrame, num_ranges: int) -> dict[str, DataFrame]:
    """Split commands into at most `num_ranges` ascending `seq` ranges of similar size, keyed by their bounds."""
    quantiles = percentile_approx("seq", [i / num_ranges for i in range(num_ranges)])
    min_seq, max_seq, quantiles = commands_df.agg(
        F.min("seq"), F.max("seq"), quantiles
    ).first()
    if min_seq is None:
        return {}
    boundaries = sorted(
        {min_seq, *(seq for seq in quantiles if min_seq < seq <= max_seq), max_seq + 1}
    )
    return {
        f"{start}-to-{stop - 1}": commands_df.where(col("seq").between(start, stop - 1))
        for start, stop in pairwise(boundaries)
    }


def _stream_extract_identifiers(journal: Journal) -> DataFrame:
    """Return a stream that emits all of the extract's identifiers in the first batch and nothing afterwards."""
    journal.keep_running_tables()
    inbox = Inbox(
        journal.warehouse.spark,
        journal.warehouse.folder.path("extracted_names"),
        _IDENTIFIER_COLUMNS,
    )
    if not inbox.deliveries():
        inbox.deliver("extract", journal.extracted_names())
    return inbox.stream(batch_bytes=None)
