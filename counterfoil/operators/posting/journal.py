"""The journal of all postings made since the ledger was extracted.

The extract is never copied or modified. New lines and new versions of transactions and idempotency keys are
written to a warehouse in a single transaction. The current ledger merges them with the extract on read.
"""

from dataclasses import dataclass, replace
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit

from counterfoil import model
from counterfoil.concurrency import run_concurrently
from counterfoil.functions.codes import map_codes
from counterfoil.joins import (
    lookup,
    adaptive_semi_join,
    broadcast_prefilter,
    semi_join,
    approx_semi_join,
)
from counterfoil.model import Ledger
from counterfoil.operators.balances import balances, sum_distinct_lines
from counterfoil.operators.core.versions import combine, keep_last
from counterfoil.operators.ledger import flag_latest_status
from counterfoil.operators.posting import entries, holds
from counterfoil.operators.posting.admission import LedgerState, evaluate_commands
from counterfoil.sources.layout import Table
from counterfoil.sources.scratch import materialize, scratch_scope
from counterfoil.sources.warehouse import Transaction, Warehouse

_TRANSACTION_STRUCT_EXPR = f"struct({', '.join(model.TRANSACTION)})"
_IS_LEDGER_CURRENCY = f"currency = '{model.LEDGER_CURRENCY}'"

# Every posted row records the command that wrote it. Versions of a transaction or key are ordered by
# posting number, then by command `seq`, and the latest one takes precedence.
_COMMAND_COLUMNS = {"seq": "bigint", "kind": "string"}
_VERSION_COLUMNS = {"posting_no": "bigint", "seq": "bigint"}
# The stream that posted a row, if any, and the `seq` of a command in it that referenced the row's transaction id or key.
_ORIGIN_COLUMNS = {"stream_id": "string", "named_at": "bigint"}
_MIN_SEQ = -(2**63)

OUTCOMES = Table("outcomes", {"seq": "bigint", "outcome": "string"})
POSTED_LINES = Table(
    "posted_lines",
    model.LINE
    | _COMMAND_COLUMNS
    | _ORIGIN_COLUMNS
    | {"leg": "string", "status": "string"},
)
POSTED_TRANSACTIONS = Table(
    "posted_transactions",
    model.TRANSACTION | _COMMAND_COLUMNS | _VERSION_COLUMNS | _ORIGIN_COLUMNS,
    merge=partial(keep_last, keys=model.ROW_KEY, order=list(_VERSION_COLUMNS)),
)
POSTED_KEYS = Table(
    "posted_keys",
    model.IDEMPOTENCY_KEY | _VERSION_COLUMNS | _ORIGIN_COLUMNS,
    merge=partial(keep_last, keys=["key_value"], order=list(_VERSION_COLUMNS)),
)

BALANCES = Table(
    "balances",
    {"account_id": "string", "balance": model.TOTAL_TYPE, "line_count": "bigint"},
    merge=partial(combine, balance="sum", line_count="sum"),
)
# The subset of the extract that a settle or fail command can still read or update.
UNRESOLVED_KEYS = Table("unresolved_keys", model.IDEMPOTENCY_KEY)
UNRESOLVED_TRANSACTIONS = Table("unresolved_transactions", model.TRANSACTION)
UNRESOLVED_LINES = Table("unresolved_lines", model.LINE)


@dataclass(frozen=True)
class Journal:
    """Posts commands on top of an extracted ledger. Posting is idempotent.

    The `exempt` accounts may go negative, and fees are paid to the `fee_account`. New transactions get the
    `settlement_batch_id`, which must be set if the `transactions` table requires that column.
    `stream_id` and `named_from` are set by `for_batch`.
    """

    extract: Ledger
    warehouse: Warehouse
    exempt: tuple[str, ...] = (model.GATEWAY_ACCOUNT,)
    fee_account: str = model.FEE_ACCOUNT
    settlement_batch_id: str | None = None
    transactions: Table = POSTED_TRANSACTIONS
    stream_id: str | None = None
    named_from: int | None = None

    def ledger(self) -> Ledger:
        """Return the current ledger: the extract merged with the posted rows."""
        return Ledger(
            POSTED_KEYS.merge(self._key_versions()).select(*model.IDEMPOTENCY_KEY),
            self.transactions.merge(self._transaction_versions()).select(
                *model.TRANSACTION
            ),
            self._with_posted(self.extract.lines),
        )

    def keep_running_tables(self) -> None:
        """Create the running tables, if missing, so that micro-batches do not have to scan the extract.

        These are a balances table that every later posting updates incrementally, and tables of the few
        keys, transactions and lines that a settle or fail command could still reference.
        """
        if self.warehouse.has(UNRESOLVED_TRANSACTIONS):
            return
        keys, transactions, lines = self.extract
        with scratch_scope(self.warehouse.spark):
            statuses = materialize(
                flag_latest_status(transactions, "PENDING").drop("opened_at")
            )
            pending = materialize(
                semi_join(
                    transactions,
                    statuses.where("matches").selectExpr("transaction_id AS id"),
                )
            )
            self.warehouse.create(
                (BALANCES, compute_spendable_balances(self._with_posted(lines))),
                (
                    UNRESOLVED_KEYS,
                    semi_join(keys, pending.selectExpr("idempotency_key AS key_value")),
                ),
                (UNRESOLVED_TRANSACTIONS, pending),
                (
                    UNRESOLVED_LINES,
                    lookup(
                        lines, statuses.where("NOT matches"), "transaction_id", "anti"
                    ),
                ),
            )

    def extracted_names(self) -> DataFrame:
        """Return the state that a stream needs from the extract in addition to the running tables.

        A finalized key or transaction is reduced to its identifier, `name`, and an `is_used_key` or `is_closed` flag.
        """
        keys, pending = map(
            self.warehouse.read, (UNRESOLVED_KEYS, UNRESOLVED_TRANSACTIONS)
        )
        used_keys = self.extract.keys.join(keys, "key_value", "anti")
        closed_txs = self.extract.transactions.join(pending, "id", "anti")
        # If a hold's key is missing, any command may claim it, so closing the hold must search all postings.
        holds_missing_key = (
            pending.selectExpr("id", "idempotency_key AS key_value")
            .dropna()
            .join(keys, "key_value", "anti")
        )
        return _union_by_name(
            used_keys.selectExpr("key_value AS name", "true AS is_used_key"),
            closed_txs.selectExpr("id AS name", "true AS is_closed"),
            holds_missing_key.selectExpr("id AS name", f"{_MIN_SEQ}L AS named_at"),
        )

    def for_batch(self, stream_id: str, identifiers: DataFrame) -> "Journal":
        """Return a journal that gives the same outcomes for one micro-batch but reads only the relevant rows.

        `identifiers` holds each key and transaction id in the batch, with its `extracted_names` flags and `named_at`,
        the lowest `seq` at which the stream has referenced it. The stream's earlier postings are skipped. Postings
        from other writers are always searched.
        """
        tables = (UNRESOLVED_KEYS, UNRESOLVED_TRANSACTIONS, UNRESOLVED_LINES)
        keys, pending, lines = map(self.warehouse.read, tables)
        used_keys = identifiers.where("is_used_key").selectExpr("name AS key_value")
        closed_txs = identifiers.where("is_closed").selectExpr(
            "name AS id", "'CLOSED' AS status"
        )
        (min_reference_seq,) = identifiers.agg(F.min("named_at")).first()
        pruned_extract = Ledger(
            _union_by_name(keys, used_keys), _union_by_name(pending, closed_txs), lines
        )
        return replace(
            self,
            extract=pruned_extract,
            stream_id=stream_id,
            named_from=min_reference_seq,
        )

    def for_backlog(self, commands: DataFrame) -> "Journal":
        """Return a journal that gives the same outcomes for any batch of these commands without re-aggregating the ledger.

        The extract's lines are aggregated once, into balances that every later posting updates incrementally. Its
        keys and lines are prefiltered to those the commands can reference and materialized, so batches skip the rest.
        """
        keys, transactions, lines = self.extract
        closing_tx_ids = commands.where(entries.IS_CLOSING).select("tx_id")
        stored_txs = approx_semi_join(
            self._transaction_versions(), closing_tx_ids.toDF("id")
        )
        referenced_keys = commands.select("idempotency_key").union(
            stored_txs.select("idempotency_key")
        )
        jobs = [
            partial(
                materialize, approx_semi_join(keys, referenced_keys.toDF("key_value"))
            ),
            partial(
                materialize,
                approx_semi_join(lines, closing_tx_ids.toDF("transaction_id")),
            ),
            partial(
                self.warehouse.create,
                (BALANCES, compute_spendable_balances(self._with_posted(lines))),
            ),
        ]
        keys, lines, _ = run_concurrently(self.warehouse.spark, jobs)
        return replace(self, extract=Ledger(keys, transactions, lines))

    def open_transactions(
        self, commands: DataFrame, kind: str, charge_fees: bool = False
    ) -> None:
        """Post the commands of one `kind`, transfer or hold, once per idempotency key. Assumes sufficient funds."""
        with self.warehouse.transaction() as warehouse_tx:
            opening = entries.build_opening_entries(
                commands, kind, self._key_versions(), charge_fees
            )
            self._post(warehouse_tx, opening=materialize(opening))

    def close_holds(self, commands: DataFrame, kind: str) -> None:
        """Post the commands of one `kind`, settle or fail, that are the first resolution of a pending, intact hold."""
        with self.warehouse.transaction() as warehouse_tx:
            requests = commands.where(col("kind") == kind)
            resolutions = holds.get_first_resolutions(commands).where(
                col("kind") == kind
            )
            closing = holds.build_closing_entries(
                resolutions,
                self._named_transactions(requests),
                self._movements(requests),
            )
            self._post(warehouse_tx, closing=materialize(closing))

    def apply(
        self, commands: DataFrame, warehouse_tx: Transaction, charge_fees: bool = False
    ) -> None:
        """Evaluate the commands that have no outcome yet, and append outcomes and postings to a warehouse transaction."""
        if self.warehouse.has(OUTCOMES):
            (min_seq,) = commands.selectExpr("coalesce(min(seq), 0)").first()
            existing_outcomes = self.warehouse.lookup(
                OUTCOMES, commands, ["seq"], f"seq >= {min_seq}"
            )
            commands = materialize(commands.join(existing_outcomes, "seq", "anti"))
        requests = commands.where(entries.IS_OPENING)
        used_keys = adaptive_semi_join(
            self._key_versions(), requests.selectExpr("idempotency_key AS key_value")
        )
        ledger_state = LedgerState(
            balances=self._balances(requests.selectExpr("source_id AS account_id")),
            used_keys=used_keys.select("key_value").distinct(),
            transactions=self._named_transactions(commands),
            movements=self._movements(commands.where(entries.IS_CLOSING)),
        )
        evaluated = evaluate_commands(
            commands,
            ledger_state,
            self.exempt,
            self.fee_account if charge_fees else None,
        )
        accepted = evaluated.where("outcome = 'ACCEPTED'")
        warehouse_tx.append(OUTCOMES, evaluated)
        self._post(
            warehouse_tx,
            accepted.where(entries.IS_OPENING),
            accepted.where(entries.IS_CLOSING),
        )

    def _post(
        self,
        warehouse_tx: Transaction,
        opening: DataFrame | None = None,
        closing: DataFrame | None = None,
    ) -> None:
        """Add the lines, transactions and keys of accepted entries to a transaction."""
        origin_columns = {
            "stream_id": lit(self.stream_id).cast("string"),
            "named_at": col("seq"),
        }
        opened_txs = closed_txs = new_keys = closed_keys = None
        if opening is not None:
            opened_txs = entries.build_transactions(opening, self.settlement_batch_id)
            new_keys = entries.build_idempotency_keys(opening).withColumns(
                origin_columns
            )
        if closing is not None:
            closed_txs = _build_closed_transactions(closing, opened_txs)
            # Newly opened transactions have new keys, so only stored transactions need a key lookup.
            stored_keys = approx_semi_join(
                self._key_versions(),
                closing.selectExpr("stored_row.idempotency_key AS key_value"),
            )
            closed_keys = _build_closed_transaction_keys(
                _union_by_name(stored_keys.drop("posting_no"), new_keys), closed_txs
            )
        lines = entries.lines_of(_union_by_name(opening, closing), self.fee_account)
        warehouse_tx.require_none(
            entries.find_unbalanced_commands(lines),
            "Each command's lines must sum to zero",
        )
        warehouse_tx.append(POSTED_LINES, lines.withColumns(origin_columns))
        # These two tables keep the latest version of each key, so appending a version is an upsert.
        posting_columns = {"posting_no": lit(self.warehouse.version)}
        warehouse_tx.append(
            self.transactions,
            _union_by_name(opened_txs, closed_txs).withColumns(
                posting_columns | origin_columns
            ),
        )
        warehouse_tx.append(
            POSTED_KEYS,
            _union_by_name(new_keys, closed_keys).withColumns(posting_columns),
        )
        if self.warehouse.has(BALANCES):
            warehouse_tx.append(
                BALANCES, sum_distinct_lines(lines.where(_IS_LEDGER_CURRENCY))
            )

    def _balances(self, accounts: DataFrame) -> DataFrame:
        if self.warehouse.has(BALANCES):
            return self.warehouse.lookup(BALANCES, accounts, ["account_id"])
        return compute_spendable_balances(
            self._with_posted(self.extract.lines), accounts
        )

    def _named_transactions(self, commands: DataFrame) -> DataFrame:
        """Return the latest `status` and full `stored_row` of each referenced transaction. May include other transactions."""
        versions = adaptive_semi_join(
            self._transaction_versions(), commands.selectExpr("tx_id AS id")
        )
        latest = keep_last(versions, ["id"], ["created_at", *_VERSION_COLUMNS])
        return latest.selectExpr(
            "id AS transaction_id",
            "status",
            f"{_TRANSACTION_STRUCT_EXPR} AS stored_row",
        )

    def _movements(self, commands: DataFrame) -> DataFrame:
        lines = (
            self.warehouse.read(UNRESOLVED_LINES)
            if self.warehouse.has(UNRESOLVED_LINES)
            else self.extract.lines
        )
        return holds.movements(
            adaptive_semi_join(
                self._with_posted(lines), commands.selectExpr("tx_id AS transaction_id")
            )
        )

    def _with_posted(self, lines: DataFrame) -> DataFrame:
        return lines.unionByName(self._posted(POSTED_LINES).select(*model.LINE))

    def _transaction_versions(self) -> DataFrame:
        return _union_by_name(
            self._posted(self.transactions), self.extract.transactions
        )

    def _key_versions(self) -> DataFrame:
        return _union_by_name(self._posted(POSTED_KEYS), self.extract.keys)

    def _posted(self, table: Table) -> DataFrame:
        """Return the table's unmerged row versions. For a stream, Parquet statistics prune the files its filter excludes."""
        versions = self.warehouse.versions(table)
        if self.stream_id is None:
            return versions
        return versions.where(
            ~col("stream_id").eqNullSafe(self.stream_id)
            | (col("named_at") >= self.named_from)
        )


def compute_spendable_balances(
    lines: DataFrame, accounts: DataFrame | None = None
) -> DataFrame:
    """Compute balances in the ledger currency for all accounts, or for at least each `account_id` in `accounts`."""
    spendable_lines = lines.where(_IS_LEDGER_CURRENCY)
    return balances(
        spendable_lines
        if accounts is None
        else spendable_lines.transform(broadcast_prefilter(accounts))
    )


def _build_closed_transactions(
    closing: DataFrame, opened_txs: DataFrame | None
) -> DataFrame:
    """Return each closed transaction's row, whether stored or newly opened, with its updated status."""
    if opened_txs is not None:
        new_rows = opened_txs.selectExpr(
            "id AS tx_id", f"{_TRANSACTION_STRUCT_EXPR} AS new_row"
        )
        closing = closing.join(new_rows, "tx_id", "left").withColumn(
            "stored_row", coalesce("stored_row", "new_row")
        )
    return closing.select("stored_row.*", *_COMMAND_COLUMNS).withColumn(
        "status", map_codes("kind", model.STATUS_BY_COMMAND)
    )


def _build_closed_transaction_keys(
    key_versions: DataFrame, closed_txs: DataFrame
) -> DataFrame:
    """Return each closed transaction's own key (not the command's) with its status updated and its origin preserved."""
    status = map_codes("status", model.IDEMPOTENCY_STATUS_BY_TRANSACTION_STATUS).alias(
        "status"
    )
    status_updates = keep_last(
        closed_txs.select(expr("idempotency_key AS key_value"), status, "seq"),
        ["key_value"],
        ["seq"],
    )
    return (
        key_versions.drop("status", "seq").join(status_updates, "key_value").distinct()
    )


def _union_by_name(*dfs: DataFrame | None) -> DataFrame:
    present_dfs = [df for df in dfs if df is not None]
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), present_dfs)
