"""Evaluate a mixed batch of commands in parallel, with the same outcomes as sequential execution.

Rejections cascade: a rejected command does not credit its destination, consume its idempotency key or open
the hold that a later settle needs. However, most outcomes do not depend on earlier ones, for example when
an account's balance covers all its debits without any credits. Evaluation therefore has three stages.

1. Window functions and joins resolve every command whose outcome is certain.
2. The remaining commands are split into independent groups by account, key and transaction. Groups are
   replayed in parallel, each in `seq` order.
3. A group too large for one task is split once into `seq` ranges. These run in successive rounds, carrying
   forward only the balances, keys and holds that a later range references.

After each stage, accepted commands are applied to the state columns of the undecided ones:

- `balance`: the debited account's balance just before the command; null if funds are not checked, or if the
  balance covers every possible debit in the batch.
- `key_used`: whether the idempotency key has already been used.
- `tx_state`: null until the transaction exists, then PENDING or CLOSED.
- `broken`: whether stored lines prevent the transaction's hold from being released.
"""

from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit, when

from counterfoil.joins import optimizer_barrier, lookup, semi_join, approx_semi_join
from counterfoil.model import LEDGER_CURRENCY, TOTAL_TYPE
from counterfoil.operators.core.components import find_linked_components
from counterfoil.operators.core.slices import SLICE_COLUMN, Slices, add_as_of_sums
from counterfoil.operators.core.versions import combine
from counterfoil.operators.posting.entries import (
    IS_CLOSING,
    IS_FEE_VALID,
    IS_OPENING,
    IS_WELL_FORMED,
    commands_to_entries,
    fill_from_hold,
)
from counterfoil.operators.posting.holds import IS_INTACT
from counterfoil.operators.posting.replay import replay_in_order
from counterfoil.sources.scratch import (
    materialize,
    read_materialized_tables,
    successive_steps,
)

# Exceeds any valid line amount. Used as the upper bound for a settle whose hold is still undecided.
_AMOUNT_UPPER_BOUND = 10**15

_HOLD_STRUCT_EXPR = (
    "if(kind = 'hold', struct(debit_id, credit_id, amount, currency), NULL)"
)
_MAY_OPEN = f"{IS_OPENING} AND NOT key_used AND tx_state IS NULL"
_MAY_CLOSE = f"{IS_CLOSING} AND NOT broken AND tx_state IS DISTINCT FROM 'CLOSED'"

# Rules are listed in order of precedence. The outcome is null if an undecided command could change it.
_CERTAIN_OUTCOME_EXPR = f"""CASE WHEN {IS_OPENING} THEN
    CASE WHEN balance + best_change < amount + fee THEN 'INSUFFICIENT_BALANCE'
         WHEN balance + worst_change < amount + fee THEN NULL
         WHEN key_used THEN 'DUPLICATE_KEY'
         WHEN first_with_key < seq THEN NULL
         WHEN tx_state IS NOT NULL THEN 'DUPLICATE_TX_ID'
         WHEN first_to_open < seq THEN NULL
         ELSE 'ACCEPTED' END
ELSE
    CASE WHEN tx_state IS NULL AND first_to_open < seq THEN NULL
         WHEN tx_state IS NULL THEN 'UNKNOWN_TRANSACTION'
         WHEN tx_state = 'CLOSED' THEN 'NOT_PENDING'
         WHEN broken THEN 'BROKEN_HOLD'
         WHEN first_to_close < seq THEN 'NOT_PENDING'
         ELSE 'ACCEPTED' END
END AS outcome"""


class LedgerState(NamedTuple):
    """Ledger state before a batch, covering at least the accounts, keys and transactions it references."""

    balances: DataFrame  # account_id, balance
    used_keys: DataFrame  # key_value
    transactions: DataFrame  # transaction_id, status, stored_row
    movements: DataFrame  # output of holds.movements


def evaluate_commands(
    commands: DataFrame,
    ledger_state: LedgerState,
    exempt_accounts: tuple[str, ...],
    fee_account: str | None = None,
) -> DataFrame:
    """Return one entry per command with its `outcome`. Accepted entries have their accounts and amount filled in.

    If `fee_account` is set, the source of a transfer must also cover the fee, which is credited to that account.
    Entries that reference a stored, pending transaction also include its `stored_row`.
    """
    charge_fees = fee_account is not None
    is_valid = f"{IS_WELL_FORMED} AND {IS_FEE_VALID}" if charge_fees else IS_WELL_FORMED
    entries = commands_to_entries(commands.where(is_valid), charge_fees)
    entries = entries.withColumn(
        "fee_id", when(col("fee") > 0, lit(fee_account).cast("string"))
    )
    invalid = commands_to_entries(commands.where(f"NOT ({is_valid})")).withColumn(
        "outcome", lit("INVALID_ARGUMENT")
    )
    undecided = materialize(_with_ledger_state(entries, ledger_state, exempt_accounts))
    slices = Slices.plan(
        _get_relevant_balance_changes(undecided, undecided), ["debit_id"], "seq"
    )
    first_pass = materialize(_resolve_certain_outcomes(undecided, slices))
    decided = first_pass.where("outcome IS NOT NULL")
    remaining = materialize(
        _apply_decided_entries(
            decided, first_pass.where("outcome IS NULL").drop("outcome"), slices
        )
    )
    evaluated = decided.unionByName(
        _replay_by_ranges(_with_dependency_groups(remaining))
    )
    return evaluated.select(*invalid.columns, "stored_row").unionByName(
        invalid, allowMissingColumns=True
    )


def _replay_by_ranges(grouped: DataFrame) -> DataFrame:
    """Replay groups in rounds, where round N processes the Nth `seq` range of every group in parallel.

    Most groups fit in one range. Each later range depends on the previous one, so rounds must run sequentially.
    """
    slices = Slices.plan(grouped, ["group"], "seq")
    num_rounds = slices.most_cuts + 1
    ranges = slices.assign(grouped).selectExpr(
        *grouped.columns, f"{SLICE_COLUMN} div 2 AS turn"
    )
    if num_rounds > 1:
        ranges = materialize(
            ranges.repartitionByRange("turn", "seq").sortWithinPartitions("turn")
        )
        last_rounds = materialize(_get_last_rounds(ranges))
    results, effects = [], None
    with successive_steps(grouped.sparkSession) as advance:
        for round_idx in range(num_rounds):
            undecided = ranges.where(col("turn") == round_idx).drop("turn")
            if round_idx:
                effects = advance(
                    _accumulate_effects(effects, results[-1], last_rounds).where(
                        col("last_turn") >= round_idx
                    )
                )
                undecided = _apply_effects(undecided, effects)
            results.append(materialize(replay_in_order(undecided)))
    return read_materialized_tables(results)


def _get_last_rounds(ranges: DataFrame) -> DataFrame:
    """Return the last round (`last_turn`) of each account, key or transaction (`name`) used in multiple rounds."""
    refs = ranges.selectExpr(
        "turn",
        "explode(array(debit_id, credit_id, fee_id, idempotency_key, tx_id)) AS name",
    )
    spans = (
        refs.dropna()
        .groupBy("name")
        .agg(expr("min(turn) AS first_turn"), expr("max(turn) AS last_turn"))
    )
    return spans.where("first_turn < last_turn").drop("first_turn")


def _accumulate_effects(
    effects: DataFrame | None, decided: DataFrame, last_rounds: DataFrame
) -> DataFrame:
    """Merge the balance, key and transaction changes of accepted entries into the running effects per `name`."""
    accepted = decided.where("outcome = 'ACCEPTED'")
    parts = [
        _get_balance_changes(accepted).selectExpr(
            "debit_id AS name", "change AS moved"
        ),
        accepted.selectExpr("idempotency_key AS name", "true AS key_taken"),
        accepted.selectExpr(
            "tx_id AS name", "kind != 'hold' AS closed", f"{_HOLD_STRUCT_EXPR} AS hold"
        ),
    ]
    new_effects = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), parts
    ).join(last_rounds, "name")
    all_effects = new_effects if effects is None else new_effects.unionByName(effects)
    return combine(all_effects, moved="sum", key_taken="max", closed="max", hold="max")


def _apply_effects(undecided: DataFrame, effects: DataFrame) -> DataFrame:
    enriched = undecided
    for key, columns in {
        "debit_id": ["moved"],
        "idempotency_key": ["key_taken"],
        "tx_id": ["closed", "hold"],
    }.items():
        enriched = enriched.join(
            effects.selectExpr(f"name AS {key}", *columns), key, "left"
        )
    updates = {
        "balance": expr("balance + coalesce(moved, 0)"),
        "key_used": expr("key_used OR key_taken IS TRUE"),
        "tx_state": expr(
            "CASE closed WHEN true THEN 'CLOSED' WHEN false THEN 'PENDING' ELSE tx_state END"
        ),
    }
    return fill_from_hold(enriched.withColumns(updates)).select(*undecided.columns)


def _with_ledger_state(
    entries: DataFrame, ledger_state: LedgerState, exempt_accounts: tuple[str, ...]
) -> DataFrame:
    stored = ledger_state.transactions.join(
        ledger_state.movements, "transaction_id", "full"
    ).selectExpr(
        "transaction_id AS tx_id",
        "CASE WHEN status = 'PENDING' THEN 'PENDING' WHEN status IS NOT NULL THEN 'CLOSED' END AS tx_state",
        # Orphaned lines with an unused transaction id would corrupt any hold opened with that id.
        f"if(status IS NULL, credit_lines + debit_lines > 0, ({IS_INTACT}) IS NOT TRUE) AS broken",
        "if(status = 'PENDING', hold, NULL) AS hold",
        "if(status = 'PENDING', stored_row, NULL) AS stored_row",
    )
    stored = optimizer_barrier(stored)
    used_keys = ledger_state.used_keys.selectExpr(
        "key_value AS idempotency_key", "true AS key_used"
    )
    enriched = fill_from_hold(lookup(entries, stored, "tx_id", "left"))
    enriched = lookup(enriched, used_keys, "idempotency_key", "left")
    enriched = lookup(
        enriched,
        _get_at_risk_balances(entries, stored, ledger_state.balances),
        "debit_id",
        "left",
    )
    needs_balance_check = expr(IS_OPENING) & ~col("debit_id").isin(*exempt_accounts)
    enriched = enriched.withColumn("balance", when(needs_balance_check, col("balance")))
    return enriched.fillna(False, ["key_used", "broken"])


def _get_at_risk_balances(
    entries: DataFrame, stored: DataFrame, balances: DataFrame
) -> DataFrame:
    """Return the `balance` of each `debit_id` that the entries and stored holds could overdraw.

    Holds opened in this batch do not count against the suspense account, as they never debit more than they credit.
    """
    parts = [
        balances.selectExpr(
            "account_id AS debit_id", "balance", f"cast(0 AS {TOTAL_TYPE}) AS claimed"
        ),
        entries.where(IS_OPENING).selectExpr("debit_id", "0", "amount + fee"),
        stored.where("hold.amount IS NOT NULL").selectExpr(
            "hold.credit_id", "0", "hold.amount"
        ),
    ]
    totals = combine(reduce(DataFrame.union, parts), balance="sum", claimed="sum")
    return totals.where("balance < claimed").drop("claimed")


def _get_balance_changes(entries: DataFrame) -> DataFrame:
    """Return the entries' potential balance changes, keyed by `debit_id` and the first `seq` they could affect."""
    amount = f"cast(coalesce(amount, {_AMOUNT_UPPER_BOUND}) AS {TOTAL_TYPE})"
    legs = f"debit_id, -({amount} + fee), credit_id, {amount}, fee_id, cast(fee AS {TOTAL_TYPE})"
    return (
        entries.where(f"coalesce(currency = '{LEDGER_CURRENCY}', true)")
        .selectExpr("seq", f"stack(3, {legs}) AS (account_id, change)")
        .selectExpr("account_id AS debit_id", "try_add(seq, 1) AS seq", "change")
        .dropna()
    )


def _get_relevant_balance_changes(
    undecided: DataFrame, entries: DataFrame
) -> DataFrame:
    """Return the balance changes from `entries` on accounts whose balance an undecided entry depends on.

    The semi join is approximate, so changes to other accounts may also be included.
    """
    return approx_semi_join(
        _get_balance_changes(entries),
        undecided.where("balance IS NOT NULL").select("debit_id"),
    )


def _with_earlier_changes(
    undecided: DataFrame, entries: DataFrame, slices: Slices, **sums: str
) -> DataFrame:
    """Add as-of sums of the changes earlier `entries` make to the debited account, where its balance is checked."""
    with_sums = add_as_of_sums(
        undecided.where("balance IS NOT NULL"),
        _get_relevant_balance_changes(undecided, entries),
        slices,
        **sums,
    )
    return with_sums.unionByName(
        undecided.where("balance IS NULL"), allowMissingColumns=True
    )


def _resolve_certain_outcomes(undecided: DataFrame, slices: Slices) -> DataFrame:
    candidates = undecided.where(f"({_MAY_OPEN}) OR ({_MAY_CLOSE})")
    by_key = _get_first_seqs(
        undecided.where(IS_OPENING), "idempotency_key", first_with_key=_MAY_OPEN
    )
    by_transaction = _get_first_seqs(
        undecided,
        "tx_id",
        first_to_open=_MAY_OPEN,
        first_to_close=f"{_MAY_CLOSE} AND tx_state = 'PENDING'",
    )
    with_bounds = _with_earlier_changes(
        undecided,
        candidates,
        slices,
        best_change="greatest(change, 0)",
        worst_change="least(change, 0)",
    )
    with_bounds = lookup(
        lookup(with_bounds, by_key, "idempotency_key", "left"),
        by_transaction,
        "tx_id",
        "left",
    )
    return with_bounds.selectExpr(*undecided.columns, _CERTAIN_OUTCOME_EXPR)


def _get_first_seqs(undecided: DataFrame, key: str, **conditions: str) -> DataFrame:
    """Return the minimum matching `seq` per key for each `name=condition`, omitting keys with no later entry."""
    agg_exprs = [
        expr(f"min(if({condition}, seq, NULL)) AS {name}")
        for name, condition in conditions.items()
    ]
    has_later_entry = " OR ".join(f"{name} < last_seq" for name in conditions)
    return (
        undecided.groupBy(key)
        .agg(*agg_exprs, expr("max(seq) AS last_seq"))
        .where(has_later_entry)
        .drop("last_seq")
    )


def _apply_decided_entries(
    decided: DataFrame, undecided: DataFrame, slices: Slices
) -> DataFrame:
    """Update each undecided entry's state columns from the accepted entries in `decided` that precede it."""
    accepted = decided.where("outcome = 'ACCEPTED'")
    same_key = approx_semi_join(
        accepted.where(IS_OPENING), undecided.select("idempotency_key")
    )
    same_transaction = approx_semi_join(accepted, undecided.select("tx_id"))
    by_key = same_key.selectExpr("idempotency_key", "seq AS key_taken_at")
    by_transaction = same_transaction.groupBy("tx_id").agg(
        expr("min(if(kind = 'hold', seq, NULL)) AS held_at"),
        expr("min(if(kind = 'hold', NULL, seq)) AS closed_at"),
        expr(f"min({_HOLD_STRUCT_EXPR}) AS hold"),
    )
    enriched = _with_earlier_changes(undecided, accepted, slices, net_change="change")
    enriched = lookup(
        enriched.join(by_key, "idempotency_key", "left"),
        by_transaction,
        "tx_id",
        "left",
    )
    tx_state_expr = "CASE WHEN closed_at < seq THEN 'CLOSED' WHEN held_at < seq THEN 'PENDING' ELSE tx_state END"
    updates = {
        "balance": expr("balance + net_change"),
        "key_used": expr("key_used OR (key_taken_at < seq) IS TRUE"),
        "tx_state": expr(tx_state_expr),
        "hold": expr("if(held_at < seq, hold, NULL)"),
    }
    return fill_from_hold(enriched.withColumns(updates)).select(*undecided.columns)


def _with_dependency_groups(undecided: DataFrame) -> DataFrame:
    """Add a `group` column identifying each connected component of entries that could affect one another."""
    # A shared account creates a dependency only if one of the commands still depends on its balance.
    account_refs = undecided.selectExpr(
        "seq", "explode(array(debit_id, credit_id, fee_id)) AS name"
    )
    account_refs = semi_join(
        account_refs,
        undecided.where("balance IS NOT NULL").selectExpr("debit_id AS name"),
    )
    id_refs = undecided.selectExpr(
        "seq", "explode(array(tx_id, idempotency_key)) AS name"
    ).dropna()
    groups = find_linked_components(
        id_refs.unionByName(account_refs).selectExpr("seq", "xxhash64(name) AS name"),
        "seq",
        "name",
    )
    return undecided.join(groups, "seq", "left").selectExpr(
        *undecided.columns, "coalesce(component, seq) AS group"
    )
