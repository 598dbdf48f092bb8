"""Check debits against account balances, where a rejected debit leaves the balance unchanged.

With a balance of 100, debits of 80, 50 and 20 are admitted, rejected and admitted, so a running sum is not
enough. It does decide every debit before an account's first rejection; only the rest are evaluated
sequentially. An account with too many debits for one task is split into slices, which are evaluated in
parallel from estimated opening balances. The estimates are refined until they match the actual spend.
"""

from collections.abc import Iterator
from decimal import localcontext

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, expr

from counterfoil.functions.money import total
from counterfoil.joins import optimizer_barrier, lookup
from counterfoil.model import GATEWAY_ACCOUNT, TOTAL_TYPE
from counterfoil.operators.core.slices import IS_SLICED_COLUMN, SLICE_COLUMN, Slices
from counterfoil.operators.posting.entries import IS_OPENING
from counterfoil.sources.scratch import materialize

_SLICE_KEY_COLUMNS = ["source_id", SLICE_COLUMN]


def get_requested_debits(commands: DataFrame) -> DataFrame:
    """Return the `seq`, `source_id` and `amount` of each transfer or hold with a source and a positive amount."""
    return commands.where(
        f"{IS_OPENING} AND source_id IS NOT NULL AND amount > 0"
    ).select("seq", "source_id", "amount")


def admit_debits(
    debits: DataFrame,
    balances: DataFrame,
    exempt_accounts: tuple[str, ...] = (GATEWAY_ACCOUNT,),
) -> DataFrame:
    """Add `admitted` and `balance_after` to the output of `get_requested_debits`, given each `account_id`'s `balance`."""
    slices = Slices.plan(debits, ["source_id"], "seq")
    opening_balances = balances.selectExpr(
        "account_id AS source_id", "balance AS opening"
    )
    debits = slices.assign(
        lookup(debits, opening_balances, "source_id", "left")
    ).withColumns(
        {
            "opening": expr("coalesce(opening, 0)"),
            "unlimited": col("source_id").isin(*exempt_accounts),
        }
    )
    if slices.cuts is not None:
        debits = materialize(debits)
        debits = _deduct_prior_slice_spend(
            debits, _compute_prior_slice_spend(debits.where(IS_SLICED_COLUMN))
        )
    return _evaluate_slices(debits).select(
        "seq", "source_id", "amount", "admitted", "balance_after"
    )


def _compute_prior_slice_spend(debits: DataFrame) -> DataFrame:
    """Compute each sliced account's cumulative spend before each slice, by fixed-point iteration.

    A slice's estimate is exact once all earlier slices are evaluated correctly, so every iteration finalizes
    at least one more slice. In practice it converges in a few iterations: the estimate hardly matters
    until the balance is exhausted, and little is spent after that.
    """
    prior_window = f"PARTITION BY source_id ORDER BY {SLICE_COLUMN} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"

    def sum_prior_spend(evaluated: DataFrame) -> DataFrame:
        slice_spend = evaluated.groupBy(*_SLICE_KEY_COLUMNS).agg(
            total(where="admitted").alias("spent")
        )
        return materialize(
            slice_spend.selectExpr(
                *_SLICE_KEY_COLUMNS,
                f"coalesce(sum(spent) OVER ({prior_window}), 0) AS spent",
            )
        )

    estimate = sum_prior_spend(
        debits.withColumn("admitted", expr("unlimited OR amount <= opening"))
    )
    while True:
        next_estimate = sum_prior_spend(
            _evaluate_slices(_deduct_prior_slice_spend(debits, estimate))
        )
        if next_estimate.subtract(estimate).isEmpty():
            return estimate
        estimate = next_estimate


def _deduct_prior_slice_spend(debits: DataFrame, prior_spend: DataFrame) -> DataFrame:
    """Subtract prior spend from each slice's opening balance. The slice count is bounded, so broadcasting is safe."""
    joined = debits.join(broadcast(prior_spend), _SLICE_KEY_COLUMNS, "left")
    return joined.withColumn("opening", expr("opening - coalesce(spent, 0)")).drop(
        "spent"
    )


def _evaluate_slices(debits: DataFrame) -> DataFrame:
    running_sum = f"sum(cast(amount AS {TOTAL_TYPE})) OVER (PARTITION BY source_id, {SLICE_COLUMN} ORDER BY seq)"
    provisional = optimizer_barrier(
        debits.selectExpr("*", f"opening - {running_sum} AS balance_after").selectExpr(
            *_SLICE_KEY_COLUMNS,
            "seq",
            "amount",
            "unlimited OR balance_after >= 0 AS admitted",
            "balance_after",
        )
    )
    undecided = (
        provisional.where("NOT admitted")
        .repartition(*_SLICE_KEY_COLUMNS)
        .sortWithinPartitions(*_SLICE_KEY_COLUMNS, "seq")
    )
    return provisional.where("admitted").union(
        undecided.mapInArrow(_evaluate_debits_sequentially, provisional.schema)
    )


def _evaluate_debits_sequentially(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Evaluate each slice in order from its first rejected debit, tracking one running balance at a time."""
    current_slice = balance = None
    for batch in batches:
        admitted, balances = [], []
        input_columns = [
            batch[name].to_pylist()
            for name in (*_SLICE_KEY_COLUMNS, "amount", "balance_after")
        ]
        with localcontext(prec=40):
            for source_id, slice_id, amount, provisional_balance in zip(
                *input_columns, strict=True
            ):
                if (source_id, slice_id) != current_slice:
                    current_slice, balance = (
                        source_id,
                        slice_id,
                    ), provisional_balance + amount
                admitted.append(balance >= amount)
                if admitted[-1]:
                    balance -= amount
                balances.append(balance)
        output_columns = {name: batch[name] for name in batch.schema.names}
        yield pa.record_batch(
            output_columns | {"admitted": admitted, "balance_after": balances},
            schema=batch.schema,
        )
