"""Join helpers that let Spark split skewed partitions."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, expr, lit

FORCE_SKEW_JOIN_CONF = "spark.sql.adaptive.forceOptimizeSkewedJoin"

# Maximum number of values to inline as an IN list instead of using a join.
_MAX_IN_LIST_SIZE = 256
# Maximum number of keys to broadcast (tens of megabytes).
_MAX_BROADCAST_KEYS = 500_000
# Maximum Bloom filter size in 64-bit words. At eight keys per word, the false positive rate is about 3%.
_SIEVE_WORDS = 2**19
_MAX_SIEVED_KEYS = 8 * _SIEVE_WORDS


def optimizer_barrier(rows: DataFrame) -> DataFrame:
    """Return the rows unchanged behind an optimizer barrier.

    The barrier blocks predicate pushdown and column pruning, so multiple consumers in the same plan can
    reuse all upstream shuffles.
    """
    return rows.selectExpr("inline(array(struct(*)))")


def lookup(
    rows: DataFrame, per_key: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join rows to a table or aggregate that has one row per key, handling skewed join keys.

    Adaptive query execution (AQE) splits a skewed join only if both sides come directly from a shuffle and,
    unless forced, no downstream operator relies on the join's partitioning. Aggregating by the join key
    before or after the join would leave the hot key in a single task, so the partitioning is hidden from
    the optimizer. A small side is still broadcast.
    """
    join_keys = [on] if isinstance(on, str) else list(on)
    joined = rows.join(_hide_partitioning(per_key, join_keys[0]), join_keys, how)
    force_skew_join = rows.sparkSession.conf.get(FORCE_SKEW_JOIN_CONF) == "true"
    return joined if force_skew_join else _hide_partitioning(joined, join_keys[0])


def semi_join(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the rows that have a match in `keys`, joining on all of its columns."""
    return lookup(rows, keys.distinct(), keys.columns, "left_semi")


def broadcast_prefilter(keys: DataFrame) -> Callable[[DataFrame], DataFrame]:
    """Return a transform equivalent to `semi_join` if `keys` is small enough to broadcast, otherwise a no-op.

    Use it to reduce the input to an exact join when an extra shuffle would cost more than it saves.
    """
    distinct_keys = keys.distinct()
    if distinct_keys.count() > _MAX_BROADCAST_KEYS:
        return lambda rows: rows
    return lambda rows: rows.join(
        broadcast(distinct_keys), distinct_keys.columns, "left_semi"
    )


def approx_semi_join(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the `semi_join` result plus possible false positives, without shuffling `rows`.

    The keys are broadcast as a Bloom filter of bounded size, and their types must match those in `rows`. The
    false positive rate grows with the number of keys. Rows that share a key are all kept or all dropped.
    """
    hash_expr = f"xxhash64({', '.join(keys.columns)}) AS _hash"
    word_expr = f"_hash & {_SIEVE_WORDS - 1} AS _word"
    mask_expr = " | ".join(
        f"shiftleft(1L, int(shiftright(_hash, {shift}) & 63))"
        for shift in (32, 38, 44, 50)
    )
    key_masks = (
        keys.dropna()
        .selectExpr(hash_expr)
        .selectExpr(word_expr, f"{mask_expr} AS _bits")
    )
    bloom_filter = key_masks.groupBy("_word").agg(expr("bit_or(_bits) AS _bits"))
    probed = (
        rows.selectExpr("*", hash_expr)
        .selectExpr("*", word_expr)
        .join(broadcast(bloom_filter), "_word")
    )
    return probed.where(f"(_bits | {mask_expr}) = _bits").select(*rows.columns)


def adaptive_semi_join(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Use `approx_semi_join` if the keys fit the Bloom filter, otherwise `semi_join`, to limit false positives."""
    return (
        approx_semi_join(rows, keys)
        if keys.count() <= _MAX_SIEVED_KEYS
        else semi_join(rows, keys)
    )


def with_membership_flag(
    rows: DataFrame, members: DataFrame, flag_col: str
) -> DataFrame:
    """Flag the rows whose value is in `members`, which must hold distinct values of a single column of `rows`.

    Small sets become an IN predicate that can be pushed down to the scan; larger sets use a join.
    """
    (column,) = members.columns
    member_rows = members.take(_MAX_IN_LIST_SIZE + 1)
    if len(member_rows) <= _MAX_IN_LIST_SIZE:
        return rows.withColumn(
            flag_col, col(column).isin([member[0] for member in member_rows])
        )
    return rows.join(members.withColumn(flag_col, lit(True)), column, "left").fillna(
        False, [flag_col]
    )


def _hide_partitioning(rows: DataFrame, key: str) -> DataFrame:
    return rows.selectExpr(f"explode(array({key})) AS {key}", f"* EXCEPT ({key})")
