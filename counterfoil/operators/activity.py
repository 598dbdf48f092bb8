"""Account activity metrics, estimated with sketches to avoid a shuffle that grows with the number of accounts."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr, hll_sketch_agg, xxhash64

from counterfoil.functions.times import utc_date

# 2^14 registers give a standard error below 1% and use 8 KB per day.
_HLL_PRECISION = 14


def estimate_active_accounts(lines: DataFrame, trailing_days: int = 30) -> DataFrame:
    """Estimate daily and trailing-window active account counts for each day that has lines.

    Lines are scanned once to build a HyperLogLog sketch per day; the trailing count merges those sketches.
    """
    daily_sketches = lines.groupBy(utc_date("created_at").alias("day")).agg(
        hll_sketch_agg(xxhash64("account_id"), _HLL_PRECISION).alias("sketch")
    )
    return (
        daily_sketches.selectExpr(
            "*", f"explode(sequence(0, {trailing_days - 1})) AS age"
        )
        .groupBy(expr("date_add(day, age) AS posted_on"))
        .agg(
            expr(
                "max(if(age = 0, hll_sketch_estimate(sketch), NULL)) AS daily_accounts"
            ),
            expr("hll_sketch_estimate(hll_union_agg(sketch)) AS merged"),
        )
        .where("daily_accounts IS NOT NULL")
        .selectExpr(
            "posted_on",
            "daily_accounts",
            "greatest(daily_accounts, merged) AS trailing_accounts",
        )
    )


def find_hot_accounts(lines: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Return accounts with at least `min_share` of all rows, along with their row counts and the total row count.

    A frequent-items summary yields at most 2 / min_share candidates with no false negatives. A second pass
    counts each candidate and treats all other accounts as one group, so each task shuffles only a few rows.
    """
    frequent_items = lines.select("account_id").freqItems(["account_id"], min_share / 2)
    candidates = frequent_items.selectExpr("explode(account_id_freqItems) AS candidate")
    grouped = lines.join(
        broadcast(candidates), expr("account_id = candidate"), "left"
    ).groupBy("candidate")
    return (
        grouped.agg(expr("count(*) AS estimated_lines"))
        .agg(
            expr(
                "collect_list(struct(candidate AS account_id, estimated_lines)) AS counted"
            ),
            expr("sum(estimated_lines) AS total_lines"),
        )
        .selectExpr("inline(counted)", "total_lines")
        .where(
            f"account_id IS NOT NULL AND estimated_lines >= {min_share}BD * total_lines"
        )
    )
