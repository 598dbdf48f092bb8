"""Window operations on skewed groups that are too large for one task.

A window sorts each group in a single task, and a suspense account can hold a third of a ledger. To handle
this skew, a small sample is used to find oversized groups and split them into ranges, called slices. Windows
then run per slice, and a small table carries each slice's total or last value into the next. Other groups are
not split, and if no group is oversized the plan is a plain window.
"""

import warnings
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, expr, lit

from counterfoil.joins import optimizer_barrier, lookup
from counterfoil.sources.scratch import cached

SLICE_COLUMN = "_slice"
IS_SLICED_COLUMN = "_is_sliced"

SLICE_ROWS_SETTING = "spark.counterfoil.sliceRows"
_DEFAULT_SLICE_ROWS = 250_000

# Bounds the size of every broadcast in this module. To stay within it, slices are enlarged with a warning.
_MAX_SLICE_BOUNDARIES = 50_000
_SAMPLES_PER_SLICE = 16


def get_rows_per_slice(spark: SparkSession) -> int:
    """Return the target number of rows from one group for a single task to process."""
    return int(spark.conf.get(SLICE_ROWS_SETTING, str(_DEFAULT_SLICE_ROWS)))


@dataclass(frozen=True)
class Slices:
    """Range boundaries on the `order` column for groups defined by `keys`. Neither may contain nulls.

    Results never depend on the choice of boundaries, so slices can be planned on a DataFrame that is
    cheaper to read than the actual input, such as a table before deduplication.
    """

    keys: Sequence[str]
    order: str
    cuts: DataFrame | None = None
    most_cuts: int = 0

    @classmethod
    def plan(cls, df: DataFrame, keys: Sequence[str], order: str) -> "Slices":
        """Sample `df` once and compute boundaries for every group that exceeds the slice size."""
        spark = df.sparkSession
        step = min(_SAMPLES_PER_SLICE, get_rows_per_slice(spark))
        sample = df.sample(step / get_rows_per_slice(spark), seed=1).select(
            _group_hash(keys), order
        )
        if len(sample.take(step + 1)) <= step:
            return cls(keys, order)
        with cached(sample):
            boundaries = (
                _downsample_to_limit(sample, step)
                .groupBy("_group")
                .agg(expr(f"sort_array(collect_list({order})) AS seen"))
                .where(f"size(seen) > {step}")
                .selectExpr(
                    "_group",
                    f"array_distinct(filter(seen, (x, i) -> (i + 1) % {step} = 0)) AS _cuts",
                )
                .toArrow()
            )
        if not boundaries.num_rows:
            return cls(keys, order)
        return cls(
            keys,
            order,
            spark.createDataFrame(boundaries),
            max(map(len, boundaries["_cuts"])),
        )

    def assign(self, df: DataFrame) -> DataFrame:
        """Add `SLICE_COLUMN`, which increases with `order`, and `IS_SLICED_COLUMN`, true for split groups.

        Rows between boundaries get even slice numbers. Rows exactly on a boundary get their own odd
        number, because a heavily repeated value cannot be split by range.
        """
        if self.cuts is None:
            return df.selectExpr(
                "*", f"0 AS {SLICE_COLUMN}", f"false AS {IS_SLICED_COLUMN}"
            )
        indexed = df.select("*", _group_hash(self.keys), lit(0).alias("_below"))
        indexed = indexed.join(broadcast(self.cuts), "_group", "left")
        # Unroll the binary search so that it compiles into the join's generated code.
        for power in reversed(range(self.most_cuts.bit_length())):
            is_above_boundary = f"get(_cuts, _below + {2**power - 1}) < {self.order}"
            indexed = indexed.withColumn(
                "_below", expr(f"_below + if({is_above_boundary}, {2**power}, 0)")
            )
        # The explode blocks pushdown of slice filters, which would inline every step into one huge expression.
        return indexed.selectExpr(
            *df.columns,
            f"explode(array(2 * _below + if(get(_cuts, _below) = {self.order}, 1, 0))) AS {SLICE_COLUMN}",
            f"_cuts IS NOT NULL AS {IS_SLICED_COLUMN}",
        )

    def running_sums(
        self, df: DataFrame, with_totals: bool = False, **sums: str
    ) -> DataFrame:
        """For each `name=value`, add the running sum of `value` within the group, including the current row.

        Rows that tie on `order` get the same sum. Values must not be null. With `with_totals`,
        the group total is also added as `<name>_total`.
        """
        if self.cuts is not None:
            return self._carried_sums(df, sums, with_totals)
        output_exprs = []
        for name, value in sums.items():
            output_exprs.append(f"sum({value}) OVER ({self._window()}) AS {name}")
            if with_totals:
                output_exprs.append(
                    f"sum({value}) OVER ({self._whole()}) AS {name}_total"
                )
        return df.selectExpr("*", *output_exprs)

    def previous(self, df: DataFrame, value: str, name: str) -> DataFrame:
        """Add the lag of `value` as `name`. `order` must be unique within a group and values must not be null."""
        if self.cuts is None:
            return df.selectExpr("*", f"lag({value}) OVER ({self._window()}) AS {name}")
        slice_agg = f"max_by({value}, {self.order}) AS _last"
        carry_expr = f"lag(_last) OVER ({self._window(order=SLICE_COLUMN)}) AS _carried"
        output_expr = f"coalesce(lag({value}) OVER ({self._window(SLICE_COLUMN)}), _carried) AS {name}"
        return self._with_carry(df, [slice_agg], [carry_expr]).selectExpr(
            *df.columns, output_expr
        )

    def _carried_sums(
        self, df: DataFrame, sums: dict[str, str], with_totals: bool
    ) -> DataFrame:
        """Compute each running sum as the total of earlier slices plus the running sum within the slice.

        Rows on a boundary all have the same sum, which comes entirely from the carry table. They do not
        need to be in the same partition, so they are salted to avoid skew.
        """
        is_on_boundary = f"{SLICE_COLUMN} % 2 = 1"
        across_slices = self._window(order=SLICE_COLUMN)
        within_slice = self._window(SLICE_COLUMN, "_salt")
        slice_aggs, carry_exprs, output_exprs = [], [], []
        for name, value in sums.items():
            slice_aggs.append(f"sum({value}) AS {name}")
            carry_exprs.append(
                f"sum({name}) OVER ({across_slices}) - if({is_on_boundary}, 0, {name}) AS _carried_{name}"
            )
            slice_running_sum = (
                f"if({is_on_boundary}, 0, sum({value}) OVER ({within_slice}))"
            )
            output_exprs.append(
                f"coalesce(_carried_{name}, 0) + {slice_running_sum} AS {name}"
            )
            if with_totals:
                carry_exprs.append(
                    f"sum({name}) OVER ({self._whole(order=SLICE_COLUMN)}) AS _total_{name}"
                )
                unsliced_total = (
                    f"sum({value}) OVER ({self._whole(SLICE_COLUMN, '_salt')})"
                )
                output_exprs.append(
                    f"coalesce(_total_{name}, {unsliced_total}) AS {name}_total"
                )
        salt = expr(f"if({is_on_boundary}, xxhash64({', '.join(df.columns)}), 0)")
        return (
            self._with_carry(df, slice_aggs, carry_exprs)
            .withColumn("_salt", salt)
            .selectExpr(*df.columns, *output_exprs)
        )

    def _with_carry(
        self, df: DataFrame, slice_aggs: list[str], carry_exprs: list[str]
    ) -> DataFrame:
        """Aggregate each slice with `slice_aggs`, evaluate `carry_exprs` on the result and join it back to `df`."""
        sliced = self.assign(optimizer_barrier(df))
        slice_key = [*self.keys, SLICE_COLUMN]
        carry = (
            sliced.where(IS_SLICED_COLUMN)
            .groupBy(*slice_key)
            .agg(*map(expr, slice_aggs))
        )
        return sliced.join(
            broadcast(carry.selectExpr(*slice_key, *carry_exprs)), slice_key, "left"
        )

    def _window(self, *extra_keys: str, order: str | None = None) -> str:
        return f"PARTITION BY {', '.join([*self.keys, *extra_keys])} ORDER BY {order or self.order}"

    def _whole(self, *extra_keys: str, order: str | None = None) -> str:
        frame = "ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"
        return f"{self._window(*extra_keys, order=order)} {frame}"


def add_as_of_sums(
    df: DataFrame, events: DataFrame, slices: Slices, **sums: str
) -> DataFrame:
    """For each `name=column` of `events`, add to `df` the sum of the group's events as of each row's order value.

    The two inputs are unioned and sorted together, which avoids a range join.
    """
    timeline = df.withColumn("_probe", lit(True)).unionByName(
        events, allowMissingColumns=True
    )
    with_sums = slices.running_sums(
        timeline, **{name: f"coalesce({value}, 0)" for name, value in sums.items()}
    )
    return with_sums.where("_probe").select(*df.columns, *sums)


def _downsample_to_limit(sample: DataFrame, step: int) -> DataFrame:
    """Downsample to stay within `_MAX_SLICE_BOUNDARIES`. Only oversized groups count, regardless of table size."""
    max_sample_rows = step * _MAX_SLICE_BOUNDARIES
    if sample.count() <= max_sample_rows:
        return sample
    oversized_groups = (
        sample.groupBy("_group").count().where(f"count > {step}").select("_group")
    )
    sample = lookup(sample, oversized_groups, "_group", "left_semi")
    if (scale_factor := sample.count() / max_sample_rows) <= 1:
        return sample
    warnings.warn(
        f"Oversized groups are so large that slices will be {scale_factor:.1f} times {SLICE_ROWS_SETTING}"
    )
    return sample.sample(1 / scale_factor, seed=2)


def _group_hash(keys: Sequence[str]) -> Column:
    """Hash the group keys. Collisions are harmless, as the colliding groups just share boundaries."""
    return expr(f"xxhash64({', '.join(keys)}) AS _group")
