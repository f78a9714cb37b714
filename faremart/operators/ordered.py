"""Skew-tolerant ranking, lag, as-of joins and quantiles.

A window sorts each group in a single task, so it is used directly only for non-skewed groups.
Skewed groups are range-partitioned by their sort order. Each range is aggregated independently and
then combined with the partial aggregates of the preceding ranges, giving exactly the same result.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from faremart.operators.skew import (
    ROW_ID,
    join_many_to_one,
    split_skewed_groups,
    get_parallelism,
)
from faremart.sources.scratch import materialize

MEDIAN = Fraction(1, 2)

_RANGE_COLUMN = "_range"


@dataclass(frozen=True, eq=False)
class WindowAggregate:
    """An aggregate over each row's preceding rows, or over its whole group.

    `combine` merges the partial aggregates of two adjacent ranges, either of which may be null.
    """

    value: Column | str
    aggregate: Callable[[Column | str], Column]
    combine: Callable[[Column, Column], Column]
    whole_group: bool = False


def _null_safe_add(first: Column, second: Column) -> Column:
    return F.coalesce(first + second, first, second)


def sum_before(value: Column | str) -> WindowAggregate:
    """Define a sum over the group's preceding rows; null if there are none."""
    return WindowAggregate(value, F.sum, _null_safe_add)


def max_before(value: Column | str) -> WindowAggregate:
    """Define a maximum over the group's preceding rows; null if there are none."""
    return WindowAggregate(value, F.max, F.greatest)


def min_before(value: Column | str) -> WindowAggregate:
    """Define a minimum over the group's preceding rows; null if there are none."""
    return WindowAggregate(value, F.min, F.least)


def group_sum(value: Column | str) -> WindowAggregate:
    """Define a sum over the whole group."""
    return WindowAggregate(value, F.sum, _null_safe_add, whole_group=True)


def with_window_aggregates(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], **aggs: WindowAggregate
) -> DataFrame:
    """Add one column per window aggregate, partitioned by `keys` and sorted ascending by `order_by`.

    Ties are ordered arbitrarily, and null keys form a group. `df` is read more than once and must
    be a scan without a shuffle.
    """
    non_skewed, skewed = split_skewed_groups(df, keys)
    aggregated = _aggregate_by_window(non_skewed, keys, order_by, aggs)
    if skewed is None:
        return aggregated
    return aggregated.unionByName(_aggregate_by_ranges(skewed, keys, order_by, aggs))


def _aggregate_by_window(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    aggs: Mapping[str, WindowAggregate],
) -> DataFrame:
    window = Window.partitionBy(*keys).orderBy(*order_by)
    preceding_frame = window.rowsBetween(Window.unboundedPreceding, -1)
    full_frame = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return df.withColumns(
        {
            name: agg.aggregate(agg.value).over(
                full_frame if agg.whole_group else preceding_frame
            )
            for name, agg in aggs.items()
        }
    )


def _aggregate_by_ranges(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    aggs: Mapping[str, WindowAggregate],
) -> DataFrame:
    # Row ids let exact duplicates be split across ranges; a retried scan reproduces the same ids.
    # Use several ranges per task so that hash partitioning distributes them evenly.
    num_tasks = get_parallelism(df.sparkSession)
    numbered = df.withColumn(ROW_ID, F.monotonically_increasing_id())
    ranged = numbered.repartitionByRange(4 * num_tasks, *keys, *order_by, ROW_ID)
    ranged = materialize(
        ranged.withColumn(_RANGE_COLUMN, F.spark_partition_id()).drop(ROW_ID)
    )
    range_key = [*keys, _RANGE_COLUMN]

    partials = ranged.groupBy(*range_key).agg(
        *[
            agg.aggregate(agg.value).alias(f"_carried_{name}")
            for name, agg in aggs.items()
        ]
    )
    carry_aggs = {
        f"_carried_{name}": replace(agg, value=f"_carried_{name}")
        for name, agg in aggs.items()
    }
    across_ranges = materialize(
        _aggregate_by_window(partials, keys, [_RANGE_COLUMN], carry_aggs)
    )
    running_aggs = {name: agg for name, agg in aggs.items() if not agg.whole_group}
    within_ranges = _aggregate_by_window(
        ranged.repartition(num_tasks, _RANGE_COLUMN), range_key, order_by, running_aggs
    )
    joined = join_many_to_one(within_ranges, across_ranges, range_key)

    results = {name: F.col(f"_carried_{name}") for name in aggs}
    results |= {
        name: agg.combine(results[name], F.col(name))
        for name, agg in running_aggs.items()
    }
    return joined.withColumns(results).drop(_RANGE_COLUMN, *carry_aggs)


def with_previous(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    value_cols: Sequence[str] = (),
) -> DataFrame:
    """Add a `previous` struct with `order_by` and `value_cols` from the group's prior row, or null."""
    previous = max_before(F.struct(*order_by, *value_cols))
    return with_window_aggregates(materialize(df), keys, order_by, previous=previous)


def as_of_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], time_col: str
) -> DataFrame:
    """Add a `point` struct to each left row: the latest matching right row at or before it, or null.

    Both sides must have the `keys` and `time_col` columns, and `right` must be unique on them.
    The sides are unioned and sorted, which avoids joining each left row to all earlier right rows.
    """
    value_cols = [name for name in right.columns if name not in (*keys, time_col)]
    tagged_right = right.select(
        *keys,
        time_col,
        F.lit(False).alias("_is_probe"),
        F.struct(time_col, *value_cols).alias("_point"),
    )
    combined = left.withColumn("_is_probe", F.lit(True)).unionByName(
        tagged_right, allowMissingColumns=True
    )
    filled = with_window_aggregates(
        materialize(combined), keys, [time_col, "_is_probe"], point=max_before("_point")
    )
    return filled.where("_is_probe").drop("_is_probe", "_point")


def exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    copies: str | None = None,
    **quantiles: Fraction,
) -> DataFrame:
    """Return, per group and quantile q, the value at rank ceil(q * n) of its n non-null values.

    The `value_count` column holds n. Values are counted first, so only a group's distinct values
    are sorted. For pre-aggregated input, `copies` names the frequency column.
    """
    weight = F.sum(copies) if copies else F.count("*")
    counts = (
        df.where(F.isnotnull(value)).groupBy(*keys, value).agg(weight.alias("_copies"))
    )
    ranked = with_window_aggregates(
        materialize(counts),
        keys,
        [value],
        _below=sum_before("_copies"),
        _size=group_sum("_copies"),
    )
    cumulative_count = F.zeroifnull("_below") + F.col("_copies")

    def compute_quantile(probability: Fraction) -> Column:
        reaches_rank = (
            cumulative_count * probability.denominator
            >= F.col("_size") * probability.numerator
        )
        return F.min(F.when(reaches_rank, F.col(value)))

    return ranked.groupBy(*keys).agg(
        F.max("_size").alias("value_count"),
        *[compute_quantile(q).alias(name) for name, q in quantiles.items()],
    )


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], n: int
) -> DataFrame:
    """Return each group's first `n` rows by ascending `order_by`, with a 1-based `position`.

    Spark applies the limit in each task before the shuffle, so skewed groups are reduced map-side.
    """
    position = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("position", position).where(F.col("position") <= n)
