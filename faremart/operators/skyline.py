"""Per-group Pareto front (skyline) over three measures, without pairwise row comparisons."""

from bisect import bisect_left, bisect_right
from collections.abc import Iterator, Sequence
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faremart.operators.ordered import with_window_aggregates, min_before
from faremart.operators.skew import join_many_to_one, split_skewed_groups
from faremart.sources.scratch import materialize

Measures = tuple[str, str, str]


def pareto_front(df: DataFrame, keys: Sequence[str], measures: Measures) -> DataFrame:
    """Return the non-dominated rows of each group.

    A row dominates another if it is lower in at least one measure and higher in none. Measures
    must be non-null, and the second must be a non-negative integer. Each partition first prunes
    its locally dominated points, so little more than the fronts is shuffled. `df` is read twice
    and should be a scan.
    """
    candidates = materialize(
        _local_pareto_front(df.select(*keys, *measures), keys, measures)
    )
    non_skewed, skewed = split_skewed_groups(candidates, keys)
    front = _local_pareto_front(non_skewed.repartition(*keys), keys, measures)
    if skewed is not None:
        front = front.unionByName(_front_by_halving(skewed, keys, measures))
    return join_many_to_one(df, front, [*keys, *measures], "left_semi")


def _local_pareto_front(
    points: DataFrame, keys: Sequence[str], measures: Measures
) -> DataFrame:
    """Return each group's distinct non-dominated points within each partition."""
    sweep = partial(_sweep_batches, list(keys), measures[1], measures[2])
    return points.sortWithinPartitions(*keys, *measures).mapInArrow(
        sweep, points.schema
    )


def _sweep_batches(
    keys: list[str], second: str, third: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Drop dominated points from sorted batches, tracking the running 2D front of (second, third)."""
    current_key, front_xs, front_ys = None, [], []
    for batch in batches:
        keep_mask = []
        points = batch.select([second, third, *keys]).to_pandas(
            integer_object_nulls=True
        )
        columns = [points[name].tolist() for name in points]
        for x, y, *key in zip(*columns, strict=True):
            if key != current_key:
                current_key, front_xs, front_ys = key, [], []
            index = bisect_right(front_xs, x)
            keep_mask.append(index == 0 or front_ys[index - 1] > y)
            if keep_mask[-1]:
                start = end = bisect_left(front_xs, x)
                while end < len(front_ys) and front_ys[end] >= y:
                    end += 1
                front_xs[start:end], front_ys[start:end] = [x], [y]
        yield batch.filter(pa.array(keep_mask, pa.bool_()))


def _front_by_halving(
    points: DataFrame, keys: Sequence[str], measures: Measures
) -> DataFrame:
    """Compute the Pareto front by divide and conquer, for groups too large for one task.

    The range of the second measure is bisected recursively. Two points are either equal in that
    measure or fall into opposite halves of exactly one cell, where only the lower half can
    dominate the upper. This reduces the dominance check to a running minimum of the third
    measure, ordered by the first.
    """
    _, second, third = measures
    points = materialize(points.distinct())
    depth = points.agg(F.max(second)).first()[0].bit_length()
    exploded = points.withColumn(
        "_level", F.explode(F.sequence(F.lit(0), F.lit(depth)))
    )
    exploded = exploded.withColumn("_cell", F.expr(f"shiftright(`{second}`, _level)"))

    level = F.col("_level")
    in_upper_half = F.when(level > 0, F.getbit(second, level - 1) == 1)
    can_dominate = (level == 0) | ~in_upper_half
    can_be_dominated = (level == 0) | in_upper_half
    running_min = min_before(F.when(can_dominate, F.col(third)))
    aggregated = with_window_aggregates(
        exploded, [*keys, "_level", "_cell"], measures, _best=running_min
    )

    dominated_count = F.count_if(can_be_dominated & (F.col("_best") <= F.col(third)))
    counts = aggregated.groupBy(*keys, *measures).agg(dominated_count.alias("_defeats"))
    return counts.where("_defeats = 0").drop("_defeats")
