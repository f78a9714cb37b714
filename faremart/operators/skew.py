"""Data skew detection and skew-tolerant joins."""

from collections.abc import Callable, Sequence
from functools import reduce
from math import ceil
from operator import and_

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from faremart.sources.scratch import materialize

# Row count above which a group is split across several tasks. Does not affect results.
# Defaults to the average number of rows per task, but at least MIN_SKEW_THRESHOLD.
SKEW_THRESHOLD_SETTING = "spark.faremart.crowdedGroupRows"
MIN_SKEW_THRESHOLD = 20_000
# Target number of rows for a task to sort or aggregate in memory. Does not affect results.
TASK_ROWS_SETTING = "spark.faremart.taskRows"
DEFAULT_TASK_ROWS = 250_000
ROW_ID = "_row_id"

# Joined pairs are narrow: roughly this many use as much memory as one row of a wide table.
_PAIRS_PER_ROW = 10


def get_skew_threshold(spark: SparkSession, avg_rows_per_task: int = 0) -> int:
    """Return the row count above which a group is considered skewed."""
    return int(
        spark.conf.get(SKEW_THRESHOLD_SETTING, None)
        or max(MIN_SKEW_THRESHOLD, avg_rows_per_task)
    )


def get_rows_per_task(spark: SparkSession) -> int:
    """Return the target number of rows per task."""
    return int(spark.conf.get(TASK_ROWS_SETTING, None) or DEFAULT_TASK_ROWS)


def estimate_task_count(spark: SparkSession, row_count: int) -> int:
    """Return a task count that uses all cores and keeps task size within `get_rows_per_task`."""
    return max(
        spark.sparkContext.defaultParallelism,
        ceil(row_count / get_rows_per_task(spark)),
    )


def split_skewed_groups(
    df: DataFrame, keys: Sequence[str], num_tasks: int | None = None
) -> tuple[DataFrame, DataFrame | None]:
    """Split `df` into non-skewed and skewed groups; the latter is None if there is no skew.

    Groups are counted by key hash, so only a few bytes per group are shuffled. Fewer than
    `num_tasks` groups can exceed the average rows per task, so at most that many are collected.
    `df` is read more than once and should be a scan.
    """
    spark = df.sparkSession
    key_hash = F.xxhash64(*keys)
    observation = Observation()
    num_tasks = num_tasks or get_parallelism(spark)
    largest_groups = (
        df.groupBy(key_hash)
        .count()
        .observe(observation, F.sum("count").alias("rows"))
        .where(F.col("count") > get_skew_threshold(spark))
        .orderBy(F.desc("count"))
        .take(num_tasks)
    )
    threshold = get_skew_threshold(
        spark, observation.get["rows"] // num_tasks if largest_groups else 0
    )
    skewed_hashes = [
        group_hash for group_hash, size in largest_groups if size > threshold
    ]
    if not skewed_hashes:
        return df, None
    return df.where(~key_hash.isin(skewed_hashes)), df.where(
        key_hash.isin(skewed_hashes)
    )


def apply_within_groups(
    df: DataFrame, keys: Sequence[str], transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply `transform`, whose steps each group by `keys` and other columns, with a single shuffle.

    The task count scales with the row count, so memory per task doesn't grow with the input.
    Skewed groups are instead partially aggregated and reshuffled at each step to distribute them.
    `df` is read more than once and should be a scan.
    """
    num_tasks = estimate_task_count(df.sparkSession, df.count())
    non_skewed, skewed = split_skewed_groups(df, keys, num_tasks)
    result = transform(non_skewed.repartition(num_tasks, *keys))
    return result if skewed is None else result.unionByName(transform(skewed))


def _with_row_ids(df: DataFrame) -> DataFrame:
    """Add row ids to distinguish duplicates, materialized to stay stable across task retries."""
    return materialize(df.withColumn(ROW_ID, F.monotonically_increasing_id()))


def join_many_to_one(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join `df` to a lookup table with one row per join key, using null-safe equality.

    Adaptive query execution (AQE) splits a skewed join only if both sides come directly from a
    shuffle, which isn't true of a table just grouped by the join keys. A null-safe join partitions
    by its own expressions, so it always qualifies. Small tables are auto-broadcast as usual;
    `materialize` one that is much smaller than its source so that Spark knows its size in time.
    """
    renamed = {key: f"_{key}_of_table" for key in keys}
    join_condition = reduce(
        and_, [F.equal_null(key, alias) for key, alias in renamed.items()]
    )
    return df.join(lookup.withColumnsRenamed(renamed), join_condition, how).drop(
        *renamed.values()
    )


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Broadcast a narrow, materialized table if it has at most `get_rows_per_task` rows.

    No hint is added when automatic broadcast joins are disabled.
    """
    spark = df.sparkSession
    broadcast_enabled = not spark.conf.get(
        "spark.sql.autoBroadcastJoinThreshold"
    ).startswith("-")
    return (
        F.broadcast(df)
        if broadcast_enabled and df.count() <= get_rows_per_task(spark)
        else df
    )


def join_many_to_many(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Inner join with evenly distributed output, even if a join key is skewed on both sides.

    AQE detects skew from input bytes, so it misses keys whose output explodes. Such keys are
    salted here on a two-dimensional grid, where each pair of rows matches in exactly one cell.
    The task count scales with the output size, so each task can sort its pairs in memory.
    Both sides are read more than once and should be scans.
    """
    spark = left.sparkSession
    rows_per_salt = max(get_skew_threshold(spark) // 10, 1)
    tagged_keys = left.select(key, F.lit(True).alias("_is_left")).union(
        right.select(key, F.lit(False))
    )
    left_count = F.count_if("_is_left")
    right_count = F.count_if(~F.col("_is_left"))
    salt_counts = (
        tagged_keys.dropna(subset=key)
        .groupBy(key)
        .agg(
            F.ceil(left_count / rows_per_salt).alias("_height"),
            F.ceil(right_count / rows_per_salt).alias("_width"),
            (left_count * right_count).alias("_pairs"),
        )
    )
    is_skewed = F.expr("_height > 1 OR _width > 1")
    num_pairs, num_skewed_keys = salt_counts.agg(
        F.zeroifnull(F.sum("_pairs")), F.count_if(is_skewed)
    ).first()
    num_tasks = max(
        get_parallelism(spark), estimate_task_count(spark, num_pairs // _PAIRS_PER_ROW)
    )
    if not num_skewed_keys:
        return _repartition_and_join(left, right, [key], num_tasks)

    salt_counts = materialize(salt_counts.where(is_skewed).drop("_pairs"))
    non_skewed_sides = [side.join(salt_counts, key, "anti") for side in (left, right)]
    unsalted_join = _repartition_and_join(*non_skewed_sides, [key], num_tasks)
    salt_counts = salt_counts.where("_height > 0 AND _width > 0")
    salted_left = _with_row_ids(left.join(salt_counts, key)).select(
        *left.columns,
        _assign_salt("_height").alias("_row"),
        _explode_salts("_width").alias("_column"),
    )
    salted_right = _with_row_ids(right.join(salt_counts, key)).select(
        *right.columns,
        _explode_salts("_height").alias("_row"),
        _assign_salt("_width").alias("_column"),
    )
    salted_join = _repartition_and_join(
        salted_left, salted_right, [key, "_row", "_column"], num_tasks
    )
    return unsalted_join.unionByName(salted_join.drop("_row", "_column"))


def _repartition_and_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], num_tasks: int
) -> DataFrame:
    """Inner join with an explicit partition count, since the output is far larger than the input."""
    left, right = (side.repartition(num_tasks, *keys) for side in (left, right))
    return left.join(right.hint("merge"), list(keys))


def _assign_salt(salt_count_col: str) -> Column:
    return F.pmod(F.xxhash64(ROW_ID), salt_count_col)


def _explode_salts(salt_count_col: str) -> Column:
    return F.explode(F.sequence(F.lit(0), F.col(salt_count_col) - 1))


def get_parallelism(spark: SparkSession) -> int:
    """Return the number of tasks needed to fully utilize the cluster."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(shuffle_partitions, spark.sparkContext.defaultParallelism)
