"""Aggregate rows and repartition them for a partitioned write in a single shuffle."""

from collections.abc import Mapping, Sequence
from math import ceil

import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from faremart.operators.skew import (
    join_many_to_one,
    split_skewed_groups,
    get_rows_per_task,
    estimate_task_count,
)
from faremart.sources.scratch import materialize


def merge_by_partition(
    df: DataFrame, folder: str, cluster_keys: Sequence[str], **values: Column
) -> DataFrame:
    """Apply the aggregates in `values`, grouping by all other columns; deduplicate if it is empty.

    The result is ready for a write partitioned by the column `folder`. Output partitions are packed
    in order into tasks sized by `get_rows_per_task`; only partitions larger than that are split.
    Rows with the same `cluster_keys` stay co-located, so they compress well.

    Skewed `cluster_keys` groups are pre-aggregated and then redistributed, so the aggregates must
    also accept their own partial results. `df` is read more than once and should be a scan.
    """
    spark = df.sparkSession
    partition_sizes = (
        df.groupBy(folder).agg(F.count("*").alias("_size")).toArrow().sort_by(folder)
    )
    if not partition_sizes.num_rows:
        return _merged(df, values)
    end_offsets = pc.cumulative_sum(partition_sizes["_size"])
    total_rows = end_offsets[-1].as_py()
    num_tasks = estimate_task_count(spark, total_rows)

    non_skewed, skewed = split_skewed_groups(df, cluster_keys, num_tasks)
    hashed = non_skewed.withColumn("_hash", F.xxhash64(*cluster_keys))
    if skewed is not None:
        skewed = materialize(_merged(skewed, values))
        group_keys = [name for name in df.columns if name not in values]
        hashed = hashed.unionByName(skewed.withColumn("_hash", F.xxhash64(*group_keys)))

    partition_ranges = spark.createDataFrame(
        partition_sizes.append_column("_end", end_offsets)
    )
    offset = F.when(
        F.col("_size") > get_rows_per_task(spark), F.pmod("_hash", "_size")
    ).otherwise(0)
    task_id = (F.col("_end") - F.col("_size") + offset) / ceil(total_rows / num_tasks)
    assigned = join_many_to_one(hashed, F.broadcast(partition_ranges), [folder])
    assigned = assigned.select(*df.columns, task_id.cast("int").alias("_task"))
    return _merged(assigned.repartitionById(num_tasks, "_task"), values).select(
        df.columns
    )


def _merged(df: DataFrame, values: Mapping[str, Column]) -> DataFrame:
    group_keys = [name for name in df.columns if name not in values]
    if values:
        return df.groupBy(*group_keys).agg(
            *[aggregate.alias(name) for name, aggregate in values.items()]
        )
    # Sort-based deduplication holds each row once; `distinct` would hold it in two hash tables.
    row_number = F.row_number().over(Window.partitionBy(*group_keys).orderBy(F.lit(0)))
    return df.withColumn("_copy", row_number).where("_copy = 1").drop("_copy")
