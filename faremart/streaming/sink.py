"""Streaming sinks that apply each micro-batch to stored tables exactly once."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from functools import partial
from threading import Lock

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from faremart.operators.folders import merge_by_partition
from faremart.operators.keys import write_with_surrogate_keys
from faremart.operators.skew import join_many_to_one, broadcast_if_small
from faremart.sources import files
from faremart.sources.scratch import materialize, scratch_scope
from faremart.sources.table_set import TableSet
from faremart.streaming.weeks import WEEK, AffectedWeeks, week_of

# Every batch adds a part to a table. Compacting at this threshold limits read overhead.
MAX_PARTS = 24

_SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"
_start_lock = Lock()


def for_each_batch(
    stream_df: DataFrame,
    checkpoint: str,
    process_batch: Callable[[DataFrame, int], None],
    interval: str | None,
) -> StreamingQuery:
    """Start a query that triggers every `interval`, or, if unset, stops once it has caught up.

    In update mode, an aggregated stream emits only the groups that changed in each batch.
    """
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        stream_df.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(process_batch)
        .trigger(**trigger)
        .start()
    )


def query_id(spark: SparkSession, checkpoint: str) -> str:
    """Return a started query's ID, which is stable across restarts. Batch IDs are scoped to it."""
    return files.read_record(spark, files.join(checkpoint, "metadata"))["id"]


def start_table_sink(
    stream_df: DataFrame,
    folder: str,
    update_tables: Callable[[TableSet, DataFrame], object],
    interval: str | None = None,
) -> StreamingQuery:
    """Write each batch to the tables in `folder` using `update_tables`, then publish them.

    The batch ID is committed atomically with the tables. A batch that Spark replays after a crash
    was therefore either never committed, or is detected and skipped.
    """
    checkpoint = files.join(folder, "checkpoint")

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        tables = TableSet(spark, folder)
        current_query_id = query_id(spark, checkpoint)
        if tables.notes.get("query_id", current_query_id) != current_query_id:
            raise ValueError(f"The tables in {folder} belong to another checkpoint")
        if batch_id > tables.notes.get("batch_id", -1):
            with scratch_scope(spark):
                update_tables(tables, batch)
            tables.publish(query_id=current_query_id, batch_id=batch_id)
        else:
            # Aggregation state only advances if the batch is evaluated, so force a no-op write.
            batch.write.format("noop").mode("append").save()

    return for_each_batch(stream_df, checkpoint, process_batch, interval)


def append_batch(tables: TableSet, name: str, df: DataFrame) -> DataFrame:
    """Add a batch to an append-only table and return a scan of the appended rows."""
    _compact_parts(tables, name, lambda parts_df: parts_df)
    return tables.append(name, df)


def _compact_parts(
    tables: TableSet, name: str, merge: Callable[[DataFrame], DataFrame]
) -> None:
    """Compact the newer half of a table's parts once their number reaches `MAX_PARTS`.

    An older part is included only if it is no larger than the newer ones combined, so small batches
    don't cause a large table to be rewritten.
    """
    row_counts = [part.rows for part in reversed(tables.parts(name))]
    if len(row_counts) >= MAX_PARTS:
        num_parts = len(row_counts) // 2 + 1
        while num_parts < len(row_counts) and row_counts[num_parts] <= sum(
            row_counts[:num_parts]
        ):
            num_parts += 1
        tables.rewrite(name, num_parts, merge)


@dataclass(frozen=True)
class KeyedTable:
    """A stored table with one row per key, partitioned by the week of the `dated_by` column.

    If that column is not part of the key, rows sharing a value of the key column `settled_per` stay
    in the partition first assigned to that value, which is recorded in a narrow index table.

    An upsert overwrites a column's value, unless `combined` specifies an aggregate to merge it with
    the stored value. If `surrogate_key` is set, each row also gets a unique, stable numeric ID.
    """

    name: str
    keys: tuple[str, ...]
    dated_by: str
    settled_per: str | None = None
    combined: Mapping[str, Callable[[str], Column]] = field(default_factory=dict)
    surrogate_key: str | None = None

    def upsert(
        self, tables: TableSet, updates_df: DataFrame
    ) -> tuple[AffectedWeeks, DataFrame]:
        """Upsert rows, at most one per key, and return the affected weeks and all their rows."""
        updates_df = self._placed(tables, updates_df)
        aggregates = dict(self.combined)
        if self.surrogate_key:
            updates_df = updates_df.withColumn(
                self.surrogate_key, F.lit(None).cast("bigint")
            )
            aggregates[self.surrogate_key] = F.min
        weeks = AffectedWeeks(tables, updates_df.withColumn("is_change", F.lit(True)))

        def get_latest_value(name: str) -> Column:
            return F.max_by(name, F.isnotnull("is_change"))

        value_columns = updates_df.drop(*self.keys, WEEK).columns
        agg_exprs = {
            name: aggregates.get(name, get_latest_value)(name) for name in value_columns
        }
        cluster_keys = [self.settled_per] if self.settled_per else self.keys
        merged_df = merge_by_partition(
            weeks.with_stored(self.name),
            WEEK,
            cluster_keys,
            **agg_exprs,
            is_change=F.max("is_change"),
        ).select(updates_df.columns)
        write = partial(weeks.replace, self.name, arranged=True)
        if self.surrogate_key:
            # No shuffle follows key assignment, so a retried task can't duplicate another's keys.
            return weeks, write_with_surrogate_keys(
                tables, merged_df, self.surrogate_key, write
            )
        return weeks, write(merged_df)

    def _placed(self, tables: TableSet, updates_df: DataFrame) -> DataFrame:
        """Materialize the updates and add each row's existing or new `week` partition value."""
        updates_df = materialize(updates_df)
        event_week = week_of(self.dated_by)
        if not self.settled_per:
            return updates_df.withColumn(WEEK, event_week)
        index_table = f"{self.name}_weeks"
        join_keys = [self.settled_per]
        week_ranges_df = materialize(
            updates_df.groupBy(*join_keys).agg(
                F.min(event_week).alias("first"), F.max(event_week).alias("last")
            )
        )
        first_weeks_df = week_ranges_df.select(*join_keys, F.col("first").alias(WEEK))
        if index_table in tables:
            existing_df = materialize(
                join_many_to_one(
                    tables.read(index_table),
                    week_ranges_df.select(*join_keys),
                    join_keys,
                    "semi",
                )
            )
            new_df = append_batch(
                tables,
                index_table,
                join_many_to_one(
                    first_weeks_df, existing_df.select(*join_keys), join_keys, "anti"
                ),
            )
            assigned_weeks_df = existing_df.unionByName(new_df)
        else:
            assigned_weeks_df = append_batch(tables, index_table, first_weeks_df)
        # Most rows are stored in their event week. Join only the overrides to avoid a shuffle.
        overrides_df = join_many_to_one(
            week_ranges_df, assigned_weeks_df, join_keys
        ).where(f"first != {WEEK} OR last != {WEEK}")
        overrides_df = broadcast_if_small(
            materialize(overrides_df.select(*join_keys, WEEK))
        )
        return join_many_to_one(updates_df, overrides_df, join_keys, "left").withColumn(
            WEEK, F.coalesce(WEEK, event_week)
        )


def start_aggregation_sink(
    aggregated_df: DataFrame,
    folder: str,
    table: KeyedTable,
    interval: str | None = None,
) -> StreamingQuery:
    """Upsert the results of a streaming aggregation into a table.

    The state store is capped at one partition per core. By default Spark uses the session's shuffle
    partitions, which are sized for large batch jobs, and writes files for each in every batch.
    A query copies its configuration at startup, so the session setting is restored immediately.
    """
    spark = aggregated_df.sparkSession
    with _start_lock:
        original_partitions = int(spark.conf.get(_SHUFFLE_PARTITIONS))
        spark.conf.set(
            _SHUFFLE_PARTITIONS,
            min(original_partitions, spark.sparkContext.defaultParallelism),
        )
        try:
            return start_table_sink(aggregated_df, folder, table.upsert, interval)
        finally:
            spark.conf.set(_SHUFFLE_PARTITIONS, original_partitions)
