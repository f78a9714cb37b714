"""Live tables partitioned by week. Each batch reads and rewrites only the affected partitions."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from faremart.functions.times import date_key
from faremart.sources.table_set import TableSet, collect_distinct_values

WEEK = "week"


def week_of(timestamp: Column | str) -> Column:
    """Return the Monday of the timestamp's week as yyyyMMdd, or 0 if the timestamp is null."""
    return F.zeroifnull(date_key(F.trunc(F.to_date(timestamp), "week")))


def read_weekly(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the published rows of a live table, without the `week` partition column."""
    return TableSet(spark, folder).read(name).drop(WEEK)


class AffectedWeeks:
    """A batch with a `week` column, and the stored table partitions that it affects.

    The batch is read more than once, so it should be materialized first.
    """

    def __init__(self, tables: TableSet, batch: DataFrame) -> None:
        self._tables = tables
        self._batch = batch
        self._weeks = collect_distinct_values(self._batch, WEEK)

    def with_stored(self, name: str) -> DataFrame:
        """Union the batch with the table's existing rows in the affected partitions."""
        if name not in self._tables:
            return self._batch
        stored_df = self._tables.read(name, self._weeks)
        return self._batch.unionByName(stored_df, allowMissingColumns=True)

    def replace(self, name: str, df: DataFrame, *, arranged: bool = False) -> DataFrame:
        """Replace the table's affected partitions with `df` and return a scan of the written rows.

        Rows are rebalanced by week first. Set `arranged` if they are already partitioned that way.
        """
        df = df if arranged else df.hint("rebalance", WEEK)
        return self._tables.replace_partitions(name, df, WEEK, self._weeks)
