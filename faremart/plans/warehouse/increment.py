"""Incremental loading: detect new rows in a cleansed zone and replace the affected facts.

Every load maintains a ledger of cleansed row counts per search and cleansing date. A search is
fully reloaded if its counts in the ledger differ from those in the zone.
"""

from datetime import date, datetime
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from faremart.functions.times import parse_folder_date
from faremart.operators.skew import join_many_to_one
from faremart.plans.warehouse.facts import OFFER_KEY
from faremart.plans.warehouse.load import LEDGER, WarehouseLoad, refresh_warehouse
from faremart.plans.warehouse.staging import (
    RUN_MONTH,
    STAGED_TABLES,
    LOAD_UNIT,
    Staging,
    load_unit,
)
from faremart.plans.warehouse.star import FACTS, Star
from faremart.session import run_concurrently, shared
from faremart.sources.scratch import materialize, scratch_scope
from faremart.sources.table_set import TableSet, collect_distinct_values

_OFFERS, *_OTHER_FACTS = FACTS


def extend_warehouse(
    spark: SparkSession,
    cleansed: str,
    warehouse: str,
    load_time: datetime,
    since: date | None = None,
) -> Star:
    """Incrementally load searches with new rows, checking only runs from `since` onward if given.

    Dimensions, fact rows and reports match those of a full refresh, but only the date partitions
    of the affected searches are read, and only month partitions with stale facts are rewritten.
    All other facts keep the dimension keys they were loaded with.
    """
    tables = TableSet(spark, warehouse)
    zone = Staging.over(spark, cleansed)
    if LEDGER not in tables:
        return refresh_warehouse(spark, cleansed, warehouse, load_time)
    ledger_df = tables.read(LEDGER)
    is_recent = parse_folder_date("date") >= since if since else F.lit(True)
    changed_days = _changed_days(zone.where(is_recent), ledger_df.where(is_recent))
    if not changed_days:
        return Star(tables)

    with scratch_scope(spark):
        is_changed_day = F.col("date").isin(changed_days)
        changes_df = materialize(
            _row_count_differences(
                zone.where(is_changed_day).ledger(), ledger_df.where(is_changed_day)
            )
        )
        affected_units_df = materialize(changes_df.select(LOAD_UNIT).distinct())
        loaded_partitions_df = join_many_to_one(
            ledger_df, affected_units_df, [LOAD_UNIT], "semi"
        ).select("date", RUN_MONTH)
        loaded_partitions_df = materialize(loaded_partitions_df.distinct())
        _delete_affected_facts(
            tables,
            affected_units_df,
            F.col(RUN_MONTH).isin(
                collect_distinct_values(loaded_partitions_df, RUN_MONTH)
            ),
        )

        pruned_zone = zone.where(
            is_changed_day
            | F.col("date").isin(collect_distinct_values(loaded_partitions_df, "date"))
        )
        staging = Staging(
            shared(
                lambda name: materialize(
                    _filter_affected_rows(affected_units_df, pruned_zone.table(name))
                )
            )
        )
        return WarehouseLoad(
            staging, tables, load_time, ledger_changes=changes_df
        ).run()


def _changed_days(zone: Staging, ledger_df: DataFrame) -> list[str]:
    """Return dates whose row counts differ from the ledger. The zone scan reads only file footers."""
    dates_df = reduce(
        DataFrame.union, [zone.table(name).select("date") for name in STAGED_TABLES]
    )
    return collect_distinct_values(
        _row_count_differences(dates_df.withColumn("rows", F.lit(1)), ledger_df), "date"
    )


def _row_count_differences(counts_df: DataFrame, ledger_df: DataFrame) -> DataFrame:
    key_cols = counts_df.drop("rows").columns
    signed_counts_df = counts_df.unionByName(
        ledger_df.selectExpr(*key_cols, "-rows AS rows")
    )
    return (
        signed_counts_df.groupBy(*key_cols)
        .agg(F.sum("rows").alias("rows"))
        .where("rows != 0")
    )


def _filter_affected_rows(affected_units_df: DataFrame, df: DataFrame) -> DataFrame:
    return join_many_to_one(
        df.withColumn(LOAD_UNIT, load_unit(df)), affected_units_df, [LOAD_UNIT], "semi"
    ).drop(LOAD_UNIT)


def _delete_affected_facts(
    tables: TableSet, affected_units_df: DataFrame, run_month_filter: Column
) -> None:
    """Delete the facts of the affected searches by rewriting the partitions that contain them."""
    stale_keys_df = materialize(
        _filter_affected_rows(affected_units_df, tables.read(_OFFERS)).select(OFFER_KEY)
    )

    def delete_stale_rows(name: str) -> None:
        fact_df = tables.read(name)
        partition_col = tables.partition_column(name)
        candidates_df = (
            fact_df.where(run_month_filter) if name in _OTHER_FACTS else fact_df
        )
        if months := collect_distinct_values(
            candidates_df.join(stale_keys_df, OFFER_KEY, "semi"), partition_col
        ):
            retained_df = join_many_to_one(
                fact_df.where(F.col(partition_col).isin(months)),
                stale_keys_df,
                [OFFER_KEY],
                "anti",
            )
            tables.replace_partitions(name, retained_df, partition_col, months)

    run_concurrently(
        tables.spark, {name: partial(delete_stale_rows, name) for name in FACTS}
    )
