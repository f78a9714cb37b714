"""Tests for the physical plan properties needed to scale to large inputs."""

import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from faremart.operators.keys import DerivedKeys, write_with_surrogate_keys
from faremart.operators.skew import join_many_to_one, join_many_to_many
from faremart.plans.catalog import NAMED_QUERIES
from faremart.plans.quality.audits import find_itinerary_violations
from faremart.plans.quality.upkeep import compact_flights, latest_runs
from faremart.plans.warehouse.load import build_warehouse
from faremart.plans.warehouse.reports import DEFAULT_SCOPE, standard_reports
from faremart.schemas import ITINERARY_KEY
from faremart.sources.scratch import materialize
from faremart.sources.table_set import TableSet
from faremart.sources.tables import read_table
from tests.builders import RUN_TIME, parse_ts, leg, settings, table, write_tables
from tests.comparing import assert_same_rows, rows_of

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
SMALL_TASKS_CONF = {"spark.faremart.taskRows": "100"}


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", ["typed_path_extract"])
def test_response_bodies_are_scanned_and_parsed_once(spark, tiny_dir, name):
    plan = get_executed_plan(NAMED_QUERIES[name](spark, tiny_dir))
    assert plan.count("FileScan") == plan.count("parseJson") == 1
    assert plan.count("from_json") <= 1


def test_itineraries_use_partial_aggregation_one_shuffle_and_no_window(spark, tiny_dir):
    plan = get_executed_plan(NAMED_QUERIES["stg_itineraries"](spark, tiny_dir))
    assert plan.count("Exchange") == 1
    assert "partial_min" in plan
    assert "Window" not in plan


def test_per_search_operations_share_one_shuffle(spark, tiny_dir):
    plan = get_executed_plan(NAMED_QUERIES["route_airline_share"](spark, tiny_dir))
    assert plan.count("Exchange hashpartitioning(search_id") == 1
    assert "(leg_number" in plan.split("Exchange hashpartitioning(search_id")[1]


def test_top_offers_limit_is_applied_before_shuffle(spark, tiny_dir):
    plan = get_executed_plan(NAMED_QUERIES["best_value_per_route"](spark, tiny_dir))
    assert "row_number(), 3, Partial" in plan


@pytest.mark.parametrize(
    "name",
    [
        "route_value_ranking",
        "self_transfer_connections",
        "offer_churn",
        "fact_flight_leg",
    ],
)
def test_no_forced_broadcast_or_cartesian_join(spark, tiny_dir, name):
    with settings(spark, NO_BROADCAST_CONF):
        plan = get_executed_plan(NAMED_QUERIES[name](spark, tiny_dir))
    assert "Broadcast" not in plan
    assert "Cartesian" not in plan


def test_hot_key_is_split_when_joined_to_its_own_aggregate(spark):
    df = spark.range(0, 60_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "id"
    )
    df = materialize(df)
    small_partitions_conf = {
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        "spark.sql.shuffle.partitions": "64",
    }
    with settings(spark, NO_BROADCAST_CONF | small_partitions_conf):
        joined_df = join_many_to_one(df, df.groupBy("key").count(), ["key"])
        totals = joined_df.groupBy("key").agg(F.sum(F.col("id") * F.col("count")))
        totals.collect()
    assert "skew=true" in get_executed_plan(totals)


def test_offer_keys_are_added_to_legs_without_shuffle(spark, tiny_dir):
    flights = read_table(spark, tiny_dir, "flights")
    offers = materialize(flights.select(*ITINERARY_KEY).distinct())
    keyed_df = DerivedKeys(offers, ITINERARY_KEY, taken=spark.range(0)).add_to(flights)
    assert "Exchange" not in get_executed_plan(keyed_df)


def test_report_date_range_is_pushed_down_to_offer_fact_scan(spark, tmp_path):
    flights = [leg("october"), leg("may", departure_datetime=parse_ts("2026-05-01"))]
    zone = write_tables(tmp_path / "zone", flights=flights)
    warehouse = build_warehouse(spark, zone, str(tmp_path / "star"), RUN_TIME)
    for name in ("route_value_ranking", "direct_offers", "lowest_co2_offers"):
        with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
            plan = get_executed_plan(standard_reports(warehouse, DEFAULT_SCOPE)[name])
        assert re.search(
            r"PartitionFilters: \[[^]]*departure_month#\d+ >= 202510", plan
        )
        assert "GreaterThanOrEqual(departure_date_key,20251001)" in plan


def test_list_report_does_not_materialize_out_of_scope_offers(spark, tmp_path):
    flights = [leg("wanted"), *(leg(f"s{n}", route="CDG-DLA") for n in range(50))]
    report = NAMED_QUERIES["route_value_ranking"](
        spark, write_tables(tmp_path, flights=flights)
    )
    assert report.count() == 1
    assert spark.read.parquet(*report.inputFiles()).count() < 10


def test_compaction_is_idempotent(spark, messy_dir, tmp_path):
    compacted_df = compact_flights(spark, messy_dir, str(tmp_path / "once"))
    recompacted_df = compact_flights(
        spark, str(tmp_path / "once"), str(tmp_path / "twice")
    )
    assert_same_rows(rows_of(recompacted_df), rows_of(compacted_df))
    assert (
        len(compacted_df.inputFiles())
        == compacted_df.select("arrival_city").distinct().count()
    )


def test_compaction_shuffles_once_and_splits_only_large_partitions(
    spark, tmp_path, any_group_size
):
    latest_legs = [
        leg(f"s{n}", search_timestamp=parse_ts("2025-07-02")) for n in range(400)
    ]
    latest_legs += [leg(None, f"t{n}", route="CDG-DLA") for n in range(30)]
    zone = write_tables(
        tmp_path / "zone", flights=[leg("s0", price=1), *latest_legs, *latest_legs]
    )
    with settings(
        spark, SMALL_TASKS_CONF | {"spark.sql.autoBroadcastJoinThreshold": "1"}
    ):
        plan = get_executed_plan(latest_runs(read_table(spark, zone, "flights")))
        compacted_df = compact_flights(spark, zone, str(tmp_path / "compacted"))

    assert plan.count("- Exchange") == 1
    expected_df = table(spark, "flights", latest_legs)
    assert_same_rows(rows_of(compacted_df, *expected_df.columns), rows_of(expected_df))
    assert sum("arrival_city=DLA" in path for path in compacted_df.inputFiles()) == 1
    assert max(rows_of(compacted_df.groupBy(F.input_file_name()).count(), "count")) <= (
        100,
    )


def test_join_parallelism_scales_with_output_during_incremental_key_assignment(
    spark, tmp_path
):
    left, right = (
        spark.range(8000).selectExpr("id % 800 AS key", f"id AS {n}") for n in "ab"
    )
    tables = TableSet(spark, str(tmp_path))
    tables.notes["highest_number"] = 7

    def write(df):
        return materialize(df.withColumn("task", F.spark_partition_id()))

    with settings(spark, SMALL_TASKS_CONF):
        pairs = write_with_surrogate_keys(
            tables, join_many_to_many(left, right, "key"), "number", write
        )
    assert (
        pairs.where("number > 7").select("number").distinct().count()
        == pairs.count()
        == 80_000
    )
    assert max(rows_of(pairs.groupBy("task").count(), "count")) <= (2500,)


@pytest.mark.parametrize("searches", [500, 2000])
def test_audit_partition_size_stays_bounded_as_input_grows(spark, searches):
    legs = [leg(f"s{n}", total_itinerary_duration=1) for n in range(searches)]
    with settings(spark, SMALL_TASKS_CONF):
        violations = find_itinerary_violations(
            table(spark, "flights", legs), table(spark, "layovers", [])
        )
        partition_sizes = Counter(rows_of(violations.select(F.spark_partition_id())))
    assert partition_sizes.total() == searches
    assert max(partition_sizes.values()) <= 100
