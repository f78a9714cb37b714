"""Test the streaming jobs with simulated late-arriving data, restarts and failures."""

from decimal import Decimal
from functools import partial
from itertools import count
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from faremart.plans.warehouse import staging
from faremart.sources.table_set import TableSet
from faremart.sources.tables import read_table, stream_table
from faremart.streaming import answers as answer_jobs
from faremart.streaming import fares, offers, sink
from faremart.streaming.catalog import LIVE_TABLES
from tests.builders import (
    build_raw_answers,
    parse_ts,
    build_search_document,
    leg,
    request,
    settings,
    table,
    write_table,
)
from tests.comparing import assert_same_rows, rows_of


class StreamingJobRunner:
    """Run a streaming job, restarting it for each batch of input files."""

    def __init__(self, spark, root, start, *tables):
        self.spark = spark
        self.start = start
        self.folder = str(root / "output")
        self.inboxes = {name: root / name for name in tables}
        self.file_numbers = count()
        for input_dir in self.inboxes.values():
            input_dir.mkdir()

    def deliver(self, **rows_by_table):
        for name, rows in rows_by_table.items():
            write_table(
                self.inboxes[name] / f"{next(self.file_numbers)}.parquet", name, rows
            )
        streams = [
            stream_table(self.spark, str(path), name)
            for name, path in self.inboxes.items()
        ]
        self.start(*streams, self.folder).awaitTermination()

    def rows(self, read_fn, *columns):
        return rows_of(read_fn(self.spark, self.folder), *columns)


@pytest.fixture
def job(spark, tmp_path):
    return partial(StreamingJobRunner, spark, tmp_path)


def build_price_quote(day, price, **overrides):
    return leg(
        price=price, search_timestamp=parse_ts(f"2025-07-{day:02d}"), **overrides
    )


def test_offer_load_merges_late_legs_and_preserves_keys_across_compaction(
    spark, job, monkeypatch
):
    monkeypatch.setattr(sink, "MAX_PARTS", 2)
    batches = [
        [leg("s1", number=1, route="HUB-NSI"), leg(None, None)],
        [leg("s2"), leg("s1", route="CDG-HUB", price=300)],
        [],
        [leg(None, None), leg("s2"), leg("s3")],
    ]
    runner, keys, ingested_legs = job(offers.start_offer_load, "flights"), set(), []
    for batch in batches:
        runner.deliver(flights=batch)
        ingested_legs += batch
        rows = runner.rows(offers.read_offers)
        expected_df = staging.itineraries(table(spark, "flights", ingested_legs))
        assert_same_rows([row[1:] for row in rows], rows_of(expected_df))
        assert keys <= {row[:3] for row in rows}
        keys = {row[:3] for row in rows}
        assert TableSet(spark, runner.folder).row_count("offers") == len(rows)
    assert len({key for key, *_ in keys}) == 4
    assert len(TableSet(spark, runner.folder).parts("offers")) <= 2


def test_small_batches_are_compacted_without_rewriting_large_part(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(sink, "MAX_PARTS", 4)
    tables = TableSet(spark, str(tmp_path))
    sink.append_batch(tables, "numbers", spark.range(100))
    [large_part] = tables.parts("numbers")
    for number in range(100, 108):
        sink.append_batch(tables, "numbers", spark.range(number, number + 1))
    assert tables.parts("numbers")[0] == large_part
    assert len(tables.parts("numbers")) <= 4
    assert sorted(rows_of(tables.read("numbers"))) == [
        (number,) for number in range(108)
    ]


@pytest.mark.parametrize(
    ("name", "column", "expected"),
    [("offers", "stops_count", [(2,)]), ("fare_windows", "quotes", [(3,)] * 4)],
)
@pytest.mark.parametrize(
    "published", [False, True], ids=["before publishing", "after publishing"]
)
def test_failed_batch_is_applied_exactly_once(
    job, monkeypatch, published, name, column, expected
):
    runner = job(LIVE_TABLES[name].start, "flights")
    original_publish = TableSet.publish

    def failing_publish(tables, **metadata):
        if published:
            original_publish(tables, **metadata)
        raise OSError("power cut")

    runner.deliver(flights=[leg()])
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(TableSet, "publish", failing_publish)
        runner.deliver(flights=[leg()])
    runner.deliver(flights=[leg()])
    assert runner.rows(LIVE_TABLES[name].read, column) == expected


def test_checkpoint_mismatch_fails_job_instead_of_skipping_batches(spark, job):
    runner = job(fares.start_fare_board, "flights")
    TableSet(spark, runner.folder).publish(query_id="an earlier query", batch_id=7)
    with pytest.raises(StreamingQueryException, match="another checkpoint"):
        runner.deliver(flights=[leg()])


def test_search_dedup_keeps_earliest_answer_when_it_arrives_late(job):
    runner = job(answer_jobs.start_search_dedup, "raw_answers")
    earliest_body = build_search_document(best_flights=[])
    runner.deliver(
        raw_answers=build_raw_answers(
            build_search_document(),
            build_search_document(),
            build_search_document(search=None),
            "{",
        )
    )
    runner.deliver(
        raw_answers=build_raw_answers(
            earliest_body, first_id=9, fetched_at=parse_ts("2025-09-01")
        )
    )

    assert runner.rows(answer_jobs.read_searches) == [
        ("s1", 9, parse_ts("2025-09-01"), "NSI", 0, 3)
    ]
    assert runner.rows(answer_jobs.read_kept_answers, "body") == [(earliest_body,)]
    quarantined = runner.rows(
        answer_jobs.read_quarantined_answers, "fetch_id", "verdict"
    )
    assert_same_rows(quarantined, [(3, "no_search_id"), (4, "malformed")])


def test_fetch_monitor_counts_distinct_routes_across_batches_without_state_store(job):
    runner = job(answer_jobs.start_fetch_monitor, "raw_answers")
    on_time, late = (
        build_search_document(
            search_metadata={"created_at": f"2025-10-01 {created_time} UTC"},
            best_flights=None,
        )
        for created_time in ("08:00:00", "07:59:59")
    )
    runner.deliver(raw_answers=build_raw_answers(build_search_document(), None))
    runner.deliver(
        raw_answers=build_raw_answers(on_time) + build_raw_answers(late, arrival="DLA")
    )
    assert runner.rows(answer_jobs.read_fetch_monitor) == [
        (parse_ts("2025-10-01 08:30"), 4, 1, 2, 2, 1)
    ]
    assert not Path(runner.folder, "checkpoint", "state").exists()


def test_enrichment_joins_offers_to_requests_in_any_arrival_order(job):
    runner = job(offers.start_offer_enrichment, "flights", "search_parameters")
    columns = ("search_id", "matched", "arrival_id")
    read_enriched = partial(runner.rows, offers.read_enriched_offers, *columns)

    runner.deliver(
        flights=[leg("a"), leg("a"), leg(None)], search_parameters=[request("b")]
    )
    assert_same_rows(read_enriched(), [("a", False, None)] * 2 + [(None, False, None)])
    runner.deliver(
        flights=[leg("b"), leg("b", time="09-00")],
        search_parameters=[request("a"), request(None)],
    )
    runner.deliver(search_parameters=[request("a"), request("b", arrival_id=None)])
    matched = [("a", True, "NSI")] * 2 + [("b", True, "NSI"), ("b", True, None)]
    assert_same_rows(
        read_enriched(), [*matched, ("b", False, None), (None, False, None)]
    )


def test_quote_counts_in_four_sliding_windows_regardless_of_lateness(job):
    runner = job(fares.start_fare_windows, "flights")
    runner.deliver(flights=[build_price_quote(2, 100), build_price_quote(30, 500)])
    runner.deliver(flights=[build_price_quote(2, 201), build_price_quote(2, 0)])
    rows = runner.rows(fares.read_fare_windows, "window_start", "quotes", "avg_price")
    window_starts = [
        "2025-07-01 06:00",
        "2025-07-01 12:00",
        "2025-07-01 18:00",
        "2025-07-02 00:00",
    ]
    assert sorted(rows)[:4] == [(parse_ts(start), 2, 150.5) for start in window_starts]
    assert len(rows) == 8


def test_late_quote_updates_lowest_fare_but_not_latest_fare(job):
    runner = job(fares.start_fare_board, "flights")
    runner.deliver(
        flights=[
            build_price_quote(5, 200, airline=None),
            build_price_quote(5, 300, airline="Alpha"),
        ]
    )
    runner.deliver(
        flights=[build_price_quote(1, 50), build_price_quote(5, 200, airline="Zulu")]
    )
    [row] = runner.rows(fares.read_fare_board)
    assert row[3:] == (parse_ts("2025-07-05"), 200, "Zulu", 50)


def test_state_partitions_match_parallelism_without_changing_session_config(
    spark, job, tmp_path
):
    with settings(spark, {"spark.sql.shuffle.partitions": "5000"}):
        job(fares.start_fare_board, "flights").deliver(flights=[leg()])
        assert spark.conf.get("spark.sql.shuffle.partitions") == "5000"
    state_partitions = list(tmp_path.glob("output/checkpoint/state/0/[0-9]*"))
    assert len(state_partitions) == spark.sparkContext.defaultParallelism


def test_late_quotes_raise_and_retract_alerts(job):
    runner = job(fares.start_price_watch, "flights")
    read_alerts = partial(
        runner.rows, fares.read_price_drops, "previous_price", "price"
    )

    runner.deliver(flights=[build_price_quote(1, 100), build_price_quote(3, 90)])
    assert read_alerts() == [(100, 90)]
    runner.deliver(flights=[build_price_quote(2, 95)])
    assert read_alerts() == []
    runner.deliver(flights=[build_price_quote(3, 85.5), build_price_quote(1, 100)])
    assert read_alerts() == [(95, Decimal("85.5"))]


@pytest.mark.parametrize("name", LIVE_TABLES)
def test_batch_materializes_results_without_touching_other_week_partitions(
    spark, tmp_path_factory, side_by_side
):
    def build_month_rows(month, hour):
        ts = parse_ts(f"2025-{month}-15 {hour:02d}:00")
        search_id = f"s{month}"
        run_fields = {"date": f"15-{month}-2025"}
        offer = leg(
            search_id,
            price=1000 // hour,
            search_timestamp=ts,
            departure_datetime=ts,
            **run_fields,
        )
        return {
            "flights": [
                offer,
                offer | {"search_timestamp": ts.replace(minute=1), "price_euros": 1},
            ],
            "search_parameters": [request(search_id, **run_fields)] * (hour > 1),
            "raw_answers": build_raw_answers(
                build_search_document(search_id), fetched_at=ts
            ),
        }

    def check_partition_isolation(name):
        live_table = LIVE_TABLES[name]
        job_dir = root / name
        job_dir.mkdir()
        runner = StreamingJobRunner(
            spark, job_dir, live_table.start, *live_table.follows
        )
        may = build_month_rows("05", 1)
        july = build_month_rows("07", 1)
        late = build_month_rows("07", 2)
        runner.deliver(
            **{source: may[source] + july[source] for source in live_table.follows}
        )

        may_files = {
            path: path.read_bytes()
            for path in Path(runner.folder).rglob("week=202505*/*.parquet")
        }
        for path in may_files:
            path.write_bytes(b"unreadable while the test delivers more of July")
        runner.deliver(**{source: late[source] for source in live_table.follows})
        for path, content in may_files.items():
            path.write_bytes(content)

        assert may_files and set(
            Path(runner.folder).rglob("week=202505*/*.parquet")
        ) == set(may_files)
        assert (
            TableSet(spark, runner.folder).row_count(name)
            == len(runner.rows(live_table.read))
            >= 2
        )

    root = tmp_path_factory.mktemp("weeks")
    side_by_side(check_partition_isolation)


def test_offer_merge_key_assignment_and_write_use_one_shuffle(
    spark, tmp_path, monkeypatch
):
    plans = []
    original_replace = TableSet.replace_partitions

    def capture_plan_and_replace(tables, name, df, *args):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return original_replace(tables, name, df, *args)

    monkeypatch.setattr(TableSet, "replace_partitions", capture_plan_and_replace)
    runner = StreamingJobRunner(spark, tmp_path, offers.start_offer_load, "flights")
    search_ids = [f"s{n}" for n in range(60)]
    keys_by_batch = []
    with settings(spark, {"spark.faremart.taskRows": "5"}):
        for leg_number, (batch_size, day) in enumerate(
            [(40, "2025-07-01"), (60, "2025-08-01")]
        ):
            legs = [
                leg(search_id, number=leg_number, search_timestamp=parse_ts(day))
                for search_id in search_ids
            ]
            runner.deliver(flights=legs[:batch_size])
            offers_df = offers.read_offers(spark, runner.folder)
            keys_by_batch.append(
                dict(rows_of(offers_df, "search_id", "itinerary_offer_key"))
            )

    expected = [(search_id, int(n < 40)) for n, search_id in enumerate(search_ids)]
    assert_same_rows(rows_of(offers_df, "search_id", "stops_count"), expected)
    assert (
        keys_by_batch[0].items() < keys_by_batch[1].items()
        and len(set(keys_by_batch[1].values())) == 60
    )
    for plan in plans:
        assert "min(first_leg" in plan and plan.count("- Exchange") == 1
    assert len(plans) == 2
