"""Tests for CLI jobs, invoked as a scheduler would run them. API responses are synthetic."""

from faremart.cli import main
from faremart.plans.warehouse.star import Star
from faremart.sources.table_set import TableSet
from faremart.sources.tables import read_table
from tests.builders import (
    build_raw_answers,
    build_search_document,
    leg,
    write_table,
    write_tables,
)
from tests.comparing import rows_of


def run_cli(spark, base_dir, command):
    """Run a CLI command, expanding each `@name` to a path under `base_dir`."""
    return main([arg.replace("@", f"{base_dir}/") for arg in command.split()], spark)


def test_pipeline_runs_end_to_end_from_responses_to_reports(spark, tmp_path):
    responses = build_raw_answers(
        build_search_document("a"), build_search_document("b"), "{}"
    )
    write_table(tmp_path / "fetched.parquet", "raw_answers", responses)
    (tmp_path / "legs.sql").write_text(
        "SELECT D.DAY_NAME, COUNT(*) AS LEGS FROM EXT_FLIGHTS JOIN FACT_ITINERARY_OFFER O"
        " USING (SEARCH_ID) JOIN DIM_DATE D ON D.DATE_KEY = O.DEPARTURE_DATE_KEY GROUP BY 1;"
    )
    for command in (
        "land --input @fetched.parquet --raw-zone @raw --log @log",
        "ingest --raw-zone @raw --cleansed @cleansed --checkpoint @checkpoint --max-files 1",
        "build --cleansed @cleansed --warehouse @warehouse",
        "extend --cleansed @cleansed --warehouse @warehouse --since 2025-01-01",
        "sql @legs.sql --cleansed @cleansed --warehouse @warehouse --output @legs",
        "follow fare_board --data @cleansed --table @board",
        "export fare_board --table @board --output @fares",
        "report --warehouse @warehouse --output @reports --first-day 2025-10-20 --top 1",
        "compact --cleansed @cleansed --output @compacted",
        "query stops_impact --data @compacted --output @stops",
    ):
        assert run_cli(spark, tmp_path, command) == 0

    reports = TableSet(spark, str(tmp_path / "reports"))
    assert reports.read("route_value_ranking").count() == 2
    assert rows_of(reports.read("lowest_co2_offers"), "search_id") == [("a",)]
    assert rows_of(spark.read.parquet(str(tmp_path / "stops"))) == [
        (1, 2, 100.0, 300.0)
    ]
    assert rows_of(spark.read.parquet(str(tmp_path / "legs"))) == [("Mon", 4)]
    assert rows_of(spark.read.parquet(str(tmp_path / "fares")), "lowest_price") == [
        (100,)
    ]


def test_inspect_prints_record_counts(spark, tmp_path, capsys):
    (tmp_path / "answer.json").write_text(build_search_document())
    assert run_cli(spark, tmp_path, "inspect --input @answer.json") == 0
    assert "|total_flights|2|" in capsys.readouterr().out.replace(" ", "")


def test_build_reuses_surrogate_keys_from_existing_dimensions(spark, tmp_path):
    cabins = [{"cabin_key": 41, "cabin_name": "ECONOMY"}]
    write_tables(tmp_path / "data", flights=[leg()], stored_cabins=cabins)
    assert (
        run_cli(
            spark, tmp_path, "build --cleansed @data --adopt @data --warehouse @star"
        )
        == 0
    )
    offers_df = Star.open(spark, str(tmp_path / "star")).table("fact_itinerary_offer")
    assert rows_of(offers_df, "cabin_key") == [(41,)]


def test_superseded_lists_only_folders_unreferenced_by_retained_versions(
    spark, tmp_path, capsys
):
    tables = TableSet(spark, str(tmp_path / "set"))
    tables.replace("constant", spark.range(1))
    folders = []
    for row_count in range(3):
        tables.replace("changing", spark.range(row_count))
        tables.publish()
        folders.append(tables.parts("changing")[0].folder)
    tables.replace("under_way", spark.range(1))

    assert run_cli(spark, tmp_path, "superseded --folder @set --keep-versions 2") == 0
    assert capsys.readouterr().out.split() == [f"file:{tmp_path}/set/{folders[0]}"]
    assert tables.superseded(keep_versions=4) == []


def test_only_overwritten_partitions_are_superseded(spark, tmp_path):
    tables = TableSet(spark, str(tmp_path))
    for months in ([1, 2], [2]):
        df = spark.range(months[0], 3).selectExpr("id", "int(id) AS month")
        tables.replace_partitions("numbers", df, "month", months)
        tables.publish()
    first_write_dir = tables.parts("numbers")[0].folder
    assert tables.superseded(keep_versions=1) == [
        f"file:{tmp_path}/{first_write_dir}/month=2"
    ]
    assert sorted(rows_of(tables.read("numbers"))) == [(1, 1), (2, 2)]


def test_reports_accumulate_input_files_across_runs(spark, tmp_path):
    for name in ("a", "b"):
        (tmp_path / f"{name}.json").write_text(build_search_document(name))
        assert run_cli(spark, tmp_path, f"run --input @{name}.json --output @mart") == 0
    stops_df = TableSet(spark, str(tmp_path / "mart" / "reports")).read("stops_impact")
    assert rows_of(stops_df, "nb_itins") == [(2,)]


def test_exit_codes_distinguish_failure_types(spark, tmp_path):
    (tmp_path / "answer.json").write_text(build_search_document())
    (tmp_path / "blocked").mkdir()
    (tmp_path / "blocked" / "flights").write_text("a file where the table should be")

    assert (
        run_cli(spark, tmp_path, "cleanse --input @answer.json --cleansed @zone") == 0
    )
    assert (
        run_cli(spark, tmp_path, "cleanse --input @answer.json --cleansed @blocked")
        == 1
    )
    assert read_table(spark, str(tmp_path / "blocked"), "layovers").count() == 1
    assert (
        run_cli(spark, tmp_path, "cleanse --input @absent.json --cleansed @zone") == 2
    )
    assert run_cli(spark, tmp_path, "cleanse --input @answer.json") == 3
    assert (
        run_cli(
            spark, tmp_path, "cleanse --input @answer.json --cleansed @zone --time soon"
        )
        == 3
    )
