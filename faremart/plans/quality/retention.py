"""Cleansed zone retention: archive expired searches and copy the rest to a successor zone.

The source zone is not modified. When the job completes, every row of its five tables is in
exactly one of the two destinations, and jobs that used the source can switch to the successor.
"""

from collections.abc import Iterable, Mapping
from datetime import date
from functools import partial, reduce
from hashlib import sha256

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from faremart.functions import times
from faremart.operators.skew import join_many_to_one
from faremart.schemas import CLEANSED_TABLES
from faremart.session import run_concurrently
from faremart.sources import files
from faremart.sources.cleansed_zone import run_record, write_by_city
from faremart.sources.scratch import materialize, scratch_scope
from faremart.sources.staged import move_staged, staging_folder
from faremart.sources.tables import read_table, table_location


def archive_old_searches(
    spark: SparkSession, cleansed: str, archive: str, cutoff: date, successor: str
) -> None:
    """Commit a zone's expired rows to the archive first, then the remaining rows to a new zone.

    A search expires as a whole when all its rows in all tables have a valid `date` before the
    cutoff. Rows without a search id are evaluated individually. Duplicate rows are preserved.

    The job is idempotent: repeating the call resumes a failed run and is a no-op after a completed
    one. An archive accepts each zone only once, so apply any later cutoff to the successor.
    """
    source, archive, successor = (
        files.qualify_path(spark, p) for p in (cleansed, archive, successor)
    )
    if len({source, archive, successor}) < 3:
        raise ValueError("The zone, the archive and the successor need a folder each")
    job_id = f"retention-{sha256(source.encode()).hexdigest()[:16]}"
    manifest_path = run_record(archive, job_id, "staged.json")
    request = {"zone": source, "cutoff": cutoff.isoformat(), "successor": successor}

    if manifest := files.read_record(spark, manifest_path):
        if manifest["request"] != request:
            raise ValueError(
                f"The archive has taken this zone already: {manifest['request']}"
            )
        _commit_staged_files(spark, job_id, manifest["deliveries"])
        return
    if any(
        files.exists(spark, table_location(spark, successor, name))
        for name in CLEANSED_TABLES
    ):
        raise FileExistsError(f"{successor} holds cleansed tables already")
    with staging_folder(spark, archive) as expired_dir, staging_folder(
        spark, successor
    ) as retained_dir:
        _split_zone(spark, cleansed, cutoff, {expired_dir: True, retained_dir: False})
        staged_outputs = [
            {
                "store": store_dir,
                "staging": staging_dir,
                "files": _count_files(spark, staging_dir, "part-*"),
            }
            for store_dir, staging_dir in (
                (archive, expired_dir),
                (successor, retained_dir),
            )
        ]
        files.create_record(
            spark, manifest_path, {"request": request, "deliveries": staged_outputs}
        )
        _commit_staged_files(spark, job_id, staged_outputs)


def store_inventory(spark: SparkSession, stores: Mapping[str, str]) -> DataFrame:
    """Return row and search counts and the valid run date range per store, table and destination."""
    run_date = times.parse_folder_date("date").alias("day")
    table_dfs = (
        read_table(spark, store_dir, name)
        .select("arrival_city", "search_id", run_date)
        .withColumns({"store": F.lit(store_name), "table_name": F.lit(name)})
        for store_name, store_dir in stores.items()
        for name in CLEANSED_TABLES
    )
    return (
        reduce(DataFrame.union, table_dfs)
        # Spark reads an empty partition value as null.
        .fillna("", ["arrival_city"])
        .groupBy("store", "table_name", "arrival_city")
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("search_id").alias("searches"),
            F.min("day").alias("first_day"),
            F.max("day").alias("last_day"),
        )
    )


def _is_before_cutoff(cutoff: date) -> Column:
    return F.coalesce(times.parse_folder_date("date") < cutoff, F.lit(False))


def _expired_searches(tables: Iterable[DataFrame], cutoff: date) -> DataFrame:
    runs_df = reduce(DataFrame.union, (df.select("search_id", "date") for df in tables))
    by_search = runs_df.dropna(subset="search_id").groupBy("search_id")
    return by_search.agg(F.bool_and(_is_before_cutoff(cutoff)).alias("expired")).where(
        "expired"
    )


def _split_zone(
    spark: SparkSession,
    cleansed: str,
    cutoff: date,
    expired_flag_by_dir: Mapping[str, bool],
) -> None:
    # List each table's files once so that all reads are consistent despite concurrent appends.
    tables = {name: read_table(spark, cleansed, name) for name in CLEANSED_TABLES}
    is_expired = F.coalesce(
        "expired", F.isnull("search_id") & _is_before_cutoff(cutoff)
    )
    with scratch_scope(spark):
        expired_searches_df = materialize(_expired_searches(tables.values(), cutoff))

        def split_table(name: str) -> None:
            flagged_df = join_many_to_one(
                tables[name], expired_searches_df, ["search_id"], "left"
            )
            for output_dir, expired_flag in expired_flag_by_dir.items():
                output_df = flagged_df.where(is_expired == expired_flag).drop("expired")
                write_by_city(output_df, files.join(output_dir, f"{name}.parquet"))

        run_concurrently(spark, {name: partial(split_table, name) for name in tables})


def _commit_staged_files(
    spark: SparkSession, job_id: str, staged_outputs: Iterable[Mapping]
) -> None:
    def build_target_path(
        store_dir: str, table: str, city_partition: str, filename: str
    ) -> str:
        return files.join(store_dir, table, city_partition, f"{job_id}.{filename}")

    for output in staged_outputs:
        store_dir, staging_dir = output["store"], output["staging"]
        for table in CLEANSED_TABLES:
            files.make_folder(spark, files.join(store_dir, f"{table}.parquet"))
        move_staged(spark, staging_dir, 2, partial(build_target_path, store_dir))
        if _count_files(spark, store_dir, f"{job_id}.part-*") != output["files"]:
            raise FileNotFoundError(f"Files staged in {staging_dir} have been removed")


def _count_files(spark: SparkSession, base_dir: str, pattern: str) -> int:
    return len(
        files.glob_paths(
            spark, files.join(base_dir, "*.parquet", "arrival_city=*", pattern)
        )
    )
