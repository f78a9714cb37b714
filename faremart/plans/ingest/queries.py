"""Ingest jobs exposed as named queries over the `raw_answers` table in a data directory."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession

from faremart.plans import DEFAULT_RUN_TIME
from faremart.plans.ingest import census, paths
from faremart.plans.ingest.documents import (
    OFFER_SECTIONS,
    SEARCH_SECTIONS,
    read_documents,
)
from faremart.sources.scratch import scratch_folder
from faremart.sources.tables import (
    repartition_for_parallelism,
    read_table,
    table_location,
)


def _read_raw_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_for_parallelism(read_table(spark, data_dir, "raw_answers"))


def _load_documents(
    spark: SparkSession, data_dir: str, sections: Collection[str]
) -> DataFrame:
    return read_documents(_read_raw_responses(spark, data_dir), sections)


def raw_schema_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every JSON path and type observed in the raw documents."""
    return census.profile_json_schema(_read_raw_responses(spark, data_dir))


def typed_path_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the summary fields of each response as typed columns."""
    extracted = paths.extract_paths(
        _read_raw_responses(spark, data_dir), paths.RESPONSE_SUMMARY_FIELDS
    )
    return extracted.select("fetch_id", *paths.RESPONSE_SUMMARY_FIELDS)
