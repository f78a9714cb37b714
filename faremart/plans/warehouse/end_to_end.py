"""End-to-end pipeline from raw responses to the cleansed zone, star schema and reports."""

from datetime import datetime

from pyspark.sql import SparkSession

from faremart.plans.ingest.cleansing import run_cleansing
from faremart.plans.warehouse.increment import extend_warehouse
from faremart.plans.warehouse.reports import ReportScope, write_reports
from faremart.sources import files
from faremart.sources.table_set import TableSet


def run_all_stages(
    spark: SparkSession,
    source_path: str,
    output_dir: str,
    run_time: datetime,
    scope: ReportScope,
    input_format: str = "json",
) -> TableSet:
    """Write `cleansed`, `warehouse` and `reports` under `output_dir` and return the reports.

    Each stage reads the previous stage's output. Later calls append their responses to the
    same zone and load them incrementally into the same warehouse.
    """
    cleansed = files.join(output_dir, "cleansed")
    warehouse = files.join(output_dir, "warehouse")
    run_cleansing(
        spark, source_path, cleansed, run_time, input_format
    ).require_complete()
    star = extend_warehouse(spark, cleansed, warehouse, run_time)
    reports = TableSet(spark, files.join(output_dir, "reports"))
    write_reports(star, reports, scope)
    return reports
