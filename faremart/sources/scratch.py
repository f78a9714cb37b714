"""Intermediate results stored in the shared checkpoint directory, so they survive executor loss.

Each application creates its own uniquely named scratch folder in that directory. Nothing outside
the scratch folder is ever deleted.
"""

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from threading import Lock
from uuid import uuid4
from weakref import WeakKeyDictionary

from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession

from faremart.sources import files

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_app_scratch_folders: WeakKeyDictionary[SparkContext, dict[str, str]] = (
    WeakKeyDictionary()
)
_folder_by_scan: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()
_lock = Lock()
_scope_tables: ContextVar[list[str]] = ContextVar("tables_of_scope")


def _checkpoint_folder(spark: SparkSession) -> str:
    context = spark.sparkContext
    if configured_folder := spark.conf.get(CHECKPOINT_SETTING, None):
        return configured_folder
    if not context.getCheckpointDir():
        if context.master.partition("[")[0] != "local":
            raise ValueError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        context.setCheckpointDir(tempfile.mkdtemp(prefix="faremart-"))
    return context.getCheckpointDir()


def _app_scratch_folder(spark: SparkSession) -> str:
    """Get or create this application's unique scratch folder, which is deleted on exit."""
    with _lock:
        checkpoint_folder = _checkpoint_folder(spark)
        app_folders = _app_scratch_folders.setdefault(spark.sparkContext, {})
        if checkpoint_folder not in app_folders:
            file_system, path = files.resolve(
                spark, files.join(checkpoint_folder, f"faremart-{uuid4().hex}")
            )
            file_system.mkdirs(path)
            file_system.deleteOnExit(path)
            app_folders[checkpoint_folder] = path.toString()
        return app_folders[checkpoint_folder]


def scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path on shared storage that is cleaned up when the application exits."""
    return files.join(_app_scratch_folder(spark), f"{prefix}-{uuid4().hex}")


def materialize(
    rows: DataFrame, replacing: DataFrame | None = None, partition_by: str | None = None
) -> DataFrame:
    """Compute `rows` once, write them to a scratch Parquet table and return a scan of it.

    Downstream reads get column pruning, and Spark has accurate size statistics for join planning.
    If `replacing` is a scratch table scan, its table is dropped after the write, so a loop keeps
    only one table.
    """
    scan_df = _write_scratch_table(rows, _scope_tables.get([]), partition_by)
    if replacing is not None:
        drop_scratch_table(replacing)
    return scan_df


def drop_scratch_table(scan_df: DataFrame) -> None:
    """Drop the scratch table backing `scan_df`. No-op for DataFrames not created by this module."""
    if scan_df in _folder_by_scan:
        _delete_folder(scan_df.sparkSession, _folder_by_scan.pop(scan_df))


def materialize_with_cleanup(
    spark: SparkSession, build_df: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of `build_df` and drop the intermediate scratch tables it created."""
    outer_scope = _scope_tables.get([])
    with scratch_scope(spark):
        return _write_scratch_table(build_df(), outer_scope)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Drop the tables materialized within this context on exit, so they don't accumulate."""
    created_folders: list[str] = []
    token = _scope_tables.set(created_folders)
    try:
        yield
    finally:
        _scope_tables.reset(token)
        for folder in created_folders:
            _delete_folder(spark, folder)


def _write_scratch_table(
    rows: DataFrame, scope: list[str], partition_by: str | None = None
) -> DataFrame:
    folder = scratch_folder(rows.sparkSession, "table")
    scope.append(folder)
    rows.write.parquet(folder, partitionBy=partition_by, compression="snappy")
    scan_df = rows.sparkSession.read.schema(rows.schema).parquet(folder)
    _folder_by_scan[scan_df] = folder
    return scan_df


def _delete_folder(spark: SparkSession, folder: str) -> None:
    file_system, path = files.resolve(spark, folder)
    file_system.delete(path, True)
