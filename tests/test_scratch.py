"""Tests for materializing intermediate tables and sharing them between concurrent jobs."""

from functools import partial
from types import SimpleNamespace

import pytest

from faremart.session import run_concurrently, shared
from faremart.sources.scratch import (
    CHECKPOINT_SETTING,
    materialize,
    materialize_with_cleanup,
    scratch_folder,
    scratch_scope,
)
from tests.builders import settings


@pytest.fixture
def shared_folder(spark, tmp_path):
    with (
        settings(spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}),
        settings(spark, {CHECKPOINT_SETTING: str(tmp_path)}),
    ):
        yield tmp_path


def test_materialize_writes_to_configured_checkpoint_dir(spark, shared_folder):
    [path, *_] = materialize(spark.range(3)).inputFiles()
    assert str(shared_folder) in path


def test_small_table_is_not_coalesced_to_one_partition(spark):
    assert materialize(spark.range(0, 100, numPartitions=4)).rdd.getNumPartitions() > 1


def test_iterative_materialize_keeps_only_latest_table_and_original_input(
    spark, shared_folder
):
    spark.range(3).write.parquet(str(shared_folder / "input"))
    df = spark.read.parquet(str(shared_folder / "input"))
    for _ in range(3):
        df = materialize(df.selectExpr("id + 1 AS id"), replacing=df)
    assert sorted(row.id for row in df.collect()) == [3, 4, 5]
    assert len(list(shared_folder.glob("*/table-*"))) == 1
    assert (shared_folder / "input").exists()


def test_materialize_with_cleanup_keeps_only_final_result(spark, shared_folder):
    result_df = materialize_with_cleanup(
        spark, lambda: materialize(spark.range(5)).where("id > 2")
    )
    assert len(list(shared_folder.glob("*/table-*"))) == 1
    assert result_df.count() == 2


def test_rejects_cluster_without_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match=CHECKPOINT_SETTING):
        scratch_folder(SimpleNamespace(conf={}, sparkContext=context), "table")


def test_scratch_scope_deletes_only_tables_created_inside_it(spark, shared_folder):
    unrelated_file = shared_folder / "of-another-job"
    unrelated_file.touch()
    existing_df = materialize(spark.range(3))
    with scratch_scope(spark):
        materialize(spark.range(4))
        run_concurrently(
            spark, {"in another thread": partial(materialize, spark.range(5))}
        )
        assert len(list(shared_folder.glob("*/table-*"))) == 3
    assert len(list(shared_folder.glob("*/table-*"))) == 1
    assert existing_df.count() == 3
    assert unrelated_file.exists()


def test_shared_decorator_caches_results_and_exceptions(spark):
    calls = []

    @shared
    def inverse(number):
        calls.append(number)
        return 1 / number

    results = run_concurrently(spark, dict.fromkeys("abc", partial(inverse, 2)))
    assert results == dict.fromkeys("abc", 0.5)
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, dict.fromkeys("abc", partial(inverse, 0)))
    assert calls == [2, 0]
