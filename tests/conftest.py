import os
from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from faremart.operators.skew import SKEW_THRESHOLD_SETTING
from faremart.session import build_session
from tests.builders import settings, write_tables
from tests.messy_tables import write_messy_copy

_FUTURE_STASH_KEY = pytest.StashKey[Future]()
# Test queries are too short to benefit from the optimising JIT compiler, and Hadoop spawns a
# process for every local file it writes.
_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1",
    "-XX:ReservedCodeCacheSize=1g",
    "-Djdk.lang.Process.launchMechanism=VFORK",
)


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    # Use a time zone with DST to expose results that depend on the session time zone.
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/New_York",
            # Match a caller-provided session.
            "spark.sql.unionOutputPartitioning": "true",
            "spark.driver.memory": "6g",
            # Many tests run the same plans, so cache the generated code to avoid recompiling.
            "spark.sql.codegen.cache.maxEntries": "10000",
            "spark.sql.artifact.isolation.enabled": "false",
            "spark.driver.extraJavaOptions": " ".join(_JVM_OPTIONS),
        },
    )
    session.sparkContext.setLogLevel("FATAL")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def tiny_dir(data_root: Path) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def small_dir(data_root: Path) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def large_dir(data_root: Path) -> str:
    return str(data_root / "sf0.1")


@pytest.fixture(scope="session")
def messy_dir(tiny_dir: str, tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_messy_copy(tiny_dir, tmp_path_factory.mktemp("messy"))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def small_crowds(spark: SparkSession) -> Iterator[None]:
    """Lower the skew threshold so that small inputs exercise the skew-handling code."""
    with settings(spark, {SKEW_THRESHOLD_SETTING: "20"}):
        yield


@pytest.fixture
def as_if_large(spark: SparkSession) -> Iterator[None]:
    """Disable automatic broadcast joins so that queries are planned as for large tables."""
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


@pytest.fixture(params=["ordinary", "crowded"])
def any_group_size(request: pytest.FixtureRequest) -> None:
    if request.param == "crowded":
        request.getfixturevalue("small_crowds")


@pytest.fixture
def side_by_side(request: pytest.FixtureRequest, name: str) -> Callable:
    """Provide a helper that runs `check` for all names concurrently and returns this case's result.

    A query over small tables uses about one core, so several can run in parallel.
    """

    def get_result(check: Callable[[str], object]) -> object:
        tests = [
            test for test in request.session.items if test.function is request.function
        ]
        cases = {test.callspec.params["name"]: test for test in tests}
        if _FUTURE_STASH_KEY not in cases[name].stash:
            with ThreadPoolExecutor(max_workers=6) as pool:
                for case_name, test in cases.items():
                    test.stash[_FUTURE_STASH_KEY] = pool.submit(check, case_name)
        return cases[name].stash[_FUTURE_STASH_KEY].result()

    return get_result
