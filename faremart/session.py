"""Create a Spark session and run independent jobs on it concurrently."""

from collections.abc import Callable, Hashable, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Result = TypeVar("Result")

# The library's results don't depend on these settings, so callers can supply their own session.
DEFAULT_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Both zones consist of small files, and the default open cost limits each task to 32 of them.
    "spark.sql.files.openCostInBytes": "512k",
    # If enabled, Spark 4.1 can skip a shuffle required by a union in user SQL.
    "spark.sql.unionOutputPartitioning": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session; `master` defaults to the one set by `spark-submit`.

    Object-store connectors and their credentials come from the cluster configuration.
    """
    builder = SparkSession.builder.appName("faremart")
    if master:
        builder = builder.master(master)
    return builder.config(map={**DEFAULT_SETTINGS, **(settings or {})}).getOrCreate()


def run_concurrently(
    spark: SparkSession, jobs: Mapping[str, Callable[[], Result]]
) -> dict[str, Result]:
    """Run independent jobs concurrently, so small jobs use capacity left idle by large ones.

    Waits for all jobs to finish, then raises the first error, if any.
    """
    with ThreadPoolExecutor(max_workers=max(len(jobs), 1)) as pool:
        futures = {
            name: pool.submit(copy_context().run, inheritable_thread_target(spark)(job))
            for name, job in jobs.items()
        }
    return {name: future.result() for name, future in futures.items()}


def shared(compute: Callable[..., Result]) -> Callable[..., Result]:
    """Memoize `compute` across threads: the first caller runs it and others wait for the result."""
    cache: dict[tuple[Hashable, ...], Future[Result]] = {}

    def get_or_compute(*args: Hashable) -> Result:
        future = Future()
        if cache.setdefault(args, future) is future:
            try:
                future.set_result(compute(*args))
            except BaseException as error:
                future.set_exception(error)
        return cache[args].result()

    return get_or_compute
