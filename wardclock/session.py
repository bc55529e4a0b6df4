"""Helpers for creating the CLI's SparkSession and for working with an existing session."""

from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

_BATCH_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Batch jobs favor throughput over short GC pauses. Applies when Python launches the JVM, e.g. on a laptop.
    "spark.driver.defaultJavaOptions": "-XX:+UseParallelGC",
    # Capturing the Python call site of every column operation takes longer than running a small report.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Refresh jobs share much of their generated code, but it exceeds the default cache size of 100 classes.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # By default Spark reads a file of up to 4 MB in a single task, even if it has several row groups.
    "spark.sql.files.openCostInBytes": "256k",
}


def create_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session for batch jobs. `master` defaults to the one passed to `spark-submit`."""
    builder = SparkSession.builder.appName("wardclock").config(
        map=_BATCH_SETTINGS | (settings or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def target_parallelism(spark: SparkSession) -> int:
    """Return the number of tasks needed to use all cores, allowing for a cluster that may scale up later."""
    cores = spark.sparkContext.defaultParallelism
    return (
        cores
        if is_local(spark)
        else max(cores, int(spark.conf.get("spark.sql.shuffle.partitions")))
    )


@contextmanager
def default_settings(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Apply `settings` for the duration of the context, without overriding keys that are already set."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent actions concurrently so that straggler tasks don't leave the cluster idle."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
