"""Helpers for creating a Spark session and running independent Spark jobs concurrently."""

from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

# These settings only tune performance and resource usage; they do not affect results.
_STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Batches and iterations repeat the same query plans, so let them reuse the compiled code.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
}
_RECOMMENDED_SETTINGS = {
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Let a task write several month partitions concurrently instead of sorting its rows by month.
    "spark.sql.maxConcurrentOutputFileWriters": "4",
    "spark.sql.codegen.useIdInClassName": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Return a session, applying any recommended settings that are not already configured.

    If `master` is omitted, spark-submit determines it.
    """
    builder = SparkSession.builder.appName("playmart")
    if master:
        builder = builder.master(master)
    spark = builder.config(map={**_STARTUP_SETTINGS, **(settings or {})}).getOrCreate()
    _apply_default_settings(spark, _RECOMMENDED_SETTINGS)
    return spark


@contextmanager
def default_settings(
    spark: SparkSession, defaults: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply `defaults` to config keys that are not set in the session."""
    applied_keys = _apply_default_settings(spark, defaults)
    try:
        yield
    finally:
        for key in applied_keys:
            spark.conf.unset(key)


def _apply_default_settings(
    spark: SparkSession, defaults: Mapping[str, str]
) -> list[str]:
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    return unset_keys


def min_heap_bytes(spark: SparkSession) -> int:
    """Return the smallest heap size, in bytes, across the driver and executor JVMs."""
    driver_heap = spark._jvm.java.lang.Runtime.getRuntime().maxMemory()
    executor_heap = (
        spark._jsc.getConf().getSizeAsMb("spark.executor.memory", "1g") * 2**20
    )
    return driver_heap if spark._jsc.isLocal() else min(driver_heap, executor_heap)


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run independent steps concurrently and return their results in argument order.

    The last tasks of a Spark job leave most executors idle, so other steps can use that capacity.
    Waits for all steps to finish before returning or raising.
    """
    with ThreadPoolExecutor(max_workers=max(len(steps), 1)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(step))
            for step in steps
        ]
    return [future.result() for future in futures]
