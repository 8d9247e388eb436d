"""Intermediate tables in the cluster's shared checkpoint folder.

Writing Parquet there truncates lineage. The data then survives executor loss, later reads benefit
from column pruning, and Spark has accurate size statistics when deciding whether to broadcast.
"""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

from playmart.folders import Folder

_RUN_NAME = f"playmart-{uuid.uuid4().hex}"
_databases: list[str] = []
_temporary_folder: ContextVar[Folder | None] = ContextVar(
    "temporary_folder", default=None
)


def _run_folder(spark: SparkSession) -> Folder:
    """Return this run's scratch folder.

    A local session with no checkpoint folder falls back to the Spark warehouse directory.
    """
    sc = spark.sparkContext
    if root := spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir():
        return Folder(spark, root) / _RUN_NAME
    if not spark._jsc.isLocal():
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors can reach"
        )
    folder = Folder(spark, spark.conf.get("spark.sql.warehouse.dir")) / _RUN_NAME
    if not folder.exists():
        folder.create().remove_at_exit()
    return folder


def unique_name(prefix: str) -> str:
    """Return a globally unique name for a folder, table or database."""
    return f"{prefix}_{uuid.uuid4().hex}"


def new_folder(spark: SparkSession, prefix: str) -> Folder:
    """Return a uniquely named folder in this run's scratch space, without creating it."""
    return _run_folder(spark) / unique_name(prefix)


def new_database(spark: SparkSession) -> tuple[str, str]:
    """Return a unique name and a scratch location for a database that `clean_up` will drop."""
    name = unique_name("playmart")
    _databases.append(name)
    return name, new_folder(spark, "warehouse").path


def _new_step_folder(spark: SparkSession) -> Folder:
    return (_temporary_folder.get() or _run_folder(spark)) / unique_name("step")


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly write `df` to the scratch space and return a DataFrame backed by those files."""
    spark = df.sparkSession
    path = _new_step_folder(spark).path
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def materialize_with_metrics(
    df: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize `df` and compute aggregate metrics in the same pass."""
    observation = Observation()
    metric_exprs = [metric.alias(name) for name, metric in metrics.items()]
    return materialize(df.observe(observation, *metric_exprs)), observation.get


def materialize_with_count(df: DataFrame) -> tuple[DataFrame, int]:
    """Materialize `df` and count its rows in the same pass."""
    materialized_df, metrics = materialize_with_metrics(df, size=count("*"))
    return materialized_df, metrics["size"]


@contextmanager
def _use_temporary_folder(folder: Folder) -> Iterator[None]:
    token = _temporary_folder.set(folder)
    try:
        yield
    finally:
        _temporary_folder.reset(token)


@contextmanager
def temporary_steps(spark: SparkSession) -> Iterator[None]:
    """Delete all data materialized within the block on exit."""
    folder = new_folder(spark, "temporary")
    try:
        with _use_temporary_folder(folder):
            yield
    finally:
        folder.remove()


class RollingCheckpoint:
    """Checkpoints for a loop or pipeline in which each step reads only the previous step's output.

    The scratch space holds the tables of at most two steps at a time.
    """

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._last: Folder | None = None

    @contextmanager
    def turn(self) -> Iterator[None]:
        """Run one step, retaining the data it materializes until the next step succeeds."""
        folder = _new_step_folder(self._spark)
        with _use_temporary_folder(folder):
            yield
        if self._last:
            self._last.remove()
        self._last = folder


def clean_up(spark: SparkSession) -> None:
    """Delete this run's scratch space. Unsaved results can no longer be read afterwards."""
    while _databases:
        spark.sql(f"DROP DATABASE IF EXISTS {_databases.pop()} CASCADE")
    _run_folder(spark).remove()
