"""Gaps-and-islands operators: run-length encoding and interval merging."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    lag,
    max_by,
    min_by,
    spark_partition_id,
)

from playmart.operators.ordered import Sequences
from playmart.scratch import materialize

_RUNS_PER_BUCKET = 65_536


def runs(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], value_col: str
) -> DataFrame:
    """Collapse each key's consecutive rows with the same non-null `value_col` into runs.

    Rows are range-partitioned and each partition is collapsed independently. One summary row per
    key and partition then identifies runs that cross a boundary, so no task has to process all of
    a key's rows or runs.

    Returns:
        The keys, `run` (1-based), the value, `size` (row count), `start` (the first `order_by`
        column of the run's first row) and `next_start` (the start of the next run, if any).
    """
    partitioned_df = (
        df.select(*keys, *order_by, value_col)
        .repartitionByRange(*keys, *order_by)
        .withColumn("slice", spark_partition_id())
    )
    partition_window = Window.partitionBy(*keys, "slice").orderBy(*order_by)
    partial_runs = materialize(
        partitioned_df.withColumn(
            "changed", col(value_col) != lag(value_col).over(partition_window)
        )
        .withColumn("piece", count_if("changed").over(partition_window))
        .groupBy(*keys, "slice", "piece", value_col)
        .agg(F.min(order_by[0]).alias("start"), count("*").alias("size"))
    )

    boundary_window = Window.partitionBy(*keys).orderBy("slice")
    starts_new_run = ~col("opening").eqNullSafe(lag("closing").over(boundary_window))
    run_offsets = (
        partial_runs.groupBy(*keys, "slice")
        .agg(
            min_by(value_col, "piece").alias("opening"),
            max_by(value_col, "piece").alias("closing"),
            F.max("piece").alias("changes"),
        )
        .withColumn("new_runs", col("changes") + starts_new_run.cast("int"))
        .withColumn(
            "first_run", F.sum("new_runs").over(boundary_window) - col("changes")
        )
    )

    merged_runs = (
        partial_runs.join(run_offsets, [*keys, "slice"])
        .groupBy(*keys, (col("first_run") + col("piece")).alias("run"), value_col)
        .agg(F.min("start").alias("start"), F.sum("size").alias("size"))
    )
    ordered_runs = Sequences.sliced_by(
        merged_runs, keys, ["run"], expr(f"run DIV {_RUNS_PER_BUCKET}")
    )
    return ordered_runs.with_next("next_start", "start")


def merge_intervals(
    intervals: DataFrame, keys: Sequence[str], max_gap: int
) -> DataFrame:
    """Merge each key's intervals that overlap or are at most `max_gap` apart.

    Intervals have integer `started` and `ended` columns and a `size` that is summed. Each key uses
    a single window partition, so pre-aggregate to a bounded row count, such as one per time bucket.
    """
    window = Window.partitionBy(*keys).orderBy("started", "ended")
    prev_max_end = F.max("ended").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        intervals.withColumn("apart", col("started") - prev_max_end > max_gap)
        .withColumn("island", count_if("apart").over(window))
        .groupBy(*keys, "island")
        .agg(
            F.min("started").alias("started"),
            F.max("ended").alias("ended"),
            F.sum("size").alias("size"),
        )
        .drop("island")
    )
