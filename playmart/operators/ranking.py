"""Top-N selection that avoids shuffling an entire group to one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, min_by, row_number, struct


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str | Column]
) -> DataFrame:
    """Deduplicate by `keys`, keeping the first row in ascending `order_by` order.

    This uses an aggregation, so each task shuffles only one row per key.
    """
    value_cols = [name for name in df.columns if name not in keys]
    first_row = min_by(struct(*value_cols), struct(*order_by)).alias("_first")
    return (
        df.groupBy(*keys).agg(first_row).select(*keys, "_first.*").select(*df.columns)
    )


def top_n_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str | Column], n: int
) -> DataFrame:
    """Return the top `n` rows per key, with a 1-based row number in `position`.

    Spark also applies the row number limit before the shuffle (for `n` below
    spark.sql.optimizer.windowGroupLimitThreshold), so each task shuffles at most `n` rows per key.
    """
    position = row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("position", position).filter(col("position") <= n)


def top_n(df: DataFrame, order_by: Sequence[str | Column], n: int) -> DataFrame:
    """Return the top `n` rows, with a 1-based `position` computed after the limit is applied."""
    position = row_number().over(Window.orderBy(*order_by))
    return df.orderBy(*order_by).limit(n).withColumn("position", position)
