"""Window functions for groups that are too large for one task.

A standard window sorts all rows for a key in a single task. This module splits each key's rows
into contiguous range partitions that are processed in parallel. Only one or two rows per partition
are shuffled together to propagate values across partition boundaries.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    greatest,
    lead,
    lit,
    row_number,
    spark_partition_id,
)

from playmart.scratch import materialize

_RANGE_PARTITION_COLUMN = "_slice"


@dataclass(frozen=True)
class Sequences:
    """Rows that form one ordered sequence per key. Keys must not be null.

    Create instances with `sliced_by` or `evenly_sliced`.
    """

    rows: DataFrame
    keys: Sequence[str]
    order: Sequence[str]

    @classmethod
    def sliced_by(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order_by: Sequence[str],
        partition_expr: Column,
    ) -> "Sequences":
        """Partition by `partition_expr`, which must be non-decreasing in the sort order.

        This needs no sampling or materialization. Use it when the partition size is naturally
        bounded, such as distinct millisecond timestamps partitioned by hour.
        """
        return cls(
            df.withColumn(_RANGE_PARTITION_COLUMN, partition_expr), keys, order_by
        )

    @classmethod
    def evenly_sliced(
        cls, df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
    ) -> "Sequences":
        """Split into range partitions of similar size, even if the sort values are skewed.

        Spark samples the range boundaries, so the result is materialized to keep them stable.
        """
        partitioned_df = df.repartitionByRange(*keys, *order_by).withColumn(
            _RANGE_PARTITION_COLUMN, spark_partition_id()
        )
        return cls(materialize(partitioned_df), keys, order_by)

    def with_next(self, output_col: str, value_col: str) -> DataFrame:
        """Add the next row's `value_col`, or null at the end of a sequence."""
        return self._looking_ahead(
            output_col, 1, lambda window: lead(value_col).over(window)
        )

    def with_following(
        self, output_col: str, value_col: str, max_offset: int
    ) -> DataFrame:
        """Add an array of the non-null `value_col` values in the next `max_offset` rows."""

        def build_lead_array(window: WindowSpec) -> Column:
            lead_cols = [
                lead(value_col, offset).over(window)
                for offset in range(1, max_offset + 1)
            ]
            return array_compact(array(*lead_cols))

        return self._looking_ahead(output_col, max_offset, build_lead_array)

    def with_running_sum(self, **values: Column) -> DataFrame:
        """Add a running sum column for each named expression, including the current row."""
        return self._running(values, F.sum, lambda a, b: coalesce(a + b, a, b))

    def with_running_max(self, **values: Column) -> DataFrame:
        """Add a running maximum column for each named expression, including the current row."""
        return self._running(values, F.max, greatest)

    def with_row_number(self, output_col: str) -> DataFrame:
        """Add a 1-based row number within each sequence, as a bigint."""
        return self.with_running_sum(**{output_col: lit(1)})

    @property
    def _within_slice(self) -> WindowSpec:
        return Window.partitionBy(*self.keys, _RANGE_PARTITION_COLUMN).orderBy(
            *self.order
        )

    def _looking_ahead(
        self,
        output_col: str,
        max_offset: int,
        window_fn: Callable[[WindowSpec], Column],
    ) -> DataFrame:
        partition_window = self._within_slice
        flagged_df = self.rows.withColumns(
            {
                output_col: window_fn(partition_window),
                "_place": row_number().over(partition_window),
                "_near_end": lead(lit(True), max_offset)
                .over(partition_window)
                .isNull(),
            }
        )
        is_near_end = col("_near_end")
        boundary_window = Window.partitionBy(*self.keys).orderBy(
            _RANGE_PARTITION_COLUMN, "_place"
        )
        boundary_df = flagged_df.filter(
            is_near_end | (col("_place") <= max_offset)
        ).withColumn(output_col, window_fn(boundary_window))
        result_df = flagged_df.filter(~is_near_end).unionByName(
            boundary_df.filter(is_near_end)
        )
        return result_df.drop(_RANGE_PARTITION_COLUMN, "_place", "_near_end")

    def _running(
        self,
        values: dict[str, Column],
        agg_fn: Callable[[Column], Column],
        combine_fn: Callable[[Column, Column], Column],
    ) -> DataFrame:
        partition_keys = [*self.keys, _RANGE_PARTITION_COLUMN]
        preceding_window = (
            Window.partitionBy(*self.keys)
            .orderBy(_RANGE_PARTITION_COLUMN)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        prefix_cols = {name: f"_carried_{name}" for name in values}
        prefix_aggregates = (
            self.rows.groupBy(*partition_keys)
            .agg(
                *(
                    agg_fn(values[name]).alias(prefix_col)
                    for name, prefix_col in prefix_cols.items()
                )
            )
            .withColumns(
                {c: agg_fn(col(c)).over(preceding_window) for c in prefix_cols.values()}
            )
            .dropna(how="all", subset=list(prefix_cols.values()))
        )
        running_window = self._within_slice.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        running_exprs = {
            name: combine_fn(col(prefix_col), agg_fn(values[name]).over(running_window))
            for name, prefix_col in prefix_cols.items()
        }
        joined_df = self.rows.join(prefix_aggregates, partition_keys, "left")
        return joined_df.withColumns(running_exprs).drop(
            _RANGE_PARTITION_COLUMN, *prefix_cols.values()
        )


def with_global_row_number(
    df: DataFrame, order_by: Sequence[str], output_col: str
) -> DataFrame:
    """Add a global 1-based row number ordered by `order_by`, avoiding a single-partition sort."""
    return Sequences.evenly_sliced(df, [], order_by).with_row_number(output_col)
