"""Join, repartition and union helpers for skewed data."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    concat_ws,
    count,
    isnotnull,
    isnull,
    octet_length,
    to_json,
)

from playmart.scratch import materialize_with_metrics
from playmart.session import min_heap_bytes

# Session config key for the maximum uncompressed bytes that a `LookupTable` may broadcast.
BROADCAST_BYTES = "spark.playmart.broadcastBytes"
# If unset, the threshold defaults to this fraction of the smallest heap, capped at a fixed size.
_BROADCAST_HEAP_FRACTION = 1 / 32
_MAX_DEFAULT_BROADCAST_BYTES = 256 * 2**20

# Fraction of rows sampled to detect hot keys.
_HOT_KEY_SAMPLE_FRACTION = 0.01


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join a potentially skewed `df` to a `lookup_df` with few rows per key.

    No broadcast is forced. Spark broadcasts `lookup_df` only if its size is below the session's
    threshold. Otherwise both sides are shuffled, and adaptive query execution (AQE) splits skewed
    partitions across tasks.

    AQE skips the split when an aggregation before or after the join shares the join's partitioning,
    which is common for tables computed per key. Adding a hash of the keys to the join condition
    gives the join its own partitioning, so the split always applies. Equal values of different
    types hash differently, so the join keys must have the same types on both sides.
    """
    left_types = dict(df.dtypes)
    right_types = dict(lookup_df.dtypes)
    if mismatched_keys := [key for key in keys if left_types[key] != right_types[key]]:
        raise TypeError(f"The two sides have different types for {mismatched_keys}")
    key_hash = F.hash(*keys)
    joined = df.withColumn("_key_hash", key_hash).join(
        lookup_df.withColumn("_key_hash", key_hash), ["_key_hash", *keys], how
    )
    return joined.drop("_key_hash")


@dataclass(frozen=True)
class LookupTable:
    """A table with one row per key that uses its measured size to minimise shuffling in joins.

    Use it when the other side of the join, such as the plays, is expensive to shuffle.

    Attributes:
        is_small: Whether the whole table fits within the broadcast threshold.
        affordable_rows: Number of average-sized rows that fit in half that threshold.
    """

    rows: DataFrame
    keys: list[str]
    is_small: bool
    affordable_rows: int

    @classmethod
    def of(cls, df: DataFrame, keys: Sequence[str]) -> "LookupTable":
        """Materialize `df` to scratch storage, estimating its size during the write."""
        threshold = _broadcast_threshold(df.sparkSession)
        df, size_metrics = materialize_with_metrics(
            df, total=F.sum(_estimate_row_bytes(df)), mean=avg(_estimate_row_bytes(df))
        )
        max_broadcast_rows = int(threshold / 2 / (size_metrics["mean"] or 1))
        return cls(
            df,
            list(keys),
            (size_metrics["total"] or 0) <= threshold,
            max_broadcast_rows,
        )

    @property
    def hinted(self) -> DataFrame:
        """The table's rows, with a broadcast hint if they fit within the threshold."""
        return broadcast(self.rows) if self.is_small else self.rows

    def matching(self, df: DataFrame) -> DataFrame:
        """Semi-join `df` against the table. Intended for tables that are usually small."""
        return self._joined(df, "left_semi")

    def paired_with(self, df: DataFrame) -> DataFrame:
        """Inner-join the table to `df`. Only this method allows multiple table rows per key."""
        return self._joined(df, "inner")

    def add_to(self, df: DataFrame, like: DataFrame | None = None) -> DataFrame:
        """Left-join the table to `df`.

        A small table is broadcast in full. For a large table, only the entries for hot keys are
        broadcast, so rows with a hot key or a null key column avoid the shuffle. The remaining rows
        are shuffled. If `df` is expensive to compute, pass a cheaper DataFrame with the same keys
        as `like` to sample instead.
        """
        if self.is_small:
            return df.join(self.hinted, self.keys, "left")
        hot_lookup = self._hot_entries(like or df) if self.affordable_rows else None
        if hot_lookup is None or not hot_lookup.is_small:
            return lookup_join(df, self.rows, self.keys)
        broadcast_joined = hot_lookup.add_to(df)
        is_hot_or_null = reduce(or_, map(isnull, self.keys), isnotnull("_sampled"))
        shuffle_joined = lookup_join(
            broadcast_joined.filter(~is_hot_or_null).select(*df.columns),
            self.rows,
            self.keys,
        )
        return (
            broadcast_joined.filter(is_hot_or_null)
            .drop("_sampled")
            .unionByName(shuffle_joined)
        )

    def _joined(self, df: DataFrame, how: str) -> DataFrame:
        if self.is_small:
            return df.join(self.hinted, self.keys, how)
        return lookup_join(df, self.rows, self.keys, how)

    def _hot_entries(self, df: DataFrame) -> "LookupTable":
        """Return the entries for keys that make up at least `1 / affordable_rows` of `df`.

        Hot keys are estimated from a sample. This affects only the join strategy, never the result.
        """
        sample = df.select(*self.keys).sample(_HOT_KEY_SAMPLE_FRACTION, seed=1)
        key_counts, metrics = materialize_with_metrics(
            sample.groupBy(*self.keys).agg(count("*").alias("_sampled")),
            total=F.sum("_sampled"),
        )
        hot_keys = key_counts.filter(
            col("_sampled") * self.affordable_rows >= (metrics["total"] or 0)
        )
        hot_key_lookup = LookupTable.of(hot_keys.select(*self.keys), self.keys)
        entries = self.rows.join(hot_key_lookup.hinted, self.keys, "left_semi")
        return LookupTable.of(hot_keys.join(entries, self.keys, "left"), self.keys)


def _broadcast_threshold(spark: SparkSession) -> float:
    if configured := spark.conf.get(BROADCAST_BYTES, None):
        return int(configured)
    return min(
        min_heap_bytes(spark) * _BROADCAST_HEAP_FRACTION, _MAX_DEFAULT_BROADCAST_BYTES
    )


def _estimate_row_bytes(df: DataFrame) -> Column:
    """Estimate a row's size in a join hash table: 8 bytes per column, plus text and overhead."""
    string_cols = [name for name, data_type in df.dtypes if data_type == "string"]
    nested_json_cols = [
        to_json(name) for name, data_type in df.dtypes if data_type.endswith(">")
    ]
    return octet_length(concat_ws("", *string_cols, *nested_json_cols)) + 8 * (
        len(df.columns) + 4
    )


def spread(df: DataFrame) -> DataFrame:
    """Repartition round-robin before a step that multiplies rows, such as an explode.

    Spark sizes tasks by their input, so it would otherwise give all the work to a few tasks.
    """
    return df.repartition(target_parallelism(df.sparkSession))


def target_parallelism(spark: SparkSession) -> int:
    """Return the number of tasks needed to fully utilise the cluster."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(shuffle_partitions, spark.sparkContext.defaultParallelism)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames that have the same columns, matching columns by name."""
    return reduce(DataFrame.unionByName, dfs)
