"""Deduplication of redelivered events in the log stream."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from playmart.folders import Folder
from playmart.schema import LOG_FEED, to_ddl
from playmart.session import default_settings
from playmart.streaming.journal import start_file_sink

EVENT_KEY = ("userid", "sessionid", "iteminsession", "ts", "page")

_ROCKSDB_STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


class DistinctEvents:
    """An append-only table of events, deduplicated regardless of how late a duplicate arrives.

    Spark's state store retains every key indefinitely, so keys are stored on disk in RocksDB
    unless the session configures another provider.
    """

    def __init__(self, spark: SparkSession, state_dir: str):
        self._state = Folder(spark, state_dir)

    def follow(self, events: DataFrame, interval: str | None = None) -> None:
        """Append new events from a stream. Without an `interval`, process only available data."""

        # Streaming deduplication has no map-side aggregation, so a heavily duplicated event would
        # skew one task. Deduplicating each Arrow batch first leaves only a few copies to shuffle.
        def deduplicate_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                groups = pa.table(batch).group_by(batch.schema.names, use_threads=False)
                yield from groups.aggregate([]).to_batches()

        keys = events.select(*EVENT_KEY)
        deduplicated = keys.mapInArrow(
            deduplicate_batches, keys.schema
        ).dropDuplicates()
        spark = events.sparkSession
        shuffle_settings = {
            "spark.sql.shuffle.partitions": str(spark.sparkContext.defaultParallelism)
        }
        with default_settings(spark, _ROCKSDB_STATE_STORE_SETTINGS | shuffle_settings):
            query = start_file_sink(deduplicated, self._state, "events", interval)
        try:
            query.awaitTermination()
        finally:
            query.stop()

    def read(self) -> DataFrame:
        """Return the key columns of each event seen so far."""
        schema = to_ddl({name: LOG_FEED.columns[name] for name in EVENT_KEY})
        return self._state.spark.read.schema(schema).parquet(
            (self._state / "events").create().path
        )
