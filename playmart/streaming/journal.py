"""Exactly-once processing of micro-batches into multiple tables.

Spark's file sink writes each batch exactly once to a journal table, tagged with its timestamp.
Journaled batches are then passed to a callback in order, and each is marked as applied when the
callback returns. The journal makes retries safe: a replayed batch contains the same rows, and
earlier batches remain readable. `foreachBatch` provides no such history, and from Python it
requires a callback server listening in the application.
"""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_set, current_timestamp, unix_micros
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from playmart.folders import Folder
from playmart.scratch import temporary_steps

_JOURNAL = "journal"
_BATCH_STAMP_COLUMN = "batch_stamp"
_POLL_SECONDS = 2


class MicroBatch(NamedTuple):
    """A single micro-batch of a stream.

    Attributes:
        rows: The rows of this batch.
        retry: Whether a previous run may have partially applied this batch before stopping.
        history: The rows of this batch and all earlier batches that the journal still retains.
    """

    rows: DataFrame
    retry: bool
    history: DataFrame


class ExpiredBatchError(RuntimeError):
    """An unapplied batch expired from the sink's metadata log. Its data files still exist."""


def start_file_sink(
    stream: DataFrame,
    state: Folder,
    table: str,
    interval: str | None,
    *partition_columns: str,
    retention: str | None = None,
) -> StreamingQuery:
    """Start a Parquet sink that appends to `state / table`, with its checkpoint under `state`.

    With a trigger `interval` such as "1 minute", the query keeps running. Without one, it stops
    after processing the available data, and the next run resumes from there. With a `retention`
    such as "7d", older files expire from the sink's metadata log and are hidden from readers.
    """
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = (
        stream.writeStream.format("parquet")
        .partitionBy(*partition_columns)
        .trigger(**trigger)
    )
    if retention:
        writer = writer.option("retention", retention)
    return writer.start(
        (state / table).path, checkpointLocation=(state / "checkpoint").path
    )


class _Journal:
    """The persisted batches of one stream, with markers recording which have been applied."""

    def __init__(self, state: Folder, schema: StructType):
        self._folder = state / _JOURNAL
        self._marks = state / "applied"
        self._schema = schema
        self._applied = {int(name) for name in self._marks.names()}

    def apply_waiting(
        self, process_batch: Callable[[MicroBatch], None], after_stop: bool = False
    ) -> None:
        """Apply pending batches in order. With `after_stop`, flag the first as a possible retry."""
        started = {
            int(name.split("=")[1])
            for name in self._folder.names()
            if name.startswith(_BATCH_STAMP_COLUMN)
        }
        unapplied = started - self._applied
        if not unapplied:
            return
        # Reading through the sink's metadata log excludes files from uncommitted batches.
        spark = self._folder.spark
        batch_ts = col(_BATCH_STAMP_COLUMN)
        rows = spark.read.schema(self._schema).parquet(self._folder.path)
        pending = sorted(
            rows.filter(batch_ts.isin(unapplied)).agg(collect_set(batch_ts)).first()[0]
        )
        # Only the latest batch can be uncommitted, so any other missing from the log has expired.
        if expired := unapplied - {*pending, max(started)}:
            batch_dir = self._folder / f"{_BATCH_STAMP_COLUMN}={min(expired)}"
            raise ExpiredBatchError(
                f"Load {batch_dir.path} by hand, and mark it in {self._marks.path}"
            )
        for index, current_ts in enumerate(pending):
            batch = rows.filter(batch_ts == current_ts).drop(_BATCH_STAMP_COLUMN)
            history = rows.filter(~batch_ts.isin(pending[index + 1 :])).drop(
                _BATCH_STAMP_COLUMN
            )
            with temporary_steps(spark):
                process_batch(MicroBatch(batch, after_stop and index == 0, history))
            self._marks.mark(str(current_ts))
            self._applied.add(current_ts)


def for_each_batch(
    stream: DataFrame,
    state_dir: str,
    process_batch: Callable[[MicroBatch], None],
    interval: str | None = None,
    retention: str | None = None,
) -> None:
    """Run a stateless stream and call `process_batch` for each batch, resuming from `state_dir`.

    Returns once the available data is processed or, with an `interval`, when the query is stopped.

    Every batch reads the journal's metadata log. If `process_batch` needs no history, set
    `retention` to bound the log's size. A batch pending for longer raises `ExpiredBatchError`.
    """
    state = Folder(stream.sparkSession, state_dir)
    timestamped = stream.withColumn(
        _BATCH_STAMP_COLUMN, unix_micros(current_timestamp())
    )
    journal = _Journal(state, timestamped.schema)
    journal.apply_waiting(process_batch, after_stop=True)
    query = start_file_sink(
        timestamped, state, _JOURNAL, interval, _BATCH_STAMP_COLUMN, retention=retention
    )
    try:
        while not query.awaitTermination(_POLL_SECONDS):
            if interval:
                journal.apply_waiting(process_batch)
    finally:
        query.stop()
    journal.apply_waiting(process_batch)
