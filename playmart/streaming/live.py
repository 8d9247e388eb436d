"""Live aggregate tables, updated incrementally from the log event stream.

Late events are never dropped, so there is no watermark and Spark's aggregation state would grow
without bound. The aggregates are stored in date-partitioned Parquet tables instead, and each batch
overwrites only the affected partitions.

Each class stores all its data under `state_dir`. `follow` resumes from there and, without an
`interval`, returns after processing the available data; `read` returns the current result.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    desc,
    expr,
    lit,
    to_date,
    when,
)

from playmart.folders import Folder
from playmart.functions.instants import HOUR_MS, MINUTE_MS, from_epoch_ms, is_epoch_ms
from playmart.functions.values import has_text, is_positive_finite
from playmart.operators.joins import LookupTable
from playmart.operators.ranking import top_n_per_key
from playmart.operators.runs import merge_intervals
from playmart.star.matching import LOOKUP_KEY, lookup_catalog, song_index
from playmart.star.plays import is_play
from playmart.streaming.journal import MicroBatch, for_each_batch

_Transform = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class _DatePartitionedTable:
    """A Parquet table partitioned by `play_date`. `columns` is the DDL of the other columns."""

    folder: Folder
    columns: str

    def read(self) -> DataFrame:
        reader = self.folder.spark.read.schema(f"{self.columns}, play_date date")
        return reader.parquet(self.folder.create().path)

    def replace_dates(self, df: DataFrame) -> None:
        rebalanced = df.hint("rebalance", "play_date")
        writer = rebalanced.write.option("partitionOverwriteMode", "dynamic")
        writer.parquet(self.folder.path, mode="overwrite", partitionBy="play_date")

    def absorb(
        self,
        batch: MicroBatch,
        aggregate: _Transform,
        prepare: _Transform = lambda df: df,
    ) -> Column:
        """Merge a batch into its date partitions and return a predicate that selects them.

        `prepare` maps the stream's rows to the table's schema. On a retry, some partitions may
        already include the batch, so all affected ones are rebuilt from the stream's history.
        """
        dates = batch.rows.agg(collect_set("play_date")).first()[0]
        partition_filter = col("play_date").isin(dates)
        if batch.retry:
            rows_to_merge = prepare(batch.history.filter(partition_filter))
        else:
            rows_to_merge = (
                self.read().filter(partition_filter).unionByName(prepare(batch.rows))
            )
        self.replace_dates(aggregate(rows_to_merge))
        return partition_filter


def _plays_with_date(events: DataFrame) -> DataFrame:
    plays = events.filter(is_play() & is_epoch_ms(col("ts")))
    return plays.withColumn("play_date", to_date(from_epoch_ms(col("ts"))))


def _bigint_one() -> Column:
    return lit(1).cast("bigint")


class HourlyPlays:
    """Play counts and total seconds played per hour and subscription level."""

    def __init__(self, spark: SparkSession, state_dir: str):
        self._state = Folder(spark, state_dir)
        self._hours = _DatePartitionedTable(
            self._state / "hours",
            "hour_start timestamp_ntz, level string, plays bigint, total_seconds double",
        )

    def follow(self, events: DataFrame, interval: str | None = None) -> None:
        """Update the hourly totals from a stream of log events."""
        seconds = when(is_positive_finite("length"), col("length")).otherwise(0)
        plays = _plays_with_date(events).select(
            "play_date",
            from_epoch_ms(col("ts") - col("ts") % HOUR_MS).alias("hour_start"),
            "level",
            _bigint_one().alias("plays"),
            seconds.alias("total_seconds"),
        )
        for_each_batch(plays, self._state.path, self._apply, interval)

    def read(self) -> DataFrame:
        """Return `hour_start`, `level`, `plays` and `total_seconds`."""
        return self._hours.read().drop("play_date")

    def _apply(self, batch: MicroBatch) -> None:
        sums = [F.sum(name).alias(name) for name in ("plays", "total_seconds")]
        self._hours.absorb(
            batch, lambda df: df.groupBy("play_date", "hour_start", "level").agg(*sums)
        )


class DailyTopSongs:
    """The most played catalog songs per date. All are counted, as any may reach the top N later."""

    def __init__(self, spark: SparkSession, state_dir: str, size: int = 10):
        self._state = Folder(spark, state_dir)
        self._size = size
        counts_ddl = "song_id string, title string, plays bigint"
        self._counts = _DatePartitionedTable(self._state / "counts", counts_ddl)
        self._chart = _DatePartitionedTable(
            self._state / "chart", f"position int, {counts_ddl}"
        )

    def follow(
        self,
        events: DataFrame,
        songs: DataFrame,
        artists: DataFrame,
        interval: str | None = None,
    ) -> None:
        """Count the streamed plays that match the catalog as of the start of this call."""
        plays = _plays_with_date(events).select("play_date", *LOOKUP_KEY)
        song_lookup = song_index(lookup_catalog(songs, artists))
        for_each_batch(
            plays,
            self._state.path,
            lambda batch: self._apply(batch, song_lookup),
            interval,
        )

    def read(self) -> DataFrame:
        """Return `play_date`, `position`, `song_id`, `title` and `plays`."""
        return self._chart.read().select(
            "play_date", "position", "song_id", "title", "plays"
        )

    def _apply(self, batch: MicroBatch, song_lookup: LookupTable) -> None:
        def count_and_match(plays: DataFrame) -> DataFrame:
            counts = plays.groupBy("play_date", *LOOKUP_KEY).agg(
                count("*").alias("plays")
            )
            matched = counts.join(song_lookup.hinted, song_lookup.keys)
            return matched.select(
                "play_date", "song_id", col("song").alias("title"), "plays"
            )

        def sum_play_counts(counts: DataFrame) -> DataFrame:
            by_song = counts.groupBy("play_date", "song_id", "title")
            return by_song.agg(F.sum("plays").alias("plays"))

        partition_filter = self._counts.absorb(batch, sum_play_counts, count_and_match)
        counts = self._counts.read().filter(partition_filter)
        order_by = [desc("plays"), "song_id"]
        self._chart.replace_dates(
            top_n_per_key(counts, ["play_date"], order_by, self._size)
        )


class ListeningSpells:
    """Per-user listening sessions, which end after more than `idle_minutes` without a play.

    Sessions are stored split at midnight and merged on read. A late play can therefore merge two
    sessions while only its own date partition is rewritten.
    """

    def __init__(self, spark: SparkSession, state_dir: str, idle_minutes: int = 30):
        self._state = Folder(spark, state_dir)
        self._gap = idle_minutes * MINUTE_MS
        self._spells = _DatePartitionedTable(
            self._state / "spells",
            "userid string, started bigint, ended bigint, size bigint",
        )

    def follow(self, events: DataFrame, interval: str | None = None) -> None:
        """Merge plays from a stream of log events into the stored sessions."""
        plays = _plays_with_date(events).filter(has_text("userid"))
        play_times = plays.select("play_date", "userid", "ts", "ts", _bigint_one())
        play_intervals = play_times.toDF(
            "play_date", "userid", "started", "ended", "size"
        )
        for_each_batch(
            play_intervals,
            self._state.path,
            lambda batch: self._spells.absorb(batch, self._merge),
            interval,
        )

    def read(self) -> DataFrame:
        """Return `userid`, `started`, `ended` and `plays` for all sessions, including open ones."""
        return merge_intervals(self._spells.read(), ["userid"], self._gap).select(
            "userid",
            from_epoch_ms(col("started")).alias("started"),
            from_epoch_ms(col("ended")).alias("ended"),
            col("size").alias("plays"),
        )

    def _merge(self, intervals: DataFrame) -> DataFrame:
        # Intervals that start in the same gap-sized time bucket belong to one session.
        # Pre-aggregating them reduces even the most active user to a few dozen rows per date.
        buckets = intervals.groupBy(
            "play_date", "userid", expr(f"started DIV {self._gap}")
        ).agg(
            F.min("started").alias("started"),
            F.max("ended").alias("ended"),
            F.sum("size").alias("size"),
        )
        return merge_intervals(buckets, ["play_date", "userid"], self._gap)
