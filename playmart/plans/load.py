"""Idempotent ingestion of source files into the warehouse.

The warehouse tracks started and finished files in a load manifest. Finished files are skipped, so
any load can be rerun, or resumed after an interruption, with the same arguments. Files are
identified by feed and path, and must be immutable once delivered.
"""

import logging
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count_if, lit, spark_partition_id, when

from playmart.folders import Folder
from playmart.operators.constraints import file_sizes
from playmart.operators.joins import LookupTable, union_all
from playmart.plans.batch import (
    Batch,
    LoadError,
    LoadReport,
    Rejection,
    first_rejection,
)
from playmart.plans.staging import fatal_records
from playmart.schema import LOADED_FILES, LOG_FEED, SONG_FEED, Feed, Layout
from playmart.scratch import materialize_with_metrics, temporary_steps
from playmart.session import run_concurrently
from playmart.sources.json_tree import read_feed
from playmart.sources.warehouse import Warehouse
from playmart.star.plays import validate_plays
from playmart.star.screening import get_quarantine_rows

log = logging.getLogger(__name__)


class FileRejectedError(LoadError):
    """Raised when a strict load stops at the file in `rejection`; earlier files were loaded."""

    def __init__(self, rejection: Rejection):
        super().__init__(f"Refused {rejection}; the files before it were loaded")
        self.rejection = rejection


class InputBatch:
    """Parsed song records and log events, excluding files that are already loaded."""

    def __init__(
        self,
        warehouse: Warehouse,
        records: DataFrame | None = None,
        events: DataFrame | None = None,
    ):
        inputs = {SONG_FEED.name: records, LOG_FEED.name: events}
        self._warehouse = warehouse
        self._rows = {feed: df for feed, df in inputs.items() if df is not None}
        if not self._rows:
            raise ValueError("A delivery needs song records, log events or both")
        files = union_all(
            file_sizes(df).withColumn("feed", lit(feed))
            for feed, df in self._rows.items()
        )
        manifest_by_file = warehouse.read(LOADED_FILES.name).groupBy("feed", "src_file")
        file_states = manifest_by_file.agg(bool_or("finished").alias("finished"))
        is_pending = ~col("finished").eqNullSafe(True)
        has_duplicate_positions = (
            is_pending & col("repeats") & (col("feed") == LOG_FEED.name)
        )
        files, self._file_counts = materialize_with_metrics(
            files.join(file_states, ["feed", "src_file"], "left"),
            pending=count_if(is_pending),
            interrupted=count_if(~col("finished")),
            finished=count_if("finished"),
            first_crowded=F.min(when(has_duplicate_positions, col("src_file"))),
        )
        self._files = files.filter(is_pending)

    @property
    def is_empty(self) -> bool:
        """Whether all input files have already been loaded."""
        return self._file_counts["pending"] == 0

    def write(self, strict: bool = False) -> LoadReport:
        """Validate and write the rows. Files count as interrupted until `finish` is called."""
        if file_with_duplicates := self._file_counts["first_crowded"]:
            raise LoadError(
                f"Two events share a line: songplays.id duplicate in {file_with_duplicates}"
            )
        log.info("Loading %(pending)d files, skipping %(finished)d", self._file_counts)
        records = self._pending_rows(SONG_FEED)
        events = self._pending_rows(LOG_FEED)
        batch = Batch(
            self._warehouse, records, events, retry=self._file_counts["interrupted"] > 0
        )
        batch.validate(strict)
        self._note_files(finished=False)
        return batch.write()

    def finish(self) -> None:
        """Mark the files as loaded in the manifest."""
        self._note_files(finished=True)

    def _pending_rows(self, feed: Feed) -> DataFrame | None:
        df = self._rows.get(feed.name)
        if df is None or self._file_counts["finished"] == 0:
            return df
        pending_files = self._files.filter(col("feed") == feed.name).select("src_file")
        return LookupTable.of(pending_files, ["src_file"]).matching(df)

    def _note_files(self, finished: bool) -> None:
        manifest_entries = self._files.withColumn("finished", lit(finished))
        self._warehouse.append(LOADED_FILES.name, manifest_entries)


def get_loaded_files(warehouse: Warehouse, feed: Feed) -> DataFrame:
    """Return `src_file` and `row_count` for each fully loaded file in a feed."""
    manifest = warehouse.read(LOADED_FILES.name)
    finished_files = manifest.filter((col("feed") == feed.name) & col("finished"))
    return finished_files.select("src_file", "row_count")


def load(
    warehouse: Warehouse,
    records: DataFrame | None = None,
    events: DataFrame | None = None,
    strict: bool = False,
) -> LoadReport:
    """Merge parsed song records, then parsed log events, into the warehouse.

    Artists, songs and time rows are inserted if absent, users are upserted, and each valid play
    becomes a fact. Existing facts are never rematched. Rejected rows go to the quarantine table;
    with `strict`, they raise `LoadError` instead and nothing is written.
    """
    with temporary_steps(warehouse.spark):
        input_batch = InputBatch(warehouse, records, events)
        if input_batch.is_empty:
            return LoadReport()
        report = input_batch.write(strict)
        input_batch.finish()
        return report


def load_directories(
    warehouse: Warehouse,
    song_root: str | None = None,
    log_root: str | None = None,
    strict: bool = False,
    subdir: str = "",
) -> LoadReport:
    """Incrementally load new JSON files from either or both root directories.

    With `strict`, each file is loaded all-or-nothing, songs first. The first file with an invalid
    row raises `FileRejectedError` after the preceding files have been loaded.

    Spark keeps the full input file listing in memory. For a tree with many millions of files, load
    one `subdir` of the root at a time, in path order.
    """

    def read_new_files(root: str | None, feed: Feed) -> DataFrame | None:
        if root is None:
            return None
        return read_feed(warehouse.spark, root, feed, loaded_files[feed.name], subdir)

    loaded_files = {
        feed.name: get_loaded_files(warehouse, feed) for feed in (SONG_FEED, LOG_FEED)
    }
    loaded_files = {
        feed: None if files.isEmpty() else files for feed, files in loaded_files.items()
    }
    with temporary_steps(warehouse.spark):
        records, events = run_concurrently(
            warehouse.spark,
            partial(read_new_files, song_root, SONG_FEED),
            partial(read_new_files, log_root, LOG_FEED),
        )
        if not strict:
            return load(warehouse, records, events)
        report, failure = _load_before_failure(warehouse, records, events)
    if failure:
        raise FileRejectedError(failure)
    return report


def full_load(
    spark: SparkSession,
    song_root: str,
    log_root: str,
    db_name: str,
    location: str,
    layout: Layout = Layout(),
    strict: bool = False,
) -> Warehouse:
    """Reset the warehouse `db_name` at `location`, then load all song and log files."""
    for root in (song_root, log_root):
        if not Folder(spark, root).exists():
            raise FileNotFoundError(
                f"No input at {root}; the warehouse was left as it is"
            )
    warehouse = Warehouse.reset(spark, db_name, location, layout)
    load_directories(warehouse, song_root, log_root, strict)
    return warehouse


def split_by_path(
    df: DataFrame, max_batches: int, skip: DataFrame | None = None
) -> list[DataFrame]:
    """Split `df` into at most `max_batches` ascending path ranges with similar file counts.

    Files whose `src_file` is in `skip` are not counted and are never used as range boundaries.
    """
    path = col("src_file")
    files = df.select(path).distinct()
    if skip is not None:
        files = files.join(skip, "src_file", "left_anti")
    partitioned_files = files.repartitionByRange(max_batches, path).withColumn(
        "part", spark_partition_id()
    )
    path_ranges = partitioned_files.groupBy("part").agg(F.min(path), F.max(path))
    return [
        df.filter(path.between(first, last))
        for _, first, last in sorted(path_ranges.collect())
    ]


def load_in_batches(
    warehouse: Warehouse, events: DataFrame, max_batches: int
) -> list[LoadReport]:
    """Load log events in path-ordered batches, so a restart reprocesses at most one batch."""
    batches = split_by_path(
        events, max_batches, skip=get_loaded_files(warehouse, LOG_FEED)
    )
    return [load(warehouse, events=batch_df) for batch_df in batches]


def load_until_failure(warehouse: Warehouse, events: DataFrame) -> Rejection | None:
    """Load log files in path order, each all-or-nothing, until one contains an invalid row.

    All files are validated in one pass, then those preceding the failed file are loaded together.
    Returns the rejection that stopped the load, or None if every file was loaded.
    """
    return _load_before_failure(warehouse, None, events)[1]


def _load_before_failure(
    warehouse: Warehouse, records: DataFrame | None, events: DataFrame | None
) -> tuple[LoadReport, Rejection | None]:
    if failure := records and first_rejection(fatal_records(warehouse, records)):
        records = records.filter(col("src_file") < failure.src_file)
        events = None
    elif failure := events and first_rejection(
        get_quarantine_rows(validate_plays(events), LOG_FEED)
    ):
        events = events.filter(col("src_file") < failure.src_file)
    if failure:
        log.warning("The load stops at %s", failure)
    return load(warehouse, records, events), failure


def file_status(failure: Rejection | None) -> Column:
    """Return the load status of each `src_file`, given the failure that ended the load, if any."""
    path = col("src_file")
    failed_path = lit(failure and failure.src_file)
    return (
        when(path == failed_path, "failed")
        .when(path > failed_path, "not_reached")
        .otherwise("loaded")
    )
