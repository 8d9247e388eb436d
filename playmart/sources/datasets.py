"""The named input tables that jobs read.

| Name                                   | Content                                        |
|----------------------------------------|------------------------------------------------|
| song_lines, log_lines                  | Unparsed lines: src_file, src_seq and raw_line |
| song_records, log_events               | Parsed feeds with src_file and src_seq         |
| stored_artists, ..., stored_songplays  | The five warehouse tables                      |
| mirror_artists, ..., mirror_songplays  | Their unvalidated replicas, each with a row_id |
"""

from collections.abc import Callable
from functools import cache, partial
from os import PathLike

from pyspark.sql import DataFrame, SparkSession

from playmart.schema import LOG_FEED, SONG_FEED, STAR_TABLES
from playmart.session import run_concurrently
from playmart.sources.json_tree import read_feed, read_lines
from playmart.sources.warehouse import Warehouse

# A folder that holds each table as `<name>.parquet`, or a function that returns a table by name.
Dataset = str | PathLike | Callable[[str], DataFrame]


class MissingInput(LookupError):
    """Raised when the dataset has no source configured for a required table."""


def read_table(spark: SparkSession, data: Dataset, name: str) -> DataFrame:
    """Read one table from a dataset."""
    return (
        data(name) if callable(data) else spark.read.parquet(f"{data}/{name}.parquet")
    )


def read_tables(spark: SparkSession, data: Dataset, *names: str) -> list[DataFrame]:
    """Read several tables from a dataset and return them in the requested order."""
    return run_concurrently(
        spark, *(partial(read_table, spark, data, name) for name in names)
    )


def read_stored(
    spark: SparkSession, data: Dataset, *names: str
) -> dict[str, DataFrame]:
    """Return warehouse tables keyed by unprefixed name. Defaults to all five."""
    names = names or tuple(STAR_TABLES)
    return dict(
        zip(names, read_tables(spark, data, *(f"stored_{name}" for name in names)))
    )


def read_mirror(spark: SparkSession, data: Dataset) -> dict[str, DataFrame]:
    """Return the five warehouse mirror tables keyed by unprefixed name."""
    return dict(
        zip(
            STAR_TABLES,
            read_tables(spark, data, *(f"mirror_{name}" for name in STAR_TABLES)),
        )
    )


def live_dataset(
    spark: SparkSession,
    warehouse: Warehouse | None = None,
    song_root: str | None = None,
    log_root: str | None = None,
) -> Dataset:
    """Return a dataset that lazily reads stored tables from a warehouse and feeds from JSON."""
    feed_sources = {"song": (song_root, SONG_FEED), "log": (log_root, LOG_FEED)}

    @cache
    def load_table(name: str) -> DataFrame:
        source, suffix = name.split("_", 1)
        if source == "stored":
            if warehouse is None:
                raise MissingInput(f"{name} needs a warehouse")
            return warehouse.read(suffix).select(*STAR_TABLES[suffix].columns)
        if source not in feed_sources:
            raise MissingInput(f"{name} needs a folder of tables")
        root, feed = feed_sources[source]
        if root is None:
            raise MissingInput(f"{name} needs the root of the {source} files")
        if suffix == "lines":
            return read_lines(spark, root)
        return (
            read_feed(spark, root, feed)
            .filter("fault IS NULL")
            .drop("fault", "raw_line")
        )

    return load_table
