"""Streaming sources for the feeds. Any streaming DataFrame with the same columns also works."""

from pyspark.sql import DataFrame, SparkSession

from playmart.schema import Feed
from playmart.sources.json_tree import (
    RECURSIVE_READ_OPTIONS,
    to_data_lines,
    parse_lines,
)


def read_parsed_stream(spark: SparkSession, input_dir: str, feed: Feed) -> DataFrame:
    """Stream a feed's parsed rows and their source positions from Parquet files in `input_dir`.

    Each micro-batch contains all files added since the previous one. For jobs that depend on load
    order, deliver whole source files in path order.
    """
    return spark.readStream.schema(feed.parsed_ddl).parquet(
        input_dir, recursiveFileLookup=True
    )


def read_json_stream(spark: SparkSession, root: str, feed: Feed) -> DataFrame:
    """Stream the JSON files under `root`, dropping lines that fail to parse.

    Line numbers are unavailable in a stream, so this is meant for the live tables, which need no
    source positions. To load a JSON directory into the warehouse incrementally, call
    `load_directories` again; it reads only the new files.
    """
    raw_lines = (
        spark.readStream.format("text").options(**RECURSIVE_READ_OPTIONS).load(root)
    )
    parsed = parse_lines(to_data_lines(raw_lines, root), feed)
    return parsed.filter("fault IS NULL").select("src_file", *feed.columns)
