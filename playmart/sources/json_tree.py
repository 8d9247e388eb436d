"""Readers for directory trees of JSON Lines files.

A data file ends in `.json`, can be at any depth under the root, and has no path segment that starts
with a dot or an underscore. `src_file` is its path relative to the root.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    count,
    explode,
    format_string,
    isnotnull,
    lit,
    monotonically_increasing_id,
    raise_error,
    replace,
    rtrim,
    substr,
    unix_micros,
    url_decode,
    when,
)

from playmart.folders import Folder
from playmart.functions.json_text import is_blank, parse_object
from playmart.operators.joins import LookupTable, lookup_join, union_all
from playmart.operators.ordered import Sequences
from playmart.schema import POSITION_COLUMNS, Feed
from playmart.scratch import materialize

RECURSIVE_READ_OPTIONS = {
    "recursiveFileLookup": "true",
    "pathGlobFilter": "*.json",
    "lineSep": "\n",
}


def is_data_file(path: Column) -> Column:
    """Return whether a root-relative path refers to a data file."""
    prefixed_path = concat(lit("/"), path)
    return (
        path.endswith(".json")
        & ~prefixed_path.contains("/.")
        & ~prefixed_path.contains("/_")
    )


def _source_path(spark: SparkSession, root: str) -> Column:
    """Return the path of each row's source file, relative to `root`."""
    # File paths are URIs. Slicing at a fixed byte offset is cheap, which matters as it runs per row.
    root_bytes = len(Folder(spark, root).uri().rstrip("/").encode())
    uri = col("_metadata.file_path")
    relative_path = substr(uri.cast("binary"), lit(root_bytes + 2)).cast("string")
    decoded_path = url_decode(replace(relative_path, lit("+"), lit("%2B")))
    return when(uri.contains("%"), decoded_path).otherwise(relative_path)


def to_data_lines(text_df: DataFrame, root: str) -> DataFrame:
    """Extract the data file lines from a batch or streaming text scan of `root`.

    `split` is the starting byte offset of the file split that contains the line.
    """
    line = col("value")
    lines = text_df.select(
        _source_path(text_df.sparkSession, root).alias("src_file"),
        col("_metadata.file_block_start").alias("split"),
        when(line.endswith("\r"), rtrim(line, lit("\r")))
        .otherwise(line)
        .alias("raw_line"),
    )
    return lines.filter(is_data_file(col("src_file")))


def list_files(spark: SparkSession, root: str, folder: str = "") -> DataFrame:
    """Return `src_file` and `modified` for each data file, without opening it."""
    files = (
        spark.read.format("binaryFile")
        .options(**RECURSIVE_READ_OPTIONS)
        .load(f"{root}/{folder}")
    )
    return files.select(
        _source_path(spark, root).alias("src_file"),
        col("modificationTime").alias("modified"),
    ).filter(is_data_file(col("src_file")))


def _scan_text(spark: SparkSession, root: str, folder: str = "") -> DataFrame:
    if not (Folder(spark, root) / folder).exists():
        raise FileNotFoundError(f"No input at {root}/{folder}")
    return (
        spark.read.options(**RECURSIVE_READ_OPTIONS)
        .format("text")
        .load(f"{root}/{folder}")
    )


def _scan_lines(spark: SparkSession, root: str, folder: str = "") -> DataFrame:
    return to_data_lines(_scan_text(spark, root, folder), root)


def parse_lines(lines: DataFrame, feed: Feed) -> DataFrame:
    """Parse `raw_line`, adding the feed's typed columns and a `fault` column.

    `fault` is null for a valid line. Otherwise the typed columns are null, and `fault` is `blank`,
    `not_object` (not a single complete JSON object) or `wrong_type` (type mismatch in a numeric
    field). Every declared field is validated, even if the caller does not select it.
    """
    line, record = col("raw_line"), col("_record")
    # A generator stops the optimizer from inlining the parse into each later filter and projection.
    parsed_df = lines.withColumn(
        "_record", explode(array(parse_object(line, feed.fields)))
    )
    fault = (
        when(record.isNotNull(), None)
        .when(is_blank(line), "blank")
        .when(parse_object(line, {}).isNull(), "not_object")
        .otherwise("wrong_type")
    )
    fields = [record[name].alias(name.lower()) for name in feed.fields]
    return parsed_df.select(*lines.columns, *fields, fault.alias("fault"))


def scan_feed(
    spark: SparkSession, root: str, feed: Feed, strict: bool = False
) -> DataFrame:
    """Return `src_file` and the typed fields of each valid line, in one pass with no shuffle.

    Invalid lines are skipped. With `strict`, any non-blank invalid line fails the query.
    """
    parsed_df = parse_lines(_scan_lines(spark, root), feed)
    fault = col("fault")
    is_valid = fault.isNull()
    if strict:
        message = format_string(
            "Unreadable line (%s) in %s: %s", fault, "src_file", "raw_line"
        )
        is_valid = when(fault != "blank", raise_error(message)).otherwise(is_valid)
    return parsed_df.filter(is_valid).select("src_file", *feed.columns)


def read_lines(spark: SparkSession, root: str) -> DataFrame:
    """Return every line of the data files as `src_file`, `src_seq` and `raw_line`."""
    return _with_line_numbers(_with_scan_order(_scan_lines(spark, root)))


def read_feed(
    spark: SparkSession,
    root: str,
    feed: Feed,
    skip_df: DataFrame | None = None,
    folder: str = "",
) -> DataFrame:
    """Parse a directory tree once and return each line with its source position and typed fields.

    Invalid lines have a `fault` and keep their `raw_line`, so that a load can quarantine them.
    Files whose `src_file` is in `skip_df` are excluded. If `folder` is given, only that subfolder
    of the root is listed and read.
    """
    if skip_df is None:
        lines = _with_scan_order(_scan_lines(spark, root, folder))
    else:
        lines = _scan_unloaded_lines(spark, root, folder, skip_df)
    invalid_line = when(isnotnull("fault"), col("raw_line"))
    return _with_line_numbers(
        parse_lines(lines, feed).withColumn("raw_line", invalid_line)
    )


def _scan_unloaded_lines(
    spark: SparkSession, root: str, folder: str, skip_df: DataFrame
) -> DataFrame:
    """Scan the files not in `skip_df`, pruning by path and modification time.

    Skipped files that precede all pending files in either order are never opened. For append-only
    input that covers nearly all of them, so a daily load does not reread historical data.
    """
    text_df = _scan_text(spark, root, folder)
    pending_files = list_files(spark, root, folder).join(
        skip_df, "src_file", "left_anti"
    )
    lookup = LookupTable.of(pending_files, ["src_file"])
    min_path, min_mtime = lookup.rows.agg(
        F.min("src_file"), F.min(unix_micros("modified"))
    ).first()
    mtime = unix_micros("_metadata.file_modification_time")
    text_df = text_df.filter(
        (_source_path(spark, root) >= lit(min_path)) & (mtime >= lit(min_mtime))
    )
    return lookup.matching(_with_scan_order(to_data_lines(text_df, root)))


def _with_scan_order(lines: DataFrame) -> DataFrame:
    return lines.withColumn("_scanned", monotonically_increasing_id())


def _with_line_numbers(lines: DataFrame) -> DataFrame:
    """Convert scan IDs to per-file line numbers, even when a file is split across tasks.

    Scan IDs are consecutive within a split but nondeterministic across scans, so the rows are
    materialized first. The window processes only one row per split. If there are too many splits
    to broadcast, the lines are shuffled once here instead of by each downstream consumer.
    """
    lines, split_keys = materialize(lines), ["src_file", "split"]
    splits = lines.groupBy(*split_keys).agg(
        count("*").alias("size"), F.max("_scanned").alias("last")
    )
    cumulative_lines = F.sum("size").over(
        Window.partitionBy("src_file").orderBy("split")
    )
    offset = (cumulative_lines - col("last")).alias("_shift")
    offsets = LookupTable.of(splits.select(*split_keys, offset), split_keys)
    data_columns = [
        name for name in lines.columns if name not in (*split_keys, "_scanned")
    ]
    numbered_df = (
        lines.join(offsets.hinted, split_keys)
        .withColumn("src_seq", col("_scanned") + col("_shift"))
        .select(*POSITION_COLUMNS, *data_columns)
    )
    return numbered_df if offsets.is_small else materialize(numbered_df)


def file_report(spark: SparkSession, roots: dict[str, str]) -> DataFrame:
    """Report each input file's non-blank line count and position in the load order.

    `roots` maps a dataset name to its root. Files containing only blank lines are excluded.
    """
    line_count_dfs = [
        _scan_lines(spark, root)
        .filter(~is_blank(col("raw_line")))
        .groupBy(lit(dataset).alias("dataset"), "src_file")
        .agg(count("*").alias("line_count"))
        for dataset, root in roots.items()
    ]
    files = Sequences.evenly_sliced(
        union_all(line_count_dfs), ["dataset"], ["src_file"]
    )
    file_counts = files.rows.groupBy("dataset").agg(count("*").alias("files_found"))
    return lookup_join(files.with_row_number("file_number"), file_counts, ["dataset"])
