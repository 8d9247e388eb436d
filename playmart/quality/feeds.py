"""Feed quality checks: malformed lines, schema drift, and duplicate, lost and late events."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    date_diff,
    greatest,
    inline,
    isnotnull,
    isnull,
    lit,
    regexp_substr,
    shiftright,
    struct,
    to_date,
    when,
    xxhash64,
)

from playmart.functions.instants import from_epoch_ms, is_epoch_ms
from playmart.functions.json_text import field_types, shape
from playmart.operators.joins import LookupTable
from playmart.operators.ordered import Sequences
from playmart.schema import LOG_FEED, POSITION_COLUMNS, Feed
from playmart.sources.json_tree import is_data_file, parse_lines

_LINES_PER_BUCKET_BITS = 16


def unreadable_lines(lines: DataFrame, feed: Feed) -> DataFrame:
    """Return the non-blank lines of data files that fail to parse, as quarantine rows."""
    parsed = parse_lines(lines.filter(is_data_file(col("src_file"))), feed)
    return parsed.filter(col("fault") != "blank").select(
        lit(feed.name).alias("feed"),
        *POSITION_COLUMNS,
        col("fault").alias("reason"),
        col("raw_line").alias("content"),
    )


def field_drift(lines: DataFrame, feed: Feed) -> DataFrame:
    """Return each observed top-level field and JSON type, and whether the field is declared.

    A file has few distinct JSON shapes, so lines are counted by shape before exploding the fields.
    If a line has a duplicate key, its last value is used.
    """
    shape_counts = (
        lines.filter(is_data_file(col("src_file")))
        .groupBy("src_file", shape(col("raw_line")).alias("shape"))
        .agg(count("*").alias("lines"))
    )
    return (
        shape_counts.select("src_file", "lines", inline(field_types(col("shape"))))
        .groupBy(
            lit(feed.name).alias("dataset"),
            col("name").alias("field_name"),
            "json_type",
        )
        .agg(
            F.sum("lines").alias("line_count"),
            count_distinct("src_file").alias("file_count"),
            F.min("src_file").alias("first_file"),
        )
        .withColumn("declared", col("field_name").isin(*feed.fields))
    )


def find_duplicate_events(events: DataFrame) -> DataFrame:
    """Return the first occurrence of each duplicated event, with its number of copies.

    Duplicates are rare, so a count by 64-bit hash first finds the candidate rows. Only those are
    then compared field by field.
    """
    fields = list(LOG_FEED.columns)
    hashed = events.withColumn("digest", xxhash64(*fields))
    duplicate_hashes = hashed.groupBy("digest").count().filter(col("count") > 1)
    counts_by_file = (
        LookupTable.of(duplicate_hashes, ["digest"])
        .add_to(hashed)
        .filter(isnotnull("count"))
        .groupBy(*fields, "src_file")
        .agg(F.min("src_seq").alias("src_seq"), count("*").alias("copies"))
    )
    event_counts = counts_by_file.groupBy(*fields).agg(
        F.min(struct(*POSITION_COLUMNS)).alias("first"),
        F.sum("copies").alias("copies"),
        count("*").alias("file_count"),
        F.max("src_file").alias("last_file"),
    )
    return event_counts.filter(col("copies") > 1).select(
        "first.*", "userid", "ts", "page", "copies", "file_count", "last_file"
    )


def estimate_lost_events(events: DataFrame) -> DataFrame:
    """Estimate the number of lost events per date from gaps in session sequence numbers.

    The app numbers the events of a session from 0, even after a logout, so any missing number below
    the maximum is a lost event. Losses at the end of a session are undetectable, as are those masked
    by another user's session with the same id, so the counts are lower bounds. A session is
    attributed to the date of its first event, or to null if no event has a valid timestamp.
    """
    ts = col("ts")
    sequence_number = col("iteminsession")
    sessions = (
        events.filter(isnotnull("sessionid") & (sequence_number >= 0))
        .groupBy("sessionid")
        .agg(
            F.min(when(is_epoch_ms(ts), ts)).alias("ts"),
            (F.max(sequence_number).cast("bigint") + 1).alias("sent"),
            count_distinct(sequence_number).alias("received"),
        )
    )
    lost_count = col("sent") - col("received")
    return sessions.groupBy(to_date(from_epoch_ms(ts)).alias("start_date")).agg(
        count("*").alias("sessions"),
        count_if(lost_count > 0).alias("sessions_with_gaps"),
        F.sum("received").alias("received"),
        F.sum(lost_count).alias("lost"),
        (F.sum(lost_count) / F.sum("sent")).alias("loss_rate"),
    )


def count_late_events(events: DataFrame) -> DataFrame:
    """Count the undated, late-arriving and out-of-order events in each log file.

    An event is late if it predates the date in the file's path. It is out of order if an earlier
    line of the same file has a later timestamp.
    """
    ts = col("ts")
    event_times = events.select(
        *POSITION_COLUMNS, when(is_epoch_ms(ts), ts).alias("ts")
    )
    bucket_id = shiftright("src_seq", _LINES_PER_BUCKET_BITS)
    file_sequences = Sequences.sliced_by(
        event_times, ["src_file"], ["src_seq"], bucket_id
    )
    counts_by_date = (
        file_sequences.with_running_max(latest=ts)
        .groupBy("src_file", to_date(from_epoch_ms(ts)).alias("event_date"))
        .agg(
            count("*").alias("events"),
            count_if(ts < col("latest")).alias("out_of_order"),
        )
    )
    date_text = regexp_substr("src_file", lit("[0-9]{4}-[0-9]{2}-[0-9]{2}"))
    days_late = date_diff("file_date", "event_date")

    def count_events_where(condition: Column) -> Column:
        return F.sum(when(condition, col("events")).otherwise(0))

    return (
        counts_by_date.withColumn(
            "file_date", when(date_text >= "0001", date_text.try_cast("date"))
        )
        .groupBy("src_file", "file_date")
        .agg(
            F.sum("events").alias("event_count"),
            count_events_where(isnull("event_date")).alias("undated"),
            count_events_where(days_late > 0).alias("late"),
            greatest(F.max(days_late), lit(0)).alias("max_days_late"),
            F.sum("out_of_order").alias("out_of_order"),
        )
    )
