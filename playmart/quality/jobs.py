"""Jobs that run the data quality reports on a dataset."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from playmart.operators.joins import union_all
from playmart.quality import artists, coverage, feeds, rules, warehouse
from playmart.schema import (
    LOG_FEED,
    POSITION_COLUMNS,
    QUARANTINE,
    SONG_FEED,
    STAR_TABLES,
    Feed,
)
from playmart.sources.datasets import (
    Dataset,
    read_mirror,
    read_stored,
    read_table,
    read_tables,
)
from playmart.sources.warehouse import Warehouse

_BOTH_FEEDS = ("song_records", "log_events")
_LOG_AND_CATALOG = ("log_events", "stored_songs", "stored_artists")


def _report_on_raw_lines(
    spark: SparkSession, data: Dataset, report: Callable[[DataFrame, Feed], DataFrame]
) -> DataFrame:
    return union_all(
        report(read_table(spark, data, f"{feed.name}_lines"), feed)
        for feed in (SONG_FEED, LOG_FEED)
    )


def malformed_line_quarantine(
    spark: SparkSession, data: Dataset, target: Warehouse | None = None
) -> DataFrame:
    """Append the malformed lines of both feeds to a quarantine table, and return that table.

    Writes to `target`, or to a scratch warehouse by default. Already quarantined lines are skipped.
    """
    target = target or Warehouse.scratch(spark)
    malformed = _report_on_raw_lines(spark, data, feeds.unreadable_lines)
    existing = target.read(QUARANTINE.name)
    target.append(
        QUARANTINE.name,
        malformed.join(existing, ["feed", *POSITION_COLUMNS], "left_anti"),
    )
    return target.read(QUARANTINE.name).select(
        col("feed").alias("dataset"),
        *POSITION_COLUMNS,
        col("content").alias("raw_line"),
        "reason",
    )


def json_field_drift(spark: SparkSession, data: Dataset) -> DataFrame:
    """Report the fields and JSON types observed in both feeds, flagging undeclared fields."""
    return _report_on_raw_lines(spark, data, feeds.field_drift)


def duplicate_log_events(spark: SparkSession, data: Dataset) -> DataFrame:
    """Find duplicate events that would inflate the fact table."""
    return feeds.find_duplicate_events(read_table(spark, data, "log_events"))


def late_event_report(spark: SparkSession, data: Dataset) -> DataFrame:
    """Count the late-arriving and out-of-order events in each log file."""
    return feeds.count_late_events(read_table(spark, data, "log_events"))


def lost_event_report(spark: SparkSession, data: Dataset) -> DataFrame:
    """Estimate the number of lost events per date from gaps in session sequence numbers."""
    return feeds.estimate_lost_events(read_table(spark, data, "log_events"))


def check_not_null(spark: SparkSession, data: Dataset) -> DataFrame:
    """Find incoming rows that would violate a not-null constraint."""
    return rules.find_missing_values(*read_tables(spark, data, *_BOTH_FEEDS))


def check_unique(spark: SparkSession, data: Dataset) -> DataFrame:
    """Find song and artist keys in the song records that are duplicated or already stored."""
    return rules.find_duplicate_keys(
        *read_tables(spark, data, "song_records", "stored_songs", "stored_artists")
    )


def check_ranges(spark: SparkSession, data: Dataset) -> DataFrame:
    """Find out-of-range durations and coordinates in the song records."""
    return rules.out_of_range(read_table(spark, data, "song_records"))


def check_foreign_keys(spark: SparkSession, data: Dataset) -> DataFrame:
    """Find stored and incoming foreign keys without a parent row in the warehouse."""
    return rules.find_foreign_key_violations(
        *read_tables(spark, data, *_BOTH_FEEDS), read_stored(spark, data)
    )


def check_user_fields(spark: SparkSession, data: Dataset) -> DataFrame:
    """Find user ids and genders in the plays that are invalid for their column types."""
    return rules.find_invalid_user_fields(read_table(spark, data, "log_events"))


def artist_attribute_conflicts(spark: SparkSession, data: Dataset) -> DataFrame:
    """Find artists whose records have conflicting names, locations or coordinates."""
    return artists.find_attribute_conflicts(read_table(spark, data, "song_records"))


def artist_identity_groups(spark: SparkSession, data: Dataset) -> DataFrame:
    """Group artist ids by shared names so that their conflicts can be resolved together."""
    return artists.build_identity_groups(
        *read_tables(spark, data, "song_records", "stored_artists")
    )


def similar_artist_names(spark: SparkSession, data: Dataset) -> DataFrame:
    """Suggest the closest stored artist for each misspelt artist name in the log."""
    return artists.suggest_similar_names(
        *read_tables(spark, data, "log_events", "stored_artists")
    )


def unmatched_play_reasons(spark: SparkSession, data: Dataset) -> DataFrame:
    """Count each log file's plays that match the catalog, and its unmatched plays by reason."""
    return coverage.count_match_reasons(*read_tables(spark, data, *_LOG_AND_CATALOG))


def missing_catalog_demand(spark: SparkSession, data: Dataset) -> DataFrame:
    """Rank the 100 most played songs that are missing from the catalog."""
    return coverage.rank_missing_songs(*read_tables(spark, data, *_LOG_AND_CATALOG))


def warehouse_acceptance_check(spark: SparkSession, data: Dataset) -> DataFrame:
    """Report the row counts and matched plays used to validate a completed load."""
    return warehouse.acceptance(read_stored(spark, data))


def warehouse_constraint_audit(spark: SparkSession, data: Dataset) -> DataFrame:
    """Report violations for every key, not-null, range and foreign-key rule of the stored tables."""
    return warehouse.constraint_audit(STAR_TABLES, read_stored(spark, data))


def compare_warehouses(spark: SparkSession, data: Dataset) -> DataFrame:
    """Return every key for which the warehouse mirror differs from the stored tables."""
    stored = read_stored(spark, data)
    mirror = read_mirror(spark, data)
    return union_all(
        warehouse.differences(STAR_TABLES[name], stored[name], mirror[name])
        for name in STAR_TABLES
    )


def warehouse_preview(spark: SparkSession, data: Dataset) -> DataFrame:
    """Return the first rows of each stored table in key order."""
    return warehouse.preview(read_stored(spark, data))
