"""Jobs that run the star-schema transforms and lookups on a dataset."""

from pyspark.sql import DataFrame, SparkSession

from playmart.sources.datasets import Dataset, read_table, read_tables
from playmart.star import catalog, matching, plays, users

_LOG_AND_CATALOG = ("log_events", "stored_songs", "stored_artists")


def _valid_plays(spark: SparkSession, data: Dataset) -> DataFrame:
    return plays.valid_plays(read_table(spark, data, "log_events"))


def play_events(spark: SparkSession, data: Dataset) -> DataFrame:
    """Extract song plays from the log, with a parsed timestamp and a cleaned user agent."""
    return plays.play_events(read_table(spark, data, "log_events"))


def dim_artists(spark: SparkSession, data: Dataset) -> DataFrame:
    """Build the artist dimension from the song records."""
    return catalog.build_artists(read_table(spark, data, "song_records"))


def dim_songs(spark: SparkSession, data: Dataset) -> DataFrame:
    """Build the song dimension from the song records."""
    return catalog.build_songs(read_table(spark, data, "song_records"))


def dim_time(spark: SparkSession, data: Dataset) -> DataFrame:
    """Build the time dimension: each distinct play timestamp with its calendar attributes."""
    return plays.build_time_rows(_valid_plays(spark, data))


def dim_users(spark: SparkSession, data: Dataset) -> DataFrame:
    """Build the user dimension from the log."""
    return users.build_users(_valid_plays(spark, data))


def users_first_per_file(spark: SparkSession, data: Dataset) -> DataFrame:
    """Return each user's attributes per log file, taken from their first play in that file."""
    return users.first_play_per_file(_valid_plays(spark, data))


def user_level_history(spark: SparkSession, data: Dataset) -> DataFrame:
    """Build each user's history of free and paid periods, which the dimension does not retain."""
    return users.build_level_history(read_table(spark, data, "log_events"))


def stale_user_levels(spark: SparkSession, data: Dataset) -> DataFrame:
    """Find users whose level in the dimension differs from that of their latest play."""
    return users.find_stale_levels(_valid_plays(spark, data))


def stale_user_details(spark: SparkSession, data: Dataset) -> DataFrame:
    """Find names and genders that changed after being loaded from the user's first play."""
    return users.find_stale_details(_valid_plays(spark, data))


def fact_songplays(spark: SparkSession, data: Dataset) -> DataFrame:
    """Build one fact row per valid play, with song and artist ids from the stored catalog."""
    return matching.build_facts(*read_tables(spark, data, *_LOG_AND_CATALOG))


def played_catalog(spark: SparkSession, data: Dataset) -> DataFrame:
    """Return the stored catalog entries with at least one play in the log."""
    return matching.played_catalog(*read_tables(spark, data, *_LOG_AND_CATALOG))


def match_plays_shared_titles(spark: SparkSession, data: Dataset) -> DataFrame:
    """Match plays against a catalog that allows duplicate song titles."""
    return matching.match_shared_titles(
        *read_tables(spark, data, "log_events", "song_records")
    )


def match_plays_tolerant(spark: SparkSession, data: Dataset) -> DataFrame:
    """Match plays to stored songs on trimmed, lowercased keys, with a 2-second length tolerance."""
    return matching.match_fuzzy(*read_tables(spark, data, *_LOG_AND_CATALOG))


def songs_with_artists(spark: SparkSession, data: Dataset) -> DataFrame:
    """Join the stored songs to their artists."""
    return catalog.songs_with_artists(
        *read_tables(spark, data, "stored_songs", "stored_artists")
    )


def matched_plays(spark: SparkSession, data: Dataset) -> DataFrame:
    """Return the stored plays that were matched to a catalog song."""
    return read_table(spark, data, "stored_songplays").filter(plays.is_resolved())


def song_by_title(
    spark: SparkSession, data: Dataset, title: str = "Opener"
) -> DataFrame:
    """Look up a stored song by exact title."""
    return catalog.song_by_title(read_table(spark, data, "stored_songs"), title)


def distinct_artist_names(spark: SparkSession, data: Dataset) -> DataFrame:
    """Return the distinct artist names across the warehouse and the song records."""
    return catalog.artist_names(
        *read_tables(spark, data, "stored_artists", "song_records")
    )
