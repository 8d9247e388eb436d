"""Job entry points that run the analytics reports on a dataset."""

from pyspark.sql import DataFrame, SparkSession

from playmart.analytics import affinity, audience, charts, sessions, sketches
from playmart.scratch import materialize
from playmart.sources.datasets import Dataset, read_table, read_tables

_EVENTS_TABLE = "log_events"
_PLAYS_TABLE = "stored_songplays"
_SONGS_TABLE = "stored_songs"
_ARTISTS_TABLE = "stored_artists"
_USERS_TABLE = "stored_users"


def top_songs(spark: SparkSession, data: Dataset) -> DataFrame:
    """Return the 100 most played songs, with their artist names and listener counts."""
    return charts.top_songs(
        *read_tables(spark, data, _PLAYS_TABLE, _SONGS_TABLE, _ARTISTS_TABLE)
    )


def weekly_song_chart(spark: SparkSession, data: Dataset) -> DataFrame:
    """Return each week's top 20 songs, with last week's position and their weeks on the chart."""
    return charts.weekly_chart(read_table(spark, data, _PLAYS_TABLE))


def top_artists_by_location(spark: SparkSession, data: Dataset) -> DataFrame:
    """Return the three most played artists in each listener location."""
    return charts.top_artists_by_location(
        *read_tables(spark, data, _PLAYS_TABLE, _ARTISTS_TABLE)
    )


def trending_songs(spark: SparkSession, data: Dataset) -> DataFrame:
    """Find songs whose weekly listener count is at least twice the previous four-week average."""
    return charts.trending_songs(read_table(spark, data, _PLAYS_TABLE))


def release_decade_share(spark: SparkSession, data: Dataset) -> DataFrame:
    """Compute each release decade's share of free and paid plays."""
    return charts.decade_shares(*read_tables(spark, data, _PLAYS_TABLE, _SONGS_TABLE))


def plays_by_artist_region(spark: SparkSession, data: Dataset) -> DataFrame:
    """Aggregate plays by artist location on a five-degree grid."""
    return charts.plays_by_region(
        *read_tables(spark, data, _PLAYS_TABLE, _ARTISTS_TABLE)
    )


def user_listening_profile(spark: SparkSession, data: Dataset) -> DataFrame:
    """Summarise each user's activity counts, first and last play times and most played artist."""
    return audience.listening_profiles(
        *read_tables(spark, data, _USERS_TABLE, _PLAYS_TABLE)
    )


def play_activity_cube(spark: SparkSession, data: Dataset) -> DataFrame:
    """Count plays and listeners by weekday, hour, level and gender, with all subtotals."""
    return audience.activity_cube(
        *read_tables(spark, data, _PLAYS_TABLE, "stored_time", _USERS_TABLE)
    )


def active_users_rolling(spark: SparkSession, data: Dataset) -> DataFrame:
    """Count 1-, 7- and 28-day active users and new users for each date."""
    return audience.rolling_active_users(read_table(spark, data, _PLAYS_TABLE))


def cohort_retention(spark: SparkSession, data: Dataset) -> DataFrame:
    """Compute weekly retention, with cohorts defined by the week of each user's first play."""
    return audience.cohort_retention(read_table(spark, data, _PLAYS_TABLE))


def listening_streaks(spark: SparkSession, data: Dataset) -> DataFrame:
    """Return each user's longest and current streaks of consecutive listening days."""
    return audience.listening_streaks(read_table(spark, data, _PLAYS_TABLE))


def peak_concurrent_plays(spark: SparkSession, data: Dataset) -> DataFrame:
    """Compute each date's peak number of concurrent plays, for capacity planning."""
    return audience.peak_concurrency(
        *read_tables(spark, data, _PLAYS_TABLE, _SONGS_TABLE)
    )


def platform_share(spark: SparkSession, data: Dataset) -> DataFrame:
    """Count monthly plays, listeners and paid plays by client platform."""
    return audience.platform_shares(read_table(spark, data, _PLAYS_TABLE))


def session_summary(spark: SparkSession, data: Dataset) -> DataFrame:
    """Summarise each session: time range, event, play and error counts, entry and exit pages."""
    return sessions.session_summary(read_table(spark, data, _EVENTS_TABLE))


def page_transitions(spark: SparkSession, data: Dataset) -> DataFrame:
    """Count page-to-page transitions and session exits."""
    return sessions.page_transitions(read_table(spark, data, _EVENTS_TABLE))


def song_skip_rates(spark: SparkSession, data: Dataset) -> DataFrame:
    """Estimate how often each song is skipped before its halfway point."""
    return sessions.skip_rates(read_table(spark, data, _EVENTS_TABLE))


def upgrade_funnel(spark: SparkSession, data: Dataset) -> DataFrame:
    """Build each free user's conversion funnel, from first free play to first paid play."""
    return sessions.upgrade_funnel(read_table(spark, data, _EVENTS_TABLE))


def shared_account_overlaps(spark: SparkSession, data: Dataset) -> DataFrame:
    """Find accounts with overlapping sessions in different locations."""
    return sessions.shared_account_overlaps(read_table(spark, data, _PLAYS_TABLE))


def song_co_listening(spark: SparkSession, data: Dataset) -> DataFrame:
    """Return each song's top 10 co-occurring songs, ranked by number of shared sessions."""
    return affinity.top_co_listened_songs(read_table(spark, data, _PLAYS_TABLE))


def frequent_artist_sets(spark: SparkSession, data: Dataset) -> DataFrame:
    """Find sets of two to four artists that frequently co-occur in sessions, to seed playlists."""
    return affinity.find_frequent_artist_sets(read_table(spark, data, _PLAYS_TABLE))


def artist_flow_rank(spark: SparkSession, data: Dataset) -> DataFrame:
    """Rank artists by PageRank over artist-to-artist transitions within sessions."""
    return affinity.compute_artist_pagerank(read_table(spark, data, _PLAYS_TABLE))


def similar_listeners(spark: SparkSession, data: Dataset) -> DataFrame:
    """Find user pairs whose artist sets have a high Jaccard similarity."""
    return affinity.find_similar_listeners(read_table(spark, data, _PLAYS_TABLE))


def artist_communities(spark: SparkSession, data: Dataset) -> DataFrame:
    """Cluster artists by shared listeners, as a proxy for the genres missing from the catalog."""
    return affinity.detect_artist_communities(
        *read_tables(spark, data, _PLAYS_TABLE, _ARTISTS_TABLE)
    )


def approx_artist_listeners(spark: SparkSession, data: Dataset) -> DataFrame:
    """Estimate each artist's distinct listener count."""
    return sketches.estimate_artist_listeners(read_table(spark, data, _PLAYS_TABLE))


def approx_rolling_reach(spark: SparkSession, data: Dataset) -> DataFrame:
    """Estimate rolling 28-day distinct listeners and songs from materialized daily sketches."""
    daily_sketches = materialize(
        sketches.build_daily_sketches(read_table(spark, data, _PLAYS_TABLE))
    )
    return sketches.estimate_rolling_reach(daily_sketches)


def approx_length_quantiles(spark: SparkSession, data: Dataset) -> DataFrame:
    """Estimate song length percentiles across plays for each subscription level."""
    return sketches.estimate_length_quantiles(read_table(spark, data, _EVENTS_TABLE))


def approx_heavy_songs(spark: SparkSession, data: Dataset) -> DataFrame:
    """Estimate play counts for heavy-hitter songs in the raw log, including non-catalog songs."""
    return sketches.find_heavy_hitter_songs(read_table(spark, data, _EVENTS_TABLE))
