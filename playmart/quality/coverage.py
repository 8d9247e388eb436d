"""Reports on catalog coverage of played songs."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    desc,
    lit,
    nullif,
)

from playmart.functions.values import normalize_text, nan_to_null
from playmart.operators.joins import LookupTable, lookup_join
from playmart.operators.ranking import top_n
from playmart.scratch import materialize
from playmart.star.catalog import songs_with_artists
from playmart.star.matching import LOOKUP_KEY, lookup_catalog
from playmart.star.plays import is_play

# The columns that must match a catalog song for each reason, ordered from strictest to loosest.
_JOIN_KEYS_BY_REASON = {
    "matched": LOOKUP_KEY,
    "length_differs": ("song", "artist"),
    "artist_differs": ("song",),
    "title_spelling": ("loose_song",),
}


def count_match_reasons(
    events: DataFrame, songs: DataFrame, artists: DataFrame
) -> DataFrame:
    """Count each log file's plays that match the catalog, and its unmatched plays by reason.

    The reason is computed once per distinct song, artist and length. Each file has at most six
    reasons, so its shares are cheap to compute with a window function.
    """
    normalized_title = normalize_text("song")
    catalog = materialize(
        lookup_catalog(songs, artists).withColumn("loose_song", normalized_title)
    )
    plays = events.filter(is_play()).withColumn("length", nan_to_null("length"))
    play_keys = (
        plays.select(*LOOKUP_KEY)
        .dropna()
        .distinct()
        .withColumn("loose_song", normalized_title)
    )
    for reason, join_keys in _JOIN_KEYS_BY_REASON.items():
        catalog_keys = (
            catalog.select(*join_keys).distinct().withColumn(reason, lit(reason))
        )
        play_keys = lookup_join(play_keys, catalog_keys, join_keys)
    match_reason = coalesce(*_JOIN_KEYS_BY_REASON, lit("unknown_song")).alias("reason")
    return (
        LookupTable.of(play_keys.select(*LOOKUP_KEY, match_reason), LOOKUP_KEY)
        .add_to(plays)
        .fillna("missing_field", ["reason"])
        .groupBy("src_file", "reason")
        .agg(count("*").alias("plays"))
        .withColumn(
            "share", col("plays") / F.sum("plays").over(Window.partitionBy("src_file"))
        )
    )


def rank_missing_songs(
    events: DataFrame, songs: DataFrame, artists: DataFrame, limit: int = 100
) -> DataFrame:
    """Rank the most played (title, artist) pairs missing from the catalog, ignoring duration."""
    join_keys = ["song", "artist"]
    play_counts = (
        events.filter(is_play())
        .dropna(subset=join_keys)
        .groupBy(*join_keys)
        .agg(
            count("*").alias("plays"),
            count_distinct(nullif(col("userid"), lit(""))).alias("listeners"),
        )
    )
    catalog_keys = materialize(
        songs_with_artists(songs, artists).select("title", "name").toDF(*join_keys)
    )
    ranked = top_n(
        play_counts.join(catalog_keys, join_keys, "left_anti"),
        [desc("plays"), *join_keys],
        limit,
    )
    return ranked.select("position", *join_keys, "plays", "listeners")
