"""Match plays to catalog songs. The log identifies songs only by title, artist name and length."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct, when

from playmart.functions.values import normalize_text, nan_to_null
from playmart.operators.joins import LookupTable, lookup_join
from playmart.operators.ranking import first_per_key
from playmart.schema import POSITION_COLUMNS, SONGPLAYS
from playmart.star.catalog import valid_records
from playmart.star.plays import fact_id, is_play, valid_plays

LOOKUP_KEY = ("song", "artist", "length")
SONG_IDS = ("song_id", "artist_id")


def as_catalog(df: DataFrame, *extra_cols: str) -> DataFrame:
    """Select the song ids, with title, artist name and duration aliased to the log's columns."""
    return df.select(
        *extra_cols,
        *SONG_IDS,
        col("title").alias("song"),
        col("name").alias("artist"),
        nan_to_null("duration").cast("double").alias("length"),
    )


def lookup_catalog(songs: DataFrame, artists: DataFrame) -> DataFrame:
    """Build the lookup catalog for plays by inner joining songs to artists."""
    return as_catalog(
        lookup_join(songs, artists.select("artist_id", "name"), ["artist_id"], "inner")
    )


def song_index(catalog: DataFrame) -> LookupTable:
    """Deduplicate a catalog to one song per lookup key to prevent join fan-out.

    The lowest song id is kept, and `candidates` counts the songs with that key. Joining the index
    to plays adds the ids of the exactly matching song, or nulls if there is no match.
    """
    index_df = catalog.groupBy(*LOOKUP_KEY).agg(
        F.min(struct(*SONG_IDS)).alias("lowest"), count("*").alias("candidates")
    )
    return LookupTable.of(
        index_df.select(*LOOKUP_KEY, "lowest.*", "candidates"), LOOKUP_KEY
    )


def build_facts(
    events: DataFrame, songs: DataFrame, artists: DataFrame, random_ids: bool = False
) -> DataFrame:
    """Return one fact row for each valid play, with its source position."""
    plays = song_index(lookup_catalog(songs, artists)).add_to(valid_plays(events))
    return plays.withColumn("id", fact_id(random_ids)).select(
        *POSITION_COLUMNS, *SONGPLAYS.columns
    )


def played_catalog(
    events: DataFrame, songs: DataFrame, artists: DataFrame
) -> DataFrame:
    """Return the catalog entries that exactly match at least one play."""
    played_keys = events.filter(is_play()).select(*LOOKUP_KEY).distinct()
    entries = lookup_catalog(songs, artists).join(
        played_keys, list(LOOKUP_KEY), "left_semi"
    )
    return entries.select(*SONG_IDS, *LOOKUP_KEY)


def match_shared_titles(events: DataFrame, records: DataFrame) -> DataFrame:
    """Match every play against a catalog deduplicated by id only, so titles and names may repeat.

    `candidates` is the number of matching songs; the one with the lowest id is selected.
    """
    valid_df = valid_records(records)
    songs = valid_df.select(*POSITION_COLUMNS, *SONG_IDS, "title", "duration")
    artists = valid_df.select(*POSITION_COLUMNS, "artist_id", "name")
    catalog = lookup_catalog(
        first_per_key(songs, ["song_id"], POSITION_COLUMNS),
        first_per_key(artists, ["artist_id"], POSITION_COLUMNS),
    )
    matched_df = song_index(catalog).add_to(events.filter(is_play()))
    return matched_df.select(*POSITION_COLUMNS, *SONG_IDS, "candidates").fillna(
        0, ["candidates"]
    )


def match_fuzzy(
    events: DataFrame, songs: DataFrame, artists: DataFrame, tolerance: float = 2.0
) -> DataFrame:
    """Match plays on trimmed, lowercased title and artist, and length within `tolerance` seconds.

    Candidates are ranked by length difference, then song id. `match_kind` is exact, tolerant or
    none. Matching runs once per distinct lookup key rather than once per play.
    """
    plays = events.filter(is_play()).select(*POSITION_COLUMNS, *LOOKUP_KEY)
    normalized_keys = {
        "loose_song": normalize_text("song"),
        "loose_artist": normalize_text("artist"),
    }
    played_keys = plays.select(*LOOKUP_KEY).distinct().withColumns(normalized_keys)
    catalog = (
        lookup_catalog(songs, artists)
        .withColumns(normalized_keys)
        .select(*normalized_keys, *SONG_IDS, struct(*LOOKUP_KEY).alias("entry"))
    )
    match_kind = when(struct(*LOOKUP_KEY) == col("entry"), "exact").otherwise(
        "tolerant"
    )
    candidates = (
        lookup_join(played_keys, catalog, list(normalized_keys), "inner")
        .withColumn("gap", F.abs(col("entry.length") - col("length")))
        .filter(col("gap") <= tolerance)
        .select(*LOOKUP_KEY, "gap", *SONG_IDS, match_kind.alias("match_kind"))
    )
    best_matches = LookupTable.of(
        first_per_key(candidates, LOOKUP_KEY, ["gap", "song_id"]), LOOKUP_KEY
    )
    matched_df = best_matches.add_to(plays).fillna("none", ["match_kind"])
    return matched_df.select(*POSITION_COLUMNS, *SONG_IDS, "match_kind")
