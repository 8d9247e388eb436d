"""The artist and song dimensions, built from song records."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bool_or, col, lit, nullif, struct, to_json

from playmart.functions.values import nan_to_null
from playmart.operators.joins import lookup_join
from playmart.operators.merge import deduplicate_on_unique_keys, rows_to_insert
from playmart.operators.ranking import first_per_key
from playmart.schema import ARTISTS, POSITION_COLUMNS, SONG_FEED, SONGS, Table
from playmart.star.screening import get_valid_rows, validate_rows


def song_record_columns() -> dict[str, Column]:
    """Return the song and artist column expressions. The feed encodes an unknown year as 0."""
    return {
        "song_id": col("song_id"),
        "title": col("title"),
        "artist_id": col("artist_id"),
        "year": nullif(col("year"), lit(0)),
        "duration": nan_to_null("duration"),
        "name": col("artist_name"),
        "location": col("artist_location"),
        "latitude": nan_to_null("artist_latitude"),
        "longitude": nan_to_null("artist_longitude"),
    }


def record_to_json() -> Column:
    """Serialize a conformed record back to the song feed's JSON format."""
    artist_cols = [
        col(name).alias(f"artist_{name}") for name in list(ARTISTS.columns)[1:]
    ]
    return to_json(struct(*SONGS.columns, *artist_cols))


def validate_records(records: DataFrame) -> DataFrame:
    """Conform song records and set `reason` on those that violate a song or artist constraint."""
    return validate_rows(records, SONG_FEED, song_record_columns(), [SONGS, ARTISTS])


def valid_records(records: DataFrame) -> DataFrame:
    """Return the conformed records that pass validation for both dimensions."""
    return get_valid_rows(validate_records(records))


def new_dimension_rows(
    valid_df: DataFrame, table: Table, existing_df: DataFrame | None = None
) -> DataFrame:
    """Return the rows to insert into the artist or song dimension, with their source positions.

    Records are deduplicated in source order; a record that conflicts on any unique key is skipped.
    """
    incoming_df = valid_df.select(*POSITION_COLUMNS, *table.columns)
    if existing_df is None:
        return deduplicate_on_unique_keys(incoming_df, table.unique, POSITION_COLUMNS)
    return rows_to_insert(incoming_df, existing_df, table.unique, POSITION_COLUMNS)


def filter_by_artists(valid_df: DataFrame, artists: DataFrame) -> DataFrame:
    """Return the records whose `artist_id` exists in `artists`."""
    return lookup_join(
        valid_df, artists.select("artist_id"), ["artist_id"], "left_semi"
    )


def build_artists(records: DataFrame) -> DataFrame:
    """Build the artist dimension, unique on both id and name, keeping the first valid record."""
    return new_dimension_rows(valid_records(records), ARTISTS).drop(*POSITION_COLUMNS)


def build_songs(records: DataFrame) -> DataFrame:
    """Build the song dimension, unique on both id and title, for artists in the artist dimension."""
    valid_df = valid_records(records)
    return new_dimension_rows(
        filter_by_artists(valid_df, new_dimension_rows(valid_df, ARTISTS)), SONGS
    ).drop(*POSITION_COLUMNS)


def songs_with_artists(songs: DataFrame, artists: DataFrame) -> DataFrame:
    """Inner join songs to artists and return the columns of both."""
    joined_df = lookup_join(songs, artists, ["artist_id"], "inner")
    return joined_df.select(*{**SONGS.columns, **ARTISTS.columns})


def song_source_positions(songs: DataFrame, records: DataFrame) -> DataFrame:
    """Return each song's source position, taken from the first valid record with matching keys."""
    source_df = valid_records(records).select(*POSITION_COLUMNS, *SONGS.unique)
    return first_per_key(source_df, SONGS.unique, POSITION_COLUMNS).join(
        songs, list(SONGS.unique), "semi"
    )


def song_by_title(songs: DataFrame, title: str) -> DataFrame:
    """Return the songs with exactly this title."""
    return songs.filter(col("title") == title)


def artist_names(artists: DataFrame, records: DataFrame) -> DataFrame:
    """Return distinct artist names from the warehouse and song records, with an `is_stored` flag."""
    stored_df = artists.select("name", lit(True).alias("is_stored"))
    incoming_df = records.select(
        col("artist_name").alias("name"), lit(False).alias("is_stored")
    )
    names = stored_df.unionByName(incoming_df).dropna(subset=["name"])
    return names.groupBy("name").agg(bool_or("is_stored").alias("is_stored"))
