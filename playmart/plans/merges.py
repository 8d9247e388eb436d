"""Single-table merges of a feed, for jobs that own only the target table.

All merges are idempotent.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, struct, when

from playmart.operators.joins import lookup_join
from playmart.schema import POSITION_COLUMNS
from playmart.scratch import materialize
from playmart.sources.warehouse import Warehouse
from playmart.star.catalog import new_dimension_rows, validate_records, valid_records
from playmart.star.plays import new_time_rows, valid_plays, materialize_with_months
from playmart.star.screening import get_valid_rows
from playmart.star.users import merge_users

_CONFLICT_OUTCOMES = {"song_id": "id_taken", "title": "title_taken"}


def merge_artists(warehouse: Warehouse, records: DataFrame) -> DataFrame:
    """Insert artists from song records, skipping key conflicts, and return the inserted rows."""
    new_artists = new_dimension_rows(
        valid_records(records), warehouse.star["artists"], warehouse.read("artists")
    )
    warehouse.append("artists", new_artists)
    return new_artists.drop(*POSITION_COLUMNS)


def merge_songs(warehouse: Warehouse, records: DataFrame) -> DataFrame:
    """Insert songs, skipping key conflicts, and return each record's merge outcome.

    `outcome` is invalid, id_taken, title_taken or inserted. Conflicts are checked against existing
    rows and those inserted by earlier records. `kept_song_id` identifies the inserted song or the
    one it conflicts with. The artist foreign key is not validated here.
    """
    table = warehouse.star["songs"]
    existing_songs = warehouse.read("songs")
    validated_df = validate_records(records)
    new_songs = new_dimension_rows(get_valid_rows(validated_df), table, existing_songs)
    warehouse.append("songs", new_songs)

    position = struct(*POSITION_COLUMNS)
    all_songs = new_songs.withColumn("since", position).unionByName(
        existing_songs, allowMissingColumns=True
    )
    is_invalid = isnotnull("reason")
    outcome = when(is_invalid, "invalid")
    resolved_id = when(is_invalid, None)
    for key in table.unique:
        match_col = f"{key}_holder"
        song_lookup = all_songs.select(key, struct("song_id", "since").alias(match_col))
        validated_df = lookup_join(validated_df, song_lookup, [key])
        matched_song = col(match_col)
        has_conflict = matched_song.isNotNull() & (
            matched_song["since"].isNull() | (matched_song["since"] < position)
        )
        outcome = outcome.when(has_conflict, _CONFLICT_OUTCOMES[key])
        resolved_id = resolved_id.when(has_conflict, matched_song["song_id"])
    return validated_df.select(
        *POSITION_COLUMNS,
        "song_id",
        outcome.otherwise("inserted").alias("outcome"),
        resolved_id.otherwise(col("song_id")).alias("kept_song_id"),
    )


def merge_time(warehouse: Warehouse, events: DataFrame) -> DataFrame:
    """Insert missing play timestamps, including late-arriving ones, and return the new rows."""
    timestamps, months = materialize_with_months(
        valid_plays(events).select("start_time").distinct()
    )
    inserted_df = new_time_rows(timestamps, warehouse.read("time", months))
    warehouse.append("time", inserted_df)
    return inserted_df


def upsert_users(warehouse: Warehouse, plays: DataFrame) -> DataFrame:
    """Upsert users from valid plays, inserting new users and updating `level` for existing ones.

    Returns all users with the `action` taken. The table is replaced atomically.
    """
    merged_users = materialize(merge_users(warehouse.read("users"), plays))
    warehouse.table("users").replace(merged_users)
    return merged_users
