"""Validate incoming data against the warehouse constraints without loading it."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count_distinct,
    count_if,
    inline,
    isnotnull,
    lit,
    nullif,
    struct,
)

from playmart.functions.values import has_text, key_to_string, parse_unsigned_bigint
from playmart.operators.constraints import (
    Rule,
    find_row_violations,
    check_rules,
    not_null_rules,
    find_orphan_keys,
)
from playmart.operators.joins import union_all
from playmart.schema import (
    ARTISTS,
    POSITION_COLUMNS,
    SONGPLAYS,
    SONGS,
    STAR_TABLES,
    USERS,
    Table,
)
from playmart.star.catalog import song_record_columns
from playmart.star.plays import is_play


def find_missing_values(records: DataFrame, events: DataFrame) -> DataFrame:
    """Return each song record and play that violates a not-null constraint, once per column."""
    songs = records.withColumns(song_record_columns())
    plays = events.filter(is_play()).select(
        *POSITION_COLUMNS,
        col("ts").alias("start_time"),
        nullif(col("userid"), lit("")).alias("user_id"),
    )

    def find_null_violations(df: DataFrame, *tables: Table) -> DataFrame:
        rules = [rule for table in tables for rule in not_null_rules(table, df.columns)]
        return find_row_violations(df, rules, POSITION_COLUMNS, "string").drop(
            "bad_value"
        )

    return find_null_violations(songs, SONGS, ARTISTS).unionByName(
        find_null_violations(plays, SONGPLAYS, USERS)
    )


def out_of_range(records: DataFrame) -> DataFrame:
    """Return each out-of-range duration or coordinate in the song records."""
    rules = check_rules(SONGS) + check_rules(ARTISTS)
    return find_row_violations(
        records.withColumns(song_record_columns()), rules, POSITION_COLUMNS, "double"
    )


def find_invalid_user_fields(events: DataFrame) -> DataFrame:
    """Return each user id or gender in the plays that is invalid for its column type."""
    is_invalid_user_id = has_text("userid") & parse_unsigned_bigint("userid").isNull()
    rules = [
        Rule(USERS.name, "user_id", "not_a_number", is_invalid_user_id),
        *check_rules(USERS),
    ]
    plays = events.filter(is_play()).withColumn("user_id", col("userid"))
    return find_row_violations(plays, rules, POSITION_COLUMNS, "string")


def find_duplicate_keys(
    records: DataFrame, songs: DataFrame, artists: DataFrame
) -> DataFrame:
    """Return the unique-key values in the song records that are duplicated or already stored.

    `partners` counts the distinct values of the table's other unique key seen with each value. A
    count of one is a harmless duplicate; more is a conflict that will cause a load to drop rows.
    """

    def unpivot_keys(df: DataFrame, tables: list[Table], stored: bool) -> DataFrame:
        key_structs = [
            struct(
                lit(f"{table.name}.{key}").alias("rule"),
                col(key).alias("key_value"),
                col(other_key).alias("partner"),
            )
            for table in tables
            for key, other_key in (table.unique, reversed(table.unique))
        ]
        return df.select(inline(array(*key_structs)), lit(stored).alias("stored"))

    incoming_keys = unpivot_keys(
        records.withColumns(song_record_columns()), [SONGS, ARTISTS], stored=False
    )
    stored_keys = [
        unpivot_keys(songs, [SONGS], stored=True),
        unpivot_keys(artists, [ARTISTS], stored=True),
    ]
    return (
        union_all([incoming_keys, *stored_keys])
        .filter(isnotnull("key_value"))
        .groupBy("rule", "key_value")
        .agg(
            count_if(~col("stored")).alias("incoming_rows"),
            bool_or("stored").alias("is_stored"),
            count_distinct("partner").alias("partners"),
        )
        .filter(col("incoming_rows") + col("is_stored").cast("int") > 1)
    )


def find_foreign_key_violations(
    records: DataFrame, events: DataFrame, stored_tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Return each foreign-key value, stored or incoming, that has no row in its parent table."""
    foreign_keys = [
        (f"stored_{table.name}", stored_tables[table.name], column, parent)
        for table in STAR_TABLES.values()
        for column, parent in table.parents.items()
    ]
    user_ids = events.filter(is_play()).select(
        parse_unsigned_bigint("userid").alias("userid")
    )
    foreign_keys.append(("song_records", records, "artist_id", ARTISTS.name))
    foreign_keys.append(("log_events", user_ids, "userid", USERS.name))
    return union_all(
        find_orphan_keys(
            child_df, column, stored_tables[parent], STAR_TABLES[parent].key
        ).select(
            lit(f"{source}.{column}").alias("rule"),
            key_to_string(column, dict(child_df.dtypes)[column]).alias("missing_value"),
            "child_rows",
        )
        for source, child_df, column, parent in foreign_keys
    )
