"""DuckDB reference queries that give the tests the expected results of the loads and merges."""

from playmart.star.sql import (
    DIM_ARTISTS,
    DIM_SONGS,
    DIM_TIME,
    DIM_USERS,
    FACT_SONGPLAYS,
    PLAY_IS_VALID,
    SONG_INDEX,
    VALID_PLAYS,
    VALID_RECORDS,
    deduplicate_sql,
)


def insert_if_absent_sql(
    rows: str, stored: str, first_key: str, second_key: str
) -> str:
    """Return SQL for the `rows` that conflict on neither key if inserted into `stored` in order."""
    candidates_sql = f"""
        SELECT * FROM ({rows})
        WHERE {first_key} NOT IN (SELECT {first_key} FROM {stored})
          AND {second_key} NOT IN (SELECT {second_key} FROM {stored})"""
    return deduplicate_sql(candidates_sql, first_key, second_key)


NEW_ARTISTS = insert_if_absent_sql(VALID_RECORDS, "stored_artists", "artist_id", "name")

WAREHOUSE_RESET = """
SELECT substr(table_name, 8) AS table_name, ordinal_position::INT AS position, column_name,
       CASE data_type WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int'
            WHEN 'TIMESTAMP' THEN 'timestamp_ntz' ELSE lower(data_type) END AS data_type,
       ordinal_position = 1 OR table_name = 'stored_time'
           OR column_name IN ('start_time', 'title', 'duration', 'name') AS required,
       0::BIGINT AS row_count
FROM information_schema.columns WHERE starts_with(table_name, 'stored_')
"""

REBUILD_STAR_SCHEMA = f"""
WITH stored_artists AS ({DIM_ARTISTS}), stored_songs AS ({DIM_SONGS})
SELECT start_time, user_id, session_id, f.level, song_id, artist_id, week, last_name,
       u.level AS user_level
FROM ({FACT_SONGPLAYS}) f JOIN ({DIM_TIME}) USING (start_time) JOIN ({DIM_USERS}) u USING (user_id)
"""

_RECORDS_WITH_KNOWN_ARTISTS = (
    f"SELECT * FROM {VALID_RECORDS} SEMI JOIN artists USING (artist_id)"
)

_MERGED_CATALOG = f"""
artists AS (
    SELECT artist_id, name FROM stored_artists UNION ALL SELECT artist_id, name FROM {NEW_ARTISTS}
), songs AS (
    SELECT song_id, title, artist_id, duration FROM stored_songs
    UNION ALL
    SELECT song_id, title, artist_id, duration
    FROM {insert_if_absent_sql(_RECORDS_WITH_KNOWN_ARTISTS, "stored_songs", "song_id", "title")}
)"""

INCREMENTAL_LOAD = f"""
WITH {_MERGED_CATALOG}, plays AS {VALID_PLAYS},
sizes (table_name, rows_before, rows_after, updated, matched) AS (
    SELECT 'artists', (SELECT count(*) FROM stored_artists), count(*), NULL, NULL FROM artists
    UNION ALL
    SELECT 'songs', (SELECT count(*) FROM stored_songs), count(*), NULL, NULL FROM songs
    UNION ALL
    SELECT 'users', (SELECT count(*) FROM stored_users), count(*),
           (SELECT count(*) FROM stored_users s JOIN ({DIM_USERS}) u USING (user_id)
            WHERE s.level IS DISTINCT FROM u.level), NULL
    FROM (SELECT user_id FROM stored_users UNION SELECT user_id FROM plays)
    UNION ALL
    SELECT 'time', (SELECT count(*) FROM stored_time), count(*), NULL, NULL
    FROM (SELECT start_time FROM stored_time UNION SELECT start_time FROM plays)
    UNION ALL
    SELECT 'songplays', count(*), count(*) + (SELECT count(*) FROM plays), NULL,
           (SELECT count(*) FROM plays SEMI JOIN (FROM songs JOIN artists USING (artist_id))
            ON song = title AND artist = name AND length = duration AND NOT isnan(duration))
    FROM stored_songplays
)
SELECT table_name, rows_before, rows_after - rows_before AS inserted, rows_after, updated, matched
FROM sizes
"""

LOAD_RESTART_AFTER_STOP = f"""
SELECT src_file, count(*) AS event_count, count(id) AS facts, count(song_id) AS matched
FROM log_events LEFT JOIN ({FACT_SONGPLAYS}) USING (src_file, src_seq) GROUP BY src_file
"""

STRICT_LOAD_BY_FILE = f"""
WITH files AS (
    SELECT src_file, count(*) FILTER (page = 'NextSong') AS plays,
           count(*) FILTER (page = 'NextSong' AND NOT {PLAY_IS_VALID}) AS bad_plays
    FROM log_events GROUP BY src_file
)
SELECT *, CASE WHEN sum(bad_plays) OVER (ORDER BY src_file) > bad_plays THEN 'not_reached'
               WHEN bad_plays > 0 THEN 'failed' ELSE 'loaded' END AS status,
       CASE WHEN status = 'loaded' THEN plays ELSE 0 END AS facts
FROM files
"""

LOAD_RECONCILIATION = f"""
SELECT src_file, count(*) AS delivered,
       count(*) FILTER (page IS DISTINCT FROM 'NextSong') AS other_pages,
       count(*) FILTER (page = 'NextSong' AND {PLAY_IS_VALID}) AS facts,
       count(*) FILTER (page = 'NextSong' AND NOT {PLAY_IS_VALID}) AS quarantined,
       0::BIGINT AS unaccounted
FROM log_events GROUP BY src_file
"""

MERGE_ARTISTS_IF_ABSENT = f"""
SELECT *, false AS inserted FROM stored_artists
UNION ALL
SELECT artist_id, name, location, latitude, longitude, true FROM {NEW_ARTISTS}
"""

MERGE_SONGS_IF_ABSENT = f"""
WITH present AS (
    SELECT song_id, title, 0 AS turn FROM stored_songs
    UNION ALL
    SELECT song_id, title, turn
    FROM {insert_if_absent_sql(VALID_RECORDS, "stored_songs", "song_id", "title")}
)
SELECT src_file, src_seq, r.song_id,
       CASE WHEN v.turn IS NULL THEN 'invalid' WHEN by_id.turn IS NOT NULL THEN 'id_taken'
            WHEN by_title.turn IS NOT NULL THEN 'title_taken' ELSE 'inserted' END AS outcome,
       coalesce(by_id.song_id, by_title.song_id, v.song_id) AS kept_song_id
FROM song_records r LEFT JOIN {VALID_RECORDS} v USING (src_file, src_seq)
LEFT JOIN present by_id ON by_id.song_id = v.song_id AND by_id.turn < v.turn
LEFT JOIN present by_title ON by_title.title = v.title AND by_title.turn < v.turn
"""

MERGE_TIME_IF_ABSENT = f"""
SELECT *, false AS inserted FROM stored_time
UNION ALL
SELECT *, true FROM ({DIM_TIME}) ANTI JOIN stored_time USING (start_time)
"""

UPSERT_USER_LEVEL = f"""
WITH incoming AS ({DIM_USERS})
SELECT *, 'inserted' AS action FROM incoming ANTI JOIN stored_users USING (user_id)
UNION ALL
SELECT *, 'unchanged' FROM stored_users ANTI JOIN incoming USING (user_id)
UNION ALL
SELECT user_id, s.first_name, s.last_name, s.gender, i.level,
       CASE WHEN i.level IS DISTINCT FROM s.level THEN 'updated' ELSE 'unchanged' END
FROM stored_users s JOIN incoming i USING (user_id)
"""

REMATCH_UNRESOLVED_PLAYS = f"""
SELECT p.src_file, p.src_seq, arg_min(song_id, turn) AS song_id,
       arg_min(artist_id, turn) AS artist_id
FROM (FROM {VALID_PLAYS} ANTI JOIN {SONG_INDEX} USING (song, artist, length)) p
JOIN {VALID_RECORDS} ON song = title AND artist = name AND length = duration
GROUP BY p.src_file, p.src_seq
"""

REMOVE_REPEATED_PLAYS = (
    "SELECT min(id) AS id, * EXCLUDE (id) FROM stored_songplays GROUP BY ALL"
)

_REMAPPED_ORPHAN_SONGS = f"""
SELECT r.* REPLACE (a.artist_id AS artist_id)
FROM (FROM {VALID_RECORDS} ANTI JOIN artists USING (artist_id)) r JOIN artists a ON a.name = r.name
"""

READMIT_ORPHAN_SONGS = f"""
WITH {_MERGED_CATALOG}
SELECT song_id, title, artist_id, year, duration
FROM {insert_if_absent_sql(_REMAPPED_ORPHAN_SONGS, "songs", "song_id", "title")}
"""

PUBLISH_PLAY_DETAILS = """
SELECT id, start_time, user_id, p.level, p.location, t.year, month, weekday, hour, gender, title,
       duration, name AS artist_name
FROM stored_songplays p LEFT JOIN stored_time t USING (start_time)
LEFT JOIN stored_users USING (user_id) LEFT JOIN stored_artists USING (artist_id)
LEFT JOIN stored_songs USING (song_id)
"""

WAREHOUSE_DATABASE_ROUNDTRIP = """
SELECT song_id, artist_id, title, name, duration
FROM stored_songs JOIN stored_artists USING (artist_id)
"""

DATABASE_MERGE_DELIVERY = f"""
WITH finite AS (FROM song_records WHERE NOT isinf(duration)), song_records AS (FROM finite),
{_MERGED_CATALOG}, plays AS {VALID_PLAYS},
instants AS (
    SELECT month, day FROM stored_time
    UNION ALL SELECT month, day FROM ({DIM_TIME}) ANTI JOIN stored_time USING (start_time)
), facts AS (
    SELECT user_id, song_id FROM stored_songplays
    UNION ALL
    SELECT user_id, song_id FROM plays LEFT JOIN (FROM songs JOIN artists USING (artist_id))
    ON song = title AND artist = name AND length = duration AND NOT isnan(duration)
), listed (table_name, row_key, row_value) AS (
    SELECT 'artists', artist_id, name FROM artists
    UNION ALL SELECT 'songs', song_id, title FROM songs
    UNION ALL SELECT 'users', user_id::VARCHAR, level FROM ({UPSERT_USER_LEVEL})
    UNION ALL SELECT 'time', month::VARCHAR, day::VARCHAR FROM instants
    UNION ALL SELECT 'songplays', user_id::VARCHAR, song_id FROM facts
)
SELECT *, count(*) AS row_count FROM listed GROUP BY ALL
"""


def _row_outcomes_sql(
    table: str,
    keys: list[str],
    null_condition: str,
    check_clauses: str,
    orphan_condition: str,
) -> str:
    """Return CTEs for the load outcome of each row of a mirror table, and for the loaded rows."""
    valid_rows_sql = f"FROM judged_{table} WHERE flaw IS NULL AND NOT orphan"
    duplicate_condition = " OR ".join(
        f"EXISTS (FROM {table} k WHERE k.{key} = j.{key} AND k.turn < j.turn)"
        for key in keys
    )
    return f"""
    judged_{table} AS MATERIALIZED (
        SELECT *, row_id AS turn, ({orphan_condition}) IS TRUE AS orphan,
               CASE WHEN {" IS NULL OR ".join(keys)} IS NULL OR {null_condition} THEN 'not_null'
                    {check_clauses} END AS flaw
        FROM mirror_{table}
    ), {table} AS MATERIALIZED {deduplicate_sql(valid_rows_sql, keys[0], keys[-1])},
    outcomes_of_{table} AS (
        SELECT '{table}' AS table_name, row_id,
               CASE WHEN flaw IS NOT NULL THEN flaw WHEN {duplicate_condition} THEN 'unique'
                    WHEN orphan THEN 'foreign_key' ELSE 'loaded' END AS outcome
        FROM judged_{table} j
    )"""


def _orphan_condition_sql(**parents: str) -> str:
    conditions = (
        f"{c} IS NOT NULL AND {c} NOT IN (SELECT {c} FROM {t})"
        for c, t in parents.items()
    )
    return " OR ".join(conditions)


_OUTCOME_RULES = {
    "artists": (
        ["artist_id", "name"],
        "false",
        "WHEN abs(nullif(latitude, 'NaN')) > 90 OR abs(nullif(longitude, 'NaN')) > 180"
        " THEN 'range'",
        "false",
    ),
    "songs": (
        ["song_id", "title"],
        "nullif(duration, 'NaN') IS NULL",
        "WHEN duration <= 0 OR isinf(duration) THEN 'range'",
        _orphan_condition_sql(artist_id="artists"),
    ),
    "users": (["user_id"], "false", "WHEN length(gender) > 1 THEN 'length'", "false"),
    "time": (
        ["start_time"],
        "hour + day + week + month + year + weekday IS NULL",
        "",
        "false",
    ),
    "songplays": (
        ["id"],
        "start_time IS NULL",
        "",
        _orphan_condition_sql(
            start_time="time", user_id="users", song_id="songs", artist_id="artists"
        ),
    ),
}

DATABASE_REBUILD_WITH_CONSTRAINTS = f"""
WITH {", ".join(_row_outcomes_sql(table, *rules) for table, rules in _OUTCOME_RULES.items())}
{" UNION ALL ".join(f"SELECT * FROM outcomes_of_{table}" for table in _OUTCOME_RULES)}
"""
