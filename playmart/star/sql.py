"""DuckDB reference queries that define the expected output of the star transforms in tests."""

TS_IS_VALID = "ts BETWEEN 0 AND 253402300799999"
TS_AS_TIMESTAMP = f"CASE WHEN {TS_IS_VALID} THEN make_timestamp(ts * 1000) END"
USER_ID_IS_VALID = "regexp_full_match(userid, '[0-9]{1,18}')"
PLAY_IS_VALID = f"({TS_IS_VALID} AND {USER_ID_IS_VALID} AND coalesce(length(gender), 0) <= 1) IS TRUE"

PLAYS = "(SELECT * FROM log_events WHERE page = 'NextSong')"

VALID_PLAYS = f"""(
    SELECT *, {TS_AS_TIMESTAMP} AS start_time, TRY_CAST(userid AS BIGINT) AS user_id
    FROM {PLAYS} WHERE {PLAY_IS_VALID}
)"""

VALID_RECORDS = """(
    SELECT *, row_number() OVER (ORDER BY src_file, src_seq) AS turn
    FROM (
        SELECT src_file, src_seq, song_id, title, artist_id, nullif(year, 0) AS year,
               nullif(duration, 'NaN') AS duration, artist_name AS name,
               artist_location AS location, nullif(artist_latitude, 'NaN') AS latitude,
               nullif(artist_longitude, 'NaN') AS longitude
        FROM song_records
    )
    WHERE song_id IS NOT NULL AND title IS NOT NULL AND artist_id IS NOT NULL AND name IS NOT NULL
      AND duration > 0 AND coalesce(abs(latitude), 0) <= 90 AND coalesce(abs(longitude), 0) <= 180
)"""

CATALOG = """(
    SELECT song_id, artist_id, title AS song, name AS artist, duration AS length
    FROM stored_songs JOIN stored_artists USING (artist_id)
)"""

SONG_INDEX = f"""(
    SELECT * FROM {CATALOG} WHERE NOT isnan(length)
    QUALIFY row_number() OVER (PARTITION BY song, artist, length ORDER BY song_id) = 1
)"""


def deduplicate_sql(rows: str, first_key: str, second_key: str) -> str:
    """Return SQL that deduplicates `rows` in `turn` order, skipping conflicts on either key."""
    keep_flag_sql = (
        f"turn = min(turn) OVER (PARTITION BY {first_key})"
        f" AND turn = min(turn) OVER (PARTITION BY {second_key}) AS kept"
    )
    return f"""(
        WITH RECURSIVE contest AS (
            SELECT *, {keep_flag_sql} FROM ({rows})
            UNION ALL
            SELECT * EXCLUDE (kept), {keep_flag_sql} FROM (
                SELECT * FROM contest
                QUALIFY NOT bool_or(kept) OVER (PARTITION BY {first_key})
                    AND NOT bool_or(kept) OVER (PARTITION BY {second_key})
            )
        )
        SELECT * EXCLUDE (kept) FROM contest WHERE kept
    )"""


DIM_ARTISTS = f"""
SELECT artist_id, name, location, latitude, longitude
FROM {deduplicate_sql(VALID_RECORDS, "artist_id", "name")}
"""

_RECORDS_WITH_DIM_ARTISTS = (
    f"SELECT * FROM {VALID_RECORDS} SEMI JOIN ({DIM_ARTISTS}) USING (artist_id)"
)

DIM_SONGS = f"""
SELECT song_id, title, artist_id, year, duration
FROM {deduplicate_sql(_RECORDS_WITH_DIM_ARTISTS, "song_id", "title")}
"""

PLAY_EVENTS = f"""
SELECT src_file, src_seq, {TS_AS_TIMESTAMP} AS start_time, userid, level, song, artist, length,
       sessionid, location, replace(useragent, '"', '') AS user_agent
FROM {PLAYS}
"""

DIM_TIME = f"""
SELECT DISTINCT start_time, hour(start_time)::INT AS hour, day(start_time)::INT AS day,
       week(start_time)::INT AS week, month(start_time)::INT AS month,
       year(start_time)::INT AS year, (isodow(start_time) - 1)::INT AS weekday
FROM {VALID_PLAYS}
"""

USERS_FIRST_PER_FILE = f"""
SELECT src_file, src_seq, user_id, firstname AS first_name, lastname AS last_name, gender, level
FROM {VALID_PLAYS}
QUALIFY row_number() OVER (PARTITION BY src_file, user_id ORDER BY src_seq) = 1
"""

DIM_USERS = f"""
SELECT user_id, first_name, last_name, gender,
       first_value(level) OVER (PARTITION BY user_id ORDER BY src_file DESC) AS level
FROM ({USERS_FIRST_PER_FILE})
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY src_file) = 1
"""

STALE_USER_LEVELS = f"""
SELECT user_id, loaded.level AS loaded_level, latest.level AS latest_level,
       start_time AS latest_time
FROM ({DIM_USERS}) loaded JOIN (
    SELECT * FROM {VALID_PLAYS}
    QUALIFY row_number() OVER (
        PARTITION BY user_id ORDER BY ts DESC, src_file DESC, src_seq DESC) = 1
) latest USING (user_id)
WHERE loaded.level IS DISTINCT FROM latest.level
"""

STALE_USER_DETAILS = " UNION ALL ".join(
    f"""
    SELECT user_id, '{column}' AS attribute, loaded.{column} AS loaded_value,
           latest.{field} AS latest_value, start_time AS latest_time
    FROM ({DIM_USERS}) loaded JOIN (
        SELECT * FROM {VALID_PLAYS} WHERE {field} IS NOT NULL
        QUALIFY row_number() OVER (
            PARTITION BY user_id ORDER BY ts DESC, src_file DESC, src_seq DESC) = 1
    ) latest USING (user_id)
    WHERE loaded_value IS DISTINCT FROM latest_value
    """
    for column, field in (
        ("first_name", "firstname"),
        ("last_name", "lastname"),
        ("gender",) * 2,
    )
)

USER_LEVEL_HISTORY = f"""
WITH marked AS (
    SELECT *, level IS DISTINCT FROM lag(level) OVER (
               PARTITION BY userid ORDER BY ts, src_file, src_seq) AS changed
    FROM log_events WHERE userid <> '' AND level IS NOT NULL AND {TS_IS_VALID}
), versioned AS (
    SELECT *, sum(changed::INT) OVER (PARTITION BY userid ORDER BY ts, src_file, src_seq) AS run
    FROM marked
)
SELECT userid, run::INT AS version, level, min({TS_AS_TIMESTAMP}) AS valid_from,
       lead(valid_from) OVER (PARTITION BY userid ORDER BY run) AS valid_to, count(*) AS event_count
FROM versioned GROUP BY userid, run, level
"""

FACT_SONGPLAYS = rf"""
SELECT src_file, src_seq,
       regexp_replace(md5(src_file || ':' || src_seq),
                      '(.{{8}})(.{{4}}).(...).(...)(.*)', '\1-\2-3\3-8\4-\5') AS id,
       start_time, user_id, level, song_id, artist_id, sessionid AS session_id, location,
       replace(useragent, '"', '') AS user_agent
FROM {VALID_PLAYS} LEFT JOIN {SONG_INDEX} USING (song, artist, length)
"""

PLAYED_CATALOG = f"""
SELECT * FROM {CATALOG} SEMI JOIN {PLAYS} USING (song, artist, length) WHERE NOT isnan(length)
"""

MATCH_PLAYS_SHARED_TITLES = f"""
WITH songs AS (
    SELECT song_id, artist_id, title AS song, duration AS length FROM {VALID_RECORDS}
    QUALIFY turn = min(turn) OVER (PARTITION BY song_id)
), artists AS (
    SELECT artist_id, arg_min(name, turn) AS artist FROM {VALID_RECORDS} GROUP BY artist_id
)
SELECT src_file, src_seq, min(song_id) AS song_id, arg_min(artist_id, song_id) AS artist_id,
       count(song_id) AS candidates
FROM {PLAYS} LEFT JOIN (FROM songs JOIN artists USING (artist_id)) USING (song, artist, length)
GROUP BY src_file, src_seq
"""

MATCH_PLAYS_TOLERANT = f"""
SELECT src_file, src_seq, song_id, artist_id,
       CASE WHEN song_id IS NULL THEN 'none'
            WHEN p.song = c.song AND p.artist = c.artist AND p.length = c.length THEN 'exact'
            ELSE 'tolerant' END AS match_kind
FROM {PLAYS} p LEFT JOIN {CATALOG} c
  ON lower(trim(p.song, ' ')) = lower(trim(c.song, ' '))
 AND lower(trim(p.artist, ' ')) = lower(trim(c.artist, ' '))
 AND abs(p.length - c.length) <= 2
QUALIFY row_number() OVER (
    PARTITION BY src_file, src_seq ORDER BY abs(p.length - c.length), song_id) = 1
"""

SONGS_WITH_ARTISTS = "SELECT * FROM stored_songs JOIN stored_artists USING (artist_id)"

MATCHED_PLAYS = (
    "SELECT * FROM stored_songplays WHERE song_id IS NOT NULL AND artist_id IS NOT NULL"
)

SONG_BY_TITLE = "SELECT * FROM stored_songs WHERE title = 'Opener'"

DISTINCT_ARTIST_NAMES = """
SELECT name, name IN (SELECT name FROM stored_artists) AS is_stored
FROM (SELECT name FROM stored_artists UNION SELECT artist_name FROM song_records)
WHERE name IS NOT NULL
"""
