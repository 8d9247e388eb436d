"""DuckDB reference queries that define the expected results of the data quality reports in tests."""

from playmart.schema import LOG_FEED, SONG_FEED, STAR_TABLES, Table
from playmart.sources.sql import data_lines_sql, types_match_sql
from playmart.star.sql import CATALOG, PLAYS, TS_AS_TIMESTAMP, USER_ID_IS_VALID

MALFORMED_LINE_QUARANTINE = " UNION ALL ".join(f"""
    SELECT dataset, src_file, src_seq, raw_line,
           CASE WHEN object IS NULL THEN 'not_object' ELSE 'wrong_type' END AS reason
    FROM {data_lines_sql(feed)} WHERE NOT {types_match_sql(feed)}
    """ for feed in (SONG_FEED, LOG_FEED))

JSON_FIELD_DRIFT = " UNION ALL ".join(f"""
    SELECT dataset, field_name,
           CASE WHEN kind = 'VARCHAR' THEN 'string'
                WHEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
                ELSE lower(kind) END AS json_type,
           count(*) AS line_count, count(DISTINCT src_file) AS file_count,
           min(src_file) AS first_file, field_name IN {tuple(feed.fields)} AS declared
    FROM (
        SELECT dataset, src_file, field.key AS field_name, field.type AS kind
        FROM {data_lines_sql(feed)}, json_each(object) AS field
        QUALIFY field.id = max(field.id) OVER (PARTITION BY src_file, src_seq, field.key)
    ) GROUP BY ALL
    """ for feed in (SONG_FEED, LOG_FEED))

DUPLICATE_LOG_EVENTS = f"""
SELECT min(src_file) AS src_file, first(src_seq ORDER BY src_file, src_seq) AS src_seq, userid, ts,
       page, count(*) AS copies, count(DISTINCT src_file) AS file_count, max(src_file) AS last_file
FROM log_events GROUP BY {", ".join(LOG_FEED.columns)} HAVING count(*) > 1
"""

LATE_EVENT_REPORT = f"""
WITH events AS (
    SELECT src_file, src_seq, {TS_AS_TIMESTAMP} AS moment,
           TRY_CAST(regexp_extract(src_file, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AS DATE)
               AS file_date
    FROM log_events
), compared AS (
    SELECT *, file_date - moment::DATE AS days_late,
           max(moment) OVER (PARTITION BY src_file ORDER BY src_seq
                             ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS latest
    FROM events
)
SELECT src_file, file_date, count(*) AS event_count, count(*) - count(moment) AS undated,
       count(*) FILTER (days_late > 0) AS late, greatest(max(days_late), 0)::INT AS max_days_late,
       count(*) FILTER (moment < latest) AS out_of_order
FROM compared GROUP BY src_file, file_date
"""

CHECK_NOT_NULL = " UNION ALL ".join(
    f"SELECT src_file, src_seq, '{rule}' AS rule FROM {source} WHERE {violation}"
    for rule, source, violation in [
        ("songs.song_id", "song_records", "song_id IS NULL"),
        ("songs.title", "song_records", "title IS NULL"),
        ("songs.duration", "song_records", "duration IS NULL OR isnan(duration)"),
        ("artists.artist_id", "song_records", "artist_id IS NULL"),
        ("artists.name", "song_records", "artist_name IS NULL"),
        ("songplays.start_time", PLAYS, "ts IS NULL"),
        ("users.user_id", PLAYS, "userid IS NULL OR userid = ''"),
    ]
)

CHECK_RANGES = " UNION ALL ".join(
    f"""
    SELECT src_file, src_seq, '{rule}' AS rule, {field} AS bad_value
    FROM song_records WHERE {field} {violation} AND NOT isnan({field})
    """
    for rule, field, violation in [
        ("songs.duration", "duration", "<= 0"),
        ("artists.latitude", "artist_latitude", "NOT BETWEEN -90 AND 90"),
        ("artists.longitude", "artist_longitude", "NOT BETWEEN -180 AND 180"),
    ]
)

CHECK_USER_FIELDS = f"""
SELECT src_file, src_seq, 'users.user_id' AS rule, userid AS bad_value
FROM {PLAYS} WHERE userid <> '' AND NOT {USER_ID_IS_VALID}
UNION ALL
SELECT src_file, src_seq, 'users.gender', gender FROM {PLAYS} WHERE length(gender) > 1
"""

CHECK_UNIQUE = " UNION ALL ".join(
    f"""
    SELECT '{table}.{key}' AS rule, {key} AS key_value, count(*) FILTER (incoming) AS incoming_rows,
           bool_or(NOT incoming) AS is_stored, count(DISTINCT {other_key}) AS partners
    FROM (
        SELECT {key}, {other_key}, true AS incoming
        FROM (SELECT *, artist_name AS name FROM song_records)
        UNION ALL
        SELECT {key}, {other_key}, false FROM stored_{table}
    )
    WHERE {key} IS NOT NULL GROUP BY {key}
    HAVING incoming_rows >= 2 OR (incoming_rows = 1 AND is_stored)
    """
    for table, key, other_key in [
        ("songs", "song_id", "title"),
        ("songs", "title", "song_id"),
        ("artists", "artist_id", "name"),
        ("artists", "name", "artist_id"),
    ]
)

_PLAYED_USER_ID = (
    f"CASE WHEN page = 'NextSong' AND {USER_ID_IS_VALID} THEN userid::BIGINT END"
)

CHECK_FOREIGN_KEYS = " UNION ALL ".join(
    f"""
    SELECT '{rule}' AS rule, child::VARCHAR AS missing_value, count(*) AS child_rows
    FROM (SELECT {child} AS child FROM {rule.split(".")[0]})
    WHERE child IS NOT NULL AND child NOT IN (SELECT {parent}) GROUP BY child
    """
    for rule, child, parent in [
        ("stored_songs.artist_id", "artist_id", "artist_id FROM stored_artists"),
        ("stored_songplays.artist_id", "artist_id", "artist_id FROM stored_artists"),
        ("song_records.artist_id", "artist_id", "artist_id FROM stored_artists"),
        ("stored_songplays.song_id", "song_id", "song_id FROM stored_songs"),
        ("stored_songplays.user_id", "user_id", "user_id FROM stored_users"),
        ("log_events.userid", _PLAYED_USER_ID, "user_id FROM stored_users"),
        (
            "stored_songplays.start_time",
            "epoch_us(start_time)",
            "epoch_us(start_time) FROM stored_time",
        ),
    ]
)

ARTIST_ATTRIBUTE_CONFLICTS = """
SELECT artist_id, count(*) AS record_count, count(DISTINCT artist_name) AS name_count,
       count(DISTINCT nullif(artist_location, '')) AS location_count,
       count(DISTINCT (artist_latitude, artist_longitude))
           FILTER (NOT isnan(artist_latitude) AND NOT isnan(artist_longitude)) AS coordinate_count,
       any_value(artist_name ORDER BY src_file, src_seq) AS first_seen_name,
       any_value(artist_name ORDER BY uses DESC, artist_name) AS usual_name
FROM (SELECT *, count(*) OVER (PARTITION BY artist_id, artist_name) AS uses FROM song_records)
WHERE artist_id IS NOT NULL GROUP BY artist_id
HAVING name_count > 1 OR location_count > 1 OR coordinate_count > 1
"""

ARTIST_IDENTITY_GROUPS = """
WITH RECURSIVE pairs AS (
    SELECT artist_id, name FROM stored_artists
    UNION SELECT artist_id, artist_name FROM song_records WHERE artist_id IS NOT NULL
), links AS (
    SELECT artist_id AS one, min(artist_id) OVER (PARTITION BY name) AS other
    FROM pairs WHERE name <> ''
), reached AS (
    SELECT artist_id AS origin, artist_id FROM pairs
    UNION
    SELECT origin, other
    FROM reached JOIN (FROM links UNION SELECT other, one FROM links) ON artist_id = one
    WHERE other > origin
)
SELECT artist_id, min(origin) AS group_id, count(*) OVER (PARTITION BY min(origin)) AS group_size
FROM reached GROUP BY artist_id
"""

SIMILAR_ARTIST_NAMES = f"""
WITH unknown AS (
    SELECT artist, count(*) AS plays, lower(trim(artist, ' ')) AS a FROM {PLAYS}
    WHERE artist NOT IN (SELECT name FROM stored_artists) GROUP BY artist
), known AS (SELECT artist_id, name, lower(trim(name, ' ')) AS b FROM stored_artists)
SELECT artist, plays, artist_id, name, (a <> b)::INT AS distance
FROM unknown JOIN known ON abs(length(a) - length(b)) <= 1 AND levenshtein(a, b) <= 4
WHERE a = b OR list_bool_or([
    left(a, i) = left(b, i)
    AND substr(a, i + 1 + (length(a) >= length(b))::INT)
      = substr(b, i + 1 + (length(b) >= length(a))::INT)
    FOR i IN range(greatest(length(a), length(b)))
])
QUALIFY row_number() OVER (PARTITION BY artist ORDER BY distance, artist_id) = 1
"""

UNMATCHED_PLAY_REASONS = f"""
WITH catalog AS {CATALOG}, judged AS (
    SELECT src_file, CASE
        WHEN song IS NULL OR artist IS NULL OR length IS NULL OR isnan(length) THEN 'missing_field'
        WHEN EXISTS (FROM catalog c
                     WHERE c.song = p.song AND c.artist = p.artist AND c.length = p.length)
            THEN 'matched'
        WHEN EXISTS (FROM catalog c WHERE c.song = p.song AND c.artist = p.artist)
            THEN 'length_differs'
        WHEN song IN (SELECT song FROM catalog) THEN 'artist_differs'
        WHEN lower(trim(song, ' ')) IN (SELECT lower(trim(song, ' ')) FROM catalog)
            THEN 'title_spelling'
        ELSE 'unknown_song' END AS reason
    FROM {PLAYS} p
)
SELECT src_file, reason, count(*) AS plays,
       count(*) / sum(count(*)) OVER (PARTITION BY src_file) AS share
FROM judged GROUP BY src_file, reason
"""

MISSING_CATALOG_DEMAND = f"""
SELECT row_number() OVER (ORDER BY count(*) DESC, song, artist)::INT AS position, song, artist,
       count(*) AS plays, count(DISTINCT nullif(userid, '')) AS listeners
FROM {PLAYS} ANTI JOIN {CATALOG} USING (song, artist)
WHERE song IS NOT NULL AND artist IS NOT NULL GROUP BY song, artist QUALIFY position <= 100
"""

WAREHOUSE_ACCEPTANCE_CHECK = """
SELECT 'artists' AS measure, count(*) AS row_count, count(*) > 1 AS passed FROM stored_artists
UNION ALL SELECT 'songs', count(*), count(*) > 1 FROM stored_songs
UNION ALL SELECT 'users', count(*), count(*) > 1 FROM stored_users
UNION ALL SELECT 'time', count(*), count(*) > 1 FROM stored_time
UNION ALL SELECT 'songplays', count(*), count(*) > 1 FROM stored_songplays
UNION ALL SELECT 'matched_plays', count(*), count(*) >= 1 FROM stored_songplays
          WHERE song_id IS NOT NULL AND artist_id IS NOT NULL
"""

LOST_EVENT_REPORT = f"""
WITH sessions AS (
    SELECT min({TS_AS_TIMESTAMP})::DATE AS start_date, count(DISTINCT iteminsession) AS items,
           max(iteminsession)::BIGINT + 1 - items AS gaps
    FROM log_events WHERE sessionid IS NOT NULL AND iteminsession >= 0 GROUP BY sessionid
)
SELECT start_date, count(*) AS sessions, count(*) FILTER (gaps > 0) AS sessions_with_gaps,
       sum(items)::BIGINT AS received, sum(gaps)::BIGINT AS lost,
       lost / (lost + received) AS loss_rate
FROM sessions GROUP BY start_date
"""


def _violation_queries(table: Table) -> list[str]:
    """Return one query per constraint, yielding a null placeholder row plus one per violation."""
    stored_table = f"stored_{table.name}"
    checks = [
        (table.name, c, "missing", c, f"WHERE {c} IS NULL") for c in table.required
    ]
    for column in table.unique:
        duplicates = f"WHERE {column} IS NOT NULL QUALIFY count(*) OVER (PARTITION BY {column}) > 1"
        checks.append((table.name, column, "duplicate", column, duplicates))
    for column, condition in table.checks.items():
        checks.append(
            (table.name, column, "out_of_range", column, f"WHERE NOT ({condition})")
        )
    for column, parent in table.parents.items():
        orphans = (
            f"ANTI JOIN stored_{parent} USING ({column}) WHERE {column} IS NOT NULL"
        )
        checks.append((table.name, column, "missing_parent", column, orphans))
    return [
        f"""SELECT '{table_name}.{rule_column}' AS rule, '{kind}' AS kind, * FROM (
            SELECT NULL AS bad UNION ALL
            SELECT [{"epoch_us" if column == "start_time" else ""}({column})::VARCHAR]
            FROM {stored_table} {filter_clause})"""
        for table_name, rule_column, kind, column, filter_clause in checks
    ]


WAREHOUSE_CONSTRAINT_AUDIT = f"""
SELECT rule, kind, count(bad) = 0 AS passed, count(DISTINCT bad) AS bad_values,
       count(bad) AS bad_rows,
       min(CASE bad[1] WHEN 'nan' THEN 'NaN' WHEN 'inf' THEN 'Infinity' ELSE bad[1] END) AS example
FROM ({" UNION ALL ".join(query for table in STAR_TABLES.values() for query in _violation_queries(table))})
GROUP BY rule, kind
"""


def _table_diff_sql(table: Table) -> str:
    key, *non_key_columns = table.columns
    change_exprs = ", ".join(
        f"CASE WHEN bool_or(s.{key} = m.{key} AND s.{c} IS DISTINCT FROM m.{c}) THEN '{c}' END"
        for c in non_key_columns
    )
    return f"""
        SELECT '{table.name}' AS table_name, count(s.{key}) > 0 AS is_stored,
               {"epoch_us" if key == "start_time" else ""}(coalesce(s.{key}, m.{key}))::VARCHAR
                   AS row_key,
               count(row_id) AS mirror_rows, concat_ws(',', {change_exprs}) AS changed_columns
        FROM stored_{table.name} s FULL JOIN mirror_{table.name} m ON s.{key} = m.{key}
        GROUP BY row_key"""


COMPARE_WAREHOUSES = f"""
SELECT table_name, row_key,
       CASE WHEN mirror_rows = 0 THEN 'missing' WHEN NOT is_stored THEN 'extra'
            WHEN mirror_rows > 1 THEN 'repeated' WHEN changed_columns <> '' THEN 'changed'
       END AS difference, mirror_rows, changed_columns
FROM ({" UNION ALL ".join(map(_table_diff_sql, STAR_TABLES.values()))})
WHERE difference IS NOT NULL
"""
