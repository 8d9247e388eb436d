"""DuckDB reference queries that define the expected results of raw line parsing in tests."""

from playmart.schema import LOG_FEED, SONG_FEED, Feed


def data_lines_sql(feed: Feed) -> str:
    """Return SQL for a feed's non-blank data lines; `object` is null for non-objects."""
    return rf"""(
        SELECT '{feed.name}' AS dataset, *,
               CASE WHEN json_valid(raw_line) AND regexp_matches(raw_line, '^\s*[{{]')
                    THEN raw_line END AS object
        FROM {feed.name}_lines
        WHERE suffix(src_file, '.json') AND NOT regexp_matches(src_file, '(^|/)[._]')
          AND NOT regexp_full_match(raw_line, '[ \t]*')
    )"""


def types_match_sql(feed: Feed) -> str:
    """Return a SQL predicate checking that each numeric field of `object` has its declared type."""
    conditions = [
        f"(coalesce(json_type(object, '$.{name}'), 'NULL') = 'NULL'"
        f" OR json_type(object, '$.{name}') IN ('BIGINT', 'UBIGINT', '{data_type.upper()}')"
        f" AND TRY_CAST(object ->> '$.{name}' AS {data_type}) IS NOT NULL)"
        for name, data_type in feed.fields.items()
        if data_type != "string"
    ]
    return f"(object IS NOT NULL AND {' AND '.join(conditions)})"


def _readable_lines_sql(feed: Feed) -> str:
    fields = ", ".join(
        f"TRY_CAST(object ->> '$.{name}' AS {data_type}) AS {name.lower()}"
        for name, data_type in feed.fields.items()
    )
    return f"SELECT src_file, src_seq, {fields} FROM {data_lines_sql(feed)} WHERE {types_match_sql(feed)}"


READABLE_SONG_LINES = _readable_lines_sql(SONG_FEED)
READABLE_LOG_LINES = _readable_lines_sql(LOG_FEED)
