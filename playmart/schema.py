"""Schema definitions for the two input feeds and the warehouse tables."""

from collections.abc import Mapping
from dataclasses import dataclass, field, replace

# Source position of an input row: file path relative to the feed root and 1-based line number.
# Ascending position is the load order, so it determines precedence between conflicting rows.
POSITION_COLUMNS = ("src_file", "src_seq")
_POSITION_SCHEMA = {"src_file": "string", "src_seq": "bigint"}

# The partition column of the tables that grow with the log: the first day of a row's month.
MONTH_COLUMN = "play_month"


def to_ddl(columns: Mapping[str, str]) -> str:
    """Format column names and types as a DDL string for Spark readers and CREATE TABLE."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in columns.items())


@dataclass(frozen=True)
class Feed:
    """A JSON Lines input. `fields` uses the original JSON keys; parsed columns are lowercase."""

    name: str
    fields: Mapping[str, str]

    @property
    def columns(self) -> dict[str, str]:
        """Names and types of the parsed fields."""
        return {name.lower(): data_type for name, data_type in self.fields.items()}

    @property
    def parsed_ddl(self) -> str:
        """The DDL schema of parsed rows, including the source position columns."""
        return to_ddl(_POSITION_SCHEMA | self.columns)


SONG_FEED = Feed(
    "song",
    {
        "num_songs": "int",
        "artist_id": "string",
        "artist_latitude": "double",
        "artist_longitude": "double",
        "artist_location": "string",
        "artist_name": "string",
        "song_id": "string",
        "title": "string",
        "duration": "double",
        "year": "int",
    },
)

LOG_FEED = Feed(
    "log",
    {
        "artist": "string",
        "auth": "string",
        "firstName": "string",
        "gender": "string",
        "itemInSession": "int",
        "lastName": "string",
        "length": "double",
        "level": "string",
        "location": "string",
        "method": "string",
        "page": "string",
        "registration": "double",
        "sessionId": "bigint",
        "song": "string",
        "status": "int",
        "ts": "bigint",
        "userAgent": "string",
        "userId": "string",
    },
)


@dataclass(frozen=True)
class Table:
    """A warehouse table and its constraints. Parquet enforces none of them, so the loader does.

    Attributes:
        columns: Column names and types, in table order.
        unique: Columns that are each unique and non-nullable; the first is the primary key.
        not_null: Additional non-nullable columns.
        checks: SQL check constraints by column. Nulls are allowed.
        parents: Maps each foreign key to the table whose primary key it references. Nulls are
            allowed.
        updatable: Columns that an upsert overwrites in existing rows.
        optional: Columns that default to null when missing from the incoming rows.
    """

    name: str
    columns: Mapping[str, str]
    unique: tuple[str, ...] = ()
    not_null: tuple[str, ...] = ()
    checks: Mapping[str, str] = field(default_factory=dict)
    parents: Mapping[str, str] = field(default_factory=dict)
    updatable: tuple[str, ...] = ()
    optional: tuple[str, ...] = ()

    @property
    def key(self) -> str:
        """The primary key."""
        return self.unique[0]

    @property
    def required(self) -> tuple[str, ...]:
        """All non-nullable columns."""
        return self.unique + self.not_null

    @property
    def partitions(self) -> tuple[str, ...]:
        """The partition columns: the month of `start_time`, or none."""
        return (MONTH_COLUMN,) if MONTH_COLUMN in self.columns else ()


ARTISTS = Table(
    "artists",
    {
        "artist_id": "string",
        "name": "string",
        "location": "string",
        "latitude": "double",
        "longitude": "double",
    },
    unique=("artist_id", "name"),
    checks={
        "latitude": "latitude BETWEEN -90 AND 90",
        "longitude": "longitude BETWEEN -180 AND 180",
    },
)

SONGS = Table(
    "songs",
    {
        "song_id": "string",
        "title": "string",
        "artist_id": "string",
        "year": "int",
        "duration": "double",
    },
    unique=("song_id", "title"),
    not_null=("duration",),
    checks={"duration": "duration > 0"},
    parents={"artist_id": "artists"},
)

USERS = Table(
    "users",
    {
        "user_id": "bigint",
        "first_name": "string",
        "last_name": "string",
        "gender": "string",
        "level": "string",
    },
    unique=("user_id",),
    checks={"gender": "length(gender) <= 1"},
    updatable=("level",),
)

TIME = Table(
    "time",
    {
        "start_time": "timestamp_ntz",
        "hour": "int",
        "day": "int",
        "week": "int",
        "month": "int",
        "year": "int",
        "weekday": "int",
    },
    unique=("start_time",),
    not_null=("hour", "day", "week", "month", "year", "weekday"),
)

SONGPLAYS = Table(
    "songplays",
    {
        "id": "string",
        "start_time": "timestamp_ntz",
        "user_id": "bigint",
        "level": "string",
        "song_id": "string",
        "artist_id": "string",
        "session_id": "bigint",
        "location": "string",
        "user_agent": "string",
    },
    unique=("id",),
    not_null=("start_time",),
    parents={
        "start_time": "time",
        "user_id": "users",
        "song_id": "songs",
        "artist_id": "artists",
    },
)

# The star schema tables in dependency order (parents first).
STAR_TABLES = {table.name: table for table in (ARTISTS, SONGS, USERS, TIME, SONGPLAYS)}

# Input rows rejected by a load, with the rejection reason and the row's text.
QUARANTINE = Table(
    "quarantine",
    {"feed": "string", **_POSITION_SCHEMA, "reason": "string", "content": "string"},
)

# A load records each input file twice: before writing any data, and again on completion.
LOADED_FILES = Table(
    "loaded_files",
    {
        "feed": "string",
        "src_file": "string",
        "row_count": "bigint",
        "finished": "boolean",
    },
)


@dataclass(frozen=True)
class Layout:
    """The variant of the star schema that a warehouse uses.

    Attributes:
        plain: If true, tables have only the star schema columns. Otherwise the time and fact tables
            are partitioned by month, and facts keep their source position. Use only for small
            warehouses, since each load then requires a full scan of the time table.
        shared_names: If true, song titles and artist names do not have to be unique.
    """

    plain: bool = False
    shared_names: bool = False

    @property
    def star(self) -> dict[str, Table]:
        """The five star schema tables by name, in dependency order (parents first)."""
        tables = dict(STAR_TABLES)
        if self.shared_names:
            for table in (ARTISTS, SONGS):
                key, *non_key_columns = table.required
                tables[table.name] = replace(
                    table, unique=(key,), not_null=tuple(non_key_columns)
                )
        if not self.plain:
            fact_columns = {
                **SONGPLAYS.columns,
                **_POSITION_SCHEMA,
                MONTH_COLUMN: "date",
            }
            tables["songplays"] = replace(
                SONGPLAYS, columns=fact_columns, optional=POSITION_COLUMNS
            )
            tables["time"] = replace(
                TIME, columns={**TIME.columns, MONTH_COLUMN: "date"}
            )
        return tables
