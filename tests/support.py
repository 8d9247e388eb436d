"""Helpers for building small DataFrames and comparing results."""

import math
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest

from playmart.operators.joins import BROADCAST_BYTES
from playmart.schema import LOG_FEED, SONG_FEED, STAR_TABLES, to_ddl
from playmart.sources.warehouse import Warehouse

_POSITION_COLUMNS = {"src_file": "string", "src_seq": "bigint"}
DATASET_COLUMNS = {
    "song_lines": {**_POSITION_COLUMNS, "raw_line": "string"},
    "log_lines": {**_POSITION_COLUMNS, "raw_line": "string"},
    "song_records": {**_POSITION_COLUMNS, **SONG_FEED.columns},
    "log_events": {**_POSITION_COLUMNS, **LOG_FEED.columns},
    **{f"stored_{name}": dict(table.columns) for name, table in STAR_TABLES.items()},
    **{
        f"mirror_{name}": {"row_id": "bigint", **table.columns}
        for name, table in STAR_TABLES.items()
    },
}
_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "timestamp_ntz": pa.timestamp("us"),
}

# A synthetic song record and a matching synthetic play event.
DEFAULT_SONG_RECORD = {
    "src_file": "songs.json",
    "song_id": "S1",
    "title": "First Light",
    "artist_id": "A1",
    "artist_name": "Test Band",
    "artist_location": "",
    "duration": 201.5,
    "year": 0,
}
DEFAULT_PLAY_EVENT = {
    "src_file": "day-1.json",
    "page": "NextSong",
    "song": "First Light",
    "artist": "Test Band",
    "length": 201.5,
    "ts": 1_609_459_200_000,
    "userid": "7",
    "firstname": "Sam",
    "lastname": "Doe",
    "gender": "X",
    "level": "free",
    "sessionid": 1,
}


def make_arrow_table(table_name, rows):
    """Build an Arrow table from dicts using the schema of `table_name`; missing fields are null."""
    schema = pa.schema(
        {column: _ARROW_TYPES[t] for column, t in DATASET_COLUMNS[table_name].items()}
    )
    return pa.Table.from_pylist(list(rows), schema)


def make_dataframe(spark, table_name, rows):
    """Build a DataFrame from dicts using the schema of the dataset table `table_name`."""
    return spark.createDataFrame(
        make_arrow_table(table_name, rows), to_ddl(DATASET_COLUMNS[table_name])
    )


def make_song_records(spark, *changes):
    """Return one song record per dict of overrides to `DEFAULT_SONG_RECORD`, numbered in order."""
    rows = (
        {**DEFAULT_SONG_RECORD, "src_seq": seq, **overrides}
        for seq, overrides in enumerate(changes, 1)
    )
    return make_dataframe(spark, "song_records", rows)


def make_log_events(spark, *changes):
    """Return one log event per dict of overrides to `DEFAULT_PLAY_EVENT`, numbered in order."""
    rows = (
        {**DEFAULT_PLAY_EVENT, "src_seq": seq, **overrides}
        for seq, overrides in enumerate(changes, 1)
    )
    return make_dataframe(spark, "log_events", rows)


def write_file_tree(root, files):
    """Write each list of lines to its relative path under `root` and return `root` as a string."""
    for relative_path, lines in files.items():
        path = Path(root, relative_path)
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes("\n".join(lines).encode())
    return str(root)


def write_feed_files(data_dir, feed, output_dir):
    """Write one feed's raw lines to files under `output_dir` and return the feed's directory."""
    root = Path(output_dir, feed.name)
    root.mkdir()
    query = f"SELECT src_file, list(raw_line ORDER BY src_seq) FROM {feed.name}_lines GROUP BY 1"
    return write_file_tree(root, dict(_to_sorted_tuples(run_sql(data_dir, query))))


def collect_warehouse_rows(warehouse):
    """Return all rows of a warehouse's star schema and quarantine tables, keyed by table name."""
    return {
        table: collect_rows(warehouse.read(table))
        for table in (*warehouse.star, "quarantine")
    }


class SimulatedCrash(Exception):
    """Raised to simulate a job failure."""


@contextmanager
def stopping_at(monkeypatch, table):
    """Inject and expect a crash in the first append to `table`, after half the rows are written."""
    original_append = Warehouse.append

    def append_or_crash(warehouse, name, rows):
        if name != table:
            return original_append(warehouse, name, rows)
        original_append(warehouse, name, rows.limit(rows.count() // 2))
        raise SimulatedCrash

    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(Warehouse, "append", append_or_crash)
        yield


def _sort_key(row):
    return repr(
        [f"{value:.6e}" if isinstance(value, float) else value for value in row]
    )


def _to_sorted_tuples(table):
    return sorted(zip(*(column.to_pylist() for column in table.columns)), key=_sort_key)


def collect_rows(df, *columns):
    """Collect a DataFrame as tuples in ascending order, optionally selecting only `columns`."""
    selected_df = df.select(*columns) if columns else df
    rows = _to_sorted_tuples(selected_df.toArrow())
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def collect_values(df, column):
    """Return one column of a DataFrame in ascending order, nulls first."""
    return [value for (value,) in collect_rows(df, column)]


def get_physical_plan(df):
    """Return the physical plan that `explain` prints."""
    return df._jdf.queryExecution().executedPlan().toString()


def run_sql(data_dir, sql):
    """Run DuckDB SQL over the dataset tables in `data_dir` and return an Arrow table."""
    with duckdb.connect() as connection:
        for name in DATASET_COLUMNS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        return connection.sql(sql).to_arrow_table()


def _values_match(actual, expected):
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(actual, expected, rel_tol=1e-11)
    return actual == expected


def assert_matches_sql(df, data_dir, sql):
    """Assert that a DataFrame's columns, types and rows match the result of `sql` on a dataset."""
    assert_same_rows(df.toArrow(), run_sql(data_dir, sql))


def assert_same_rows(actual, expected):
    """Assert that two Arrow tables have the same columns, types and rows, ignoring row order."""
    assert actual.column_names == expected.column_names
    for left, right in zip(actual.schema, expected.schema):
        assert left.type.id == right.type.id, f"{left} is not {right}"
    assert actual.num_rows == expected.num_rows
    for left, right in zip(_to_sorted_tuples(actual), _to_sorted_tuples(expected)):
        assert all(map(_values_match, left, right)), f"{left} is not {right}"


@contextmanager
def settings(spark, changes):
    """Override Spark session config within a `with` block and restore it on exit."""
    original_conf = {key: spark.conf.get(key, None) for key in changes}
    for key, value in changes.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


# Force small inputs through the code paths used at scale: shuffle joins and many partitions.
CLUSTER_LIKE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    BROADCAST_BYTES: "1500",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}
