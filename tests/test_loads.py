"""End-to-end load tests covering ordering, quarantine, idempotency and failure recovery."""

import json

import pytest

from playmart.operators.constraints import find_constraint_violations
from playmart.plans import load, merges
from playmart.schema import LOG_FEED, Layout
from playmart.scratch import unique_name
from playmart.sources.datasets import read_stored, read_tables
from playmart.sources.sql import READABLE_LOG_LINES, READABLE_SONG_LINES
from playmart.sources.warehouse import Warehouse
from playmart.star import sql
from playmart.star.plays import valid_plays
from tests.support import (
    DEFAULT_PLAY_EVENT,
    DEFAULT_SONG_RECORD,
    collect_warehouse_rows,
    make_log_events,
    make_song_records,
    collect_rows,
    stopping_at,
    collect_values,
    write_file_tree,
)

PLAY_LINE = json.dumps(
    {name: DEFAULT_PLAY_EVENT.get(name.lower()) for name in LOG_FEED.fields}
)


@pytest.fixture
def warehouse(spark):
    return Warehouse.scratch(spark)


@pytest.fixture(scope="module")
def feeds(spark, awkward_data):
    return read_tables(spark, awkward_data, "song_records", "log_events")


@pytest.fixture(scope="module")
def unbroken_run(spark, feeds):
    warehouse = Warehouse.scratch(spark)
    load.load(warehouse, *feeds)
    return collect_warehouse_rows(warehouse)


def test_full_load_with_missing_root_does_not_reset_warehouse(spark, tmp_path):
    warehouse = Warehouse.reset(spark, unique_name("test"), str(tmp_path))
    with pytest.raises(FileNotFoundError):
        load.full_load(
            spark, str(tmp_path), str(tmp_path / "typo"), warehouse.name, str(tmp_path)
        )
    assert warehouse.home.exists()


def test_shared_names_keep_both_songs_without_duplicating_plays(spark):
    warehouse = Warehouse.scratch(spark, layout=Layout(shared_names=True))
    same_name_songs_df = make_song_records(
        spark, {"song_id": "S2", "artist_id": "A2"}, {}
    )
    load.load(warehouse, same_name_songs_df, make_log_events(spark, {}))
    assert collect_values(warehouse.read("songs"), "song_id") == ["S1", "S2"]
    facts_df = spark.table(warehouse.qualified("songplays")).filter(
        "play_month = '2021-01-01'"
    )
    assert collect_rows(facts_df, "src_file", "song_id", "artist_id") == [
        ("day-1.json", "S1", "A1")
    ]


@pytest.mark.parametrize(
    "table", ["quarantine", "artists", "songs", "time", "songplays"]
)
def test_retry_after_write_failure_matches_uninterrupted_load(
    warehouse, feeds, unbroken_run, monkeypatch, table
):
    with stopping_at(monkeypatch, table):
        load.load(warehouse, *feeds)
    assert find_constraint_violations(warehouse.star, warehouse.read_star()).isEmpty()
    load.load(warehouse, *feeds)
    assert collect_warehouse_rows(warehouse) == unbroken_run


def test_load_until_failure_commits_only_files_before_failure(spark, warehouse):
    events_df = make_log_events(
        spark,
        {"src_file": "1.json", "userid": "1", "ts": 1},
        {"src_file": "2.json", "userid": "2", "ts": 2},
        {"src_file": "2.json", "gender": "FF"},
        {"src_file": "3.json", "userid": "3", "ts": 3},
    )
    failure = load.load_until_failure(warehouse, events_df)
    assert str(failure) == "log file 2.json, line 3: users.gender:out_of_range"
    assert collect_values(warehouse.read("users"), "user_id") == [1]
    assert warehouse.read("time").count() == warehouse.read("songplays").count() == 1

    assert (
        load.load_until_failure(warehouse, events_df.filter("gender <> 'FF'")) is None
    )
    assert collect_values(warehouse.read("songplays"), "user_id") == [1, 2, 3]


def test_strict_directory_load_commits_files_before_rejected_file_in_both_feeds(
    warehouse, tmp_path
):
    def song_line(number, **overrides):
        return json.dumps(
            {
                **DEFAULT_SONG_RECORD,
                "song_id": f"S{number}",
                "title": f"T{number}",
                **overrides,
            }
        )

    # A2 is skipped as a duplicate name. The load only fails when a new song in a later file references it.
    late_artist_lines = [
        song_line(2, artist_id="A3"),
        song_line(3, artist_id="A3", artist_name="Other"),
    ]
    song_files = {
        "a.json": [json.dumps(DEFAULT_SONG_RECORD), song_line(1, artist_id="A2")],
        "b.json": late_artist_lines,
        "c.json": [song_line(4), song_line(5, artist_id="A2")],
        "d.json": [song_line(6, artist_id="A2", artist_name="Too late")],
    }
    song_root = write_file_tree(tmp_path / "songs", song_files)
    # The truncated JSON line is intentionally malformed.
    log_files = {
        "1.json": [PLAY_LINE],
        "2.json": [PLAY_LINE, "{"],
        "3.json": [PLAY_LINE],
    }
    log_root = write_file_tree(tmp_path / "logs", log_files)

    with pytest.raises(
        load.FileRejectedError, match="song file c.json, line 2: songs.artist_id"
    ):
        load.load_directories(warehouse, song_root, log_root, strict=True)
    assert collect_values(warehouse.read("songs"), "song_id") == ["S1", "S2", "S3"]
    assert warehouse.read("songplays").isEmpty()
    with pytest.raises(
        load.FileRejectedError, match="log file 2.json, line 2: not_object"
    ):
        load.load_directories(warehouse, log_root=log_root, strict=True)
    assert collect_rows(warehouse.read("songplays"), "src_file", "song_id") == [
        ("1.json", "S1")
    ]


def test_single_table_merges_are_idempotent(spark, sample_data):
    warehouse = Warehouse.scratch(spark, read_stored(spark, sample_data))
    songs_df, events_df = read_tables(spark, sample_data, "song_records", "log_events")

    def merge_all():
        merges.merge_artists(warehouse, songs_df)
        merges.merge_songs(warehouse, songs_df)
        merges.merge_time(warehouse, events_df)
        merges.upsert_users(warehouse, valid_plays(events_df))
        return collect_warehouse_rows(warehouse)

    initial_rows = collect_warehouse_rows(warehouse)
    merged_rows = merge_all()
    for table in ("artists", "songs", "time"):
        assert set(initial_rows[table]) < set(merged_rows[table])
    assert merge_all() == merged_rows
