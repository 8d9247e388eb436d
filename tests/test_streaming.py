"""Streaming tests for late-arriving data, micro-batch boundaries, restarts and retries."""

import json
import threading
import time
from datetime import date, datetime

import pytest

from playmart.folders import Folder
from playmart.plans.load import load, split_by_path
from playmart.schema import LOG_FEED, SONG_FEED
from playmart.sources.datasets import read_table
from playmart.sources.warehouse import Warehouse
from playmart.star.catalog import build_artists, build_songs
from playmart.streaming import loads
from playmart.streaming.distinct import DistinctEvents
from playmart.streaming.inputs import read_json_stream, read_parsed_stream
from playmart.streaming.journal import for_each_batch
from playmart.streaming.live import DailyTopSongs, HourlyPlays, ListeningSpells
from tests.support import (
    DEFAULT_PLAY_EVENT,
    SimulatedCrash,
    collect_warehouse_rows,
    make_log_events,
    make_song_records,
    collect_rows,
    stopping_at,
    collect_values,
    write_file_tree,
)


@pytest.fixture
def state_dir(tmp_path):
    return str(tmp_path / "state")


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a function that appends rows to the inbox as one file and returns the inbox stream."""

    def write_to_inbox(df, feed=LOG_FEED):
        df.coalesce(1).write.mode("append").parquet(str(tmp_path / "inbox"))
        return read_parsed_stream(spark, str(tmp_path / "inbox"), feed)

    return write_to_inbox


@pytest.fixture
def with_retry(monkeypatch):
    """Return a function that crashes a step just before its batch commit, then retries it."""

    def crash(*_):
        raise SimulatedCrash

    def crash_and_retry(step):
        with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
            patch.setattr(Folder, "mark", crash)
            step()
        step()

    return crash_and_retry


def make_play_at(minutes, **overrides):
    """Build a play event timestamped `minutes` minutes after the start of 2021."""
    return {"ts": DEFAULT_PLAY_EVENT["ts"] + round(minutes * 60_000), **overrides}


def test_batches_run_in_order_and_failed_batch_is_retried(
    spark, deliver, state_dir, tmp_path
):
    for src_seq in (1, 2, 3):
        deliver(make_log_events(spark, {"src_seq": src_seq}))
    reader = spark.readStream.schema(LOG_FEED.parsed_ddl).option(
        "maxFilesPerTrigger", 1
    )
    stream_df = reader.parquet(str(tmp_path / "inbox"))
    attempts = []

    def process_batch(batch):
        src_seqs = [collect_values(df, "src_seq") for df in (batch.rows, batch.history)]
        attempts.append((*src_seqs, batch.retry))
        if len(attempts) == 2:
            raise SimulatedCrash

    with pytest.raises(SimulatedCrash):
        for_each_batch(stream_df, state_dir, process_batch)
    for _ in range(2):
        for_each_batch(stream_df, state_dir, process_batch)
    assert attempts == [
        ([1], [1], False),
        ([2], [1, 2], False),
        ([2], [1, 2], True),
        ([3], [1, 2, 3], False),
    ]
    assert spark.streams.active == []


def test_running_json_stream_updates_table_as_files_arrive(spark, state_dir, tmp_path):
    line = json.dumps({"page": "NextSong", "ts": 0})
    log_dir = write_file_tree(
        tmp_path / "logs", {"a/1.json": [line, "made-up noise"], "_2.json": [line]}
    )
    hourly_plays = HourlyPlays(spark, state_dir)
    stream_df = read_json_stream(spark, log_dir, LOG_FEED)
    stream_thread = threading.Thread(
        target=hourly_plays.follow, args=(stream_df, "200 milliseconds")
    )

    def wait_for_play_counts(num_batches):
        deadline = time.monotonic() + 60
        while len((Folder(spark, state_dir) / "applied").names()) < num_batches:
            assert stream_thread.is_alive() and time.monotonic() < deadline
            time.sleep(0.1)
        return collect_values(hourly_plays.read(), "plays")

    stream_thread.start()
    try:
        assert wait_for_play_counts(1) == [1]
        write_file_tree(log_dir, {"b/3.tmp": [line, line]})
        (tmp_path / "logs/b/3.tmp").rename(tmp_path / "logs/b/3.json")
        assert wait_for_play_counts(2) == [3]
    finally:
        for query in spark.streams.active:
            query.stop()
        stream_thread.join()


def test_streaming_load_matches_batch_load_after_crash_recovery(
    spark, awkward_data, deliver, state_dir, monkeypatch
):
    events_df = read_table(spark, awkward_data, "log_events")
    stream_warehouse = Warehouse.scratch(spark)
    batch_warehouse = Warehouse.scratch(spark)
    load(batch_warehouse, events=events_df)

    first_df, second_df = split_by_path(events_df, 2)
    loads.load_events(deliver(first_df), stream_warehouse, state_dir)
    stream_df = deliver(second_df)
    with stopping_at(monkeypatch, "songplays"):
        loads.load_events(stream_df, stream_warehouse, state_dir)
    loads.load_events(stream_df, stream_warehouse, state_dir)
    assert collect_warehouse_rows(stream_warehouse) == collect_warehouse_rows(
        batch_warehouse
    )


def test_song_arriving_before_its_artist_is_quarantined_even_after_crash(
    spark, deliver, state_dir, monkeypatch
):
    records_df = make_song_records(
        spark,
        {},
        {"song_id": "S2", "title": "Too Early", "artist_id": "A2"},
        {
            "song_id": "S3",
            "title": "In Time",
            "artist_id": "A2",
            "artist_name": "Other Band",
        },
    )
    warehouse = Warehouse.scratch(spark)
    stream_df = deliver(records_df, SONG_FEED)
    with stopping_at(monkeypatch, "songs"):
        loads.load_records(stream_df, warehouse, state_dir)
    loads.load_records(stream_df, warehouse, state_dir)
    assert collect_values(warehouse.read("songs"), "song_id") == ["S1", "S3"]
    assert collect_rows(warehouse.read("quarantine"), "src_seq", "reason") == [
        (2, "songs.artist_id:missing_parent")
    ]


def test_streaming_user_upsert_updates_only_level(spark, deliver, state_dir):
    warehouse = Warehouse.scratch(spark)
    loads.load_users(
        deliver(make_log_events(spark, {}, {"level": "paid"})), warehouse, state_dir
    )
    assert collect_rows(warehouse.read("users")) == [(7, "Sam", "Doe", "X", "free")]
    updates_df = make_log_events(
        spark, {"src_file": "day-2.json", "lastname": "Poe", "level": None}
    )
    loads.load_users(deliver(updates_df), warehouse, state_dir)
    assert collect_rows(warehouse.read("users")) == [(7, "Sam", "Doe", "X", None)]


def test_late_plays_update_hourly_aggregates_exactly_once(
    spark, deliver, state_dir, with_retry
):
    hourly_plays = HourlyPlays(spark, state_dir)
    assert hourly_plays.read().isEmpty()
    hourly_plays.follow(
        deliver(
            make_log_events(
                spark,
                make_play_at(0),
                make_play_at(1500, level=None, length=float("nan")),
            )
        )
    )
    hourly_plays.follow(deliver(make_log_events(spark, make_play_at(0, page="Home"))))
    stream_df = deliver(
        make_log_events(spark, make_play_at(59.9), make_play_at(-1, length=-5.0))
    )
    with_retry(lambda: hourly_plays.follow(stream_df))
    assert collect_rows(hourly_plays.read()) == [
        (datetime(2020, 12, 31, 23), "free", 1, 0.0),
        (datetime(2021, 1, 1, 0), "free", 2, 403.0),
        (datetime(2021, 1, 2, 1), None, 1, 0.0),
    ]


def test_late_play_merges_two_sessions_across_midnight(
    spark, deliver, state_dir, with_retry
):
    sessions = ListeningSpells(spark, state_dir)
    sessions.follow(
        deliver(
            make_log_events(
                spark,
                make_play_at(-40),
                make_play_at(20),
                make_play_at(20),
                make_play_at(50.5),
                make_play_at(0, userid=""),
            )
        )
    )
    assert collect_values(sessions.read(), "plays") == [1, 1, 2]
    stream_df = deliver(make_log_events(spark, make_play_at(-10)))
    with_retry(lambda: sessions.follow(stream_df))
    assert collect_rows(sessions.read()) == [
        ("7", datetime(2020, 12, 31, 23, 20), datetime(2021, 1, 1, 0, 20), 4),
        ("7", datetime(2021, 1, 1, 0, 50, 30), datetime(2021, 1, 1, 0, 50, 30), 1),
    ]


def test_unranked_song_can_enter_daily_top_songs(spark, deliver, state_dir, with_retry):
    records_df = make_song_records(spark, {}, {"song_id": "S2", "title": "Second"})
    catalog = build_songs(records_df), build_artists(records_df)
    top_songs = DailyTopSongs(spark, state_dir, size=1)
    top_songs.follow(
        deliver(make_log_events(spark, {}, {"song": "Second"}, make_play_at(-1))),
        *catalog,
    )
    assert collect_values(top_songs.read(), "song_id") == ["S1", "S1"]
    stream_df = deliver(make_log_events(spark, {"song": "Second"}, {"song": "Unknown"}))
    with_retry(lambda: top_songs.follow(stream_df, *catalog))
    assert collect_rows(top_songs.read()) == [
        (date(2020, 12, 31), 1, "S1", "First Light", 1),
        (date(2021, 1, 1), 1, "S2", "Second", 2),
    ]


def test_deduplicates_arbitrarily_late_events_after_restart(spark, deliver, state_dir):
    initial_df = make_log_events(
        spark, {"ts": 5}, {"ts": 5}, {"ts": None, "userid": None}, {"ts": 10**13}
    )
    DistinctEvents(spark, state_dir).follow(deliver(initial_df))
    restarted = DistinctEvents(spark, state_dir)
    restarted.follow(
        deliver(
            make_log_events(spark, {"ts": 5}, {"ts": None, "userid": None}, {"ts": 1})
        )
    )
    assert collect_values(restarted.read(), "ts") == [None, 1, 5, 10**13]


@pytest.mark.parametrize(
    "steps", ["stream load", "load stream", "stream stream", "inbox stream"]
)
def test_play_ingestion_is_idempotent_across_load_methods(
    spark, deliver, state_dir, steps
):
    warehouse = Warehouse.scratch(spark)
    events_df = make_log_events(spark, {}, make_play_at(0.01), {"userid": ""})
    ingest_actions = {
        "stream": lambda: loads.load_events(deliver(events_df), warehouse, state_dir),
        "load": lambda: load(warehouse, events=events_df),
        "inbox": lambda: deliver(events_df),
    }
    for step in steps.split():
        ingest_actions[step]()
    assert collect_values(warehouse.read("songplays"), "src_seq") == [1, 2]
    assert collect_values(warehouse.read("quarantine"), "src_seq") == [3]
