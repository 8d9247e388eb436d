"""Unit tests for the star schema transformations, using small hand-written datasets."""

import uuid
from datetime import datetime

import pytest

from playmart.star import catalog, matching, plays, users
from tests.support import (
    make_log_events,
    make_song_records,
    collect_rows,
    collect_values,
)

NAN = float("nan")


@pytest.fixture
def songs_and_artists(spark):
    records_df = make_song_records(spark, {})
    return catalog.build_songs(records_df), catalog.build_artists(records_df)


def test_play_events_requires_exact_page_match(spark):
    events_df = make_log_events(
        spark, *({"page": page} for page in ("NextSong", "nextsong", "NextSong ", None))
    )
    assert collect_values(plays.play_events(events_df), "src_seq") == [1]


def test_play_events_removes_all_quotes_from_user_agent(spark):
    events_df = make_log_events(spark, {"useragent": '"a"b"'}, {"useragent": None})
    assert collect_values(plays.play_events(events_df), "user_agent") == [None, "ab"]


def test_time_dimension_uses_iso_week_and_calendar_year(spark):
    timestamps = [
        1541106106796,
        1543109954796,
        1546214400000,
        1609459200000,
        1609459200000,
    ]
    events_df = make_log_events(spark, *({"ts": ts} for ts in timestamps))
    assert collect_rows(plays.build_time_rows(plays.valid_plays(events_df))) == [
        (datetime(2018, 11, 1, 21, 1, 46, 796000), 21, 1, 44, 11, 2018, 3),
        (datetime(2018, 11, 25, 1, 39, 14, 796000), 1, 25, 47, 11, 2018, 6),
        (datetime(2018, 12, 31), 0, 31, 1, 12, 2018, 0),
        (datetime(2021, 1, 1), 0, 1, 53, 1, 2021, 4),
    ]


def test_validate_plays_sets_rejection_reason_and_skips_other_pages(spark):
    events_df = make_log_events(
        spark,
        {"userid": "007", "gender": "😀"},
        {"userid": ""},
        {"userid": "7\n"},
        {"userid": "9" * 19},
        {"ts": -1},
        {"gender": "FF"},
        {"userid": "", "page": "Home"},
    )
    assert collect_rows(plays.validate_plays(events_df), "src_seq", "reason") == [
        (1, None),
        (2, "users.user_id:missing"),
        (3, "users.user_id:missing"),
        (4, "users.user_id:missing"),
        (5, "songplays.start_time:missing"),
        (6, "users.gender:out_of_range"),
    ]


def test_validate_records_sets_rejection_reason(spark):
    records_df = make_song_records(
        spark,
        {"artist_latitude": 90.0, "artist_longitude": -180.0},
        {"artist_latitude": NAN, "title": ""},
        {"artist_latitude": 90.1},
        {"artist_longitude": 181.0},
        {"duration": 0.0},
        {"duration": NAN},
    )
    assert collect_rows(catalog.validate_records(records_df), "src_seq", "reason") == [
        (1, None),
        (2, None),
        (3, "artists.latitude:out_of_range"),
        (4, "artists.longitude:out_of_range"),
        (5, "songs.duration:out_of_range"),
        (6, "songs.duration:missing"),
    ]


def test_unknown_year_becomes_null_and_empty_location_is_preserved(songs_and_artists):
    songs_df, artists_df = songs_and_artists
    assert collect_rows(songs_df) == [("S1", "First Light", "A1", None, 201.5)]
    assert collect_rows(artists_df) == [("A1", "Test Band", "", None, None)]


def test_user_level_comes_from_first_play_in_last_file(spark):
    events_df = make_log_events(
        spark,
        {"src_file": "day-2.json", "lastname": "Later", "level": None},
        {"src_file": "day-2.json", "lastname": "Later", "level": "paid"},
        {"src_file": "day-1.json", "lastname": "First", "level": "free"},
    )
    assert collect_rows(users.build_users(plays.valid_plays(events_df))) == [
        (7, "Sam", "First", "X", None)
    ]


def test_build_facts_matches_exactly_and_keeps_unmatched_plays(
    spark, songs_and_artists
):
    near_matches = [
        {"song": "first light"},
        {"artist": "Test Band "},
        {"length": 201.50001},
    ]
    events_df = make_log_events(
        spark, {}, *near_matches, {"song": None}, {"length": NAN}
    )
    facts_df = matching.build_facts(events_df, *songs_and_artists)
    assert collect_rows(facts_df, "song_id", "artist_id") == [(None, None)] * 5 + [
        ("S1", "A1")
    ]


def test_build_facts_keeps_all_plays_when_catalog_is_empty(spark, songs_and_artists):
    songs_df, artists_df = songs_and_artists
    facts_df = matching.build_facts(
        make_log_events(spark, {}, {}), songs_df.limit(0), artists_df.limit(0)
    )
    assert collect_rows(facts_df, "song_id", "artist_id") == [(None, None)] * 2


@pytest.mark.parametrize(("random_ids", "version"), [(False, 3), (True, 4)])
def test_duplicate_plays_get_distinct_uuids(
    spark, songs_and_artists, random_ids, version
):
    def build_fact_ids():
        facts_df = matching.build_facts(
            make_log_events(spark, {}, {}), *songs_and_artists, random_ids
        )
        return collect_values(facts_df, "id")

    ids = build_fact_ids()
    assert len(set(ids)) == 2
    assert {uuid.UUID(fact_id).version for fact_id in ids} == {version}
    assert (build_fact_ids() != ids) is random_ids


def test_fuzzy_match_has_two_second_duration_tolerance(spark, songs_and_artists):
    events_df = make_log_events(
        spark, {}, {"song": " FIRST light "}, {"length": 203.5}, {"length": 203.51}
    )
    assert collect_rows(
        matching.match_fuzzy(events_df, *songs_and_artists), "src_seq", "match_kind"
    ) == [
        (1, "exact"),
        (2, "tolerant"),
        (3, "tolerant"),
        (4, "none"),
    ]
