"""Test each listening report on small synthetic inputs against hand-computed results."""

from datetime import date, datetime, timedelta

import pytest

from playmart.analytics import jobs
from tests.support import (
    DEFAULT_PLAY_EVENT,
    make_log_events,
    make_dataframe,
    collect_rows,
)

MONDAY = datetime(2021, 1, 4)
NEW_YEAR = datetime(2021, 1, 1)


@pytest.fixture
def report(spark):
    """Return a function that runs a job on the given log events, plays and dimension rows."""

    def run_job(job, log=(), plays=(), **dimensions):
        tables = {
            "songplays": [{"id": str(n), **row} for n, row in enumerate(plays)],
            **dimensions,
        }

        def read_table(name):
            if name == "log_events":
                return make_log_events(spark, *log)
            return make_dataframe(
                spark, name, tables.get(name.removeprefix("stored_"), [])
            )

        return collect_rows(job(spark, read_table))

    return run_job


def make_play(days=0, seconds=0, **fields):
    return {"start_time": MONDAY + timedelta(days, seconds), **fields}


def day(days):
    return (MONDAY + timedelta(days)).date()


def event(seconds, **overrides):
    return {"ts": DEFAULT_PLAY_EVENT["ts"] + 1000 * seconds, **overrides}


def timestamp_at(seconds):
    return NEW_YEAR + timedelta(seconds=seconds)


def test_top_songs_break_ties_by_id_and_exclude_nulls_from_listener_count(report):
    songs = [
        {"song_id": "B", "title": "b", "artist_id": "A1"},
        {"song_id": "a", "title": "x"},
    ]
    song_user_pairs = [
        ("a", 1),
        ("a", 1),
        ("B", 1),
        ("B", None),
        *[("unknown", 1), (None, 1)] * 3,
    ]
    plays = [make_play(song_id=song, user_id=user) for song, user in song_user_pairs]
    artists = [{"artist_id": "A1", "name": "One"}]
    assert report(jobs.top_songs, plays=plays, songs=songs, artists=artists) == [
        (1, "B", "b", "One", 2, 1),
        (2, "a", "x", None, 2, 1),
    ]


def test_previous_chart_position_is_null_after_missed_week(report):
    day_song_pairs = [
        (0, "a"),
        (6, "b"),
        (7, "b"),
        (14, "a"),
        (14, "a"),
        (20, "b"),
        (28, "b"),
        (28, None),
    ]
    assert report(
        jobs.weekly_song_chart,
        plays=[make_play(n, song_id=song) for n, song in day_song_pairs],
    ) == [
        (day(0), 1, "a", 1, None, 1),
        (day(0), 2, "b", 1, None, 1),
        (day(7), 1, "b", 1, 2, 2),
        (day(14), 1, "a", 2, None, 2),
        (day(14), 2, "b", 1, 1, 3),
        (day(28), 1, "b", 1, None, 4),
    ]


def test_location_share_denominator_includes_artists_outside_top_three(report):
    artists = [{"artist_id": key, "name": key.upper()} for key in "abcd"]
    plays = [make_play(artist_id=key, location="X") for key in "ddcba?"]
    plays += [make_play(artist_id="a", location=""), make_play(artist_id="a")]
    assert report(jobs.top_artists_by_location, plays=plays, artists=artists) == [
        ("X", 1, "d", "D", 2, 0.4),
        ("X", 2, "a", "A", 1, 0.2),
        ("X", 3, "b", "B", 1, 0.2),
    ]


def test_trending_threshold_is_inclusive_at_twice_baseline(report):
    listener_counts = [
        ("a", 0, 6),
        ("a", 28, 3),
        ("b", 0, 7),
        ("b", 28, 3),
        ("c", 28, 3),
        ("d", 28, 2),
    ]
    plays = [
        make_play(n, song_id=song, user_id=u)
        for song, n, count in listener_counts
        for u in range(count)
    ]
    trending = report(jobs.trending_songs, plays=plays)
    assert trending == [(day(28), "a", 3, 1.5), (day(28), "c", 3, 0)]


def test_unknown_levels_and_decades_form_separate_groups(report):
    years = {"a": 1999, "b": 1990, "c": 0, "d": None}
    songs = [
        {"song_id": key, "year": year, "duration": 10.0} for key, year in years.items()
    ]
    plays = [
        *(make_play(song_id=key, level="paid") for key in "abcd?"),
        make_play(song_id="a"),
    ]
    assert report(jobs.release_decade_share, plays=plays, songs=songs) == [
        (None, 1990, 1, 1, 10, 1),
        ("paid", None, 2, 2, 20, 0.5),
        ("paid", 1990, 2, 2, 20, 0.5),
    ]


def test_regions_floor_coordinates_and_include_cells_without_plays(report):
    coordinates = {
        "a": (-0.1, 4.9),
        "b": (-5.0, 0.0),
        "c": (90.0, 180.0),
        "d": (1.0, None),
    }
    artists = [
        {"artist_id": k, "latitude": lat, "longitude": lon}
        for k, (lat, lon) in coordinates.items()
    ]
    plays = [make_play(artist_id=key, user_id=1) for key in "abd?"]
    assert report(jobs.plays_by_artist_region, plays=plays, artists=artists) == [
        (None, None, 1, 1, 1),
        (-5, 0, 2, 2, 1),
        (90, 180, 1, 0, 0),
    ]


def test_profiles_include_users_without_plays_and_ignore_nulls_for_top_artist(report):
    plays = [
        make_play(n // 2, user_id=1, artist_id=a)
        for n, a in enumerate(["b", "a", None, None])
    ]
    plays[0] |= {"session_id": 5, "song_id": "s"}
    users = [{"user_id": 1, "level": "free"}, {"user_id": 2}]
    assert report(
        jobs.user_listening_profile, plays=[*plays, make_play(user_id=3)], users=users
    ) == [
        (1, "free", 4, 1, 1, 2, MONDAY, MONDAY + timedelta(1), "a"),
        (2, None, 0, 0, 0, 0, None, None, None),
    ]


def test_cube_distinguishes_null_values_from_subtotals(report):
    cube = report(
        jobs.play_activity_cube,
        plays=[make_play(user_id=1, level="free"), make_play(seconds=1)],
        time=[{"start_time": MONDAY, "weekday": 0, "hour": 0}],
        users=[{"user_id": 1, "gender": "F"}],
    )
    assert len(cube) == 15 * 2 + 1
    assert cube[:2] == [(0, None, None, None, None, 1, 0), (0, 0, 0, "free", "F", 1, 1)]
    assert cube[-2:] == [
        (14, None, None, None, "F", 1, 1),
        (15, None, None, None, None, 2, 1),
    ]


def test_rolling_active_users_use_7_and_28_day_windows(report):
    visits = [(0, 1), (6, 2), (7, 2), (27, 3), (28, 3), (29, None)]
    assert report(
        jobs.active_users_rolling, plays=[make_play(n, user_id=u) for n, u in visits]
    ) == [
        (day(0), 1, 1, 1, 1),
        (day(6), 1, 2, 2, 1),
        (day(7), 1, 1, 2, 0),
        (day(27), 1, 1, 3, 1),
        (day(28), 1, 1, 2, 0),
    ]


def test_cohort_retention_counts_users_returning_after_gap(report):
    visits = [(0, 1), (6, 2), (14, 1), (15, 1), (7, 3), (7, None)]
    assert report(
        jobs.cohort_retention, plays=[make_play(n, user_id=u) for n, u in visits]
    ) == [
        (day(0), 0, 2, 2, 1),
        (day(0), 2, 1, 2, 0.5),
        (day(7), 0, 1, 1, 1),
    ]


def test_longest_streak_breaks_ties_by_earliest_start(report):
    plays = [make_play(n, user_id=1) for n in (0, 1, 1, 3, 5, 6)] + [
        make_play(5, user_id=2)
    ]
    streaks = report(jobs.listening_streaks, plays=plays)
    assert streaks == [(1, 3, 2, day(0), 2), (2, 1, 1, day(5), 0)]


def test_play_ending_at_midnight_is_excluded_from_next_day_concurrency(report):
    plays = [make_play(1, seconds, song_id="a") for seconds in (-60, -60, -59, 0, 30)]
    songs = [{"song_id": "a", "duration": 59.2}]
    assert report(jobs.peak_concurrent_plays, plays=plays, songs=songs) == [
        (day(0), 3, MONDAY + timedelta(1, -59)),
        (day(1), 2, MONDAY + timedelta(1)),
    ]


def test_platform_is_parsed_from_first_parentheses_in_user_agent(report):
    user_agents = ["M (X11; y) (Mac)", "(X11)", None, "(open", "() (Mac)"]
    plays = [
        make_play(user_agent=agent, user_id=1, level="paid") for agent in user_agents
    ]
    assert report(
        jobs.platform_share, plays=[*plays, make_play(28, user_agent="(X11)")]
    ) == [
        (date(2021, 1, 1), "X11", 2, 1, 2, 0.4),
        (date(2021, 1, 1), "unknown", 3, 1, 3, 0.6),
        (date(2021, 2, 1), "X11", 1, 0, 0, 1),
    ]


def test_sessions_are_grouped_per_user_and_allow_null_exit_page(report):
    log = [
        event(0, iteminsession=0),
        event(0, page="Home"),
        event(9, page=None, status=400),
    ]
    log += [event(1, userid="8"), event(1, userid=""), event(1, sessionid=None)]
    assert report(jobs.session_summary, log) == [
        ("7", 1, timestamp_at(0), timestamp_at(9), 3, 1, 1, "Home", None),
        ("8", 1, timestamp_at(1), timestamp_at(1), 1, 1, 0, "NextSong", "NextSong"),
    ]


def test_page_transitions_deduplicate_events_and_include_exits(report):
    pages = [(0, "b"), (0, "a"), (0, "a"), (5, None), (9000, "a")]
    assert report(
        jobs.page_transitions, [event(n, page=page) for n, page in pages]
    ) == [
        ("a", None, 1, 0.5),
        ("a", "b", 1, 0.5),
        ("b", "a", 1, 1),
    ]


def test_skip_rate_treats_half_played_as_not_skipped_and_excludes_last_play(report):
    log = [event(seconds, length=100.0) for seconds in (0, 50, 99)] + [
        event(0, song="Twin")
    ]
    assert report(jobs.song_skip_rates, log) == [
        ("First Light", "Test Band", 2, 1, 0.5)
    ]


def test_funnel_allows_equal_timestamps_but_enforces_step_order(report):
    steps = [{"level": "paid"}, {"page": "Submit Upgrade"}, {"page": "Upgrade"}, {}]
    log = [event(0, **step) for step in steps] + [event(0, userid="9", level="paid")]
    log += [event(n, userid="8", **step) for n, step in zip((4, 2, 3, 1), steps)]
    assert report(jobs.upgrade_funnel, log) == [
        ("7", *[timestamp_at(0)] * 4),
        ("8", timestamp_at(1), timestamp_at(3), None, None),
    ]


def test_visit_overlaps_include_endpoints_and_require_different_session_and_location(
    report,
):
    visits = [(1, 1, "X", 0), (1, 1, "X", 9), (1, 2, "Y", 9), (1, 3, "Z", 10)]
    visits += [
        (2, 1, "X", 0),
        (2, 2, "X", 0),
        (3, 1, "X", 0),
        (3, 1, "Y", 0),
        (3, 2, "", 0),
    ]
    plays = [
        make_play(0, n, user_id=u, session_id=s, location=location)
        for u, s, location, n in visits
    ]
    assert report(jobs.shared_account_overlaps, plays=plays) == [(1, 3, 2, 2)]
