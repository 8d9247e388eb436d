"""Test that each model recovers a known pattern from synthetic data that includes edge cases."""

import random
from datetime import datetime, timedelta

import numpy as np
import pytest
from pyspark.sql.functions import col

from playmart.analytics.affinity import detect_artist_communities
from playmart.models import listeners, songs
from tests.support import make_dataframe, collect_rows

START_TIME = datetime(2021, 1, 1)
EDGE_CASE_PLAYS = [
    {"start_time": START_TIME},
    {"start_time": START_TIME, "song_id": "no user", "artist_id": "unknown"},
    {"start_time": START_TIME, "user_id": -1, "session_id": 1},
]


def make_songplays(spark, rows):
    rows_with_ids = (
        {"id": f"{n:05}", **row} for n, row in enumerate([*rows, *EDGE_CASE_PLAYS])
    )
    return make_dataframe(spark, "stored_songplays", rows_with_ids)


@pytest.fixture(scope="module")
def two_scenes(spark):
    """Return plays of songs a0-a7 by even user IDs and b0-b7 by odd IDs, one song per artist."""
    rng = random.Random(1)
    rows = [
        {
            "start_time": START_TIME + timedelta(minutes=minute),
            "user_id": user,
            "session_id": 1,
            **dict.fromkeys(
                ["song_id", "artist_id"], f"{'ab'[user % 2]}{rng.randrange(8)}"
            ),
        }
        for user in range(40)
        for minute in range(10)
    ]
    return make_songplays(spark, rows)


def test_embeddings_are_more_similar_within_than_across_communities(two_scenes):
    song_ids, vectors = zip(
        *collect_rows(
            songs.embed_songs(two_scenes, dimensions=4), "song_id", "embedding"
        )
    )
    similarities = np.array(vectors) @ np.array(vectors).T
    same_community = np.array(
        [[left[0] == right[0] for right in song_ids] for left in song_ids]
    )
    assert (
        len(song_ids) == 16
        and similarities[same_community].min() > similarities[~same_community].max()
    )


def test_detects_communities_with_singleton_for_unplayed_artist(spark, two_scenes):
    ids = [f"{prefix}{number}" for prefix in "ab" for number in range(8)] + ["c0"]
    artists = make_dataframe(
        spark, "stored_artists", [{"artist_id": key, "name": key} for key in ids]
    )
    communities = detect_artist_communities(two_scenes, artists)
    assert [
        (artist, community[0], size)
        for artist, community, size in collect_rows(
            communities, "artist_id", "community_id", "community_size"
        )
    ] == [(key, key[0], 1 if key == "c0" else 8) for key in ids]


@pytest.mark.parametrize("places_per_row", [10_000, 2])
def test_recommendations_rank_top_artist_first_and_stop_when_catalog_is_exhausted(
    spark, monkeypatch, places_per_row
):
    monkeypatch.setattr(songs, "_PLACES_PER_ROW", places_per_row)
    artists = {"a": "A", "b": "B"}
    plays_by_user = {1: "a1 a2 a1", 2: "a1 a2 a3 b1 b2 _1", 3: "b1"}
    rows = [
        {
            "start_time": START_TIME,
            "user_id": user,
            "song_id": song,
            "artist_id": artists.get(song[0]),
        }
        for user, played in plays_by_user.items()
        for song in played.split()
    ]
    recs = {}
    for user, _, song, _ in collect_rows(
        songs.recommend(make_songplays(spark, rows), prior_songs=1.0)
    ):
        recs.setdefault(user, []).append(song)
    assert recs == {1: ["a3", "b1", "_1", "b2"], 3: ["b2", "a1", "a2", "_1", "a3"]}


def test_segments_listeners_by_time_of_day(spark):
    rng = random.Random(2)
    hours = {
        user: [6 * (user % 4)] * 9 + rng.sample(range(24), 2) for user in range(60)
    }
    hours[60] = [0] * 9
    rows = [
        {"start_time": START_TIME + timedelta(hours=hour), "user_id": user}
        for user in hours
        for hour in hours[user]
    ]
    segments = dict(
        collect_rows(
            listeners.segment_listeners(make_songplays(spark, rows)),
            "user_id",
            "segment",
        )
    )
    assert segments == {user: segments[user % 4] for user in range(60)}
    assert set(segments.values()) == {0, 1, 2, 3}


def test_inactive_holdout_users_get_highest_risk_scores(spark):
    rows = [
        {"start_time": START_TIME + timedelta(day), "user_id": user}
        for user in range(60)
        for day in range(0, 20 + user % 7 if user % 2 else 60, 1 + user % 5)
    ]
    risks = listeners.predict_inactivity_risk(
        make_songplays(spark, rows), col("user_id") >= 40
    ).toPandas()
    holdout = risks[risks.is_test]
    assert list(holdout.inactive) == list(holdout.user_id % 2 == 1)
    assert (
        holdout.risk[holdout.inactive].min()
        > 0.5
        > holdout.risk[~holdout.inactive].max()
    )


def test_year_estimate_falls_back_from_artist_to_location_to_global(spark):
    years = {"early": [1960] * 200 + [0, -5], "late": [2000] * 200}
    training_rows = [
        {"artist_id": artist, "year": year}
        for artist in years
        for year in years[artist]
    ]
    locations = {"early": "Here", "late": "", "neighbour": "Here", "nowhere": ""}
    artists = [
        {"artist_id": artist, "location": location}
        for artist, location in locations.items()
    ]
    estimates = songs.estimate_years(
        make_dataframe(
            spark,
            "stored_songs",
            [{"artist_id": artist} for artist in [*locations, None]],
        ),
        make_dataframe(spark, "stored_artists", artists),
        training=make_dataframe(spark, "stored_songs", training_rows),
    )
    expected = {
        "early": 1960,
        "late": 2000,
        "neighbour": 1962,
        "nowhere": 1980,
        None: 1980,
    }
    actual = dict(collect_rows(estimates, "artist_id", "predicted_year"))
    assert actual == pytest.approx(expected, abs=0.5)
