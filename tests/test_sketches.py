"""Test that sketch estimates match the exact values within their error bounds."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from playmart.analytics import jobs, sketches
from tests.support import collect_rows, run_sql


@pytest.fixture(params=["large", "awkward", "empty"])
def data(request):
    return request.getfixturevalue(f"{request.param}_data")


def run_exact_query(data_dir, query):
    return [
        tuple(row.values())
        for row in run_sql(data_dir, f"{query} ORDER BY ALL").to_pylist()
    ]


def test_artist_listeners(spark, data):
    exact_rows = run_exact_query(
        data,
        """SELECT artist_id, count(*), count(DISTINCT user_id) FROM stored_songplays
           WHERE artist_id IS NOT NULL GROUP BY 1""",
    )
    estimates = collect_rows(jobs.approx_artist_listeners(spark, data))
    for estimate, (artist, plays, listeners) in zip(estimates, exact_rows, strict=True):
        assert estimate == (artist, plays, pytest.approx(listeners, rel=0.05, abs=2))


def test_rolling_reach(spark, data):
    exact_rows = run_exact_query(
        data,
        """SELECT day, count(*), count(DISTINCT user_id), count(DISTINCT song_id)
           FROM (SELECT DISTINCT start_time::DATE AS day FROM stored_songplays)
           JOIN stored_songplays ON start_time::DATE BETWEEN day - 27 AND day GROUP BY 1""",
    )
    estimates = collect_rows(jobs.approx_rolling_reach(spark, data))
    for estimate, exact in zip(estimates, exact_rows, strict=True):
        assert estimate[:2] == exact[:2]
        assert estimate[2:] == pytest.approx(exact[2:], rel=0.06, abs=2)


def test_daily_sketch_size_is_bounded_for_a_million_listeners(spark):
    plays = spark.range(1_000_000).selectExpr(
        "TIMESTAMP_NTZ '2021-01-01' AS start_time",
        "id AS user_id",
        "string(id % 50000) AS song_id",
    )
    daily_sketches = sketches.build_daily_sketches(plays)
    assert (
        daily_sketches.select(F.length("listeners") + F.length("songs")).first()[0]
        < 20_000
    )
    reach = sketches.estimate_rolling_reach(daily_sketches).first()
    assert reach[1:] == pytest.approx((1_000_000, 1_000_000, 50_000), rel=0.05)


def test_length_quantiles(spark, data):
    lengths = dict(
        run_exact_query(
            data,
            """SELECT level, list(length) FROM log_events
               WHERE page = 'NextSong' AND isfinite(length) AND length > 0 GROUP BY 1""",
        )
    )
    estimates = collect_rows(jobs.approx_length_quantiles(spark, data))
    assert len(estimates) == 6 * len(lengths)
    for level, percentile, plays, length in estimates:
        values = np.array(lengths[level])
        assert plays == len(values) and length in values
        assert (values < length).sum() <= (percentile / 100 + 0.002) * plays + 1
        assert (values <= length).sum() >= (percentile / 100 - 0.002) * plays - 1


def assert_heavy_songs_are_found(events):
    plays = events.where("page = 'NextSong'").select("song", "artist").dropna()
    counts = pd.Series(collect_rows(plays), dtype=object).value_counts()
    total = counts.sum()
    estimates = {
        (song, artist): n
        for song, artist, n in collect_rows(sketches.find_heavy_hitter_songs(events))
    }
    assert set(counts[counts >= 0.002 * total].index) <= set(estimates)
    for pair, estimate in estimates.items():
        assert counts[pair] >= 0.001 * total
        assert abs(estimate - counts[pair]) <= 0.001 * total


def test_heavy_hitter_songs(spark, data):
    assert_heavy_songs_are_found(spark.read.parquet(f"{data}/log_events.parquet"))


def test_heavy_hitter_songs_when_cardinality_exceeds_sketch_capacity(spark):
    song_expr = "CASE WHEN id % 5 = 0 THEN '1:' || id % 500 ELSE string(id) END AS song"
    events = spark.range(300_000).selectExpr(
        "'NextSong' AS page", song_expr, "':😀' AS artist"
    )
    assert_heavy_songs_are_found(events)
