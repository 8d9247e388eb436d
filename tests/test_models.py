"""Test that the models outperform simple baselines on held-out data without data leakage."""

from datetime import timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import explode, expr, lit

from playmart.analytics.jobs import artist_communities
from playmart.models import demand, jobs, songs
from playmart.sources.datasets import read_table
from tests.support import collect_rows

MODELS = [
    jobs.recommend_songs,
    jobs.song_embeddings,
    jobs.predict_release_year,
    jobs.listener_segments,
    jobs.predict_inactive_users,
    jobs.forecast_location_plays,
    artist_communities,
]


def load_facts(data_dir):
    facts = pd.read_parquet(
        f"{data_dir}/stored_songplays.parquet", dtype_backend="numpy_nullable"
    )
    dates = facts.start_time.dt.normalize()
    return facts.assign(age=(dates.max() - dates).dt.days)


def to_indexed_pandas(df, key):
    return df.toPandas().set_index(key).sort_index()


def with_modified_table(spark, data_dir, table_name, transform):
    """Return a table reader that applies `transform` to the named table only."""

    def read(name):
        df = read_table(spark, data_dir, name)
        return transform(df) if name == table_name else df

    return read


@pytest.fixture(scope="module")
def facts(large_data):
    return load_facts(large_data)


@pytest.mark.parametrize("model", MODELS)
def test_models_return_finite_values_on_edge_cases_and_no_rows_on_empty_input(
    spark, awkward_data, empty_data, model
):
    result_df = model(spark, awkward_data)
    empty_df = model(spark, empty_data)
    assert empty_df.dtypes == result_df.dtypes and empty_df.isEmpty()
    result_pdf = result_df.toPandas()
    assert len(result_pdf) > 0
    for name, data_type in result_df.dtypes:
        if data_type in ("double", "array<float>"):
            assert np.isfinite(np.stack(result_pdf[name])).all()


@pytest.mark.parametrize("model", MODELS)
def test_models_handle_single_listener_and_song(spark, awkward_data, model):
    def repeat_single_play(plays):
        return (
            plays.dropna().limit(1).withColumn("id", explode(lit(list("abcdefghijk"))))
        )

    model(
        spark,
        with_modified_table(
            spark, awkward_data, "stored_songplays", repeat_single_play
        ),
    ).collect()


def test_recommendations_outperform_popularity_baseline(spark, large_data, facts):
    plays = facts.dropna(subset=["user_id", "song_id"])
    train = plays[plays.age >= 14]
    holdout = plays[plays.age < 14]
    train_songs = train.groupby("user_id").song_id.agg(set)
    holdout_songs = holdout.groupby("user_id").song_id.agg(set)
    listener_counts = train.groupby("song_id").user_id.nunique()
    popular = listener_counts.sort_values(ascending=False, kind="stable")
    recs = (
        jobs.recommend_songs(spark, large_data)
        .toPandas()
        .groupby("user_id")
        .song_id.agg(set)
    )
    assert list(recs.index) == list(train_songs.index)

    hits = baseline_hits = 0
    for user, played in train_songs.items():
        assert len(recs[user]) == 10 and not recs[user] & played
        unplayed = [
            song for song in popular.index[: len(played) + 10] if song not in played
        ]
        hits += bool(holdout_songs.get(user, set()) & recs[user])
        baseline_hits += bool(holdout_songs.get(user, set()) & set(unplayed[:10]))
    assert hits > 1.25 * baseline_hits


def test_recommendations_match_brute_force_scoring(spark, sample_data):
    interactions = (
        load_facts(sample_data)[["user_id", "song_id", "artist_id"]]
        .dropna()
        .drop_duplicates()
    )
    catalog = (
        interactions.groupby(["song_id", "artist_id"])
        .size()
        .rename("listeners")
        .reset_index()
    )
    share_of_artist = catalog.listeners / catalog.groupby(
        "artist_id"
    ).listeners.transform("sum")
    recs = songs.recommend(
        read_table(spark, sample_data, "stored_songplays")
    ).toPandas()
    for user, played in interactions.groupby("user_id"):
        artist_counts = catalog.artist_id.map(played.artist_id.value_counts()).fillna(0)
        scores = (
            artist_counts * share_of_artist + 20 * catalog.listeners / len(interactions)
        ) / (len(played) + 20)
        expected = scores[~catalog.song_id.isin(played.song_id)].nlargest(10)
        actual = recs[recs.user_id == user].sort_values("position")
        assert list(actual.score) == pytest.approx(list(expected))


def test_consecutive_songs_in_holdout_have_similar_embeddings(spark, large_data, facts):
    cutoff = facts.start_time[facts.age >= 14].max()
    train_df = read_table(spark, large_data, "stored_songplays").where(
        f"start_time <= '{cutoff}'"
    )
    vectors = (
        songs.embed_songs(train_df)
        .where("plays >= 10")
        .toPandas()
        .set_index("song_id")
        .embedding
    )
    assert np.linalg.norm(np.stack(vectors), axis=1) == pytest.approx(1, abs=1e-5)

    holdout = facts[(facts.age < 14) & facts.song_id.isin(vectors.index)].sort_values(
        "start_time"
    )
    transitions = holdout.assign(
        after=holdout.groupby(["user_id", "session_id"]).song_id.shift(-1)
    )
    transitions = transitions[
        transitions.after.notna() & (transitions.after != transitions.song_id)
    ]
    sources = np.stack(vectors[transitions.song_id])
    targets = np.stack(vectors[transitions.after])
    shuffled = np.random.default_rng(0).permutation(targets)
    assert (
        (sources * targets).sum(axis=1) > (sources * shuffled).sum(axis=1)
    ).mean() > 0.6


def test_communities_have_high_modularity(spark, large_data, facts):
    communities = (
        artist_communities(spark, large_data).toPandas().set_index("artist_id")
    )
    assert len(communities) == len(
        pd.read_parquet(f"{large_data}/stored_artists.parquet")
    )
    assert (
        communities.groupby("community_id").name.transform("size")
        == communities.community_size
    ).all()
    edges = facts[["user_id", "artist_id"]].dropna().drop_duplicates()
    edge_counts = pd.crosstab(
        edges.user_id, edges.artist_id.map(communities.community_id)
    ).to_numpy()
    expected_counts = (
        np.outer(edge_counts.sum(axis=1), edge_counts.sum(axis=0)) / edge_counts.sum()
    )
    assert (edge_counts - expected_counts).max(axis=1).sum() / edge_counts.sum() > 0.5


def test_release_year_model_outperforms_median_without_label_leakage(spark, large_data):
    years = to_indexed_pandas(jobs.predict_release_year(spark, large_data), "song_id")
    holdout = years[years.is_test]
    median = years.year[~years.is_test].median()
    mae = (holdout.predicted_year - holdout.year).abs().mean()
    assert mae < 0.4 * (median - holdout.year).abs().mean()

    shifted = expr("year + CASE WHEN song_id RLIKE '[012]$' THEN 500 ELSE 0 END")
    data = with_modified_table(
        spark, large_data, "stored_songs", lambda df: df.withColumn("year", shifted)
    )
    rerun_years = collect_rows(
        jobs.predict_release_year(spark, data), "song_id", "predicted_year"
    )
    assert rerun_years == list(years.predicted_year.items())


def test_segment_inertia_is_close_to_best_kmeans_restart(spark, large_data):
    segments = jobs.listener_segments(spark, large_data).toPandas()
    points = segments[["night", "morning", "afternoon", "evening"]].to_numpy()
    assert points.sum(axis=1) == pytest.approx(1)

    def compute_centroids(labels):
        return np.stack([points[labels == label].mean(axis=0) for label in range(4)])

    def compute_inertia(labels):
        return ((points - compute_centroids(labels)[labels]) ** 2).sum()

    def run_kmeans(seed):
        centroids = np.random.default_rng(seed).choice(
            np.unique(points, axis=0), 4, replace=False
        )
        for _ in range(50):
            labels = ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
            centroids = compute_centroids(labels)
        return labels

    best_inertia = min(compute_inertia(run_kmeans(seed)) for seed in range(20))
    assert compute_inertia(segments.segment.to_numpy()) <= 1.05 * best_inertia


def test_inactivity_risk_ranks_holdout_users_without_label_leakage(
    spark, large_data, facts
):
    risks = to_indexed_pandas(jobs.predict_inactive_users(spark, large_data), "user_id")
    play_ages = facts.groupby("user_id").age.agg(["min", "max"]).query("max >= 14")
    assert risks.inactive.to_dict() == (play_ages["min"] >= 14).to_dict()
    holdout = risks[risks.is_test]
    inactive = holdout.risk[holdout.inactive].to_numpy()
    active = holdout.risk[~holdout.inactive].to_numpy()
    assert (inactive[:, None] > active).mean() > 0.72

    cutoff = facts.start_time[facts.age >= 14].max()
    predicate = f"start_time <= '{cutoff}' OR user_id % 3 <> 0"
    data = with_modified_table(
        spark, large_data, "stored_songplays", lambda df: df.where(predicate)
    )
    rerun_risks = dict(
        collect_rows(jobs.predict_inactive_users(spark, data), "user_id", "risk")
    )
    assert rerun_risks == pytest.approx(risks.risk.to_dict())


def test_forecast_outperforms_seasonal_naive_baseline_without_leakage(
    spark, large_data, facts
):
    forecast_df = jobs.forecast_location_plays(spark, large_data)
    pdf = forecast_df.toPandas()
    counts = facts.groupby(["location", facts.start_time.dt.date]).size().to_dict()
    keys = list(zip(pdf.location, pdf.play_date))
    assert (
        len(pdf)
        == 7 * facts[(facts.age >= 7) & (facts.location != "")].location.nunique()
    )
    assert list(pdf.actual) == [counts.get(key, 0) for key in keys]
    last_week = [
        counts.get((location, day - timedelta(7)), 0) for location, day in keys
    ]
    assert (pdf.forecast - pdf.actual).abs().sum() < 0.8 * (
        last_week - pdf.actual
    ).abs().sum()

    is_holdout = f"start_time >= '{pdf.play_date.min()}'"
    data = with_modified_table(
        spark, large_data, "stored_songplays", lambda df: df.union(df.where(is_holdout))
    )
    rerun_df = jobs.forecast_location_plays(spark, data)
    assert collect_rows(rerun_df.drop("actual")) == collect_rows(
        forecast_df.drop("actual")
    )


def test_forecast_captures_trend_and_weekly_seasonality(spark):
    plays_per_day = "CAST(size * pow(1.02, id) * (1 + id % 7) AS INT)"
    plays = (
        spark.range(63)
        .selectExpr("id", "stack(2, 'Town', 20, 'City', 100) AS (location, size)")
        .selectExpr(
            "location",
            "timestampadd(DAY, id, TIMESTAMP_NTZ '2021-01-01') AS start_time",
            f"explode(sequence(1, {plays_per_day}))",
        )
    )
    pdf = demand.backtest_location_forecast(plays).toPandas()
    assert len(pdf) == 14 and list(pdf.forecast) == pytest.approx(
        list(pdf.actual), rel=0.02
    )
