"""Jobs that run the models on a dataset. Prediction jobs use a holdout set for evaluation."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from playmart.models import demand, listeners, songs
from playmart.sources.datasets import Dataset, read_table, read_tables
from playmart.star.plays import with_age

_PLAYS_TABLE = "stored_songplays"


def recommend_songs(
    spark: SparkSession, data: Dataset, held_out_days: int = 14
) -> DataFrame:
    """Recommend ten new songs per user, excluding the last `held_out_days` days from training."""
    plays = with_age(read_table(spark, data, _PLAYS_TABLE))
    return songs.recommend(plays.filter(col("age") >= held_out_days))


def song_embeddings(spark: SparkSession, data: Dataset) -> DataFrame:
    """Train song embeddings on play sequences, for radio and song search."""
    return songs.embed_songs(read_table(spark, data, _PLAYS_TABLE))


def predict_release_year(spark: SparkSession, data: Dataset) -> DataFrame:
    """Predict each song's release year, holding out labelled songs whose id ends in 0, 1 or 2."""
    catalog, artists = read_tables(spark, data, "stored_songs", "stored_artists")
    catalog = catalog.withColumn(
        "is_test", expr("(year > 0 AND right(song_id, 1) IN ('0', '1', '2')) IS TRUE")
    )
    predictions = songs.estimate_years(
        catalog, artists, training=catalog.filter("NOT is_test")
    )
    return predictions.select("song_id", "year", "is_test", "predicted_year")


def listener_segments(spark: SparkSession, data: Dataset) -> DataFrame:
    """Cluster listeners into four segments by the time of day they listen."""
    return listeners.segment_listeners(read_table(spark, data, _PLAYS_TABLE))


def predict_inactive_users(spark: SparkSession, data: Dataset) -> DataFrame:
    """Predict each user's two-week inactivity risk, holding out user ids divisible by three."""
    return listeners.predict_inactivity_risk(
        read_table(spark, data, _PLAYS_TABLE), col("user_id") % 3 == 0
    )


def forecast_location_plays(spark: SparkSession, data: Dataset) -> DataFrame:
    """Return each location's actual and forecast daily plays for the held-out final week."""
    return demand.backtest_location_forecast(read_table(spark, data, _PLAYS_TABLE))
