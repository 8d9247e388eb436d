"""Listener models: time-of-day segmentation and churn prediction."""

from functools import partial

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    exp,
    floor,
    hour,
    isnotnull,
    lit,
    log1p,
    when,
)

from playmart.scratch import materialize, materialize_with_metrics
from playmart.session import run_concurrently
from playmart.star.plays import with_age

# The four six-hour parts of a day, starting at midnight.
DAY_PARTS = ("night", "morning", "afternoon", "evening")


def segment_listeners(
    plays: DataFrame, num_segments: int = 4, min_plays: int = 10, num_restarts: int = 4
) -> DataFrame:
    """Cluster users with at least `min_plays` plays by their share of plays in each day part.

    K-means can converge to a poor local optimum, so the best of several seeded runs is used. If
    there are at most `num_segments` distinct listening profiles, each becomes its own segment.
    """
    day_part = floor(hour("start_time") / 6)
    shares = [
        avg((day_part == i).cast("int")).alias(name) for i, name in enumerate(DAY_PARTS)
    ]
    profiles = plays.filter(isnotnull("user_id")).groupBy("user_id")
    profiles = profiles.agg(count("*").alias("plays"), *shares).filter(
        col("plays") >= min_plays
    )
    profiles = materialize(profiles.drop("plays"))
    features = array(*DAY_PARTS)
    distinct_profiles = sorted(
        profiles.select(features).distinct().take(num_segments + 1)
    )
    if len(distinct_profiles) <= num_segments:
        segment_cases = (
            when(features == lit(profile), segment)
            for segment, (profile,) in enumerate(distinct_profiles)
        )
        return profiles.withColumn("segment", coalesce(*segment_cases, lit(0)))
    features_df = profiles.withColumn("features", array_to_vector(features))
    estimators = [
        KMeans(k=num_segments, seed=seed, tol=1e-3, predictionCol="segment")
        for seed in range(num_restarts)
    ]
    models = run_concurrently(
        plays.sparkSession,
        *(partial(estimator.fit, features_df) for estimator in estimators)
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return best_model.transform(features_df).drop("features")


def predict_inactivity_risk(
    plays: DataFrame, is_test: Column, horizon_days: int = 14
) -> DataFrame:
    """Predict the probability that each user has no plays in the last `horizon_days` days.

    Features capture each user's recency, frequency and tenure before that period. Users matching
    `is_test` are scored but excluded from training.

    Returns:
        `user_id`, the true label `inactive`, `is_test` and the predicted `risk`.
    """
    daily_plays = (
        with_age(plays).filter(isnotnull("user_id")).groupBy("user_id", "age").count()
    )
    days_before_cutoff = when(col("age") >= horizon_days, col("age") - horizon_days)
    features = [
        F.min(days_before_cutoff),
        log1p(F.min(days_before_cutoff)),
        log1p(F.max(days_before_cutoff)),
        log1p(count(days_before_cutoff)),
        log1p(F.sum(when(days_before_cutoff.isNotNull(), col("count")))),
        *(
            log1p(F.sum(F.pow(0.5, days_before_cutoff / half_life)))
            for half_life in (7, 28)
        ),
    ]
    users = daily_plays.groupBy("user_id").agg(
        (F.min("age") >= horizon_days).alias("inactive"),
        count(days_before_cutoff).alias("earlier_days"),
        array(*features).alias("features"),
    )
    users, train_metrics = materialize_with_metrics(
        users.filter(col("earlier_days") > 0).withColumn("is_test", is_test),
        rate=avg(when(~col("is_test"), col("inactive").cast("double"))),
    )
    if train_metrics["rate"] in (None, 0.0, 1.0):
        risk = lit(0.5 if train_metrics["rate"] is None else train_metrics["rate"])
    else:
        train_df = users.filter(~col("is_test")).select(
            array_to_vector("features").alias("features"),
            col("inactive").cast("double").alias("label"),
        )
        model = LogisticRegression(regParam=0.01, tol=1e-4).fit(train_df)
        weights = model.coefficients.toArray().tolist()
        terms = (
            col("features")[index] * weight for index, weight in enumerate(weights)
        )
        risk = 1 / (1 + exp(-sum(terms, lit(model.intercept))))
    return users.select("user_id", "inactive", "is_test", risk.alias("risk"))
