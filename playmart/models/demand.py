"""Forecast daily play counts by location."""

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    date_sub,
    explode,
    lit,
    median,
    sequence,
    to_date,
    when,
)

from playmart.functions.values import has_text
from playmart.scratch import materialize
from playmart.star.plays import with_age

_DAYS_PER_WEEK = 7


def backtest_location_forecast(
    plays: DataFrame, level_days: int = 28, max_daily_trend: float = 0.03
) -> DataFrame:
    """Forecast each location's plays for the last seven days, training on earlier dates.

    Weekly seasonality and trend are estimated jointly across all locations. A location's level is
    the median of its last `level_days` training days after removing both; unlike a mean, it is
    robust to a single long session. A daily trend beyond `max_daily_trend` is treated as a one-off
    level shift and clipped to that limit before extrapolating.

    Returns:
        `location`, `play_date`, the `actual` plays and the `forecast`.
    """
    age = col("age")
    is_training = col("age") >= _DAYS_PER_WEEK
    daily_plays = materialize(
        with_age(plays)
        .filter(has_text("location"))
        .groupBy(
            "location", "age", date_add(to_date("start_time"), "age").alias("latest")
        )
        .agg(count("*").alias("plays"))
    )
    recent_plays = daily_plays.filter(
        is_training & (age < _DAYS_PER_WEEK + 2 * level_days)
    )
    plays_by_age = dict(
        sorted(recent_plays.groupBy("age").agg(F.sum("plays")).collect())
    )
    num_days = min(
        max(plays_by_age, default=_DAYS_PER_WEEK) + 1, _DAYS_PER_WEEK + level_days
    )
    relative_volume = lit(
        _fit_relative_volumes(plays_by_age, num_days, max_daily_trend)
    )[age]

    locations = daily_plays.filter(is_training).select("location", "latest").distinct()
    level = median(when(is_training, col("plays") / relative_volume)).over(
        Window.partitionBy("location")
    )
    return (
        locations.withColumn("age", explode(sequence(lit(0), lit(num_days - 1))))
        .join(daily_plays.drop("latest"), ["location", "age"], "left")
        .fillna(0, ["plays"])
        .withColumn("forecast", level * relative_volume)
        .filter(~is_training)
        .select(
            "location",
            date_sub("latest", "age").alias("play_date"),
            col("plays").alias("actual"),
            "forecast",
        )
    )


def _fit_relative_volumes(
    plays_by_age: dict[int, int], num_days: int, max_daily_trend: float
) -> list[float]:
    """Fit weekday factors and a log-linear trend; return the volume for each age below `num_days`."""
    ages = np.array(list(plays_by_age))
    log_plays = np.log(list(plays_by_age.values()))
    weekday_masks = {
        int(day): ages % _DAYS_PER_WEEK == day
        for day in np.unique(ages % _DAYS_PER_WEEK)
    }
    # Estimate the trend within each weekday so that weekly seasonality does not bias it.
    offsets = np.array(
        [age - ages[weekday_masks[age % _DAYS_PER_WEEK]].mean() for age in plays_by_age]
    )
    slope = offsets @ log_plays / (offsets @ offsets) if offsets.any() else 0.0
    slope = np.clip(slope, -max_daily_trend, max_daily_trend)
    intercepts = {
        day: (log_plays - slope * ages)[mask].mean()
        for day, mask in weekday_masks.items()
    }
    mean_intercept = np.mean(list(intercepts.values()) or [0.0])
    return [
        float(
            np.exp(intercepts.get(age % _DAYS_PER_WEEK, mean_intercept) + slope * age)
        )
        for age in range(num_days)
    ]
