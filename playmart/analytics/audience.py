"""Audience metrics: user activity, engagement and retention.

Plays are reduced to one row per user per day or week before any window partitioned by user. This
avoids data skew, even when a shared account has a third of all plays.
"""

from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    ceil,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    date_add,
    date_diff,
    explode,
    grouping_id,
    hour,
    isnotnull,
    lag,
    lead,
    least,
    lit,
    min_by,
    nullif,
    regexp_extract,
    row_number,
    sequence,
    struct,
    timestamp_add,
    to_date,
    unix_date,
    when,
)

from playmart.functions.instants import month_start, week_start
from playmart.operators.joins import LookupTable, lookup_join
from playmart.operators.ordered import Sequences
from playmart.operators.shares import with_share
from playmart.scratch import materialize
from playmart.star.plays import latest_date

_SECONDS_PER_DAY = 86_400
_PLATFORM_PATTERN = r"\A[^(]*\(([^;)]+)[;)]"


def _active_dates(plays: DataFrame, date_col: Column) -> DataFrame:
    return (
        plays.filter(isnotnull("user_id"))
        .select("user_id", date_col.alias("date"))
        .distinct()
    )


def listening_profiles(users: DataFrame, plays: DataFrame) -> DataFrame:
    """Summarise each user's activity counts, first and last play times and most played artist."""
    totals = plays.groupBy("user_id").agg(
        count("*").alias("plays"),
        count_distinct("session_id").alias("session_count"),
        count_distinct("song_id").alias("song_count"),
        count_distinct(to_date("start_time")).alias("active_days"),
        F.min("start_time").alias("first_play"),
        F.max("start_time").alias("last_play"),
    )
    top_artists = (
        plays.filter(isnotnull("artist_id"))
        .groupBy("user_id", "artist_id")
        .count()
        .groupBy("user_id")
        .agg(
            min_by("artist_id", struct(-col("count"), "artist_id")).alias(
                "top_artist_id"
            )
        )
    )
    return (
        users.select("user_id", "level")
        .join(totals, "user_id", "left")
        .join(top_artists, "user_id", "left")
        .fillna(0, ["plays", "session_count", "song_count", "active_days"])
    )


def activity_cube(plays: DataFrame, time_dim: DataFrame, users: DataFrame) -> DataFrame:
    """Count plays and listeners by weekday, hour, level and gender, with all subtotals.

    `rolled_up` is a bitmask of the aggregated dimensions: weekday 8, hour 4, level 2, gender 1.
    Each listener has one gender, so listener counts are additive across genders. Only the other
    three dimensions need a distinct count per subtotal, which halves the rows to shuffle.
    """
    enriched = lookup_join(
        plays, time_dim.select("start_time", "weekday", "hour"), ["start_time"]
    )
    play_counts = enriched.groupBy("user_id", "weekday", "hour", "level").count()
    play_counts = lookup_join(
        play_counts, users.select("user_id", "gender"), ["user_id"]
    )
    dims = ["weekday", "hour", "level"]
    grouping_sets = [
        [*cols, "gender"] for size in range(4) for cols in combinations(dims, size)
    ]
    by_gender = play_counts.groupingSets(grouping_sets, *dims, "gender").agg(
        grouping_id().cast("int").alias("grouping"),
        F.sum("count").alias("plays"),
        count_distinct("user_id").alias("listeners"),
    )
    gender_rollup_expr = (
        "stack(2, grouping, gender, grouping + 1, NULL) AS (rolled_up, gender)"
    )
    return (
        by_gender.selectExpr(gender_rollup_expr, *dims, "plays", "listeners")
        .groupBy("rolled_up", *dims, "gender")
        .agg(F.sum("plays").alias("plays"), F.sum("listeners").alias("listeners"))
    )


def rolling_active_users(plays: DataFrame) -> DataFrame:
    """Compute exact 1-, 7- and 28-day active user counts and new user counts for each date.

    Each active date covers the days until the user's next one, so a user counts once per date.
    Intervals with the same start and length are pre-aggregated before being exploded into dates.
    """
    max_window_days = 28
    user_window = Window.partitionBy("user_id").orderBy("date")
    days_until_next = date_diff(lead("date").over(user_window), "date")
    interval_counts = (
        _active_dates(plays, to_date("start_time"))
        .withColumn("reach", least(days_until_next, lit(max_window_days)))
        .withColumn("is_first", lag("date").over(user_window).isNull())
        .groupBy("date", "reach")
        .agg(count("*").alias("users"), count_if("is_first").alias("newcomers"))
    )

    def sum_trailing(window_days: int, value_col: str = "users") -> Column:
        return F.sum(when(col("age") < window_days, col(value_col)))

    return (
        interval_counts.withColumn("age", explode(sequence(lit(0), col("reach") - 1)))
        .groupBy(date_add("date", "age").alias("play_date"))
        .agg(
            *(
                sum_trailing(days).alias(f"users_{days}d")
                for days in (1, 7, max_window_days)
            ),
            sum_trailing(1, "newcomers").alias("new_users"),
        )
        .filter(isnotnull("users_1d"))
    )


def cohort_retention(plays: DataFrame) -> DataFrame:
    """Compute weekly retention, with cohorts defined by the week of each user's first play."""
    active_users = col("active_users")
    return (
        _active_dates(plays, week_start("start_time"))
        .withColumn("cohort_week", F.min("date").over(Window.partitionBy("user_id")))
        .withColumn("weeks_later", (date_diff("date", "cohort_week") / 7).cast("int"))
        .groupBy("cohort_week", "weeks_later")
        .agg(count("*").alias("active_users"))
        .withColumn(
            "cohort_size", F.max(active_users).over(Window.partitionBy("cohort_week"))
        )
        .withColumn("retention", active_users / col("cohort_size"))
    )


def listening_streaks(plays: DataFrame) -> DataFrame:
    """Return each user's longest and current streaks of consecutive listening days."""
    day_number = row_number().over(Window.partitionBy("user_id").orderBy("date"))
    streaks = (
        _active_dates(plays, to_date("start_time"))
        .withColumn("streak", unix_date("date") - day_number)
        .groupBy("user_id", "streak")
        .agg(F.min("date").alias("first"), F.max("date").alias("last"))
        .withColumn("days", date_diff("last", "first") + 1)
        .withColumn("is_current", col("last") == latest_date(plays).scalar())
    )
    return streaks.groupBy("user_id").agg(
        count("*").alias("streak_count"),
        F.max("days").alias("longest_days"),
        min_by("first", struct(-col("days"), "first")).alias("longest_start"),
        F.max(when(col("is_current"), col("days")).otherwise(0)).alias("current_days"),
    )


def peak_concurrency(plays: DataFrame, songs: DataFrame) -> DataFrame:
    """Return each date's peak number of concurrent plays and the time it was first reached.

    A play lasts for its song's duration, rounded up to a whole second. A sweep line turns starts
    and ends into +1 and -1 deltas, aggregates them by timestamp, and computes a running sum in
    parallel over hourly buckets. A play that crosses midnight adds another +1 at midnight.
    """
    duration = col("duration")
    song_durations = songs.filter(
        (duration > 0) & (duration <= _SECONDS_PER_DAY)
    ).select("song_id", duration)
    intervals = lookup_join(
        plays, LookupTable.of(song_durations, ["song_id"]).hinted, ["song_id"], "inner"
    ).select(
        "start_time",
        timestamp_add("SECOND", ceil(duration), "start_time").alias("end_time"),
    )
    deltas = intervals.selectExpr("""stack(3,
            start_time, 1, true,
            end_time, -1, false,
            CAST(to_date(end_time) AS TIMESTAMP_NTZ), date_diff(end_time, start_time), false
        ) AS (instant, step, is_start)""")
    net_deltas = materialize(
        deltas.filter(col("step") != 0)
        .groupBy("instant")
        .agg(F.sum("step").alias("step"), bool_or("is_start").alias("is_start"))
        .withColumn("play_date", to_date("instant"))
    )
    daily_sequences = Sequences.sliced_by(
        net_deltas, ["play_date"], ["instant"], hour("instant")
    )
    return (
        daily_sequences.with_running_sum(playing=col("step"))
        .filter("is_start")
        .groupBy("play_date")
        .agg(
            F.max("playing").alias("peak_plays"),
            min_by("instant", struct(-col("playing"), "instant")).alias("peak_time"),
        )
    )


def platform_shares(plays: DataFrame) -> DataFrame:
    """Count monthly plays, listeners and paid plays by the platform parsed from the user agent."""
    platform = nullif(regexp_extract("user_agent", _PLATFORM_PATTERN, 1), lit(""))
    counts = plays.groupBy(
        month_start("start_time").alias("month_start"),
        coalesce(platform, lit("unknown")).alias("platform"),
    ).agg(
        count("*").alias("plays"),
        count_distinct("user_id").alias("listeners"),
        count_if(col("level") == "paid").alias("paid_plays"),
    )
    return with_share(counts, ["month_start"], "plays")
