"""Song and artist rankings, and play breakdowns by release decade and artist region."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    date_diff,
    desc,
    floor,
    greatest,
    isnotnull,
    lag,
    lit,
    nanvl,
    row_number,
    unix_date,
    when,
)

from playmart.functions.instants import week_start
from playmart.functions.values import has_text
from playmart.operators.joins import LookupTable, lookup_join
from playmart.operators.ranking import top_n, top_n_per_key

_BASELINE_WEEKS = 4


def top_songs(
    plays: DataFrame, songs: DataFrame, artists: DataFrame, limit: int = 100
) -> DataFrame:
    """Return the most played catalog songs with their artist names and listener counts.

    Plays are counted first, so the more expensive distinct listener count runs only on top songs.
    """
    counts = plays.groupBy("song_id").agg(count("*").alias("plays"))
    ranked_songs = top_n(
        counts.join(songs, "song_id"), [desc("plays"), "song_id"], limit
    )
    chart = LookupTable.of(ranked_songs, ["song_id"])
    listener_counts = (
        chart.matching(plays)
        .groupBy("song_id")
        .agg(count_distinct("user_id").alias("listeners"))
    )
    artist_names = artists.select("artist_id", col("name").alias("artist_name"))
    return (
        chart.rows.join(listener_counts, "song_id")
        .join(artist_names, "artist_id", "left")
        .select("position", "song_id", "title", "artist_name", "plays", "listeners")
    )


def weekly_chart(plays: DataFrame, limit: int = 20) -> DataFrame:
    """Return each week's top songs, with last week's position and their weeks on the chart."""
    counts = (
        plays.filter(isnotnull("song_id"))
        .groupBy(week_start("start_time").alias("week_start"), "song_id")
        .agg(count("*").alias("plays"))
    )
    song_window = Window.partitionBy("song_id").orderBy("week_start")
    charted_last_week = (
        date_diff("week_start", lag("week_start").over(song_window)) == 7
    )
    return top_n_per_key(
        counts, ["week_start"], [desc("plays"), "song_id"], limit
    ).select(
        "week_start",
        "position",
        "song_id",
        "plays",
        when(charted_last_week, lag("position").over(song_window)).alias(
            "last_position"
        ),
        row_number().over(song_window).alias("weeks_on_chart"),
    )


def top_artists_by_location(
    plays: DataFrame, artists: DataFrame, limit: int = 3
) -> DataFrame:
    """Return the most played artists in each listener location, with their share of its plays."""
    counts = plays.filter(has_text("location")).groupBy("location", "artist_id").count()
    counts = lookup_join(
        counts, artists.select("artist_id", "name"), ["artist_id"], "inner"
    )
    totals = counts.groupBy("location").agg(F.sum("count").alias("total"))
    top_artists = top_n_per_key(
        counts, ["location"], [desc("count"), "artist_id"], limit
    )
    return top_artists.join(totals, "location").select(
        "location",
        "position",
        "artist_id",
        "name",
        col("count").alias("plays"),
        (col("count") / col("total")).alias("share"),
    )


def trending_songs(
    plays: DataFrame, min_listeners: int = 3, growth_factor: float = 2.0
) -> DataFrame:
    """Return the weeks in which a song had at least `growth_factor` times its baseline listeners.

    The baseline is the average over the previous four weeks, counting weeks without plays as 0.
    The first four weeks of data have an incomplete baseline and are excluded.
    """
    weekly_listeners = (
        plays.dropna(subset=["song_id", "user_id"])
        .groupBy(week_start("start_time").alias("week_start"), "song_id")
        .agg(count_distinct("user_id").alias("listeners"))
    )
    baseline_days = 7 * _BASELINE_WEEKS
    song_window = Window.partitionBy("song_id").orderBy(unix_date("week_start"))
    baseline_window = song_window.rangeBetween(-baseline_days, -1)
    baseline = (
        coalesce(F.sum("listeners").over(baseline_window), lit(0)) / _BASELINE_WEEKS
    )
    first_week = plays.agg(week_start(F.min("start_time"))).scalar()
    return (
        weekly_listeners.withColumn("baseline", baseline)
        .filter(
            col("listeners")
            >= greatest(lit(min_listeners), growth_factor * col("baseline"))
        )
        .filter(date_diff("week_start", first_week) >= baseline_days)
    )


def decade_shares(plays: DataFrame, songs: DataFrame) -> DataFrame:
    """Compute each release decade's share of plays within each subscription level."""
    year = col("year")
    song_counts = plays.groupBy("level", "song_id").count().join(songs, "song_id")
    return (
        song_counts.groupBy("level", when(year > 0, year - year % 10).alias("decade"))
        .agg(
            F.sum("count").alias("plays"),
            count("*").alias("song_count"),
            F.sum(col("count") * nanvl("duration", lit(0.0))).alias("total_seconds"),
        )
        .withColumn(
            "share", col("plays") / F.sum("plays").over(Window.partitionBy("level"))
        )
    )


def plays_by_region(
    plays: DataFrame, artists: DataFrame, cell_degrees: int = 5
) -> DataFrame:
    """Count artists, plays and listeners per grid cell, based on artist coordinates.

    Cells are keyed by their south-west corner. Missing or invalid coordinates map to a null cell.
    """
    has_valid_coords = col("latitude").between(-90, 90) & col("longitude").between(
        -180, 180
    )

    def snap_to_grid(coord_col: str) -> Column:
        lower_bound = (floor(col(coord_col) / cell_degrees) * cell_degrees).cast("int")
        return when(has_valid_coords, lower_bound).alias(f"cell_{coord_col}")

    cells = artists.select(
        "artist_id", snap_to_grid("latitude"), snap_to_grid("longitude")
    )
    play_rows = plays.select("artist_id", "user_id", lit(True).alias("is_play"))
    return (
        lookup_join(play_rows, cells, ["artist_id"], "inner")
        .unionByName(cells.withColumn("is_play", lit(False)), allowMissingColumns=True)
        .groupBy("cell_latitude", "cell_longitude")
        .agg(
            count_if(~col("is_play")).alias("artist_count"),
            count_if("is_play").alias("plays"),
            count_distinct("user_id").alias("listeners"),
        )
    )
