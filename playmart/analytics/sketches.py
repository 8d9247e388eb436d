"""Single-pass approximate aggregations that shuffle only mergeable sketches."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    date_add,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    instr,
    isnotnull,
    kll_merge_agg_double,
    kll_sketch_agg_double,
    kll_sketch_get_quantile_double,
    length,
    lit,
    map_from_arrays,
    sequence,
    spark_partition_id,
    substr,
    substring_index,
    to_date,
)

from playmart.functions.values import is_positive_finite
from playmart.star.plays import is_play

# HyperLogLog with 2**13 buckets has a standard error of about 1.2%.
_HLL_LG_CONFIG_K = 13
# A KLL sketch of this size has a rank error below 0.07% with 99% confidence.
_KLL_K = 4096
# Pre-merge sketches in this many groups so that no single task has to merge them all.
_NUM_MERGE_GROUPS = 256


def _merge_group_id() -> Column:
    return spark_partition_id() % _NUM_MERGE_GROUPS


def estimate_artist_listeners(plays: DataFrame) -> DataFrame:
    """Return each artist's exact play count and approximate distinct listener count."""
    by_artist = plays.filter(isnotnull("artist_id")).groupBy("artist_id")
    approx_listeners = hll_sketch_estimate(hll_sketch_agg("user_id", _HLL_LG_CONFIG_K))
    return by_artist.agg(count("*").alias("plays"), approx_listeners.alias("listeners"))


def build_daily_sketches(plays: DataFrame) -> DataFrame:
    """Build daily play counts and HLL sketches (a few KB each) for `estimate_rolling_reach`."""
    return plays.groupBy(to_date("start_time").alias("play_date")).agg(
        count("*").alias("plays"),
        hll_sketch_agg("user_id", _HLL_LG_CONFIG_K).alias("listeners"),
        hll_sketch_agg("song_id", _HLL_LG_CONFIG_K).alias("songs"),
    )


def estimate_rolling_reach(
    daily_sketches: DataFrame, window_days: int = 28
) -> DataFrame:
    """Estimate distinct listeners and songs over the `window_days` ending on each input date."""
    estimates = [
        hll_sketch_estimate(hll_union_agg(name)).alias(f"{name}_{window_days}d")
        for name in ("listeners", "songs")
    ]
    return (
        daily_sketches.withColumn(
            "age", explode(sequence(lit(0), lit(window_days - 1)))
        )
        .groupBy(date_add("play_date", "age").alias("play_date"))
        .agg(
            F.min("age").alias("newest"),
            F.sum("plays").alias(f"plays_{window_days}d"),
            *estimates,
        )
        .filter(col("newest") == 0)
        .drop("newest")
    )


def estimate_length_quantiles(
    events: DataFrame, percentiles: tuple[int, ...] = (10, 25, 50, 75, 90, 99)
) -> DataFrame:
    """Estimate song length percentiles across plays for each subscription level."""
    sketches = (
        events.filter(is_play() & is_positive_finite("length"))
        .withColumn("merge_group", _merge_group_id())
        .groupBy("level", "merge_group")
        .agg(
            count("*").alias("plays"),
            kll_sketch_agg_double("length", _KLL_K).alias("kll"),
        )
        .groupBy("level")
        .agg(
            F.sum("plays").alias("plays"),
            kll_merge_agg_double("kll", _KLL_K).alias("kll"),
        )
    )
    lengths = kll_sketch_get_quantile_double("kll", lit([p / 100 for p in percentiles]))
    by_percentile = explode(map_from_arrays(lit(list(percentiles)), lengths))
    quantiles = sketches.select(
        "level", "plays", by_percentile.alias("percent", "length_seconds")
    )
    return quantiles.select("level", "percent", "plays", "length_seconds")


def find_heavy_hitter_songs(events: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Find songs that account for at least `min_share` of all plays, with estimated counts.

    The frequent-items sketch is sized for an error below 20% of `min_share`, and the reporting
    threshold is 75% of it. Songs at or above `min_share` are therefore always included, and songs
    below half of it never are.
    """
    max_items_tracked = math.ceil(20 / min_share)
    top_k = math.ceil(2 / min_share)
    # The sketch needs a plain string key, so length-prefix the title to split off the artist later.
    song_key = concat(length("song").cast("string"), lit(":"), "song", "artist")
    sketch = (
        events.filter(is_play())
        .dropna(subset=["song", "artist"])
        .select(song_key.alias("pair"), _merge_group_id().alias("merge_group"))
        .groupBy("merge_group")
        .agg(
            count("*").alias("total"),
            expr(f"approx_top_k_accumulate(pair, {max_items_tracked})").alias("sketch"),
        )
        .groupBy(lit("all").alias("scope"))
        .agg(
            F.sum("total").alias("total"),
            expr(f"approx_top_k_combine(sketch, {max_items_tracked})").alias("sketch"),
        )
    )
    candidates = sketch.selectExpr(
        "total", f"inline(approx_top_k_estimate(sketch, {top_k}))"
    )
    title_length = substring_index("item", ":", 1).cast("int")
    title_start = instr("item", ":") + 1
    return candidates.filter(col("count") >= 0.75 * min_share * col("total")).select(
        substr("item", title_start, title_length).alias("song"),
        substr("item", title_start + title_length).alias("artist"),
        col("count").alias("plays"),
    )
