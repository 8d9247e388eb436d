"""Song models: recommendations, embeddings and release year estimation."""

from pyspark.ml.recommendation import ALS
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_prepend,
    avg,
    coalesce,
    col,
    concat_ws,
    count,
    desc,
    explode,
    least,
    lit,
    log1p,
    nullif,
    sequence,
    sqrt,
    transform,
    try_divide,
)

from playmart.analytics.affinity import build_session_sequences
from playmart.operators.joins import lookup_join, spread
from playmart.operators.ordered import Sequences, with_global_row_number
from playmart.operators.ranking import top_n_per_key
from playmart.scratch import materialize_with_count, materialize

_GLOBAL_POOL = "catalog"
_PLACES_PER_ROW = 10_000


def recommend(plays: DataFrame, size: int = 10, prior_songs: float = 20.0) -> DataFrame:
    """Recommend the top `size` unplayed songs for each user, ranked by play probability.

    The model assumes a user picks an artist in proportion to the distinct songs they have played
    by that artist, then a song in proportion to its listener count. Preferences are smoothed
    towards global popularity with a pseudo-count of `prior_songs`. `score` is the resulting
    probability.

    The results are exact without scoring every user-song pair. Within a candidate pool (one artist
    or the whole catalog), a song cannot be recommended if `size` unplayed songs have more
    listeners, so only the top-ranked songs in each pool are scored.
    """
    user_songs = plays.dropna(subset=["user_id", "song_id"]).groupBy(
        "user_id", "song_id"
    )
    user_songs, user_song_count = materialize_with_count(
        user_songs.agg(F.min("artist_id").alias("artist_id"))
    )
    songs = materialize(
        user_songs.groupBy("song_id").agg(
            concat_ws(" ", lit("artist"), F.min("artist_id")).alias("artist"),
            count("*").alias("listeners"),
        )
    )
    user_pool_counts = materialize(
        lookup_join(user_songs, songs, ["song_id"])
        .select("user_id", _explode_candidate_pools())
        .groupBy("user_id", "shelf")
        .agg(count("*").alias("known"))
    )
    candidates = (
        lookup_join(
            _generate_candidate_ranks(user_pool_counts, size),
            _rank_songs_in_pools(songs),
            ["shelf", "place"],
            "inner",
        )
        .join(user_songs, ["user_id", "song_id"], "left_anti")
        .select("user_id", "song_id", "artist", "listeners", "artist_listeners")
        .distinct()
    )

    candidates = lookup_join(
        candidates,
        user_pool_counts.toDF("user_id", "artist", "known"),
        ["user_id", "artist"],
    )
    artist_affinity = coalesce("known", lit(0)) / col("artist_listeners")
    weight = col("listeners") * (
        artist_affinity + prior_songs / max(user_song_count, 1)
    )
    weighted = candidates.select("user_id", "song_id", weight.alias("weight"))
    recommendations = top_n_per_key(
        weighted, ["user_id"], [desc("weight"), "song_id"], size
    )
    score = (col("weight") / (col("known") + prior_songs)).alias("score")
    user_totals = user_pool_counts.filter(col("shelf") == _GLOBAL_POOL)
    return recommendations.join(user_totals, "user_id").select(
        "user_id", "position", "song_id", score
    )


def _explode_candidate_pools() -> Column:
    return explode(array("artist", lit(_GLOBAL_POOL))).alias("shelf")


def _rank_songs_in_pools(songs: DataFrame) -> DataFrame:
    """Add each song's rank (`place`) in its artist and global pools, by descending listeners."""
    pooled_songs = songs.select(
        "*", _explode_candidate_pools(), (-col("listeners")).alias("obscurity")
    )
    pools = Sequences.evenly_sliced(pooled_songs, ["shelf"], ["obscurity", "song_id"])
    artist_totals = songs.groupBy("artist").agg(
        F.sum("listeners").alias("artist_listeners")
    )
    return materialize(
        lookup_join(pools.with_row_number("place"), artist_totals, ["artist"])
    )


def _generate_candidate_ranks(user_pool_counts: DataFrame, size: int) -> DataFrame:
    """Generate enough top ranks per user and pool to cover `size` unplayed songs.

    A shared account may have played most of the catalog, so long rank ranges are split into chunks
    and distributed across tasks.
    """
    max_rank = col("known") + size
    chunk_starts = explode(sequence(lit(1), max_rank, lit(_PLACES_PER_ROW)))
    ranks = explode(
        sequence("start", least(max_rank, col("start") + _PLACES_PER_ROW - 1))
    )
    chunks = spread(user_pool_counts.withColumn("start", chunk_starts))
    return chunks.select("user_id", "shelf", ranks.alias("place"))


def embed_songs(
    plays: DataFrame, dimensions: int = 24, window_size: int = 3, seed: int = 1
) -> DataFrame:
    """Learn a unit-length embedding for each song played in a session.

    Co-occurrences are counted over the `window_size` songs before and after each play and
    factorised with implicit ALS, so songs in similar contexts get similar vectors. Unlike Word2Vec,
    which copies all vectors to every task, ALS keeps them partitioned and scales to any catalog
    size. The dot product of two vectors is their cosine similarity.
    """
    sessions = build_session_sequences(plays, "song_id")
    songs = sessions.rows.groupBy("song_id").agg(count("*").alias("plays"))
    songs, song_count = materialize_with_count(
        with_global_row_number(songs, ["song_id"], "id")
    )
    if song_count == 0:
        return songs.select(
            "song_id", "plays", array().cast("array<float>").alias("embedding")
        )

    # Include self-pairs so that songs only ever played alone still get an embedding.
    ratings = (
        sessions.with_following("following", "song_id", window_size)
        .select(
            "song_id", explode(array_prepend("following", col("song_id"))).alias("near")
        )
        .selectExpr("stack(2, song_id, near, near, song_id) AS (user, item)")
        .groupBy("user", "item")
        .agg(log1p(count("*")).alias("rating"))
    )
    for side in ("user", "item"):
        song_indices = songs.select(col("song_id").alias(side), col("id").cast("int"))
        ratings = (
            lookup_join(ratings, song_indices, [side])
            .drop(side)
            .withColumnRenamed("id", side)
        )

    num_blocks = plays.sparkSession.sparkContext.defaultParallelism
    als = ALS(
        rank=dimensions,
        maxIter=6,
        implicitPrefs=True,
        alpha=10.0,
        regParam=0.1,
        seed=seed,
    )
    factors = als.setNumBlocks(num_blocks).fit(materialize(ratings)).itemFactors
    squared_norm = aggregate(
        "features", lit(0.0), lambda acc, x: acc + x.cast("double") * x
    )
    unit_vector = transform(
        "features", lambda x: coalesce(try_divide(x, "norm"), x).cast("float")
    )
    embeddings = factors.withColumn("norm", sqrt(squared_norm)).select(
        "id", unit_vector.alias("embedding")
    )
    return materialize(songs.join(embeddings, "id").drop("id"))


def estimate_years(
    songs: DataFrame, artists: DataFrame, training: DataFrame
) -> DataFrame:
    """Add `predicted_year` to `songs`, estimated from the `training` songs with a known year.

    An artist's releases tend to fall within a few years, and artists from the same location tend
    to share an era. The estimate uses hierarchical smoothing: the location mean is shrunk towards
    the global mean, and the artist mean towards that result. Groups with more dated songs are
    shrunk less.
    """
    # Weight of the prior (the coarser estimate) at each level, as a pseudo-count of songs.
    prior_songs = {"location": 20.0, "artist_id": 0.15}
    locations = artists.select(
        "artist_id", nullif(col("location"), lit("")).alias("location")
    )
    dated_songs = lookup_join(
        training.filter(col("year") > 0), locations, ["artist_id"]
    )
    enriched_songs = lookup_join(songs, locations, ["artist_id"])
    estimate = training.filter(col("year") > 0).agg(avg("year")).scalar()
    for key, prior_weight in prior_songs.items():
        total_col = f"{key}_total"
        count_col = f"{key}_count"
        year_stats = dated_songs.groupBy(key).agg(
            F.sum("year").alias(total_col), count("*").alias(count_col)
        )
        enriched_songs = lookup_join(enriched_songs, year_stats, [key]).fillna(
            0, [total_col, count_col]
        )
        estimate = (col(total_col) + prior_weight * estimate) / (
            col(count_col) + prior_weight
        )
    return enriched_songs.select(*songs.columns, estimate.alias("predicted_year"))
