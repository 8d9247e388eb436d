"""Affinity analysis: co-occurrence, artist PageRank, listener similarity and communities."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, size, struct

from playmart.operators.baskets import find_frequent_itemsets, top_co_occurring_items
from playmart.operators.communities import bipartite_communities
from playmart.operators.graph import page_rank
from playmart.operators.joins import lookup_join
from playmart.operators.ordered import Sequences
from playmart.operators.similarity import find_similar_sets
from playmart.scratch import materialize

_SESSION_KEYS = ("user_id", "session_id")


def _distinct_session_items(plays: DataFrame, item_col: str) -> DataFrame:
    return plays.select(*_SESSION_KEYS, col(item_col).alias("item")).dropna().distinct()


def build_session_sequences(plays: DataFrame, item_col: str) -> Sequences:
    """Order plays within each session, dropping rows with a null key or `item_col`."""
    order_cols = ["start_time", "id"]
    session_plays = plays.select(*_SESSION_KEYS, *order_cols, item_col).dropna()
    return Sequences.evenly_sliced(session_plays, _SESSION_KEYS, order_cols)


def top_co_listened_songs(
    plays: DataFrame, limit: int = 10, min_support: int = 3
) -> DataFrame:
    """Return each song's top co-occurring songs, ranked by number of shared sessions.

    `lift` is the ratio of observed co-occurrences to those expected under independence.
    """
    session_items = materialize(_distinct_session_items(plays, "song_id"))
    session_count = (
        session_items.select(*_SESSION_KEYS).distinct().agg(count("*")).scalar()
    )
    item_support = session_items.groupBy("item").agg(count("*").alias("sessions"))
    item_support = materialize(item_support.filter(col("sessions") >= min_support))
    frequent_items = lookup_join(session_items, item_support, ["item"], "left_semi")
    pairs = top_co_occurring_items(frequent_items, _SESSION_KEYS, min_support, limit)
    pairs = lookup_join(pairs, item_support, ["item"])
    pairs = lookup_join(pairs, item_support.toDF("other", "other_sessions"), ["other"])
    support_product = col("sessions").cast("double") * col("other_sessions")
    return pairs.select(
        col("item").alias("song_id"),
        "position",
        col("other").alias("other_song_id"),
        "together",
        (col("together").cast("double") * session_count / support_product).alias(
            "lift"
        ),
    )


def find_frequent_artist_sets(
    plays: DataFrame, min_sessions: int = 10, max_size: int = 4
) -> DataFrame:
    """Return sets of 2 to `max_size` artists that co-occur in at least `min_sessions` sessions."""
    itemsets = find_frequent_itemsets(
        _distinct_session_items(plays, "artist_id"),
        _SESSION_KEYS,
        min_sessions,
        max_size,
    )
    return itemsets.select(
        col("items").alias("artist_ids"),
        size("items").alias("set_size"),
        col("support").alias("session_count"),
    )


def compute_artist_pagerank(plays: DataFrame, iterations: int = 20) -> DataFrame:
    """Compute PageRank on the graph of artist-to-artist transitions within sessions."""
    sessions = build_session_sequences(plays, "artist_id")
    edges = (
        sessions.with_next("target", "artist_id")
        .filter(col("artist_id") != col("target"))
        .groupBy(col("artist_id").alias("source"), "target")
        .agg(count("*").alias("weight"))
    )
    nodes = sessions.rows.select(col("artist_id").alias("node")).distinct()
    return page_rank(nodes, materialize(edges), iterations).withColumnRenamed(
        "node", "artist_id"
    )


def find_similar_listeners(
    plays: DataFrame, threshold: float = 0.6, min_artists: int = 5
) -> DataFrame:
    """Return all user pairs whose artist sets have a Jaccard similarity of at least `threshold`."""
    user_artists = (
        plays.select("user_id", "artist_id").dropna().distinct().toDF("owner", "item")
    )
    pairs = find_similar_sets(user_artists, threshold, min_artists)
    return pairs.toDF("user_id", "other_user_id", "shared_artists", "similarity")


def detect_artist_communities(plays: DataFrame, artists: DataFrame) -> DataFrame:
    """Cluster catalog artists into communities based on shared listeners.

    `community_id` and `community_name` are the id and name of the community's artist with the most
    listeners. An artist with no listeners forms a singleton community.
    """
    user_artists = materialize(
        lookup_join(plays, artists.select("artist_id"), ["artist_id"], "left_semi")
        .select(col("user_id").alias("owner"), col("artist_id").alias("item"))
        .dropna()
        .distinct()
    )
    labels = bipartite_communities(user_artists.withColumn("weight", lit(1)))
    listener_counts = user_artists.groupBy("item").agg(count("*").alias("listeners"))
    labelled_artists = labels.join(listener_counts, "item").withColumnRenamed(
        "item", "artist_id"
    )
    members = materialize(
        artists.select("artist_id", "name")
        .join(labelled_artists, "artist_id", "left")
        .withColumn("label", coalesce("label", "artist_id"))
        .fillna(0, ["listeners"])
    )
    communities = members.groupBy("label").agg(
        F.min(struct(-col("listeners"), "artist_id", "name")).alias("leader"),
        count("*").alias("community_size"),
    )
    return lookup_join(members, communities, ["label"]).select(
        "artist_id",
        "name",
        "listeners",
        col("leader.artist_id").alias("community_id"),
        col("leader.name").alias("community_name"),
        "community_size",
    )
