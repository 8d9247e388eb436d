"""Artist attribute conflicts and entity resolution across the song records and log events."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    greatest,
    isnotnull,
    lit,
    min_by,
    nullif,
    struct,
    when,
)

from playmart.functions.values import normalize_text, has_text, nan_to_null
from playmart.operators.graph import connected_components
from playmart.operators.joins import lookup_join
from playmart.operators.similarity import match_within_one_edit
from playmart.schema import POSITION_COLUMNS
from playmart.scratch import materialize
from playmart.star.plays import is_play


def find_attribute_conflicts(records: DataFrame) -> DataFrame:
    """Return the artists whose records have conflicting names, locations or coordinates.

    A load keeps the first record, so `first_seen_name` is reported with the most frequent name.
    """
    records = records.filter(isnotnull("artist_id"))
    name = col("artist_name")
    has_name = isnotnull("artist_name")
    name_stats = (
        records.groupBy("artist_id", name)
        .agg(
            count("*").alias("records"),
            F.min(struct(*POSITION_COLUMNS)).alias("first_seen"),
        )
        .groupBy("artist_id")
        .agg(
            F.sum("records").alias("record_count"),
            count(name).alias("name_count"),
            min_by(name, when(has_name, col("first_seen"))).alias("first_seen_name"),
            min_by(name, when(has_name, struct(-col("records"), name))).alias(
                "usual_name"
            ),
        )
    )
    coordinates = nan_to_null("artist_latitude"), nan_to_null("artist_longitude")
    location_stats = records.groupBy("artist_id").agg(
        count_distinct(nullif(col("artist_location"), lit(""))).alias("location_count"),
        count_distinct(*coordinates).alias("coordinate_count"),
    )
    count_columns = ["name_count", "location_count", "coordinate_count"]
    return (
        name_stats.join(location_stats, "artist_id")
        .filter(greatest(*count_columns) > 1)
        .select(
            "artist_id", "record_count", *count_columns, "first_seen_name", "usual_name"
        )
    )


def build_identity_groups(records: DataFrame, artists: DataFrame) -> DataFrame:
    """Group artist ids into connected components, linking ids that share a name.

    Each id is linked only to the lowest id with the same name, which gives the same components as
    linking every pair would. `group_id` is the lowest artist id in the group.
    """
    incoming = records.select("artist_id", col("artist_name").alias("name"))
    id_name_pairs = artists.select("artist_id", "name").unionByName(incoming)
    id_name_pairs = materialize(id_name_pairs.filter(isnotnull("artist_id")).distinct())
    named_artists = id_name_pairs.filter(has_text("name"))
    min_id_by_name = named_artists.groupBy("name").agg(F.min("artist_id").alias("b"))
    edges = lookup_join(named_artists, min_id_by_name, ["name"]).select(
        col("artist_id").alias("a"), "b"
    )
    components = connected_components(materialize(edges.filter(col("a") != col("b"))))
    members = materialize(
        id_name_pairs.select("artist_id")
        .distinct()
        .join(components.withColumnRenamed("node", "artist_id"), "artist_id", "left")
        .withColumn("label", coalesce("label", "artist_id"))
    )
    groups = members.groupBy("label").agg(
        F.min("artist_id").alias("group_id"), count("*").alias("group_size")
    )
    return lookup_join(members, groups, ["label"]).drop("label")


def suggest_similar_names(events: DataFrame, artists: DataFrame) -> DataFrame:
    """Suggest a stored artist for each unmatched artist name in the plays, by fuzzy matching.

    A suggestion has an edit distance of at most one, ignoring case and surrounding spaces. The
    closest match is chosen, with ties broken by lowest id.
    """
    plays = events.filter(is_play() & isnotnull("artist"))
    unmatched = materialize(
        plays.groupBy("artist")
        .agg(count("*").alias("plays"))
        .join(artists.select(col("name").alias("artist")), "artist", "left_anti")
        .withColumn("text", normalize_text("artist"))
    )
    candidates = artists.select(
        normalize_text("name").alias("text"), col("artist_id").alias("entry")
    )
    best_matches = match_within_one_edit(unmatched, candidates).withColumnRenamed(
        "entry", "artist_id"
    )
    suggestions = lookup_join(
        lookup_join(unmatched, best_matches, ["text"], "inner"), artists, ["artist_id"]
    )
    return suggestions.select("artist", "plays", "artist_id", "name", "distance")
