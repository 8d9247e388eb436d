"""Community detection in bipartite graphs, such as the listener-artist graph."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, max_by, struct

from playmart.operators.joins import lookup_join
from playmart.scratch import (
    materialize_with_count,
    materialize,
    materialize_with_metrics,
)


def bipartite_communities(edges: DataFrame) -> DataFrame:
    """Assign a community `label` to each `item` in the edges (`owner`, `item`, `weight`).

    Uses label propagation to optimise bipartite modularity (Liu and Murata, JACIII 2010). In each
    iteration, owners and then items adopt the label whose edge weight most exceeds its expected
    value, and communities are merged where that increases modularity. Subtracting the expected
    weight prevents popular items from collapsing the graph into one community. Every step operates
    directly on the edges, so no item pairs are generated per owner.

    Iteration stops when no merge increases modularity. Termination is guaranteed because merges
    remove labels and no step adds any.
    """
    owner_degrees, item_degrees = (
        edges.groupBy(side).agg(F.sum("weight").alias(f"{side}_degree"))
        for side in ("owner", "item")
    )
    edges = lookup_join(
        lookup_join(edges, owner_degrees, ["owner"]), item_degrees, ["item"]
    )
    edges, metrics = materialize_with_metrics(edges, weight=F.sum("weight"))
    total = float(metrics["weight"] or 1)

    items = item_degrees.selectExpr("item", "item_degree AS degree", "item AS label")
    while True:
        owners = _propagate_labels(edges, "owner", items, "item", total)
        items = _propagate_labels(edges, "item", owners, "owner", total)
        merges, merge_count = materialize_with_count(
            _mergers(edges, owners, items, total)
        )
        if merge_count == 0:
            return items.select("item", "label")
        items = lookup_join(items, merges, ["label"]).withColumn(
            "label", coalesce("into", "label")
        )


def _sum_degrees_by_label(nodes: DataFrame, name: str) -> DataFrame:
    return nodes.groupBy("label").agg(F.sum("degree").cast("double").alias(name))


def _propagate_labels(
    edges: DataFrame,
    node_col: str,
    neighbours: DataFrame,
    neighbour_col: str,
    total: float,
) -> DataFrame:
    """Return each node in `node_col` with its `degree` and highest-gain neighbouring `label`."""
    label_weights = (
        lookup_join(
            edges, neighbours.select(neighbour_col, "label"), [neighbour_col], "inner"
        )
        .groupBy(node_col, col(f"{node_col}_degree").alias("degree"), "label")
        .agg(F.sum("weight").alias("tie"))
    )
    gain = col("tie") - col("degree") * col("volume") / total
    return materialize(
        lookup_join(
            label_weights,
            _sum_degrees_by_label(neighbours, "volume"),
            ["label"],
            "inner",
        )
        .groupBy(node_col, "degree")
        .agg(max_by("label", struct(gain, "label")).alias("label"))
    )


def _mergers(
    edges: DataFrame, owners: DataFrame, items: DataFrame, total: float
) -> DataFrame:
    """Map communities (`label`) to the larger community (`into`) with the best modularity gain.

    A merge is skipped if its target has a candidate merge of its own.
    """
    labelled = lookup_join(
        edges, owners.select("owner", col("label").alias("a")), ["owner"]
    )
    labelled = lookup_join(
        labelled, items.select("item", col("label").alias("b")), ["item"]
    )
    community_edges = (
        labelled.filter(col("a") != col("b"))
        .selectExpr("stack(2, a, b, b, a) AS (label, into)", "weight")
        .groupBy("label", "into")
        .agg(F.sum("weight").alias("tie"))
    )
    volumes = _sum_degrees_by_label(owners, "owners").join(
        _sum_degrees_by_label(items, "items"), "label"
    )
    community_edges = lookup_join(community_edges, volumes, ["label"], "inner")
    community_edges = lookup_join(
        community_edges,
        volumes.toDF("into", "into_owners", "into_items"),
        ["into"],
        "inner",
    )
    gain = col("tie") - expr("owners * into_items + items * into_owners") / total
    candidate_merges = (
        community_edges.filter((gain > 0) & expr("(items, label) < (into_items, into)"))
        .groupBy("label")
        .agg(max_by("into", struct(gain, "into")).alias("into"))
    )
    return lookup_join(
        candidate_merges,
        candidate_merges.select(col("label").alias("into")),
        ["into"],
        "left_anti",
    )
