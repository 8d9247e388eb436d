"""Graph algorithms on edge tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    least,
    lit,
    max_by,
    struct,
    xxhash64,
)

from playmart.operators.joins import lookup_join
from playmart.scratch import (
    RollingCheckpoint,
    materialize_with_count,
    materialize,
    materialize_with_metrics,
)


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each `node` of the undirected edges (`a`, `b`) with the `label` of its component.

    The label is one of the component's nodes. Each iteration assigns every node a representative
    from its neighbourhood and contracts the groups into a smaller graph, until no edges remain
    (Bögeholz, Brand and Todor, ICDE 2020). The highest-degree neighbour is preferred, so a star
    contracts in one iteration. Ties are broken by hash, so a long path shrinks by a constant
    fraction per iteration.
    """
    return _contract_graph(edges, depth=0)


def _contract_graph(edges: DataFrame, depth: int) -> DataFrame:
    adjacency = edges.selectExpr(
        "stack(4, a, a, a, b, b, a, b, b) AS (node, neighbour)"
    )
    adjacency = lookup_join(
        adjacency, adjacency.groupBy("neighbour").count(), ["neighbour"]
    )
    priority = struct("count", xxhash64(lit(depth), "neighbour"), "neighbour")
    node_labels = materialize(
        adjacency.groupBy("node").agg(max_by("neighbour", priority).alias("label"))
    )
    for endpoint in ("a", "b"):
        labelled = lookup_join(
            edges, node_labels.withColumnRenamed("node", endpoint), [endpoint]
        )
        edges = labelled.drop(endpoint).withColumnRenamed("label", endpoint)
    canonical_edges = edges.select(
        least("a", "b").alias("a"), greatest("a", "b").alias("b")
    )
    contracted_edges, edge_count = materialize_with_count(
        canonical_edges.filter(col("a") != col("b")).distinct()
    )
    if edge_count == 0:
        return node_labels
    merged = lookup_join(
        node_labels,
        _contract_graph(contracted_edges, depth + 1).toDF("label", "upper_label"),
        ["label"],
    )
    return merged.select("node", coalesce("upper_label", "label").alias("label"))


def page_rank(
    nodes: DataFrame, edges: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Return each `node` with its PageRank `score` over the edges (`source`, `target`, `weight`).

    Dangling nodes distribute their score evenly across all nodes. That contribution is the same
    for every node, so it is tracked as a scalar, computed while each iteration is materialized.
    Only the contributions along edges are stored in a DataFrame.
    """
    nodes, node_count = materialize_with_count(nodes)
    if node_count == 0:
        return nodes.withColumn("score", lit(0.0))
    out_weights = edges.groupBy("source").agg(F.sum("weight").alias("total"))
    edges = lookup_join(edges, out_weights, ["source"])
    edges = materialize(
        edges.selectExpr("source AS node", "target", "weight / total AS part")
    )

    base_score = 1 / node_count
    inflows = nodes.limit(0).withColumn("inflow", lit(0.0))
    transition_prob = col("part")
    inflow = coalesce("inflow", lit(0.0))
    checkpoint = RollingCheckpoint(nodes.sparkSession)
    for _ in range(iterations):
        # Keep `base_score` outside the sums so each iteration reuses the compiled code for the edges.
        new_inflow = damping * (
            base_score * F.sum(transition_prob) + F.sum(transition_prob * inflow)
        )
        edges_by_target = lookup_join(edges, inflows, ["node"]).groupBy(
            col("target").alias("node")
        )
        with checkpoint.turn():
            inflows, metrics = materialize_with_metrics(
                edges_by_target.agg(new_inflow.alias("inflow")), passed=F.sum("inflow")
            )
        base_score = (1 - (metrics["passed"] or 0.0)) / node_count
    return lookup_join(nodes, inflows, ["node"]).select(
        "node", (base_score + inflow).alias("score")
    )
