"""Approximate nearest neighbour search by cosine similarity, using random projections and kd-trees.

The top-level tree is fitted on a sample and partitions the vectors into cells; oversized cells are
split into shards. Each query first searches one shard of its own cell. The k-th best score there
sets the search radius through a chi-square test, and the query is then routed only to cells within
that radius. Each task processes one shard and one block of queries, both of bounded size.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    col,
    desc,
    exists,
    explode,
    forall,
    get,
    isnotnull,
    lit,
    nvl,
    pmod,
    sequence,
    when,
    xxhash64,
)

from playmart.llm import arrays
from playmart.llm.kdtree import KdTree
from playmart.llm.projected_search import (
    QUERY_BATCH_SIZE,
    Projection,
    chi_square_quantile,
)
from playmart.operators.joins import lookup_join, target_parallelism
from playmart.operators.ranking import first_per_key, top_n_per_key
from playmart.scratch import materialize

_MATCH_SCHEMA = "query_id bigint, vec_id bigint, score double"
_MIN_SAMPLES_PER_CELL = 32


@dataclass(frozen=True)
class SearchSettings:
    """Settings for building and searching the index.

    Attributes:
        projections: Dimensionality of the projected space.
        recall: Minimum probability of finding each true neighbour.
        shard_rows, block_rows: Approximate number of vectors and queries a task holds at once. A
            shard is shuffled once per block of queries routed to it.
        sample_rows: Maximum sample size for fitting the top-level tree. All vectors are indexed.
    """

    projections: int = 12
    recall: float = 0.97
    shard_rows: int = 4096
    block_rows: int = 16_384
    sample_rows: int = 50_000
    seed: int = 0


def find_nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    settings: SearchSettings = SearchSettings(),
) -> DataFrame:
    """Return `query_id`, `rank`, `vec_id` and exact cosine `score` for each query's top `k` matches.

    Both inputs need `vec_id` and `embedding` columns. A query never matches its own id, and ties
    are broken by smallest id. Rows are skipped if the id or vector is null, or if the vector is
    zero, contains null, NaN or infinity, or differs from the most common length. Duplicate ids are
    resolved by keeping the lexicographically smallest vector.
    """
    vectors, queries = materialize(_clean_vectors(vectors)), _clean_vectors(queries)
    dimension_counts = (
        vectors.groupBy(F.size("vector").alias("size"))
        .count()
        .sort(desc("count"), "size")
    )
    dimensions, count = dimension_counts.first() or (1, 0)
    vectors, queries = (
        df.filter(F.size("vector") == dimensions) for df in (vectors, queries)
    )
    index = _ShardedIndex(vectors, dimensions, count, settings)

    queries = materialize(index.with_shard(queries).toDF("query_id", "vector", "home"))
    no_threshold = lit(-math.inf)
    home_search = queries.select("query_id", "vector", col("home").alias("shard"))
    home_search = materialize(
        index.search(home_search.withColumn("floor", no_threshold), k)
    )
    kth_best = when(F.count("*") == k, F.min("score"))
    thresholds = home_search.groupBy("query_id").agg(kth_best.alias("floor"))
    bounded_queries = queries.join(thresholds, "query_id", "left").withColumn(
        "floor", nvl("floor", no_threshold)
    )
    expanded_search = index.search(
        index.within_reach(bounded_queries).filter("shard != home"), k
    )

    ranked = top_n_per_key(
        home_search.union(expanded_search), ["query_id"], [desc("score"), "vec_id"], k
    )
    return ranked.select("query_id", col("position").alias("rank"), "vec_id", "score")


def _clean_vectors(df: DataFrame) -> DataFrame:
    df = df.select(col("vec_id").cast("long"), col("embedding").alias("vector"))
    is_finite = forall("vector", lambda value: F.abs(value) < math.inf)
    valid_vectors = df.filter(
        isnotnull("vec_id") & is_finite & exists("vector", lambda x: x != 0)
    )
    return first_per_key(valid_vectors, ["vec_id"], ["vector"])


class _ShardedIndex:
    """A sharded vector index that routes each query to its candidate shards."""

    def __init__(
        self, vectors: DataFrame, dimensions: int, count: int, settings: SearchSettings
    ):
        rng = np.random.default_rng(settings.seed)
        self._settings = settings
        self._projection = Projection(
            rng.standard_normal((dimensions, settings.projections)),
            chi_square_quantile(settings.recall, settings.projections),
        )
        self._tree = self._fit_tree(
            vectors, min(settings.sample_rows / max(count, 1), 1.0)
        )
        assigned_vectors = materialize(vectors.withColumn("cell", self._cell()))
        cell_sizes = np.ones(len(self._tree.leaves), np.int64)
        for cell, size in assigned_vectors.groupBy("cell").count().collect():
            cell_sizes[cell] = size
        self._shard_bounds = lit(
            arrays.sizes_to_offsets(-(-cell_sizes // settings.shard_rows))
        )
        self._vectors = assigned_vectors.select("vec_id", "vector", self._shard())

    def with_shard(self, df: DataFrame) -> DataFrame:
        """Add a `shard` column with the shard each vector maps to."""
        return df.withColumn("cell", self._cell()).select(*df.columns, self._shard())

    def within_reach(self, queries: DataFrame) -> DataFrame:
        """Explode each query into one row per `shard` not pruned by the stopping test."""
        projection, tree = self._projection, self._tree

        @arrow_udf("array<int>")
        def find_candidate_cells(vectors: pa.Array, thresholds: pa.Array) -> pa.Array:
            def route_batch(batch: slice) -> pa.Array:
                distances = tree.gaps(projection.points(vectors[batch]).projected)
                in_range = (
                    distances <= projection.reach(thresholds[batch].to_numpy())[:, None]
                )
                return arrays.to_list_array(
                    in_range.nonzero()[1].astype(np.int32), in_range.sum(axis=1)
                )

            batch_starts = range(0, len(vectors), QUERY_BATCH_SIZE)
            return pa.concat_arrays(
                [route_batch(slice(i, i + QUERY_BATCH_SIZE)) for i in batch_starts]
            )

        routed = materialize(
            queries.withColumn("cells", find_candidate_cells("vector", "floor"))
        )
        start, end = self._shards_of_cell()
        query_cells = routed.select(*queries.columns, explode("cells").alias("cell"))
        return query_cells.withColumn("shard", explode(sequence(start, end - 1))).drop(
            "cell"
        )

    def search(self, probes: DataFrame, k: int) -> DataFrame:
        """Search each probe's shard, replicating hot shards once per block of probes."""
        projection = self._projection

        def assign_blocks(df: DataFrame, block: Column) -> DataFrame:
            block_count = ceil(F.count("*") / self._settings.block_rows).alias("blocks")
            with_block_counts = lookup_join(
                df, probes.groupBy("shard").agg(block_count), ["shard"], "inner"
            )
            return with_block_counts.select(*df.columns, block.alias("block"))

        queries = assign_blocks(probes, pmod(xxhash64("shard", "query_id"), "blocks"))
        vectors = assign_blocks(
            self._vectors, explode(sequence(lit(0), col("blocks") - 1))
        )
        num_partitions = target_parallelism(probes.sparkSession)
        keys = ("shard", "block")
        queries, vectors = (
            df.repartition(num_partitions, *keys).groupBy(*keys)
            for df in (queries, vectors)
        )
        return queries.cogroup(vectors).applyInArrow(
            lambda left, right: projection.search(left, right, k), _MATCH_SCHEMA
        )

    def _fit_tree(self, vectors: DataFrame, sample_fraction: float) -> KdTree:
        projection = self._projection
        settings = self._settings

        @arrow_udf("array<double>")
        def project_vectors(column: pa.Array) -> pa.Array:
            return arrays.matrix_to_list_array(projection.points(column).projected)

        sampled_vectors = vectors.filter(
            xxhash64("vec_id") / 2.0**64 + 0.5 <= sample_fraction
        )
        projected_sample = sampled_vectors.select(
            "vec_id", project_vectors("vector").alias("point")
        )
        points = (
            projected_sample.sort("vec_id")
            .limit(settings.sample_rows)
            .toArrow()["point"]
        )
        points = (
            points.combine_chunks()
            .flatten()
            .to_numpy()
            .reshape(-1, settings.projections)
        )
        return KdTree.build(
            points, max(settings.shard_rows * sample_fraction, _MIN_SAMPLES_PER_CELL)
        )

    def _cell(self) -> Column:
        projection, tree = self._projection, self._tree

        @arrow_udf("int")
        def assign_cell(column: pa.Array) -> pa.Array:
            return pa.array(
                tree.leaf_of(projection.points(column).projected), pa.int32()
            )

        return assign_cell("vector")

    def _shards_of_cell(self) -> tuple[Column, Column]:
        return get(self._shard_bounds, "cell"), get(self._shard_bounds, col("cell") + 1)

    def _shard(self) -> Column:
        start, end = self._shards_of_cell()
        return (start + pmod(xxhash64("vec_id"), end - start)).alias("shard")
