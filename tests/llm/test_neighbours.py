"""Test random-projection nearest neighbour search against brute force."""

import math

import numpy as np
import pyarrow as pa
import pytest

from playmart.llm import jobs, projected_search
from playmart.llm.arrays import matrix_to_list_array
from playmart.llm.kdtree import KdTree
from playmart.llm.neighbours import SearchSettings, find_nearest_neighbours
from playmart.llm.projected_search import Projection, chi_square_quantile
from tests.llm import brute_force
from tests.support import CLUSTER_LIKE_CONF, collect_rows, settings

SMALL_TASK_SETTINGS = SearchSettings(shard_rows=200, block_rows=16, sample_rows=600)


def make_embeddings(spark, rows):
    return spark.createDataFrame(list(rows), "vec_id bigint, embedding array<double>")


def recall(actual, expected):
    return len({row[::2] for row in actual} & {row[::2] for row in expected}) / len(
        expected
    )


def make_clustered_vectors(count):
    rng = np.random.default_rng(1)
    centres = rng.standard_normal((60, 32))
    return centres[np.arange(count) % 60] + 0.15 * rng.standard_normal((count, 32))


@pytest.mark.parametrize(("degrees", "tabled"), [(1, 3.841), (6, 12.592), (12, 21.026)])
def test_chi_square_quantiles(degrees, tabled):
    assert chi_square_quantile(0.95, degrees) == pytest.approx(tabled, abs=1e-3)


def test_leaf_distance_is_lower_bound_on_point_distances():
    points = np.random.default_rng(2).standard_normal((1000, 4))
    tree = KdTree.build(points, 20)
    assert sorted(np.concatenate(tree.leaves)) == list(range(1000))
    for leaf_id, (members, lower_bounds) in enumerate(
        zip(tree.leaves, tree.gaps(points).T)
    ):
        assert len(members) <= 20 and set(tree.leaf_of(points[members])) == {leaf_id}
        assert (
            lower_bounds
            <= ((points[:, None] - points[members]) ** 2).sum(axis=2).min(axis=1)
        ).all()


def test_early_termination_prunes_most_candidates_in_clustered_data(monkeypatch):
    scored_candidates = []
    original_cosines = projected_search._cosines
    monkeypatch.setattr(
        projected_search,
        "_cosines",
        lambda *args: scored_candidates.extend(args[1]) or original_cosines(*args),
    )
    shard = pa.table(
        {
            "vec_id": range(3000),
            "vector": matrix_to_list_array(make_clustered_vectors(3000)),
        }
    )
    queries = pa.table(
        {"query_id": range(50), "vector": shard["vector"][:50], "floor": [-1.0] * 50}
    )
    directions = np.random.default_rng(0).standard_normal((32, 12))
    neighbours = Projection(directions, chi_square_quantile(0.97, 12)).search(
        queries, shard, 5
    )
    assert len(neighbours) == 50 * 5 and len(scored_candidates) < 0.1 * 50 * 3000


def test_results_are_independent_of_query_batch_size():
    count = 2 * projected_search.QUERY_BATCH_SIZE + 1
    shard = pa.table(
        {
            "vec_id": range(count),
            "vector": matrix_to_list_array(make_clustered_vectors(count)),
        }
    )
    queries = shard.rename_columns(["query_id", "vector"]).append_column(
        "floor", [[-1.0] * count]
    )
    directions = np.random.default_rng(0).standard_normal((32, 12))
    search = Projection(directions, chi_square_quantile(0.97, 12)).search
    batched_results = pa.concat_tables(
        search(queries[n : n + 100], shard, 5) for n in range(0, count, 100)
    )
    assert (
        len(batched_results) == count * 5
        and search(queries, shard, 5) == batched_results
    )


def test_recall_across_shards_with_many_duplicate_vectors(spark):
    vectors = dict(enumerate(make_clustered_vectors(3000).tolist()))
    vectors |= dict.fromkeys(range(0, 3000, 3), vectors[0])
    embeddings_df = make_embeddings(spark, vectors.items())
    with settings(spark, CLUSTER_LIKE_CONF):
        actual = collect_rows(
            find_nearest_neighbours(
                embeddings_df,
                embeddings_df.filter("vec_id % 50 = 0"),
                5,
                SMALL_TASK_SETTINGS,
            )
        )
    expected = brute_force.nearest(vectors, range(0, 3000, 50), 5)
    assert len(actual) == len(expected) and recall(actual, expected) >= 0.95
    assert [row[2] for row in actual if row[0] == 150] == [0, 3, 6, 9, 12]


def test_job_has_high_recall_and_exact_scores(spark, large_data):
    vectors = dict(
        collect_rows(
            spark.read.parquet(f"{large_data}/embeddings.parquet").drop("label")
        )
    )
    expected = brute_force.nearest(vectors, [n for n in vectors if n % 50 == 0], 5)
    actual = collect_rows(jobs.embedding_neighbours(spark, large_data))
    assert len(actual) == len(expected) and recall(actual, expected) >= 0.95
    for query_id, _, neighbour_id, score in actual:
        a = np.array(vectors[query_id])
        b = np.array(vectors[neighbour_id])
        assert score == pytest.approx(a @ b / math.sqrt((a @ a) * (b @ b)), abs=1e-14)


def test_ignores_invalid_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [-math.inf, 1.0],
        [1.0] * 3,
    ]
    valid_rows = [
        (0, [1.0, 0.0]),
        (1, [-1e300, 0.0]),
        (2, [0.0, 1e-300]),
        (2, [0.0, 1e-300]),
    ]
    rows = [*valid_rows, (None, [1.0, 0.0]), *zip(range(50, 999, 50), invalid_vectors)]
    embeddings_df = make_embeddings(spark, rows).selectExpr(
        "*", "1 AS vector", "2 AS shard", "3 AS score"
    )
    result_df = jobs.embedding_neighbours(spark, lambda _: embeddings_df)
    assert collect_rows(result_df) == [(0, 1, 2, 0.0), (0, 2, 1, -1.0)]


@pytest.mark.parametrize("rows", [[], [(0, [1.0])], [(1, [1.0]), (2, [1.0])]])
def test_returns_empty_without_queries_or_candidates(spark, rows):
    assert jobs.embedding_neighbours(
        spark, lambda _: make_embeddings(spark, rows)
    ).isEmpty()
