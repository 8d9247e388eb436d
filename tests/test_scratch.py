"""Test retention and cleanup of intermediate tables in scratch storage."""

import pytest
from pyspark.sql.functions import col

from playmart.operators.graph import page_rank
from playmart.scratch import (
    RollingCheckpoint,
    _run_folder,
    materialize,
    temporary_steps,
)
from tests.support import SimulatedCrash, collect_values


def count_scratch_tables(spark):
    file_system, pattern = (_run_folder(spark) / "{*,*/*,*/*/*}/_SUCCESS").locate()
    return len(file_system.globStatus(pattern) or ())


def test_rolling_checkpoint_keeps_last_iteration_and_tables_outside_its_scope(spark):
    initial_df = df = materialize(spark.range(2))
    initial_count = count_scratch_tables(spark)
    checkpoint = RollingCheckpoint(spark)
    for _ in range(3):
        with checkpoint.turn():
            df = materialize(df.withColumn("id", col("id") + 1))
    assert count_scratch_tables(spark) == initial_count + 1
    assert collect_values(df, "id") == [3, 4] and collect_values(initial_df, "id") == [
        0,
        1,
    ]


def test_failed_iteration_preserves_previous_checkpoint(spark):
    checkpoint = RollingCheckpoint(spark)
    with checkpoint.turn():
        df = materialize(spark.range(2))
    with pytest.raises(SimulatedCrash), checkpoint.turn():
        raise SimulatedCrash
    assert collect_values(df, "id") == [0, 1]


def test_temporary_steps_cleans_up_nested_checkpoints(spark):
    initial_count = count_scratch_tables(spark)
    with temporary_steps(spark), RollingCheckpoint(spark).turn():
        materialize(spark.range(2))
        assert count_scratch_tables(spark) == initial_count + 1
    assert count_scratch_tables(spark) == initial_count


def test_page_rank_keeps_only_nodes_edges_and_last_iteration(spark):
    nodes = spark.range(3).toDF("node")
    edges = nodes.selectExpr(
        "node AS source", "(node + 1) % 3 AS target", "1D AS weight"
    )
    initial_count = count_scratch_tables(spark)
    scores = page_rank(nodes, edges, iterations=3)
    assert count_scratch_tables(spark) == initial_count + 3
    assert collect_values(scores, "score") == pytest.approx([1 / 3] * 3)
