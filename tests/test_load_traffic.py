"""Tests for the shuffles and intermediate writes a load uses to deduplicate against existing plays."""

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import broadcast, lit

from playmart.operators.joins import BROADCAST_BYTES, LookupTable
from playmart.plans import load
from playmart.schema import SONGPLAYS, Layout
from playmart.sources.warehouse import Warehouse
from playmart.star.plays import find_new_plays
from tests.support import (
    CLUSTER_LIKE_CONF,
    make_log_events,
    get_physical_plan,
    collect_rows,
    settings,
    collect_values,
)

PLAY_COUNT = 2_000
# This limit is too low to broadcast the IDs of half the plays.
LOW_BROADCAST_LIMIT_CONF = {**CLUSTER_LIKE_CONF, BROADCAST_BYTES: "20000"}


@pytest.fixture
def writes(monkeypatch):
    """Record the output path and physical plan of every Parquet write, in order."""
    recorded_writes = []
    original_parquet = DataFrameWriter.parquet

    def record_and_write(writer, path):
        recorded_writes.append((path, get_physical_plan(writer._df)))
        original_parquet(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_and_write)
    return recorded_writes


@pytest.fixture(scope="module")
def log(spark):
    line_numbers_df = spark.range(1, PLAY_COUNT + 1, numPartitions=2).toDF("src_seq")
    return line_numbers_df.crossJoin(
        broadcast(make_log_events(spark, {}).drop("src_seq"))
    )


@pytest.fixture(scope="module")
def facts(spark, log):
    warehouse = Warehouse.scratch(spark)
    load.load(warehouse, events=log)
    return warehouse.read("songplays")


@pytest.mark.parametrize(
    "layout", [Layout(), Layout(plain=True)], ids=["monthly", "plain"]
)
def test_incremental_load_does_not_shuffle_new_facts(spark, log, facts, writes, layout):
    existing_df = facts.filter("src_seq % 2 = 0").select(*SONGPLAYS.columns)
    warehouse = Warehouse.scratch(spark, {"songplays": existing_df}, layout)
    writes.clear()
    with settings(spark, LOW_BROADCAST_LIMIT_CONF):
        report = load.load(warehouse, events=log)
    assert report.inserted["songplays"] == PLAY_COUNT / 2
    result_df = warehouse.read("songplays")
    assert collect_rows(result_df, *SONGPLAYS.columns) == collect_rows(
        facts, *SONGPLAYS.columns
    )
    (plan,) = (plan for path, plan in writes if "/songplays" in path)
    assert "Exchange hashpartitioning" not in plan


def test_restart_does_not_copy_existing_ids_or_shuffle_facts(spark, log, facts, writes):
    warehouse = Warehouse.scratch(spark, {"songplays": facts.filter("src_seq % 2 = 0")})
    writes.clear()
    with settings(spark, LOW_BROADCAST_LIMIT_CONF):
        load.InputBatch(warehouse, events=log).write()
    assert collect_rows(warehouse.read("songplays")) == collect_rows(facts)
    (plan,) = (plan for path, plan in writes if "/songplays" in path)
    assert "Exchange hashpartitioning" not in plan
    intermediate_dfs = [
        spark.read.parquet(path) for path, _ in writes if "/step_" in path
    ]
    assert all(df.isEmpty() for df in intermediate_dfs if "id" in df.columns)


def test_find_new_plays_matches_on_id_not_source_position(spark, log, facts):
    wrong_position_df = facts.filter("src_seq = 1").withColumn("src_seq", lit(2))
    assert collect_values(
        find_new_plays(log.filter("src_seq <= 3"), wrong_position_df), "src_seq"
    ) == [2, 3]


def test_large_lookup_table_is_filtered_to_hot_keys_before_shuffle(spark, writes):
    lookup_df = spark.range(PLAY_COUNT).selectExpr("id AS key", "'name ' || id AS name")
    with settings(spark, LOW_BROADCAST_LIMIT_CONF):
        LookupTable.of(lookup_df, ["key"]).add_to(
            spark.range(PLAY_COUNT).selectExpr("id % 3 AS key")
        )
    _, plan = writes[-1]
    assert "LeftSemi" in plan.split("Exchange hashpartitioning")[-1]
