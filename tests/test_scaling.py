"""Test scan pruning, shuffle behaviour and skew handling when one key has a third of all rows."""

import re

import pytest
from pyspark.sql.functions import col, spark_partition_id

from playmart.analytics.jobs import top_songs
from playmart.operators.joins import BROADCAST_BYTES, LookupTable, lookup_join
from playmart.operators.ranking import first_per_key, top_n_per_key
from playmart.plans.export import play_details
from playmart.schema import LOG_FEED
from playmart.scratch import clean_up, materialize, temporary_steps
from playmart.sources.datasets import read_stored
from playmart.sources.json_tree import scan_feed
from playmart.sources.warehouse import Warehouse
from playmart.star import jobs
from tests.support import (
    CLUSTER_LIKE_CONF,
    get_physical_plan,
    collect_rows,
    settings,
    write_file_tree,
)

ROW_COUNT = 60_000


@pytest.fixture(autouse=True)
def many_partitions(spark):
    with settings(spark, CLUSTER_LIKE_CONF):
        yield


@pytest.fixture
def skewed(spark):
    """Return a DataFrame where a third of the rows have key 0 and another third a null key."""
    key_expr = "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id END AS key"
    return spark.range(ROW_COUNT, numPartitions=12).selectExpr("id", key_expr)


@pytest.fixture
def names(spark):
    return spark.range(0, ROW_COUNT, 2).selectExpr("id AS key", "'name ' || id AS name")


def max_rows_per_task(df):
    tagged_df = df.withColumn("task", spark_partition_id())
    return tagged_df.toPandas().task.value_counts().max()


@pytest.mark.parametrize(
    "limit", [10**9, 50_000, 0], ids=["whole", "hot keys", "nothing"]
)
def test_lookup_table_matches_left_join_at_any_broadcast_threshold(
    spark, skewed, names, limit
):
    with settings(spark, {BROADCAST_BYTES: str(limit)}):
        joined = LookupTable.of(names, ["key"]).add_to(skewed)
    assert ("BroadcastExchange" in get_physical_plan(joined)) == (limit > 0)
    assert ("Exchange hashpartitioning" in get_physical_plan(joined)) == (limit < 10**9)
    assert collect_rows(joined) == collect_rows(skewed.join(names, "key", "left"))


def test_large_lookup_join_does_not_shuffle_hot_or_null_keys(spark, skewed, names):
    assert max_rows_per_task(skewed.join(names, "key", "left")) > ROW_COUNT / 3
    with settings(spark, {BROADCAST_BYTES: "50000"}):
        assert (
            max_rows_per_task(LookupTable.of(names, ["key"]).add_to(skewed))
            < ROW_COUNT / 12
        )


def test_lookup_join_splits_hot_key_when_joining_to_aggregate(spark, skewed):
    skew_join_conf = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    with settings(spark, skew_join_conf):
        assert (
            max_rows_per_task(
                lookup_join(skewed, skewed.groupBy("key").count(), ["key"])
            )
            < ROW_COUNT / 5
        )


def test_lookup_join_rejects_mismatched_key_types(skewed):
    with pytest.raises(TypeError, match="different types"):
        lookup_join(skewed, skewed.select(col("key").cast("int")), ["key"])


def test_ranking_operators_reduce_rows_before_shuffle(skewed):
    map_side_plan = get_physical_plan(first_per_key(skewed, ["key"], ["id"])).split(
        "Exchange"
    )[1]
    assert "partial_min_by" in map_side_plan
    map_side_plan = get_physical_plan(top_n_per_key(skewed, ["key"], ["id"], 10)).split(
        "Exchange"
    )[1]
    assert "WindowGroupLimit" in map_side_plan


def test_plays_are_not_shuffled_when_catalog_is_broadcast(spark, sample_data, tmp_path):
    assert "Exchange" not in get_physical_plan(
        scan_feed(spark, write_file_tree(tmp_path, {}), LOG_FEED)
    )
    with settings(spark, {BROADCAST_BYTES: str(2**20)}):
        assert "Exchange hashpartitioning" not in get_physical_plan(
            jobs.fact_songplays(spark, sample_data)
        )


def test_play_details_shuffles_facts_only_for_time_dimension_join(spark, sample_data):
    with settings(spark, {BROADCAST_BYTES: str(2**20)}):
        plan = get_physical_plan(play_details(read_stored(spark, sample_data)))
    assert (
        plan.count("Exchange hashpartitioning"),
        plan.count("BroadcastHashJoin"),
    ) == (2, 3)


@pytest.mark.parametrize(
    ("job", "table", "columns", "pushed"),
    [
        (
            jobs.dim_time,
            "log_events",
            "gender page ts userid",
            "EqualTo(page,NextSong)",
        ),
        (
            jobs.played_catalog,
            "log_events",
            "artist length page song",
            "EqualTo(page,NextSong)",
        ),
        (top_songs, "stored_songplays", "user_id song_id", "IsNotNull(song_id)"),
    ],
)
def test_scans_use_column_pruning_and_predicate_pushdown(
    spark, sample_data, job, table, columns, pushed
):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "10000"}):
        lines = get_physical_plan(job(spark, sample_data)).splitlines()
    (scan,) = (line for line in lines if f"{table}.parquet" in line)
    assert re.findall(r"(\w+):\w", scan.split("ReadSchema: ")[1]) == columns.split()
    assert pushed in scan.split("PushedFilters: ")[1]


def test_scratch_tables_use_checkpoint_dir_and_cleanup_preserves_other_paths(
    spark, tmp_path
):
    (tmp_path / "theirs").mkdir()
    with settings(spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}):
        with settings(spark, {"spark.checkpoint.dir": str(tmp_path)}):
            with temporary_steps(spark):
                materialize(spark.range(1))
                assert any(tmp_path.rglob("*.parquet"))
            assert not any(tmp_path.rglob("*.parquet"))
            warehouse = Warehouse.scratch(spark)
            materialize(spark.range(1))
            clean_up(spark)
    assert not spark.catalog.databaseExists(warehouse.name)
    assert [path.name for path in tmp_path.iterdir()] == ["theirs"]
