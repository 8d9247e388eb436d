"""Tests for creating, resetting, writing to and exporting the warehouse."""

from datetime import date, datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.functions import col, lit, raise_error, when

from playmart.plans.export import (
    play_details_for_months,
    play_details,
    publish_by_month,
)
from playmart.quality.jobs import warehouse_preview
from playmart.schema import Layout
from playmart.scratch import unique_name
from playmart.sources.datasets import read_stored
from playmart.sources.tables import StoredTable
from playmart.sources.warehouse import Warehouse
from tests.support import (
    make_arrow_table,
    make_dataframe,
    collect_rows,
    run_sql,
    collect_values,
)


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse.reset(
        spark, unique_name("test"), str(tmp_path / "it's a 100% odd place")
    )


def make_users(spark, *user_ids):
    return make_dataframe(
        spark, "stored_users", [{"user_id": user_id} for user_id in user_ids]
    )


def make_songplays(spark, **months_by_id):
    rows = [
        {"id": play_id, "start_time": datetime(2021, month, 1)}
        for play_id, month in months_by_id.items()
    ]
    return make_dataframe(spark, "stored_songplays", rows)


def reopen_warehouse(warehouse):
    return Warehouse.open(
        warehouse.spark, warehouse.name, warehouse.home.path.rsplit("/", 2)[0]
    )


def reopen_without_catalog(warehouse):
    """Drop the catalog entries to simulate a new session without a metastore, then reopen."""
    for table in warehouse.spark.catalog.listTables(warehouse.name):
        warehouse.spark.sql(f"DROP TABLE {warehouse.qualified(table.name)}")
    return reopen_warehouse(warehouse)


def test_append_matches_columns_by_name_and_casts_types(spark, warehouse):
    columns = ["level", "extra", "gender", "last_name", "first_name", "user_id"]
    input_df = spark.createDataFrame([("paid", 1, "", "None", 'a"\t\\', "12")], columns)
    assert warehouse.append("users", input_df) == 1
    written_df = spark.table(warehouse.qualified("users"))
    assert collect_rows(written_df) == [(12, 'a"\t\\', "None", "", "paid")]


def test_reset_clears_only_target_database(spark, tmp_path):
    (tmp_path / "input.json").write_text("{}")
    target_warehouse, other_warehouse = (
        Warehouse.reset(spark, unique_name("test"), str(tmp_path)) for _ in range(2)
    )
    for wh in (target_warehouse, other_warehouse):
        wh.append("users", make_users(spark, 1))
    spark.range(1).write.saveAsTable(f"{target_warehouse.name}.leftover")

    reset_warehouse = Warehouse.reset(spark, target_warehouse.name, str(tmp_path))
    assert collect_rows(
        reset_warehouse.describe().select("table_name", "row_count").distinct()
    ) == [(table, 0) for table in sorted(reset_warehouse.star)]
    assert not target_warehouse.home.exists()
    assert collect_values(other_warehouse.read("users"), "user_id") == [1]
    assert (tmp_path / "input.json").exists()


def test_reset_keeps_unregistered_generation_and_lists_it_as_superseded(
    spark, tmp_path
):
    db_name = unique_name("test")
    old_generation_dir = tmp_path / db_name / "generation-9"
    old_generation_dir.mkdir(parents=True)
    warehouse = Warehouse.reset(spark, db_name, str(tmp_path))
    assert old_generation_dir.exists() and warehouse.superseded() == [
        f"file:{old_generation_dir}"
    ]


def test_create_tables_fails_until_existing_tables_are_dropped(spark, warehouse):
    warehouse.append("users", make_users(spark, 1))
    with pytest.raises(AnalysisException, match="ALREADY_EXISTS"):
        warehouse.create_tables()
    warehouse.drop_tables()
    warehouse.drop_tables()
    assert spark.catalog.listTables(warehouse.name) == []
    warehouse.create_tables()
    assert warehouse.read("users").isEmpty()


def test_open_restores_current_rows_and_layout(spark, tmp_path):
    layout = Layout(plain=True, shared_names=True)
    warehouse = Warehouse.reset(spark, unique_name("test"), str(tmp_path), layout)
    warehouse.append("users", make_users(spark, 1))
    warehouse.table("users").replace(make_users(spark, 2))
    reopened = reopen_without_catalog(warehouse)
    assert reopened.star == layout.star
    assert collect_values(spark.table(reopened.qualified("users")), "user_id") == [2]


def test_open_rejects_existing_database_name_at_different_location(
    spark, warehouse, tmp_path
):
    with pytest.raises(ValueError, match="already exists"):
        Warehouse.open(spark, warehouse.name, str(tmp_path / "elsewhere"), create=True)


def test_open_raises_for_missing_location_without_creating_it(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="no warehouse"):
        Warehouse.open(spark, unique_name("test"), str(tmp_path / "typo"))
    assert not (tmp_path / "typo").exists()


@pytest.mark.parametrize("name", ["", "..", "a`b", "Upper"])
def test_reset_rejects_invalid_database_names(spark, tmp_path, name):
    with pytest.raises(ValueError, match="database name"):
        Warehouse.reset(spark, name, str(tmp_path))


def test_failed_replace_preserves_existing_rows(spark, warehouse):
    warehouse.append("users", make_users(spark, 1, 2))
    failing_col = when(col("user_id") == 2, raise_error(lit("disk full"))).cast(
        "string"
    )
    with pytest.raises(Exception, match="disk full"):
        warehouse.table("users").replace(
            warehouse.read("users").withColumn("level", failing_col)
        )
    assert collect_values(
        reopen_without_catalog(warehouse).read("users"), "user_id"
    ) == [1, 2]


def test_replace_deletes_only_old_versions_from_same_writer(spark, warehouse):
    warehouse.table("users").replace(make_users(spark, 1))
    reopened = reopen_without_catalog(warehouse)
    for user_id in (2, 3, 4):
        reopened.table("users").replace(make_users(spark, user_id))
    assert (reopened.home / "users").names() == [
        f"version={version}" for version in (1, 2, 4, 5)
    ]
    assert reopened.superseded() == [
        f"{reopened.home.path}/users/version={version}" for version in (1, 2, 4)
    ]


def test_replace_months_allows_later_appends_and_preserves_other_partitions(
    spark, warehouse
):
    table = warehouse.table("songplays")
    february = [date(2021, 2, 1)]
    table.append(make_songplays(spark, jan=1, old=2))
    table.replace_months(make_songplays(spark, interim=2), february)
    table.replace_months(make_songplays(spark, new=2), february)
    table.append(make_songplays(spark, late=1, later=2, mar=3))

    def assert_current_state(wh):
        expected = ["jan", "late", "later", "mar", "new"]
        assert collect_values(wh.read("songplays"), "id") == expected
        assert collect_values(spark.table(wh.qualified("songplays")), "id") == expected
        assert collect_values(wh.read("songplays", february), "id") == ["later", "new"]
        assert [path.split("/songplays/")[1] for path in wh.superseded()] == [
            f"version={version}/play_month=2021-02-01" for version in (1, 2)
        ]

    assert_current_state(warehouse)
    assert_current_state(reopen_without_catalog(warehouse))
    table.replace(make_songplays(spark, only=3))
    assert collect_values(spark.table(warehouse.qualified("songplays")), "id") == [
        "only"
    ]


def test_open_repairs_stale_catalog_after_interrupted_write(
    spark, warehouse, monkeypatch
):
    warehouse.append_all(
        {"users": make_users(spark, 1), "songplays": make_songplays(spark, old=1)}
    )
    with monkeypatch.context() as patch:
        patch.setattr(StoredTable, "_repoint", lambda _: None)
        patch.setattr(StoredTable, "_add_partitions", lambda _: None)
        warehouse.table("users").replace(make_users(spark, 2))
        warehouse.table("songplays").replace_months(
            make_songplays(spark, new=1), [date(2021, 1, 1)]
        )
        warehouse.append("songplays", make_songplays(spark, more=2))
    reopen_warehouse(warehouse)
    assert collect_values(spark.table(warehouse.qualified("users")), "user_id") == [2]
    assert collect_values(spark.table(warehouse.qualified("songplays")), "id") == [
        "more",
        "new",
    ]


def test_append_does_not_commit_pending_files_from_killed_job(spark, warehouse):
    pending_dir = Path(
        warehouse.home.path.removeprefix("file:"), "users/version=1/_temporary/0/task_1"
    )
    pending_dir.mkdir(parents=True)
    pq.write_table(
        make_arrow_table("stored_users", [{"user_id": 99}]),
        pending_dir / "part-0.parquet",
    )
    warehouse.append("users", make_users(spark, 1))
    assert collect_values(warehouse.read("users"), "user_id") == [1]


def test_preview_returns_lowest_keys(spark, data):
    preview_specs = [
        ("songplays", "id", "WHERE song_id IS NOT NULL", 5),
        ("users", "user_id", "", 5),
        ("time", "epoch_us(start_time)", "", 5),
        ("artists", "name", "", 1000),
        ("songs", "song_id", "SEMI JOIN stored_artists USING (artist_id)", 1000),
    ]
    expected = []
    for table, key, filter_clause, limit in preview_specs:
        query = (
            f"SELECT {key} FROM stored_{table} {filter_clause} ORDER BY 1 LIMIT {limit}"
        )
        keys = run_sql(data, query)
        expected += [
            (table, rank, str(value))
            for rank, value in enumerate(keys[0].to_pylist(), 1)
        ]
    assert collect_rows(warehouse_preview(spark, data).drop("row_text")) == sorted(
        expected
    )


def test_republishing_month_overwrites_only_that_partition(
    spark, awkward_data, tmp_path
):
    star = read_stored(spark, awkward_data)
    table = unique_name("details")
    publish_by_month(play_details(star), table, str(tmp_path))
    is_january = (col("year") == 2021) & (col("month") == 1)
    expected = collect_rows(
        spark.table(table).select("id", is_january.eqNullSafe(True))
    )

    updated_df = play_details_for_months(star, [date(2021, 1, 1)]).withColumn(
        "level", lit("again")
    )
    publish_by_month(updated_df, table, str(tmp_path))
    assert (
        collect_rows(spark.table(table).select("id", col("level").eqNullSafe("again")))
        == expected
    )
