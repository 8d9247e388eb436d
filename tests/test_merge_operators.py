"""Tests for the generic insert-if-absent, upsert and constraint validation operators."""

import random

import pytest
from pyspark.sql.functions import col, spark_partition_id

from playmart.operators import merge
from playmart.operators.constraints import (
    find_files_with_duplicate_positions,
    find_constraint_violations,
)
from playmart.operators.merge import deduplicate_on_unique_keys, rows_to_insert, upsert
from playmart.schema import STAR_TABLES
from tests.support import CLUSTER_LIKE_CONF, make_dataframe, collect_rows, settings

KEYED_SCHEMA = "turn int, id int, name string"


def simulate_sequential_inserts(rows):
    inserted_rows, seen_keys = [], set()
    for seq, *keys in sorted(rows):
        if seen_keys.isdisjoint(enumerate(keys)):
            inserted_rows.append((seq, *keys))
            seen_keys.update(enumerate(keys))
    return inserted_rows


def test_dropped_duplicate_does_not_block_later_rows(spark):
    df = spark.createDataFrame([(1, 1, "A"), (2, 2, "A"), (3, 2, "B")], KEYED_SCHEMA)
    assert collect_rows(deduplicate_on_unique_keys(df, ["id", "name"], ["turn"])) == [
        (1, 1, "A"),
        (3, 2, "B"),
    ]


def make_conflict_chains(num_chains, chain_length):
    """Return interleaved chains in which each row has a key conflict with the previous row in its chain."""
    return [
        (
            step * num_chains + chain,
            (step + 1) // 2 * num_chains + chain,
            f"name {chain} {step // 2}",
        )
        for step in range(chain_length)
        for chain in range(num_chains)
    ]


@pytest.mark.parametrize("changes", [{}, CLUSTER_LIKE_CONF])
def test_deduplication_resolves_long_conflict_chain(spark, changes):
    chain = make_conflict_chains(1, 500)
    with settings(spark, changes):
        deduped_df = deduplicate_on_unique_keys(
            spark.createDataFrame(chain, KEYED_SCHEMA), ["id", "name"], ["turn"]
        )
    assert collect_rows(deduped_df) == simulate_sequential_inserts(chain)


def test_independent_conflict_chains_are_distributed_across_tasks(spark, monkeypatch):
    rows = make_conflict_chains(40, 12)
    assignments_by_pass = []
    resolve_conflicts = merge._settled_by_task

    def record_partitions(sorted_df, keys):
        assignments_df = sorted_df.select(col("turn") % 40, spark_partition_id())
        assignments_by_pass.append(set(collect_rows(assignments_df)))
        return resolve_conflicts(sorted_df, keys)

    monkeypatch.setattr(merge, "_settled_by_task", record_partitions)
    with settings(spark, CLUSTER_LIKE_CONF):
        deduped_df = deduplicate_on_unique_keys(
            spark.createDataFrame(rows, KEYED_SCHEMA), ["id", "name"], ["turn"]
        )
    assert collect_rows(deduped_df) == simulate_sequential_inserts(rows)
    assert len(assignments_by_pass) == 2 and sorted(
        chain for chain, _ in assignments_by_pass[1]
    ) == list(range(40))
    assert len({partition_id for _, partition_id in assignments_by_pass[1]}) >= 6


@pytest.mark.parametrize("key_count", [1, 2, 3])
def test_deduplication_resolves_random_conflicts_with_skewed_keys(spark, key_count):
    rng = random.Random(key_count)
    keys = [f"key_{i}" for i in range(key_count)]
    rows = [
        (seq, *(max(0, rng.randrange(-60, 120)) for _ in keys)) for seq in range(600)
    ]
    with settings(spark, CLUSTER_LIKE_CONF):
        deduped_df = deduplicate_on_unique_keys(
            spark.createDataFrame(rows, ["turn", *keys]), keys, ["turn"]
        )
    assert collect_rows(deduped_df) == simulate_sequential_inserts(rows)


def test_row_conflicting_with_existing_row_does_not_block_later_rows(spark):
    existing_df = spark.createDataFrame([(0, 1, "A")], KEYED_SCHEMA)
    incoming_df = spark.createDataFrame(
        [(1, 2, "A"), (2, 1, "B"), (3, 2, "B"), (4, 2, "C")], KEYED_SCHEMA
    )
    assert collect_rows(
        rows_to_insert(incoming_df, existing_df, ["id", "name"], ["turn"])
    ) == [(3, 2, "B")]


def test_upsert_overwrites_only_specified_columns(spark):
    schema = "id int, name string, level string, plan string"
    existing_rows = [
        (1, None, "free", "a"),
        (2, "Bo", "free", "a"),
        (3, "Cy", None, None),
        (4, *"xyz"),
    ]
    incoming_rows = [
        (1, "Al", None, "a"),
        (2, "B.", "free", "b"),
        (3, "C.", None, None),
        (5, *"new"),
    ]
    merged_df = upsert(
        spark.createDataFrame(existing_rows, schema),
        spark.createDataFrame(incoming_rows, schema),
        "id",
        ["level", "plan"],
    )
    assert collect_rows(merged_df) == [
        (1, None, None, "a", "updated"),
        (2, "Bo", "free", "b", "updated"),
        (3, "Cy", None, None, "unchanged"),
        (4, *"xyz", "unchanged"),
        (5, *"new", "inserted"),
    ]


@pytest.mark.parametrize("update", [[], ["id"], ["unknown"]])
def test_upsert_rejects_invalid_update_columns(spark, update):
    empty_df = spark.createDataFrame([], KEYED_SCHEMA)
    with pytest.raises(ValueError, match="columns to update"):
        upsert(empty_df, empty_df, "id", update)


def test_detects_duplicate_line_numbers_in_any_range(spark):
    line_numbers = [-64, -1, 0, 1, 63, 64, 65, 2**40, 2**63 - 1]
    rows = [("sound", line) for line in line_numbers]
    rows += [
        (f"twice {duplicate}", line)
        for duplicate in line_numbers
        for line in (*line_numbers, duplicate)
    ]
    result_df = find_files_with_duplicate_positions(
        spark.createDataFrame(rows, ["src_file", "src_seq"])
    )
    assert collect_rows(result_df) == sorted(
        (f"twice {line}",) for line in line_numbers
    )


def test_detects_each_type_of_constraint_violation(spark):
    artists = [
        {"artist_id": "A1", "name": "One", "latitude": 90.0, "longitude": -180.0},
        {"artist_id": "A2", "name": "One", "longitude": 181.0},
        {"artist_id": "A3", "name": None},
        {"artist_id": "A4", "name": None},
    ]
    songs = [
        {"song_id": "S1", "title": "a", "artist_id": "A9", "duration": 1.0},
        {"song_id": "S2", "title": "b", "artist_id": None, "duration": 0.0},
        {"song_id": "S3", "title": "c", "artist_id": "A1", "duration": 1.0},
    ]
    tables = {
        "artists": make_dataframe(spark, "stored_artists", artists),
        "songs": make_dataframe(spark, "stored_songs", songs),
    }
    assert collect_rows(find_constraint_violations(STAR_TABLES, tables)) == [
        ("artists.longitude", "out_of_range", "181.0", 1),
        ("artists.name", "duplicate", "One", 2),
        ("artists.name", "missing", None, 2),
        ("songs.artist_id", "missing_parent", "A9", 1),
        ("songs.duration", "out_of_range", "0.0", 1),
    ]


def test_existing_rows_are_used_in_key_checks_but_not_revalidated(spark):
    existing_rows = [
        {"artist_id": key, "name": "Twin", "latitude": 99.0} for key in ("A1", "A2")
    ]
    song = {"song_id": "S1", "title": "a", "artist_id": "A1", "duration": 1.0}
    tables = {
        "artists": make_dataframe(
            spark, "stored_artists", [{"artist_id": "A2", "name": "Other"}]
        ),
        "songs": make_dataframe(spark, "stored_songs", [song]),
    }
    violations_df = find_constraint_violations(
        STAR_TABLES,
        tables,
        {"artists": make_dataframe(spark, "stored_artists", existing_rows)},
    )
    assert collect_rows(violations_df) == [("artists.artist_id", "duplicate", "A2", 2)]
