"""Test that repairs fix the intended rows, rewrite only affected partitions and are idempotent."""

from datetime import date

import pyarrow.parquet as pq
import pytest

from playmart.folders import Folder
from playmart.plans import repairs
from playmart.plans.compaction import compact_table
from playmart.plans.load import load
from playmart.schema import SONG_FEED, Layout
from playmart.sources.datasets import read_table
from playmart.sources.warehouse import Warehouse
from tests.support import (
    DEFAULT_PLAY_EVENT,
    SimulatedCrash,
    collect_warehouse_rows,
    make_log_events,
    make_song_records,
    collect_rows,
    collect_values,
)

DECEMBER = date(2020, 12, 1)
JANUARY = date(2021, 1, 1)
DECEMBER_OVERRIDES = {"ts": DEFAULT_PLAY_EVENT["ts"] - 1}


@pytest.fixture(params=[Layout(), Layout(plain=True)], ids=["monthly", "plain"])
def warehouse(request, spark):
    return Warehouse.scratch(spark, layout=request.param)


def list_partition_files(warehouse, month):
    return sorted(warehouse.read("songplays", [month]).inputFiles())


def test_late_arriving_song_is_linked_to_plays_only_after_rematch(spark, warehouse):
    events_df = make_log_events(
        spark, {}, {"song": "Unknown"}, {"song": "Unknown", **DECEMBER_OVERRIDES}
    )
    songs_df = make_song_records(spark, {})
    load(warehouse, events=events_df)
    load(warehouse, records=songs_df)
    assert collect_values(warehouse.read("songplays"), "song_id") == [None, None, None]
    other_columns = collect_rows(
        warehouse.read("songplays").drop("song_id", "artist_id")
    )
    december_files = list_partition_files(warehouse, DECEMBER)

    assert collect_rows(repairs.rematch_facts(warehouse, events_df, songs_df)) == [
        ("day-1.json", 1, "S1", "A1")
    ]
    facts = warehouse.read("songplays")
    assert collect_rows(facts, "song_id", "artist_id") == [
        (None, None),
        (None, None),
        ("S1", "A1"),
    ]
    assert collect_rows(facts.drop("song_id", "artist_id")) == other_columns
    assert (
        warehouse.layout.plain
        or list_partition_files(warehouse, DECEMBER) == december_files
    )
    assert repairs.rematch_facts(warehouse, events_df, songs_df).isEmpty()


def test_deduplicate_facts_keeps_lowest_id(spark, warehouse):
    load(
        warehouse,
        events=make_log_events(spark, {}, {}, {}, {"level": None}, DECEMBER_OVERRIDES),
    )
    duplicates_df = warehouse.read("songplays", [JANUARY]).filter("level = 'free'")
    ids_to_remove = collect_values(duplicates_df, "id")[1:]
    expected = [
        row
        for row in collect_rows(warehouse.read("songplays"))
        if row[0] not in ids_to_remove
    ]
    assert repairs.deduplicate_facts(warehouse) == 2
    assert collect_rows(spark.table(warehouse.qualified("songplays"))) == expected
    assert repairs.deduplicate_facts(warehouse) == 0


def test_partition_compaction_writes_single_file_sorted_by_time(spark):
    warehouse = Warehouse.scratch(spark)
    for name, offsets in {"a.json": [9, -1, 2], "b.json": [5, -2, 1]}.items():
        plays = (
            {"src_file": name, "ts": DEFAULT_PLAY_EVENT["ts"] + offset}
            for offset in offsets
        )
        load(warehouse, events=make_log_events(spark, *plays))
    rows_before = collect_warehouse_rows(warehouse)
    december_files = list_partition_files(warehouse, DECEMBER)

    for table in ("time", "songplays"):
        (file_counts,) = compact_table(
            warehouse, table, [JANUARY, date(2030, 1, 1)]
        ).values()
        assert file_counts.before > file_counts.after == 1
    (january_file,) = list_partition_files(warehouse, JANUARY)
    times = (
        pq.ParquetFile(january_file.removeprefix("file://"))
        .read()["start_time"]
        .to_pylist()
    )
    assert len(times) == 4 and times == sorted(times)
    assert (
        collect_warehouse_rows(warehouse) == rows_before
        and list_partition_files(warehouse, DECEMBER) == december_files
    )


def test_compaction_recovers_from_failure_meets_target_size_and_is_idempotent(
    spark, warehouse, sample_data, monkeypatch
):
    plays = read_table(spark, sample_data, "stored_songplays")
    warehouse.append("songplays", plays.repartition(40))

    def simulate_crash(*_):
        raise SimulatedCrash

    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(Folder, "mark", simulate_crash)
        compact_table(warehouse, "songplays")
    for target_bytes in (2**20, 40_000):
        compact_table(warehouse, "songplays", target_bytes=target_bytes)
        for sizes in warehouse.table("songplays").file_sizes().values():
            assert max(sizes) <= 2 * target_bytes
            assert len(sizes) == 1 or sum(sorted(sizes)[:2]) >= target_bytes / 2
        files = warehouse.read("songplays").inputFiles()
        compact_table(warehouse, "songplays", target_bytes=target_bytes)
        assert warehouse.read("songplays").inputFiles() == files
    assert collect_rows(
        spark.table(warehouse.qualified("songplays")), *plays.columns
    ) == collect_rows(plays)


def test_orphan_song_is_reassigned_to_artist_with_same_name(spark):
    warehouse = Warehouse.scratch(spark)
    orphan = {"song_id": "S2", "title": 'Say "Two"', "artist_id": "A2", "year": 1999}
    load(warehouse, make_song_records(spark, {}, orphan, {"duration": 0.0}))
    assert repairs.reprocess_orphan_songs(warehouse).inserted == {
        "artists": 0,
        "songs": 1,
    }
    assert collect_rows(warehouse.read("songs"))[1] == (
        "S2",
        'Say "Two"',
        "A1",
        1999,
        201.5,
    )
    assert collect_values(
        repairs.read_quarantined(warehouse, SONG_FEED), "src_seq"
    ) == [3]
