"""Dry runs of load, merge and export jobs against a dataset.

The dataset is never modified. Each job runs on a copy in scratch storage and returns the result
the same step would produce in the real warehouse.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when

from playmart.operators.joins import LookupTable, lookup_join
from playmart.plans import export, load, merges, repairs
from playmart.plans.database import export_star, merge_delivery, rebuild_database
from playmart.quality.warehouse import census, reconcile, table_counts
from playmart.schema import (
    ARTISTS,
    LOG_FEED,
    QUARANTINE,
    SONGPLAYS,
    SONGS,
    STAR_TABLES,
    Layout,
)
from playmart.scratch import new_database, new_folder
from playmart.sources.datasets import (
    Dataset,
    read_mirror,
    read_stored,
    read_table,
    read_tables,
)
from playmart.sources.jdbc import Database
from playmart.sources.tables import sql_literal
from playmart.sources.warehouse import Warehouse
from playmart.star.catalog import songs_with_artists
from playmart.star.matching import build_facts
from playmart.star.plays import validate_plays, valid_plays


def warehouse_reset(spark: SparkSession, data: Dataset) -> DataFrame:
    """Reset a database populated with the stored tables and describe the resulting schema."""
    db_name, location = new_database(spark)
    layout = Layout(plain=True)
    Warehouse.reset(spark, db_name, location, layout).append_all(
        read_stored(spark, data)
    )
    return Warehouse.reset(spark, db_name, location, layout).describe()


def rebuild_star_schema(spark: SparkSession, data: Dataset) -> DataFrame:
    """Load both feeds into empty tables and return each play with its dimension attributes."""
    warehouse = Warehouse.scratch(spark)
    load.load(warehouse, *read_tables(spark, data, "song_records", "log_events"))
    weeks = warehouse.read("time").select("start_time", "week")
    users = warehouse.read("users").withColumnRenamed("level", "user_level")
    plays = LookupTable.of(users, ["user_id"]).add_to(warehouse.read("songplays"))
    plays = lookup_join(plays, weeks, ["start_time"])
    fact_columns = [
        "start_time",
        "user_id",
        "session_id",
        "level",
        "song_id",
        "artist_id",
    ]
    return plays.select(*fact_columns, "week", "last_name", "user_level")


def incremental_load(spark: SparkSession, data: Dataset) -> DataFrame:
    """Merge both feeds into the stored tables and return load metrics for each table."""
    warehouse = Warehouse.scratch(spark)
    counts_before = warehouse.append_all(read_stored(spark, data))
    report = load.load(
        warehouse, *read_tables(spark, data, "song_records", "log_events")
    )
    table_col = col("table_name")

    def build_count_column(counts: dict[str, int]) -> Column:
        cases = (when(table_col == name, count) for name, count in counts.items())
        return coalesce(*cases, lit(0)).cast("bigint")

    return table_counts(warehouse.read_star()).select(
        table_col,
        build_count_column(counts_before).alias("rows_before"),
        build_count_column(report.inserted).alias("inserted"),
        col("row_count").alias("rows_after"),
        when(table_col == "users", report.updated_users)
        .cast("bigint")
        .alias("updated"),
        when(table_col == "songplays", report.matched_plays)
        .cast("bigint")
        .alias("matched"),
    )


def load_restart_after_stop(
    spark: SparkSession, data: Dataset, batches: int = 3
) -> DataFrame:
    """Simulate recovery from an interrupted load and return the fact counts per log file.

    The log is loaded in batches, and the second batch is written but not recorded as loaded. The
    warehouse is then reopened and the load is run twice on the full log. Only the unrecorded files
    are processed, each exactly once.
    """
    events = read_table(spark, data, "log_events")
    db_name, location = new_database(spark)
    initial_warehouse = Warehouse.reset(spark, db_name, location)
    initial_warehouse.append_all(read_stored(spark, data, "artists", "songs"))
    started_batches = load.split_by_path(events, batches)[:2]
    for batch in started_batches[:-1]:
        load.load(initial_warehouse, events=batch)
    if started_batches:
        load.InputBatch(initial_warehouse, events=started_batches[-1]).write()

    reopened_warehouse = Warehouse.open(spark, db_name, location)
    load.load(reopened_warehouse, events=events)
    load.load(reopened_warehouse, events=events)
    files = load.get_loaded_files(reopened_warehouse, LOG_FEED).withColumnRenamed(
        "row_count", "event_count"
    )
    return _with_stored_fact_counts(files, reopened_warehouse)


def strict_load_by_file(spark: SparkSession, data: Dataset) -> DataFrame:
    """Load log files until one contains an invalid play, and return each file's load status."""
    events = read_table(spark, data, "log_events")
    catalog = read_stored(spark, data, "artists", "songs")
    warehouse = Warehouse.scratch(spark, catalog)
    status = lit("loaded")
    if failure := load.load_until_failure(warehouse, events):
        status = (
            when(col("src_file") < failure.src_file, "loaded")
            .when(col("src_file") == failure.src_file, "failed")
            .otherwise("not_reached")
        )
    play_counts = (
        validate_plays(events)
        .groupBy("src_file")
        .agg(F.count("*").alias("plays"), F.count("reason").alias("bad_plays"))
    )
    files = events.select("src_file").distinct().join(play_counts, "src_file", "left")
    return _with_stored_fact_counts(files.withColumn("status", status), warehouse).drop(
        "matched"
    )


def load_reconciliation(spark: SparkSession, data: Dataset) -> DataFrame:
    """Load the log and reconcile each source file's rows against the target tables."""
    events = read_table(spark, data, "log_events")
    warehouse = Warehouse.scratch(spark, read_stored(spark, data, "artists", "songs"))
    load.load(warehouse, events=events)
    return reconcile(
        events, warehouse.read("songplays"), warehouse.read(QUARANTINE.name)
    )


def _with_stored_fact_counts(files: DataFrame, warehouse: Warehouse) -> DataFrame:
    fact_counts = (
        warehouse.read("songplays")
        .groupBy("src_file")
        .agg(F.count("*").alias("facts"), F.count("song_id").alias("matched"))
    )
    return files.join(fact_counts, "src_file", "left").fillna(0)


def merge_artists_if_absent(spark: SparkSession, data: Dataset) -> DataFrame:
    """Merge song records into the stored artists and return all artists, flagging inserts."""
    warehouse = Warehouse.scratch(spark, read_stored(spark, data, "artists"))
    inserted_rows = merges.merge_artists(
        warehouse, read_table(spark, data, "song_records")
    )
    return _with_inserted_flag(warehouse, "artists", inserted_rows)


def merge_songs_if_absent(spark: SparkSession, data: Dataset) -> DataFrame:
    """Merge song records into the stored songs and return each record's merge outcome."""
    warehouse = Warehouse.scratch(spark, read_stored(spark, data, "songs"))
    return merges.merge_songs(warehouse, read_table(spark, data, "song_records"))


def merge_time_if_absent(spark: SparkSession, data: Dataset) -> DataFrame:
    """Merge the log into the stored time dimension and return all its rows, flagging inserts."""
    warehouse = Warehouse.scratch(spark, read_stored(spark, data, "time"))
    inserted_rows = merges.merge_time(warehouse, read_table(spark, data, "log_events"))
    return _with_inserted_flag(warehouse, "time", inserted_rows)


def _with_inserted_flag(
    warehouse: Warehouse, table: str, inserted_rows: DataFrame
) -> DataFrame:
    join_key = warehouse.star[table].key
    inserted_flags = inserted_rows.select(join_key, lit(True).alias("inserted"))
    stored_rows = warehouse.read(table).select(*STAR_TABLES[table].columns)
    return stored_rows.join(inserted_flags, join_key, "left").fillna(
        False, ["inserted"]
    )


def upsert_user_level(spark: SparkSession, data: Dataset) -> DataFrame:
    """Upsert the log's users into the users table and return all users with the action taken."""
    warehouse = Warehouse.scratch(spark, read_stored(spark, data, "users"))
    return merges.upsert_users(
        warehouse, valid_plays(read_table(spark, data, "log_events"))
    )


def rematch_unresolved_plays(spark: SparkSession, data: Dataset) -> DataFrame:
    """Store the log's facts, then return the plays resolved by late-arriving song records."""
    events, song_records, songs, artists = read_tables(
        spark, data, "log_events", "song_records", "stored_songs", "stored_artists"
    )
    warehouse = Warehouse.scratch(
        spark, {"songplays": build_facts(events, songs, artists)}
    )
    return repairs.rematch_facts(warehouse, events, song_records)


def remove_repeated_plays(spark: SparkSession, data: Dataset) -> DataFrame:
    """Deduplicate plays stored under different IDs and return the remaining plays."""
    warehouse = Warehouse.scratch(spark, read_stored(spark, data, "songplays"))
    repairs.deduplicate_facts(warehouse)
    return warehouse.read("songplays").select(*SONGPLAYS.columns)


def readmit_orphan_songs(spark: SparkSession, data: Dataset) -> DataFrame:
    """Load song records, match orphan songs to artists by name, and return the recovered songs."""
    warehouse = Warehouse.scratch(spark, read_stored(spark, data, "artists", "songs"))
    load.load(warehouse, records=read_table(spark, data, "song_records"))
    songs_before = warehouse.read("songs")
    repairs.reprocess_orphan_songs(warehouse)
    return warehouse.read("songs").join(songs_before, "song_id", "left_anti")


def publish_play_details(spark: SparkSession, data: Dataset) -> DataFrame:
    """Publish denormalized plays as a table partitioned by month and read it back by name."""
    db_name, location = new_database(spark)
    spark.sql(f"CREATE DATABASE {db_name} LOCATION {sql_literal(location)}")
    table_name = f"{db_name}.play_details"
    details = export.play_details(read_stored(spark, data))
    export.publish_by_month(details, table_name, f"{location}/play_details")
    return spark.table(table_name).select(*details.columns)


def warehouse_database_roundtrip(
    spark: SparkSession, data: Dataset, database: Database | None = None
) -> DataFrame:
    """Export the stored tables to a database and return the song catalog read back from it.

    `database` defaults to an embedded database, which only works in local mode.
    """
    database = database or Database.embedded(spark)
    export_star(read_stored(spark, data), database)
    catalog = songs_with_artists(database.read(SONGS), database.read(ARTISTS))
    return catalog.select("song_id", "artist_id", "title", "name", "duration")


def database_merge_delivery(
    spark: SparkSession, data: Dataset, database: Database | None = None
) -> DataFrame:
    """Export the stored tables to a database, merge in both feeds, and return the final counts.

    `database` defaults to an embedded database, which only works in local mode.
    """
    database = database or Database.embedded(spark)
    export_star(read_stored(spark, data), database)
    feeds = read_tables(spark, data, "song_records", "log_events")
    merge_delivery(database, *feeds, quarantine=new_folder(spark, "quarantine").path)
    return census({name: database.read(table) for name, table in STAR_TABLES.items()})


def database_rebuild_with_constraints(
    spark: SparkSession, data: Dataset, database: Database | None = None
) -> DataFrame:
    """Rebuild a database from the mirror with all constraints and return each row's outcome.

    `database` defaults to an embedded database, which only works in local mode.
    """
    database = database or Database.embedded(spark)
    quarantine_path = new_folder(spark, "quarantine").path
    return rebuild_database(database, read_mirror(spark, data), quarantine_path)
