"""CLI command handlers. Each handler's docstring is used as its help text."""

from argparse import Namespace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import monotonically_increasing_id

from playmart.jobs import JOBS, parse_job_arguments
from playmart.operators.joins import lookup_join
from playmart.plans import repairs
from playmart.plans.compaction import compact_table
from playmart.plans.database import (
    export_star,
    merge_delivery,
    merge_star,
    rebuild_database,
)
from playmart.plans.export import (
    play_details_for_months,
    play_details,
    publish_by_month,
)
from playmart.plans.load import full_load, load_directories
from playmart.quality.warehouse import (
    acceptance,
    constraint_audit,
    reconcile,
    table_counts,
)
from playmart.schema import LOG_FEED, QUARANTINE, SONG_FEED, Layout
from playmart.scratch import materialize
from playmart.sources.datasets import MissingInput, live_dataset
from playmart.sources.jdbc import Database
from playmart.sources.json_tree import read_feed
from playmart.sources.warehouse import Warehouse
from playmart.star.matching import SONG_IDS
from playmart.streaming.distinct import DistinctEvents
from playmart.streaming.inputs import read_json_stream, read_parsed_stream
from playmart.streaming.live import DailyTopSongs, HourlyPlays, ListeningSpells
from playmart.streaming.loads import load_events, load_records, load_users

STREAMS = {
    "songs": (SONG_FEED, load_records),
    "logs": (LOG_FEED, load_events),
    "users": (LOG_FEED, load_users),
}
LIVE_TABLES = {
    "hours": HourlyPlays,
    "chart": DailyTopSongs,
    "spells": ListeningSpells,
    "events": DistinctEvents,
}


class CheckFailed(RuntimeError):
    """Raised when the warehouse fails its data quality checks."""


def _open_warehouse(
    spark: SparkSession, args: Namespace, create: bool = False
) -> Warehouse:
    if not args.warehouse:
        raise MissingInput("Give --warehouse")
    return Warehouse.open(spark, args.name, args.warehouse, create)


def _layout_from_args(args: Namespace) -> Layout:
    return Layout(plain=args.plain, shared_names=args.shared_names)


def _write_or_show(df: DataFrame, args: Namespace) -> None:
    if args.output:
        df.write.parquet(args.output)
    else:
        df.show(args.rows, truncate=60)


def _print_superseded_paths(warehouse: Warehouse) -> None:
    for path in warehouse.superseded():
        print(f"No longer used, and left for you to remove: {path}")


def _require_input_root(args: Namespace) -> None:
    if not (args.songs or args.logs):
        raise MissingInput("Give --songs, --logs or both")


def reset(spark: SparkSession, args: Namespace) -> None:
    """Drop the warehouse and recreate it with five empty tables."""
    warehouse = Warehouse.reset(
        spark, args.name, args.warehouse, _layout_from_args(args)
    )
    warehouse.describe().show(100)
    _print_superseded_paths(warehouse)


def rebuild(spark: SparkSession, args: Namespace) -> None:
    """Reset the warehouse, then load all song files and all log files."""
    warehouse = full_load(
        spark,
        args.songs,
        args.logs,
        args.name,
        args.warehouse,
        _layout_from_args(args),
        args.strict,
    )
    table_counts(warehouse.read_star()).show()
    _print_superseded_paths(warehouse)


def load(spark: SparkSession, args: Namespace) -> None:
    """Incrementally load new song and log files into the warehouse."""
    _require_input_root(args)
    if (args.song_folders and not args.songs) or (args.log_folders and not args.logs):
        raise MissingInput("Folders need the root that they lie below")
    warehouse = _open_warehouse(spark, args, create=True)
    steps = [(args.songs, args.logs, "")]
    if args.song_folders or args.log_folders:
        steps = [
            (args.songs, None, folder)
            for folder in args.song_folders or [""]
            if args.songs
        ]
        steps += [
            (None, args.logs, folder)
            for folder in args.log_folders or [""]
            if args.logs
        ]
    for song_root, log_root, folder in steps:
        print(load_directories(warehouse, song_root, log_root, args.strict, folder))


def stream(spark: SparkSession, args: Namespace) -> None:
    """Load parsed rows from Parquet files as they arrive in a landing directory."""
    feed, load_stream = STREAMS[args.kind]
    stream_df = read_parsed_stream(spark, args.inbox, feed)
    load_stream(
        stream_df, _open_warehouse(spark, args, create=True), args.state, args.every
    )


def live(spark: SparkSession, args: Namespace) -> None:
    """Update a live table as log files arrive, and show it."""
    table = LIVE_TABLES[args.table](spark, args.state)
    inputs = [read_json_stream(spark, args.logs, LOG_FEED)]
    if isinstance(table, DailyTopSongs):
        warehouse = _open_warehouse(spark, args)
        inputs += [warehouse.read("songs"), warehouse.read("artists")]
    table.follow(*inputs, interval=args.every)
    _write_or_show(table.read(), args)


def check(spark: SparkSession, args: Namespace) -> None:
    """Validate the warehouse's row counts and constraints."""
    warehouse = _open_warehouse(spark, args)
    star = warehouse.read_star()
    violations = {
        "too few rows or matched plays": acceptance(star).filter("NOT passed"),
        "broken constraints": constraint_audit(warehouse.star, star).filter(
            "NOT passed"
        ),
    }
    if args.logs:
        if warehouse.layout.plain:
            raise MissingInput(
                "The facts of a plain warehouse do not say which file they are from"
            )
        events = read_feed(spark, args.logs, LOG_FEED)
        reconciliation = reconcile(
            events, star["songplays"], warehouse.read(QUARANTINE.name)
        )
        violations["log lines that are not accounted for"] = reconciliation.filter(
            "unaccounted <> 0"
        )
    failures = []
    for description, failed_rows in violations.items():
        failed_rows = materialize(failed_rows)
        if not failed_rows.isEmpty():
            failed_rows.show(truncate=60)
            failures.append(description)
    if failures:
        raise CheckFailed(f"The warehouse has {' and '.join(failures)}")
    print("All checks passed")


def sql(spark: SparkSession, args: Namespace) -> None:
    """Run a SQL query on the warehouse's tables."""
    spark.catalog.setCurrentDatabase(_open_warehouse(spark, args).name)
    _write_or_show(spark.sql(args.query), args)


def run(spark: SparkSession, args: Namespace) -> None:
    """Run a report, model or dry-run load without modifying its inputs."""
    warehouse = _open_warehouse(spark, args) if args.warehouse else None
    dataset = args.data or live_dataset(spark, warehouse, args.songs, args.logs)
    _write_or_show(
        JOBS[args.job](spark, dataset, **parse_job_arguments(args.job, args.set)), args
    )


def rematch(spark: SparkSession, args: Namespace) -> None:
    """Backfill the song IDs of stored plays from late-arriving song records."""
    warehouse = _open_warehouse(spark, args)
    events = read_feed(spark, args.logs, LOG_FEED)
    records = read_feed(spark, args.songs, SONG_FEED)
    # Exclude records that the load skipped, as their IDs would become dangling foreign keys.
    loaded_records = lookup_join(
        records, warehouse.read("songs").select(*SONG_IDS), SONG_IDS, "left_semi"
    )
    print(
        f"Resolved {repairs.rematch_facts(warehouse, events, loaded_records).count()} plays"
    )


def readmit_songs(spark: SparkSession, args: Namespace) -> None:
    """Reprocess quarantined orphan songs by matching them to existing artists by name."""
    print(repairs.reprocess_orphan_songs(_open_warehouse(spark, args)))


def remove_repeats(spark: SparkSession, args: Namespace) -> None:
    """Remove duplicate plays that were stored under different IDs."""
    print(f"Removed {repairs.deduplicate_facts(_open_warehouse(spark, args))} plays")


def compact(spark: SparkSession, args: Namespace) -> None:
    """Compact the small files in the time and fact tables."""
    warehouse = _open_warehouse(spark, args)
    for table in ("time", "songplays"):
        compact_table(warehouse, table, args.months, args.target_mb * 2**20)


def superseded(spark: SparkSession, args: Namespace) -> None:
    """List superseded data directories that can be deleted."""
    for path in _open_warehouse(spark, args).superseded():
        print(path)


def publish(spark: SparkSession, args: Namespace) -> None:
    """Write plays and their dimensions as a denormalized table partitioned by month."""
    star = _open_warehouse(spark, args).read_star(args.months)
    details = (
        play_details_for_months(star, args.months)
        if args.months
        else play_details(star)
    )
    publish_by_month(details, args.table, args.to)


def export(spark: SparkSession, args: Namespace) -> None:
    """Export the five star-schema tables to a relational database."""
    database = Database(spark, args.url, connections=args.connections)
    star = _open_warehouse(spark, args).read_star()
    if args.rebuild:
        row_id = monotonically_increasing_id()
        star_with_ids = {
            name: materialize(df.withColumn("row_id", row_id))
            for name, df in star.items()
        }
        outcomes = rebuild_database(database, star_with_ids, args.rebuild)
        outcomes.groupBy("table_name", "outcome").count().sort(
            "table_name", "outcome"
        ).show(100)
    elif args.merge:
        print(merge_star(star, database))
    else:
        print(export_star(star, database, create=not args.existing))


def load_database(spark: SparkSession, args: Namespace) -> None:
    """Merge song and log files directly into the tables of a relational database."""
    _require_input_root(args)
    sources = ((args.songs, SONG_FEED), (args.logs, LOG_FEED))
    feeds = [root and read_feed(spark, root, feed) for root, feed in sources]
    database = Database(spark, args.url, connections=args.connections)
    print(merge_delivery(database, *feeds, args.quarantine))
