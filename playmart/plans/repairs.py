"""Repairs for stored warehouse data. Each is idempotent and can be rerun after an interruption."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    isnull,
    lit,
    struct,
    xxhash64,
)

from playmart.functions.instants import month_start
from playmart.operators.joins import LookupTable, lookup_join
from playmart.operators.ranking import first_per_key
from playmart.plans.batch import Batch, LoadReport
from playmart.plans.staging import MISSING_ARTIST, one_per_position
from playmart.schema import (
    LOG_FEED,
    POSITION_COLUMNS,
    QUARANTINE,
    SONG_FEED,
    SONGPLAYS,
    Feed,
)
from playmart.scratch import materialize_with_count, materialize, temporary_steps
from playmart.sources.json_tree import parse_lines
from playmart.sources.warehouse import Warehouse
from playmart.star.catalog import valid_records
from playmart.star.matching import LOOKUP_KEY, SONG_IDS, as_catalog
from playmart.star.plays import (
    fact_id,
    is_resolved,
    valid_plays,
    materialize_with_months,
)

DUPLICATE_FACT_REASON = "songplays:repeated"


def rematch_facts(
    warehouse: Warehouse, events: DataFrame, records: DataFrame
) -> DataFrame:
    """Backfill the song and artist ids of unresolved facts from late-arriving song `records`.

    Facts do not store the lookup key, so this needs the `events` they were loaded from. The first
    valid record that matches a play supplies its ids; loading that record into the dimensions is a
    separate step. Only the affected month partitions are rewritten, and only their unresolved facts
    are joined. Returns the source position and new ids of each backfilled play.
    """
    catalog = first_per_key(
        as_catalog(valid_records(records), *POSITION_COLUMNS),
        LOOKUP_KEY,
        POSITION_COLUMNS,
    )
    plays = LookupTable.of(catalog.drop(*POSITION_COLUMNS), LOOKUP_KEY).add_to(
        valid_plays(events)
    )
    matched = plays.filter(is_resolved()).select(
        *POSITION_COLUMNS, *SONG_IDS, "start_time"
    )
    matched, candidate_months = materialize_with_months(matched)
    unresolved = warehouse.read("songplays", candidate_months).filter(~is_resolved())
    updates, months = materialize_with_months(
        matched.withColumn("id", fact_id()).join(unresolved, "id", "semi")
    )

    facts = warehouse.read("songplays", months)
    backfilled = (
        facts.filter(~is_resolved())
        .join(updates.select("id", struct(*SONG_IDS).alias("fill")), "id", "left")
        .withColumns({name: coalesce(f"fill.{name}", name) for name in SONG_IDS})
        .drop("fill")
    )
    updated_facts = facts.filter(is_resolved()).unionByName(backfilled)
    warehouse.table("songplays").replace_months(updated_facts, months)
    return updates.select(*POSITION_COLUMNS, *SONG_IDS)


def deduplicate_facts(warehouse: Warehouse) -> int:
    """Deduplicate facts that differ only in id, keeping the lowest id. Returns the number removed.

    Loads keep every delivered play, so an event that was delivered twice is counted twice. A count
    by hash finds the months that may contain duplicates, and only those are compared in full. Each
    removed duplicate's source position is recorded in the quarantine table for reconciliation.
    """
    dedup_columns = [name for name in SONGPLAYS.columns if name != SONGPLAYS.key]
    hash_counts = (
        warehouse.read("songplays")
        .groupBy("start_time", xxhash64(*dedup_columns))
        .count()
    )
    months = _collect_months(hash_counts.filter(col("count") > 1))
    facts = warehouse.read("songplays", months)
    deduplicated = materialize(first_per_key(facts, dedup_columns, ["id"]))
    duplicates, duplicate_count = materialize_with_count(
        facts.join(deduplicated, "id", "left_anti")
    )
    if not warehouse.layout.plain:
        quarantine_columns = {
            "feed": lit(LOG_FEED.name),
            "reason": lit(DUPLICATE_FACT_REASON),
            "content": lit(None),
        }
        quarantine_rows = duplicates.dropna(subset=POSITION_COLUMNS).withColumns(
            quarantine_columns
        )
        existing = warehouse.read(QUARANTINE.name)
        warehouse.append(
            QUARANTINE.name,
            quarantine_rows.join(existing, ["feed", *POSITION_COLUMNS], "left_anti"),
        )
    warehouse.table("songplays").replace_months(deduplicated, months)
    return duplicate_count


def _collect_months(df: DataFrame) -> list[date]:
    return df.agg(collect_set(month_start("start_time"))).first()[0]


def read_quarantined(warehouse: Warehouse, feed: Feed) -> DataFrame:
    """Parse a feed's quarantined rows and return the parseable ones with their `reason`."""
    quarantined = warehouse.read(QUARANTINE.name).filter(col("feed") == feed.name)
    parsed = parse_lines(quarantined.withColumnRenamed("content", "raw_line"), feed)
    return parsed.filter(isnull("fault")).select(
        *POSITION_COLUMNS, *feed.columns, "reason"
    )


def reprocess_quarantined(
    warehouse: Warehouse, feed: Feed, corrected: DataFrame
) -> LoadReport:
    """Load corrected versions of quarantined rows, and remove the accepted ones from quarantine.

    `corrected` has the feed's parsed columns and the source positions of the rows it replaces;
    rows at other positions are ignored. They are loaded like a late-arriving file, so a reprocessed
    play also updates its user's level.
    """
    quarantine = warehouse.table(QUARANTINE.name)
    join_keys = ["feed", *POSITION_COLUMNS]
    quarantined = quarantine.read()
    with temporary_steps(warehouse.spark):
        retry_rows = materialize(
            corrected.withColumn("feed", lit(feed.name)).join(
                quarantined, join_keys, "semi"
            )
        )
        records, events = (
            (retry_rows, None)
            if feed == SONG_FEED
            else (None, one_per_position(retry_rows))
        )
        batch = Batch(warehouse, records, events, retry=True)
        batch.validate()
        report = batch.write()
        accepted_keys = retry_rows.select(*join_keys).join(
            batch.rejections, join_keys, "left_anti"
        )
        quarantine.replace(quarantined.join(accepted_keys, join_keys, "left_anti"))
    return report


def reprocess_orphan_songs(warehouse: Warehouse) -> LoadReport:
    """Remap quarantined orphan songs to the stored artist with the same name, and load them.

    Artist names are unique, so a second id with an existing name is skipped and its songs are
    quarantined. Use this only after confirming that such ids are duplicates of the same artist.
    """
    orphans = read_quarantined(warehouse, SONG_FEED).filter(
        col("reason") == MISSING_ARTIST
    )
    artists = warehouse.read("artists").select(
        "artist_id", col("name").alias("artist_name")
    )
    remapped = lookup_join(orphans.drop("artist_id"), artists, ["artist_name"], "inner")
    return reprocess_quarantined(warehouse, SONG_FEED, remapped)
