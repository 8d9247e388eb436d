"""Incremental warehouse loads from streams of parsed rows.

Each function resumes from its `state_dir`, which must not be shared between streams. Without an
`interval`, it returns after loading the available data. There is no watermark, so late rows are
loaded like any others.
"""

from pyspark.sql import DataFrame

from playmart.plans.batch import Batch
from playmart.plans.staging import one_per_position
from playmart.schema import POSITION_COLUMNS, USERS
from playmart.sources.warehouse import Warehouse
from playmart.star.plays import filter_candidate_plays, valid_plays
from playmart.star.users import merge_users
from playmart.streaming.journal import MicroBatch, for_each_batch

# Loads can be retried without the stream's history, so older batches can expire from the journal.
JOURNAL_RETENTION = "7d"


def load_events(
    events: DataFrame, warehouse: Warehouse, state_dir: str, interval: str | None = None
) -> None:
    """Load log events into time, users and songplays, and quarantine the invalid plays.

    Plays are deduplicated by source position, so each is stored once despite redelivery or reloads.
    """

    def process_batch(micro_batch: MicroBatch) -> None:
        batch = Batch(warehouse, events=one_per_position(micro_batch.rows))
        batch.validate()
        batch.write()

    for_each_batch(
        filter_candidate_plays(events),
        state_dir,
        process_batch,
        interval,
        JOURNAL_RETENTION,
    )


def load_records(
    records: DataFrame,
    warehouse: Warehouse,
    state_dir: str,
    interval: str | None = None,
) -> None:
    """Load song records into artists and songs as if row by row, regardless of batch boundaries.

    Invalid records, and songs whose artist has not been loaded by that point, are quarantined.
    """

    def process_batch(micro_batch: MicroBatch) -> None:
        batch = Batch(
            warehouse, records=micro_batch.rows, retry=micro_batch.retry, in_turn=True
        )
        batch.validate()
        batch.write()

    for_each_batch(records, state_dir, process_batch, interval, JOURNAL_RETENTION)


def load_users(
    events: DataFrame, warehouse: Warehouse, state_dir: str, interval: str | None = None
) -> None:
    """Update only the user dimension. The upsert is idempotent, so retries are safe."""
    users = warehouse.table(USERS.name)

    def process_batch(micro_batch: MicroBatch) -> None:
        users.replace(merge_users(users.read(), micro_batch.rows))

    changes = valid_plays(events).select(*POSITION_COLUMNS, *USERS.columns)
    for_each_batch(changes, state_dir, process_batch, interval, JOURNAL_RETENTION)
