"""Insert-if-absent and upsert for tables whose storage does not enforce keys."""

from collections import Counter
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    explode,
    forall,
    lit,
    struct,
    when,
    xxhash64,
)

from playmart.operators.graph import connected_components
from playmart.operators.joins import lookup_join, union_all
from playmart.operators.ranking import first_per_key
from playmart.scratch import (
    materialize_with_count,
    materialize,
    materialize_with_metrics,
)


def drop_existing_keys(
    rows: DataFrame, existing: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Drop rows that match a row in `existing` on any of the key columns."""
    new_rows = rows
    for key in keys:
        new_rows = lookup_join(new_rows, existing.select(key), [key], "left_anti")
    return new_rows.select(*rows.columns)


def deduplicate_on_unique_keys(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Keep each row unless an earlier *kept* row matches it on any of the key columns.

    This is equivalent to inserting the rows one by one into a table with a unique index on each key
    and skipping conflicts. It differs from deduplicating key by key, because a skipped row does not
    block later rows: of (1, A), (2, A), (2, B), the first and third are kept. Keys must not be
    null, and `order` must define a total ordering with no ties.

    In each pass, every task resolves the rows it can decide locally: a row that is first on all its
    keys is kept (Blelloch, Fineman and Shun, SPAA 2012), and a conflict chain contained in one
    partition is resolved in full. Unresolved rows are labelled with their connected component in
    the conflict graph, so the next pass co-locates each chain and processes chains in parallel.
    """
    candidates = materialize(first_per_key(rows, keys, order))
    accepted_dfs = []
    if len(keys) == 1:
        return candidates
    candidates = candidates.withColumn("_chain", xxhash64(keys[0]))
    while True:
        flagged, metrics = materialize_with_metrics(
            _resolve_conflicts(candidates, keys, order), open=count_if(~col("_kept"))
        )
        accepted_dfs.append(flagged.filter("_kept").select(*rows.columns))
        if metrics["open"] == 0:
            return union_all(accepted_dfs)
        unresolved = flagged.filter("NOT _kept").select(*rows.columns)
        unresolved, unresolved_count = materialize_with_count(
            drop_existing_keys(unresolved, accepted_dfs[-1], keys)
        )
        if unresolved_count == 0:
            return union_all(accepted_dfs)
        candidates = _with_conflict_groups(unresolved, keys)


def _with_conflict_groups(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Label rows by conflict graph component. A hash collision only merges two components."""
    first_hash, *other_hashes = (xxhash64(lit(key), key) for key in keys)
    edges = rows.select(first_hash.alias("a"), explode(array(*other_hashes)).alias("b"))
    components = connected_components(edges).toDF("_node", "_chain")
    return lookup_join(
        rows.withColumn("_node", first_hash), components, ["_node"]
    ).drop("_node")


def _resolve_conflicts(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Drop rejected rows and set `_kept` to true for accepted rows, false for unresolved ones."""
    sort_key = struct(*order)
    signed_counts = []
    flagged = rows
    for key in keys:
        summary = struct(count("*").alias("holders"), F.min(sort_key).alias("first"))
        flagged = lookup_join(
            flagged, rows.groupBy(key).agg(summary.alias(f"_of_{key}")), [key]
        )
        key_stats = col(f"_of_{key}")
        signed_counts.append(
            when(key_stats["first"] == sort_key, -1).otherwise(1) * key_stats["holders"]
        )
    # For each key, the number of rows sharing its value, negated if this row sorts first.
    flagged = flagged.select(*rows.columns, array(*signed_counts).alias("_standings"))
    flagged = flagged.withColumn(
        "_kept", forall("_standings", lambda signed_count: signed_count == -1)
    )
    conflicting = (
        flagged.filter("NOT _kept")
        .hint("rebalance", "_chain")
        .sortWithinPartitions(*order)
    )
    return (
        flagged.filter("_kept")
        .union(_settled_by_task(conflicting, keys))
        .drop("_standings")
    )


def _settled_by_task(sorted_rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    def resolve_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        def iter_row_keys(batch: pa.RecordBatch) -> Iterator[list]:
            return (
                list(enumerate(row))
                for row in zip(*(batch[k].to_pylist() for k in keys))
            )

        def resolve_row(row_keys: list, signed_counts: list[int]) -> bool | None:
            if not accepted_keys.isdisjoint(row_keys):
                return None
            is_decidable = all(
                n < 0 or n == local_counts[key]
                for key, n in zip(row_keys, signed_counts)
            )
            is_accepted = is_decidable and unresolved_keys.isdisjoint(row_keys)
            (accepted_keys if is_accepted else unresolved_keys).update(row_keys)
            return is_accepted

        # Rebalancing splits conflict groups too large for one task, so the batches fit in memory.
        batches, accepted_keys, unresolved_keys = list(batches), set(), set()
        local_counts = Counter(
            key
            for batch in batches
            for row_keys in iter_row_keys(batch)
            for key in row_keys
        )
        for batch in batches:
            decisions = map(
                resolve_row, iter_row_keys(batch), batch["_standings"].to_pylist()
            )
            keep_flags = pa.array(decisions, pa.bool_())
            yield batch.drop_columns("_kept").append_column("_kept", keep_flags).filter(
                keep_flags.is_valid()
            )

    return sorted_rows.mapInArrow(resolve_partition, sorted_rows.schema)


def rows_to_insert(
    incoming: DataFrame, stored: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return incoming rows with no unique-key conflict against stored or earlier inserted rows."""
    return deduplicate_on_unique_keys(
        drop_existing_keys(incoming, stored, keys), keys, order
    )


def upsert(
    stored: DataFrame, incoming: DataFrame, key: str, update_cols: Sequence[str]
) -> DataFrame:
    """Return `stored` with new keys inserted and `update_cols` overwritten for existing keys.

    Both sides must have one row per key. An incoming null overwrites like any other value. The
    added `action` column indicates whether a row was inserted, updated or unchanged.
    """
    if (
        not update_cols
        or key in update_cols
        or not set(update_cols) <= set(stored.columns)
    ):
        raise ValueError(
            f"Name one or more columns to update, other than the key; got {update_cols!r}"
        )
    non_key_cols = [name for name in stored.columns if name != key]
    old, new = col("_old"), col("_new")
    joined = stored.select(key, struct(*non_key_cols).alias("_old")).join(
        incoming.select(key, struct(*non_key_cols).alias("_new")), key, "full_outer"
    )
    merged_values = {
        name: (coalesce(new, old) if name in update_cols else coalesce(old, new))[name]
        for name in non_key_cols
    }
    before = struct(*(old[name].alias(name) for name in update_cols))
    after = struct(*(merged_values[name].alias(name) for name in update_cols))
    action = when(old.isNull(), "inserted").when(before != after, "updated")
    merged = joined.withColumns(
        {**merged_values, "action": action.otherwise("unchanged")}
    )
    return merged.select(*stored.columns, "action")
