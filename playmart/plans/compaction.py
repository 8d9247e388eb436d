"""Compaction of the small files written by each batch into fewer, larger files."""

import logging
import math
from collections.abc import Collection
from datetime import date
from typing import NamedTuple

from playmart.operators.joins import union_all
from playmart.schema import MONTH_COLUMN
from playmart.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

TARGET_BYTES = 128 * 2**20
# A partition's compacted size is only known after writing, so several passes may be needed.
_MAX_REWRITES = 3


class FileCounts(NamedTuple):
    """File counts for a month partition before and after compaction."""

    before: int
    after: int


def compact_table(
    warehouse: Warehouse,
    table_name: str,
    months: Collection[date] | None = None,
    target_bytes: int = TARGET_BYTES,
) -> dict[date | None, FileCounts]:
    """Compact time or fact table partitions into time-sorted files of about `target_bytes`.

    A month is rewritten only if a file exceeds twice the target or two files total less than half
    of it, so a second run is a no-op. The new files are swapped in atomically, and a failed write
    leaves the table unchanged. An unpartitioned table is treated as one partition, keyed by None.
    """
    table = warehouse.table(table_name)
    definition = warehouse.star[table_name]
    order_by = list(dict.fromkeys(["start_time", definition.key]))
    initial_sizes = sizes = table.file_sizes(months)
    for _ in range(_MAX_REWRITES):
        months_to_compact = [
            month
            for month, files in sizes.items()
            if _needs_compaction(files, target_bytes)
        ]
        if not months_to_compact:
            break
        compacted_df = union_all(
            table.read(month and [month]).repartitionByRange(
                math.ceil(sum(sizes[month]) / target_bytes), *order_by
            )
            for month in months_to_compact
        )
        if definition.partitions:
            table.replace_months(
                compacted_df.sortWithinPartitions(MONTH_COLUMN, *order_by),
                months_to_compact,
            )
        else:
            table.replace(compacted_df.sortWithinPartitions(*order_by))
        sizes = table.file_sizes(months)
    file_counts = {
        month: FileCounts(len(files), len(sizes[month]))
        for month, files in initial_sizes.items()
    }
    for month, files in file_counts.items():
        log.info("%s %s: %d files before, %d after", table_name, month or "", *files)
    return file_counts


def _needs_compaction(sizes: list[int], target_bytes: int) -> bool:
    has_small_files = len(sizes) > 1 and sum(sorted(sizes)[:2]) < target_bytes / 2
    return has_small_files or any(size > 2 * target_bytes for size in sizes)
