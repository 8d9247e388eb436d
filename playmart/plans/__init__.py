"""Jobs that write data: full, incremental and restartable loads, backfills and exports."""
