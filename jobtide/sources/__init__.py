"""Stage snapshots and the date-partitioned history table."""
