"""Partition-aware writers and incremental-load helpers."""

from hardwood.sinks.tables import (
    high_water_mark,
    high_water_value,
    incremental_append,
    partition_overwrite,
    read_table_or_none,
    table_refresh,
    view_publish,
)

__all__ = [
    "high_water_mark",
    "high_water_value",
    "incremental_append",
    "partition_overwrite",
    "read_table_or_none",
    "table_refresh",
    "view_publish",
]
