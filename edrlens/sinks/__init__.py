"""Partitioned table writers."""

from edrlens.sinks.tables import (
    append_partitioned,
    create_table,
    insert_year_partitioned,
    overwrite_partitions,
    write_table,
)

__all__ = ["append_partitioned", "create_table", "insert_year_partitioned", "overwrite_partitions", "write_table"]
