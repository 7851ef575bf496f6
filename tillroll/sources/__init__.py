"""Readers and writers: table folders, CSV exports and message topics."""

from tillroll.sources.tables import (
    publish_table,
    read_published,
    read_table,
    register_views,
    table_path,
    table_snapshot,
    write_table,
)

__all__ = [
    "publish_table",
    "read_published",
    "read_table",
    "register_views",
    "table_path",
    "table_snapshot",
    "write_table",
]
