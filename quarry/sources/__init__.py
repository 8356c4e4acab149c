"""Declared schemas, table readers, snapshot writes and views."""

from quarry.sources.csv_files import read_csv
from quarry.sources.schemas import SCHEMAS
from quarry.sources.sinks import (
    create_view,
    drop_view,
    latest_version,
    read_snapshot,
    write_snapshot,
)
from quarry.sources.tables import read_table, table_path

__all__ = [
    "SCHEMAS",
    "create_view",
    "drop_view",
    "latest_version",
    "read_csv",
    "read_snapshot",
    "read_table",
    "table_path",
    "write_snapshot",
]
