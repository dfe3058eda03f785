"""Reading and writing audit tables: typed scans, snapshot store, loads, ingest, JDBC."""

from seatwise.sources.tables import read_table, read_tables, register_tables, table_path
from seatwise.sources.snapshots import Snapshot, SnapshotStore
from seatwise.sources.workspace import work_root, fresh_folder

__all__ = [
    "read_table",
    "read_tables",
    "register_tables",
    "table_path",
    "Snapshot",
    "SnapshotStore",
    "work_root",
    "fresh_folder",
]
