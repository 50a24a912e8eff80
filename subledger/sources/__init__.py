"""Reading the subscription tables and storing versioned snapshots."""

from subledger.sources.tables import Tables, read_table
from subledger.sources.store import SnapshotStore

__all__ = ["Tables", "read_table", "SnapshotStore"]
