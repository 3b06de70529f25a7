"""Reading typed tables and writing versioned, atomically published ones."""

from downline.sources.tables import SchemaMismatch, KeyViolation, read_table, require_unique_key, table_path
from downline.sources.storage import (
    PublishedTables, storage_root, new_version_path, write_table, path_exists, versions, read_newest,
)

__all__ = [
    "SchemaMismatch", "KeyViolation", "read_table", "require_unique_key", "table_path",
    "storage_root", "new_version_path", "write_table", "path_exists", "versions", "read_newest", "PublishedTables",
]
