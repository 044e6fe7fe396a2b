"""Sources and sinks: Parquet folders and JDBC databases."""
from rosterflow.sources.scratch import new_shared_folder, shared_root
from rosterflow.sources.sinks import limit_writers, read_table, write_table
from rosterflow.sources.tables import name_by_position, scan_table, table_path
from rosterflow.sources.verify import bag_difference

__all__ = [
    "bag_difference",
    "limit_writers",
    "name_by_position",
    "new_shared_folder",
    "read_table",
    "scan_table",
    "shared_root",
    "table_path",
    "write_table",
]
