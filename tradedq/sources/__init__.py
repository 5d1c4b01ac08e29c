"""Reading the raw exports and writing tables, CSV and JSON outputs."""

from tradedq.sources.tables import (
    read_limits,
    read_positions,
    read_raw_table,
    read_raw_trades,
    stored_schemas,
    table_path,
)

__all__ = ["read_limits", "read_positions", "read_raw_table", "read_raw_trades", "stored_schemas", "table_path"]
