"""Writers: topics, tables, the console and versioned stream results."""

from gustline.sinks.tables import append_table, stream_to_console, stream_to_table, stream_versions, write_table
from gustline.sinks.topics import publish

__all__ = ["append_table", "publish", "stream_to_console", "stream_to_table", "stream_versions", "write_table"]
