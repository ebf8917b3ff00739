"""Sources: message topics and files, store dump lines, stored tables."""
from tillfeed.sources.messages import (
    MESSAGE_SCHEMA,
    from_committed,
    group_starting_offsets,
    kafka_options,
    message_values,
    read_message_files,
    read_messages,
)
from tillfeed.sources.tables import read_layout, read_table

__all__ = ["MESSAGE_SCHEMA", "from_committed", "group_starting_offsets", "kafka_options", "message_values",
           "read_layout", "read_message_files", "read_messages", "read_table"]
