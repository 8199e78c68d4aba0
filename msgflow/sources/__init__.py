"""Sources and sinks: tables, topics (Kafka or Parquet folders)."""

from msgflow.sources.tables import (
    ENRICHED_MESSAGES,
    ENVELOPE,
    GROUP_OFFSETS,
    GROUP_OFFSETS_TABLE,
    RAW_MESSAGES,
    TEXT_ROWS,
    literal_rows,
    load_table,
    spread,
    table_path,
)
from msgflow.sources.topics import (
    Topic,
    folder_topic,
    offsets_json,
    publish_partitions,
    read_folder_values,
    read_topic,
    read_topic_stream,
    records,
    table_topic,
    write_topic,
)

__all__ = [
    "ENRICHED_MESSAGES",
    "ENVELOPE",
    "GROUP_OFFSETS",
    "GROUP_OFFSETS_TABLE",
    "RAW_MESSAGES",
    "TEXT_ROWS",
    "Topic",
    "folder_topic",
    "literal_rows",
    "load_table",
    "offsets_json",
    "publish_partitions",
    "read_folder_values",
    "read_topic",
    "read_topic_stream",
    "records",
    "spread",
    "table_path",
    "table_topic",
    "write_topic",
]
