"""Readers: the raw tables, raw text exports with line numbers, and message topics."""

from logweave.sources.tables import read_table, RAW_TABLES
from logweave.sources.text import (read_numbered_lines, read_delimited, read_title_lines, read_link_lines,
                                   read_visit_lines, read_titles, read_adjacency)
from logweave.sources.messages import (kafka_to_messages, read_kafka_messages, read_event_log_files, read_event_logs,
                                       MESSAGE_COLUMNS)

__all__ = ["read_table", "RAW_TABLES", "read_numbered_lines", "read_delimited", "read_title_lines",
           "read_link_lines", "read_visit_lines", "read_titles", "read_adjacency", "kafka_to_messages",
           "read_kafka_messages", "read_event_log_files", "read_event_logs", "MESSAGE_COLUMNS"]
