"""Live forms of the queries: Structured Streaming runners that publish complete snapshots.

Each runner reads a stream of messages or lines, keeps its totals in
checkpointed streaming state, and after every micro-batch publishes the whole
current answer as a new snapshot version (see snapshots.SnapshotFolder). A
restarted runner resumes from its checkpoint; a replayed micro-batch rewrites
its own snapshot and history partition, so nothing is lost or counted twice.
"""

from logweave.streaming.snapshots import SnapshotFolder, StreamRun
from logweave.streaming.sources import (read_message_files, read_line_files, read_log_text_files,
                                        read_event_stream, MESSAGE_SCHEMA, LINE_SCHEMA)

__all__ = ["SnapshotFolder", "StreamRun", "read_message_files", "read_line_files", "read_log_text_files",
           "read_event_stream", "MESSAGE_SCHEMA",
           "LINE_SCHEMA"]
