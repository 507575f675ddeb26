"""Topics (Kafka or a folder of message files) and bar tables."""

from tickwire.sources.tables import (SchemaMismatchError, append_table, merge_by_key,
                                     read_table, table_exists)
from tickwire.sources.topic import (read_topic, read_topic_stream, starting_offsets_json,
                                    write_topic)

__all__ = ["SchemaMismatchError", "append_table", "merge_by_key", "read_table",
           "read_topic", "read_topic_stream", "starting_offsets_json", "table_exists",
           "write_topic"]
