"""Sources: the message envelope and the saved tables, as files or streams."""

from statusflow.sources.tables import (
    ENVELOPE_SCHEMA,
    MESSAGE_SCHEMA,
    DEAD_LETTER_SCHEMA,
    TAXI_STATE_SCHEMA,
    TAXI_LOGS_SCHEMA,
    read_messages,
    read_dead_letters,
    read_taxi_state,
    read_taxi_logs,
    read_message_stream,
    read_stream,
    table_path,
    from_broker,
    to_broker,
)

__all__ = [
    "ENVELOPE_SCHEMA",
    "MESSAGE_SCHEMA",
    "DEAD_LETTER_SCHEMA",
    "TAXI_STATE_SCHEMA",
    "TAXI_LOGS_SCHEMA",
    "read_messages",
    "read_dead_letters",
    "read_taxi_state",
    "read_taxi_logs",
    "read_message_stream",
    "read_stream",
    "table_path",
    "from_broker",
    "to_broker",
]
