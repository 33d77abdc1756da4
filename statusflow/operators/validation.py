"""Validation of raw messages into typed status events and typed rows.

All operators work on the message envelope (``seq``, ``message_id``,
``publish_time``, ``payload`` and optionally ``delivery_attempt``) as a batch
table or a stream.  No payload can fail a job: every failure becomes a reason.

Rows repeating a ``seq`` are replays of one delivery and are identical, so
de-duplication keeps one row per ``seq``; broker redeliveries carry a new
``seq`` and stay separate.  De-duplication runs after the payload has been
reduced to typed columns, so the shuffle carries those rather than the raw
bytes.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statusflow.functions import payload as P
from statusflow.functions.plan_fence import fence
from statusflow.functions.times import epoch_millis, utc_date

log = logging.getLogger(__name__)

EVENT_COLUMNS = ["seq", "message_id", "publish_time", "taxi_id", "taxi_status", "status_time", "reason"]


def distinct_seq(df: DataFrame) -> DataFrame:
    """One row per ``seq``.

    Rows sharing a seq are copies of one delivery, and every column here is
    derived from the row alone, so a plain ``distinct`` keeps one per seq.  It
    plans as a hash aggregate with map-side combining, where keeping an
    arbitrary row per key would need a sort-based aggregate.
    """
    return df.distinct()


def with_validation(messages: DataFrame, payload_col: str = "payload") -> DataFrame:
    """Add ``taxi_id``, ``taxi_status``, ``status_time`` and ``reason`` columns.

    Rejected rows keep null typed columns.
    """
    df = P.add_payload_fields(messages, payload_col)
    ok = F.col("_pf_reason").isNull()
    df = df.withColumns(
        {
            "reason": F.col("_pf_reason"),
            "taxi_id": F.when(ok, F.col("_pf_taxi_id")),
            "taxi_status": F.when(ok, F.col("_pf_taxi_status")),
            "status_time": F.when(ok, F.col("_pf_status_time")),
        }
    )
    return fence(P.drop_payload_fields(df), ["reason", "taxi_id", "taxi_status", "status_time"])


def parse_status_events(messages: DataFrame, dedupe: bool = True) -> DataFrame:
    """Decode and validate every message into a typed status event.

    One row per distinct seq with ``seq, message_id, publish_time, taxi_id,
    taxi_status, status_time, reason``; ``reason`` is the first failure
    (undecodable, malformed_json, missing_field, bad_type, bad_time) or null.
    """
    out = with_validation(messages).select(*EVENT_COLUMNS)
    return distinct_seq(out) if dedupe else out


def valid_events(messages: DataFrame, dedupe: bool = True, columns: list[str] | None = None) -> DataFrame:
    """The valid rows of :func:`parse_status_events`, without the reason column.

    ``columns`` keeps only those columns (and ``seq``) before de-duplication,
    so the shuffle carries no more than the caller needs.
    """
    valid = with_validation(messages).where(F.col("reason").isNull())
    keep = EVENT_COLUMNS[:-1] if columns is None else ["seq"] + [c for c in columns if c != "seq"]
    out = valid.select(*keep)
    return distinct_seq(out) if dedupe else out


def with_typed_row(messages: DataFrame, payload_col: str = "payload") -> DataFrame:
    """Add ``id``, ``status`` and ``typed_reason`` as the windowed load converts them.

    Only ``taxi_id`` and ``taxi_status`` matter; ``status_time`` is ignored.
    """
    df = P.add_payload_fields(messages, payload_col)
    ok = F.col("_pf_typed_reason").isNull()
    df = df.withColumns(
        {
            "typed_reason": F.col("_pf_typed_reason"),
            "id": F.when(ok, F.col("_pf_taxi_id")),
            "status": F.when(ok, F.col("_pf_taxi_status")),
        }
    )
    return fence(P.drop_payload_fields(df), ["typed_reason", "id", "status"])


def typed_taxi_rows(messages: DataFrame, dedupe: bool = True) -> DataFrame:
    """Messages that convert to a typed ``(id, status)`` row: ``seq, publish_time, id, status``."""
    out = with_typed_row(messages).where(F.col("typed_reason").isNull()).select("seq", "publish_time", "id", "status")
    return distinct_seq(out) if dedupe else out


def reject_unconvertible(messages: DataFrame, dedupe: bool = True) -> DataFrame:
    """Messages that do not convert, unchanged, with the first reason.

    Columns ``seq, message_id, publish_time, payload, reason``.  Together with
    :func:`typed_taxi_rows` it holds every distinct seq exactly once.
    """
    out = (
        with_typed_row(messages)
        .where(F.col("typed_reason").isNotNull())
        .select("seq", "message_id", "publish_time", "payload", F.col("typed_reason").alias("reason"))
    )
    return distinct_seq(out) if dedupe else out


def log_rejects(rejects: DataFrame, prefix: str = "rejected message") -> DataFrame:
    """Log a warning for each reject; returns the rows unchanged.

    Meant for ``foreachBatch`` sinks, where each micro-batch's rejects are few;
    the rows are logged on the executors that hold them.
    """

    def warn(rows):
        logger = logging.getLogger("statusflow.rejects")
        for r in rows:
            logger.warning("%s seq=%s reason=%s", prefix, r["seq"], r["reason"])

    rejects.select("seq", "reason").foreachPartition(warn)
    return rejects


def flag_undecodable(messages: DataFrame) -> DataFrame:
    """``seq, payload, undecodable``: true for null or invalid UTF-8 payloads."""
    return distinct_seq(messages.select("seq", "payload", P.is_undecodable("payload").alias("undecodable")))


def classify_bad_marker(messages: DataFrame, marker: str = "bad") -> DataFrame:
    """``seq, has_marker``: the decoded text contains ``marker``; null when undecodable."""
    return distinct_seq(messages.select("seq", P.has_marker("payload", marker).alias("has_marker")))


def status_time_epoch_millis(messages: DataFrame) -> DataFrame:
    """``seq, status_time_text, epoch_millis`` for objects with a string ``status_time``."""
    df = P.add_payload_fields(messages.select("seq", "payload"))
    df = fence(df.select("seq", "_pf_is_object", "_pf_status_time_text", "_pf_status_time"),
               ["_pf_is_object", "_pf_status_time_text", "_pf_status_time"])
    return distinct_seq(
        df.where(F.col("_pf_is_object") & F.col("_pf_status_time_text").isNotNull()).select(
            "seq",
            F.col("_pf_status_time_text").alias("status_time_text"),
            epoch_millis("_pf_status_time").alias("epoch_millis"),
        )
    )


def events_with_date(events: DataFrame) -> DataFrame:
    """Valid events plus ``event_date``, the UTC date of ``status_time``."""
    return events.withColumn("event_date", utc_date("status_time"))
