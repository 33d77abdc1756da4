"""Stateless and windowed streaming jobs over the subscription.

Outputs are written per micro-batch into ``<folder>/batch_id=<id>`` and
replaced when a batch is retried, so a restart from the checkpoint neither
loses nor repeats rows.  Replayed deliveries (same seq, identical rows) are
dropped by a watermarked de-duplication on ``(seq, publish_time)``.
"""

from __future__ import annotations

import functools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statusflow.functions.times import MICROS_PER_HOUR, floor_to, utc_date
from statusflow.operators import routing as R
from statusflow.operators import validation as V
from statusflow.streaming.runner import start, write_batch_output

DEFAULT_DELAY = "10 minutes"
LANDING_DELAY_SECONDS = 3600
MINUTE_DELAY_SECONDS = 60
HOURLY_DELAY_SECONDS = 600
SESSION_GAP_SECONDS = 1800
SESSION_DELAY_SECONDS = 1800


def without_replays(stream: DataFrame, delay: str | None = None) -> DataFrame:
    """Drop replayed deliveries (rows repeating a seq).

    Without a ``delay`` no other row is dropped, however late: the state store
    remembers every seq, so long feeds want a disk-based one (RocksDB).  With a
    ``delay``, for windowed jobs, rows later than the watermark are dropped.
    """
    if delay is None:
        return stream.dropDuplicates(["seq"])
    return stream.withWatermark("publish_time", delay).dropDuplicates(["seq", "publish_time"])


def write_routes(routed: DataFrame, batch_id: int, good_dir: str, dead_dir: str, prefix: str = "Result: ") -> None:
    """Write one micro-batch's good and bad messages unchanged, and log the bad ones."""
    bad = routed.where(F.col("route") == R.BAD)
    write_batch_output(bad, dead_dir, batch_id)
    write_batch_output(routed.where(F.col("route") == R.GOOD), good_dir, batch_id)
    R.log_rows(R.log_lines(bad, prefix))


def write_events(checked: DataFrame, batch_id: int, events_dir: str, quarantine_dir: str) -> None:
    """Write one micro-batch's valid events by event date, and its rejects with payload and reason."""
    valid = V.events_with_date(checked.where(F.col("reason").isNull())).select(
        "seq", "message_id", "publish_time", "taxi_id", "taxi_status", "status_time", "event_date"
    )
    write_batch_output(valid, events_dir, batch_id, partition_by=["event_date"])
    rejects = checked.where(F.col("reason").isNotNull()).select("seq", "message_id", "publish_time", "payload", "reason")
    write_batch_output(rejects, quarantine_dir, batch_id)


def start_delivery(stream: DataFrame, out_dir: str, checkpoint: str, marker: str = "bad", available_now: bool = True):
    """Read the subscription once and write ``events``, ``quarantine``, ``good`` and ``dead_letters`` under ``out_dir``."""
    messages = without_replays(stream).select("seq", "message_id", "publish_time", "payload")
    checked = R.route_messages(V.with_validation(messages), marker)

    def sink(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            write_events(batch, batch_id, f"{out_dir}/events", f"{out_dir}/quarantine")
            routed = batch.select("seq", "message_id", "publish_time", "payload", "route")
            write_routes(routed, batch_id, f"{out_dir}/good", f"{out_dir}/dead_letters")
        finally:
            batch.unpersist()

    return start(checked.writeStream.foreachBatch(sink), checkpoint, available_now, "1 minute")


def audit_delivery(messages: DataFrame, outputs: dict[str, DataFrame]) -> DataFrame:
    """Account for every message, per UTC hour of publish time, in the outputs ``events``, ``quarantined``, ``good``
    and ``dead_lettered``: rows found in each, messages lost by a pair of outputs, and messages found twice in one."""
    names = ["messages", "events", "quarantined", "good", "dead_lettered"]
    tables = [messages, *(outputs[n] for n in names[1:])]
    marked = [t.select("seq", "publish_time", *[F.lit(int(n == m)).alias(m) for m in names]) for n, t in zip(names, tables)]
    per_seq = functools.reduce(DataFrame.unionByName, marked).groupBy("seq", floor_to("publish_time", MICROS_PER_HOUR).alias("hour_start")).agg(
        *[F.sum(n).alias(n) for n in names]
    )
    checked, routed = F.col("events") + F.col("quarantined"), F.col("good") + F.col("dead_lettered")
    return per_seq.groupBy("hour_start").agg(
        F.count_if(F.col("messages") > 0).alias("messages"),
        *[F.sum(n).alias(n) for n in names[1:]],
        F.count_if((F.col("messages") > 0) & (F.least(checked, routed) == 0)).alias("lost"),
        F.count_if(F.greatest(checked, routed) > 1).alias("repeated"),
    )


def start_dead_letter_router(
    stream: DataFrame,
    good_dir: str,
    dead_dir: str,
    checkpoint: str,
    marker: str = "bad",
    prefix: str = "Result: ",
    available_now: bool = True,
):
    """Route each message once; bad ones go unchanged to ``dead_dir`` and are
    logged, good ones to ``good_dir``."""
    routed = R.route_messages(
        without_replays(stream).select("seq", "message_id", "publish_time", "payload"), marker
    )

    def sink(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            write_routes(batch, batch_id, good_dir, dead_dir, prefix)
        finally:
            batch.unpersist()

    return start(routed.writeStream.foreachBatch(sink), checkpoint, available_now, "10 seconds")


def start_raw_landing(
    stream: DataFrame, table_dir: str, checkpoint: str, delay: str = f"{LANDING_DELAY_SECONDS} seconds", available_now: bool = True
):
    """Land one row per message id, its lowest-seq delivery plus the number of
    deliveries, partitioned by publish date.

    Redeliveries share the original's publish time, so grouping by
    ``(message_id, publish_time)`` under a watermark closes each message once
    the feed has moved ``delay`` past it.
    """
    firsts = (
        without_replays(stream, delay)
        .groupBy("message_id", "publish_time")
        .agg(
            F.min_by(F.struct("seq", "delivery_attempt", "payload"), "seq").alias("first"),
            F.count("*").alias("deliveries"),
        )
        .select(
            "message_id",
            F.col("first.seq").alias("seq"),
            "publish_time",
            F.col("first.delivery_attempt").alias("delivery_attempt"),
            F.col("first.payload").alias("payload"),
            "deliveries",
            utc_date("publish_time").alias("publish_date"),
        )
    )

    def sink(batch: DataFrame, batch_id: int) -> None:
        write_batch_output(batch, table_dir, batch_id, partition_by=["publish_date"])

    return start(firsts.writeStream.outputMode("append").foreachBatch(sink), checkpoint, available_now, "1 minute")


def start_events_table(stream: DataFrame, events_dir: str, quarantine_dir: str, checkpoint: str, available_now: bool = True):
    """Write valid typed events partitioned by event date, and rejects with
    their payload and reason to a quarantine table."""
    checked = V.with_validation(without_replays(stream).select("seq", "message_id", "publish_time", "payload"))

    def sink(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            write_events(batch, batch_id, events_dir, quarantine_dir)
        finally:
            batch.unpersist()

    return start(checked.writeStream.foreachBatch(sink), checkpoint, available_now, "1 minute")


def start_per_minute_counts(
    stream: DataFrame, out_dir: str, checkpoint: str, delay: str = f"{MINUTE_DELAY_SECONDS} seconds", available_now: bool = True
):
    """Per 1-minute window and status: distinct messages and taxis, each window
    emitted once when the watermark passes its end.

    Streaming aggregations have no exact distinct count, so rows are first
    reduced to one per (window, status, message) and per (window, status,
    taxi) by watermarked de-duplication, then counted.
    """
    events = V.valid_events(stream.withWatermark("publish_time", delay), dedupe=False).withColumn(
        "w", F.window("publish_time", "1 minute")
    )
    messages = events.dropDuplicates(["w", "taxi_status", "message_id"]).groupBy("w", "taxi_status").agg(
        F.count("*").alias("messages")
    )
    taxis = events.dropDuplicates(["w", "taxi_status", "taxi_id"]).groupBy("w", "taxi_status").agg(
        F.count("*").alias("taxis")
    )

    def sink(batch: DataFrame, batch_id: int) -> None:
        write_batch_output(batch.select(F.col("w.start").alias("window_start"), "taxi_status", "messages"), f"{out_dir}/messages", batch_id)

    def sink_taxis(batch: DataFrame, batch_id: int) -> None:
        write_batch_output(batch.select(F.col("w.start").alias("window_start"), "taxi_status", "taxis"), f"{out_dir}/taxis", batch_id)

    q1 = start(messages.writeStream.outputMode("append").foreachBatch(sink), f"{checkpoint}/messages", available_now, "1 minute")
    q2 = start(taxis.writeStream.outputMode("append").foreachBatch(sink_taxis), f"{checkpoint}/taxis", available_now, "1 minute")
    return q1, q2


def start_hourly_distinct(
    stream: DataFrame, out_dir: str, checkpoint: str, delay: str = f"{HOURLY_DELAY_SECONDS} seconds", available_now: bool = True
):
    """Per UTC hour: approximate distinct taxis (HyperLogLog++) and exact
    distinct message ids, emitted once per hour when it closes."""
    events = V.valid_events(stream.withWatermark("publish_time", delay), dedupe=False)
    per_message = events.dropDuplicates(["message_id", "publish_time"]).withColumn(
        "hour", F.window("publish_time", "1 hour")
    )
    hourly = per_message.groupBy("hour").agg(
        F.approx_count_distinct("taxi_id", 0.01).alias("taxis_estimate"), F.count("*").alias("reports")
    )

    def sink(batch: DataFrame, batch_id: int) -> None:
        write_batch_output(batch.select(F.col("hour.start").alias("hour_start"), "taxis_estimate", "reports"), out_dir, batch_id)

    return start(hourly.writeStream.outputMode("append").foreachBatch(sink), checkpoint, available_now, "1 minute")


def start_reporting_sessions(
    stream: DataFrame,
    out_dir: str,
    checkpoint: str,
    gap_seconds: int = SESSION_GAP_SECONDS,
    delay: str = f"{SESSION_DELAY_SECONDS} seconds",
    available_now: bool = True,
):
    """Activity sessions per taxi (``session_window``), each emitted once it
    closes; events counts distinct message ids (a redelivery shares its
    original's publish time and is dropped as a duplicate).  Reports a whole gap
    apart start a new session, so the window's gap is a microsecond shorter."""
    events = V.valid_events(stream.withWatermark("publish_time", delay), dedupe=False)
    unique = events.dropDuplicates(["message_id", "publish_time"])
    sessions = unique.groupBy("taxi_id", F.session_window("publish_time", f"{gap_seconds * 1_000_000 - 1} microseconds").alias("s")).agg(F.count("*").alias("events"))

    def sink(batch: DataFrame, batch_id: int) -> None:
        write_batch_output(
            batch.select("taxi_id", F.col("s.start").alias("session_start"), (F.col("s.end") + F.expr("interval 1 microsecond")).alias("session_end"), "events"),
            out_dir,
            batch_id,
        )

    return start(sessions.writeStream.outputMode("append").foreachBatch(sink), checkpoint, available_now, "1 minute")
