"""Jobs that run as Structured Streaming queries over the subscription.

Each job starts its query on the feed with a fresh checkpoint under the
session's shared folder, processes everything available, and returns what its
sinks hold, read back.  The same ``start_*`` functions run continuously with a
processing-time trigger in production.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from statusflow.functions.times import utc_date
from statusflow.operators import routing as R
from statusflow.operators import sessions as SE
from statusflow.operators import sketches as SK
from statusflow.operators import validation as V
from statusflow.operators import windows as W
from statusflow.plans import windows as WJ
from statusflow.session import configure, work_path
from statusflow.sinks.versioned_table import VersionedTable
from statusflow.sources import ENVELOPE_SCHEMA, MESSAGE_SCHEMA, read_message_stream, read_messages, table_path
from statusflow.streaming import changelog as CL
from statusflow.streaming import feed_streams as FS
from statusflow.streaming import status_counter as SC
from statusflow.streaming.compaction import CompactedEvents
from statusflow.streaming.endpoints import Endpoint
from statusflow.streaming.runner import path_exists, read_batch_output, run_to_end, start, write_batch_output


def _live_counts(spark: SparkSession, table_dir: str, refresh: bool, name: str) -> DataFrame:
    configure(spark)
    work = work_path(spark, name)
    events = V.valid_events(read_message_stream(spark, table_dir), dedupe=False)
    SC.run_live_counter(events, f"{work}/metrics", f"{work}/checkpoint", refresh)
    metrics = read_batch_output(spark, f"{work}/metrics", SC.METRICS_SCHEMA)
    last = Window.orderBy(F.desc("batch_id"))
    return (
        metrics.withColumn("_r", F.row_number().over(last))
        .where(F.col("_r") == 1)
        .select("busy", "available", "idle")
    )


def live_status_counts(spark: SparkSession, table_dir: str) -> DataFrame:
    """Fleet counts from the streaming counter after the whole feed."""
    return _live_counts(spark, table_dir, False, "live_status_counts")


def live_status_counts_refresh(spark: SparkSession, table_dir: str) -> DataFrame:
    """The streaming counter where a newer same-status report moves the stored time."""
    return _live_counts(spark, table_dir, True, "live_status_counts_refresh")


def publish_status_changelog(spark: SparkSession, table_dir: str) -> DataFrame:
    """Every accepted status change as published, keyed by taxi, for services that follow the fleet."""
    work = work_path(configure(spark), "status_changelog")
    return publish_changelog(spark, Endpoint(table_path(table_dir, "status_messages")), Endpoint(f"{work}/topic"), f"{work}/checkpoint")


def publish_changelog(spark: SparkSession, source: Endpoint, sink: Endpoint, checkpoint: str) -> DataFrame:
    """Publish the changes in all that ``source`` holds to the folder of ``sink``, and read that back."""
    CL.run_changelog(V.valid_events(source.read_stream(spark), dedupe=False), sink, checkpoint)
    return read_batch_output(spark, sink.location, CL.MESSAGE_SCHEMA).drop("batch_id")


EVENT_SCHEMA = T.StructType(
    [
        T.StructField("taxi_id", T.LongType()),
        T.StructField("taxi_status", T.StringType()),
        T.StructField("message_id", T.StringType()),
        T.StructField("publish_time", T.TimestampType()),
    ]
)
DELIVERY_SCHEMA = T.StructType(list(MESSAGE_SCHEMA.fields) + [T.StructField("deliveries", T.LongType())])
LANDED_SCHEMA = T.StructType([*DELIVERY_SCHEMA.fields, T.StructField("publish_date", T.DateType())])


def _streamed_events(spark: SparkSession, table_dir: str, name: str) -> DataFrame:
    """The valid events of the whole feed, each micro-batch written as it was read.

    Files may hold any publish times in any order, so no watermark closes a
    window before the last file is read.  Replays and redeliveries are kept:
    for operators that count distinct messages and taxis.
    """
    configure(spark)
    work = work_path(spark, name)
    events = V.valid_events(read_message_stream(spark, table_dir), dedupe=False).select(*EVENT_SCHEMA.names)
    run_to_end(start(events.writeStream.foreachBatch(lambda b, i: write_batch_output(b, f"{work}/events", i)), f"{work}/checkpoint"))
    return read_batch_output(spark, f"{work}/events", EVENT_SCHEMA).drop("batch_id")


def _routed(spark: SparkSession, table_dir: str, name: str) -> tuple[str, DataFrame]:
    configure(spark)
    work = work_path(spark, name)
    run_to_end(
        FS.start_dead_letter_router(
            read_message_stream(spark, table_dir), f"{work}/good", f"{work}/dead_letters", f"{work}/checkpoint"
        )
    )
    envelope = T.StructType(list(ENVELOPE_SCHEMA.fields) + [T.StructField("route", T.StringType())])
    good = read_batch_output(spark, f"{work}/good", envelope)
    bad = read_batch_output(spark, f"{work}/dead_letters", envelope)
    return work, good.unionByName(bad).drop("batch_id")


def dead_letter_routing(spark: SparkSession, table_dir: str) -> DataFrame:
    """Every message with its route, read back from the good and dead-letter outputs."""
    _, routed = _routed(spark, table_dir, "dead_letter_routing")
    return V.distinct_seq(routed.select("seq", "message_id", "publish_time", "payload", "route"))


def publish_messages(spark: SparkSession, table_dir: str) -> DataFrame:
    """The dead-letter topic read back after routing: ``seq, payload``."""
    _, routed = _routed(spark, table_dir, "publish_messages")
    return routed.where(F.col("route") == R.BAD).select("seq", "payload")


def log_tap(spark: SparkSession, table_dir: str) -> DataFrame:
    """The log lines written beside the dead-letter sink."""
    _, routed = _routed(spark, table_dir, "log_tap")
    return R.log_lines(routed.where(F.col("route") == R.BAD))


def read_messages_stream(spark: SparkSession, table_dir: str) -> DataFrame:
    """The subscription copied through a stream: the envelope, every row kept."""
    configure(spark)
    work = work_path(spark, "read_messages")
    env = read_message_stream(spark, table_dir).select("seq", "message_id", "publish_time", "payload")
    run_to_end(start(env.writeStream.foreachBatch(lambda b, i: write_batch_output(b, f"{work}/out", i)), f"{work}/checkpoint"))
    return read_batch_output(spark, f"{work}/out", ENVELOPE_SCHEMA).drop("batch_id")


def land_raw_messages(spark: SparkSession, table_dir: str) -> DataFrame:
    """The raw table as written: one row per message id, partitioned by publish date."""
    return continue_landing(spark, table_dir, work_path(configure(spark), "land_raw_messages"))


def landed_table(spark: SparkSession, landing_dir: str) -> VersionedTable:
    """The raw table ``messages`` that :func:`continue_landing` keeps."""
    return VersionedTable(spark, f"{landing_dir}/table", {"messages": ["publish_date"]})


def continue_landing(spark: SparkSession, table_dir: str, landing_dir: str) -> DataFrame:
    """Land what is new in the feed and return the whole raw table as read back.

    Each micro-batch lands its first deliveries.  Once the whole feed is read, all of
    them are merged into a new version of the table, so files may come in any order.
    """
    deliveries = FS.without_replays(read_message_stream(spark, table_dir)).withColumn("deliveries", F.lit(1).cast("long"))

    def land(batch: DataFrame, batch_id: int) -> None:
        write_batch_output(WJ.merge_deliveries(batch), f"{landing_dir}/raw", batch_id)

    run_to_end(start(deliveries.writeStream.foreachBatch(land), f"{landing_dir}/checkpoint"))
    table = landed_table(spark, landing_dir)
    merged = WJ.merge_deliveries(read_batch_output(spark, f"{landing_dir}/raw", DELIVERY_SCHEMA))
    table.commit(messages=merged.withColumn("publish_date", utc_date("publish_time")))
    return table.read("messages", LANDED_SCHEMA).select("message_id", "seq", "publish_time", "delivery_attempt", "payload", "deliveries")


def write_status_events_table(spark: SparkSession, table_dir: str) -> DataFrame:
    """The events table written by the stream, read back (rejects are quarantined)."""
    configure(spark)
    work = work_path(spark, "write_status_events_table")
    run_to_end(
        FS.start_events_table(read_message_stream(spark, table_dir), f"{work}/events", f"{work}/quarantine", f"{work}/checkpoint")
    )
    cols = ["seq", "message_id", "publish_time", "taxi_id", "taxi_status", "status_time", "event_date"]
    if not path_exists(spark, f"{work}/events"):
        return V.events_with_date(V.valid_events(read_messages(spark, table_dir))).select(*cols).limit(0)
    return V.distinct_seq(spark.read.parquet(f"{work}/events").select(*cols))


def compact_events_table(spark: SparkSession, table_dir: str) -> DataFrame:
    """Merge the files of the streamed events table: rows and files before and after, per event date."""
    work = work_path(configure(spark), "compact_events_table")
    stream = read_message_stream(spark, table_dir)
    run_to_end(FS.start_events_table(stream, f"{work}/events", f"{work}/quarantine", f"{work}/checkpoint"))
    return CompactedEvents(spark, f"{work}/events", f"{work}/merged").compact(f"{work}/checkpoint")


def feed_delivery_audit(spark: SparkSession, table_dir: str) -> DataFrame:
    """What became of every message, hour by hour, counted in the outputs of one stream over the feed."""
    configure(spark)
    work = work_path(spark, "feed_delivery_audit")
    run_to_end(FS.start_delivery(read_message_stream(spark, table_dir), work, f"{work}/checkpoint"))
    return FS.audit_delivery(read_messages(spark, table_dir), read_delivery(spark, work))


def read_delivery(spark: SparkSession, out_dir: str) -> dict[str, DataFrame]:
    """``seq, publish_time`` of the rows in each output of :func:`~statusflow.streaming.feed_streams.start_delivery`."""
    folders = {"events": "events", "quarantined": "quarantine", "good": "good", "dead_lettered": "dead_letters"}
    schema = T.StructType([f for f in ENVELOPE_SCHEMA.fields if f.name in ("seq", "publish_time")])
    return {name: read_batch_output(spark, f"{out_dir}/{folder}", schema) for name, folder in folders.items()}


def per_minute_status_messages(spark: SparkSession, table_dir: str) -> DataFrame:
    """Per minute and status: distinct messages and taxis of the streamed feed."""
    return W.per_minute_status_messages(_streamed_events(spark, table_dir, "per_minute_status_messages"))


def approx_distinct_taxis_hourly(spark: SparkSession, table_dir: str) -> DataFrame:
    """Approximate distinct taxis per hour of the streamed feed."""
    return SK.approx_distinct_per_hour(_streamed_events(spark, table_dir, "approx_distinct_taxis_hourly"))


def reporting_sessions(spark: SparkSession, table_dir: str) -> DataFrame:
    """Reporting sessions per taxi of the streamed feed."""
    return SE.reporting_sessions(_streamed_events(spark, table_dir, "reporting_sessions"))


# Reference SQL (DuckDB, tables as views under their names) for the jobs above
# whose result plain SQL can state; the tests compare them.

READ_MESSAGES_SQL = "SELECT seq, message_id, publish_time, payload FROM status_messages"

LAND_RAW_MESSAGES_SQL = """
WITH d AS (SELECT DISTINCT * FROM status_messages),
r AS (SELECT *, row_number() OVER (PARTITION BY message_id ORDER BY seq) AS rn,
             count(*) OVER (PARTITION BY message_id) AS deliveries FROM d)
SELECT message_id, seq, publish_time, delivery_attempt, payload, deliveries FROM r WHERE rn = 1
"""

_BAD_ROUTE = "(payload IS NULL OR try(decode(payload)) IS NULL OR coalesce(contains(try(decode(payload)), 'bad'), false))"

DEAD_LETTER_ROUTING_SQL = f"""
SELECT DISTINCT seq, message_id, publish_time, payload,
       CASE WHEN {_BAD_ROUTE} THEN 'bad_message' ELSE 'good_message' END AS route
FROM status_messages
"""

PUBLISH_MESSAGES_SQL = f"SELECT DISTINCT seq, payload FROM status_messages WHERE {_BAD_ROUTE}"
