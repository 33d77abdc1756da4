"""Publish every taxi's accepted status changes, so that others can follow its current status.

Each firing keeps its valid events, as typed columns, beside the query's checkpoint.
Publishing folds the events that are not yet out, from each taxi's last published
state on, and sends one message per init or change.  States and progress change in
one step after the messages are sent, so a run that breaks off publishes the same
messages again.

A broker delivers in order, so a live query publishes at each firing.  The files of a
stored table may come in any order: a run over one publishes once, at its end.  If a
later run still brings reports with lower seqs than a taxi's published ones, the taxi
is folded again and its changes from the first such report on are sent anew, so that
its last message is right.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from statusflow.functions.times import format_utc
from statusflow.operators.ordering import broadcast_if_small
from statusflow.operators.tracking import DEFAULT_CHUNK_ROWS, fold_events, track_status_micros
from statusflow.sinks.versioned_table import VersionedTable
from statusflow.streaming.endpoints import Endpoint
from statusflow.streaming.runner import path_exists, read_batch_output, run_to_end, start, write_batch_output
from statusflow.streaming.status_counter import EVENT_SCHEMA, last_firing

PUBLISHED_SCHEMA = T.StructType(
    [
        T.StructField("taxi_id", T.LongType()),
        T.StructField("status", T.StringType()),
        T.StructField("since_us", T.LongType()),
        T.StructField("last_seq", T.LongType()),
    ]
)
PROGRESS_SCHEMA = T.StructType([T.StructField("batch_id", T.LongType())])
CHANGE_SCHEMA = T.StructType([T.StructField("seq", T.LongType()), *PUBLISHED_SCHEMA.fields[:3]])
MESSAGE_SCHEMA = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("taxi_id", T.LongType()),
        T.StructField("status", T.StringType()),
        T.StructField("since", T.TimestampType()),
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
    ]
)


def changelog_messages(changes: DataFrame) -> DataFrame:
    """``changes (seq, taxi_id, status, since_us)`` as keyed messages; the value is a report that validation accepts."""
    since = F.timestamp_micros("since_us")
    report = F.struct("taxi_id", F.col("status").alias("taxi_status"), format_utc(since).alias("status_time"))
    return changes.select(
        "seq",
        "taxi_id",
        "status",
        since.alias("since"),
        F.col("taxi_id").cast("string").cast("binary").alias("key"),
        F.to_json(report).cast("binary").alias("value"),
    )


def late_reports(fresh: DataFrame, counted: DataFrame, states: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split what arrived into reports past each taxi's published seq, and ``taxi_id, from_seq`` of taxis with
    earlier ones that were never ``counted``.  Replays of counted reports are dropped."""
    placed = fresh.join(broadcast_if_small(states.select("taxi_id", "last_seq")), "taxi_id", "left")
    behind = F.coalesce(F.col("seq") <= F.col("last_seq"), F.lit(False))
    new = placed.where(behind).join(counted.select("taxi_id", "seq"), ["taxi_id", "seq"], "left_anti")
    return placed.where(~behind).select(*fresh.columns), new.groupBy("taxi_id").agg(F.min("seq").alias("from_seq")).checkpoint()


def publish_changes(spark: SparkSession, checkpoint: str, sink: Endpoint, upto: int, chunk_rows: int = DEFAULT_CHUNK_ROWS) -> None:
    """Publish the accepted changes of all events kept by firings up to ``upto`` that are not out yet."""
    table = VersionedTable(spark, f"{checkpoint}/published")
    progress = table.read("progress", PROGRESS_SCHEMA).first()
    done = progress.batch_id if progress else -1
    if done >= upto:
        return
    events = read_batch_output(spark, f"{checkpoint}/events", EVENT_SCHEMA).where(F.col("batch_id") <= upto)
    counted, fresh = (events.where(part).drop("batch_id") for part in (F.col("batch_id") <= done, F.col("batch_id") > done))
    states = table.read("states", PUBLISHED_SCHEMA)
    rows, seeds, late = fresh, states, None
    if progress:
        rows, late = late_reports(fresh, counted, states)
        if late.isEmpty():
            late = None
        else:
            ids = broadcast_if_small(late)
            again = events.drop("batch_id").join(ids, "taxi_id", "left_semi")
            rows = rows.join(ids, "taxi_id", "left_anti").unionByName(again)
            seeds = states.join(ids, "taxi_id", "left_anti")

    folded = track_status_micros(rows, seed=seeds, chunk_rows=chunk_rows, materialize=late is not None)
    changes = folded.where(F.col("outcome").isin("init", "change"))
    if late is not None:
        changes = changes.join(ids, "taxi_id", "left").where("from_seq is null or seq >= from_seq")
    write_batch_output(changes.select(*CHANGE_SCHEMA.names), f"{checkpoint}/changes", upto)
    changes = spark.read.schema(CHANGE_SCHEMA).parquet(f"{checkpoint}/changes/batch_id={upto}")
    sink.send(changelog_messages(changes), upto)
    table.commit(states=_moved(states, changes, fresh), progress=spark.createDataFrame([(upto,)], PROGRESS_SCHEMA))


def _moved(states: DataFrame, changes: DataFrame, fresh: DataFrame) -> DataFrame:
    """Each taxi's state after its last published change, and the highest seq folded."""
    state, nothing = F.struct("status", "since_us"), F.lit(None).cast("struct<status: string, since_us: bigint>")
    parts = (
        states.select("taxi_id", state.alias("before"), nothing.alias("after"), F.lit(None).cast("long").alias("changed"), "last_seq"),
        changes.select("taxi_id", nothing.alias("before"), state.alias("after"), F.col("seq").alias("changed"), F.col("seq").alias("last_seq")),
        fresh.select("taxi_id", nothing.alias("before"), nothing.alias("after"), F.lit(None).cast("long").alias("changed"), F.col("seq").alias("last_seq")),
    )
    merged = parts[0].unionByName(parts[1]).unionByName(parts[2]).groupBy("taxi_id").agg(
        F.coalesce(F.max_by("after", "changed"), F.max("before")).alias("state"), F.max("last_seq").alias("last_seq")
    )
    return merged.select("taxi_id", "state.status", "state.since_us", "last_seq")


def start_changelog(
    events: DataFrame,
    sink: Endpoint,
    checkpoint: str,
    available_now: bool = False,
    processing_time: str = "10 seconds",
    publish_each: bool = True,
    chunk_rows: int = DEFAULT_CHUNK_ROWS,
):
    """Start publishing the changes in ``events`` (valid events, replays included) to ``sink``.

    Without ``publish_each``, events are only kept until :func:`publish_changes` is called.
    """

    def fire(batch: DataFrame, batch_id: int) -> None:
        write_batch_output(fold_events(batch), f"{checkpoint}/events", batch_id)
        if publish_each:
            publish_changes(batch.sparkSession, checkpoint, sink, batch_id, chunk_rows)

    return start(events.writeStream.foreachBatch(fire), checkpoint, available_now, processing_time)


def run_changelog(events: DataFrame, sink: Endpoint, checkpoint: str) -> None:
    """Publish the changes in everything present, whatever order its files are read in, and stop."""
    run_to_end(start_changelog(events, sink, checkpoint, available_now=True, publish_each=False))
    if path_exists(events.sparkSession, f"{checkpoint}/events"):
        publish_changes(events.sparkSession, checkpoint, sink, last_firing(events.sparkSession, f"{checkpoint}/events"))
