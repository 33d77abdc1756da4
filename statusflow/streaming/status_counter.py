"""The live status counter as one streaming query.

Each firing folds its micro-batch with the same operator as the batch jobs
(:mod:`statusflow.operators.tracking`), seeded with every taxi's state after
the firing before it, so a taxi with very many reports is cut into chunks and
no task holds them all.  The states are one row per taxi, written as a new
version beside the query's checkpoint at each firing; a retried firing starts
from the same version again and replaces its own.

Replayed deliveries (rows repeating a seq) are dropped.  Files may arrive in any
order: every firing also keeps its events, as typed columns, and a taxi that gets a
report with a lower seq than one already counted is *unsettled* until all its events are
folded again in seq order.  A live counter settles such taxis before it publishes.  A run
over a stored table, whose files have no order to speak of, settles them once, at its end
(:func:`run_live_counter`), so it folds no event more than twice.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from statusflow.functions.metrics import format_metrics
from statusflow.operators import fleet as FL
from statusflow.operators.ordering import broadcast_if_small
from statusflow.operators.tracking import DEFAULT_CHUNK_ROWS, FOLD_SCHEMA, fold_events, from_micros, track_status_micros
from statusflow.streaming.feed_streams import without_replays
from statusflow.streaming.runner import path_exists, read_batch_output, remove_path, run_to_end, start, write_batch_output

log = logging.getLogger(__name__)

STATE_SCHEMA = T.StructType(
    [
        T.StructField("taxi_id", T.LongType()),
        T.StructField("status", T.StringType()),
        T.StructField("since_us", T.LongType()),
        T.StructField("last_seq", T.LongType()),
        T.StructField("events", T.LongType()),
        T.StructField("late_events", T.LongType()),
        T.StructField("unsettled", T.BooleanType()),
    ]
)
EVENT_SCHEMA = T.StructType([f for f in FOLD_SCHEMA.fields if f.name in ("taxi_id", "seq", "publish_us", "event_status", "event_us")])


def read_states(spark: SparkSession, state_dir: str, batch_id: int) -> DataFrame:
    """Every taxi's state after a firing, settled if it has been; none before the first."""
    if batch_id < 0:
        return spark.createDataFrame([], STATE_SCHEMA)
    settled = f"{state_dir}/settled/batch_id={batch_id}"
    path = settled if path_exists(spark, f"{settled}/_SUCCESS") else f"{state_dir}/batch_id={batch_id}"
    return spark.read.schema(STATE_SCHEMA).parquet(path)


def merge_states(states: DataFrame, folded: DataFrame) -> DataFrame:
    """The states after a micro-batch, from those before it and its fold."""
    highest = states.agg(F.max("last_seq")).first()[0]
    late = F.lit(False) if highest is None else F.col("seq") < F.lit(highest)
    moved = folded.groupBy("taxi_id").agg(
        F.max_by(F.struct("status", "since_us"), "seq").alias("state"),
        F.min("seq").alias("first_seq"),
        F.max("seq").alias("last_seq"),
        F.count("*").alias("events"),
        F.count_if(late).alias("late_events"),
    )
    before = states.select(
        "taxi_id",
        F.struct("status", "since_us").alias("state"),
        F.lit(None).cast("long").alias("first_seq"),
        "last_seq",
        "events",
        "late_events",
        "unsettled",
        F.lit(0).alias("version"),
    )
    moved = moved.withColumns({"unsettled": F.lit(False), "version": F.lit(1)})
    counted = F.max(F.when(F.col("version") == 0, F.col("last_seq")))
    merged = before.unionByName(moved).groupBy("taxi_id").agg(
        F.max_by("state", "version").alias("state"),
        F.max("last_seq").alias("last_seq"),
        F.sum("events").alias("events"),
        F.sum("late_events").alias("late_events"),
        (F.bool_or("unsettled") | F.coalesce(F.min("first_seq") < counted, F.lit(False))).alias("unsettled"),
    )
    return merged.select("taxi_id", "state.status", "state.since_us", "last_seq", "events", "late_events", "unsettled")


def settle(
    spark: SparkSession, checkpoint: str, batch_id: int, refresh: bool = False, chunk_rows: int = DEFAULT_CHUNK_ROWS
) -> DataFrame:
    """Fold all events of the unsettled taxis again, in seq order; returns every taxi's state.

    The settled states stand beside those of the firing, which stay as they were, so a run
    that breaks off here starts again from the same point.
    """
    state_dir, event_dir = f"{checkpoint}/taxi_states", f"{checkpoint}/events"
    states = read_states(spark, state_dir, batch_id)
    unsettled = states.where("unsettled").select("taxi_id")
    if unsettled.isEmpty():
        return states
    events = read_batch_output(spark, event_dir, EVENT_SCHEMA).where(F.col("batch_id") <= batch_id).drop("batch_id")
    folded = track_status_micros(events.join(broadcast_if_small(unsettled), "taxi_id", "left_semi"), refresh, chunk_rows=chunk_rows)
    final = folded.groupBy("taxi_id").agg(F.max_by(F.struct("status", "since_us"), "seq").alias("state"))
    right = states.join(final, "taxi_id", "left").select(
        "taxi_id",
        F.when(F.col("unsettled"), F.col("state.status")).otherwise(F.col("status")).alias("status"),
        F.when(F.col("unsettled"), F.col("state.since_us")).otherwise(F.col("since_us")).alias("since_us"),
        "last_seq",
        "events",
        "late_events",
        F.lit(False).alias("unsettled"),
    )
    write_batch_output(right, f"{state_dir}/settled", batch_id)
    return read_states(spark, state_dir, batch_id)


def fleet_totals(states: DataFrame) -> DataFrame:
    """Taxis per status and the events counted so far: one row."""
    return states.agg(
        F.sum("events").alias("events"),
        F.sum("late_events").alias("late_events"),
        *[F.count_if(F.col("status") == s).alias(s) for s in FL.KNOWN_STATUSES],
    )


METRICS_SCHEMA = T.StructType(
    [
        T.StructField("events", T.LongType()),
        T.StructField("late_events", T.LongType()),
        *[T.StructField(s, T.LongType()) for s in FL.KNOWN_STATUSES],
        T.StructField("timestamp", T.StringType()),
        T.StructField("payload", T.BinaryType()),
    ]
)


def publish_metrics(metrics_dir: str, logger: logging.Logger = log):
    """A ``foreachBatch`` function that publishes each firing's totals as one
    JSON metrics message to ``metrics_dir`` and logs it.

    The totals are one row, evaluated once; the same row is logged and
    written, replacing any earlier attempt of the batch.
    """

    def run(totals: DataFrame, batch_id: int) -> None:
        rows = format_metrics(totals.where(F.col("events") > 0), keep=["events", "late_events"]).collect()
        if not rows:
            return
        message = totals.sparkSession.createDataFrame(rows, METRICS_SCHEMA)
        write_batch_output(message, metrics_dir, batch_id)
        for r in rows:
            logger.info("Result: %s", bytes(r["payload"]).decode("utf-8"))

    return run


def start_live_counter(
    events: DataFrame,
    metrics_dir: str,
    checkpoint: str,
    refresh: bool = False,
    available_now: bool = True,
    processing_time: str = "60 seconds",
    chunk_rows: int = DEFAULT_CHUNK_ROWS,
    tracked_dir: str | None = None,
    settle_each: bool = True,
):
    """Start the live counter: totals after each firing go to ``metrics_dir``.

    With ``tracked_dir``, every event's outcome and the state after it, as of its
    arrival, are written there too.  The states of the last two firings are kept, and any
    that an earlier run left.  Without ``settle_each``, totals are provisional until
    :func:`settle` is called.
    """
    state_dir = f"{checkpoint}/taxi_states"
    publish = publish_metrics(metrics_dir)
    written: set[int] = set()

    def fire(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        states = read_states(spark, state_dir, batch_id - 1)
        write_batch_output(fold_events(batch), f"{checkpoint}/events", batch_id)
        rows = spark.read.schema(EVENT_SCHEMA).parquet(f"{checkpoint}/events/batch_id={batch_id}")
        folded = track_status_micros(rows, refresh, states, chunk_rows, materialize=False)
        if tracked_dir:
            write_batch_output(folded, tracked_dir, batch_id)
            folded = spark.read.schema(folded.schema).parquet(f"{tracked_dir}/batch_id={batch_id}")
        write_batch_output(merge_states(states, folded), state_dir, batch_id)
        after = settle(spark, checkpoint, batch_id, refresh, chunk_rows) if settle_each else read_states(spark, state_dir, batch_id)
        publish(fleet_totals(after), batch_id)
        written.add(batch_id)
        if batch_id - 2 in written:
            remove_path(spark, f"{state_dir}/batch_id={batch_id - 2}")
            remove_path(spark, f"{state_dir}/settled/batch_id={batch_id - 2}")
            written.remove(batch_id - 2)

    return start(without_replays(events).writeStream.foreachBatch(fire), checkpoint, available_now, processing_time)


def run_live_counter(events: DataFrame, metrics_dir: str, checkpoint: str, refresh: bool = False) -> None:
    """Count everything present and stop: the last metrics message is exact, whatever order the files were read in."""
    spark = events.sparkSession
    query = run_to_end(start_live_counter(events, metrics_dir, checkpoint, refresh, settle_each=False))
    if query.lastProgress and path_exists(spark, f"{checkpoint}/taxi_states"):
        last = last_firing(spark, f"{checkpoint}/taxi_states")
        publish_metrics(metrics_dir)(fleet_totals(settle(spark, checkpoint, last, refresh)), last)


def last_firing(spark: SparkSession, state_dir: str) -> int:
    """Number of the last firing whose states are complete."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{state_dir}/batch_id=*/_SUCCESS")
    found = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(folder)
    return max(int(f.getPath().getParent().getName().split("=")[1]) for f in found)


def read_tracked(spark: SparkSession, tracked_dir: str) -> DataFrame:
    """The tracked events that the counter wrote, with times as timestamps."""
    return from_micros(spark.read.parquet(tracked_dir))
