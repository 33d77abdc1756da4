"""Gaps and activity sessions in each taxi's reports, without per-taxi windows.

A taxi's previous report is needed for every report.  A window partitioned by
taxi would put a hot taxi's whole history in one task, so reports are bucketed
into (taxi, hour) chunks instead: within a chunk the previous report comes
from a window over that chunk, and the first report of a chunk takes the last
report of the taxi's previous non-empty chunk from a per-chunk summary (one
row per taxi and active hour).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from statusflow.functions.times import MICROS_PER_HOUR

CHUNK_MICROS = MICROS_PER_HOUR
ROWS_PER_TASK = 500_000


def with_previous_time(events: DataFrame, time_col: str = "publish_time", chunk_us: int = CHUNK_MICROS, tasks: int | None = None) -> DataFrame:
    """Add ``prev_us``: the taxi's previous report time (epoch micros), or null.

    Reports are ordered by time; equal times are adjacent, so their gap is 0.
    Adds ``t_us`` and ``chunk`` as well.  The chunks are dealt to that many
    ``tasks``, if given.
    """
    d = events.withColumn("t_us", F.unix_micros(time_col)).withColumn(
        "chunk", F.floor(F.col("t_us") / F.lit(chunk_us)).cast("long")
    )
    if tasks:
        d = d.repartition(tasks, "taxi_id", "chunk")
    bounds = d.groupBy("taxi_id", "chunk").agg(F.max("t_us").alias("chunk_last"))
    by_chunk = Window.partitionBy("taxi_id").orderBy("chunk")
    bounds = bounds.select("taxi_id", "chunk", F.lag("chunk_last").over(by_chunk).alias("before_chunk"))
    inside = Window.partitionBy("taxi_id", "chunk").orderBy("t_us")
    d = d.withColumn("_lag", F.lag("t_us").over(inside))
    return d.join(bounds, ["taxi_id", "chunk"]).withColumn(
        "prev_us", F.coalesce("_lag", "before_chunk")
    ).drop("_lag", "before_chunk")


def reporting_gaps(events: DataFrame, min_gap_seconds: int = 7200) -> DataFrame:
    """Silences of at least ``min_gap_seconds`` between consecutive reports."""
    d = with_previous_time(events)
    gap = F.col("t_us") - F.col("prev_us")
    return (
        d.where(F.col("prev_us").isNotNull() & (gap >= F.lit(min_gap_seconds * 1_000_000)))
        .select(
            "taxi_id",
            F.timestamp_micros("prev_us").alias("gap_start"),
            F.timestamp_micros("t_us").alias("gap_end"),
            gap.alias("gap_us"),
        )
        .distinct()
    )


def reporting_sessions(events: DataFrame, gap_seconds: int = 1800, rows_per_task: int = ROWS_PER_TASK) -> DataFrame:
    """Activity sessions split by silences of ``gap_seconds`` or more.

    A session starts at a report whose previous report is missing or at least
    ``gap_seconds`` older.  Within each (taxi, hour) chunk, reports are grouped
    into runs that begin at a session start or at the chunk's first report
    (run 0 continues the previous chunk's session, every later run opens one);
    each run's session start is the latest session start at or before it,
    found by a running maximum over the taxi's runs (a few rows per active
    hour), so no task ever holds a taxi's whole history.  ``events`` counts
    distinct message ids; a redelivery shares its original's publish time and
    therefore its run.

    A task sorts its reports twice and keeps their message ids, so it gets about
    ``rows_per_task`` of them, however many there are.  ``events`` is counted
    for that first and should be a stored table.
    """
    gap_us = gap_seconds * 1_000_000
    cores = events.sparkSession.sparkContext.defaultParallelism
    d = with_previous_time(events, tasks=max(cores, -(-events.count() // rows_per_task)))
    starts = F.col("prev_us").isNull() | (F.col("t_us") - F.col("prev_us") >= F.lit(gap_us))
    d = d.withColumn("is_start", starts)
    inside = Window.partitionBy("taxi_id", "chunk").orderBy("t_us", F.col("is_start").desc()).rowsBetween(
        Window.unboundedPreceding, 0
    )
    d = d.withColumn("run", F.sum(F.col("is_start").cast("int")).over(inside))
    runs = d.groupBy("taxi_id", "chunk", "run").agg(
        F.min("t_us").alias("run_first"),
        F.max("t_us").alias("run_last"),
        F.countDistinct("message_id").alias("messages"),
    )
    by_taxi = Window.partitionBy("taxi_id").orderBy("run_first", "chunk", "run").rowsBetween(Window.unboundedPreceding, 0)
    runs = runs.withColumn(
        "session_start_us",
        F.max(F.when(F.col("run") > 0, F.col("run_first"))).over(by_taxi),
    )
    return runs.groupBy("taxi_id", "session_start_us").agg(
        F.max("run_last").alias("last_us"), F.sum("messages").cast("long").alias("events")
    ).select(
        "taxi_id",
        F.timestamp_micros("session_start_us").alias("session_start"),
        F.timestamp_micros(F.col("last_us") + F.lit(gap_us)).alias("session_end"),
        "events",
    )
