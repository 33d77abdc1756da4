"""Per-taxi status tracking on batch tables (see :mod:`fold_kernels` for the rules).

Plan, for events of any size and any skew:

1. Per-taxi event counts and seq ranges (a hash aggregate with map-side
   combining; the hottest taxi collapses to one row per task before the
   shuffle).
2. Taxis with more than ``chunk_rows`` events are *hot*.  Their number is at
   most the row count divided by ``chunk_rows``; the list is broadcast only when
   that count is within ``broadcast_limit``, otherwise joined by a shuffle that
   adaptive execution may split.  A hot taxi's events are counted per block of
   ``SEQ_BLOCK`` seq values and cut, at block boundaries, into chunks of about
   ``chunk_rows`` consecutive events; every other taxi is one chunk.
3. Hot chunks are summarised in parallel as step functions from incoming to
   outgoing state.  Groups of ``FAN`` consecutive chunks are composed in
   parallel, the group functions chained per taxi from its seed, and each
   group then chains its own chunks, giving every chunk its incoming state.
4. Every chunk replays its events from its exact incoming state: one hash
   exchange on (taxi, chunk), a sort within partitions, and a vectorised
   pandas pass per partition (incoming states travel as marker rows).

No Python worker holds more than one Arrow batch of events or about ``FAN`` chunk
summaries, no task sorts more than about ``chunk_rows`` events of a taxi, and
nothing passes through the driver except the number of hot taxis.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from statusflow.operators import fold_kernels as K
from statusflow.operators.ordering import broadcast_if_small

DEFAULT_CHUNK_ROWS = 500_000
BROADCAST_LIMIT = 200_000
# Chunks composed together before the per-taxi pass, so that pass handles at
# most (chunks / FAN) composed summaries of a hot taxi.
FAN = 256
# Hot taxis are counted per block of this many seq values; a chunk then holds
# at most ``chunk_rows`` events plus one block's worth.
SEQ_BLOCK = 1 << 20

_EVENT_COLS = ["taxi_id", "seq", "publish_us", "event_status", "event_us"]

FOLD_SCHEMA = T.StructType(
    [
        T.StructField("taxi_id", T.LongType()),
        T.StructField("seq", T.LongType()),
        T.StructField("publish_us", T.LongType()),
        T.StructField("event_status", T.StringType()),
        T.StructField("event_us", T.LongType()),
        T.StructField("outcome", T.StringType()),
        T.StructField("prev_status", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("since_us", T.LongType()),
    ]
)

SUMMARY_SCHEMA = T.StructType(
    [
        T.StructField("taxi_id", T.LongType()),
        T.StructField("chunk", T.LongType()),
        T.StructField("kind", T.IntegerType()),
        T.StructField("cls_status", T.StringType()),
        T.StructField("threshold_us", T.LongType()),
        T.StructField("out_status", T.StringType()),
        T.StructField("out_us", T.LongType()),
    ]
)

INCOMING_SCHEMA = T.StructType(
    [
        T.StructField("taxi_id", T.LongType()),
        T.StructField("chunk", T.LongType()),
        T.StructField("has_state", T.BooleanType()),
        T.StructField("in_status", T.StringType()),
        T.StructField("in_us", T.LongType()),
    ]
)

SEED_SCHEMA = T.StructType(
    [
        T.StructField("taxi_id", T.LongType()),
        T.StructField("status", T.StringType()),
        T.StructField("since_us", T.LongType()),
    ]
)

TRACK_COLUMNS = [
    "taxi_id",
    "seq",
    "publish_time",
    "event_status",
    "event_time",
    "outcome",
    "prev_status",
    "status",
    "since",
]


def _compose_group(summaries: pd.DataFrame) -> pd.DataFrame:
    return K.summary_frame(summaries["taxi_id"].iloc[0], summaries["group"].iloc[0], K.compose_chunk_summaries(summaries))


def _compose_from_incoming(summaries: pd.DataFrame, incoming: pd.DataFrame) -> pd.DataFrame:
    if summaries.empty:
        return pd.DataFrame({f.name: [] for f in INCOMING_SCHEMA.fields})
    seed = pd.DataFrame({"status": [], "since_us": []})
    if not incoming.empty and bool(incoming["has_state"].iloc[0]):
        seed = pd.DataFrame({"status": [incoming["in_status"].iloc[0]], "since_us": [int(incoming["in_us"].iloc[0])]})
    return _compose(summaries.drop(columns=["group"]), seed)


def _compose(summaries: pd.DataFrame, seed: pd.DataFrame) -> pd.DataFrame:
    if summaries.empty:
        return pd.DataFrame({f.name: [] for f in INCOMING_SCHEMA.fields})
    seed_status, seed_since = None, None
    if not seed.empty:
        seed_status, seed_since = seed["status"].iloc[0], int(seed["since_us"].iloc[0])
    rows = K.compose_chunks(summaries, seed_status, seed_since)
    out = pd.DataFrame(rows, columns=["chunk", "has_state", "in_status", "in_us"])
    out.insert(0, "taxi_id", int(summaries["taxi_id"].iloc[0]))
    out["in_us"] = out["in_us"].astype("Int64")
    return out


def incoming_states(summaries: DataFrame, seeds: DataFrame, fan: int = FAN) -> DataFrame:
    """Incoming state of every chunk of the summarised (hot) taxis.

    Chunks are composed in groups of ``fan`` consecutive chunks (in parallel),
    the group functions are chained per taxi from its seed to give each
    group's incoming state, and each group then chains its own chunks from
    there.  No task handles more than about ``fan`` chunk summaries, or the
    taxi's chunk count divided by ``fan`` group summaries.
    """
    grouped = summaries.withColumn("group", F.floor(F.col("chunk") / F.lit(fan)).cast("long")).checkpoint(eager=True)
    group_functions = grouped.groupBy("taxi_id", "group").applyInPandas(_compose_group, SUMMARY_SCHEMA)
    group_incoming = group_functions.groupBy("taxi_id").cogroup(seeds.groupBy("taxi_id")).applyInPandas(
        _compose, INCOMING_SCHEMA
    )
    return (
        grouped.groupBy("taxi_id", "group")
        .cogroup(group_incoming.withColumnRenamed("chunk", "group").groupBy("taxi_id", "group"))
        .applyInPandas(_compose_from_incoming, INCOMING_SCHEMA)
    )


def fold_events(events: DataFrame) -> DataFrame:
    """Project valid events to the fold's input columns (times as epoch micros)."""
    return events.select(
        "taxi_id",
        "seq",
        F.unix_micros("publish_time").alias("publish_us"),
        F.col("taxi_status").alias("event_status"),
        F.unix_micros("status_time").alias("event_us"),
    )


def seed_from_state(state: DataFrame) -> DataFrame:
    """Seed rows ``taxi_id, status, since_us`` from a table with ``taxi_id, status, since``."""
    return state.where(F.col("since").isNotNull()).select(
        "taxi_id", "status", F.unix_micros("since").alias("since_us")
    )


def track_status_micros(
    events: DataFrame,
    refresh: bool = False,
    seed: DataFrame | None = None,
    chunk_rows: int = DEFAULT_CHUNK_ROWS,
    broadcast_limit: int = BROADCAST_LIMIT,
    materialize: bool = True,
    fan: int = FAN,
    seq_block: int = SEQ_BLOCK,
) -> DataFrame:
    """The fold over projected events (:func:`fold_events`); times stay in micros.

    ``seed`` (``taxi_id, status, since_us``) gives taxis a starting state.
    ``materialize`` checkpoints the projected events to the shared checkpoint
    folder first, so the parse runs once and the later stages reread compact
    columns; it also cuts lineage for recovery.
    """
    spark = events.sparkSession
    ev = events.select(*_EVENT_COLS)
    if materialize:
        ev = ev.checkpoint(eager=True)
    if seed is None:
        seed = spark.createDataFrame([], SEED_SCHEMA)
    seed = seed.select("taxi_id", "status", "since_us")

    stats = ev.groupBy("taxi_id").agg(F.count("*").alias("n"))
    hot = stats.where(F.col("n") > F.lit(chunk_rows)).select("taxi_id")
    n_hot = hot.count()

    if n_hot == 0:
        chunked = ev.withColumn("chunk", F.lit(0).cast("long"))
        incoming = seed.select(
            "taxi_id",
            F.lit(0).cast("long").alias("chunk"),
            F.lit(True).alias("has_state"),
            F.col("status").alias("in_status"),
            F.col("since_us").alias("in_us"),
        )
    else:
        hot_ids = F.broadcast(hot) if n_hot <= broadcast_limit else hot
        block = F.floor(F.col("seq") / F.lit(seq_block)).cast("long")
        # Chunk ids by event counts: a running sum of a hot taxi's events per
        # seq block (a window over at most one row per block of the taxi).
        counts = ev.join(hot_ids, "taxi_id", "left_semi").groupBy("taxi_id", block.alias("blk")).agg(
            F.count("*").alias("c")
        )
        before = Window.partitionBy("taxi_id").orderBy("blk").rowsBetween(Window.unboundedPreceding, -1)
        blocks = counts.select(
            "taxi_id", "blk", F.floor(F.coalesce(F.sum("c").over(before), F.lit(0)) / F.lit(chunk_rows)).cast("long").alias("hot_chunk")
        ).checkpoint(eager=True)
        chunked = (
            ev.withColumn("blk", block)
            .join(broadcast_if_small(blocks, broadcast_limit), ["taxi_id", "blk"], "left")
            .select(*_EVENT_COLS, F.coalesce("hot_chunk", F.lit(0).cast("long")).alias("chunk"), F.col("hot_chunk").isNotNull().alias("hot"))
        )
        in_order = chunked.where("hot").drop("hot").repartition("taxi_id", "chunk").sortWithinPartitions("taxi_id", "chunk", "seq")

        def summarise(batches):
            yield from K.summarise_sorted_batches(batches, refresh)

        summaries = in_order.mapInPandas(summarise, SUMMARY_SCHEMA)
        hot_incoming = incoming_states(summaries, seed.join(hot_ids, "taxi_id", "left_semi"), fan)
        cold_incoming = seed.join(hot_ids, "taxi_id", "left_anti").select(
            "taxi_id",
            F.lit(0).cast("long").alias("chunk"),
            F.lit(True).alias("has_state"),
            F.col("status").alias("in_status"),
            F.col("since_us").alias("in_us"),
        )
        incoming = hot_incoming.unionByName(cold_incoming)
        chunked = chunked.drop("hot")

    return replay_sorted(chunked, incoming, refresh)


def replay_sorted(chunked: DataFrame, incoming: DataFrame, refresh: bool) -> DataFrame:
    """Replay every (taxi, chunk) from its incoming state, vectorised per partition.

    Incoming states travel as marker rows (``kind`` 0) in the same shuffle as
    the events, sorted ahead of them; one hash exchange on (taxi, chunk) and a
    sort within partitions feed :func:`fold_kernels.fold_sorted_batches`.
    """
    events = chunked.select(*_EVENT_COLS, "chunk", F.lit(1).alias("kind"))
    states = incoming.where("has_state").select(
        "taxi_id",
        F.lit(None).cast("long").alias("seq"),
        F.lit(None).cast("long").alias("publish_us"),
        F.col("in_status").alias("event_status"),
        F.col("in_us").alias("event_us"),
        "chunk",
        F.lit(0).alias("kind"),
    )
    rows = events.unionByName(states).withColumn("seq", F.coalesce("seq", F.lit(-1).cast("long")))
    rows = rows.withColumn("publish_us", F.coalesce("publish_us", F.lit(0).cast("long")))
    ordered = rows.repartition("taxi_id", "chunk").sortWithinPartitions("taxi_id", "chunk", "kind", "seq")

    def run(batches):
        yield from K.fold_sorted_batches(batches, refresh)

    return ordered.mapInPandas(run, FOLD_SCHEMA)


def track_status(
    events: DataFrame,
    refresh: bool = False,
    seed: DataFrame | None = None,
    chunk_rows: int = DEFAULT_CHUNK_ROWS,
    broadcast_limit: int = BROADCAST_LIMIT,
    materialize: bool = True,
) -> DataFrame:
    """Fold each taxi's valid events in seq order into its stored ``(status, since)``.

    ``events`` has ``taxi_id, seq, publish_time, taxi_status, status_time``
    (valid rows of parse_status_events; replayed seqs may repeat).  ``seed`` is
    an optional ``taxi_id, status, since`` table of starting states.  One row
    per event: ``taxi_id, seq, publish_time, event_status, event_time, outcome,
    prev_status, status, since`` where status and since are the state after it.
    """
    seed_us = None if seed is None else seed_from_state(seed)
    out = track_status_micros(fold_events(events), refresh, seed_us, chunk_rows, broadcast_limit, materialize)
    return from_micros(out)


def from_micros(folded: DataFrame) -> DataFrame:
    """Fold output with epoch-micro columns turned back into timestamps."""
    return folded.select(
        "taxi_id",
        "seq",
        F.timestamp_micros("publish_us").alias("publish_time"),
        "event_status",
        F.timestamp_micros("event_us").alias("event_time"),
        "outcome",
        "prev_status",
        "status",
        F.timestamp_micros("since_us").alias("since"),
    )
