"""The history of every status each taxi held, from when to when.

The history is kept in a :class:`~statusflow.sinks.versioned_table.VersionedTable`
together with each taxi's progress, so both change in one step and a message is never
applied twice.  A run folds only what is new, from each taxi's open row on.  A taxi that got
messages with lower seqs than some already applied is folded again from its first
state, as long as the feed still holds its messages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from statusflow.operators import saved_state as SS
from statusflow.operators.fleet import next_in_order
from statusflow.operators.ordering import broadcast_if_small
from statusflow.operators.tracking import track_status
from statusflow.sinks.versioned_table import VersionedTable
from statusflow.sources import TAXI_STATE_SCHEMA

HISTORY_SCHEMA = T.StructType(
    [
        T.StructField("taxi_id", T.LongType()),
        T.StructField("valid_from", T.TimestampType()),
        T.StructField("valid_to", T.TimestampType()),
        T.StructField("status", T.StringType()),
        T.StructField("seq", T.LongType()),
    ]
)
PROGRESS_SCHEMA = T.StructType([T.StructField(c, T.LongType()) for c in ("taxi_id", "last_seq", "applied")])
QUARANTINE_SCHEMA = T.StructType([*TAXI_STATE_SCHEMA.fields, T.StructField("reason", T.StringType())])

# order of a seed among the seqs of its taxi
BEFORE_ALL = -(1 << 62)


def update_history(table: VersionedTable, saved_state: DataFrame, events: DataFrame) -> DataFrame:
    """Bring the stored history up to date with ``events`` and return it as read back.

    ``events`` are the feed's valid events, one row per seq, and are read several times.  Taxis
    without history start from ``saved_state``; its unreadable rows are kept in the table ``quarantine``.
    One row per state a taxi held: ``taxi_id, valid_from, valid_to, status, seq``.  The open
    row has no ``valid_to``; a row from the saved state has no ``seq``.
    """
    stored, progress = table.read("history", HISTORY_SCHEMA), table.read("progress", PROGRESS_SCHEMA)
    placed = events.join(broadcast_if_small(progress), "taxi_id", "left")
    known = F.coalesce(F.col("seq") <= F.col("last_seq"), F.lit(False))
    per_taxi = placed.groupBy("taxi_id").agg(
        F.max("last_seq").alias("last_seq"),
        F.coalesce(F.max("applied"), F.lit(0)).alias("applied"),
        F.max("seq").alias("newest"),
        F.count("*").alias("present"),
        F.count_if(known).alias("known"),
    )
    # more messages up to the last applied one than were applied: some came late
    per_taxi = per_taxi.withColumn("again", F.col("known") > F.col("applied")).checkpoint()
    again = broadcast_if_small(per_taxi.where("again").select("taxi_id", F.lit(True).alias("again")))

    history = stored.join(again, "taxi_id", "left")
    closed = history.where("again is null and valid_to is not null").select(*HISTORY_SCHEMA.names)
    kept = history.where("(again is null and valid_to is null) or (again and seq is null)").select("taxi_id", "valid_from", "status", "seq")
    first_seeds = SS.seed_rows(saved_state).join(stored.select("taxi_id").distinct(), "taxi_id", "left_anti")
    seeds = kept.unionByName(first_seeds.select("taxi_id", F.col("since").alias("valid_from"), "status", F.lit(None).cast("long").alias("seq"))).checkpoint()

    fresh = placed.join(again, "taxi_id", "left").where(~known | F.col("again")).select(*events.columns)
    folded = track_status(fresh, seed=seeds.select("taxi_id", "status", F.col("valid_from").alias("since")))
    entered = folded.where(F.col("outcome").isin("init", "change")).select("taxi_id", F.col("since").alias("valid_from"), "status", "seq")
    ordered = seeds.unionByName(entered).withColumn("place", F.coalesce("seq", F.lit(BEFORE_ALL))).checkpoint()
    opened = next_in_order(ordered, "taxi_id", "place", ["valid_from"]).withColumnRenamed("next_valid_from", "valid_to")

    counted = per_taxi.select(
        "taxi_id",
        F.greatest("last_seq", "newest").alias("last_seq"),
        F.when(F.col("again"), F.col("present")).otherwise(F.col("applied") + F.col("present") - F.col("known")).alias("applied"),
    )
    untouched = progress.join(per_taxi.select("taxi_id"), "taxi_id", "left_anti")
    table.commit(
        history=closed.unionByName(opened.select(*HISTORY_SCHEMA.names)),
        progress=counted.unionByName(untouched),
        quarantine=SS.quarantined_state(saved_state),
    )
    return table.read("history", HISTORY_SCHEMA)
