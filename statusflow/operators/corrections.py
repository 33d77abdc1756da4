"""What changes when reports are corrected: wrong device clocks, repaired reports, redriven dead letters."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from statusflow.functions.times import format_utc
from statusflow.operators.ordering import broadcast_if_small
from statusflow.operators.selection import lower_median_per_key
from statusflow.operators.tracking import track_status

HOUR_US = 3_600_000_000
# time zones differ by multiples of a quarter of an hour
ZONE_STEP_US = HOUR_US // 4
ACCEPTED = ("init", "change")
FOLD_COLUMNS = ["seq", "publish_time", "taxi_id", "taxi_status", "status_time"]


def clock_skew(events: DataFrame) -> DataFrame:
    """Per taxi: lower median, min and max of publish minus device time (micros).

    ``suspect`` taxis are off by an hour or more.  ``events`` are read several times.
    """
    lags = events.select("taxi_id", (F.unix_micros("publish_time") - F.unix_micros("status_time")).alias("lag_us"))
    stats = lags.groupBy("taxi_id").agg(
        F.count("*").alias("events"), F.min("lag_us").alias("min_lag_us"), F.max("lag_us").alias("max_lag_us")
    )
    medians = lower_median_per_key(lags, "taxi_id", "lag_us").withColumnRenamed("value", "median_lag_us")
    suspect = F.abs("median_lag_us") >= F.lit(HOUR_US)
    return stats.join(medians, "taxi_id").select(
        "taxi_id", "events", "median_lag_us", "min_lag_us", "max_lag_us", suspect.alias("suspect")
    )


def zone_offset(lag_us: Column) -> Column:
    """``lag_us`` rounded to the nearest quarter of an hour, halfway cases away from zero."""
    size = F.abs(lag_us) + F.lit(ZONE_STEP_US // 2)
    rounded = size - size % F.lit(ZONE_STEP_US)
    return F.when(lag_us < 0, -rounded).otherwise(rounded)


def correct_clocks(events: DataFrame, skew: DataFrame) -> DataFrame:
    """Every event with its taxi's clock offset and the time it would have on a sound clock.

    All reports of a taxi move by one offset, so their order and distances stay.  Only
    taxis that :func:`clock_skew` suspects are moved.
    """
    offsets = skew.where("suspect").select("taxi_id", zone_offset(F.col("median_lag_us")).alias("offset_us"))
    placed = events.join(broadcast_if_small(offsets), "taxi_id", "left")
    offset = F.coalesce("offset_us", F.lit(0).cast("long"))
    corrected = F.timestamp_micros(F.unix_micros("status_time") + offset)
    return placed.select("seq", "taxi_id", "taxi_status", "status_time", offset.alias("offset_us"), corrected.alias("corrected_time"))


def redrive_impact(current: DataFrame, redriven: DataFrame) -> DataFrame:
    """Per taxi with ``redriven`` events: its state before and after they arrive, behind the whole feed.

    ``current`` has each taxi's ``taxi_id, status, since``.  Nothing is written.
    """
    taxis = broadcast_if_small(redriven.select("taxi_id").distinct())
    before = current.join(taxis, "taxi_id", "left_semi").select("taxi_id", "status", "since").checkpoint()
    after = track_status(redriven, seed=before).groupBy("taxi_id").agg(
        F.max_by(F.struct("status", "since"), "seq").alias("after"),
        F.count("*").alias("redriven"),
        F.count_if(F.col("outcome").isin(*ACCEPTED)).alias("applied"),
        F.count_if(F.col("outcome") == "stale").alias("stale"),
    )
    joined = after.join(before, "taxi_id", "left")
    return joined.select(
        "taxi_id",
        F.col("status").alias("status_before"),
        F.col("since").alias("since_before"),
        F.col("after.status").alias("status_after"),
        F.col("after.since").alias("since_after"),
        "redriven",
        "applied",
        "stale",
        (~F.col("status").eqNullSafe(F.col("after.status"))).alias("changed"),
    )


def backfill_corrections(events: DataFrame, recovered: DataFrame) -> DataFrame:
    """The accepted changes that differ once ``recovered`` reports take their place among ``events``.

    Both have ``FOLD_COLUMNS`` and are read several times.  ``add`` is a change that only the fold
    with the recovered reports has, ``retract`` one that only the fold without them has.  Only
    taxis with a recovered report are folded, as no other taxi's changes can differ.
    """
    taxis = broadcast_if_small(recovered.select("taxi_id").distinct())
    live = events.join(taxis, "taxi_id", "left_semi").select(*FOLD_COLUMNS).checkpoint()

    def changes(rows: DataFrame, action: str) -> DataFrame:
        accepted = track_status(rows).where(F.col("outcome").isin(*ACCEPTED))
        return accepted.select("seq", "taxi_id", "status", "since", F.lit(action).alias("action"))

    both = changes(live, "retract").unionByName(changes(live.unionByName(recovered.select(*FOLD_COLUMNS)), "add"))
    # a change that both folds have sets the same state in both
    once = both.groupBy("seq", "taxi_id", "status", "since").agg(F.count("*").alias("folds"), F.first("action").alias("action"))
    return once.where("folds = 1").drop("folds")


def correction_messages(corrections: DataFrame) -> DataFrame:
    """``corrections`` as messages with the keys of the status changelog; the value names the change and what to do with it."""
    change = F.struct("action", "seq", "taxi_id", F.col("status").alias("taxi_status"), format_utc("since").alias("status_time"))
    return corrections.select("*", F.col("taxi_id").cast("string").cast("binary").alias("key"), F.to_json(change).cast("binary").alias("value"))
