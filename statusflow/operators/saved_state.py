"""The saved per-taxi state table: validation, seeding a restart, merging back."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statusflow.functions.times import format_utc, parse_status_time
from statusflow.operators.fleet import KNOWN_STATUSES


def validate_saved_state(state: DataFrame, statuses=KNOWN_STATUSES) -> DataFrame:
    """``taxi_id, since, reason, usable``: bad_time when status_time is not in
    the accepted form, unknown_status when the status is not a known one (still
    usable), null otherwise."""
    since = parse_status_time("status_time")
    v = state.withColumn("since", since)
    reason = F.when(F.col("since").isNull(), "bad_time").when(~F.col("status").isin(*statuses), "unknown_status")
    return v.select("taxi_id", "since", reason.alias("reason"), F.col("since").isNotNull().alias("usable"))


def seed_rows(state: DataFrame) -> DataFrame:
    """Usable saved states as seeds: ``taxi_id, status, since``."""
    return state.select("taxi_id", "status", parse_status_time("status_time").alias("since")).where(
        F.col("since").isNotNull()
    )


def quarantined_state(state: DataFrame) -> DataFrame:
    """Saved rows that cannot seed a restart, unchanged, with the reason."""
    return state.where(parse_status_time("status_time").isNull()).withColumn("reason", F.lit("bad_time"))


def merged_state(state: DataFrame, tracked: DataFrame, written_at=None) -> DataFrame:
    """The saved table after a resumed run, one row per taxi.

    A taxi whose run produced an init or change is updated to its final state
    (``status_time`` as ``YYYY-MM-DD HH:MM:SS.ffffff``, ``saved_at`` the time
    of writing); every other saved row is kept unchanged.
    """
    final = tracked.groupBy("taxi_id").agg(
        F.max_by("status", "seq").alias("new_status"),
        F.max_by("since", "seq").alias("new_since"),
        F.max(F.col("outcome").isin("init", "change").cast("int")).alias("moved"),
    )
    stamp = F.current_timestamp() if written_at is None else F.lit(written_at).cast("timestamp")
    j = state.join(final, "taxi_id", "full")
    updated = F.coalesce(F.col("moved") == 1, F.lit(False))
    return j.select(
        "taxi_id",
        F.when(updated, F.col("new_status")).otherwise(F.col("status")).alias("status"),
        F.when(updated, format_utc("new_since")).otherwise(F.col("status_time")).alias("status_time"),
        F.when(updated, stamp).otherwise(F.col("saved_at")).alias("saved_at"),
        updated.alias("updated"),
    )


def state_feed_coverage(state: DataFrame, events: DataFrame) -> DataFrame:
    """Which taxis are only in the saved state, only in the feed, or in both,
    and whether a saved state is at or after every report of its taxi."""
    saved = state.select("taxi_id", parse_status_time("status_time").alias("since"), F.lit(True).alias("in_state"))
    feed = events.groupBy("taxi_id").agg(F.count("*").alias("feed_events"), F.max("status_time").alias("latest"))
    j = saved.join(feed.withColumn("in_feed", F.lit(True)), "taxi_id", "full")
    return j.select(
        "taxi_id",
        F.coalesce("in_state", F.lit(False)).alias("in_state"),
        F.coalesce("in_feed", F.lit(False)).alias("in_feed"),
        F.coalesce("feed_events", F.lit(0)).cast("long").alias("feed_events"),
        F.coalesce(
            F.col("in_state") & F.col("in_feed") & F.col("since").isNotNull() & (F.col("since") >= F.col("latest")),
            F.lit(False),
        ).alias("state_newer"),
    )


def seed_drift(state: DataFrame, events: DataFrame) -> DataFrame:
    """How far each seeded taxi's saved state is from its first report in the feed.

    ``events`` are valid events (``seq, taxi_id, taxi_status, status_time``).
    One row per taxi that has both a usable saved state and a report:
    ``taxi_id, saved_status, saved_since, first_seq, first_status,
    first_time, same_status, drift_us, first_is_stale``.  ``drift_us`` is the
    first report's device time minus the saved time; the first report is
    stale on arrival when it is not strictly newer than the saved time.

    The first report per taxi is a ``min_by`` over seq, which combines
    map-side, so a hot taxi reaches the shuffle as one row per partition.
    """
    first = events.groupBy("taxi_id").agg(
        F.min_by(F.struct("seq", "taxi_status", "status_time"), F.col("seq")).alias("f")
    )
    seeds = seed_rows(state).select("taxi_id", F.col("status").alias("saved_status"), F.col("since").alias("saved_since"))
    j = seeds.join(first, "taxi_id")
    return j.select(
        "taxi_id",
        "saved_status",
        "saved_since",
        F.col("f.seq").alias("first_seq"),
        F.col("f.taxi_status").alias("first_status"),
        F.col("f.status_time").alias("first_time"),
        (F.col("f.taxi_status") == F.col("saved_status")).alias("same_status"),
        (F.unix_micros("f.status_time") - F.unix_micros("saved_since")).alias("drift_us"),
        (F.col("f.status_time") <= F.col("saved_since")).alias("first_is_stale"),
    )
