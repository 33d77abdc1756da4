"""Jobs built on the per-taxi status fold: counts, snapshots, changes, activity."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from statusflow.functions.metrics import format_metrics
from statusflow.operators import fleet as FL
from statusflow.operators import markov as MK
from statusflow.operators import models as MD
from statusflow.operators import saved_state as SS
from statusflow.operators import sessions as SE
from statusflow.operators import validation as V
from statusflow.operators.corrections import clock_skew
from statusflow.operators.history import update_history
from statusflow.operators.tracking import track_status as fold
from statusflow.plans.feed import PARSE_STATUS_EVENTS_SQL
from statusflow.session import configure, work_path
from statusflow.sinks.versioned_table import VersionedTable
from statusflow.sources import TAXI_STATE_SCHEMA, read_messages, read_taxi_state

MERGED_STATE_SCHEMA = T.StructType([*TAXI_STATE_SCHEMA.fields, T.StructField("updated", T.BooleanType())])


def _events(
    spark: SparkSession, table_dir: str, dedupe: bool = True, columns: list[str] | None = None, reuse: bool = False
) -> DataFrame:
    """Valid events of the feed; ``reuse`` checkpoints them once for plans that
    read them more than once, so the payloads are parsed a single time."""
    configure(spark)
    events = V.valid_events(read_messages(spark, table_dir), dedupe=dedupe, columns=columns)
    return events.checkpoint(eager=True) if reuse else events


def tracked(
    spark: SparkSession, table_dir: str, refresh: bool = False, seed: DataFrame | None = None, reuse: bool = False
) -> DataFrame:
    """The fold over the feed's valid events (replayed seqs are dropped inside).

    ``reuse`` checkpoints the fold's output once, for plans that read it more
    than once (self-joins, a global bound and a per-taxi view, ...).
    """
    out = fold(_events(spark, table_dir, dedupe=False), refresh=refresh, seed=seed)
    return out.checkpoint(eager=True) if reuse else out


def track_status(spark: SparkSession, table_dir: str) -> DataFrame:
    """Every valid event with its outcome and the taxi's state after it."""
    return tracked(spark, table_dir)


def track_status_refresh(spark: SparkSession, table_dir: str) -> DataFrame:
    """The fold where a newer same-status report moves the stored time."""
    return tracked(spark, table_dir, refresh=True)


def status_deltas(spark: SparkSession, table_dir: str) -> DataFrame:
    return FL.status_deltas(tracked(spark, table_dir))


def sum_deltas(spark: SparkSession, table_dir: str) -> DataFrame:
    return FL.sum_deltas(FL.status_deltas(tracked(spark, table_dir)))


def live_status_counts_batch(spark: SparkSession, table_dir: str, refresh: bool = False) -> DataFrame:
    """Final fleet counts from the summed deltas; no row without valid events."""
    return FL.live_counts(FL.status_deltas(tracked(spark, table_dir, refresh=refresh)))


def format_metrics_json(spark: SparkSession, table_dir: str) -> DataFrame:
    """The final counts rendered as the published metrics message."""
    return format_metrics(live_status_counts_batch(spark, table_dir))


def current_status_per_taxi(spark: SparkSession, table_dir: str) -> DataFrame:
    return FL.current_status(tracked(spark, table_dir))


_REPORT_COLUMNS = ["taxi_id", "taxi_status", "status_time"]


def last_reported_status(spark: SparkSession, table_dir: str) -> DataFrame:
    return FL.last_reported_status(_events(spark, table_dir, columns=_REPORT_COLUMNS))


def last_reported_status_by_time(spark: SparkSession, table_dir: str) -> DataFrame:
    return FL.last_reported_status_by_time(_events(spark, table_dir, columns=_REPORT_COLUMNS))


def count_by_status(spark: SparkSession, table_dir: str) -> DataFrame:
    return FL.count_by_status(FL.last_reported_status(_events(spark, table_dir, columns=_REPORT_COLUMNS)))


def delta_snapshot_reconciliation(spark: SparkSession, table_dir: str) -> DataFrame:
    t = tracked(spark, table_dir, reuse=True)
    return FL.delta_snapshot_reconciliation(FL.status_deltas(t), FL.current_status(t))


def status_disagreement(spark: SparkSession, table_dir: str) -> DataFrame:
    """Taxis whose tracked status differs from the last-arrived or latest-timed report."""
    latest = F.struct("event_time", -F.col("seq"))
    j = tracked(spark, table_dir).groupBy("taxi_id").agg(
        F.max_by("status", "seq").alias("tracked_status"),
        F.max_by("event_status", "seq").alias("last_arrived_status"),
        F.max_by("event_status", latest).alias("latest_timed_status"),
    )
    differs = ~F.col("tracked_status").eqNullSafe(F.col("last_arrived_status")) | ~F.col("tracked_status").eqNullSafe(
        F.col("latest_timed_status")
    )
    return j.where(differs)


def staleness_rule_divergence(spark: SparkSession, table_dir: str) -> DataFrame:
    """Events whose outcome or resulting status differs between the coded and
    the refresh staleness rule; the payloads are parsed once for both folds."""
    ev = _events(spark, table_dir, dedupe=False, reuse=True)
    return FL.rule_divergence(fold(ev), fold(ev, refresh=True))


def status_transitions(spark: SparkSession, table_dir: str) -> DataFrame:
    return FL.status_transitions(tracked(spark, table_dir))


def transition_matrix(spark: SparkSession, table_dir: str) -> DataFrame:
    return FL.transition_matrix(FL.status_transitions(tracked(spark, table_dir)))


def status_stationary_distribution(spark: SparkSession, table_dir: str) -> DataFrame:
    m = transition_matrix(spark, table_dir).checkpoint()
    return MK.stationary_distribution(MK.transition_probabilities(m))


def expected_changes_to_busy(spark: SparkSession, table_dir: str) -> DataFrame:
    m = transition_matrix(spark, table_dir).checkpoint()
    return MK.expected_changes_to(MK.transition_probabilities(m), "busy")


def time_in_status(spark: SparkSession, table_dir: str) -> DataFrame:
    return FL.time_in_status(tracked(spark, table_dir, reuse=True))


def hourly_status_snapshot(spark: SparkSession, table_dir: str) -> DataFrame:
    return FL.hourly_status_snapshot(tracked(spark, table_dir, reuse=True))


def status_counts_as_of(spark: SparkSession, table_dir: str, as_of: str = "2024-03-07 12:00:00") -> DataFrame:
    return FL.status_counts_as_of(tracked(spark, table_dir), as_of)


def stale_events(spark: SparkSession, table_dir: str) -> DataFrame:
    return FL.stale_events(tracked(spark, table_dir))


def stale_rate_per_taxi(spark: SparkSession, table_dir: str) -> DataFrame:
    return FL.stale_rate_per_taxi(tracked(spark, table_dir))


def daily_taxi_activity(spark: SparkSession, table_dir: str) -> DataFrame:
    return FL.daily_taxi_activity(tracked(spark, table_dir))


def running_counts_per_minute(spark: SparkSession, table_dir: str) -> DataFrame:
    return FL.running_counts_per_minute(tracked(spark, table_dir))


def flapping_taxis(spark: SparkSession, table_dir: str, threshold: int = 3) -> DataFrame:
    t = tracked(spark, table_dir).where(F.col("outcome") == "change")
    return FL.flapping_taxis(t, threshold)


def silent_taxis(spark: SparkSession, table_dir: str, silence_seconds: int = 6 * 3600) -> DataFrame:
    """Taxis with no valid report in the last ``silence_seconds`` of the feed."""
    last = (
        tracked(spark, table_dir)
        .groupBy("taxi_id")
        .agg(F.max("publish_time").alias("last_seen"), F.max_by("status", "seq").alias("status"))
        .checkpoint()
    )
    end = last.agg(F.max("last_seen").alias("end"))
    gap = F.unix_micros("end") - F.unix_micros("last_seen")
    return (
        last.crossJoin(F.broadcast(end))
        .where(gap >= F.lit(silence_seconds * 1_000_000))
        .select("taxi_id", "last_seen", gap.alias("silence_us"), "status")
    )


def reporting_gaps(spark: SparkSession, table_dir: str) -> DataFrame:
    return SE.reporting_gaps(_events(spark, table_dir, columns=["taxi_id", "publish_time"], reuse=True))


def clock_skew_per_taxi(spark: SparkSession, table_dir: str) -> DataFrame:
    """Per taxi: lower-median, min and max of publish minus device time (micros)."""
    return clock_skew(_events(spark, table_dir, columns=["taxi_id", "publish_time", "status_time"], reuse=True))


def resume_status_counts(spark: SparkSession, table_dir: str) -> DataFrame:
    """Counts after seeding from the saved state and applying the feed, from the state table as written back."""
    table = _write_back(spark, table_dir)
    final = SS.seed_rows(table.read("taxi_state", MERGED_STATE_SCHEMA))
    return final.agg(
        *[F.count_if(F.col("status") == s).cast("long").alias(s) for s in FL.KNOWN_STATUSES],
        F.count("*").alias("_n"),
    ).where(F.col("_n") > 0).drop("_n")


def upsert_taxi_state(spark: SparkSession, table_dir: str) -> DataFrame:
    """The saved state table merged with the state reached by the resumed run, as written back."""
    return _write_back(spark, table_dir).read("taxi_state", MERGED_STATE_SCHEMA)


def _write_back(spark: SparkSession, table_dir: str) -> VersionedTable:
    """Resume from the saved state, and commit the merged state with the rows that could not seed."""
    configure(spark)
    state = read_taxi_state(spark, table_dir)
    t = tracked(spark, table_dir, seed=SS.seed_rows(state))
    table = VersionedTable(spark, work_path(spark, "taxi_state"))
    table.commit(taxi_state=SS.merged_state(state, t), quarantine=SS.quarantined_state(state))
    return table


def status_history_table(spark: SparkSession, table_dir: str) -> DataFrame:
    """Every status each taxi held, from when to when, in a table that later runs carry on."""
    return continue_history(spark, table_dir, work_path(configure(spark), "status_history"))


def continue_history(spark: SparkSession, table_dir: str, history_dir: str) -> DataFrame:
    """Bring the history stored in ``history_dir`` up to date with the feed."""
    events = _events(spark, table_dir, reuse=True)
    return update_history(VersionedTable(spark, history_dir), read_taxi_state(spark, table_dir), events)


def status_metrics_panes(spark: SparkSession, table_dir: str) -> DataFrame:
    """The cumulative metrics messages, one per pane of 60 s or 5,000 events."""
    panes = FL.metrics_panes(tracked(spark, table_dir))
    return format_metrics(panes, keep=["pane", "pane_end", "events"])


def next_status_model(spark: SparkSession, table_dir: str) -> DataFrame:
    """Predicted and actual next status for changes from 2024-03-09 on."""
    return MD.next_status_model(status_transitions(spark, table_dir).checkpoint())


def reporting_anomaly_detector(spark: SparkSession, table_dir: str) -> DataFrame:
    """Taxi-hours whose report count deviates sharply from the taxi's norm."""
    return MD.reporting_anomalies(_events(spark, table_dir, columns=["taxi_id", "message_id", "publish_time"], reuse=True))


def message_rate_forecast(spark: SparkSession, table_dir: str) -> DataFrame:
    """Expected messages per hour for the day after the feed."""
    configure(spark)
    return MD.hourly_rate_forecast(read_messages(spark, table_dir))


def status_dwell_quantiles(spark: SparkSession, table_dir: str) -> DataFrame:
    """How long taxis stay in each status between accepted changes."""
    return FL.status_dwell_quantiles(tracked(spark, table_dir, reuse=True))


def fleet_utilisation_hourly(spark: SparkSession, table_dir: str) -> DataFrame:
    """Share of tracked taxis busy, available and idle at every hour end."""
    return FL.fleet_utilisation_hourly(FL.hourly_status_snapshot(tracked(spark, table_dir, reuse=True)))


# Reference SQL (DuckDB, tables as views under their names) for the
# last-reported views above; the tests compare them.

LAST_REPORTED_STATUS_SQL = f"""
WITH events AS ({PARSE_STATUS_EVENTS_SQL}),
ranked AS (
  SELECT taxi_id, taxi_status AS status, status_time, seq,
         row_number() OVER (PARTITION BY taxi_id ORDER BY seq DESC) AS k
  FROM events WHERE reason IS NULL
)
SELECT taxi_id, status, status_time, seq FROM ranked WHERE k = 1
"""

LAST_REPORTED_STATUS_BY_TIME_SQL = f"""
WITH events AS ({PARSE_STATUS_EVENTS_SQL}),
ranked AS (
  SELECT taxi_id, taxi_status AS status, status_time, seq,
         row_number() OVER (PARTITION BY taxi_id ORDER BY status_time DESC, seq ASC) AS k
  FROM events WHERE reason IS NULL
)
SELECT taxi_id, status, status_time, seq FROM ranked WHERE k = 1
"""
