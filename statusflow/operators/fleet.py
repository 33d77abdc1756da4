"""Fleet views built on the tracked status fold: deltas, totals, snapshots, changes.

All of these are built-in aggregations and windows over the fold's per-event
output.  Windows are only ever partitioned by something bounded (a taxi's day,
a minute bucket) or run over already-aggregated rows whose count does not grow
with the number of events.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from statusflow.functions.times import MICROS_PER_HOUR, MICROS_PER_MINUTE, floor_to, utc_date, utc_literal
from statusflow.operators.ordering import running_sum

KNOWN_STATUSES = ("busy", "available", "idle")


def status_deltas(tracked: DataFrame, statuses=KNOWN_STATUSES, keep: list[str] = ()) -> DataFrame:
    """One signed change vector per tracked event.

    +1 in the column of the status entered on init and change, -1 in the
    column of the status left on change; zeros on same and stale.  Only the
    exact texts in ``statuses`` have columns.
    """
    entered = F.col("outcome").isin("init", "change")
    left = F.col("outcome") == "change"
    cols = {
        s: (
            F.when(entered & (F.col("status") == s), 1).otherwise(0)
            - F.when(left & (F.col("prev_status") == s), 1).otherwise(0)
        ).cast("long")
        for s in statuses
    }
    return tracked.select("taxi_id", "seq", "outcome", *keep, *[c.alias(s) for s, c in cols.items()])


def sum_deltas(deltas: DataFrame, statuses=KNOWN_STATUSES) -> DataFrame:
    """Fleet totals: sums of every delta column and the number of events.

    One row, or none for empty input (a global aggregate over no rows would
    otherwise give a row of nulls).
    """
    agg = deltas.agg(*[F.sum(s).cast("long").alias(s) for s in statuses], F.count("*").alias("events"))
    return agg.where(F.col("events") > 0)


def live_counts(deltas: DataFrame, statuses=KNOWN_STATUSES) -> DataFrame:
    """Counts of taxis per status from the deltas; no row for empty input."""
    return sum_deltas(deltas, statuses).select(*statuses)


def current_status(tracked: DataFrame) -> DataFrame:
    """State after each taxi's last event, with event, change and stale counts."""
    return tracked.groupBy("taxi_id").agg(
        F.max_by("status", "seq").alias("status"),
        F.max_by("since", "seq").alias("since"),
        F.count("*").alias("events"),
        F.count_if(F.col("outcome").isin("init", "change")).alias("changes"),
        F.count_if(F.col("outcome") == "stale").alias("stale"),
    )


def last_reported_status(events: DataFrame) -> DataFrame:
    """Each taxi's event with the highest seq: ``taxi_id, status, status_time, seq``."""
    last = events.groupBy("taxi_id").agg(
        F.max_by(F.struct("taxi_status", "status_time"), "seq").alias("e"), F.max("seq").alias("seq")
    )
    return last.select("taxi_id", F.col("e.taxi_status").alias("status"), F.col("e.status_time").alias("status_time"), "seq")


def last_reported_status_by_time(events: DataFrame) -> DataFrame:
    """Each taxi's event with the greatest status_time, lowest seq among ties."""
    order = F.struct(F.col("status_time"), (-F.col("seq")).alias("neg_seq"))
    last = events.groupBy("taxi_id").agg(F.max_by(F.struct("taxi_status", "status_time", "seq"), order).alias("e"))
    return last.select(
        "taxi_id", F.col("e.taxi_status").alias("status"), F.col("e.status_time").alias("status_time"), F.col("e.seq").alias("seq")
    )


def count_by_status(snapshot: DataFrame, status_col: str = "status", statuses=KNOWN_STATUSES, other: bool = True) -> DataFrame:
    """Taxis per status in a one-row-per-taxi snapshot; always one row, zeros included."""
    s = F.col(status_col)
    cols = [F.count_if(s == x).cast("long").alias(x) for x in statuses]
    if other:
        cols.append(F.count_if(~s.isin(*statuses) | s.isNull()).cast("long").alias("other"))
    return snapshot.agg(*cols)


def delta_snapshot_reconciliation(deltas: DataFrame, current: DataFrame, statuses=KNOWN_STATUSES) -> DataFrame:
    """Per status: summed deltas, taxis in that stored status, and whether they agree."""
    d = deltas.agg(*[F.coalesce(F.sum(s), F.lit(0)).cast("long").alias(s) for s in statuses])
    c = current.agg(*[F.count_if(F.col("status") == s).cast("long").alias(s) for s in statuses])

    def stack(df: DataFrame, name: str) -> DataFrame:
        rows = [F.struct(F.lit(s).alias("status"), F.col(s).alias(name)) for s in statuses]
        return df.select(F.explode(F.array(*rows)).alias("r")).select("r.*")

    return (
        stack(d, "from_deltas")
        .join(stack(c, "from_state"), "status")
        .withColumn("matches", F.col("from_deltas") == F.col("from_state"))
    )


def utc_timestamp(value) -> Column:
    """A literal moment: UTC text ``YYYY-MM-DD HH:MM:SS[.ffffff]`` or a datetime."""
    return utc_literal(value)


def state_as_of(tracked: DataFrame, as_of: Column) -> DataFrame:
    """Each taxi's state after its highest-seq event published before ``as_of``."""
    return (
        tracked.where(F.col("publish_time") < as_of)
        .groupBy("taxi_id")
        .agg(F.max_by("status", "seq").alias("status"))
    )


def status_counts_as_of(tracked: DataFrame, as_of: str = "2024-03-07 12:00:00", statuses=KNOWN_STATUSES) -> DataFrame:
    """Fleet counts at one moment (UTC text or timestamp); always one row."""
    at = utc_timestamp(as_of)
    snap = state_as_of(tracked, at)
    return snap.agg(
        *[F.count_if(F.col("status") == s).cast("long").alias(s) for s in statuses],
        F.count("*").alias("taxis"),
    )


def hourly_status_snapshot(tracked: DataFrame, statuses=KNOWN_STATUSES) -> DataFrame:
    """Fleet counts at the end of every hour, replaying state changes over time.

    A taxi's state at hour end H is the state after its highest-seq event
    published before H.  Per taxi and active hour that is a running
    ``max_by(status, seq)`` over its hours (a window over at most one row per
    hour of the feed), and the fleet counts at H are the running sum, over all
    hours before H, of per-hour deltas: +1 for the status held after the hour,
    -1 for the status held after the taxi's previous active hour.  The deltas are aggregated per hour first; the running sum then runs
    over one row per hour, however many events there are.
    """
    hour = floor_to("publish_time", MICROS_PER_HOUR)
    per_hour = tracked.groupBy("taxi_id", hour.alias("hour")).agg(
        F.max_by("status", "seq").alias("hour_status"), F.max("seq").alias("hour_seq")
    )
    w = Window.partitionBy("taxi_id").orderBy("hour")
    upto = w.rowsBetween(Window.unboundedPreceding, 0)
    moves = (
        per_hour.withColumn("status", F.max_by("hour_status", "hour_seq").over(upto))
        .withColumn("prev", F.lag("status").over(w))
        .withColumn("first", F.lag("hour").over(w).isNull())
    )
    cols = [
        (
            F.when(F.col("status") == s, 1).otherwise(0) - F.when(F.col("prev") == s, 1).otherwise(0)
        ).alias(s)
        for s in statuses
    ]
    hourly = moves.groupBy("hour").agg(
        *[F.sum(c).alias(s) for c, s in zip(cols, statuses)],
        F.count_if("first").alias("taxis"),
    )
    span = tracked.agg(F.min("publish_time").alias("lo"), F.max("publish_time").alias("hi"))
    first_end = F.timestamp_micros(F.unix_micros(floor_to("lo", MICROS_PER_HOUR)) + MICROS_PER_HOUR)
    last_end = F.timestamp_micros(
        F.unix_micros(floor_to("hi", MICROS_PER_HOUR))
        + F.when(F.unix_micros("hi") % MICROS_PER_HOUR == 0, 0).otherwise(MICROS_PER_HOUR)
    )
    ends = span.where(F.col("lo").isNotNull()).select(
        F.explode(F.sequence(first_end, last_end, F.expr("INTERVAL 1 HOUR"))).alias("hour_end")
    )
    running = Window.orderBy("hour_end").rowsBetween(Window.unboundedPreceding, 0)
    contributions = hourly.select(
        F.timestamp_micros(F.unix_micros("hour") + MICROS_PER_HOUR).alias("hour_end"), *statuses, "taxis"
    )
    filled = ends.join(contributions, "hour_end", "left").na.fill(0, [*statuses, "taxis"])
    return filled.select(
        "hour_end",
        *[F.sum(s).over(running).cast("long").alias(s) for s in statuses],
        F.sum("taxis").over(running).cast("long").alias("taxis"),
    )


def status_transitions(tracked: DataFrame) -> DataFrame:
    """Every accepted change: ``taxi_id, seq, from_status, to_status, changed_at``."""
    return tracked.where(F.col("outcome") == "change").select(
        "taxi_id",
        "seq",
        F.col("prev_status").alias("from_status"),
        F.col("status").alias("to_status"),
        F.col("since").alias("changed_at"),
    )


def transition_matrix(transitions: DataFrame) -> DataFrame:
    """Changes, distinct taxis and share per (from_status, to_status)."""
    pairs = transitions.groupBy("from_status", "to_status").agg(
        F.count("*").alias("changes"), F.countDistinct("taxi_id").alias("taxis")
    )
    w = Window.partitionBy("from_status")
    return pairs.withColumn("share", F.col("changes") / F.sum("changes").over(w))


def rule_divergence(coded: DataFrame, refreshed: DataFrame) -> DataFrame:
    """Events the two staleness rules treat differently.

    ``coded`` is the fold where a newer same-status report keeps the stored
    time, ``refreshed`` the fold where it moves it.  Under the refresh rule
    the stored time is the running maximum of report times, never earlier
    than under the coded rule, so every report stale under the coded rule is
    stale under both; the divergence is reports that change or confirm the
    state under the coded rule but are stale under refresh, and the states
    that follow from them.  Columns ``taxi_id, seq, publish_time,
    event_status, event_time, coded_outcome, refresh_outcome, coded_status,
    refresh_status``.

    The join key is ``(taxi_id, seq)``, so a hot taxi's events hash over
    every partition instead of landing in one.
    """
    r = refreshed.select(
        "taxi_id", "seq", F.col("outcome").alias("refresh_outcome"), F.col("status").alias("refresh_status")
    )
    c = coded.select(
        "taxi_id",
        "seq",
        "publish_time",
        "event_status",
        "event_time",
        F.col("outcome").alias("coded_outcome"),
        F.col("status").alias("coded_status"),
    )
    differs = (F.col("coded_outcome") != F.col("refresh_outcome")) | ~F.col("coded_status").eqNullSafe(
        F.col("refresh_status")
    )
    return c.join(r, ["taxi_id", "seq"]).where(differs).select(
        "taxi_id", "seq", "publish_time", "event_status", "event_time",
        "coded_outcome", "refresh_outcome", "coded_status", "refresh_status",
    )


def stale_events(tracked: DataFrame) -> DataFrame:
    """Reports that lost to the stored time, with how late they were (micros)."""
    return tracked.where(F.col("outcome") == "stale").select(
        "taxi_id",
        "seq",
        "publish_time",
        "event_status",
        "event_time",
        "since",
        (F.unix_micros("since") - F.unix_micros("event_time")).alias("lateness_us"),
    )


def stale_rate_per_taxi(tracked: DataFrame) -> DataFrame:
    return tracked.groupBy("taxi_id").agg(
        F.count("*").alias("events"), F.count_if(F.col("outcome") == "stale").alias("stale")
    ).withColumn("stale_share", F.col("stale") / F.col("events"))


def daily_taxi_activity(tracked: DataFrame) -> DataFrame:
    return tracked.groupBy("taxi_id", utc_date("publish_time").alias("day")).agg(
        F.count("*").alias("events"),
        F.count_if(F.col("outcome").isin("init", "change")).alias("changes"),
        F.count_if(F.col("outcome") == "stale").alias("stale"),
        F.min("publish_time").alias("first_seen"),
        F.max("publish_time").alias("last_seen"),
    )


def status_intervals(tracked: DataFrame, as_of=None) -> DataFrame:
    """The intervals each taxi held each stored status: ``taxi_id, status,
    start_us, end_us, closed``.

    Each init or change opens an interval at its ``since`` that ends at the
    ``since`` of the taxi's next init or change (``closed``), or at ``as_of``
    (default: the greatest event_time of all events).

    Ordering a taxi's changes needs the next change, so the changes are
    bucketed by seq blocks per taxi: within a (taxi, block) the next change is
    found by a window, and the last change of a block takes the first change
    of the taxi's next non-empty block from a per-block summary.
    """
    changes = tracked.where(F.col("outcome").isin("init", "change")).select(
        "taxi_id", "seq", "status", F.unix_micros("since").alias("start_us")
    )
    limit = (
        tracked.agg(F.max(F.unix_micros("event_time")).alias("as_of_us"))
        if as_of is None
        else tracked.sparkSession.range(1).select(F.unix_micros(utc_timestamp(as_of)).alias("as_of_us"))
    )
    nxt = next_in_order(changes, "taxi_id", "seq", ["start_us"])
    return nxt.join(F.broadcast(limit), how="cross").select(
        "taxi_id",
        "status",
        "start_us",
        F.coalesce(F.col("next_start_us"), F.col("as_of_us")).alias("end_us"),
        F.col("next_start_us").isNotNull().alias("closed"),
    )


def time_in_status(tracked: DataFrame, as_of=None) -> DataFrame:
    """Time each taxi held each stored status (negative intervals count zero)."""
    intervals = status_intervals(tracked, as_of)
    length = F.greatest(F.col("end_us") - F.col("start_us"), F.lit(0))
    return intervals.groupBy("taxi_id", "status").agg(
        F.sum(length).cast("long").alias("duration_us"), F.count("*").alias("intervals")
    )


def status_dwell_quantiles(tracked: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per stored status: how long taxis stay in it before the next accepted
    change (closed intervals only), as approximate p50, p90 and p99 in seconds,
    with the mean and the number of intervals.  The quantile sketches merge
    across partitions, so the three or so status groups never gather rows."""
    intervals = status_intervals(tracked).where("closed")
    seconds = F.greatest(F.col("end_us") - F.col("start_us"), F.lit(0)) / F.lit(1_000_000.0)
    q = F.percentile_approx(seconds, [0.5, 0.9, 0.99], accuracy)
    return intervals.groupBy("status").agg(
        F.count("*").alias("intervals"), F.avg(seconds).alias("mean_s"), q.alias("q")
    ).select("status", "intervals", "mean_s", F.col("q")[0].alias("p50_s"), F.col("q")[1].alias("p90_s"), F.col("q")[2].alias("p99_s"))


def fleet_utilisation_hourly(snapshot: DataFrame, statuses=KNOWN_STATUSES) -> DataFrame:
    """Share of tracked taxis in each status at every hour end, from
    :func:`hourly_status_snapshot`."""
    return snapshot.select(
        "hour_end",
        "taxis",
        *[F.when(F.col("taxis") > 0, F.col(s) / F.col("taxis")).alias(f"{s}_share") for s in statuses],
    )


SEQ_BLOCK = 1 << 20


def next_in_order(df: DataFrame, key: str, order: str, value_cols: list[str], block: int = SEQ_BLOCK) -> DataFrame:
    """Add ``next_<col>`` for each of ``value_cols``: the values of the following
    row of the same ``key`` by ``order`` (a unique, integer column).

    Rows are windowed per (key, order block), so no window partition holds more
    than one block of a key; the following row across a block boundary comes
    from a per-block summary (first row of each block), itself windowed per
    key over blocks.
    """
    blk = F.floor(F.col(order) / F.lit(block)).cast("long")
    d = df.withColumn("_blk", blk)
    w = Window.partitionBy(key, "_blk").orderBy(order)
    d = d.select("*", *[F.lead(c).over(w).alias("next_" + c) for c in value_cols])
    heads = d.groupBy(key, "_blk").agg(F.min_by(F.struct(*value_cols), F.col(order)).alias("_head"))
    wb = Window.partitionBy(key).orderBy("_blk")
    heads = heads.select(key, "_blk", F.lead("_head").over(wb).alias("_next_head"))
    d = d.join(heads, [key, "_blk"], "left")
    for c in value_cols:
        d = d.withColumn("next_" + c, F.coalesce(F.col("next_" + c), F.col("_next_head." + c)))
    return d.drop("_blk", "_next_head")


def running_counts_per_minute(tracked: DataFrame, statuses=KNOWN_STATUSES) -> DataFrame:
    """Cumulative fleet totals after each 1-minute bucket of publish time.

    Deltas are summed per bucket first; the running sum then covers one row
    per bucket, computed per day with day offsets.
    """
    deltas = status_deltas(tracked.withColumn("_bucket", floor_to("publish_time", MICROS_PER_MINUTE)), statuses, keep=["_bucket"])
    per_bucket = deltas.groupBy(
        F.timestamp_micros(F.unix_micros("_bucket") + MICROS_PER_MINUTE).alias("bucket_end")
    ).agg(*[F.sum(s).alias(s) for s in statuses], F.count("*").alias("events"))
    per_bucket = per_bucket.withColumn("_day", utc_date(F.timestamp_micros(F.unix_micros("bucket_end") - 1)))
    per_bucket = per_bucket.checkpoint(eager=True)
    out = running_sum(per_bucket, ["bucket_end"], [*statuses, "events"], "_day")
    return out.select("bucket_end", *statuses, "events")


def metrics_panes(tracked: DataFrame, seconds: int = 60, max_events: int = 5000, statuses=KNOWN_STATUSES) -> DataFrame:
    """The cumulative metrics the live counter publishes, one row per pane.

    A pane closes after ``seconds`` of publish time or ``max_events`` events,
    whichever comes first: events are cut by time bucket and, inside a
    bucket, by runs of ``max_events`` consecutive seq values (which hold at
    most that many events).  Panes are ordered by bucket, then run; each row
    carries the totals of all events up to the end of its pane.
    """
    bucket_us = seconds * 1_000_000
    d = status_deltas(
        tracked.withColumn("_bucket", floor_to("publish_time", bucket_us)).withColumn(
            "_run", F.floor(F.col("seq") / F.lit(max_events)).cast("long")
        ),
        statuses,
        keep=["_bucket", "_run"],
    )
    panes = d.groupBy("_bucket", "_run").agg(*[F.sum(s).alias(s) for s in statuses], F.count("*").alias("events"))
    panes = panes.withColumns({"_day": utc_date("_bucket"), "pane": F.lit(1)}).checkpoint(eager=True)
    out = running_sum(panes, ["_bucket", "_run"], [*statuses, "events", "pane"], "_day")
    return out.select(
        "pane",
        F.timestamp_micros(F.unix_micros("_bucket") + F.lit(bucket_us)).alias("pane_end"),
        "events",
        *statuses,
    )


def flapping_taxis(transitions_with_time: DataFrame, threshold: int = 3, length_minutes: int = 10) -> DataFrame:
    """Taxis with at least ``threshold`` changes in a sliding window of publish time.

    Windows are ``length_minutes`` long and start at every whole minute.  Changes are
    counted per minute, and the minutes of all windows that start in one hour are added up
    together, so a change is not copied into each of its windows.
    """
    minute = F.unix_micros(floor_to("publish_time", MICROS_PER_MINUTE)) / F.lit(MICROS_PER_MINUTE)
    minutes = transitions_with_time.groupBy("taxi_id", minute.cast("long").alias("minute")).agg(F.count("*").alias("n"))
    first, last = (F.floor((F.col("minute") - back) / 60) for back in (length_minutes - 1, 0))
    hours = minutes.withColumn("hour", F.explode(F.sequence(first, last))).groupBy("taxi_id", "hour").agg(
        F.collect_list(F.struct("minute", "n")).alias("counts"), F.sum("n").alias("n")
    )

    def changes(start: Column) -> Column:
        inside = F.filter("counts", lambda c: (c.minute >= start) & (c.minute < start + length_minutes))
        return F.aggregate(inside, F.lit(0).cast("long"), lambda total, c: total + c.n)

    starts = F.sequence(F.col("hour") * 60, F.col("hour") * 60 + 59)
    windows = F.transform(starts, lambda start: F.struct(start.alias("start"), changes(start).alias("changes")))
    return (
        hours.where(F.col("n") >= threshold)
        .select("taxi_id", F.explode(windows).alias("w"))
        .where(F.col("w.changes") >= threshold)
        .select(
            "taxi_id",
            F.timestamp_seconds(F.col("w.start") * 60).alias("window_start"),
            F.timestamp_seconds((F.col("w.start") + length_minutes) * 60).alias("window_end"),
            "w.changes",
        )
    )
