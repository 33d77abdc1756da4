"""Fleet views checked against brute-force pandas computations on the feed."""

import re

import numpy as np
import pandas as pd
import pyspark.sql.functions as F
import pytest

from statusflow.operators import fleet as FL
from statusflow.operators import markov as MK
from statusflow.operators import sessions as SE
from statusflow.operators import sketches as SK
from statusflow.operators import validation as V
from statusflow.operators.selection import lower_median_per_key
from statusflow.operators.tracking import track_status
from statusflow.sources import read_messages


@pytest.fixture(scope="module")
def feed(spark, sf001):
    events = V.valid_events(read_messages(spark, sf001)).cache()
    tracked = track_status(events, chunk_rows=2000).cache()
    return events, tracked


def _pdf(df):
    out = df.toPandas()
    for c in out.columns:
        if str(out[c].dtype).startswith("datetime64"):
            out[c] = out[c].astype("datetime64[us]").astype("int64")
    return out


def test_summed_deltas_equal_snapshot(feed):
    _, tracked = feed
    totals = FL.sum_deltas(FL.status_deltas(tracked)).first()
    counts = FL.count_by_status(FL.current_status(tracked)).first()
    assert (totals.busy, totals.available, totals.idle) == (counts.busy, counts.available, counts.idle)
    assert all(r.matches for r in FL.delta_snapshot_reconciliation(FL.status_deltas(tracked), FL.current_status(tracked)).collect())


def test_hourly_snapshot_and_as_of(feed):
    _, tracked = feed
    t = _pdf(tracked.select("taxi_id", "seq", "publish_time", "status"))
    got = _pdf(FL.hourly_status_snapshot(tracked)).set_index("hour_end")
    hour = 3600 * 10**6
    lo, hi = t.publish_time.min(), t.publish_time.max()
    first = (lo // hour + 1) * hour
    last = -(-hi // hour) * hour
    assert list(got.index) == list(range(first, last + 1, hour))
    for h in list(got.index)[:: max(1, len(got) // 12)]:
        snap = t[t.publish_time < h].sort_values("seq").groupby("taxi_id").status.last()
        row = got.loc[h]
        assert (row.busy, row.available, row.idle, row.taxis) == (
            (snap == "busy").sum(), (snap == "available").sum(), (snap == "idle").sum(), len(snap)
        )
    at = FL.status_counts_as_of(tracked, "2024-03-07 12:00:00").first()
    cut = pd.Timestamp("2024-03-07 12:00:00").value // 1000
    snap = t[t.publish_time < cut].sort_values("seq").groupby("taxi_id").status.last()
    assert (at.busy, at.available, at.idle, at.taxis) == ((snap == "busy").sum(), (snap == "available").sum(), (snap == "idle").sum(), len(snap))


def test_time_in_status(feed):
    _, tracked = feed
    t = _pdf(tracked.select("taxi_id", "seq", "outcome", "status", "since", "event_time"))
    as_of = t.event_time.max()
    ch = t[t.outcome.isin(["init", "change"])].sort_values(["taxi_id", "seq"])
    ch["end"] = ch.groupby("taxi_id").since.shift(-1).fillna(as_of).astype("int64")
    ch["len"] = (ch.end - ch.since).clip(lower=0)
    want = ch.groupby(["taxi_id", "status"]).agg(duration_us=("len", "sum"), intervals=("len", "size")).reset_index()
    got = _pdf(FL.time_in_status(tracked))
    merged = want.merge(got, on=["taxi_id", "status"], suffixes=("_w", "_g"), how="outer")
    assert len(merged) == len(want) == len(got)
    assert (merged.duration_us_w == merged.duration_us_g).all() and (merged.intervals_w == merged.intervals_g).all()


def test_running_counts_and_panes_end_at_totals(feed):
    _, tracked = feed
    totals = FL.sum_deltas(FL.status_deltas(tracked)).first()
    last = FL.running_counts_per_minute(tracked).orderBy(F.desc("bucket_end")).first()
    assert (last.busy, last.available, last.idle, last.events) == (totals.busy, totals.available, totals.idle, totals.events)
    panes = _pdf(FL.metrics_panes(tracked, 60, 100)).sort_values("pane")
    assert list(panes.pane) == list(range(1, len(panes) + 1))
    assert (np.diff(panes.events) > 0).all() and (np.diff(panes.events) <= 100).all()
    end = panes.iloc[-1]
    assert (end.busy, end.available, end.idle, end.events) == (totals.busy, totals.available, totals.idle, totals.events)


def test_transitions_matrix(feed):
    _, tracked = feed
    tr = _pdf(FL.status_transitions(tracked))
    m = _pdf(FL.transition_matrix(FL.status_transitions(tracked)))
    want = tr.groupby(["from_status", "to_status"]).agg(changes=("seq", "size"), taxis=("taxi_id", "nunique")).reset_index()
    merged = want.merge(m, on=["from_status", "to_status"], suffixes=("_w", "_g"))
    assert len(merged) == len(want) == len(m)
    assert (merged.changes_w == merged.changes_g).all() and (merged.taxis_w == merged.taxis_g).all()
    assert np.allclose(m.groupby("from_status").share.sum(), 1.0)


def test_gaps_and_sessions(feed):
    events, _ = feed
    e = _pdf(events.select("taxi_id", "message_id", "publish_time")).sort_values(["taxi_id", "publish_time"])
    e["prev"] = e.groupby("taxi_id").publish_time.shift(1)
    gap = 2 * 3600 * 10**6
    want_gaps = e[(e.publish_time - e.prev) >= gap][["taxi_id", "prev", "publish_time"]].drop_duplicates()
    got_gaps = _pdf(SE.reporting_gaps(events))
    assert len(got_gaps) == len(want_gaps)
    assert set(zip(got_gaps.taxi_id, got_gaps.gap_start, got_gaps.gap_end)) == set(zip(want_gaps.taxi_id, want_gaps.prev.astype("int64"), want_gaps.publish_time))

    s_gap = 30 * 60 * 10**6
    e["start"] = e.prev.isna() | ((e.publish_time - e.prev) >= s_gap)
    e["sid"] = e.groupby("taxi_id").start.cumsum()
    want = e.groupby(["taxi_id", "sid"]).agg(session_start=("publish_time", "min"), last=("publish_time", "max"), events=("message_id", "nunique")).reset_index()
    got = _pdf(SE.reporting_sessions(events))
    assert len(got) == len(want)
    w = set(zip(want.taxi_id, want.session_start, want["last"] + s_gap, want.events))
    g = set(zip(got.taxi_id, got.session_start, got.session_end, got.events))
    assert w == g


def test_lower_median_is_exact(feed, spark):
    events, _ = feed
    lags = events.select("taxi_id", (F.unix_micros("publish_time") - F.unix_micros("status_time")).alias("lag"))
    p = lags.toPandas().sort_values(["taxi_id", "lag"])
    want = p.groupby("taxi_id").lag.apply(lambda s: s.iloc[(len(s) - 1) // 2])
    got = lower_median_per_key(lags, "taxi_id", "lag").toPandas().set_index("taxi_id").value
    assert (got.sort_index() == want.sort_index()).all()


def test_sketch_bounds(feed):
    events, _ = feed
    e = _pdf(events.select("taxi_id", "message_id", "publish_time", "status_time"))
    n = len(e)
    hh = _pdf(SK.heavy_hitters(events, 0.01, 0.001)).set_index("taxi_id").messages_estimate
    true = e.groupby("taxi_id").size()
    assert set(true[true >= 0.01 * n].index) <= set(hh.index)
    assert (true[hh.index] >= (0.01 - 0.001) * n).all()
    assert ((hh - true[hh.index]).abs() <= 0.001 * n).all()

    hours = _pdf(SK.approx_distinct_per_hour(events)).set_index("hour_start")
    e["hour"] = e.publish_time // (3600 * 10**6) * (3600 * 10**6)
    exact = e.groupby("hour").taxi_id.nunique()
    rel = (hours.taxis_estimate - exact[hours.index]).abs() / exact[hours.index]
    assert (rel <= 0.05).all()

    q = _pdf(SK.approx_lag_quantiles(events)).set_index("day")
    e["day"] = e.publish_time // (86400 * 10**6)
    e["lag_ms"] = (e.publish_time - e.status_time) / 1000.0
    for day, grp in e.groupby("day"):
        lags = np.sort(grp.lag_ms.to_numpy())
        row = q.loc[pd.Timestamp(day * 86400, unit="s").date()]
        for qq, col in ((0.5, "p50_ms"), (0.9, "p90_ms"), (0.99, "p99_ms")):
            lo = np.searchsorted(lags, row[col], "left")
            hi = np.searchsorted(lags, row[col], "right")
            assert lo <= (qq + 0.01) * len(lags) and hi >= (qq - 0.01) * len(lags)


def test_hash_sample_is_reproducible_and_sized(spark, sf001):
    m = V.distinct_seq(read_messages(spark, sf001).select("seq", "message_id", "publish_time", "payload"))
    n = m.count()
    a = {r.seq for r in SK.hash_sample(m, 0.01, 7).collect()}
    b = {r.seq for r in SK.hash_sample(m.repartition(3), 0.01, 7).collect()}
    assert a == b
    assert abs(len(a) - 0.01 * n) <= 4 * np.sqrt(n * 0.01 * 0.99)
    assert a != {r.seq for r in SK.hash_sample(m, 0.01, 8).collect()}


def test_markov_solvers():
    p = np.array([[0, 0.5, 0.5], [0.7, 0, 0.3], [0.6, 0.4, 0]])
    pi = MK.stationary_from_matrix(p)
    assert np.allclose(pi @ p, pi) and np.isclose(pi.sum(), 1)
    h = MK.hitting_times(p, 0)
    assert h[0] == 0 and np.isclose(h[1], 1 + 0.3 * h[2]) and np.isclose(h[2], 1 + 0.4 * h[1])
    periodic = np.array([[0, 1.0, 0], [1.0, 0, 0], [0, 0, 1.0]])
    assert MK.stationary_from_matrix(periodic) is None
    assert MK.stationary_from_matrix(np.array([[0, 1.0, 0], [1.0, 0, 0], [0, 0, 0]])) is None


def test_dwell_quantiles_and_utilisation(feed):
    _, tracked = feed
    t = _pdf(tracked.select("taxi_id", "seq", "outcome", "status", "since"))
    ch = t[t.outcome.isin(["init", "change"])].sort_values(["taxi_id", "seq"])
    ch["end"] = ch.groupby("taxi_id").since.shift(-1)
    closed = ch.dropna(subset=["end"])
    secs = ((closed.end - closed.since).clip(lower=0) / 1e6)
    got = _pdf(FL.status_dwell_quantiles(tracked)).set_index("status")
    for status, grp in secs.groupby(closed.status):
        vals = np.sort(grp.to_numpy())
        row = got.loc[status]
        assert row.intervals == len(vals) and np.isclose(row.mean_s, vals.mean())
        for q, col in ((0.5, "p50_s"), (0.9, "p90_s"), (0.99, "p99_s")):
            rank = np.searchsorted(vals, row[col], "right")
            assert abs(rank - q * len(vals)) <= 0.01 * len(vals) + 1
    util = _pdf(FL.fleet_utilisation_hourly(FL.hourly_status_snapshot(tracked)))
    assert ((util.busy_share + util.available_share + util.idle_share) <= 1.0 + 1e-9).all()


def test_results_do_not_depend_on_session_time_zone(spark, feed):
    _, tracked = feed
    before = spark.conf.get("spark.sql.session.timeZone")
    utc = FL.status_counts_as_of(tracked, "2024-03-07 12:00:00").first()
    hours_utc = sorted((r.hour_start, r.reports) for r in SK.approx_distinct_per_hour(feed[0]).collect())
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        assert FL.status_counts_as_of(tracked, "2024-03-07 12:00:00").first() == utc
        shifted = sorted((r.hour_start, r.reports) for r in SK.approx_distinct_per_hour(feed[0]).collect())
        assert [n for _, n in shifted] == [n for _, n in hours_utc]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_flapping_does_not_copy_changes_into_every_window(spark):
    seconds = [0, 59, 60, 540, 599, 600, 3_595, 3_605, 3_610, 90_000]
    rows = [(k, s) for k in (1, 2) for s in seconds[: 10 - k]]
    changes = spark.createDataFrame(rows, "taxi_id long, second long").select("taxi_id", F.timestamp_seconds("second").alias("publish_time"))
    found = FL.flapping_taxis(changes, threshold=3)
    expected = {}
    for taxi in (1, 2):
        for start in range(-600, 91_000, 60):
            n = sum(k == taxi and start <= s < start + 600 for k, s in rows)
            if n >= 3:
                expected[taxi, start, start + 600] = n
    got = found.select("taxi_id", F.unix_seconds("window_start").alias("a"), F.unix_seconds("window_end").alias("b"), "changes").collect()
    assert {(r.taxi_id, r.a, r.b): r.changes for r in got} == expected and len(got) == len(expected)
    assert "Expand" not in found._jdf.queryExecution().executedPlan().toString()


def test_distinct_taxis_are_estimated_once_an_hour_not_once_a_message(spark):
    events = spark.range(50).selectExpr("id % 7 taxi_id", "cast(id as string) message_id", "timestamp_seconds(id * 200) publish_time")
    found = SK.approx_distinct_per_hour(events)
    assert sorted((r.taxis_estimate, r.reports) for r in found.collect()) == [(7, 14), (7, 18), (7, 18)]
    steps = found._jdf.queryExecution().executedPlan().toString().splitlines()
    assert not [s for s in steps if "approx_count_distinct" in s and "message_id" in s.split("functions=")[0]]


def test_sessions_take_more_tasks_for_more_reports(spark):
    events = spark.range(6000).selectExpr(
        "id % 7 AS taxi_id", "string(id) AS message_id", "timestamp_seconds(id * 60 + int(id / 500) * 7200) AS publish_time"
    ).localCheckpoint()
    sessions = SE.reporting_sessions(events, rows_per_task=250)
    dealt = re.findall(r"hashpartitioning\(taxi_id#\d+L, chunk#\d+L, (\d+)\), REPARTITION_BY_NUM", sessions._jdf.queryExecution().toString())
    assert dealt and set(dealt) == {"24"}
    assert sorted(sessions.collect()) == sorted(SE.reporting_sessions(events).collect())
    assert sessions.count() == 7 * 12
