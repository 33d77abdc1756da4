"""Reports over the feed against plain Python loops over its messages."""

import json
import os
from collections import Counter, defaultdict
from datetime import datetime, timedelta, timezone

import pyarrow.parquet as pq
import pytest

from statusflow.plans import feed, status, streams, windows

from helpers import fold_reference, validate_reference

EPOCH = datetime(1970, 1, 1)


def micros(moment):
    return (moment.replace(tzinfo=None) - EPOCH) // timedelta(microseconds=1)


def moment(us):
    return EPOCH + timedelta(microseconds=us)


@pytest.fixture(scope="module", params=["odd", "sf0.001"])
def folder(request, data_dir):
    return os.path.join(data_dir, request.param)


@pytest.fixture(scope="module")
def messages(folder):
    """One message per seq, with its validation result."""
    rows = pq.read_table(f"{folder}/status_messages.parquet").to_pylist()
    return {r["seq"]: r | {"published": micros(r["publish_time"]), "read": validate_reference(r["payload"])} for r in rows}


@pytest.fixture(scope="module")
def tracked(messages):
    """``(message, outcome, status, since)`` of every valid message, in seq order."""
    valid = [(m["read"][1], seq, m["read"][2], m["read"][3]) for seq, m in messages.items() if m["read"][0] is None]
    folded = fold_reference(valid)
    return [(messages[seq], folded[seq][0], folded[seq][2], folded[seq][3]) for seq in sorted(folded)]


def rows_of(df):
    return sorted(tuple(r) for r in df.collect())


def test_stale_reports(spark, folder, tracked):
    stale = [(m, status, since) for m, outcome, status, since in tracked if outcome == "stale"]
    expected = sorted(
        (m["read"][1], m["seq"], moment(m["published"]), m["read"][2], moment(m["read"][3]), moment(since), since - m["read"][3])
        for m, _, since in stale
    )
    assert rows_of(status.stale_events(spark, folder)) == expected
    events, lost = Counter(m["read"][1] for m, *_ in tracked), Counter(m["read"][1] for m, *_ in stale)
    assert rows_of(status.stale_rate_per_taxi(spark, folder)) == sorted((t, n, lost[t], lost[t] / n) for t, n in events.items())


def test_daily_activity(spark, folder, tracked):
    days = defaultdict(list)
    for m, outcome, *_ in tracked:
        days[m["read"][1], moment(m["published"]).date()].append((moment(m["published"]), outcome))
    expected = sorted(
        (taxi, day, len(found), sum(o in ("init", "change") for _, o in found), sum(o == "stale" for _, o in found), min(found)[0], max(found)[0])
        for (taxi, day), found in days.items()
    )
    assert rows_of(status.daily_taxi_activity(spark, folder)) == expected


@pytest.mark.parametrize("threshold", [1, 3])
def test_flapping_taxis(spark, folder, tracked, threshold):
    minute, found = 60_000_000, Counter()
    for m, outcome, *_ in tracked:
        if outcome == "change":
            found.update((m["read"][1], (m["published"] // minute - back) * minute) for back in range(10))
    expected = sorted((t, moment(w), moment(w + 10 * minute), n) for (t, w), n in found.items() if n >= threshold)
    assert rows_of(status.flapping_taxis(spark, folder, threshold)) == expected


def test_metrics_message(spark, folder, tracked):
    last = {m["read"][1]: status for m, _, status, _ in tracked}
    counts = Counter(last.values())
    before = datetime.now(timezone.utc).replace(tzinfo=None)
    rows = status.format_metrics_json(spark, folder).collect()
    assert len(rows) == 1
    message = json.loads(rows[0].payload)
    assert message == {s: counts[s] for s in ("busy", "available", "idle")} | {"timestamp": rows[0].timestamp}
    assert (rows[0].busy, rows[0].available, rows[0].idle) == (counts["busy"], counts["available"], counts["idle"])
    written = datetime.strptime(rows[0].timestamp, "%Y-%m-%d %H:%M:%S.%f")
    assert before - timedelta(seconds=1) < written < before + timedelta(minutes=5) and len(rows[0].timestamp) == 26


def test_hourly_volume(spark, folder, messages):
    hours = defaultdict(list)
    for m in messages.values():
        hours[m["published"] // 3_600_000_000].append(m)

    def marked(payload):
        try:
            return "bad" in (payload or b"").decode()
        except UnicodeDecodeError:
            return False

    expected = sorted(
        (
            moment(hour * 3_600_000_000), len(found), len({m["message_id"] for m in found}), sum(m["read"][0] is None for m in found),
            sum(m["read"][0] is not None for m in found), sum(marked(m["payload"]) for m in found),
        )
        for hour, found in hours.items()
    )
    assert rows_of(feed.hourly_message_volume(spark, folder)) == expected


def test_epoch_millis(spark, folder, messages):
    expected = {}
    for seq, m in messages.items():
        try:
            report = json.loads((m["payload"] or b"").decode().removeprefix("\ufeff"))
        except ValueError:
            continue
        if isinstance(report, dict) and isinstance(text := report.get("status_time"), str):
            probe = json.dumps({"taxi_id": 1, "taxi_status": "busy", "status_time": text}).encode()
            us = validate_reference(probe)[3]
            expected[seq] = (text, None if us is None else us / 1000)
    got = feed.status_time_epoch_millis(spark, folder).collect()
    assert len(got) == len(expected) and {r.seq: (r.status_time_text, r.epoch_millis) for r in got} == expected


def test_snapshot_counts_per_window(spark, folder):
    first = {}
    for r in sorted(feed.typed_taxi_rows(spark, folder).collect(), key=lambda r: r.seq):
        first.setdefault((r.id, micros(r.publish_time) // 10_000_000), r.status)
    counts = Counter((window, status) for (_, window), status in first.items())
    expected = sorted((moment(w * 10_000_000), s, n) for (w, s), n in counts.items())
    assert rows_of(windows.windowed_status_snapshot_counts(spark, folder)) == expected


def test_events_table(spark, folder, messages):
    expected = sorted(
        (seq, m["message_id"], moment(m["published"]), *m["read"][1:3], moment(m["read"][3]), moment(m["read"][3]).date())
        for seq, m in messages.items()
        if m["read"][0] is None
    )
    assert rows_of(streams.write_status_events_table(spark, folder)) == expected


def test_landed_table_is_partitioned_by_date(spark, folder, messages, scratch_dir):
    expected = {}
    for seq in sorted(messages):
        m = messages[seq]
        first = expected.setdefault(m["message_id"], [m["message_id"], seq, moment(m["published"]), m["delivery_attempt"], m["payload"], 0])
        first[-1] += 1
    for _ in range(2):  # the second run resumes and lands nothing twice
        landed = streams.continue_landing(spark, folder, scratch_dir)
        got = {r.message_id: [*r[:4], None if r.payload is None else bytes(r.payload), r.deliveries] for r in landed.collect()}
        assert got == expected and landed.count() == len(expected)
    table = streams.landed_table(spark, scratch_dir)
    dates = {name for name in os.listdir(f"{table.path}/{table.version}/messages") if "=" in name}
    assert dates == {f"publish_date={m[2].date()}" for m in expected.values()}
