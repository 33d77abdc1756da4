"""Dead-letter ages and seed drift against plain Python over the same rows."""

import collections
import json

import pytest

from statusflow.operators import profiles as PR
from statusflow.operators import saved_state as SS
from statusflow.operators import validation as V
from statusflow.sources import read_dead_letters, read_messages, read_taxi_state
from tests.helpers import fold_reference, validate_reference


def _micros(ts):
    return (ts.replace(tzinfo=None) - ts.__class__(1970, 1, 1)) // ts.resolution


def _within_rank(sorted_values, got, p, accuracy):
    """``got`` is a sample value whose rank is within the sketch's error of p."""
    n = len(sorted_values)
    slack = n / accuracy + 1
    lo = sum(1 for v in sorted_values if v < got)
    hi = sum(1 for v in sorted_values if v <= got)
    target = p * n
    return got in sorted_values and lo - slack <= target <= hi + slack


@pytest.mark.parametrize("which", ["odd", "sf001"])
def test_dead_letter_age_report(spark, request, which):
    table_dir = request.getfixturevalue(which)
    rows = {}
    for r in read_dead_letters(spark, table_dir).collect():
        rows.setdefault(r.seq, r)
    as_of = max(r.publish_time for r in rows.values())
    ages = collections.defaultdict(list)
    for r in rows.values():
        reason = validate_reference(r.payload)[0]
        marked = reason is None and "bad" in bytes(r.payload).decode("utf-8")
        ages[reason or ("marker" if marked else "valid")].append(_micros(as_of) - _micros(r.publish_time))
    got = {r.category: r for r in PR.dead_letter_age_report(read_dead_letters(spark, table_dir)).collect()}
    assert set(got) == set(ages)
    for cat, values in ages.items():
        values.sort()
        g = got[cat]
        assert g.messages == len(values)
        assert g.as_of == as_of
        assert (g.min_age_us, g.max_age_us) == (values[0], values[-1])
        assert g.older_than_day == sum(1 for v in values if v > 86_400_000_000)
        assert _within_rank(values, g.p50_age_us, 0.5, 10_000)
        assert _within_rank(values, g.p90_age_us, 0.9, 10_000)


def test_dead_letter_age_report_fixed_moment(spark, odd):
    import datetime

    moment = datetime.datetime(2024, 3, 12)
    got = PR.dead_letter_age_report(read_dead_letters(spark, odd), as_of=moment).collect()
    assert got and all(r.as_of == moment and r.min_age_us > 0 for r in got)


@pytest.mark.parametrize("which", ["odd", "sf001"])
def test_seed_drift(spark, request, which):
    table_dir = request.getfixturevalue(which)
    first = {}
    for r in sorted(read_messages(spark, table_dir).select("seq", "payload").collect(), key=lambda r: r.seq):
        reason, tid, status, us = validate_reference(r.payload)
        if reason is None and tid not in first:
            first[tid] = (r.seq, status, us)
    want = {}
    for s in read_taxi_state(spark, table_dir).collect():
        probe = json.dumps({"taxi_id": 1, "taxi_status": "x", "status_time": s.status_time}).encode()
        saved_us = validate_reference(probe)[3]
        if saved_us is None or s.taxi_id not in first:
            continue
        seq, status, us = first[s.taxi_id]
        want[s.taxi_id] = (s.status, seq, status, status == s.status, us - saved_us, us <= saved_us)
    events = V.valid_events(read_messages(spark, table_dir))
    got = {
        r.taxi_id: (r.saved_status, r.first_seq, r.first_status, r.same_status, r.drift_us, r.first_is_stale)
        for r in SS.seed_drift(read_taxi_state(spark, table_dir), events).collect()
    }
    assert want and got == want


@pytest.mark.parametrize("which", ["odd", "sf001"])
def test_staleness_rule_divergence(spark, request, which):
    from statusflow.plans import status

    table_dir = request.getfixturevalue(which)
    events = V.valid_events(read_messages(spark, table_dir), dedupe=False)
    rows = [
        (r.taxi_id, r.seq, r.taxi_status, _micros(r.status_time))
        for r in events.select("taxi_id", "seq", "taxi_status", "status_time").collect()
    ]
    coded = fold_reference(rows)
    refreshed = fold_reference(rows, refresh=True)
    want = {
        seq: (c[0], refreshed[seq][0], c[2], refreshed[seq][2])
        for seq, c in coded.items()
        if c[0] != refreshed[seq][0] or c[2] != refreshed[seq][2]
    }
    got = {
        r.seq: (r.coded_outcome, r.refresh_outcome, r.coded_status, r.refresh_status)
        for r in status.staleness_rule_divergence(spark, table_dir).collect()
    }
    assert got == want
    if which == "sf001":
        assert want
    # A report stale under the coded rule is stale under the refresh rule too.
    assert not any(c == "stale" and r != "stale" for c, r, _, _ in got.values())
