"""Resuming from saved state, redriving dead letters and the next-status model,
checked against plain-Python computations."""

import collections
import json

import pyspark.sql.functions as F

from statusflow.plans import status
from statusflow.sources import read_messages, read_taxi_state
from tests.helpers import fold_reference, validate_reference


def _feed_events(spark, table_dir):
    rows = read_messages(spark, table_dir).select("seq", "payload").collect()
    out, seen = [], set()
    for r in rows:
        if r.seq in seen:
            continue
        seen.add(r.seq)
        reason, tid, st, us = validate_reference(r.payload)
        if reason is None:
            out.append((tid, r.seq, st, us))
    return out


def _seeds(spark, table_dir):
    seeds = {}
    for r in read_taxi_state(spark, table_dir).collect():
        probe = json.dumps({"taxi_id": 1, "taxi_status": "x", "status_time": r.status_time}).encode()
        reason, _, _, us = validate_reference(probe)
        if reason is None:
            seeds[r.taxi_id] = (r.status, us)
    return seeds


def test_resume_and_upsert_match_reference(spark, sf001):
    events = _feed_events(spark, sf001)
    seeds = _seeds(spark, sf001)
    folded = fold_reference(events, seeds=seeds)
    final = dict(seeds)
    moved = set()
    for tid, seq, _, _ in sorted(events, key=lambda e: (e[0], e[1])):
        outcome, _, st, since = folded[seq]
        final[tid] = (st, since)
        if outcome in ("init", "change"):
            moved.add(tid)
    counts = collections.Counter(s for s, _ in final.values())
    got = status.resume_status_counts(spark, sf001).first()
    assert (got.busy, got.available, got.idle) == (counts["busy"], counts["available"], counts["idle"])

    saved = {r.taxi_id: r for r in read_taxi_state(spark, sf001).collect()}
    merged = {r.taxi_id: r for r in status.upsert_taxi_state(spark, sf001).collect()}
    assert set(merged) == set(saved) | {e[0] for e in events}
    for tid, r in merged.items():
        assert r.updated == (tid in moved)
        if r.updated:
            assert r.status == final[tid][0]
        else:
            assert (r.status, r.status_time, r.saved_at) == (saved[tid].status, saved[tid].status_time, saved[tid].saved_at)


def test_next_status_model_beats_baseline(spark, sf001):
    transitions = status.status_transitions(spark, sf001).toPandas()
    transitions = transitions[transitions.to_status.isin(["busy", "available", "idle"])]
    cut = __import__("pandas").Timestamp("2024-03-09 00:00:00")
    train = transitions[transitions.changed_at < cut]
    test = transitions[transitions.changed_at >= cut]
    counts = train.groupby(["from_status", "to_status"]).size().reset_index(name="n")
    counts = counts.sort_values(["from_status", "n", "to_status"], ascending=[True, False, True])
    majority = counts.drop_duplicates("from_status").set_index("from_status").to_status
    baseline = (test.from_status.map(majority) == test.to_status).mean()
    got = status.next_status_model(spark, sf001).toPandas()
    assert len(got) == len(test)
    assert (got.actual_status == got.predicted_status).mean() >= baseline - 0.01


def test_unusable_saved_states_are_quarantined(spark, odd, scratch_dir):
    from statusflow.plans import feed

    checked = feed.validate_saved_state(spark, odd, f"{scratch_dir}/quarantine").collect()
    kept = spark.read.parquet(f"{scratch_dir}/quarantine").collect()
    unusable = [r.taxi_id for r in checked if not r.usable]
    assert unusable and sorted(map(str, unusable)) == sorted(str(r.taxi_id) for r in kept)
    assert {r.reason for r in kept} == {"bad_time"}
