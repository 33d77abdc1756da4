"""Edges of the feed's jobs: number spelling, unreachable statuses, broker columns, interleaved loads, silent taxis."""

import collections
import functools
import math
import os

import duckdb
import pytest
from pyspark.sql import functions as F

from statusflow.operators import markov as MK
from statusflow.operators import validation as V
from statusflow.plans import status
from statusflow.sources import from_broker, read_messages, to_broker


def test_numeric_status_keeps_its_spelling(spark):
    # Made-up payloads.
    statuses = {"7.10": "7.10", "1e2": "1e2", "-0.0": "-0.0", "12": "12", "true": "true", '"7.10"': "7.10", "3, \"taxi_status\" : 4.50": "4.50"}
    rows = [
        (i, str(i), f'{{"taxi_id": 1, "taxi_status": {s}, "status_time": "2024-03-04 12:00:01.5"}}'.encode())
        for i, s in enumerate(statuses)
    ]
    messages = spark.createDataFrame(rows, "seq long, message_id string, payload binary").withColumn("publish_time", F.current_timestamp())
    got = {r.seq: r.taxi_status for r in V.valid_events(messages).collect()}
    assert got == dict(enumerate(statuses.values()))


@pytest.mark.parametrize(
    "changes,expected",
    [
        ([("busy", "idle", 1.0), ("idle", "busy", 0.5), ("idle", "available", 0.5), ("available", "busy", 1.0)], {"busy": 0, "available": 1, "idle": 1.5}),
        ([("available", "busy", 0.5), ("available", "idle", 0.5)], {"busy": 0, "available": math.inf, "idle": None}),
        ([("available", "busy", 1.0), ("busy", "idle", 1.0)], {"busy": 0, "available": 1, "idle": None}),
        ([], {"busy": 0, "available": None, "idle": None}),
    ],
)
def test_expected_changes(spark, changes, expected):
    p = spark.createDataFrame(changes, "from_status string, to_status string, p double")
    assert {r.status: r.expected_changes for r in MK.expected_changes_to(p).collect()} == pytest.approx(expected)


def test_broker_columns_map_to_messages_and_back(spark):
    # Made-up broker records of a topic of two partitions.
    rows = [(0, 5, b"k", b"{}"), (1, 5, None, None), (0, 6, None, b"\xff")]
    records = spark.createDataFrame(rows, "partition int, offset long, key binary, value binary").withColumn("timestamp", F.lit("2024-03-04").cast("timestamp"))
    messages = from_broker(records, partitions=2)
    assert sorted((r.seq, r.message_id, r.payload) for r in messages.collect()) == [(10, "0-5", b"{}"), (11, "1-5", None), (12, "0-6", b"\xff")]
    assert collections.Counter(r.value for r in to_broker(messages).collect()) == collections.Counter([b"{}", None, b"\xff"])


def test_silent_and_disagreeing_taxis(spark, sf001):
    events = V.valid_events(read_messages(spark, sf001)).orderBy("seq").collect()
    tracked = {r.taxi_id: r.status for r in status.current_status_per_taxi(spark, sf001).collect()}
    seen, arrived, timed = {}, {}, {}
    for e in events:
        seen[e.taxi_id] = max(e.publish_time, seen.get(e.taxi_id, e.publish_time))
        arrived[e.taxi_id] = e.taxi_status
        if e.taxi_id not in timed or e.status_time > timed[e.taxi_id][0]:
            timed[e.taxi_id] = (e.status_time, e.taxi_status)
    end = max(seen.values())
    silent = {(t, s, tracked[t]) for t, s in seen.items() if (end - s).total_seconds() >= 6 * 3600}
    assert {(r.taxi_id, r.last_seen, r.status) for r in status.silent_taxis(spark, sf001).collect()} == silent
    differ = {(t, s, arrived[t], timed[t][1]) for t, s in tracked.items() if not s == arrived[t] == timed[t][1]}
    assert {tuple(r) for r in status.status_disagreement(spark, sf001).collect()} == differ
