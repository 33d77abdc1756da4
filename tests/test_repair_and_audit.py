"""Repaired reports read back with the same values; the audit finds what is lost or repeated."""

import json
import os
from datetime import datetime, timedelta, timezone

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from statusflow.operators import validation as V
from statusflow.operators.repair import repair_rejects
from statusflow.plans import feed, streams
from statusflow.sources import MESSAGE_SCHEMA, read_messages, read_stream
from statusflow.streaming import feed_streams as FS
from statusflow.streaming.runner import run_to_end

NOON = datetime(2024, 3, 4, 12, 0, 1, tzinfo=timezone.utc)
# made-up times, with what each means; None stays in quarantine
TIMES = {
    "2024-03-04T12:00:01Z": NOON,
    "2024-3-4 12:0:1": NOON,
    "2024-03-04 12:00:01.25+00:00": NOON + timedelta(milliseconds=250),
    "2024-03-04T14:30:01+02:30": NOON,
    "2024-03-03T22:00:01.000001-14:00": NOON + timedelta(microseconds=1),
    "4/3/2024 12:00:01": NOON,
    1_709_553_601_000: NOON,
    -1: datetime(1969, 12, 31, 23, 59, 59, 999_000, tzinfo=timezone.utc),
    "2024-03-04T12:00:01+14:01": None,
    "2024-03-04T12:00:01+01:60": None,
    "2024-03-04T12:00:01 Z": None,
    "2024-03-04T12:00:01Z\n": None,
    "2024-02-30 12:00:01": None,
    "30/2/2024 12:00:01": None,
    "3/14/2024 12:00:01": None,
    "0001-01-01T00:00:00+01:00": None,
    "9999-12-31T23:59:59-01:00": None,
    "1709553601000": None,
    1_709_553_601_000.5: None,
    9_000_000_000_000_000_000: None,
    "soon": None,
}


def test_repaired_times(spark):
    reports = [json.dumps({"taxi_id": 5, "taxi_status": 'bu"sy é', "status_time": t}) for t in TIMES]
    reports += ['{"taxi_id": "T-1", "taxi_status": "busy", "status_time": "2024-03-04T12:00:01Z"}', '{"taxi_id": 1, "taxi_status": "busy"}', "no"]
    rows = spark.createDataFrame([(q, str(q), r.encode()) for q, r in enumerate(reports)] * 2, "seq long, message_id string, payload binary")
    found = repair_rejects(rows.withColumn("publish_time", F.lit(NOON))).select("seq", F.unix_micros("repaired.status_time").alias("us"), "reason").collect()
    expected = [None if t is None else round((t - datetime(1970, 1, 1, tzinfo=timezone.utc)) / timedelta(microseconds=1)) for t in TIMES.values()]
    assert sorted((r.seq, r.us) for r in found) == list(enumerate(expected + [None] * 3))


def test_validation_accepts_every_repaired_report(spark, odd):
    repaired = feed.recover_rejected_reports(spark, odd).cache()
    messages = repaired.select("seq", F.lit("again").alias("message_id"), F.current_timestamp().alias("publish_time"), "payload")
    columns = ["seq", "taxi_id", "taxi_status", "status_time"]
    assert {r.form for r in repaired.select("form").distinct().collect()} == {"iso", "day_first", "epoch_ms"}
    assert set(V.valid_events(messages).select(*columns).collect()) == set(repaired.select(*columns).collect())


def test_audit_after_restart_and_with_faults(spark, odd, scratch_dir):
    os.makedirs(f"{scratch_dir}/feed")
    table = pq.read_table(f"{odd}/status_messages.parquet")
    half = table.num_rows // 2
    for part in (table.slice(0, half), table.slice(half - 500)):  # 500 deliveries are replayed after the restart
        pq.write_table(part, f"{scratch_dir}/feed/{part.num_rows}.parquet")
        run_to_end(FS.start_delivery(read_stream(spark, f"{scratch_dir}/feed", MESSAGE_SCHEMA), f"{scratch_dir}/out", f"{scratch_dir}/cp"))
    messages, outputs = read_messages(spark, odd), streams.read_delivery(spark, f"{scratch_dir}/out")
    hours = FS.audit_delivery(messages, outputs).collect()
    assert sum(r.messages for r in hours) == messages.select("seq").distinct().count()
    assert all(r.events + r.quarantined == r.good + r.dead_lettered == r.messages and r.lost == r.repeated == 0 for r in hours)
    seqs = [r.seq for r in outputs["good"].orderBy("seq").limit(5).collect()]
    faulty = outputs | {"good": outputs["good"].where(~F.col("seq").isin(seqs[:2])).union(outputs["good"].where(F.col("seq").isin(seqs[2:])))}
    hours = FS.audit_delivery(messages, faulty).collect()
    assert (sum(r.lost for r in hours), sum(r.repeated for r in hours)) == (2, 3)
