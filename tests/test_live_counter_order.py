"""The live counter gives the batch fold's counts whatever order its files come in."""

import os
import random

import pytest
from pyspark.sql import functions as F

from statusflow.operators import fleet as FL
from statusflow.operators import validation as V
from statusflow.operators.tracking import track_status
from statusflow.plans import streams
from statusflow.sources import MESSAGE_SCHEMA, read_messages, read_stream, tables
from statusflow.streaming import status_counter as SC
from statusflow.streaming.runner import read_batch_output, run_to_end

STATUSES = ("busy", "available", "idle")


def write_file(spark, folder, number, reports):
    """One file of made-up reports ``(seq, taxi_id, status, second)``, read in the order of ``number``."""
    rows = [(str(q), q, f'{{"taxi_id": {t}, "taxi_status": "{s}", "status_time": "2024-03-04 12:00:{sec:02d}.0"}}') for q, t, s, sec in reports]
    messages = spark.createDataFrame(rows, "message_id string, seq long, text string").select(
        "message_id", "seq", F.timestamp_seconds(F.col("seq") + 1_709_553_600).alias("publish_time"),
        F.lit(1).alias("delivery_attempt"), F.col("text").cast("binary").alias("payload"),
    )
    path = os.path.join(folder, f"part-{number}.parquet")
    messages.toPandas().to_parquet(path, coerce_timestamps="us", index=False)
    os.utime(path, (1_700_000_000 + number, 1_700_000_000 + number))


def shuffled_files(rng, files=4):
    reports = [(q, rng.randint(1, 6), rng.choice(STATUSES), rng.randint(0, 59)) for q in range(160)]
    rng.shuffle(reports)
    return [reports[i::files] for i in range(files)]


def expected(spark, folder, refresh):
    events = V.valid_events(read_messages(spark, folder), dedupe=False)
    return tuple(FL.live_counts(FL.status_deltas(track_status(events, refresh=refresh))).first()[:3])


@pytest.mark.parametrize("refresh", [False, True])
def test_restart_between_files_out_of_order(spark, scratch_dir, refresh):
    feed = os.path.join(scratch_dir, "status_messages.parquet")
    os.makedirs(feed)
    batches = [[(3, 1, "idle", 20)], [(1, 1, "busy", 10), (2, 1, "busy", 30)], *shuffled_files(random.Random(refresh))]
    batches[2:] = [[(q + 10, t + 1, s, sec) for q, t, s, sec in b] for b in batches[2:]]
    for stop in (2, len(batches)):
        for number in range(stop):
            if not os.path.exists(f"{feed}/part-{number}.parquet"):
                write_file(spark, feed, number, batches[number])
        events = V.valid_events(read_stream(spark, feed, MESSAGE_SCHEMA, max_files_per_trigger=1), dedupe=False)
        run_to_end(SC.start_live_counter(events, f"{scratch_dir}/metrics", f"{scratch_dir}/cp", refresh=refresh, chunk_rows=20))
        last = read_batch_output(spark, f"{scratch_dir}/metrics", SC.METRICS_SCHEMA).orderBy(F.desc("batch_id")).first()
        assert (last.busy, last.available, last.idle) == expected(spark, scratch_dir, refresh)
    assert last.late_events > 0 and last.events == 163


def test_whole_table_run_settles_once(spark, scratch_dir, monkeypatch):
    feed = os.path.join(scratch_dir, "status_messages.parquet")
    os.makedirs(feed)
    for number, reports in enumerate(shuffled_files(random.Random(9), 3)):
        write_file(spark, feed, number, reports)
    monkeypatch.setattr(tables.read_message_stream, "__defaults__", ("status_messages", 1))
    assert tuple(streams.live_status_counts(spark, scratch_dir).first()) == expected(spark, scratch_dir, False)
    assert tuple(streams.live_status_counts_refresh(spark, scratch_dir).first()) == expected(spark, scratch_dir, True)
