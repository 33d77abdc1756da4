"""The published status changes against the batch fold, over any split into files, restarts and late reports."""

import json
import os
import random

import pytest
from pyspark.sql import functions as F

from statusflow.operators import validation as V
from statusflow.operators.tracking import track_status
from statusflow.plans import streams
from statusflow.plans import status as status_jobs
from statusflow.sources import from_broker, read_messages
from statusflow.streaming import changelog as CL
from statusflow.streaming.endpoints import Endpoint
from statusflow.streaming.runner import read_batch_output, run_to_end

from helpers import validate_reference
from test_live_counter_order import shuffled_files, write_file


def accepted(spark, folder):
    events = V.valid_events(read_messages(spark, folder), dedupe=False)
    rows = track_status(events).where("outcome in ('init', 'change')").collect()
    return {r.seq: (r.taxi_id, r.status, r.since) for r in rows}


def test_messages_follow_the_fold(spark, odd):
    published = streams.publish_status_changelog(spark, odd).collect()
    assert {r.seq: (r.taxi_id, r.status, r.since) for r in published} == accepted(spark, odd)
    assert len({r.seq for r in published}) == len(published)
    last = {r.taxi_id: r for r in sorted(published, key=lambda r: r.seq)}
    current = status_jobs.current_status_per_taxi(spark, odd).collect()
    assert {t: (r.status, r.since) for t, r in last.items()} == {r.taxi_id: (r.status, r.since) for r in current}
    micros = {r.seq: r.us for r in spark.createDataFrame(published).select("seq", F.unix_micros("since").alias("us")).collect()}
    for r in published:
        assert bytes(r.key) == str(r.taxi_id).encode()
        assert set(json.loads(r.value)) == {"taxi_id", "taxi_status", "status_time"}
        assert validate_reference(r.value) == (None, r.taxi_id, r.status, micros[r.seq])


def test_any_split_gives_the_same_messages(spark, scratch_dir):
    feed = os.path.join(scratch_dir, "status_messages.parquet")
    os.makedirs(feed)
    for number, reports in enumerate(shuffled_files(random.Random(4), 3)):
        write_file(spark, feed, number, reports)
    results = []
    for files in ("1", "10"):
        sink, checkpoint = Endpoint(f"{scratch_dir}/topic-{files}"), f"{scratch_dir}/cp-{files}"
        source = Endpoint(feed, options={"maxFilesPerTrigger": files})
        for _ in range(2):  # the second run finds nothing new
            published = streams.publish_changelog(spark, source, sink, checkpoint)
        results.append({r.seq: (r.taxi_id, r.status, r.since) for r in published.collect()})
        assert published.count() == len(results[-1])
    assert results[0] == results[1] == accepted(spark, scratch_dir)


def test_live_firings_in_order_with_replays_and_a_crash(spark, scratch_dir, monkeypatch):
    """Reports made up for the test; the second firing breaks off after its messages were sent."""
    rng = random.Random(7)
    reports = [(q, rng.randint(1, 4), rng.choice(("busy", "idle")), rng.randint(0, 59)) for q in range(120)]
    feed = os.path.join(scratch_dir, "status_messages.parquet")
    os.makedirs(feed)
    for number in range(3):
        replayed = rng.sample(reports[: 40 * number], 10) if number else []
        write_file(spark, feed, number, reports[40 * number : 40 * number + 40] + replayed)
    sink = Endpoint(f"{scratch_dir}/topic")

    def run():
        stream = Endpoint(feed, options={"maxFilesPerTrigger": "1"}).read_stream(spark)
        events = V.valid_events(stream, dedupe=False)
        run_to_end(CL.start_changelog(events, sink, f"{scratch_dir}/cp", available_now=True, chunk_rows=15))

    commit = CL.VersionedTable.commit

    def broken(table, **tables):
        if table.version:
            raise RuntimeError("lost")
        commit(table, **tables)

    monkeypatch.setattr(CL.VersionedTable, "commit", broken)
    with pytest.raises(Exception, match="lost"):
        run()
    monkeypatch.setattr(CL.VersionedTable, "commit", commit)
    run()
    published = read_batch_output(spark, sink.location, CL.MESSAGE_SCHEMA).collect()
    assert {r.seq: (r.taxi_id, r.status, r.since) for r in published} == accepted(spark, scratch_dir)
    assert len({r.seq for r in published}) == len(published) and len({r.batch_id for r in published}) == 3


def test_late_reports_correct_the_last_message(spark, scratch_dir):
    """A report that comes a run late changes what the taxi's followers must believe."""
    feed, sink = os.path.join(scratch_dir, "status_messages.parquet"), Endpoint(f"{scratch_dir}/topic")
    os.makedirs(feed)
    files = [[(3, 1, "idle", 20), (4, 2, "busy", 5)], [(1, 1, "busy", 10), (2, 1, "busy", 30), (5, 2, "idle", 9), (4, 2, "busy", 5)], [(6, 1, "idle", 40)]]
    for number, reports in enumerate(files):
        write_file(spark, feed, number, reports)
        published = streams.publish_changelog(spark, Endpoint(feed), sink, f"{scratch_dir}/cp")
    rows = read_batch_output(spark, sink.location, CL.MESSAGE_SCHEMA).orderBy("batch_id", "seq").collect()
    assert [(r.batch_id, r.taxi_id, r.seq, r.status) for r in rows] == [
        (0, 1, 3, "idle"), (0, 2, 4, "busy"), (1, 1, 1, "busy"), (1, 1, 3, "idle"), (1, 2, 5, "idle")
    ]
    assert published.columns == CL.MESSAGE_SCHEMA.names


def test_broker_records_are_numbered_in_turn(spark):
    records = spark.createDataFrame(
        [(0, 5, b"a"), (1, 5, b"b"), (0, 6, b"c")], "partition int, offset long, value binary"
    ).withColumn("timestamp", F.timestamp_seconds(F.lit(0)))
    got = from_broker(records, partitions=2).orderBy("seq").collect()
    assert [(r.seq, bytes(r.payload)) for r in got] == [(10, b"a"), (11, b"b"), (12, b"c")]
