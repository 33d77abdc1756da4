import os
import time

import pyarrow.parquet as pq
import pyspark.sql.functions as F

from statusflow.operators import fleet as FL
from statusflow.operators import routing as R
from statusflow.operators import validation as V
from statusflow.operators.tracking import track_status
from statusflow.sources import read_messages, read_stream, MESSAGE_SCHEMA
from statusflow.streaming import feed_streams as FS
from statusflow.streaming import status_counter as SC
from statusflow.streaming.runner import read_batch_output, run_to_end


def _split_feed(src_dir, folder, parts):
    table = pq.read_table(os.path.join(src_dir, "status_messages.parquet")).sort_by("seq")
    n = table.num_rows
    paths = []
    for i in range(parts):
        piece = table.slice(i * n // parts, (i + 1) * n // parts - i * n // parts)
        path = os.path.join(folder, f"part-{i:03d}.parquet")
        paths.append((path, piece))
    return paths


def _publish(paths, upto):
    for path, piece in paths[:upto]:
        if not os.path.exists(path):
            pq.write_table(piece, path)
            time.sleep(0.05)


def test_live_counter_equals_batch_across_batches_and_restart(spark, sf001, scratch_dir):
    feed = os.path.join(scratch_dir, "feed")
    os.makedirs(feed)
    paths = _split_feed(sf001, feed, 4)
    want = FL.live_counts(FL.status_deltas(track_status(V.valid_events(read_messages(spark, sf001), dedupe=False)))).first()

    def run():
        stream = read_stream(spark, feed, MESSAGE_SCHEMA, max_files_per_trigger=1)
        events = V.valid_events(stream, dedupe=False)
        run_to_end(SC.start_live_counter(events, f"{scratch_dir}/metrics", f"{scratch_dir}/checkpoint"))

    _publish(paths, 2)
    run()
    _publish(paths, 4)
    run()
    metrics = read_batch_output(spark, f"{scratch_dir}/metrics", SC.METRICS_SCHEMA).orderBy("batch_id").collect()
    assert len(metrics) >= 4
    last = metrics[-1]
    assert (last.busy, last.available, last.idle) == (want.busy, want.available, want.idle)
    events = [m.events for m in metrics]
    assert events == sorted(events)


def test_stream_fold_rows_equal_batch_fold(spark, sf001, scratch_dir):
    feed = os.path.join(scratch_dir, "feed")
    os.makedirs(feed)
    paths = _split_feed(sf001, feed, 3)
    _publish(paths, 3)
    stream = read_stream(spark, feed, MESSAGE_SCHEMA, max_files_per_trigger=1)
    events = V.valid_events(stream, dedupe=False)
    out = f"{scratch_dir}/fold"
    # With a limit this low, busy taxis take the split path, which must carry their state between firings too.
    run_to_end(SC.start_live_counter(events, f"{scratch_dir}/metrics", f"{scratch_dir}/cp", chunk_rows=50, tracked_dir=out))
    got = {tuple(r) for r in SC.read_tracked(spark, out).select("seq", "outcome", "status", "since").collect()}
    batch = track_status(V.valid_events(read_messages(spark, sf001), dedupe=False))
    want = {tuple(r) for r in batch.select("seq", "outcome", "status", "since").collect()}
    assert got == want


def test_live_counter_folds_late_reports_and_drops_replays(spark, scratch_dir):
    feed = os.path.join(scratch_dir, "feed")
    os.makedirs(feed)
    # Made-up reports: the second file brings a lower seq for taxi 1 and repeats seq 5.
    files = [
        [(5, 1, "busy", 10), (6, 2, "idle", 10)],
        [(3, 1, "available", 20), (5, 1, "busy", 10), (7, 2, "idle", 30)],
    ]
    schema = "seq long, taxi_id long, taxi_status string, status_time timestamp, publish_time timestamp"
    for i, rows in enumerate(files):
        df = spark.createDataFrame(rows, "seq long, taxi_id long, taxi_status string, t long")
        df = df.select("seq", "taxi_id", "taxi_status", F.timestamp_seconds("t").alias("status_time"), F.timestamp_seconds("t").alias("publish_time"))
        df.coalesce(1).write.parquet(f"{feed}/part={i}")
        events = spark.readStream.schema(schema).parquet(f"{feed}/part=*")
        run_to_end(SC.start_live_counter(events, f"{scratch_dir}/metrics", f"{scratch_dir}/cp"))
    last = read_batch_output(spark, f"{scratch_dir}/metrics", SC.METRICS_SCHEMA).orderBy(F.desc("batch_id")).first()
    assert (last.busy, last.available, last.idle) == (0, 1, 1)
    assert (last.events, last.late_events) == (4, 1)


def test_router_outputs_match_batch_routes(spark, sf001, scratch_dir):
    stream = read_stream(spark, os.path.join(sf001, "status_messages.parquet"), MESSAGE_SCHEMA)
    run_to_end(FS.start_dead_letter_router(stream, f"{scratch_dir}/good", f"{scratch_dir}/dead", f"{scratch_dir}/cp"))
    dead = spark.read.parquet(f"{scratch_dir}/dead")
    good = spark.read.parquet(f"{scratch_dir}/good")
    assert dead.count() == dead.select("seq").distinct().count()
    batch = R.route_messages(V.distinct_seq(read_messages(spark, sf001).select("seq", "message_id", "publish_time", "payload")))
    want_bad = {r.seq: r.payload for r in batch.where(F.col("route") == R.BAD).collect()}
    assert {r.seq: r.payload for r in dead.collect()} == want_bad
    assert good.count() + dead.count() == batch.count()


def _rows(df, cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())
