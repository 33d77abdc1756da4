"""Merging the events table's files loses, repeats and alters no row, whenever it runs or breaks off."""

from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from statusflow.operators import validation as V
from statusflow.sinks.versioned_table import VersionedTable
from statusflow.sources import MESSAGE_SCHEMA, read_stream
from statusflow.streaming import feed_streams as FS
from statusflow.streaming.compaction import CompactedEvents
from statusflow.streaming.runner import run_to_end, write_batch_output


def rows_of(events):
    return Counter(map(tuple, events.select("seq", "message_id", "taxi_id", "taxi_status", F.unix_micros("status_time"), "event_date").collect()))


def test_compaction_beside_the_stream(spark, odd, scratch_dir, monkeypatch):
    work, feed = scratch_dir, Path(scratch_dir) / "feed"
    table = pq.read_table(f"{odd}/status_messages.parquet")
    third = table.num_rows // 3 + 1

    def stream_part(k):
        feed.mkdir(exist_ok=True)
        pq.write_table(table.slice(k * third, third), feed / f"{k}.parquet")
        source = read_stream(spark, str(feed), MESSAGE_SCHEMA, 1)
        run_to_end(FS.start_events_table(source, f"{work}/events", f"{work}/quarantine", f"{work}/checkpoint"))
        read = spark.read.schema(MESSAGE_SCHEMA).parquet(str(feed))
        return rows_of(V.events_with_date(V.valid_events(read)))

    def events():
        return CompactedEvents(spark, f"{work}/events", f"{work}/merged")

    expected = stream_part(0)
    reader = events().read()  # a reader that started before the compaction
    report = {r.event_date: r for r in events().compact(f"{work}/checkpoint").collect()}
    assert rows_of(reader) == rows_of(events().read()) == expected
    assert all(r.files_after == 1 <= r.files_before for r in report.values()) and any(r.files_before > 1 for r in report.values())
    assert sum(r.rows for r in report.values()) == sum(expected.values())

    expected = stream_part(1)
    assert rows_of(events().read()) == expected

    def stop(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as broken, pytest.raises(RuntimeError, match="stopped"):
        broken.setattr(VersionedTable, "_switch", stop)
        events().compact(f"{work}/checkpoint")
    assert rows_of(events().read()) == expected  # the old files are still in force

    merging = events()
    expected = stream_part(2)  # the stream adds rows while an older object compacts
    small = {r.event_date: r for r in merging.compact(f"{work}/checkpoint", target_size=4_000).collect()}
    assert rows_of(events().read()) == expected and any(r.files_after > 1 for r in small.values())
    again = events().compact(f"{work}/checkpoint").collect()
    assert rows_of(events().read()) == expected and all(r.files_after <= r.files_before for r in again)


def test_each_merged_file_has_its_own_task(spark, scratch_dir):
    days = spark.range(4000).selectExpr(
        "id AS seq", "string(id) AS message_id", "timestamp_seconds(id) AS publish_time", "id AS taxi_id", "'busy' AS taxi_status",
        "timestamp_seconds(id) AS status_time", "date_add(date'2024-03-01', int(id % 20)) AS event_date",
    )
    write_batch_output(days, f"{scratch_dir}/events", 0, ["event_date"])
    Path(f"{scratch_dir}/checkpoint/commits").mkdir(parents=True)
    Path(f"{scratch_dir}/checkpoint/commits/0").touch()
    events = CompactedEvents(spark, f"{scratch_dir}/events", f"{scratch_dir}/merged")
    events.compact(f"{scratch_dir}/checkpoint").collect()
    files = list(Path(f"{scratch_dir}/merged/data").rglob("part-*.parquet"))
    tasks = {f.name.split("-")[1] for f in files}  # Spark names a file after the task that wrote it
    assert len(tasks) == len(files) == 20 and events.read().count() == 4000
