"""Routing loses no message, however late it comes and however many micro-batches there are."""

import datetime as dt

from pyspark.sql import types as T

from statusflow.functions.times import status_time_parts
from statusflow.streaming import feed_streams as FS
from statusflow.streaming.runner import run_to_end


def test_router_keeps_late_messages_and_drops_replays(spark, scratch_dir):
    start = dt.datetime(2024, 3, 4)
    schema = T.StructType.fromDDL("message_id string, seq long, publish_time timestamp, delivery_attempt int, payload binary")
    for batch in range(12):
        rows = [(str(i), i, start + dt.timedelta(minutes=10 * batch), 1, b"{}") for i in range(batch * 5, batch * 5 + 5)]
        rows.append((f"late{batch}", 1_000 + batch, start, 2, b"bad"))  # made-up redelivery, hours late at the end
        rows.append(rows[0])
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(f"{scratch_dir}/in")
    stream = lambda: spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(f"{scratch_dir}/in")
    for _ in range(2):
        run_to_end(FS.start_dead_letter_router(stream(), f"{scratch_dir}/good", f"{scratch_dir}/dead", f"{scratch_dir}/checkpoint"))
    seqs = [r.seq for name in ("good", "dead") for r in spark.read.parquet(f"{scratch_dir}/{name}").select("seq").collect()]
    assert sorted(seqs) == [*range(60), *range(1_000, 1_012)]


def test_times_with_a_trailing_line_break_are_rejected(spark):
    texts = ["2024-03-04 12:00:01.5", "2024-03-04 12:00:01.5\n"]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(status_time_parts("t").isNotNull().alias("ok")).collect()
    assert [r.ok for r in rows] == [True, False]
