"""The status history after one, several and repeated runs, and the commit under it."""

import os
import random

import pytest
from pyspark.sql import functions as F

from statusflow.operators import history as H
from statusflow.plans import status
from statusflow.sinks.versioned_table import VersionedTable

START = 1_709_553_600


def made_up_events(spark, rows):
    """Made-up valid events ``(seq, taxi_id, status, second)``."""
    at = F.timestamp_seconds(F.col("second") + START)
    return spark.createDataFrame(rows, "seq long, taxi_id long, taxi_status string, second long").select(
        "seq", "taxi_id", "taxi_status", at.alias("status_time"), at.alias("publish_time")
    )


def plain(rows, seeds):
    """The history by a loop over all events in seq order."""
    held = {t: [(sec, s, None)] for t, s, sec in seeds}
    for q, t, s, sec in sorted(rows):
        states = held.setdefault(t, [])
        if not states or (sec > states[-1][0] and s != states[-1][1]):
            states.append((sec, s, q))
    ends = {t: [x[0] for x in states[1:]] + [None] for t, states in held.items()}
    return {(t, sec, end, s, q) for t, states in held.items() for (sec, s, q), end in zip(states, ends[t])}


def as_seconds(df):
    rows = df.select("taxi_id", F.unix_seconds("valid_from") - START, F.unix_seconds("valid_to") - START, "status", "seq").collect()
    assert len(rows) == len(set(rows))
    return {tuple(r) for r in rows}


def test_any_split_into_runs_gives_one_history(spark, scratch_dir):
    rng = random.Random(3)
    rows = [(q, rng.randint(1, 5), rng.choice(["busy", "idle", "offline"]), rng.randint(0, 500)) for q in range(200)]
    seeds = [(1, "busy", 40), (2, "idle", 900), (9, "idle", 5)]
    text = [(t, s, f"2024-03-04 12:{sec // 60:02d}:{sec % 60:02d}.000000") for t, s, sec in seeds] + [(4, "busy", "yesterday")]
    state = spark.createDataFrame([(*r, None) for r in text], "taxi_id long, status string, status_time string, saved_at timestamp")
    late = rows[:120:7]
    runs = [[r for r in rows[:120] if r not in late], rows[:120], rows, rows]  # some come late, then more, then nothing new
    for run in runs:
        found = H.update_history(VersionedTable(spark, f"{scratch_dir}/history"), state, made_up_events(spark, run))
        assert as_seconds(found) == plain(run, seeds)
    only_new = [r for r in rows if r[0] >= 150]  # the feed no longer holds the older ones
    assert as_seconds(H.update_history(VersionedTable(spark, f"{scratch_dir}/history"), state, made_up_events(spark, only_new))) == plain(rows, seeds)
    quarantine = VersionedTable(spark, f"{scratch_dir}/history").read("quarantine", H.QUARANTINE_SCHEMA)
    assert [(r.taxi_id, r.reason) for r in quarantine.collect()] == [(4, "bad_time")]


def test_open_rows_give_the_resumed_counts(spark, odd):
    history = status.status_history_table(spark, odd).cache()
    counts = status.resume_status_counts(spark, odd).first()
    open_rows = {r.status: r.n for r in history.where("valid_to is null").groupBy("status").agg(F.count("*").alias("n")).collect()}
    assert {s: open_rows.get(s, 0) for s in ("busy", "available", "idle")} == counts.asDict()
    assert history.where("valid_to <= valid_from").isEmpty()
    assert history.groupBy("taxi_id").agg(F.count_if(F.col("valid_to").isNull()).alias("n")).where("n != 1").isEmpty()


def test_broken_commit_leaves_the_old_version(spark, scratch_dir, monkeypatch):
    schema = spark.range(1).schema
    table = VersionedTable(spark, f"{scratch_dir}/table")
    assert table.read("ids", schema).isEmpty()
    table.commit(ids=spark.range(3))
    failing = spark.range(5).select(F.when(F.col("id") == 4, F.raise_error(F.lit("lost"))).otherwise(F.col("id")).cast("long").alias("id"))
    with pytest.raises(Exception, match="lost"):
        table.commit(ids=failing)
    with monkeypatch.context() as broken:
        broken.setattr(VersionedTable, "_switch", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            table.commit(ids=spark.range(7))
    other = VersionedTable(spark, f"{scratch_dir}/table")
    assert other.read("ids", schema).count() == 3
    other.commit(ids=other.read("ids", schema).union(spark.range(1)))
    assert VersionedTable(spark, f"{scratch_dir}/table").read("ids", schema).count() == 4
    assert table.read("ids", schema).count() == 3
    with pytest.raises(RuntimeError, match="another writer"):
        table.commit(ids=spark.range(1))
    assert not [f for f in os.listdir(f"{scratch_dir}/table") if f == "ids"]
