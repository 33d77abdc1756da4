import pyspark.sql.functions as F
from hypothesis import given, settings
from hypothesis import strategies as st

from statusflow.operators import fleet as FL
from statusflow.operators import validation as V
from statusflow.operators.tracking import track_status_micros
from tests.helpers import fold_reference

SCHEMA = "taxi_id long, seq long, publish_us long, event_status string, event_us long"

# seq, key, status, time in seconds: covers init, same, change, stale, ties and
# statuses outside the three known ones.
EDGE = [
    (1, 1, "busy", 10),
    (2, 1, "busy", 30),
    (3, 1, "idle", 20),
    (4, 2, "available", 10),
    (5, 2, "busy", 10),
    (6, 2, "idle", 5),
    (7, 2, "offline", 20),
    (8, 2, "busy", 30),
    (9, 3, "offline", 10),
]


def _frame(spark, rows):
    return spark.createDataFrame(
        [(k, s, 0, st_, t * 1_000_000) for s, k, st_, t in rows], SCHEMA
    )


def _run(spark, rows, refresh=False, chunk_rows=1_000_000, seed=None, fan=256, seq_block=4):
    out = track_status_micros(
        _frame(spark, rows), refresh=refresh, chunk_rows=chunk_rows, seed=seed, materialize=False, fan=fan, seq_block=seq_block
    )
    return {r.seq: (r.outcome, r.prev_status, r.status, r.since_us) for r in out.collect()}


def test_edge_table(spark):
    got = _run(spark, EDGE)
    assert [got[s][0] for s in range(1, 10)] == ["init", "same", "change", "init", "stale", "stale", "change", "change", "init"]
    assert got[2][3] == 10_000_000  # a repeated status keeps the stored time
    assert got[3][2] == "idle"  # busy@10, busy@30, idle@20 ends in idle
    deltas = FL.status_deltas(
        spark.createDataFrame(
            [(1, s, o, p, st_) for s, (o, p, st_, _) in got.items()],
            "taxi_id long, seq long, outcome string, prev_status string, status string",
        )
    )
    totals = FL.sum_deltas(deltas).first()
    assert (totals.busy, totals.available, totals.idle) == (1, 0, 1)


def test_edge_table_refresh(spark):
    got = _run(spark, EDGE, refresh=True)
    assert got[3][0] == "stale"
    assert got[2][3] == 30_000_000
    final = {1: got[3][2], 2: got[8][2], 3: got[9][2]}
    assert final == {1: "busy", 2: "busy", 3: "offline"}


def test_empty_input_gives_no_totals(spark):
    empty = spark.createDataFrame([], "taxi_id long, seq long, outcome string, prev_status string, status string")
    assert FL.sum_deltas(FL.status_deltas(empty)).count() == 0


def _reference_rows(rows):
    return [(k, s, st_, t * 1_000_000) for s, k, st_, t in rows]


events_strategy = st.lists(
    st.tuples(st.integers(1, 3), st.sampled_from(["busy", "idle", "available", "x"]), st.integers(0, 40)),
    min_size=1,
    max_size=60,
)


@settings(max_examples=15, deadline=None)
@given(events_strategy, st.booleans(), st.sampled_from([2, 5, 1_000_000]), st.sampled_from([2, 3, 256]))
def test_fold_matches_sequential_reference(spark, events, refresh, chunk_rows, fan):
    rows = [(i + 1, k, s, t) for i, (k, s, t) in enumerate(events)]
    got = _run(spark, rows, refresh=refresh, chunk_rows=chunk_rows, fan=fan)
    want = fold_reference(_reference_rows(rows), refresh=refresh)
    assert got == want


def test_seeded_fold_matches_reference(spark):
    rows = [(1, 1, "busy", 5), (2, 1, "idle", 20), (3, 2, "idle", 1), (4, 2, "busy", 50), (5, 2, "idle", 60)]
    seeds = {1: ("idle", 10_000_000), 2: ("busy", 40_000_000)}
    seed_df = spark.createDataFrame([(k, s, t) for k, (s, t) in seeds.items()], "taxi_id long, status string, since_us long")
    for chunk_rows, fan in ((1, 2), (1, 256), (1_000_000, 256)):
        got = _run(spark, rows, chunk_rows=chunk_rows, seed=seed_df, fan=fan)
        assert got == fold_reference(_reference_rows(rows), seeds=seeds)


def test_fold_over_feed_matches_reference_with_hot_key_chunks(spark, sf001):
    from statusflow.sources import read_messages

    ev = V.valid_events(read_messages(spark, sf001), dedupe=False).select(
        "taxi_id", "seq", F.unix_micros("publish_time").alias("publish_us"),
        F.col("taxi_status").alias("event_status"), F.unix_micros("status_time").alias("event_us"),
    )
    rows = [(r.taxi_id, r.seq, r.event_status, r.event_us) for r in ev.collect()]
    for refresh in (False, True):
        want = fold_reference(rows, refresh=refresh)
        for chunk_rows in (300, 1_000_000):
            out = track_status_micros(ev, refresh=refresh, chunk_rows=chunk_rows, materialize=chunk_rows == 300, fan=4, seq_block=512)
            got = {r.seq: (r.outcome, r.prev_status, r.status, r.since_us) for r in out.collect()}
            assert got == want


def test_segments_spanning_arrow_batches(spark):
    rows = [(i + 1, 1 + (i % 3), ["busy", "idle", "available"][(i * 7) % 3], (i * 13) % 50) for i in range(200)]
    before = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    try:
        for refresh in (False, True):
            got = _run(spark, rows, refresh=refresh, chunk_rows=15)
            assert got == fold_reference(_reference_rows(rows), refresh=refresh)
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", before)


def test_a_long_segment_is_folded_batch_by_batch():
    import pandas as pd

    from statusflow.operators import fold_kernels as K

    rows = [(i + 1, 1, ["busy", "idle", "available"][(i * 7) % 3], (i * 13) % 50) for i in range(60)]
    copies = sorted(rows + rows[::4])
    frame = pd.DataFrame([(k, 0, 1, s, 0, st_, t * 1_000_000) for s, k, st_, t in copies], columns=["taxi_id", "chunk", "kind", "seq", "publish_us", "event_status", "event_us"])
    for refresh in (False, True):
        read, got = [], {}

        def batches():
            for start in range(0, len(frame), 5):
                read.append(start)
                yield frame.iloc[start : start + 5]

        for out in K.fold_sorted_batches(batches(), refresh):
            # a batch's rows are out before the next one is read
            assert out["seq"].iloc[-1] == frame["seq"].iloc[min(read[-1] + 4, len(frame) - 1)]
            assert not got.keys() & set(out["seq"])
            got |= {r.seq: (r.outcome, r.prev_status, r.status, r.since_us) for r in out.itertuples()}
        assert got == fold_reference(_reference_rows(rows), refresh=refresh)


def test_step_function_composition_matches_replay():
    import random

    import pandas as pd

    from statusflow.operators import fold_kernels as K

    rng = random.Random(5)
    statuses = ["busy", "idle", "available", "x"]
    for refresh in (False, True):
        for _ in range(200):
            n = rng.randint(2, 30)
            events = pd.DataFrame(
                {
                    "taxi_id": 1,
                    "seq": range(n),
                    "publish_us": 0,
                    "event_status": [rng.choice(statuses) for _ in range(n)],
                    "event_us": [rng.randint(0, 30) for _ in range(n)],
                }
            )
            cut = rng.randint(1, n - 1)
            a = K.StepFunction.from_rows(pd.DataFrame(K.chunk_summary(events.iloc[:cut], refresh), columns=["kind", "cls_status", "threshold_us", "out_status", "out_us"]))
            b = K.StepFunction.from_rows(pd.DataFrame(K.chunk_summary(events.iloc[cut:], refresh), columns=["kind", "cls_status", "threshold_us", "out_status", "out_us"]))
            both = a.then(b)
            for state in [None] + [(rng.choice(statuses + ["y"]), rng.randint(-2, 32)) for _ in range(6)]:
                out = K.fold_frame(events, None if state is None else state[0], None if state is None else state[1], refresh)
                want = (out["status"].iloc[-1], int(out["since_us"].iloc[-1]))
                assert both.apply(state) == want
