import random

import pyspark.sql.functions as F

from statusflow.operators.fleet import next_in_order
from statusflow.operators.ordering import dense_position, running_sum


def test_dense_position_across_blocks(spark):
    rng = random.Random(3)
    keys = sorted(rng.sample(range(0, 10_000), 700))
    df = spark.createDataFrame([(k,) for k in rng.sample(keys, len(keys))], "k long")
    got = {r.k: r.position for r in dense_position(df, "k", block=64).collect()}
    assert got == {k: i for i, k in enumerate(keys)}


def test_running_sum_across_blocks(spark):
    rows = [(i, i // 17, i % 5) for i in range(300)]
    df = spark.createDataFrame(rows, "t long, blk long, v long")
    got = {r.t: r.v for r in running_sum(df, ["t"], ["v"], "blk").collect()}
    total = 0
    for t, _, v in rows:
        total += v
        assert got[t] == total


def test_next_in_order_across_blocks(spark):
    rng = random.Random(4)
    rows = [(rng.randint(1, 4), s, rng.randint(0, 100)) for s in rng.sample(range(10_000), 500)]
    df = spark.createDataFrame(rows, "k long, s long, x long")
    got = {(r.k, r.s): r.next_x for r in next_in_order(df, "k", "s", ["x"], block=128).collect()}
    for k in {r[0] for r in rows}:
        mine = sorted((s, x) for kk, s, x in rows if kk == k)
        for (s, _), nxt in zip(mine, mine[1:] + [(None, None)]):
            assert got[(k, s)] == nxt[1]
