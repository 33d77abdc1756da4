"""Top matches against a full sort of all inner products."""

import math
import random

import pytest
from pyspark.sql import functions as F

from statusflow.llm import vector_search


def plain(rows, k):
    usable = [(i, [math.floor(64 * x) for x in v]) for i, v in rows if v and all(x is not None and math.isfinite(x) for x in v)]
    out = set()
    for q, a in usable:
        if q % 20 == 0:
            scores = sorted((-sum(x * y for x, y in zip(a, b)), i) for i, b in usable if i != q)
            out |= {(q, n + 1, i, -s) for n, (s, i) in enumerate(scores[:k])}
    return out


@pytest.mark.parametrize("tile,k", [(4_096, 20), (7, 3), (5, 20)])
def test_matches_equal_full_sort(spark, monkeypatch, tile, k):
    monkeypatch.setattr(vector_search, "TILE", tile)
    monkeypatch.setattr(vector_search, "BLOCK", tile)
    rng = random.Random(tile)
    rows = [(i, [rng.choice([-0.5, 0.0, 0.25, 0.999]) for _ in range(3)]) for i in range(90)]  # many ties
    rows += [(100, None), (120, [1.0, None, 1.0]), (140, [float("nan")] * 3), (101, [float("inf")] * 3), (-20, [1.0, 1.0, 1.0])]
    table = spark.createDataFrame([(i, v, 1) for i, v in rows], "vec_id long, embedding array<float>, score int")
    vectors = table.select("vec_id", vector_search.quantize(F.col("embedding"), 64).alias("vector"))
    got = vector_search.top_matches(vectors.filter("vec_id % 20 = 0"), vectors, k).collect()
    assert {tuple(r) for r in got} == plain(rows, k) and len(got) == len(plain(rows, k))


def test_few_or_no_vectors(spark):
    schema = "vec_id long, vector array<double>"
    one = spark.createDataFrame([(0, [1.0])], schema)
    assert vector_search.top_matches(one, one).count() == 0
    assert vector_search.top_matches(one.limit(0), one.limit(0)).count() == 0
    two = spark.createDataFrame([(0, [1.0, 2.0]), (1, [3.0])], schema)
    assert [tuple(r) for r in vector_search.top_matches(one, two).collect()] == [(0, 1, 1, 3)]


def test_rows_stored_twice_and_large_components(spark, scratch_dir):
    rng = random.Random(4)
    rows = [(i, [rng.choice([3e7, -3e7, 0.5]), rng.choice([0.02, 0.04, 0.05]), rng.random()]) for i in range(60)]
    rows += [(100, [3e7, 0.02, 0.0]), (101, [3e7, 0.02, 0.0]), (102, [3e7, 0.04, 0.0]), (103, [3e7, 0.05, 0.0])]
    for part in "ab":
        spark.createDataFrame(rows, "vec_id long, embedding array<double>").coalesce(1).write.parquet(f"{scratch_dir}/vectors/{part}")
    stored = spark.read.parquet(f"{scratch_dir}/vectors/a", f"{scratch_dir}/vectors/b")
    vectors = stored.select("vec_id", vector_search.quantize(F.col("embedding"), 64).alias("vector"))
    got = [tuple(r) for r in vector_search.top_matches(vectors.filter("vec_id % 20 = 0"), vectors).collect()]
    whole = [(i, [math.floor(64 * x) for x in v]) for i, v in rows] * 2
    expected = []
    for q, a in whole:
        scores = sorted((-sum(x * y for x, y in zip(a, b)), i) for i, b in whole if i != q) if q % 20 == 0 else []
        expected += [(q, n + 1, i, -s) for n, (s, i) in enumerate(scores[:20])]
    assert sorted(got) == sorted(expected)
