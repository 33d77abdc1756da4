"""Whitened embeddings against numpy's eigenvectors and exact arithmetic."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from statusflow.llm import whitening


def plain(rows):
    """Per usable row: id, exact deviation, and absolute whitened values of up to 16 components."""
    good = [(i, v) for i, v in rows if v is not None and all(c is not None and math.isfinite(c) for c in v)]
    width = max((len(v) for _, v in good), default=0)
    steps = [(i, [math.floor(64 * float(c)) + 1_000_000 for c in v] + [1_000_000] * (width - len(v))) for i, v in good]
    fit = sorted({tuple(x) for _, x in steps})
    n, sums = len(fit), [sum(c) for c in zip(*fit)]
    centred = np.array([[n * c - s for c, s in zip(x, sums)] for x in fit], float) / n
    values, vectors = np.linalg.eigh(centred.T @ centred / n)
    order = [j for j in np.argsort(-values)[:16] if values[j] > 1e-12 * values.max()]
    scaled = vectors[:, order] / np.sqrt(values[order])
    out = []
    for i, x in steps:
        exact = [n * c - s for c, s in zip(x, sums)]
        out.append((i, sum(y * y for y in exact), np.abs(np.array(exact, float) / n @ scaled)))
    return n, out, values[order] / values.sum()


@pytest.mark.parametrize("width,size,fan_in", [(40, 900, 64), (3, 50, 2), (1, 5, 64)])
def test_components_equal_full_decomposition(spark, monkeypatch, width, size, fan_in):
    monkeypatch.setattr(whitening, "FAN_IN", fan_in)
    rng = np.random.default_rng(width)
    data = (rng.standard_normal((size, width)) * np.linspace(3, 0.5, width)).astype(np.float32).tolist()
    rows = list(enumerate(data)) + [(0, data[0]), (None, data[1]), (7_000, data[0][:-1]), (7_001, [])]
    bad = [(8_000, None), (8_001, [None] * width), (8_002, [float("nan")] * width), (8_003, [-float("inf")] * width)]
    table = spark.createDataFrame([(i, v, 1) for i, v in rows + bad], "vec_id long, embedding array<float>, n int")
    found = whitening.whiten(table.repartition(5)).orderBy(F.col("vec_id").asc_nulls_first(), "deviation", "component").collect()
    n, expected, explained = plain(rows)
    count = len(explained)
    assert len(found) == len(rows) * count and {r.n for r in found} == {n}
    assert found[0].identity_error < 1e-9
    groups = [found[i : i + count] for i in range(0, len(found), count) if found[i].vec_id != 0]
    expected = sorted((e for e in expected if e[0] != 0), key=lambda e: (e[0] is not None, e[0] or 0))
    for group, (i, deviation, whitened) in zip(groups, expected, strict=True):
        assert (group[0].vec_id, int(group[0].deviation)) == (i, deviation)
        assert [r.component for r in group] == list(range(1, count + 1))
        assert np.allclose([abs(r.whitened) for r in group], whitened, atol=1e-8)
        assert np.allclose([r.explained for r in group], explained, rtol=1e-9)


def test_numbers_past_64_bits_stay_exact(spark):
    rows = [(i, [c, 1.0]) for i, c in enumerate([1e15, -1e15, 3.0, 1e15 + 2])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = {r.vec_id: int(r.deviation) for r in whitening.whiten(table).collect()}
    assert found == {i: deviation for i, deviation, _ in plain(rows)[1]}


def test_nothing_to_whiten(spark):
    schema = "vec_id long, embedding array<float>"
    for rows in ([], [(1, None)], [(1, [])], [(1, [0.5, 2.0]), (2, [0.5, 2.0])]):
        assert whitening.whiten(spark.createDataFrame(rows, schema)).count() == 0


def test_close_eigenvalues_reach_double_precision():
    rng = np.random.default_rng(5)
    turn = np.linalg.qr(rng.standard_normal((300, 300)))[0]
    values = np.concatenate([[9.0, 9.0, 8.999], np.linspace(5, 1, 30), np.linspace(0.9, 0, 267)])
    matrix, passes = turn * values @ turn.T, []
    found, vectors = whitening.leading_eigenpairs(lambda block: passes.append(1) or matrix @ block, 300, 16)
    assert np.allclose(found, values[:16], rtol=1e-13)
    assert np.linalg.norm(matrix @ vectors - vectors * found, axis=0).max() < 1e-12
    assert np.allclose(vectors.T @ vectors, np.eye(16), atol=1e-13) and len(passes) < 150


def test_passes_take_no_more_tasks_than_cores(spark, monkeypatch):
    tasks, total = [], whitening.Covariance.total
    monkeypatch.setattr(whitening.Covariance, "total", lambda self, part: tasks.append(self.tasks) or total(self, part))
    key = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(key)
    spark.conf.set(key, "false")
    try:
        rows = spark.range(40).selectExpr("id vec_id", "array(cast(id as double), cast(id * id % 7 as double)) embedding")
        assert whitening.whiten(rows).count() == 80
    finally:
        spark.conf.set(key, before)
    assert tasks and max(tasks) <= spark.sparkContext.defaultParallelism
