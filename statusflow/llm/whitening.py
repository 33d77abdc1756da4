"""Whiten embeddings: uncorrelated components of variance one, the strongest first.

The covariance is never built.  A Jacobi-Davidson iteration finds its leading
eigenvectors from products with it, each a pass over the centred vectors in which
every task sums its own share.  In one round:

* Rayleigh-Ritz in the subspace found so far gives approximate eigenpairs.
* Pairs whose residual is down to rounding are locked.
* For the others, MINRES solves the correction equation, projected away from the
  known vectors, for all pairs at once; the corrections widen the subspace.

Components are whole steps of 1 / ``SCALE``, so sums and deviations are exact.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import configure

SCALE = 64
SHIFT = 1_000_000
COMPONENTS = 16
INNER_STEPS = 12
INNER_GAIN = 0.05
MAX_ROUNDS = 100
PRECISION = 64 * np.finfo(float).eps
FAN_IN = 64


def whole_steps(vector: Column) -> Column:
    """``floor(SCALE * c) + SHIFT`` of every entry; null for a vector that is null, holds a
    null or non-finite entry or one whose steps a long can't hold."""
    usable = F.forall(vector, lambda c: F.coalesce(~F.isnan(c) & (F.abs(c.cast("double") * SCALE) < 2.0**62), F.lit(False)))
    return F.when(usable, F.transform(vector, lambda c: F.floor(c.cast("double") * SCALE) + F.lit(SHIFT).cast("long")))


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy().reshape(len(column), -1)


class Covariance:
    """The covariance of distinct vectors of whole numbers, ``vectors.x``, as an operator."""

    def __init__(self, vectors: DataFrame, width: int):
        self.vectors, self.width = vectors, width
        self.tasks = vectors.rdd.getNumPartitions()

        def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                x = _matrix(batch.column("x"))
                small = np.abs(x).max(initial=0) < 2**62 // max(len(x), 1)
                sums = [Decimal(int(s)) for s in (x if small else x.astype(object)).sum(axis=0)]
                columns = [pa.array(range(width), pa.int32()), pa.array(sums, pa.decimal128(38, 0)), pa.array([len(x)] * width, pa.int64())]
                yield pa.RecordBatch.from_arrays(columns, ["i", "total", "n"])

        sums = vectors.mapInArrow(add, "i int, total decimal(38,0), n long").groupBy("i").agg(F.sum("total").alias("total"), F.sum("n").alias("n"))
        rows = sums.orderBy("i").collect()
        self.n = rows[0].n if rows else 0
        self.sums = [int(r.total) for r in rows]

    def deviations(self, x: np.ndarray) -> np.ndarray:
        """``n * x - sums``, exact: in long numbers where they suffice, else in Python's."""
        largest = max(int(np.abs(x).max(initial=0)) * self.n, *map(abs, self.sums))
        kind = np.int64 if largest < 2**62 else object
        return x.astype(kind) * self.n - np.array(self.sums, kind)

    def centred(self, x: np.ndarray) -> np.ndarray:
        return self.deviations(x).astype(float) / self.n

    def total(self, part: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
        """The sum of ``part(centred vectors)`` over all of them, divided by their number."""
        centred, n = self.in_tasks().centred, self.n

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = sum(part(centred(_matrix(batch.column("x")))) for batch in batches if batch.num_rows)
            if isinstance(total, np.ndarray):
                yield pa.RecordBatch.from_pydict({"task": [TaskContext.get().partitionId()], "total": [total.tobytes()]})

        def merge(table: pa.Table) -> pa.Table:
            merged = sum(np.frombuffer(t) for t in table.column("total").to_pylist())
            return pa.table({"task": table.column("task")[:1], "total": [merged.tobytes()]})

        schema, left = "task long, total binary", self.tasks
        sums = self.vectors.mapInArrow(run, schema)
        while left > FAN_IN:
            left = -(-left // FAN_IN)
            sums = sums.groupBy((F.col("task") % left).alias("group")).applyInArrow(merge, schema)
        return sum(np.frombuffer(r.total) for r in sums.collect()) / n

    def in_tasks(self) -> Covariance:
        """This object without its DataFrame, as tasks need it."""
        view = object.__new__(Covariance)
        view.n, view.sums, view.width = self.n, self.sums, self.width
        return view

    def times(self, block: np.ndarray) -> np.ndarray:
        """The covariance times some column vectors, in one pass."""
        return self.total(lambda y: y.T @ (y @ block)).reshape(block.shape)


def _nonzero(norms: np.ndarray) -> np.ndarray:
    return np.maximum(norms, np.finfo(float).tiny)


def minres(apply: Callable[[np.ndarray], np.ndarray], right: np.ndarray) -> np.ndarray:
    """Approximate solutions, column by column, of symmetric systems that share their passes."""
    before, current = np.zeros_like(right), right
    norm = start = _nonzero(np.linalg.norm(right, axis=0))
    rest = norm.copy()
    (sine, sine_before), (cosine, cosine_before) = np.zeros((2, len(norm))), np.ones((2, len(norm)))
    step, step_before, solution = (np.zeros_like(right) for _ in range(3))
    for _ in range(INNER_STEPS):
        current = current / norm
        product = apply(current)
        diagonal = np.sum(current * product, axis=0)
        following = product - diagonal * current - norm * before
        next_norm = _nonzero(np.linalg.norm(following, axis=0))
        turned = cosine * diagonal - cosine_before * sine * norm
        length = _nonzero(np.hypot(turned, next_norm))
        second, third = sine * diagonal + cosine_before * cosine * norm, sine_before * norm
        step, step_before = (current - third * step_before - second * step) / length, step
        cosine, cosine_before = turned / length, cosine
        sine, sine_before = next_norm / length, sine
        solution = solution + cosine * rest * step
        rest = -sine * rest
        before, current, norm = current, following, next_norm
        if np.all(np.abs(rest) <= INNER_GAIN * start):
            break
    return solution


def _orthonormal(block: np.ndarray, known: np.ndarray) -> np.ndarray:
    """An orthonormal basis of what ``block`` adds to the orthonormal ``known``."""
    for _ in range(3):
        block = block / _nonzero(np.linalg.norm(block, axis=0))
        block = block - known @ (known.T @ block)
        left, size, _ = np.linalg.svd(block, full_matrices=False)
        block = left[:, size > 1e-10]
    return block


def leading_eigenpairs(times: Callable[[np.ndarray], np.ndarray], width: int, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` largest eigenvalues of a positive semidefinite operator, falling, and
    their unit eigenvectors in columns."""
    count = min(count, width)
    basis = np.linalg.qr(np.random.default_rng(1).standard_normal((width, min(width, count + 4))))[0]
    image, locked, largest = times(basis), np.zeros((width, 0)), 0.0
    for _ in range(MAX_ROUNDS):
        values, turn = _falling(basis.T @ image)
        basis, image, largest = basis @ turn, image @ turn, max(largest, values[0])
        wanted = count - locked.shape[1]
        near, residuals = basis[:, :wanted], image[:, :wanted] - basis[:, :wanted] * values[:wanted]
        # a basis of the whole space leaves nothing to correct
        done = (np.linalg.norm(residuals, axis=0) <= PRECISION * largest) | (locked.shape[1] + basis.shape[1] == width)
        locked = np.hstack([locked, near[:, done]])
        if locked.shape[1] == count:
            return _falling(locked.T @ times(locked), locked)
        known, shifts = np.hstack([locked, near[:, ~done]]), values[:wanted][~done]

        def aside(block: np.ndarray) -> np.ndarray:
            return block - known @ (known.T @ block)

        def shifted(block: np.ndarray) -> np.ndarray:
            return aside(times(block) - shifts * block)

        corrections = minres(shifted, -aside(residuals[:, ~done]))
        rest = np.flatnonzero(np.append(~done, np.ones(basis.shape[1] - wanted, bool)))[: 2 * count + 8]
        added = _orthonormal(corrections, np.hstack([locked, basis[:, rest]]))
        basis, image = np.hstack([basis[:, rest], added]), np.hstack([image[:, rest], times(added)])
    raise RuntimeError(f"{count - locked.shape[1]} eigenvectors did not converge in {MAX_ROUNDS} rounds")


def _falling(form: np.ndarray, basis: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues of a small symmetric matrix, falling, and its eigenvectors (in ``basis``)."""
    values, vectors = np.linalg.eigh((form + form.T) / 2)
    return values[::-1], (vectors if basis is None else basis @ vectors)[:, ::-1]


def whiten(vectors: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """``vec_id, component, n, deviation, whitened, explained, identity_error`` for every usable row.

    ``vectors`` has ``vec_id`` and ``embedding``.  Vectors that are null or hold an entry that is null, not
    finite or beyond a long's range take no part; shorter ones go on with zeros.  The covariance is that of the ``n`` distinct vectors, so
    repeated rows change nothing, but each gets its result.  There are as many components as
    directions with any variance, ``components`` at most; without one, the result is empty.

    ``deviation`` is the exact squared distance from the mean, times n squared; ``explained`` the
    component's share of all variance; ``identity_error`` how far the covariance of the
    whitened vectors is from the identity.
    """
    spark = configure(vectors.sparkSession)
    key = vectors.schema["vec_id"].dataType.simpleString()
    usable = vectors.select("vec_id", whole_steps(F.col("embedding")).alias("x")).filter("x is not null")
    width = usable.agg(F.max(F.size("x"))).first()[0] or 0
    usable = usable.withColumn("x", F.concat("x", F.array_repeat(F.lit(SHIFT).cast("long"), F.lit(width) - F.size("x"))))
    schema = f"vec_id {key}, component int, n long, deviation decimal(38,0), whitened double, explained double, identity_error double"
    if not width:
        return spark.createDataFrame([], schema)
    # every pass runs over all partitions, so no more of them than cores
    distinct = usable.select("x").distinct().checkpoint().coalesce(spark.sparkContext.defaultParallelism)
    covariance = Covariance(distinct, width)
    variance = covariance.total(lambda y: np.sum(y * y, axis=0)).sum()
    values, directions = leading_eigenpairs(covariance.times, width, components)
    positive = values > PRECISION * max(values[0], 0)
    values, directions = values[positive], directions[:, positive]
    if not len(values):
        return spark.createDataFrame([], schema)
    scaled = directions / np.sqrt(values)
    count = len(values)

    def moments(y: np.ndarray) -> np.ndarray:
        extended = np.hstack([y @ scaled, np.ones((len(y), 1))])
        return extended.T @ extended

    second = covariance.total(moments).reshape(count + 1, -1)
    mean = second[:count, count:]
    error = float(np.abs(second[:count, :count] - mean @ mean.T - np.eye(count)).max())
    view, explained = covariance.in_tasks(), values / variance

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, x = batch.num_rows, _matrix(batch.column("x"))
            repeated = np.repeat(np.arange(rows), count)
            columns = [
                batch.column("vec_id").take(pa.array(repeated)),
                pa.array(np.tile(np.arange(1, count + 1, dtype=np.int32), rows)),
                pa.array(np.full(rows * count, view.n)),
                _squared_lengths(view.deviations(x)).take(pa.array(repeated)),
                pa.array((view.centred(x) @ scaled).ravel()),
                pa.array(np.tile(explained, rows)),
                pa.array(np.full(rows * count, error)),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return usable.mapInArrow(project, schema)


def _squared_lengths(whole: np.ndarray) -> pa.Array:
    """Exact sums of squares of the rows."""
    bound = float(np.abs(whole).max(initial=0)) ** 2 * whole.shape[1]
    sums = np.sum((whole if bound < 2.0**62 else whole.astype(object)) ** 2, axis=1)
    return pa.array([Decimal(int(s)) for s in sums], pa.decimal128(38, 0))
