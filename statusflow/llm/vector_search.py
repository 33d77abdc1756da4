"""Exact top-k search by inner product over integer vectors.

Vectors are packed into tiles, queries into blocks.  Every block meets every
tile once, as one matrix product from which each query keeps its ``k`` best
candidates; a tree of merges then joins the lists of ``FAN_IN`` tiles at a time.
Work and data per task are bounded by the tile sizes.

Equal scores rank by smaller id.  A query never meets rows with its own id; a
repeated row counts each time, as a query too.  Scores are exact whole numbers and must fit a long.  Vectors of different lengths are compared over
the shorter one, as if it went on with zeros.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import configure

K = 20
TILE = 4_096
BLOCK = 1_024
FAN_IN = 16
NOTHING = -np.iinfo(np.int64).max


def quantize(vector: Column, scale: int) -> Column:
    """The components times ``scale``, rounded down; null if one is null or not finite."""
    whole = F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("double"))
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(finite, whole)


def _pack(vectors: DataFrame, size: int) -> DataFrame:
    """Rows of up to ``size`` vectors: ``tile`` (a number of its own), ``ids``, ``data``, ``width``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tile = TaskContext.get().partitionId() << 32
        for batch in batches:
            for start in range(0, batch.num_rows, size):
                part = batch.slice(start, size)
                ids = part.column(0).to_numpy(zero_copy_only=False)
                lists = part.column(1)
                lengths = np.diff(lists.offsets.to_numpy())
                data = np.zeros((len(ids), max(lengths.max(), 1)))
                data[np.arange(data.shape[1]) < lengths[:, None]] = lists.flatten().to_numpy()
                order = np.argsort(ids, kind="stable")
                tile += 1
                row = [[tile], [ids[order].tobytes()], [data[order].tobytes()], [data.shape[1]]]
                yield pa.RecordBatch.from_pydict(dict(zip(("tile", "ids", "data", "width"), row)))

    return vectors.mapInArrow(run, "tile long, ids binary, data binary, width long")


def _best(ids: np.ndarray, scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` best columns of every row, best first, ties by smaller id."""
    order = np.lexsort((ids, -scores), axis=1)[:, :k]
    return np.take_along_axis(ids, order, 1), np.take_along_axis(scores, order, 1)


def _parts(vectors: np.ndarray, bits: int) -> list[np.ndarray]:
    """Whole vectors as digits of ``bits`` bits, lowest first, each with the sign of its number."""
    parts = []
    while np.abs(vectors).max(initial=0) >= 2.0**bits:
        parts.append(np.fmod(vectors, 2.0**bits))
        vectors = (vectors - parts[-1]) / 2.0**bits
    return [*parts, vectors]


def inner_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Exact inner products of whole vectors: doubles hold every sum of products of their digits."""
    bits = (53 - left.shape[1].bit_length()) // 2
    total = np.zeros((len(left), len(right)), np.int64)
    for i, a in enumerate(_parts(left, bits)):
        for j, b in enumerate(_parts(right, bits)):
            if (i + j) * bits < 64:
                total += (a @ b.T).astype(np.int64) << ((i + j) * bits)
    return total


def _match(queries: tuple, tile: tuple, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Best ids and scores of a block of queries in one tile (ids in ascending order)."""
    (query_ids, query_data), (ids, data) = queries, tile
    width = min(query_data.shape[1], data.shape[1])
    scores = inner_products(query_data[:, :width], data[:, :width])
    scores[query_ids[:, None] == ids] = NOTHING
    k = min(k, len(ids))
    # all scores above the k-th one, then as many equal to it as there is room for, smallest ids first
    least = np.partition(scores, len(ids) - k, axis=1)[:, len(ids) - k, None]
    above, equal = scores > least, scores == least
    chosen = above | (equal & (np.cumsum(equal, axis=1) <= k - above.sum(axis=1, keepdims=True)))
    columns = np.nonzero(chosen)[1].reshape(-1, k)
    return _best(ids[columns], np.take_along_axis(scores, columns, 1), k)


def top_matches(queries: DataFrame, vectors: DataFrame, k: int = K) -> DataFrame:
    """``query_id, rank, vec_id, score`` of the ``k`` highest inner products of each query.

    Both inputs have ``vec_id`` (long) and ``vector`` (array of whole doubles);
    rows with a null take no part.
    """
    configure(vectors.sparkSession)
    vectors, queries = (df.select(F.col("vec_id").cast("long"), "vector").dropna() for df in (vectors, queries))
    tiles = _pack(vectors, TILE).checkpoint()
    blocks = _pack(queries, BLOCK).select(*[F.col(c).alias(f"q_{c}") for c in ("tile", "ids", "data", "width")]).checkpoint()
    names = ["block", "queries", "ids", "scores"]

    def unpacked(row: dict, prefix: str) -> tuple[np.ndarray, np.ndarray]:
        return np.frombuffer(row[f"{prefix}ids"], np.int64), np.frombuffer(row[f"{prefix}data"]).reshape(-1, row[f"{prefix}width"])

    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                (row,) = batch.slice(i, 1).to_pylist()
                ids, scores = _match(unpacked(row, "q_"), unpacked(row, ""), k)
                yield pa.RecordBatch.from_pydict(
                    {"block": [row["q_tile"]], "queries": [row["q_ids"]], "ids": [ids.tobytes()], "scores": [scores.tobytes()]}
                )

    def merge(table: pa.Table) -> pa.Table:
        rows = table.to_pylist()
        n = len(rows[0]["queries"]) // 8
        ids, scores = (np.concatenate([np.frombuffer(r[c], np.int64).reshape(n, -1) for r in rows], axis=1) for c in ("ids", "scores"))
        ids, scores = _best(ids, scores, k)
        return pa.table({"block": [rows[0]["block"]], "queries": [rows[0]["queries"]], "ids": [ids.tobytes()], "scores": [scores.tobytes()]})

    def ranked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                query, ids, scores = (np.frombuffer(row[c], np.int64) for c in names[1:])
                width = len(ids) // len(query)
                found = scores != NOTHING
                columns = [np.repeat(query, width), np.tile(np.arange(1, width + 1, dtype=np.int32), len(query)), ids, scores]
                yield pa.RecordBatch.from_arrays([pa.array(c[found]) for c in columns], ["query_id", "rank", "vec_id", "score"])

    schema = "block long, queries binary, ids binary, scores binary"
    # packed blocks against packed tiles: the stated query set meets all rows in matrix products
    lists = blocks.crossJoin(tiles).mapInArrow(match, schema)
    remaining = tiles.count()
    while remaining > 1:
        remaining = -(-remaining // FAN_IN)
        branch = F.pmod(F.xxhash64("ids", "scores"), F.lit(remaining))
        lists = lists.groupBy("block", "queries", branch.alias("branch")).applyInArrow(merge, schema)
    return lists.mapInArrow(ranked, "query_id long, rank int, vec_id long, score long")
