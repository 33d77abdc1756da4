"""Helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SLICE_BYTES = 2_000_000


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` applied to ``value``, which is evaluated once per row however
    often ``body`` refers to it."""
    return F.transform(F.array(value), body)[0]


def bounded_sample(df: DataFrame, rows: int, seed: int = 7) -> DataFrame:
    """About ``rows`` random rows of ``df`` (never more than twice as many);
    all of a smaller table."""
    total = df.count()
    if total <= rows:
        return df
    return df.sample(fraction=min(1.0, 1.2 * rows / total), seed=seed).limit(2 * rows)


def slices(batches: Iterator[pa.RecordBatch], max_bytes: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches so that one slice holds about ``max_bytes`` (one row at least)."""
    for batch in batches:
        if batch.num_rows == 0:
            continue
        step = max(1, int(batch.num_rows * max_bytes / max(batch.nbytes, 1)))
        for start in range(0, batch.num_rows, step):
            yield batch.slice(start, step)


def pack_numbers(values: np.ndarray) -> bytes:
    """Whole numbers, compressed byte plane by byte plane."""
    return zstandard.ZstdCompressor(level=1).compress(values.view(np.uint8).reshape(-1, values.itemsize).T.tobytes())


def unpack_numbers(data: bytes, kind: type) -> np.ndarray:
    """What :func:`pack_numbers` packed, given the numbers' type."""
    planes = np.frombuffer(zstandard.ZstdDecompressor().decompress(data), np.uint8)
    return planes.reshape(np.dtype(kind).itemsize, -1).T.copy().view(kind).ravel()
