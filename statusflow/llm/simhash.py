"""Near-duplicate documents by 64-bit SimHash fingerprints and covering hashing.

A fingerprint bit is set if more than half of a text's word shingles have it
set in their hash.  Two fingerprints are linked if they differ in at most
``radius`` bits; the documents reachable over links form a group.

Candidates come from a fixed family of bit masks.  Every bit position gets a
non-zero vector of ``radius + 1`` bits and every non-zero vector ``v`` a mask of
the positions whose vector has an odd product with it.  At most ``radius``
vectors always leave some ``v`` with which all their products are even, so any
two fingerprints within the radius agree on the whole of some mask: no pair is
missed.  Documents with equal fingerprints are compared once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_digest

from ..session import configure
from .common import slices
from .components import connected_components

SHINGLE = 4
RADIUS = 4
HASH_SEED = 42
MAX_BUCKET = 16_384
HOT_KEYS = 10_000


def _fingerprint(text: bytes | None, shingle: int) -> int:
    """The fingerprint as a signed 64-bit integer; 0 for a text without words."""
    words = (text or b"").lower().split()  # bytes know ASCII letters and white space only
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = [0, *(ends[: max(len(words) - shingle, 0)] + 1).tolist()]
    hashes = b"".join([xxh64_digest(joined[a:b], HASH_SEED) for a, b in zip(starts, ends[min(shingle, len(words)) - 1 :].tolist())])
    bits = np.unpackbits(np.frombuffer(hashes, np.uint8).reshape(-1, 8), axis=1)
    majority = 2 * bits.sum(axis=0, dtype=np.int64) > len(bits)
    return int(np.packbits(majority).view(">i8")[0])


def fingerprints(docs: DataFrame, shingle: int = SHINGLE) -> DataFrame:
    """``docs`` with ``text`` replaced by its ``fingerprint`` (long)."""
    configure(docs.sparkSession)
    keys = [c for c in docs.columns if c != "text"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            texts = part.column("text").cast(pa.large_binary()).to_pylist()
            found = pa.array([_fingerprint(t, shingle) for t in texts], pa.int64())
            yield pa.RecordBatch.from_arrays([*[part.column(k) for k in keys], found], [*keys, "fingerprint"])

    schema = ", ".join(f"`{k}` {docs.schema[k].dataType.simpleString()}" for k in keys)
    return docs.select(*keys, "text").mapInArrow(run, f"{schema}, fingerprint long")


def covering_masks(radius: int, free: int = 2**64 - 1) -> list[int]:
    """Masks within the bits of ``free`` of which two values differing in at most
    ``radius`` of those bits share one."""
    positions = [i for i in range(64) if free >> i & 1]
    vectors = 2 ** (radius + 1) - 1
    return [
        sum(1 << p for k, p in enumerate(positions) if ((k % vectors + 1) & v).bit_count() % 2)
        for v in range(1, vectors + 1)
    ]


def _signed(mask: int) -> int:
    return mask - 2**64 if mask >> 63 else mask


def _compare(prints: np.ndarray, radius: int) -> tuple[list[np.ndarray], list[np.ndarray]]:
    """Links that connect what is within ``radius`` in one bucket: fewer than its members."""
    left, right = [], []
    waiting = prints
    while len(waiting):
        queue, waiting = [waiting[0]], waiting[1:]
        while queue and len(waiting):
            near = np.bitwise_count((waiting ^ queue[-1]).view(np.uint64)) <= radius
            node = queue.pop()
            if near.any():
                found = waiting[near]
                left.append(np.full(len(found), node))
                right.append(found)
                queue.extend(found)
                waiting = waiting[~near]
    return left, right


def _links(buckets: DataFrame, radius: int, limit: int | None) -> DataFrame:
    """Links ``u, v`` inside the buckets ``(mask_no, key)`` of distinct fingerprints.

    The members of a bucket over ``limit`` come back unlinked, with their
    ``mask_no``; other rows have none.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["mask_no", "u", "v"]
        held = np.zeros((3, 0), np.int64)
        large = None

        def compared(rows: np.ndarray) -> pa.RecordBatch:
            edges = np.flatnonzero(np.diff(rows[0]) | np.diff(rows[1])) + 1
            bounds = np.concatenate([[0], edges, [rows.shape[1]]])
            left, right = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
            for k in np.flatnonzero(np.diff(bounds) > 1):
                a, b = _compare(rows[2, bounds[k] : bounds[k + 1]], radius)
                left += a
                right += b
            u, v = np.concatenate(left), np.concatenate(right)
            return pa.RecordBatch.from_arrays([pa.nulls(len(u), pa.int64()), pa.array(u), pa.array(v)], names)

        def unlinked(rows: np.ndarray) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(rows[0]), pa.array(rows[2]), pa.array(rows[2])], names)

        for batch in batches:
            rows = np.stack([batch.column(c).to_numpy(zero_copy_only=False) for c in ("mask_no", "key", "fingerprint")])
            rows = np.concatenate([held, rows], axis=1)
            if not rows.shape[1]:
                continue
            last = int(np.flatnonzero((rows[0] != rows[0, -1]) | (rows[1] != rows[1, -1]))[-1:].sum() + 1)
            last = 0 if (rows[:2] == rows[:2, -1:]).all() else last
            done, held = rows[:, :last], rows[:, last:]
            if large and done.shape[1]:
                more = int(((done[0] == large[0]) & (done[1] == large[1])).sum())
                yield unlinked(done[:, :more])
                done, large = done[:, more:], None
            if done.shape[1]:
                yield compared(done)
            if limit and (held.shape[1] > limit or large):
                large = (held[0, 0], held[1, 0])
                yield unlinked(held)
                held = held[:, :0]
        if held.shape[1]:
            yield unlinked(held) if large == (held[0, 0], held[1, 0]) else compared(held)

    parted = buckets.repartition("mask_no", "key").sortWithinPartitions("mask_no", "key")
    return parted.mapInArrow(run, "mask_no long, u long, v long")


def link_fingerprints(prints: DataFrame, radius: int = RADIUS, max_bucket: int = MAX_BUCKET) -> DataFrame:
    """Links ``u, v`` that connect all distinct ``fingerprint`` values within ``radius`` bits.

    A bucket over ``max_bucket`` fingerprints is dealt out again by masks over
    the bits that its own mask leaves free.  That leaves about 16 free bits, so
    that no bucket can then hold more than some 2**16 fingerprints.
    """
    masks = covering_masks(radius)
    keys = F.array(*[F.col("fingerprint").bitwiseAND(F.lit(_signed(m))) for m in masks])
    buckets = prints.select("fingerprint", F.posexplode(keys).alias("mask_no", "key"))
    found = _links(buckets.select(F.col("mask_no").cast("long"), "key", "fingerprint"), radius, max_bucket).checkpoint()
    links = found.filter("mask_no is null").select("u", "v")
    large = found.filter("mask_no is not null").select("mask_no", F.col("u").alias("fingerprint"))
    if large.isEmpty():
        return links
    finer = [
        (n, n * len(masks) + k, _signed(m | more))
        for n, m in enumerate(masks)
        for k, more in enumerate(covering_masks(radius, ~m & (2**64 - 1)))
    ]
    table = F.broadcast(prints.sparkSession.createDataFrame(finer, "mask_no long, finer_no long, mask long"))
    again = large.join(table, "mask_no").select(
        F.col("finer_no").alias("mask_no"), F.col("fingerprint").bitwiseAND(F.col("mask")).alias("key"), "fingerprint"
    )
    return links.unionByName(_links(again, radius, None).select("u", "v"))


def join_uneven(rows: DataFrame, table: DataFrame, key: str) -> DataFrame:
    """``rows`` joined to ``table``, which has one row per ``key`` and says in ``members`` how many of the rows have it.

    Keys with more than one in ``HOT_KEYS`` of all rows are sent to every task, since
    there are fewer than ``HOT_KEYS`` of them; the others are dealt out by key.
    """
    total = table.agg(F.sum("members")).first()[0] or 0
    hot = F.col("members") * HOT_KEYS > total
    few, many = table.where(hot).drop("members"), table.where(~hot).drop("members")
    others = rows.join(F.broadcast(few.select(key)), key, "left_anti")
    return rows.join(F.broadcast(few), key).unionByName(others.join(many, key))


def group_rows(rows: DataFrame, radius: int = RADIUS) -> DataFrame:
    """``rows (doc_id, fingerprint, ...)`` with ``component_id``, the smallest
    ``doc_id`` of each row's group; ``rows`` must be stored or checkpointed."""
    prints = rows.groupBy("fingerprint").agg(F.min("doc_id").alias("first"), F.count("*").alias("copies"))
    roots = connected_components(link_fingerprints(prints.select("fingerprint"), radius))
    grouped = prints.join(roots, prints.fingerprint == roots.node, "left").select(
        "fingerprint", "first", "copies", F.coalesce("root", "fingerprint").alias("root")
    ).checkpoint()
    first = grouped.groupBy("root").agg(F.min("first").alias("component_id"), F.count("*").alias("members")).checkpoint()
    named = join_uneven(grouped, first, "root").select("fingerprint", "component_id", F.col("copies").alias("members"))
    return join_uneven(rows, named.checkpoint(), "fingerprint")


def group_near_duplicates(docs: DataFrame, shingle: int = SHINGLE, radius: int = RADIUS) -> DataFrame:
    """``doc_id, fingerprint`` (16 hex digits)``, component_id`` for every row of ``docs``.

    Null and empty texts have fingerprint zero and are linked like any other.
    A group without any ``doc_id`` has a null ``component_id``.
    """
    rows = fingerprints(docs.select("doc_id", "text"), shingle).checkpoint()
    return group_rows(rows, radius).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )


def keep_one_per_group(docs: DataFrame, shingle: int = SHINGLE, radius: int = RADIUS) -> DataFrame:
    """The rows of ``docs`` with one row of each near-duplicate group: that of the
    smallest ``doc_id``, and of rows that share it the one with the smallest row hash."""
    row_hash = F.xxhash64(*docs.columns)
    rows = fingerprints(docs.select("doc_id", row_hash.alias("row_hash"), "text"), shingle).checkpoint()
    chosen = (
        group_rows(rows, radius)
        .groupBy("component_id", F.when(F.col("component_id").isNull(), F.col("fingerprint")).alias("_own"))
        .agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row_hash")).alias("kept"))
        .select(F.col("kept.row_hash").alias("_row_hash"))
    )
    return docs.withColumn("_row_hash", row_hash).join(chosen, "_row_hash", "left_semi").dropDuplicates(["_row_hash"]).drop("_row_hash")
