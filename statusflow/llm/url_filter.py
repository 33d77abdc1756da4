"""Allow or block URLs by rules on hosts and paths, without joins.

A rule ``host/path`` fits its host and all subdomains if the URL's path starts
with the rule's; the longest fitting rule decides.  A URL that no rule fits is
blocked if a label of its host is on the list of unwanted names.

Listed keys are looked up in a cascade of Bloom filters.  The first filter
encodes the listed keys, the next one those keys of the corpus that the first
takes for listed by mistake, the next one the listed keys that the second
catches, and so on until no mistake is left.  Since the cascade is built over
every key that occurs in the corpus, its answers are exact there.  The first
filter's error rate falls with the corpus, which keeps the later ones about as
large as the list: the filters grow with the list and the logarithm of the corpus.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import configure

MAX_LISTED = 20_000_000


@dataclass(frozen=True)
class Rule:
    verdict: str
    host: str
    path: str

    @property
    def text(self) -> str:
        return self.host + self.path


class Bloom:
    """A Bloom filter over 64-bit key hashes with the given error rate."""

    def __init__(self, hashes: np.ndarray, error: float, seed: int):
        self.seed = seed
        self.probes = max(1, round(-math.log2(error)))
        self.bits = max(64, math.ceil(1.5 * len(hashes) * self.probes))
        self.words = np.zeros(-(-self.bits // 8), np.uint8)
        for at in self._positions(hashes):
            np.bitwise_or.at(self.words, at >> 3, (1 << (at & 7)).astype(np.uint8))

    def _positions(self, hashes: np.ndarray) -> Iterator[np.ndarray]:
        mixed = hashes.view(np.uint64) ^ np.uint64(self.seed * 0x9E3779B97F4A7C15 % 2**64)
        for _ in range(self.probes):
            # the finishing steps of a 64-bit hash, once per probe
            mixed = (mixed ^ (mixed >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
            mixed = mixed ^ (mixed >> np.uint64(29))
            yield (mixed % np.uint64(self.bits)).astype(np.int64)

    def holds(self, hashes: np.ndarray) -> np.ndarray:
        found = np.ones(len(hashes), bool)
        for at in self._positions(hashes):
            found &= (self.words[at >> 3] >> (at & 7).astype(np.uint8) & 1).astype(bool)
        return found


def is_listed(filters: list[Bloom], hashes: np.ndarray) -> np.ndarray:
    """Membership of keys of the corpus: the first filter that doesn't hold a key decides."""
    listed = np.zeros(len(hashes), bool)
    waiting = np.arange(len(hashes))
    for level, bloom in enumerate(filters):
        held = bloom.holds(hashes[waiting])
        listed[waiting[~held]] = level % 2 == 1
        waiting = waiting[held]
    listed[waiting] = len(filters) % 2 == 1
    return listed


def build_cascade(listed: np.ndarray, universe: DataFrame) -> list[Bloom]:
    """Filters that answer exactly for every hash in ``universe (key)`` whether it is ``listed``.

    One pass over the universe finds the first filter's mistakes, about as many
    as there are listed keys; all later levels settle those two sets.
    """
    if len(listed) > MAX_LISTED:
        raise ValueError(f"{len(listed)} listed keys; filter by parts of at most {MAX_LISTED}")
    error = min(0.5, (len(listed) + 1) / (universe.count() + 1))
    filters = [Bloom(listed, error, 0)]
    shared = universe.sparkSession.sparkContext.broadcast((filters[0], np.sort(listed)))

    def mistaken(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bloom, known = shared.value
        for batch in batches:
            keys = batch.column(0).to_numpy()
            keys = keys[bloom.holds(keys)]
            yield pa.RecordBatch.from_arrays([pa.array(keys[~np.isin(keys, known)])], ["key"])

    inside = np.array([r.key for r in universe.mapInArrow(mistaken, "key long").collect()], np.int64)
    outside = listed
    while len(inside):
        filters.append(Bloom(inside, 0.5, len(filters)))
        inside, outside = outside[filters[-1].holds(outside)], inside
    return filters


def split_url(url: Column) -> tuple[Column, Column]:
    """Host (ASCII letters in lower case) and path of a URL; both empty if it is null or has no ``://``."""
    rest = F.when(F.instr(url, "://") > 0, F.expr("substring(url, instr(url, '://') + 3)")).otherwise("")
    host = F.regexp_extract(rest, "^[^/?#]*", 0)
    path = F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), path


def _candidates(rules: tuple[Rule, ...]) -> Column:
    """Every text that could be a rule fitting ``host`` and ``path``, longest first.

    Only numbers of host labels and path lengths that some rule has are tried.
    """
    host, path = F.col("host"), F.col("path")
    keys = [
        F.when(
            (F.size(F.split(host, "\\.")) >= labels) & (F.length(path) >= length),
            F.concat(F.substring_index(host, ".", -labels), F.substring(path, 1, length)),
        )
        for labels, length in sorted({(rule.host.count(".") + 1, len(rule.path)) for rule in rules})
    ]
    found = F.array_compact(F.array(*keys)) if keys else F.array().cast("array<string>")
    ordered = F.sort_array(F.transform(found, lambda k: F.struct(F.length(k).alias("length"), k.alias("key"))), asc=False)
    return F.transform(ordered, lambda k: k["key"])


def _hashes(spark, keys: list[str]) -> np.ndarray:
    """Spark's hashes of the keys."""
    rows = spark.createDataFrame([(k,) for k in keys], "key string").select(F.xxhash64("key").alias("h")).collect()
    return np.array([r.h for r in rows], np.int64)


def judge_urls(pages: DataFrame, rules: tuple[Rule, ...], unwanted: tuple[str, ...] = ()) -> DataFrame:
    """``page_id, host, path, rule, verdict`` for every row of ``pages (page_id, url)``.

    ``rule`` is the longest rule that fits, as text, or null; two rules with the
    same text are an error.  ``verdict`` is ``allow`` or ``block``.
    """
    spark = configure(pages.sparkSession)
    if len({rule.text for rule in rules}) < len(rules):
        raise ValueError("two rules have the same host and path")
    host, path = split_url(F.col("url"))
    urls = pages.select("page_id", "url").select("page_id", host.alias("host"), path.alias("path"))
    keyed = urls.withColumn("keys", _candidates(rules))
    hashed = lambda keys: F.transform(keys, lambda k: F.xxhash64(k))
    labels = hashed(F.split("host", "\\."))
    cascades = [
        build_cascade(
            _hashes(spark, [rule.text for rule in rules if rule.verdict == verdict]),
            keyed.select(F.explode(hashed(F.col("keys"))).alias("key")).distinct(),
        )
        for verdict in ("block", "allow")
    ]
    cascades.append(build_cascade(_hashes(spark, list(unwanted)), urls.select(F.explode(labels).alias("key")).distinct()))
    shared = spark.sparkContext.broadcast(cascades)
    names = ["page_id", "host", "path", "keys"]

    def decide(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, allow, names_blocked = shared.value
        for batch in batches:
            rows = batch.num_rows
            keys, parts = batch.column("key_hashes"), batch.column("label_hashes")
            flat = keys.flatten().to_numpy()
            blocked, allowed = is_listed(block, flat), is_listed(allow, flat)
            offsets = keys.offsets.to_numpy() - keys.offsets[0].as_py()
            row_of = np.repeat(np.arange(rows), np.diff(offsets))
            fitting = np.flatnonzero(blocked | allowed)[::-1]
            first = np.full(rows, -1)
            first[row_of[fitting]] = fitting  # the last write is the first fitting key
            unwanted_rows = np.zeros(rows, bool)
            label_row = np.repeat(np.arange(rows), np.diff(parts.offsets.to_numpy()))
            unwanted_rows[label_row[is_listed(names_blocked, parts.flatten().to_numpy())]] = True
            ruled = first >= 0
            verdict = np.where(ruled, blocked[first] if len(flat) else False, unwanted_rows)
            position = pa.array(np.where(ruled, first - offsets[:-1], 0).astype(np.int32), mask=~ruled)
            yield pa.RecordBatch.from_arrays(
                [*[batch.column(n) for n in names], position, pa.array(np.where(verdict, "block", "allow"))],
                [*names, "position", "verdict"],
            )

    kind = pages.schema["page_id"].dataType.simpleString()
    judged = keyed.withColumns({"key_hashes": hashed(F.col("keys")), "label_hashes": labels}).mapInArrow(
        decide, f"page_id {kind}, host string, path string, keys array<string>, position int, verdict string"
    )
    return judged.select("page_id", "host", "path", F.get("keys", F.col("position")).alias("rule"), "verdict")
