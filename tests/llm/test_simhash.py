"""Fingerprints and near-duplicate groups against all-pairs comparison."""

import itertools
import random
import re

import numpy as np
import pytest
import xxhash

from statusflow.llm import simhash


def plain_fingerprint(text):
    lowered = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingles = [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(prints, radius):
    """Smallest index reachable over links between all pairs."""
    group = list(range(len(prints)))
    for _ in prints:
        for a, b in itertools.combinations(range(len(prints)), 2):
            if (prints[a] ^ prints[b]).bit_count() <= radius:
                group[a] = group[b] = min(group[a], group[b])
    return group


def test_groups_match_all_pairs(spark):
    rng = random.Random(4)
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(4))
    texts = [None, "", " \n", "One", "one", "two words", "É   X y z"]
    for _ in range(6):
        base = [word() for _ in range(120)]
        texts.append(" ".join(base))
        for _ in range(4):
            base = base.copy()
            base[rng.randrange(120)] = word()
            texts.append(" ".join(base).upper())
    docs = spark.createDataFrame([(i, t, "a") for i, t in enumerate(texts)], "doc_id long, text string, fingerprint string")
    got = {r.doc_id: r for r in simhash.group_near_duplicates(docs).collect()}
    prints = [plain_fingerprint(t) for t in texts]
    assert [got[i].fingerprint for i in range(len(texts))] == [f"{p:016x}" for p in prints]
    expected = plain_groups(prints, 4)
    assert [got[i].component_id for i in range(len(texts))] == expected
    assert len(set(expected)) < len(texts) - 3
    kept = simhash.keep_one_per_group(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(expected))


@pytest.mark.parametrize("radius", [1, 2, 4])
def test_some_mask_covers_every_close_pair(radius):
    rng = random.Random(radius)
    for free in (2**64 - 1, 0x00FF00FF00FF00FF):
        masks = simhash.covering_masks(radius, free)
        positions = [i for i in range(64) if free >> i & 1]
        for _ in range(3_000):
            differing = sum(1 << p for p in rng.sample(positions, radius))
            assert any(mask & differing == 0 and mask for mask in masks)


@pytest.mark.parametrize("max_bucket", [3, 100_000])
def test_links_are_complete_for_small_and_large_buckets(spark, max_bucket):
    rng = np.random.default_rng(1)
    values = [int(rng.integers(-(2**63), 2**63 - 1)) for _ in range(30)]
    for _ in range(370):  # chains of close fingerprints
        values.append(int(np.int64(values[rng.integers(len(values))]) ^ np.int64(1 << int(rng.integers(0, 62)))))
    values = sorted(set(values))
    prints = spark.createDataFrame([(v,) for v in values], "fingerprint long")
    links = simhash.link_fingerprints(prints, 2, max_bucket).collect()
    assert all(((r.u ^ r.v) & (2**64 - 1)).bit_count() <= 2 for r in links)
    group = {v: v for v in values}

    def top(v):
        while group[v] != v:
            v = group[v]
        return v

    for r in links:
        group[max(top(r.u), top(r.v))] = min(top(r.u), top(r.v))
    for a, b in itertools.combinations(values, 2):
        if ((a ^ b) & (2**64 - 1)).bit_count() <= 2:
            assert top(a) == top(b)


def test_repeated_rows_and_null_ids(spark):
    rows = [(1, "a b c d e"), (1, "a b c d e"), (None, "a b c d e"), (None, "other text here now"), (None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = simhash.group_near_duplicates(docs).collect()
    assert sorted((r.component_id is None, r.component_id or 0) for r in got) == [(False, 1)] * 3 + [(True, 0)] * 2
    assert simhash.keep_one_per_group(docs).count() == 3


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert simhash.group_near_duplicates(docs).count() == 0
    assert simhash.keep_one_per_group(docs).count() == 0
