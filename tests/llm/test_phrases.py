"""Collocations against a plain count of all phrases."""

import random
import re
from collections import Counter

import pytest

from statusflow.llm import phrases


def plain(rows, min_count, top):
    counts, sizes = Counter(), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        lowered = re.sub("[A-Z]", lambda m: m.group().lower(), text or "")
        for piece in re.split("[.,;:!?\n-\r]", lowered):
            words = re.findall("[^ \t]+", piece)
            sizes[lang] += len(words)
            counts.update((lang, *words[i : i + k]) for k in (1, 2, 3) for i in range(len(words) - k + 1))
    found = {p: n for p, n in counts.items() if len(p) > 2 and n >= min_count}
    out = []
    for (lang, *words), a in found.items():
        inside = [n for p, n in found.items() if p[0] == lang and len(p) - 1 > len(words) and tuple(words) in (p[1:-1], p[2:])]
        if any(100 * n >= 50 * a for n in inside):
            continue
        cuts = [(counts[(lang, *words[:k])], counts[(lang, *words[k:])], k) for k in range(1, len(words))]
        score, _, left, right = min((1_000_000 * a * a // (x * y), k, x, y) for x, y, k in cuts)
        out.append((lang, -score, -a, " ".join(words).encode(), left, right))
    ranked, last = [], Counter()
    for lang, score, a, phrase, left, right in sorted(out):
        last[lang] += 1
        if last[lang] <= top:
            ranked.append((lang, last[lang], phrase.decode(), -a, left, right, sizes[lang], -score))
    return ranked


@pytest.mark.parametrize("top,held", [(2_000, 4_000_000), (7, 50)])
def test_collocations_equal_plain_counts(spark, monkeypatch, top, held):
    monkeypatch.setattr(phrases, "FLUSH_CODES", held)
    rng = random.Random(top)
    words = ["New", "york", "a", "b", "É", "é", "city", "ﬁ", "x" * 5_000] + [f"w{i}" for i in range(30)]
    rows = [(None, None), ("en", ""), ("en", " \t\n"), ("fr", "."), (None, "new york new york " * 40), ("en", "a a a a " * 2_000)]
    for _ in range(150):
        text = "".join(rng.choice(words[: rng.choice([3, 39])]) + rng.choice([" ", " ", "  ", "\t", ", ", ".", "\r\n", "\xa0"]) for _ in range(60))
        rows += [(rng.choice(["en", "fr", None, "und"]), text)] * rng.choice([1, 1, 3])
    docs = spark.createDataFrame([(lang, text, 1) for lang, text in rows], "lang string, text string, score int")
    got = sorted(tuple(r) for r in phrases.mine_phrases(docs.repartition(3), 10, top).collect())
    assert got == sorted(plain(rows, 10, top)) and len(got) > 20


def test_texts_are_read_three_times_however_many_phrases_there_are(spark):
    reads = spark.sparkContext.accumulator(0)

    def read(batches):
        for batch in batches:
            reads.add(batch.num_rows)
            yield batch

    # made-up words: 297,000 different phrases of one to three words, each found twice
    texts = spark.range(2_000).selectExpr("'en' lang", "array_join(transform(sequence(1, 100), i -> concat('w', (id % 1000) * 100 + i)), ' ') text")
    counts = phrases.count_phrases(texts.repartition(4).mapInArrow(read, "lang string, text string"), 2)
    assert counts.count() == 1_000 * (100 + 99 + 98) + 1
    # their size, their hashes and their phrases
    assert reads.value <= 3 * 2_000


def test_no_texts(spark):
    empty = spark.createDataFrame([], "lang string, text string")
    assert phrases.mine_phrases(empty).count() == 0
    assert phrases.mine_phrases(spark.createDataFrame([(None, None)], "lang string, text string")).count() == 0
