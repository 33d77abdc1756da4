"""Quality measures against a plain computation over whole texts."""

import re
from collections import Counter

from pyspark.sql import functions as F

from statusflow.llm import quality

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain_measures(text):
    text = text or ""
    words = WORD.findall(text)
    lines = [line for line in text.split("\n") if WORD.search(line)]
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    count = Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if count[w] > 1 for k in range(8)}
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall(r"[#*$%&|<>]", text)),
        len(lines) - len(set(lines)),
        len(covered),
    )


def made_up_texts():
    """Texts invented for the test: empty, white space only, repeated passages and lines."""
    passage = " ".join(f"w{i}" for i in range(12))
    return [
        None,
        "",
        " \t\n\u000b\f\r",
        "one",
        "a b c d e f g h",
        "a b c d e f g h i",
        " ".join(["same"] * 40),
        passage + " x " + passage,
        passage + "\n" + passage + "\n \n" + passage + " $$ <b>",
        "\u00a0nbsp is\u00a0part of\u2003words \U0001f600 " * 5,
        " ".join(f"u{i}" for i in range(30_000)) + " " + passage + " " + passage,
        "LOUD WORDS ONLY HERE " + " ".join(f"ABC{'D' * (i % 7)}{chr(65 + i)}" for i in range(25)),
        " ".join(f"fine{chr(97 + i % 26)}{chr(97 + i // 26)}" for i in range(60)),
    ]


def test_measures_match_plain_computation(spark):
    texts = made_up_texts()
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, n_words int")
    got = {r.doc_id: r for r in quality.rate_documents(docs).collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        r = got[i]
        expected = plain_measures(text)
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == expected, i
        assert r.base_failed == (expected[0] < 20 or 100 * expected[4] > 30 * expected[0])
        assert not (r.base_failed and r.kept)
    assert got[len(texts) - 1].kept and not got[len(texts) - 2].kept


def test_measures_match_on_stored_documents(spark, odd):
    docs = spark.read.parquet(f"{odd}/documents.parquet")
    texts = docs.select(F.xxhash64("doc_id", "text").alias("k"), "doc_id", "text").collect()
    expected = Counter((r.doc_id, *plain_measures(r.text)) for r in texts)
    assert Counter(tuple(r)[:6] for r in quality.rate_documents(docs).collect()) == expected


def test_rule_order_never_changes_the_verdict(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    rules = list(quality.BASE_RULES + quality.STYLE_RULES)
    values = quality.measures(F.col("text"))
    row = docs.select(
        F.count_if(quality.passes(rules, values)).alias("a"),
        F.count_if(quality.passes(rules[::-1], values)).alias("b"),
        F.count_if(quality.passes(rules, values) != quality.passes(rules[::-1], values)).alias("differ"),
    ).first()
    assert row.a == row.b > 0 and row.differ == 0
    assert quality.keep_good_documents(docs).count() == row.a


def test_keeps_documents_labelled_good(spark, sf001):
    kept = quality.rate_documents(spark.read.parquet(f"{sf001}/documents.parquet")).filter("not base_failed")
    labels = spark.read.parquet(f"{sf001}/labels.parquet")
    shares = {r.quality: r.share for r in kept.join(labels, "doc_id").groupBy("quality").agg(F.avg(F.col("kept").cast("int")).alias("share")).collect()}
    assert shares[1] > 0.98 and shares.get(0, 0) < 0.1


def test_drops_texts_that_repeat_each_word(spark):
    # Texts made up for the test: each word up to 7 times in a row, so that no window of 8 words recurs; and one with a few doubled words.
    echoed = " ".join(" ".join([f"word{chr(97 + i)}"] * (2 + i % 6)) for i in range(20))
    plain = " ".join(f"word{chr(97 + i)}" + f" word{chr(97 + i)}" * (i % 10 == 0) for i in range(26))
    docs = spark.createDataFrame([(0, echoed), (1, plain)], "doc_id long, text string")
    got = {r.doc_id: (r.base_failed, r.kept) for r in quality.rate_documents(docs).collect()}
    assert got == {0: (False, False), 1: (False, True)}
    assert [r.doc_id for r in quality.keep_good_documents(docs).collect()] == [1]


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert quality.rate_documents(docs).count() == 0
    assert quality.keep_good_documents(docs).count() == 0
