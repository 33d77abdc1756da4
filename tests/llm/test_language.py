"""Language identification: accuracy on documents it has not learned from, gradients and odd rows."""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from statusflow.llm import language, queries


def test_held_out_accuracy(spark, data_dir):
    tables = os.path.join(data_dir, "sf0.1")
    lang = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "lang")
    found = queries.document_languages(spark, tables).join(lang, "doc_id").filter("held_out and lang is not null")
    row = found.agg(F.count("*").alias("n"), F.avg((F.col("lang") == F.col("lang_pred")).cast("int")).alias("right")).first()
    assert row.n > 2_000 and row.right > 0.99


def test_gradients_match_differences():
    rng = np.random.default_rng(1)
    codes, labels = rng.integers(97, 102, (6, 5)).astype(np.uint8), np.array([0, 1, 2, 1, 0])
    weights = {"bias": rng.normal(size=(3, 1))}
    for side in "FB":
        weights |= {"in" + side: rng.normal(size=(3 * language.HIDDEN, 256)), "rec" + side: rng.normal(size=(3 * language.HIDDEN, language.HIDDEN)), "out" + side: rng.normal(size=(3, language.HIDDEN))}

    def loss():
        p = language._softmax(language._logits(weights, codes).astype(float))
        return -np.log(p[:, labels, np.arange(5)]).mean()

    grads = language._gradients(weights, codes, labels)
    for name, w in weights.items():
        at = np.unravel_index(np.abs(grads[name]).argmax(), w.shape)
        step = 1e-2
        w[at] += step
        up = loss()
        w[at] -= 2 * step
        down = loss()
        w[at] += step
        assert grads[name][at] == pytest.approx((up - down) / (2 * step), rel=0.03), name


def test_rare_language_is_learned(spark):
    """Two invented languages; one has 40 of 40,000 documents."""
    docs = spark.range(40_000).selectExpr("if(id % 1000 = 7, 'zz zy yz yy zz', 'aa ab ba bb aa') text", "if(id % 1000 = 7, 'rare', 'common') lang")
    languages, weights = language.fit(docs)
    assert languages == ["common", "rare"]
    assert language.predict([b"zy zz yy", b"ab ba aa"], languages, weights)[0] == ["rare", "common"]


def test_odd_rows(spark):
    labelled = spark.createDataFrame([("aa ab ba", "x")] * 30 + [("zz zy yz", "y")] * 30 + [(None, "x"), ("", "y"), ("a", None)], "text string, lang string")
    model = language.fit(labelled)
    assert model[0] == ["x", "y"]
    rows = [(1, None), (2, ""), (3, "123 !?"), (4, "ab aa " * 20_000), (5, "zy"), (5, "zy"), (None, "zz")]
    docs = spark.createDataFrame([(i, t, "s") for i, t in rows], "doc_id long, text string, score string")
    got = sorted((r.doc_id or 0, r.lang_pred) for r in language.predict_languages(docs, model).collect())
    assert got == [(0, "y"), (1, "und"), (2, "und"), (3, "und"), (4, "x"), (5, "y"), (5, "y")]
    kept = language.keep_known_languages(docs, model)
    assert kept.columns == docs.columns and kept.count() == 4
    assert language.fit(labelled.limit(0)) == ([], {})
    assert {r.lang_pred for r in language.predict_languages(docs, ([], {})).collect()} == {"und"}
    assert language.predict_languages(docs.limit(0), model).count() == 0
