"""Identify the language of documents with a small recurrent network over bytes.

The network reads a text as UTF-8 bytes in windows, forwards and backwards,
with gated recurrent units; every byte position gets a probability for each
language.  A document's probabilities are the mean over its letters' positions.

It is trained with numpy by backpropagation through time on windows cut from a
bounded sample of labelled documents (``TRAIN_DOCS``, dealt out evenly among the
languages, so that rare ones are learned too).  Prediction reads whole texts, and
only texts.  A text that is null or has no letter is ``und``, with
score 0.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import configure
from .common import slices

HIDDEN = 8
WINDOW = 64
BATCH = 2_048
TRAIN_DOCS = 1_500
LEAST_DOCS = 30
WINDOWS_PER_DOC = 4
TRAIN_STEPS = 500
TRAIN_BATCH = 256
MIN_SCORE = 0.4
UNKNOWN = "und"
SPACE = 32

Weights = dict[str, np.ndarray]


def _gates(weights: Weights, side: str, codes: np.ndarray, state: np.ndarray) -> tuple[np.ndarray, ...]:
    """Reset gate, update gate, candidate state and its recurrent part, for one step."""
    n = len(state)
    given = np.take(weights["in" + side], codes, axis=1, mode="clip")
    own = weights["rec" + side] @ state
    gates = given[: 2 * n]
    gates += own[: 2 * n]
    np.tanh(gates, out=gates)
    gates *= 0.5
    gates += 0.5
    candidate = gates[:n] * own[2 * n :]
    candidate += given[2 * n :]
    np.tanh(candidate, out=candidate)
    return gates[:n], gates[n:], candidate, own[2 * n :]


def _logits(weights: Weights, codes: np.ndarray) -> np.ndarray:
    """Language scores of every position: (window, languages, texts) for codes (window, texts)."""
    steps, texts = codes.shape
    out = np.empty((steps, len(weights["bias"]), texts), np.float32)
    for side, order in (("F", range(steps)), ("B", range(steps - 1, -1, -1))):
        state = np.zeros((HIDDEN, texts), np.float32)
        for t in order:
            _, keep, candidate, _ = _gates(weights, side, codes[t], state)
            state -= candidate
            state *= keep
            state += candidate
            scores = weights["out" + side] @ state
            out[t] = scores + weights["bias"] if side == "F" else out[t] + scores
    return out


def _softmax(scores: np.ndarray) -> np.ndarray:
    e = np.exp(scores - scores.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


def _gradients(weights: Weights, codes: np.ndarray, labels: np.ndarray) -> Weights:
    """Gradients of the mean cross-entropy over all positions, through time."""
    steps, texts = codes.shape
    error = _softmax(_logits(weights, codes))
    error[:, labels, np.arange(texts)] -= 1
    error /= steps * texts
    grads = {name: np.zeros_like(w) for name, w in weights.items()}
    grads["bias"] = error.sum(axis=(0, 2))[:, None]
    for side, order in (("F", list(range(steps))), ("B", list(range(steps - 1, -1, -1)))):
        states, trace = [np.zeros((HIDDEN, texts), np.float32)], []
        for t in order:
            trace.append(_gates(weights, side, codes[t], states[-1]))
            _, keep, candidate, _ = trace[-1]
            states.append(keep * states[-1] + (1 - keep) * candidate)
        later = np.zeros((HIDDEN, texts), np.float32)
        for k in range(steps - 1, -1, -1):
            t, (reset, keep, candidate, recurrent), before = order[k], trace[k], states[k]
            later = later + weights["out" + side].T @ error[t]
            grads["out" + side] += error[t] @ states[k + 1].T
            d_candidate = later * (1 - keep) * (1 - candidate**2)
            # gates are logistic functions written as tanh of half their input
            d_reset = d_candidate * recurrent * 2 * reset * (1 - reset)
            d_keep = later * (before - candidate) * 2 * keep * (1 - keep)
            d_in = np.concatenate([d_reset, d_keep, d_candidate])
            d_own = np.concatenate([d_reset, d_keep, d_candidate * reset])
            np.add.at(grads["in" + side].T, codes[t], d_in.T)
            grads["rec" + side] += d_own @ before.T
            later = later * keep + weights["rec" + side].T @ d_own
    return grads


def train(windows: np.ndarray, labels: np.ndarray, languages: int, seed: int = 5) -> Weights:
    """Fit the network to byte windows (texts, window) and their language numbers, with Adam."""
    rng = np.random.default_rng(seed)
    normal = lambda *shape: rng.normal(0, 0.3, shape).astype(np.float32)
    weights = {"bias": np.zeros((languages, 1), np.float32)}
    for side in "FB":
        weights |= {
            "in" + side: normal(3 * HIDDEN, 256),
            "rec" + side: normal(3 * HIDDEN, HIDDEN),
            "out" + side: normal(languages, HIDDEN),
        }
    mean = {name: np.zeros_like(w) for name, w in weights.items()}
    square = {name: np.zeros_like(w) for name, w in weights.items()}
    groups = [np.flatnonzero(labels == k) for k in range(languages)]
    for step in range(1, TRAIN_STEPS + 1):
        rows = np.concatenate([rng.choice(g, TRAIN_BATCH // languages + 1) for g in groups])
        rate = 0.02 * (1 - step / (TRAIN_STEPS + 1))
        for name, g in _gradients(weights, windows[rows].T, labels[rows]).items():
            mean[name] += 0.1 * (g - mean[name])
            square[name] += 0.01 * (g * g - square[name])
            scale = np.sqrt(square[name] / (1 - 0.99**step)) + 1e-8
            weights[name] = (weights[name] - rate * mean[name] / (1 - 0.9**step) / scale).astype(np.float32)
    return weights


def _cut(data: bytes) -> np.ndarray:
    """The bytes as rows of one window each, the last one filled up with blanks."""
    rows = np.full(-(-len(data) // WINDOW) * WINDOW, SPACE, np.uint8)
    rows[: len(data)] = np.frombuffer(data, np.uint8)
    return rows.reshape(-1, WINDOW)


def fit(labelled: DataFrame) -> tuple[list[str], Weights]:
    """Languages and weights learned from ``text`` and ``lang`` of about ``TRAIN_DOCS`` rows.

    Each language gives an equal share of them, ``LEAST_DOCS`` at least, or all it has.
    Rows without text or language are passed over; with no row left, nothing
    is learned and every prediction is ``und``.
    """
    usable = labelled.filter("lang is not null and length(text) > 0").select("text", "lang")
    starts = [(F.rand(k) * F.greatest(F.length("text") - WINDOW, F.lit(0))).cast("int") + 1 for k in range(WINDOWS_PER_DOC)]
    cuts = F.array(*[F.substring("text", start, F.lit(WINDOW)) for start in starts])
    counts = {r.lang: r["count"] for r in usable.groupBy("lang").count().collect()}
    share = max(TRAIN_DOCS / max(len(counts), 1), LEAST_DOCS)
    whole = sum(counts.values()) <= TRAIN_DOCS
    sample = usable if whole else usable.sampleBy("lang", {lang: min(1.0, share / n) for lang, n in counts.items()}, seed=7)
    rows = sample.select("lang", F.explode(cuts).alias("text")).collect()
    languages = sorted({r.lang for r in rows})
    if not languages:
        return [], {}
    windows = np.concatenate([_cut(r.text.encode())[:1] for r in rows])
    return languages, train(windows, np.array([languages.index(r.lang) for r in rows]), len(languages))


def predict(texts: list[bytes | None], languages: list[str], weights: Weights) -> tuple[list[str], np.ndarray]:
    """Language and score of each UTF-8 text."""
    totals = np.zeros((len(texts), max(len(languages), 1)))
    cuts = [_cut(t or b"") for t in texts]
    owner = np.repeat(np.arange(len(texts)), [len(c) for c in cuts])
    windows = np.concatenate(cuts) if cuts else np.zeros((0, WINDOW), np.uint8)
    for start in range(0, len(windows) if languages else 0, BATCH):
        codes = np.ascontiguousarray(windows[start : start + BATCH].T)
        counted = (codes >= 128) | ((codes | 32) - np.uint8(97) < 26)
        pooled = (_softmax(_logits(weights, codes)) * counted[:, None]).sum(axis=0)
        np.add.at(totals, owner[start : start + BATCH], pooled.T)
    sums = totals.sum(axis=1)
    best = totals.argmax(axis=1)
    score = np.divide(totals[np.arange(len(texts)), best], sums, out=np.zeros(len(texts)), where=sums > 0)
    return [languages[b] if s > 0 else UNKNOWN for b, s in zip(best, score)], np.minimum(score, 1.0)


def _labelled(batch: pa.RecordBatch, model: tuple[list[str], Weights]) -> tuple[list[str], np.ndarray]:
    text = batch.column("text")
    letters = pc.match_substring_regex(text, r"\pL").to_pylist()
    texts = text.cast(pa.large_binary()).to_pylist()
    return predict([t if lettered else None for t, lettered in zip(texts, letters)], *model)


def predict_languages(docs: DataFrame, model: tuple[list[str], Weights]) -> DataFrame:
    """``doc_id, held_out`` (if the input has it)``, lang_pred, score`` for every row of ``docs``."""
    configure(docs.sparkSession)
    keys = [c for c in ("doc_id", "held_out") if c in docs.columns]
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            lang, score = _labelled(part, shared.value)
            columns = [part.column(k) for k in keys]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(lang), pa.array(score)], [*keys, "lang_pred", "score"])

    types = ", ".join(f"`{k}` {docs.schema[k].dataType.simpleString()}" for k in keys)
    return docs.select(*keys, "text").mapInArrow(run, f"{types}, lang_pred string, score double")


def keep_known_languages(docs: DataFrame, model: tuple[list[str], Weights], min_score: float = MIN_SCORE) -> DataFrame:
    """The rows of ``docs`` whose text is in a learned language with at least ``min_score``."""
    configure(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            lang, score = _labelled(part, shared.value)
            yield part.filter(pa.array((score >= min_score) & (np.array(lang) != UNKNOWN)))

    return docs.mapInArrow(run, docs.schema)
