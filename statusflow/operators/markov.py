"""Markov-chain views of the fleet's status changes.

The chain has one state per known status (three by default), so its
transition matrix is a handful of numbers aggregated from all changes; the
iterations run on that matrix inside a single small task.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from statusflow.operators.fleet import KNOWN_STATUSES

_STATIONARY = T.StructType([T.StructField("status", T.StringType()), T.StructField("share", T.DoubleType())])
_HITTING = T.StructType([T.StructField("status", T.StringType()), T.StructField("expected_changes", T.DoubleType())])


def transition_probabilities(matrix: DataFrame, statuses=KNOWN_STATUSES) -> DataFrame:
    """``from_status, to_status, p`` over changes between the known statuses only."""
    known = matrix.where(F.col("from_status").isin(*statuses) & F.col("to_status").isin(*statuses))
    totals = known.groupBy("from_status").agg(F.sum("changes").alias("out"))
    return known.join(totals, "from_status").select(
        "from_status", "to_status", (F.col("changes") / F.col("out")).alias("p")
    )


def _matrix(pdf: pd.DataFrame, statuses) -> np.ndarray:
    index = {s: i for i, s in enumerate(statuses)}
    m = np.zeros((len(statuses), len(statuses)))
    for a, b, p in zip(pdf["from_status"], pdf["to_status"], pdf["p"]):
        m[index[a], index[b]] = p
    return m


def _reach(m: np.ndarray) -> np.ndarray:
    r = (m > 0) | np.eye(len(m), dtype=bool)
    for _ in range(len(m)):
        r = r | ((r.astype(int) @ r.astype(int)) > 0)
    return r


def stationary_from_matrix(m: np.ndarray, iterations: int = 10_000, tol: float = 1e-13) -> np.ndarray | None:
    """Stationary distribution by power iteration on the lazy chain (I + P) / 2,
    which has the same fixed points and always converges; None when a status
    has no outgoing change or the distribution is not unique."""
    n = len(m)
    if n == 0 or np.any(m.sum(axis=1) <= 0):
        return None
    r = _reach(m)
    recurrent = [i for i in range(n) if all(r[j, i] for j in range(n) if r[i, j])]
    if any(not r[a, b] for a in recurrent for b in recurrent):
        return None
    lazy = (np.eye(n) + m) / 2
    pi = np.full(n, 1.0 / n)
    for _ in range(iterations):
        nxt = pi @ lazy
        if np.abs(nxt - pi).max() < tol:
            pi = nxt
            break
        pi = nxt
    return pi / pi.sum()


def hitting_times(m: np.ndarray, target: int) -> np.ndarray:
    """Expected steps to reach ``target`` from each state.

    NaN where the target is unreachable, infinite where a state from which it
    is unreachable may come first.
    """
    n = len(m)
    before = m.copy()
    before[target] = 0
    r = _reach(before)
    lost = ~r[:, target]
    risky = (r & lost).any(axis=1) | (m.sum(axis=1) <= 0)
    h = np.full(n, np.inf)
    h[lost] = np.nan
    h[target] = 0
    sure = np.flatnonzero(~risky & (np.arange(n) != target))
    h[sure] = np.linalg.solve(np.eye(len(sure)) - m[np.ix_(sure, sure)], np.ones(len(sure)))
    return h


def stationary_distribution(probabilities: DataFrame, statuses=KNOWN_STATUSES) -> DataFrame:
    """One row per status with its long-run share of changes entering it."""

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pi = stationary_from_matrix(_matrix(pdf, statuses))
        if pi is None:
            return pd.DataFrame({"status": [], "share": []})
        return pd.DataFrame({"status": list(statuses), "share": pi})

    return probabilities.withColumn("_all", F.lit(0)).groupBy("_all").applyInPandas(run, _STATIONARY)


def expected_changes_to(probabilities: DataFrame, target: str = "busy", statuses=KNOWN_STATUSES) -> DataFrame:
    """Expected number of changes until a taxi next enters ``target``, per status:
    null if it never can, infinite if it may not."""

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        h = hitting_times(_matrix(pdf.dropna(), statuses), list(statuses).index(target))
        return pd.DataFrame({"status": list(statuses), "expected_changes": [None if np.isnan(x) else float(x) for x in h]})

    # a row without statuses, so that a feed without changes has its answer too
    nothing = probabilities.sparkSession.range(1).select(
        *[F.lit(None).cast(f.dataType).alias(f.name) for f in probabilities.schema.fields]
    )
    return probabilities.unionByName(nothing).withColumn("_all", F.lit(0)).groupBy("_all").applyInPandas(run, _HITTING)
