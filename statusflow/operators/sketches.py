"""Approximate summaries that stay small however large the feed grows.

* distinct taxis per hour: HyperLogLog++ (``approx_count_distinct``);
* lag quantiles per day: Greenwald-Khanna style ``percentile_approx``;
* heavy hitters: mergeable Misra-Gries summaries, one per partition, merged
  into a single summary of at most ``1 / epsilon`` counters;
* sampling: a keep/drop decision from a hash of the row key and the seed, so
  the sample does not depend on partitioning and repeats exactly.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from statusflow.functions.times import MICROS_PER_HOUR, floor_to, utc_date


def approx_distinct_per_hour(events: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct taxis and exact distinct message ids per UTC hour.

    They are counted apart: in one aggregation, Spark would keep a taxi sketch for every message id.
    """
    hourly = events.select(floor_to("publish_time", MICROS_PER_HOUR).alias("hour_start"), "taxi_id", "message_id")
    taxis = hourly.groupBy("hour_start").agg(F.approx_count_distinct("taxi_id", rsd).alias("taxis_estimate"))
    reports = hourly.groupBy("hour_start").agg(F.countDistinct("message_id").alias("reports"))
    return taxis.join(reports, "hour_start")


def approx_lag_quantiles(events: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Daily approximate p50, p90 and p99 of publish minus device time, in ms.

    ``percentile_approx`` with ``accuracy`` A returns values whose rank is
    within n / A of the exact one.
    """
    lag_ms = (F.unix_micros("publish_time") - F.unix_micros("status_time")) / F.lit(1000.0)
    q = F.percentile_approx(lag_ms, [0.5, 0.9, 0.99], accuracy)
    return (
        events.groupBy(utc_date("publish_time").alias("day"))
        .agg(F.count("*").alias("reports"), q.alias("q"))
        .select("day", "reports", F.col("q")[0].alias("p50_ms"), F.col("q")[1].alias("p90_ms"), F.col("q")[2].alias("p99_ms"))
    )


_MG_SCHEMA = T.StructType([T.StructField("key", T.LongType()), T.StructField("count", T.LongType())])


def _misra_gries_reduce(keys: np.ndarray, counts: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Keep at most ``capacity`` counters: subtract the (capacity+1)-th largest
    count from all and drop those at or below zero."""
    if len(keys) <= capacity:
        return keys, counts
    cut = np.partition(counts, len(counts) - capacity - 1)[len(counts) - capacity - 1]
    keep = counts > cut
    return keys[keep], counts[keep] - cut


def _partition_summary(capacity: int):
    def run(batches):
        totals: dict[int, int] = {}
        for pdf in batches:
            vc = pdf["taxi_id"].value_counts()
            for k, c in zip(vc.index.to_numpy(), vc.to_numpy()):
                totals[int(k)] = totals.get(int(k), 0) + int(c)
            if len(totals) > 4 * capacity:
                keys, counts = _misra_gries_reduce(np.fromiter(totals, np.int64), np.fromiter(totals.values(), np.int64), capacity)
                totals = dict(zip(keys.tolist(), counts.tolist()))
        keys = np.fromiter(totals, np.int64, len(totals))
        counts = np.fromiter(totals.values(), np.int64, len(totals))
        keys, counts = _misra_gries_reduce(keys, counts, capacity)
        yield pd.DataFrame({"key": keys, "count": counts})

    return run


def heavy_hitters(events: DataFrame, phi: float = 0.01, epsilon: float = 0.001, key: str = "taxi_id") -> DataFrame:
    """Taxis with at least ``phi`` of all rows, by a Misra-Gries summary.

    Every partition reduces its rows to at most ``k = ceil(1/epsilon)``
    counters; the summaries are summed per key (a hash aggregate over at most
    k rows per partition) and reduced to k counters once more.  Each estimate
    is at most the true count and at least the true count minus epsilon N, so
    returning the keys with estimate >= (phi - epsilon) N keeps every key with
    phi N rows and none with fewer than (phi - epsilon) N.
    """
    capacity = math.ceil(1 / epsilon)
    summaries = events.select(F.col(key).alias("taxi_id")).mapInPandas(_partition_summary(capacity), _MG_SCHEMA)
    merged = summaries.groupBy("key").agg(F.sum("count").alias("count"))
    # The (k+1)-th largest merged count, found by a distributed top-k.
    cut = merged.orderBy(F.desc("count")).offset(capacity).limit(1).select(F.col("count").alias("cut"))
    scalars = events.agg(F.count("*").alias("n")).join(cut, how="left").select(
        "n", F.coalesce("cut", F.lit(0)).alias("cut")
    )
    return (
        merged.crossJoin(F.broadcast(scalars))
        .where(F.col("count") > F.col("cut"))
        .withColumn("estimate", F.col("count") - F.col("cut"))
        .where(F.col("estimate") >= F.lit(phi - epsilon) * F.col("n"))
        .select(F.col("key").alias(key), F.col("estimate").alias("messages_estimate"))
    )


def hash_sample(df: DataFrame, fraction: float, seed: int, key: str = "seq") -> DataFrame:
    """Keep each row with probability ``fraction``, decided by a hash of
    ``key`` and ``seed``: the same seed and input always give the same rows."""
    unit = F.pmod(F.xxhash64(F.col(key), F.lit(seed)), F.lit(1 << 53)).cast("double") / F.lit(float(1 << 53))
    return df.where(unit < F.lit(fraction))
