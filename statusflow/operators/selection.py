"""Exact order statistics per key without gathering any key's values.

A key's values are located by radix selection: each pass counts the key's
candidate values per 16-bit digit (a hash aggregate with map-side combining),
then a window over at most 65,536 digit counts per key picks the digit that
holds the wanted rank.  After ``ceil(bits / 16)`` passes the value is known
exactly.  No task ever holds more than one key's digit counts, however many
values the key has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DIGIT_BITS = 16
BROADCAST_KEYS = 200_000


def rank_select_per_key(
    df: DataFrame, key: str, value: str, rank: F.Column, materialize: bool = True, broadcast_keys: int = BROADCAST_KEYS
) -> DataFrame:
    """Per key, the value at 0-based position ``rank`` (an expression of ``n``,
    the key's count) of its values sorted ascending.  Returns ``key, value``."""
    pairs = df.select(key, F.col(value).cast("long").alias("_v")).where(F.col("_v").isNotNull())
    if materialize:
        pairs = pairs.checkpoint(eager=True)
    stats = pairs.groupBy(key).agg(F.count("*").alias("n"), F.min("_v").alias("lo"), F.max("_v").alias("hi"))
    width = stats.agg(F.max(F.col("hi") - F.col("lo")).alias("w")).first()["w"]
    if width is None:
        return stats.select(key, F.lit(None).cast("long").alias("value")).limit(0)
    bits = max(int(width).bit_length(), 1)
    passes = -(-bits // DIGIT_BITS)
    n_keys = stats.count()

    state = stats.select(key, "lo", F.lit(0).cast("long").alias("prefix"), rank.cast("long").alias("remaining"))
    offset = pairs.withColumn("_u", F.col("_v"))
    for p in range(passes):
        shift = (passes - p - 1) * DIGIT_BITS
        side = F.broadcast(state) if n_keys <= broadcast_keys else state
        cand = offset.join(side, key).withColumn("_u", F.col("_v") - F.col("lo"))
        if shift + DIGIT_BITS < 63:
            cand = cand.where(F.shiftright("_u", shift + DIGIT_BITS) == F.col("prefix"))
        digits = cand.groupBy(key, F.shiftright("_u", shift).bitwiseAND(0xFFFF).alias("digit")).agg(
            F.count("*").alias("c")
        )
        w = Window.partitionBy(key).orderBy("digit").rowsBetween(Window.unboundedPreceding, 0)
        digits = digits.withColumn("cum", F.sum("c").over(w))
        picked = digits.join(state, key).where(
            (F.col("cum") > F.col("remaining")) & (F.col("cum") - F.col("c") <= F.col("remaining"))
        )
        state = picked.select(
            key,
            "lo",
            (F.col("prefix") * F.lit(1 << DIGIT_BITS) + F.col("digit")).alias("prefix"),
            (F.col("remaining") - (F.col("cum") - F.col("c"))).alias("remaining"),
        )
        if materialize:
            state = state.checkpoint(eager=True)
    return state.select(key, (F.col("lo") + F.col("prefix")).alias("value"))


def lower_median_per_key(df: DataFrame, key: str, value: str, materialize: bool = True) -> DataFrame:
    """Per key, the value at position floor((n - 1) / 2) of its sorted values."""
    return rank_select_per_key(df, key, value, F.floor((F.col("n") - 1) / 2), materialize)
