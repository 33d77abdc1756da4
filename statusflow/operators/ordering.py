"""Dense positions of distinct keys in key order, computed without a global sort.

Keys are bucketed into fixed-width blocks of the key's value.  A block holds
at most ``block`` distinct keys, so ranking inside a block is a bounded window
partition; the offset of each block is a running sum over per-block counts,
one row per non-empty block.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BLOCK = 1 << 20
BROADCAST_ROWS = 1_000_000


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast when it has at most ``max_rows`` rows.

    Counting is one small job over an already-aggregated table; beyond the
    limit the join stays a shuffle join.
    """
    return F.broadcast(df) if df.count() <= max_rows else df


def dense_position(df: DataFrame, key: str, block: int = DEFAULT_BLOCK) -> DataFrame:
    """Add ``position``: 0-based rank of each row's ``key`` among the distinct
    keys in ascending order (rows must be distinct in ``key``)."""
    blk = F.floor(F.col(key) / F.lit(block)).cast("long")
    d = df.withColumn("_blk", blk)
    counts = d.groupBy("_blk").agg(F.count("*").alias("_n")).checkpoint(eager=True)
    running = Window.orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_blk", F.coalesce(F.sum("_n").over(running), F.lit(0)).alias("_offset"))
    inside = Window.partitionBy("_blk").orderBy(key)
    ranked = d.withColumn("_local", F.row_number().over(inside) - 1)
    return ranked.join(broadcast_if_small(offsets), "_blk").withColumn(
        "position", (F.col("_offset") + F.col("_local")).cast("long")
    ).drop("_blk", "_offset", "_local")


def running_sum(df: DataFrame, order: list[str], values: list[str], block: str) -> DataFrame:
    """Cumulative sums of ``values`` over rows ordered by ``order``, whose first
    column must be non-decreasing in ``block``.

    Rows are summed with a window per ``block`` (bounded), and each block adds
    the total of all earlier blocks, from a running sum over one row per block.
    """
    totals = df.groupBy(block).agg(*[F.sum(v).alias("_t_" + v) for v in values]).checkpoint(eager=True)
    before = Window.orderBy(block).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(block, *[F.coalesce(F.sum("_t_" + v).over(before), F.lit(0)).alias("_o_" + v) for v in values])
    inside = Window.partitionBy(block).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    summed = df.select("*", *[F.sum(v).over(inside).alias("_r_" + v) for v in values])
    out = summed.join(broadcast_if_small(offsets), block)
    for v in values:
        out = out.withColumn(v, (F.col("_o_" + v) + F.col("_r_" + v)).cast("long"))
    return out.drop(*[c for c in out.columns if c.startswith(("_o_", "_r_"))])
