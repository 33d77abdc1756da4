"""Keep expensive derived columns from being recomputed by later filters.

Catalyst pushes a filter below a projection by substituting the projected
expressions into the condition.  For a column derived from a parsed payload
that copies the whole parse into the filter, evaluating it twice per row.
Emitting the derived columns through a one-element ``explode`` stops that: a
filter on a generator's output cannot move below the generator, so the parse
runs once per row and later filters read the finished columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def fence(df: DataFrame, derived: list[str]) -> DataFrame:
    """Return ``df`` with the ``derived`` columns emitted behind a generator."""
    keep = [c for c in df.columns if c not in derived]
    packed = F.explode(F.array(F.struct(*[F.col(c) for c in derived]))).alias("_fenced")
    return df.select(*keep, packed).select(*keep, *[F.col("_fenced." + c).alias(c) for c in derived])
