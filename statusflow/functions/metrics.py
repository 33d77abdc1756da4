"""The published metrics message: fleet counts as UTF-8 JSON."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from statusflow.functions.times import format_utc

METRIC_FIELDS = ("busy", "available", "idle")


def metrics_payload(clock: Column | None = None, fields=METRIC_FIELDS) -> tuple[Column, Column]:
    """``(timestamp_text, payload)`` columns for a row holding the count columns.

    The payload is one JSON object with the counts and ``timestamp``, the time
    of formatting in UTC as ``YYYY-MM-DD HH:MM:SS.ffffff``.
    """
    stamp = format_utc(F.current_timestamp() if clock is None else clock)
    body = F.to_json(F.struct(*[F.col(f).cast("long").alias(f) for f in fields], stamp.alias("timestamp")))
    return stamp, F.encode(body, "UTF-8")


def format_metrics(counts: DataFrame, clock: Column | None = None, fields=METRIC_FIELDS, keep: list[str] = ()) -> DataFrame:
    """Counts plus ``timestamp`` and the JSON ``payload`` bytes; no row when
    there are no counts.  ``keep`` names extra columns to carry along first."""
    stamp, payload = metrics_payload(clock, fields)
    return counts.select(*keep, *fields).withColumn("timestamp", stamp).withColumn("payload", payload)
