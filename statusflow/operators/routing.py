"""Dead-letter routing: one route per message, decided from the payload alone."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statusflow.functions import payload as P
from statusflow.functions.plan_fence import fence

GOOD = "good_message"
BAD = "bad_message"


def route_messages(messages: DataFrame, marker: str = "bad") -> DataFrame:
    """Add ``route``: bad when the payload is null, not valid UTF-8, or its text
    contains ``marker``; good otherwise.  The JSON is not parsed."""
    bad = P.is_undecodable("payload") | F.coalesce(P.has_marker("payload", marker), F.lit(False))
    return fence(messages.withColumn("route", F.when(bad, F.lit(BAD)).otherwise(F.lit(GOOD))), ["route"])


def log_lines(branch: DataFrame, prefix: str = "Result: ") -> DataFrame:
    """``seq, line``: the prefix and the payload decoded as UTF-8 with invalid
    sequences replaced by U+FFFD (``null`` for a null payload)."""
    text = F.coalesce(F.make_valid_utf8(F.col("payload").cast("string")), F.lit("null"))
    return branch.select("seq", F.concat(F.lit(prefix), text).alias("line"))


def log_rows(lines: DataFrame, logger_name: str = "statusflow.dead_letters") -> None:
    """Log each line on the executor that holds it (no rows reach the driver)."""

    def emit(rows):
        logger = logging.getLogger(logger_name)
        for r in rows:
            logger.info("%s", r["line"])

    lines.foreachPartition(emit)
