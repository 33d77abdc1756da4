"""Status reports for people outside: taxis under pseudonyms, and nothing else that could name a person.

A pseudonym is the keyed hash (HMAC-SHA-256) of the taxi's id.  Whoever holds the secret
gets the same pseudonyms in every export; without it, trying all ids finds nothing.
"""

from __future__ import annotations

import hashlib
import hmac

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from statusflow.operators.fleet import KNOWN_STATUSES

MIN_SECRET_BYTES = 16
OTHER = "other"


def pseudonym(taxi_id: Column, secret: bytes) -> Column:
    """The pseudonym of ``taxi_id`` under ``secret``: 64 hexadecimal digits.

    A function of Spark would put the secret into the query plan, and so into the event
    log.  Here it travels inside the serialized Python function, which plans don't show.
    """
    if len(secret) < MIN_SECRET_BYTES:
        raise ValueError(f"the secret needs at least {MIN_SECRET_BYTES} bytes, or it could be guessed")

    def pseudonyms(ids: pd.Series) -> pd.Series:
        names = {i: hmac.new(secret, str(i).encode(), hashlib.sha256).hexdigest() for i in ids.unique()}
        return ids.map(names)

    return F.pandas_udf(pseudonyms, "string")(taxi_id)


def pseudonymised_reports(events: DataFrame, secret: bytes) -> DataFrame:
    """``taxi, taxi_status, status_time`` of each message's first delivery.

    ``events`` are valid events.  A status that is not a known one is free text, which may
    name a person, and becomes ``other``.
    """
    report = F.struct("taxi_id", "taxi_status", "status_time")
    first = events.groupBy("message_id").agg(F.min_by(report, "seq").alias("r")).select("r.*")
    status = F.when(F.col("taxi_status").isin(*KNOWN_STATUSES), F.col("taxi_status")).otherwise(OTHER)
    return first.select(pseudonym(F.col("taxi_id"), secret).alias("taxi"), status.alias("taxi_status"), "status_time")
