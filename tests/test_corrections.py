"""Corrected clocks, redrive impact, backfill corrections, load repair and exports against plain Python."""

import hashlib
import hmac
import json
import os
from collections import Counter, defaultdict
from datetime import datetime, timedelta, timezone

import pyarrow.parquet as pq
import pytest
from helpers import fold_reference, validate_reference
from pyspark.sql import functions as F

from statusflow.operators import corrections as C
from statusflow.operators import pseudonyms as PS
from statusflow.plans import feed
from statusflow.plans.status import track_status

EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)
MINUTE = 60_000_000


def micros(moment):
    moment = moment if moment.tzinfo else moment.replace(tzinfo=timezone.utc)
    return (moment - EPOCH) // timedelta(microseconds=1)


@pytest.fixture(scope="module")
def folder(data_dir):
    return os.path.join(data_dir, "odd")


def valid(folder, name="status_messages"):
    """``{seq: (message_id, publish_us, taxi, status, time_us, payload)}`` of a table's valid messages."""
    rows = pq.read_table(f"{folder}/{name}.parquet").to_pylist()
    read = {r["seq"]: (r, validate_reference(r["payload"])) for r in rows}
    return {q: (r["message_id"], micros(r["publish_time"]), *v[1:], r["payload"]) for q, (r, v) in read.items() if v[0] is None}


def folded(events):
    """Plain fold of ``{seq: (.., .., taxi, status, time, ..)}``, with each taxi's last state."""
    out = fold_reference([(e[2], q, e[3], e[4]) for q, e in events.items()])
    return out, {events[q][2]: out[q][2:] for q in sorted(out)}


def test_zone_offsets_round_halves_away_from_zero(spark):
    lags = [0, 7 * MINUTE, 7 * MINUTE + MINUTE // 2, -7 * MINUTE - MINUTE // 2, -61 * MINUTE, 60 * MINUTE]
    found = spark.createDataFrame([(x,) for x in lags], "lag long").select(C.zone_offset(F.col("lag"))).collect()
    assert [r[0] // MINUTE for r in found] == [0, 0, 15, -15, -60, 60]


def test_only_wrong_clocks_are_moved(spark):
    # taxi 1 is two hours behind, taxi 2 ahead by 5 h 45 min; taxi 3 reports late once
    late = [(1, 120), (1, 121), (1, 400), (2, -345), (3, 0), (3, 500), (3, 1)]
    rows = spark.createDataFrame([(q, t, "busy", m) for q, (t, m) in enumerate(late)], "seq long, taxi_id long, taxi_status string, m long")
    at = F.timestamp_seconds(F.lit(1_709_553_600))
    events = rows.withColumn("publish_time", at).withColumn("status_time", at - F.make_dt_interval(mins=F.col("m").cast("int"))).drop("m")
    found = C.correct_clocks(events, C.clock_skew(events)).orderBy("seq").collect()
    assert [r.offset_us // MINUTE for r in found] == [120, 120, 120, -345, 0, 0, 0]
    assert all(r.corrected_time - r.status_time == timedelta(microseconds=r.offset_us) for r in found)


def test_secret_stays_out_of_plans(spark, folder, capsys):
    secret = b"made up for this test"
    PS.pseudonymised_reports(track_status(spark, folder).selectExpr("string(seq) message_id", "seq", "taxi_id", "status taxi_status", "since status_time"), secret).explain("extended")
    shown = capsys.readouterr().out
    assert "pseudonyms" in shown and secret.decode() not in shown and secret.hex() not in shown.lower()
    with pytest.raises(ValueError):
        PS.pseudonym(F.col("taxi_id"), b"short")
