"""Bursts and drops are found in short histories too."""

import datetime as dt

from statusflow.operators.models import reporting_anomalies


def test_new_taxis_are_compared_with_the_fleet(spark):
    start = dt.datetime(2024, 3, 4)
    # Made-up reports per hour: three steady taxis over two days, and two that began a few hours ago.
    counts = {taxi: [20, 21] * 24 for taxi in (1, 2, 3)} | {8: [20, 20, 90, 20, 20], 9: [20, 20, 0, 20, 20]}
    rows = [
        (taxi, f"{taxi}-{hour}-{i}", start + dt.timedelta(hours=hour, seconds=i))
        for taxi, hours in counts.items()
        for hour, n in enumerate(hours)
        for i in range(n)
    ]
    events = spark.createDataFrame(rows, "taxi_id long, message_id string, publish_time timestamp")
    got = {(r.taxi_id, r.messages, r.kind) for r in reporting_anomalies(events).collect()}
    assert got == {(8, 90, "burst"), (9, 0, "drop")}
