"""Hours with few changes still count in the next-status model."""

import datetime as dt

from statusflow.operators.models import next_status_model


def test_an_hour_with_few_changes_keeps_its_own_pattern(spark):
    # Made-up changes per day, by hour: the one at 3 o'clock has 18 before the test day.
    per_day = {3: ("idle", 6), 5: ("idle", 50), 10: ("available", 60)}
    rows = [
        ("busy", to, dt.datetime(2024, 3, day, hour, i % 60))
        for day in (6, 7, 8, 9)
        for hour, (to, n) in per_day.items()
        for i in range(n)
    ]
    changes = spark.createDataFrame([(i, 1, *r) for i, r in enumerate(rows)], "seq long, taxi_id long, from_status string, to_status string, changed_at timestamp")
    got = next_status_model(changes).collect()
    assert len(got) == 116 and all(r.predicted_status == r.actual_status for r in got)
