"""A steady feed forecasts its own rate, wherever it starts and ends."""

import pytest
from pyspark.sql import functions as F

from statusflow.operators.models import hourly_rate_forecast

HOUR = 3_600


def steady(spark, first, last, per_hour=60):
    """Made-up messages, ``per_hour`` an hour from hour ``first`` up to hour ``last``."""
    seconds = F.lit(first * HOUR) + F.col("id") * (HOUR // per_hour)
    return spark.range((last - first) * per_hour).select(F.col("id").alias("seq"), F.timestamp_seconds(seconds).alias("publish_time"))


@pytest.mark.parametrize("first,last", [(0, 7 * 24), (0, 3 * 24 + 3), (5, 2 * 24 + 1), (30, 41), (0, 30 * 24)])
def test_steady_feed(spark, first, last):
    rows = hourly_rate_forecast(steady(spark, first, last)).orderBy("hour_start").collect()
    assert len(rows) == 24 and {round(r.expected_messages, 6) for r in rows} == {60.0}
    next_day = ((last - 1) // 24 + 1) * 24
    assert [int(r.hour_start.timestamp()) // HOUR for r in rows] == list(range(next_day, next_day + 24))
    assert all(r.low <= r.expected_messages <= r.high for r in rows)


def test_silent_hours_count_as_zero_and_no_feed_gives_no_forecast(spark):
    feed = steady(spark, 0, 48).where("hour(publish_time) != 3")
    rates = {r.hour_start.hour: r.expected_messages for r in hourly_rate_forecast(feed).collect()}
    assert min(rates.values()) == 0 and sorted(rates.values())[1] == pytest.approx(60)
    assert hourly_rate_forecast(feed.limit(0)).count() == 0
