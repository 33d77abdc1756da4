"""Time text parsing and formatting, independent of the session time zone.

Device times arrive as zoneless text ``Y-M-D H:M:S.F``: a four-digit year; one
or two digits for month, day, hour, minute and second; one to six fraction
digits; a real calendar date and time of day.  They are read as UTC.  The
published metrics and saved state write times back in the feed's standard format
``YYYY-MM-DD HH:MM:SS.ffffff``.

Hour and day buckets are computed from epoch microseconds, so they are UTC
whatever ``spark.sql.session.timeZone`` says.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted device time: 4-digit year, 1-2 digit month/day/hour/minute/second,
# 1-6 fraction digits.
STATUS_TIME_PATTERN = r"^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2}) ([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})\.([0-9]{1,6})\z"
# The feed's standard format exactly: every field zero-padded, six fraction digits.
STANDARD_TIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{6}\z"

MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE
MICROS_PER_DAY = 24 * MICROS_PER_HOUR


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def status_time_parts(text) -> Column:
    """The seven numeric fields of accepted device time text as an array of
    strings (year, month, day, hour, minute, second, fraction), else null."""
    t = _col(text)
    return F.when(t.rlike(STATUS_TIME_PATTERN), F.split(t, "[-: .]"))


def timestamp_from_parts(parts) -> Column:
    """TIMESTAMP (UTC) from :func:`status_time_parts`, null for impossible dates
    and times (a 60th second, hour 24, 30 February, year 0)."""
    p = _col(parts)
    year, month, day, hour, minute, second = (p.getItem(i).cast("int") for i in range(6))
    seconds = F.concat(p.getItem(5), F.lit("."), p.getItem(6)).cast("decimal(8,6)")
    valid = (year >= 1) & (second <= 59) & (minute <= 59) & (hour <= 23)
    return F.when(
        F.coalesce(valid, F.lit(False)),
        F.try_make_timestamp(year, month, day, hour, minute, seconds, F.lit("UTC")),
    )


def parse_status_time(text) -> Column:
    """Device time text to TIMESTAMP (UTC), or null when not in the accepted form."""
    return timestamp_from_parts(status_time_parts(text))


def is_standard_time_text(text) -> Column:
    """True when the text is exactly ``YYYY-MM-DD HH:MM:SS.ffffff`` and a real time."""
    t = _col(text)
    return t.rlike(STANDARD_TIME_PATTERN) & parse_status_time(t).isNotNull()


def utc_literal(value) -> Column:
    """A moment as a TIMESTAMP literal: text ``YYYY-MM-DD HH:MM:SS[.ffffff]``
    read as UTC, or a datetime (naive ones are taken as UTC), whatever the
    session time zone."""
    from datetime import datetime, timezone

    moment = datetime.fromisoformat(value) if isinstance(value, str) else value
    if moment.tzinfo is None:
        moment = moment.replace(tzinfo=timezone.utc)
    return F.lit(moment).cast("timestamp")


def epoch_micros(ts) -> Column:
    return F.unix_micros(_col(ts))


def epoch_millis(ts) -> Column:
    """Fractional epoch milliseconds of a timestamp."""
    return F.unix_micros(_col(ts)).cast("double") / F.lit(1000.0)


def floor_to(ts, micros: int) -> Column:
    """Round a timestamp down to a multiple of ``micros`` since the epoch."""
    us = F.unix_micros(_col(ts))
    return F.timestamp_micros(us - F.pmod(us, F.lit(micros)))


def utc_date(ts) -> Column:
    """UTC calendar date of a timestamp."""
    us = F.unix_micros(_col(ts))
    return F.date_from_unix_date(F.floor(us / F.lit(MICROS_PER_DAY)).cast("int"))


def format_utc(ts) -> Column:
    """Timestamp as ``YYYY-MM-DD HH:MM:SS.ffffff`` in UTC."""
    us = F.unix_micros(_col(ts))
    day_us = F.pmod(us, F.lit(MICROS_PER_DAY))

    def two(x):
        return F.lpad(x.cast("string"), 2, "0")

    return F.concat(
        F.date_format(utc_date(ts), "yyyy-MM-dd"),
        F.lit(" "),
        two(F.floor(day_us / MICROS_PER_HOUR)),
        F.lit(":"),
        two(F.floor(F.pmod(day_us, F.lit(MICROS_PER_HOUR)) / MICROS_PER_MINUTE)),
        F.lit(":"),
        two(F.floor(F.pmod(day_us, F.lit(MICROS_PER_MINUTE)) / MICROS_PER_SECOND)),
        F.lit("."),
        F.lpad(F.pmod(day_us, F.lit(MICROS_PER_SECOND)).cast("string"), 6, "0"),
    )
