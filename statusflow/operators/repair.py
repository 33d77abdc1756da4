"""Repair reports that were rejected only for the form of their time.

Some devices write times with a ``T``, an offset or no fraction, some put the day first,
some send milliseconds since 1970.  What such a report says is clear, so it can be
written again in the form the feed expects.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from statusflow.functions import payload as P
from statusflow.functions.plan_fence import fence
from statusflow.functions.times import format_utc, parse_status_time, timestamp_from_parts

_CLOCK = r"([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})"
ISO_PATTERN = rf"^([0-9]{{4}})-([0-9]{{1,2}})-([0-9]{{1,2}})[ T]{_CLOCK}(?:\.([0-9]{{1,6}}))?(Z|[+-][0-9]{{2}}:[0-9]{{2}})?\z"
DAY_FIRST_PATTERN = rf"^([0-9]{{1,2}})/([0-9]{{1,2}})/([0-9]{{4}}) {_CLOCK}\z"
MAX_OFFSET_MINUTES = 14 * 60
# milliseconds of the years 1 to 9999
EPOCH_MS_RANGE = (-62_135_596_800_000, 253_402_300_799_999)


def _timestamp(text: Column, pattern: str, order: tuple[int, ...]) -> Column:
    """The UTC time whose year, month, ... second and fraction are the groups ``order`` of the pattern."""
    parts = [F.regexp_extract(text, pattern, group) if group else F.lit("") for group in order]
    parts[-1] = F.when(parts[-1] == "", "0").otherwise(parts[-1])
    return F.when(text.rlike(pattern), timestamp_from_parts(F.array(*parts)))


def lenient_time(text: Column, number: Column) -> Column:
    """``struct(form, time)`` of a time in one of the other forms, given as text or as a JSON integer; else null."""
    offset = F.regexp_extract(text, ISO_PATTERN, 8)
    minutes = F.when(offset.isin("", "Z"), 0).otherwise(F.substring(offset, 2, 2).try_cast("int") * 60 + F.substring(offset, 5, 2).try_cast("int"))
    real_offset = offset.isin("", "Z") | (minutes <= MAX_OFFSET_MINUTES) & (F.substring(offset, 5, 2).try_cast("int") < 60)
    sign = F.when(offset.startswith("-"), -1).otherwise(1)
    local = _timestamp(text, ISO_PATTERN, (1, 2, 3, 4, 5, 6, 7))
    iso = F.when(real_offset, F.timestamp_micros(F.unix_micros(local) - sign * minutes.cast("long") * 60_000_000))
    day_first = _timestamp(text, DAY_FIRST_PATTERN, (3, 2, 1, 4, 5, 6, 0))
    epoch = F.when(number.between(*EPOCH_MS_RANGE), F.timestamp_micros(number * 1_000))
    forms = (("iso", iso), ("day_first", day_first), ("epoch_ms", epoch))
    return F.coalesce(*[F.when(time.isNotNull(), F.struct(F.lit(form).alias("form"), time.alias("time"))) for form, time in forms])


def repair_rejects(messages: DataFrame) -> DataFrame:
    """Every rejected message, one row per seq: ``seq, message_id, publish_time, payload, reason`` and ``repaired``.

    ``repaired`` (``taxi_id, taxi_status, status_time, form, payload``) is null where more than the form of the
    time is wrong.  Its payload is a report that validation accepts and reads with the same values.
    """
    df = P.add_payload_fields(messages.select("seq", "message_id", "publish_time", "payload"))
    whole = F.when(F.col("_pf_t_time").isin("BIGINT", "INT", "SMALLINT", "TINYINT"), F.try_variant_get("_pf_f_time", "$", "bigint"))
    fields = {"reason": "_pf_reason", "typed_reason": "_pf_typed_reason", "taxi_id": "_pf_taxi_id", "taxi_status": "_pf_taxi_status", "text": "_pf_status_time_text"}
    df = df.withColumns({name: F.col(source) for name, source in fields.items()} | {"number": whole})
    rejects = fence(P.drop_payload_fields(df), [*fields, "number"]).where("reason is not null").distinct()
    found = rejects.withColumn("read", F.when(F.col("typed_reason").isNull(), lenient_time(F.col("text"), F.col("number"))))
    # each step reads the one before several times
    found = fence(found, ["read"])
    found = fence(found.withColumn("status_time", format_utc("read.time")), ["status_time"])
    report = F.to_json(F.struct("taxi_id", "taxi_status", "status_time")).cast("binary")
    repaired = F.struct("taxi_id", "taxi_status", F.col("read.time").alias("status_time"), "read.form", report.alias("payload"))
    # an offset can move a time out of the years that can be written
    sound = parse_status_time("status_time") == F.col("read.time")
    return found.select("seq", "message_id", "publish_time", "payload", "reason", F.when(sound, repaired).alias("repaired"))
