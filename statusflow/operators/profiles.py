"""Feed-quality profiles over raw messages and the saved tables.

Each profile is one pass of built-in expressions and a hash aggregate keyed by
a small category, so partial aggregation collapses every partition to a few
rows before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statusflow.functions import payload as P
from statusflow.functions.plan_fence import fence
from statusflow.functions.times import MICROS_PER_HOUR, floor_to, is_standard_time_text
from statusflow.operators.fleet import KNOWN_STATUSES
from statusflow.operators.validation import distinct_seq, with_validation

INT64_MIN = -(2**63)
INT64_MAX = 2**63 - 1


def _parsed_objects(messages: DataFrame, extra: list[str] = ()) -> DataFrame:
    """Distinct-seq messages whose payload is a JSON object, with field variants."""
    df = P.add_payload_fields(distinct_seq(messages.select("seq", "payload", *extra)))
    df = fence(
        df.select("seq", *extra, "_pf_text", "_pf_is_object", "_pf_json", "_pf_f_id", "_pf_f_time", "_pf_status_time_text", "_pf_status_time"),
        ["_pf_is_object"],
    )
    return df.where(F.col("_pf_is_object"))


def taxi_id_type_profile(messages: DataFrame) -> DataFrame:
    """How devices encode ``taxi_id``: message counts per encoding.

    The variant gives the JSON type; the raw number text (read as a string
    field) tells integers from numbers written with a fraction or exponent.
    """
    df = _parsed_objects(messages)
    raw = F.from_json(F.regexp_replace("_pf_text", "^" + P.BYTE_ORDER_MARK, ""), "taxi_id STRING").getField("taxi_id")
    t = P.variant_type(F.col("_pf_f_id"))
    integer_text = raw.rlike(r"^-?[0-9]+$")
    in_range = raw.try_cast("decimal(38,0)").between(INT64_MIN, INT64_MAX)
    as_text = F.try_variant_get(F.col("_pf_f_id"), "$", "string")
    numeric_string = as_text.rlike(r"^\s*[+-]?[0-9]+\s*$") & F.regexp_extract(as_text, r"^\s*([+-]?[0-9]+)\s*$", 1).try_cast("bigint").isNotNull()
    id_type = (
        F.when(F.col("_pf_f_id").isNull(), "absent")
        .when(t == "VOID", "null")
        .when(t == "BOOLEAN", "boolean")
        .when(t == "STRING", F.when(numeric_string, "numeric_string").otherwise("text"))
        .when(t.startswith("ARRAY") | t.startswith("OBJECT"), "other")
        .when(integer_text, F.when(F.coalesce(in_range, F.lit(False)), "integer").otherwise("out_of_range"))
        .otherwise("number")
    )
    return df.groupBy(id_type.alias("id_type")).agg(F.count("*").alias("messages"))


def status_time_format_profile(messages: DataFrame) -> DataFrame:
    """Forms of ``status_time``: standard, lenient, other_text, number, null, absent, other."""
    df = _parsed_objects(messages)
    t = P.variant_type(F.col("_pf_f_time"))
    text = F.col("_pf_status_time_text")
    form = (
        F.when(F.col("_pf_f_time").isNull(), "absent")
        .when(t == "VOID", "null")
        .when(t == "STRING", F.when(is_standard_time_text(text), "standard").when(F.col("_pf_status_time").isNotNull(), "lenient").otherwise("other_text"))
        .when(t.isin("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT") | t.startswith("DECIMAL"), "number")
        .otherwise("other")
    )
    return df.groupBy(form.alias("form")).agg(F.count("*").alias("messages"))


def extra_field_profile(messages: DataFrame, expected=("taxi_id", "taxi_status", "status_time")) -> DataFrame:
    """Top-level field names beyond the expected ones, with payload counts."""
    df = _parsed_objects(messages)
    keys = F.json_object_keys(F.to_json(F.col("_pf_json")))
    names = df.select("seq", F.explode(F.array_distinct(keys)).alias("field"))
    return names.where(~F.col("field").isin(*expected)).groupBy("field").agg(F.count("*").alias("messages"))


def payload_size_profile(messages: DataFrame) -> DataFrame:
    """Message counts and payload byte sizes per validation outcome."""
    v = distinct_seq(
        with_validation(messages.select("seq", "message_id", "publish_time", "payload")).select(
            "seq", F.coalesce("reason", F.lit("valid")).alias("outcome"), F.octet_length("payload").alias("bytes")
        )
    )
    return v.groupBy("outcome").agg(
        F.count("*").alias("messages"),
        F.count_if(F.col("bytes").isNull()).alias("null_payloads"),
        F.min("bytes").cast("long").alias("min_bytes"),
        F.max("bytes").cast("long").alias("max_bytes"),
        F.sum("bytes").cast("long").alias("total_bytes"),
        F.avg("bytes").alias("avg_bytes"),
    )


# Leading and trailing Unicode white space; a zero-width space is not white space.
_EDGE_SPACE = r"(?U)^\s+|\s+$"


def unknown_status_report(events: DataFrame, statuses=KNOWN_STATUSES) -> DataFrame:
    """Valid reports whose status is not one of ``statuses``, with the status it
    would match after trimming Unicode white space and lower-casing, if any."""
    odd = events.where(~F.col("taxi_status").isin(*statuses))
    counts = odd.groupBy("taxi_status").agg(F.count("*").alias("messages"), F.countDistinct("taxi_id").alias("taxis"))
    normal = F.lower(F.regexp_replace("taxi_status", _EDGE_SPACE, ""))
    return counts.withColumn("normalized", F.when(normal.isin(*statuses), normal))


def taxi_logs_profile(logs: DataFrame, statuses=KNOWN_STATUSES) -> DataFrame:
    """Rows and distinct taxis per loaded status text (null status its own row)."""
    return logs.groupBy("status").agg(
        F.count("*").alias("rows"), F.countDistinct("id").alias("taxis")
    ).withColumn("known", F.coalesce(F.col("status").isin(*statuses), F.lit(False)))


def reject_reason_counts(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("reason").isNotNull()).groupBy("reason").agg(F.count("*").alias("messages"))


def redelivery_report(messages: DataFrame) -> DataFrame:
    """Message ids delivered under two or more distinct seq values."""
    d = distinct_seq(messages.select("message_id", "seq", "delivery_attempt"))
    return (
        d.groupBy("message_id")
        .agg(
            F.count("*").alias("deliveries"),
            F.min("seq").alias("first_seq"),
            F.max("seq").alias("last_seq"),
            F.max("delivery_attempt").alias("max_attempt"),
        )
        .where(F.col("deliveries") >= 2)
    )


def republished_payloads(messages: DataFrame) -> DataFrame:
    """Identical non-null payloads under two or more message ids (device resends).

    Grouped by a 64-bit hash of the bytes with the bytes themselves as a second
    key, so equal hashes of different payloads stay apart.
    """
    d = messages.where(F.col("payload").isNotNull()).select("payload", "message_id", "seq")
    per_id = d.groupBy(F.xxhash64("payload").alias("h"), "payload", "message_id").agg(F.min("seq").alias("seq"))
    return (
        per_id.groupBy("h", "payload")
        .agg(F.count("*").alias("messages"), F.min("seq").alias("first_seq"))
        .where(F.col("messages") >= 2)
        .drop("h")
    )


def dead_letter_categories(dead_letters: DataFrame, marker: str = "bad") -> DataFrame:
    """One row per distinct dead letter with ``seq, message_id, publish_time,
    payload, category``: the validation reason, ``marker`` for valid messages
    carrying the marker, else ``valid`` (records of failed load batches).

    Validation and the marker test are one projection, so the payload is
    parsed once and no join is needed.
    """
    d = distinct_seq(dead_letters.select("seq", "message_id", "publish_time", "payload"))
    v = with_validation(d).withColumn("marked", P.has_marker("payload", marker))
    category = F.coalesce(F.col("reason"), F.when(F.col("marked"), "marker").otherwise("valid"))
    return v.select("seq", "message_id", "publish_time", "payload", category.alias("category"))


def dead_letter_summary(dead_letters: DataFrame, marker: str = "bad") -> DataFrame:
    """Dead letters by why they are there: validation reason, marker, or valid."""
    payload_key = F.coalesce(F.hex("payload"), F.lit("null"))
    return dead_letter_categories(dead_letters, marker).groupBy("category").agg(
        F.count("*").alias("messages"),
        F.countDistinct(F.xxhash64("payload"), payload_key).alias("payloads"),
        F.min("publish_time").alias("first_published"),
        F.max("publish_time").alias("last_published"),
    )


def dead_letter_age_report(dead_letters: DataFrame, as_of=None, marker: str = "bad", accuracy: int = 10_000) -> DataFrame:
    """How long dead letters have waited, per category, as of a moment.

    ``as_of`` is a timestamp literal or column; by default the latest publish
    time in the topic, so reruns over the same data agree.  Columns
    ``category, messages, as_of, min_age_us, p50_age_us, p90_age_us,
    max_age_us, older_than_day``.  Quantiles are approximate (relative rank
    error ``1 / accuracy``) so each category aggregates in bounded memory.
    """
    cats = dead_letter_categories(dead_letters, marker).select("publish_time", "category")
    if as_of is None:
        # Repeated rows do not change the maximum, so it reads one column of
        # the raw topic instead of the de-duplicated rows.
        moment = dead_letters.agg(F.max("publish_time").alias("as_of"))
    else:
        moment = dead_letters.sparkSession.range(1).select(F.lit(as_of).cast("timestamp").alias("as_of"))
    aged = cats.crossJoin(F.broadcast(moment)).withColumn(
        "age_us", F.unix_micros("as_of") - F.unix_micros("publish_time")
    )
    day_us = 24 * MICROS_PER_HOUR
    return aged.groupBy("category").agg(
        F.count("*").alias("messages"),
        F.first("as_of").alias("as_of"),
        F.min("age_us").alias("min_age_us"),
        F.percentile_approx("age_us", 0.5, accuracy).alias("p50_age_us"),
        F.percentile_approx("age_us", 0.9, accuracy).alias("p90_age_us"),
        F.max("age_us").alias("max_age_us"),
        F.count_if(F.col("age_us") > F.lit(day_us)).alias("older_than_day"),
    )


def hourly_message_volume(messages: DataFrame, marker: str = "bad") -> DataFrame:
    """Deliveries, distinct messages, valid, rejected and marked per publish hour."""
    v = distinct_seq(
        with_validation(messages.select("seq", "message_id", "publish_time", "payload")).select(
            "seq", "message_id", "publish_time", "reason", P.has_marker("payload", marker).alias("marked")
        )
    )
    return v.groupBy(floor_to("publish_time", MICROS_PER_HOUR).alias("hour_start")).agg(
        F.count("*").alias("deliveries"),
        F.countDistinct("message_id").alias("messages"),
        F.count_if(F.col("reason").isNull()).alias("valid"),
        F.count_if(F.col("reason").isNotNull()).alias("rejected"),
        F.count_if(F.coalesce("marked", F.lit(False))).alias("bad_marker"),
    )
