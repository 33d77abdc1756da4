"""Column expressions that decode and validate status message payloads.

Everything here is a built-in Spark expression, so it runs inside whole-stage
code generation and never moves a payload through Python.

Rules:

* A payload *decodes* when it is non-null, valid UTF-8 text.  Stray bytes,
  overlong forms, encoded surrogates and truncated sequences do not.
* It is *one JSON value* when, after dropping one leading byte-order mark and
  surrounding JSON white space, it parses strictly (double quotes, no trailing
  text).  A repeated field name keeps its last value.
* ``taxi_id`` converts like this: a JSON integer within signed 64 bits as is; a
  finite number with a fraction truncated toward zero; ``true`` 1 and
  ``false`` 0; a string of optional sign and decimal digits, with surrounding
  white space, within 64 bits.  Anything else does not convert.
* ``taxi_status`` is a string kept verbatim, or a number or boolean as its JSON
  text.  Arrays and objects do not convert.
* ``status_time`` is text of the form ``Y-M-D H:M:S.F`` read as UTC.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from statusflow.functions.times import status_time_parts, timestamp_from_parts

BYTE_ORDER_MARK = "\ufeff"

# Closing element appended after the payload before parsing.  A payload is one
# JSON value exactly when "[" + payload + "," + sentinel + "]" parses as an
# array of two elements whose second is the sentinel; trailing text after the
# payload's value breaks that shape.
_SENTINEL = "statusflow: end of payload value"

REASON_UNDECODABLE = "undecodable"
REASON_MALFORMED = "malformed_json"
REASON_MISSING = "missing_field"
REASON_BAD_TYPE = "bad_type"
REASON_BAD_TIME = "bad_time"

_INTEGER_TYPES = ("BIGINT", "INT", "SMALLINT", "TINYINT")


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_undecodable(payload) -> Column:
    """True when the payload is null or not valid UTF-8."""
    p = _col(payload)
    return F.coalesce(~F.is_valid_utf8(p.cast("string")), F.lit(True))


def decoded_text(payload) -> Column:
    """The payload as text, or null when it does not decode."""
    p = _col(payload)
    text = p.cast("string")
    return F.when(F.is_valid_utf8(text), text)


def has_marker(payload, marker: str = "bad") -> Column:
    """True when the decoded text contains ``marker`` (case-sensitive), false
    when it decodes without it, null when it does not decode."""
    return decoded_text(payload).contains(marker)


def wrapped_json(text) -> Column:
    """Parse ``[text, sentinel]`` as a variant; see :func:`json_value`."""
    body = F.regexp_replace(_col(text), "^" + BYTE_ORDER_MARK, "")
    return F.try_parse_json(F.concat(F.lit("["), body, F.lit(',"' + _SENTINEL + '"]')))


def unwrap_json(wrapped) -> Column:
    """The payload's value from :func:`wrapped_json`, or null when the payload
    was not exactly one JSON value."""
    w = _col(wrapped)
    closed = (F.try_variant_get(w, "$[1]", "string") == F.lit(_SENTINEL)) & F.try_variant_get(
        w, "$[2]", "variant"
    ).isNull()
    return F.when(closed, F.try_variant_get(w, "$[0]", "variant"))


def json_value(text) -> Column:
    """Parse text as exactly one JSON value; a VARIANT, or null when it is not one.

    JSON ``null`` gives a variant null, which is not a SQL null.  Inside one
    projection this repeats the parse; :func:`add_payload_fields` stages it.
    """
    return unwrap_json(wrapped_json(text))


def variant_type(v) -> Column:
    """Spark's type name of a variant value (``BIGINT``, ``STRING``, ``OBJECT<..>``,
    ``VOID`` for JSON null); null for a SQL null."""
    return F.schema_of_variant(_col(v))


# A parsed payload is a JSON object exactly when its text starts, after one
# byte-order mark and JSON white space, with an opening brace.
OBJECT_START = "^" + BYTE_ORDER_MARK + "?[ \t\n\r]*[{]"


def is_object(v) -> Column:
    return F.coalesce(variant_type(v).startswith("OBJECT"), F.lit(False))


def field(v, name: str) -> Column:
    """Top-level field ``name`` of a JSON object, as a variant (null when absent)."""
    return F.try_variant_get(_col(v), f"$.{name}", "variant")


def is_present(field_value) -> Column:
    """The field exists and is not JSON null."""
    fv = _col(field_value)
    return fv.isNotNull() & F.coalesce(~F.is_variant_null(fv), F.lit(False))


def taxi_id_value(field_value, field_type=None) -> Column:
    """Convert a ``taxi_id`` field to BIGINT, or null when it does not convert.

    ``field_type`` is the field's :func:`variant_type`, when already computed.
    """
    fv = _col(field_value)
    t = variant_type(fv) if field_type is None else _col(field_type)
    as_text = F.try_variant_get(fv, "$", "string")
    digits = F.regexp_extract(as_text, r"^\s*([+-]?[0-9]+)\s*$", 1)
    return (
        F.when(t.isin(*_INTEGER_TYPES), F.try_variant_get(fv, "$", "bigint"))
        .when(t.startswith("DECIMAL") | t.isin("DOUBLE", "FLOAT"), F.try_variant_get(fv, "$", "bigint"))
        .when(t == "BOOLEAN", F.when(F.try_variant_get(fv, "$", "boolean"), F.lit(1)).otherwise(F.lit(0)).cast("bigint"))
        .when((t == "STRING") & (digits != ""), digits.try_cast("bigint"))
    )


def number_text(text, name: str, field_value) -> Column:
    """The number in field ``name`` as the payload writes it (``7.10``, ``1e2``).

    Parsed numbers lose their spelling, so it is looked up in the payload's
    text: the last number after that field name with the parsed value.  Null if
    there is none, as when the name itself is written with escapes.
    """
    written = F.regexp_extract_all(_col(text), F.lit(f'"{name}"[ \\t\\n\\r]*:[ \\t\\n\\r]*(-?[0-9][0-9.eE+-]*)'), 1)
    value = F.try_variant_get(_col(field_value), "$", "double")
    return F.try_element_at(F.filter(written, lambda n: n.try_cast("double") == value), F.lit(-1))


def status_text(field_value, field_type=None, text=None) -> Column:
    """A ``taxi_status`` field as text: strings verbatim, numbers and booleans as
    JSON text; null for arrays, objects and absent or null fields.

    With the payload's ``text``, numbers keep the spelling they have there.
    """
    fv = _col(field_value)
    t = variant_type(fv) if field_type is None else _col(field_type)
    as_json = F.to_json(fv)
    if text is not None:
        as_json = F.when(t != "BOOLEAN", number_text(text, "taxi_status", fv))
        as_json = F.coalesce(as_json, F.to_json(fv))
    return F.when(
        is_present(fv) & ~t.startswith("ARRAY") & ~t.startswith("OBJECT"),
        F.when(t == "STRING", F.try_variant_get(fv, "$", "string")).otherwise(as_json),
    )


def is_container(field_value, field_type=None) -> Column:
    t = variant_type(_col(field_value)) if field_type is None else _col(field_type)
    return F.coalesce(t.startswith("ARRAY") | t.startswith("OBJECT"), F.lit(False))


def string_value(field_value, field_type=None) -> Column:
    """The field's value when it is a JSON string, else null."""
    fv = _col(field_value)
    t = variant_type(fv) if field_type is None else _col(field_type)
    return F.when(t == "STRING", F.try_variant_get(fv, "$", "string"))


def add_payload_fields(df: DataFrame, payload_col: str = "payload", prefix: str = "_pf_") -> DataFrame:
    """Add the validation outcome of one payload column as columns named ``prefix*``.

    Adds ``text``, ``json``, ``is_object``, ``taxi_id``, ``taxi_status``,
    ``status_time_text``, ``status_time``, ``reason`` (first failure of full
    validation, null when valid) and ``typed_reason`` (first failure when only
    ``taxi_id`` and ``taxi_status`` are needed).  The JSON text is parsed once
    per row: each stage is its own projection, and Spark does not inline an
    expensive expression that later stages use several times.
    """

    def c(name: str) -> Column:
        return F.col(prefix + name)

    df = df.withColumn(prefix + "text", decoded_text(payload_col))
    df = df.withColumn(prefix + "wrapped", wrapped_json(c("text")))
    df = df.withColumn(prefix + "json", unwrap_json(c("wrapped")))
    df = df.withColumns(
        {
            prefix + "is_object": c("json").isNotNull() & c("text").rlike(OBJECT_START),
            prefix + "f_id": field(c("json"), "taxi_id"),
            prefix + "f_status": field(c("json"), "taxi_status"),
            prefix + "f_time": field(c("json"), "status_time"),
        }
    )
    df = df.withColumns(
        {
            prefix + "t_id": variant_type(c("f_id")),
            prefix + "t_status": variant_type(c("f_status")),
            prefix + "t_time": variant_type(c("f_time")),
        }
    )
    df = df.withColumns(
        {
            prefix + "taxi_id": taxi_id_value(c("f_id"), c("t_id")),
            prefix + "taxi_status": status_text(c("f_status"), c("t_status"), c("text")),
            prefix + "status_time_text": string_value(c("f_time"), c("t_time")),
        }
    )
    df = df.withColumn(prefix + "time_parts", status_time_parts(c("status_time_text")))
    df = df.withColumn(prefix + "status_time", timestamp_from_parts(c("time_parts")))

    undecodable = c("text").isNull()
    malformed = c("json").isNull()
    id_status_missing = ~c("is_object") | ~is_present(c("f_id")) | ~is_present(c("f_status"))
    id_status_bad = c("taxi_id").isNull() | is_container(c("f_status"), c("t_status"))
    reason = (
        F.when(undecodable, F.lit(REASON_UNDECODABLE))
        .when(malformed, F.lit(REASON_MALFORMED))
        .when(id_status_missing | ~is_present(c("f_time")), F.lit(REASON_MISSING))
        .when(id_status_bad | c("status_time_text").isNull(), F.lit(REASON_BAD_TYPE))
        .when(c("status_time").isNull(), F.lit(REASON_BAD_TIME))
    )
    typed_reason = (
        F.when(undecodable, F.lit(REASON_UNDECODABLE))
        .when(malformed, F.lit(REASON_MALFORMED))
        .when(id_status_missing, F.lit(REASON_MISSING))
        .when(id_status_bad, F.lit(REASON_BAD_TYPE))
    )
    return df.withColumns({prefix + "reason": reason, prefix + "typed_reason": typed_reason})


def drop_payload_fields(df: DataFrame, prefix: str = "_pf_") -> DataFrame:
    return df.drop(*[c for c in df.columns if c.startswith(prefix)])
