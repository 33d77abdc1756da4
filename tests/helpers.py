"""Brute-force reference implementations used by the tests."""

from __future__ import annotations

from datetime import datetime


def envelope(spark, payloads, start=datetime(2024, 3, 4, 0, 0, 0)):
    """Messages with seq 1.. and one second between publish times."""
    from datetime import timedelta

    rows = [(i + 1, str(1000 + i), start + timedelta(seconds=i), 1, p) for i, p in enumerate(payloads)]
    return spark.createDataFrame(
        rows, "seq long, message_id string, publish_time timestamp, delivery_attempt int, payload binary"
    )


def fold_reference(events, refresh=False, seeds=None):
    """Sequential fold: events are (taxi_id, seq, status, time_us) tuples.

    Returns {seq: (outcome, prev_status, status, since)}.
    """
    seeds = dict(seeds or {})
    out = {}
    state = dict(seeds)
    seen = set()
    for taxi, seq, status, t in sorted(events, key=lambda e: (e[0], e[1])):
        if seq in seen:
            continue
        seen.add(seq)
        if taxi not in state:
            state[taxi] = (status, t)
            out[seq] = ("init", None, status, t)
            continue
        s0, t0 = state[taxi]
        if t <= t0:
            out[seq] = ("stale", s0, s0, t0)
        elif status == s0:
            if refresh:
                state[taxi] = (s0, t)
            out[seq] = ("same", s0, s0, state[taxi][1])
        else:
            state[taxi] = (status, t)
            out[seq] = ("change", s0, status, t)
    return out


def _reject_constant(name):
    raise ValueError(name)


def validate_reference(payload):
    """Pure-Python validation of one payload: (reason, taxi_id, status, time_us).

    Follows the same rules as the Spark operators, written independently with
    the standard library's JSON parser.
    """
    import json
    import math
    import re
    from datetime import datetime, timezone

    if payload is None:
        return ("undecodable", None, None, None)
    try:
        text = bytes(payload).decode("utf-8")
    except UnicodeDecodeError:
        return ("undecodable", None, None, None)
    if text.startswith("﻿"):
        text = text[1:]
    try:
        value = json.loads(text, parse_constant=_reject_constant)
    except (ValueError, RecursionError):
        return ("malformed_json", None, None, None)
    if not isinstance(value, dict):
        return ("missing_field", None, None, None)
    for key in ("taxi_id", "taxi_status", "status_time"):
        if value.get(key) is None:
            return ("missing_field", None, None, None)
    tid, status, when = value["taxi_id"], value["taxi_status"], value["status_time"]
    converted = None
    if isinstance(tid, bool):
        converted = int(tid)
    elif isinstance(tid, int):
        converted = tid
    elif isinstance(tid, float):
        converted = int(tid) if math.isfinite(tid) else None
    elif isinstance(tid, str):
        m = re.fullmatch(r"[ \t\n\r\f\v]*([+-]?[0-9]+)[ \t\n\r\f\v]*", tid)
        converted = int(m.group(1)) if m else None
    if converted is not None and not (-(2**63) <= converted < 2**63):
        converted = None
    if converted is None or isinstance(status, (list, dict)) or not isinstance(when, str):
        return ("bad_type", None, None, None)
    if isinstance(status, bool):
        status = "true" if status else "false"
    elif not isinstance(status, str):
        status = json.dumps(status)
    m = re.fullmatch(r"([0-9]{4})-([0-9]{1,2})-([0-9]{1,2}) ([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})\.([0-9]{1,6})", when)
    if not m:
        return ("bad_time", None, None, None)
    y, mo, d, h, mi, s = (int(x) for x in m.groups()[:6])
    try:
        dt = datetime(y, mo, d, h, mi, s, tzinfo=timezone.utc)
    except ValueError:
        return ("bad_time", None, None, None)
    us = int(dt.timestamp()) * 1_000_000 + int(m.group(7).ljust(6, "0"))
    return (None, converted, status, us)
