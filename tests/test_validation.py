import pyspark.sql.functions as F

from statusflow.operators import validation as V
from tests.helpers import envelope

# Payloads below are made up for the test: valid, odd and deliberately broken
# status messages.
T = '"status_time":"2024-03-04 01:02:03.5"'
CASES = [
    (b'{"taxi_id":"121","taxi_status":"idle",' + T.encode() + b"}", 121, "idle", None),
    (b'{"taxi_id":12.7,"taxi_status":"idle",' + T.encode() + b"}", 12, "idle", None),
    (b'{"taxi_id":-12.7,"taxi_status":"idle",' + T.encode() + b"}", -12, "idle", None),
    (b'{"taxi_id":true,"taxi_status":"idle",' + T.encode() + b"}", 1, "idle", None),
    (b'{"taxi_id":false,"taxi_status":"idle",' + T.encode() + b"}", 0, "idle", None),
    (b'{"taxi_id":1,"taxi_status":7,' + T.encode() + b"}", 1, "7", None),
    (b'{"taxi_id":" 42 ","taxi_status":"Busy ",' + T.encode() + b"}", 42, "Busy ", None),
    (b'{"taxi_id":"T-12","taxi_id":5,"taxi_status":"busy",' + T.encode() + b"}", 5, "busy", None),
    (b'\xef\xbb\xbf {"taxi_id":3,"taxi_status":"busy",' + T.encode() + b"} \r\n", 3, "busy", None),
    (b'{"taxi_id":"12.7","taxi_status":"idle",' + T.encode() + b"}", None, None, "bad_type"),
    (b'{"taxi_id":"T-12","taxi_status":"idle",' + T.encode() + b"}", None, None, "bad_type"),
    (b'{"taxi_id":18446744073709551616,"taxi_status":"idle",' + T.encode() + b"}", None, None, "bad_type"),
    (b'{"taxi_id":[1],"taxi_status":"idle",' + T.encode() + b"}", None, None, "bad_type"),
    (b'{"taxi_id":1,"taxi_status":["idle"],' + T.encode() + b"}", None, None, "bad_type"),
    (b'{"taxi_id":1,"taxi_status":"idle","status_time":1709628769285}', None, None, "bad_type"),
    (b'{"taxi_id":1,"taxi_status":"idle"}', None, None, "missing_field"),
    (b'{"taxi_id":1,"taxi_status":null,' + T.encode() + b"}", None, None, "missing_field"),
    (b"[1]", None, None, "missing_field"),
    (b"null", None, None, "missing_field"),
    (b"{}", None, None, "missing_field"),
    (b'{"taxi_id":', None, None, "malformed_json"),
    (b"{'taxi_id':1}", None, None, "malformed_json"),
    (b"", None, None, "malformed_json"),
    (b"hello", None, None, "malformed_json"),
    (b'{"taxi_id":1} trailing', None, None, "malformed_json"),
    (b"1 2", None, None, "malformed_json"),
    (b"\xff\xfe", None, None, "undecodable"),
    (b"\xc0\x80", None, None, "undecodable"),
    (b"\xed\xa0\x80", None, None, "undecodable"),
    (None, None, None, "undecodable"),
    (b'{"taxi_id":1,"taxi_status":"idle","status_time":"2024-02-30 01:02:03.5"}', None, None, "bad_time"),
    (b'{"taxi_id":1,"taxi_status":"idle","status_time":"2024-03-04 01:02:60.5"}', None, None, "bad_time"),
    (b'{"taxi_id":1,"taxi_status":"idle","status_time":"2024-03-04T01:02:03.5Z"}', None, None, "bad_time"),
    (b'{"taxi_id":1,"taxi_status":"idle","status_time":"2024-03-04 01:02:03"}', None, None, "bad_time"),
    (b'{"taxi_id":1,"taxi_status":"idle","status_time":"2024-3-4 1:2:3.1234567"}', None, None, "bad_time"),
]


def test_parse_reasons_and_values(spark):
    df = envelope(spark, [c[0] for c in CASES])
    got = {r.seq: r for r in V.parse_status_events(df).collect()}
    assert len(got) == len(CASES)
    for i, (payload, tid, status, reason) in enumerate(CASES, start=1):
        r = got[i]
        assert r.reason == reason, (payload, r)
        assert r.taxi_id == tid, (payload, r)
        assert r.taxi_status == status, (payload, r)


def test_status_time_is_read_as_utc_with_fraction(spark):
    df = envelope(spark, [b'{"taxi_id":1,"taxi_status":"idle","status_time":"2024-3-4 1:2:3.5"}'])
    row = V.parse_status_events(df).select(F.unix_micros("status_time").alias("us")).first()
    assert row.us == 1709514123500000


def test_typed_rows_ignore_status_time(spark):
    df = envelope(
        spark,
        [
            b'{"taxi_id":"121","taxi_status":"idle"}',
            b'{"taxi_id":12.7,"taxi_status":"idle","status_time":"junk"}',
            b'{"taxi_id":1}',
            b"\xff",
        ],
    )
    typed = {r.seq: (r.id, r.status) for r in V.typed_taxi_rows(df).collect()}
    rejects = {r.seq: r.reason for r in V.reject_unconvertible(df).collect()}
    assert typed == {1: (121, "idle"), 2: (12, "idle")}
    assert rejects == {3: "missing_field", 4: "undecodable"}


def test_typed_and_rejects_partition_distinct_seqs(spark, odd):
    from statusflow.sources import read_messages

    m = read_messages(spark, odd)
    typed = V.typed_taxi_rows(m).select("seq")
    rejects = V.reject_unconvertible(m).select("seq")
    assert typed.join(rejects, "seq").count() == 0
    assert typed.count() + rejects.count() == m.select("seq").distinct().count()


def test_marker_and_undecodable_flags(spark):
    # Made-up payloads: the marker is case-sensitive and matched anywhere.
    df = envelope(spark, [b"ok", b"BAD", "é".encode(), b"", b"bad", b"badge", b'{"bad": 0}', b"\xff\xfe", None])
    marks = {r.seq: r.has_marker for r in V.classify_bad_marker(df).collect()}
    assert marks == {1: False, 2: False, 3: False, 4: False, 5: True, 6: True, 7: True, 8: None, 9: None}
    flags = {r.seq: (r.undecodable, r.payload) for r in V.flag_undecodable(df).collect()}
    assert flags[8] == (True, b"\xff\xfe")
    assert flags[9] == (True, None)
    assert flags[4] == (False, b"")


def test_replayed_seq_counts_once(spark):
    df = envelope(spark, [b'{"taxi_id":1,"taxi_status":"idle",' + T.encode() + b"}"])
    doubled = df.unionByName(df)
    assert V.parse_status_events(doubled).count() == 1


def test_no_payload_fails_the_job(spark, odd):
    from statusflow.sources import read_messages

    parsed = V.parse_status_events(read_messages(spark, odd))
    counts = {r.reason: r["count"] for r in parsed.groupBy("reason").count().collect()}
    assert set(counts) <= {None, "undecodable", "malformed_json", "missing_field", "bad_type", "bad_time"}
    assert counts[None] > 0


def _compare_with_reference(spark, table_dir):
    from statusflow.sources import read_messages
    from tests.helpers import validate_reference

    m = read_messages(spark, table_dir)
    got = V.parse_status_events(m).select(
        "seq", "reason", "taxi_id", "taxi_status", F.unix_micros("status_time").alias("us")
    )
    got = {r.seq: (r.reason, r.taxi_id, r.taxi_status, r.us) for r in got.collect()}
    raw = {r.seq: r.payload for r in m.select("seq", "payload").collect()}
    assert set(got) == set(raw)
    wrong = {s: (got[s], validate_reference(p), p) for s, p in raw.items() if got[s] != validate_reference(p)}
    assert not wrong, list(wrong.items())[:5]


def test_parse_matches_reference_on_odd_rows(spark, odd):
    _compare_with_reference(spark, odd)


def test_parse_matches_reference_on_feed(spark, sf001):
    _compare_with_reference(spark, sf001)
