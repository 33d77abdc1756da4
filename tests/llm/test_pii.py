"""Personal data spans against plain regular expressions over whole texts.

All names, numbers and addresses here are made up for the test.
"""

import hashlib
import re

from pyspark.sql import functions as F

from statusflow.llm import pii

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def valid(kind, match):
    digits = re.sub("[^0-9]", "", match)
    if kind == "ip":
        return all(int(part) <= 255 for part in match.split("."))
    if kind == "card":
        total = sum(int(d) if i % 2 == 0 else sum(divmod(2 * int(d), 10)) for i, d in enumerate(reversed(digits)))
        return 13 <= len(digits) <= 19 and total % 10 == 0
    return kind != "phone" or 9 <= len(digits) <= 15


def plain_spans(text):
    return [
        f"{kind}:{m.start()}:{m.end()}"
        for kind, pattern in PATTERNS.items()
        for m in re.finditer(pattern, text or "")
        if valid(kind, m[0])
    ]


TEXTS = [
    None,
    "",
    "plain words only",
    "\U0001f600 mail a.b@c.example.com, a@b.c_d@e.f and x@y @z.q a@b.c.d@e.f.",
    "hosts 1.2.3.4.5.6.7.8 and 300.1.1.1 and 001.2.3.0255 1.2.3 255.255.255.255 10.0.0.1 0.0.0.0 000.00.0.256",
    "card 4111 1111 1111 1111, 4111-1111-1111-1112 4111 1111 1111 1111 5 12  4111111111111111",
    "call +1 (517) 555-5141 or +44 20 7946 0958. +12 +1 2 3 4 5 6 7 8 9 0 1 2 3 4 5 6 7 +1+2+3",
    "account DE89 3704 0044 0532 0130 00 and DE89 3704 0044 0532 0130 01, ssn 123-45-6789; code 123-45-6789",
    "\ue000a@b.cd\ue000\ue001 " + "0" * 4_000 + " " + "a." * 4_000 + "@ x@y" + ".z" * 20_000,
    " ".join(f"u{i}@mail{i}.example.com" for i in range(3_000)),
]


def test_spans_match_plain_patterns(spark):
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(TEXTS)], "doc_id long, text string, email string")
    got = {r.doc_id: r for r in pii.report_spans(docs).collect()}
    for i, text in enumerate(TEXTS):
        expected = plain_spans(text)
        assert got[i].base_sha256 == hashlib.sha256(",".join(expected).encode()).hexdigest(), (i, got[i].spans[:500], expected[:9])
        found = got[i].spans.split(",") if got[i].spans else []
        assert found[: len(expected)] == expected
        assert got[i].n_email == sum(s.startswith("email") for s in expected)
    assert sum("iban" in s for s in got[7].spans.split(",")) == 1
    assert sum("ssn" in s for s in got[7].spans.split(",")) == 1


def test_stored_documents_match_plain_patterns(spark, odd):
    docs = spark.read.parquet(f"{odd}/documents.parquet")
    expected = sorted(",".join(plain_spans(r.text)) for r in docs.collect())
    digests = sorted(hashlib.sha256(e.encode()).hexdigest() for e in expected)
    assert sorted(r.base_sha256 for r in pii.report_spans(docs).collect()) == digests


def test_masking_removes_every_span(spark):
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(TEXTS)], "doc_id long, text string")
    masked = docs.withColumn("text", pii.mask_personal_data(F.col("text")))
    rows = {r.doc_id: r.text for r in masked.collect()}
    assert rows[0] is None and rows[1] == "" and rows[2] == TEXTS[2]
    assert rows[5].startswith("card [CARD], 4111-1111-1111-1112 ")
    assert pii.report_spans(masked).filter("n_email + n_ip + n_card + n_phone > 0").count() == 0


def test_ibans_end_where_their_country_says(spark):
    ibans = ["DE89370400440532013000", "DE89 3704 0044 0532 0130 00", "GB29 NWBK 6016 1331 9268 19", "NO93 8601 1117 947"]
    followers = ["", " Please pay", " BIC COBADEFFXXX", " 2024", " A", ", GB29", " DE89"]
    texts = [(f"IBAN {iban}{after}", iban, after) for iban in ibans for after in followers]
    docs = spark.createDataFrame([(i, t[0]) for i, t in enumerate(texts)], "doc_id long, text string")
    spans = {r.doc_id: r.spans for r in pii.report_spans(docs).collect()}
    masked = {r.doc_id: r.text for r in docs.withColumn("text", pii.mask_personal_data(F.col("text"))).collect()}
    for i, (text, iban, after) in enumerate(texts):
        assert f"iban:5:{5 + len(iban)}" in spans[i].split(","), text
        assert masked[i] == f"IBAN [IBAN]{after}"


def test_a_list_keeps_the_context_before_it(spark):
    numbers = [f"{100 + i}-45-{6000 + i}" for i in range(30)]
    texts = [
        ("SSNs: " + ", ".join(numbers), 30),
        ("ssn 123-45-6789 and 234-56-7890", 2),
        ("SSN 123-45-6789 (Ann), 234-56-7890 (Bo), or 345-67-8901", 3),
        ("SSN:\n1) 123-45-6789\n2) 234-56-7890", 2),
        ("ssn 123-45-6789; code 234-56-7890, 345-67-8901", 1),
        ("123-45-6789, 234-56-7890", 0),
    ]
    docs = spark.createDataFrame([(i, t[0]) for i, t in enumerate(texts)], "doc_id long, text string")
    spans = {r.doc_id: r.spans for r in pii.report_spans(docs).collect()}
    masked = {r.doc_id: r.text for r in docs.withColumn("text", pii.mask_personal_data(F.col("text"))).collect()}
    for i, (text, expected) in enumerate(texts):
        assert (spans[i].count("ssn:"), masked[i].count("[SSN]")) == (expected, expected), text


def test_empty_table(spark):
    assert pii.report_spans(spark.createDataFrame([], "doc_id long, text string")).count() == 0
