"""Archives against the pages that went in."""

import glob
import hashlib
import os
import struct

import pytest
import zstandard

from statusflow.llm import warc


def plain(pages):
    """Made-up pages as expected records: id, size, digest, type, and the page referred to."""
    out = []
    for page_id, _, html in pages:
        data = (html or "").encode()
        same = [i for i, _, h in pages if i is not None and (h or "").encode() == data]
        first = min(same) if len(data) >= 100 and same else page_id
        digest = hashlib.sha256(data).hexdigest()
        out.append((page_id, len(data), digest) + (("response", None) if first == page_id else ("revisit", first)))
    return sorted(out, key=str)


@pytest.mark.parametrize("limit,size", [(200_000, 10**9), (4, 3_000)])
def test_pages_come_back(spark, monkeypatch, scratch_dir, limit, size):
    monkeypatch.setattr(warc, "BROADCAST_PAYLOADS", limit)
    monkeypatch.setattr(warc, "ARCHIVE_BYTES", size)
    shared = "<html><head><title>A page</title></head><body><p>"
    pages = [(i, f"http://a.example/{i}", f"{shared}{i * 7919} é\r\n\r\nWARC/1.1\r\n") for i in range(400)]
    pages += [(500 + i, "http://b.example/", "x" * 150) for i in range(90)]
    pages += [(600 + i, "http://c.example/", f"{i // 2}" * 120) for i in range(18)]
    pages += [(700, None, None), (701, "", ""), (702, "http://d.example/a b\r\nWARC-Type: x", "short"), (703, "é", "short"), (704, "u", "é" * 3_000_000)]
    pages += [(-5, "v", "x" * 150), (-5, "v", "x" * 150), (None, "w", "x" * 150), (None, "w", "only here " * 20)]
    table = spark.createDataFrame([(*p, "d", 1) for p in pages], "page_id long, url string, html string, digest string, size int")
    archives = warc.write_archives(table.repartition(3), f"{scratch_dir}/archives")
    assert sum(r.records for r in archives.collect()) == len(pages)
    found = warc.read_archives(archives).collect()
    number = lambda text: None if text is None else int(text)
    got = [(number(r.page), r.payload_bytes, r.payload_digest, r.record_type, number(r.refers_to)) for r in found]
    assert sorted(got, key=str) == plain(pages)
    texts = {p[0]: (p[2] or "").encode() for p in pages if p[0] is not None}
    assert all(r.payload == texts[int(r.page)] for r in found if r.record_type == "response" and r.page)


def test_records_are_frames_of_their_own_behind_the_dictionary(spark, scratch_dir):
    pages = spark.range(3_000).selectExpr("id page_id", "'http://a.example/' url", "concat(repeat('<div class=menu>', 9), sha2(string(id), 256)) html")
    warc.write_archives(pages.coalesce(1), f"{scratch_dir}/archives")
    (path,) = glob.glob(os.path.join(scratch_dir, "archives", "*.warc.zst"))
    with open(path, "rb") as file:
        data = file.read()
    kind, size = struct.unpack("<II", data[:8])
    assert kind == 0x184D2A5D and len(data) - size < 3_000 * 180
    reader = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(data[8 : 8 + size]))
    rest, records = data[8 + size :], 0
    while rest:
        frame = reader.decompressobj()
        text = frame.decompress(rest)
        assert text.startswith(b"WARC/1.1\r\n") and text.endswith(b"\r\n\r\n")
        rest, records = frame.unused_data, records + 1
    assert records == 3_000


def test_damage_is_noticed_and_no_pages_give_no_archive(spark, scratch_dir):
    page = {"page": "1", "url": None, "html": "text", "size": 4, "digest": hashlib.sha256(b"text").hexdigest(), "refers_to": None}
    writer = warc.ArchiveWriter(f"{scratch_dir}/a.warc.zst", b"")
    writer.write(warc.record(page | {"html": "tent"}, "2024-01-01T00:00:00Z"))
    writer.file.close()
    with pytest.raises(ValueError, match="damaged"):
        list(warc.read_records(warc.open_archive(writer.path)))
    empty = spark.createDataFrame([], "page_id long, url string, html string")
    archives = warc.write_archives(empty, f"{scratch_dir}/none")
    assert archives.count() == 0 and warc.read_archives(archives).count() == 0
