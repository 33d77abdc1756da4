"""Encoding, decoding and packing against the tokenizer libraries on whole texts."""

import hashlib
import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
import tiktoken
from tokenizers import Tokenizer

from statusflow.llm import byte_bpe, packing

#: Texts invented for the test.
TEXTS = [
    None,
    "",
    " ",
    "\n \n",
    "It's  a　test of 123 \U0001f600\U0001f600 é é, <|endoftext|> a<|endoftext|>b",
    "aaaaaaa aaa aa\ta \x1c\x85x",
    "word " * 9_000,
    "x" * 6_000,
    "It's  a test",
]


@pytest.fixture(scope="module")
def tokenizer_dir():
    return os.environ["TOKENIZER_DIR"]


def test_ids_equal_those_of_the_rank_library(spark, odd, tokenizer_dir):
    path = os.path.join(tokenizer_dir, "byte_bpe_50k.tiktoken")
    ranks = {token: i for i, token in enumerate(byte_bpe.read_ranks(path))}
    library = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    stored = [r.text for r in spark.read.parquet(f"{odd}/documents.parquet").select("text").collect()]
    texts = TEXTS + stored
    docs = spark.createDataFrame([(i, t, b"x") for i, t in enumerate(texts)], "doc_id long, text string, ids binary")
    got = {r.doc_id: r for r in byte_bpe.encoding_digests(docs, path).collect()}
    for i, text in enumerate(texts):
        ids = library.encode_ordinary(text or "")
        assert got[i].n_tokens == len(ids)
        assert got[i].ids_sha256 == hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest(), text[:80]
        assert got[i].decoded_sha256 == hashlib.sha256((text or "").encode()).hexdigest()


def test_offsets_point_at_the_characters(spark, tokenizer_dir):
    path = os.path.join(tokenizer_dir, "byte_bpe_50k.tiktoken")
    docs = spark.createDataFrame([(1, "ab  café \U0001f600x")], "doc_id long, text string")
    row = byte_bpe.encode_texts(docs, path, with_offsets=True).first()
    starts = np.frombuffer(row.offsets, "<u4").tolist()
    assert len(starts) * 4 == len(row.ids) and starts == sorted(starts) and starts[0] == 0 and starts[-1] == 10


def check_packing(rows, expected_ids, length):
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for r in rows:
        by_doc[r.doc_id].append(r)
        by_sequence[r.sequence_id].append(r)
    assert set(by_doc) == set(expected_ids)
    for doc, pieces in by_doc.items():
        ids, at = expected_ids[doc], 0
        for r in sorted(pieces, key=lambda r: r.start):
            assert r.start == at and r.doc_tokens == len(ids) and r.length > 0
            assert r.ids_crc32 == zlib.crc32(np.array(ids[at : at + r.length], "<u4").tobytes())
            at += r.length
        assert at == len(ids)
    padding = 0
    for pieces in by_sequence.values():
        at = 0
        for r in sorted(pieces, key=lambda r: r.offset):
            assert r.offset == at
            at += r.length
        assert at <= length
        padding += 0 if at & (at - 1) == 0 else length - at
    assert padding == 0


def test_every_id_is_packed_once(spark, odd, tokenizer_dir):
    path = os.path.join(tokenizer_dir, "word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    stored = [r.text for r in spark.read.parquet(f"{odd}/documents.parquet").select("text").collect()]
    texts = TEXTS + stored
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, length int")
    expected = {i: [*library.encode(t or "", add_special_tokens=False).ids, 2] for i, t in enumerate(texts)}
    check_packing(packing.pack_documents(docs, path).collect(), expected, 4_096)


@pytest.mark.parametrize("sizes", [[3_000] * 400, [1] * 5_000, [4_096, 8_192, 4_095, 1], []])
def test_packer_leaves_no_padding_whatever_the_sizes(sizes):
    rng = random.Random(1)
    packer = packing.Packer(4_096, max_open=50)
    for i, size in enumerate(sizes + [rng.randint(1, 9_000) for _ in range(300 if sizes else 0)]):
        packer.add(i, np.full(size, i, "<u4").tobytes())
        assert sum(map(len, packer.windows.values())) == packer.counts.sum() <= 51
    packer.finish()
    fills = [sum(len(p[2]) // 4 for p in w) for w in packer.closed]
    assert all(f == 4_096 or f & (f - 1) == 0 for f in fills)
    assert sum(f < 4_096 for f in fills) <= 12


def test_empty_table(spark, tokenizer_dir):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert packing.pack_documents(docs, os.path.join(tokenizer_dir, "word_bpe_49k.json")).count() == 0
    assert byte_bpe.encoding_digests(docs, os.path.join(tokenizer_dir, "byte_bpe_50k.tiktoken")).count() == 0
