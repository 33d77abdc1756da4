"""Encode texts to byte-level BPE ids and decode ids to bytes.

The tokenizer is built from a ``.tiktoken`` rank file for the ``tokenizers``
library: bytes are mapped to printable characters, as that library expects,
and each vocabulary entry is the merge of the two parts its own bytes reduce to.
Decoding maps the characters of every id back to bytes before anything reads
them as UTF-8, so characters split between ids come back whole.

A null text counts as empty and has no ids.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Regex, Tokenizer, decoders, models, pre_tokenizers

from ..session import configure
from .common import slices
from .segments import SegmentMemo

# The published split pattern of this vocabulary.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Unicode's white space, which the pattern never joins to a character before it.
WHITE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
SEGMENT = re.compile(f"[{WHITE}]*[^{WHITE}]+|[{WHITE}]+")


def byte_characters() -> list[str]:
    """The character that stands for each byte: itself if printable, else the next free one from 256."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    rest = iter(range(256, 512))
    return [chr(b) if b in printable else chr(next(rest)) for b in range(256)]


def read_ranks(path: str) -> list[bytes]:
    """The byte strings of a rank file by id."""
    with open(path, "rb") as file:
        pairs = [line.split() for line in file if line.strip()]
    ranks = {int(rank): base64.b64decode(token) for token, rank in pairs}
    return [ranks[i] for i in range(len(ranks))]


def _last_merge(token: bytes, rank: int, ranks: dict[bytes, int]) -> tuple[bytes, bytes]:
    """The two parts that a token's bytes reduce to by the merges ranked before it."""
    parts = [token[i : i + 1] for i in range(len(token))]
    while len(parts) > 2:
        joined = [ranks.get(a + b, rank) for a, b in zip(parts, parts[1:])]
        best = min(range(len(joined)), key=joined.__getitem__)
        parts[best : best + 2] = [parts[best] + parts[best + 1]]
    return parts[0], parts[1]


def build_tokenizer(vocabulary: list[bytes], split_pattern: str = SPLIT_PATTERN) -> Tokenizer:
    """A ``tokenizers`` tokenizer with the ids of ``vocabulary`` and no special tokens."""
    characters = byte_characters()
    named = lambda data: "".join(characters[b] for b in data)
    ranks = {token: i for i, token in enumerate(vocabulary)}
    merges = [tuple(map(named, _last_merge(t, i, ranks))) for i, t in enumerate(vocabulary) if len(t) > 1]
    tokenizer = Tokenizer(models.BPE({named(t): i for t, i in ranks.items()}, merges))
    tokenizer.pre_tokenizer = pre_tokenizers.Sequence(
        [pre_tokenizers.Split(Regex(split_pattern), "isolated"), pre_tokenizers.ByteLevel(False, use_regex=False)]
    )
    tokenizer.decoder = decoders.ByteLevel()
    return tokenizer


@lru_cache(maxsize=1)
def _segment_memo(tokenizer_json: str, with_offsets: bool) -> SegmentMemo:
    """Ids of segments as bytes, or arrays of ids and offsets; stays in the worker process for its later tasks."""
    tokenizer = Tokenizer.from_str(tokenizer_json)

    def encode(segment: str) -> bytes | tuple[np.ndarray, np.ndarray]:
        found = tokenizer.encode(segment)
        ids = np.array(found.ids, "<u4")
        return (ids, np.array([o[0] for o in found.offsets], "<u4")) if with_offsets else ids.tobytes()

    return SegmentMemo(encode)


def encode_texts(docs: DataFrame, rank_file: str, with_offsets: bool = False) -> DataFrame:
    """``doc_id``, ``ids`` (binary: little-endian unsigned 32-bit integers) and,
    if asked for, ``offsets`` (the same form: the code point each id starts in)."""
    spark = configure(docs.sparkSession)
    shared = spark.sparkContext.broadcast(build_tokenizer(read_ranks(rank_file)).to_str())
    fields = ["ids", "offsets"][: 1 + with_offsets]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        memo = _segment_memo(shared.value, with_offsets)
        for part in slices(batches):
            texts = [SEGMENT.findall(t or "") for t in part.column("text").to_pylist()]
            if not with_offsets:
                columns = [[b"".join(map(memo.__getitem__, text)) for text in texts]]
            else:
                columns = [[b"".join([memo[s][0].tobytes() for s in text]) for text in texts], []]
                for text in texts:
                    starts = np.cumsum([0, *map(len, text)])
                    columns[1].append(b"".join([(memo[s][1] + at).astype("<u4").tobytes() for s, at in zip(text, starts)]))
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), *[pa.array(c, pa.binary()) for c in columns]], ["doc_id", *fields])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, " + ", ".join(f"{f} binary" for f in fields))


def decode_ids(encoded: DataFrame, rank_file: str) -> DataFrame:
    """``encoded`` with a binary column ``decoded``: the bytes that its ``ids`` stand for."""
    spark = configure(encoded.sparkSession)
    shared = spark.sparkContext.broadcast(build_tokenizer(read_ranks(rank_file)).to_str())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        byte_of = {c: b for b, c in enumerate(byte_characters())}
        vocabulary = Tokenizer.from_str(shared.value).get_vocab()
        table = [bytes(byte_of[c] for c in token) for token in sorted(vocabulary, key=vocabulary.__getitem__)]
        for part in slices(batches):
            decoded = [b"".join([table[i] for i in np.frombuffer(ids, "<u4").tolist()]) for ids in part.column("ids").to_pylist()]
            yield pa.RecordBatch.from_arrays([*part.columns, pa.array(decoded, pa.binary())], [*part.schema.names, "decoded"])

    fields = [*encoded.schema.fields]
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in fields)
    return encoded.mapInArrow(run, f"{schema}, decoded binary")


def encoding_digests(docs: DataFrame, rank_file: str) -> DataFrame:
    """``doc_id, n_tokens`` and the SHA-256 of the ids and of the decoded bytes, for every row."""
    return decode_ids(encode_texts(docs, rank_file), rank_file).select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
