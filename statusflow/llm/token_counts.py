"""Count each document's tokens through its distinct pre-tokens.

A sentencepiece model whose pieces never hold a blank after another character
encodes every pre-token (blanks and the characters up to the next blank) on its
own.  So a document's count is the sum, over its distinct pre-tokens, of pieces
times frequency; ids are never kept.

The pieces of each distinct pre-token are counted once.  Most occurrences belong
to a few frequent ones, found in a bounded sample: their counts (``HEAD_ROWS`` at
most) are sent to every task and joined there.  All others meet their counts after a
shuffle by pre-token.  Texts are handled some ``GROUP_BYTES`` at a time, and such a
group sends each pre-token once, packed with the documents that have it, so even one
that all documents share takes little room.  What comes back are sums per document.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from ..session import configure
from .common import bounded_sample, pack_numbers, slices, unpack_numbers

SAMPLE_DOCS = 4_000
HEAD_ROWS = 100_000
MAX_TOKENS = 4_096
GROUP_BYTES = 8_000_000
PLACE_BYTES = 32_000_000
ENCODED_AT_ONCE = 20_000
BLANK = "▁"


def pre_tokens(text: str) -> Counter:
    """Frequencies of the pre-tokens of a text as the model reads it, with its leading blank.

    Runs of blanks stay in front of the word that follows them.
    """
    words = (BLANK + text.replace(" ", BLANK)).split(BLANK)[1:]
    if "" not in words:
        return Counter(words)
    counts: Counter = Counter()
    blanks = ""
    for word in words:
        if word:
            counts[blanks + word] += 1
            blanks = ""
        else:
            blanks += BLANK
    if blanks:
        counts[blanks[1:]] += 1
    return counts


class PieceCounter:
    """Pieces of pre-tokens, given without their first blank."""

    def __init__(self, model: bytes):
        self.processor = SentencePieceProcessor(model_proto=model)

    def count(self, tokens: list[str]) -> list[int]:
        # the model itself puts a blank in front of every text but an empty one
        return [len(ids) if t else 1 for t, ids in zip(tokens, self.processor.encode(tokens, num_threads=1))]


def check_model(model: bytes) -> None:
    """Raise an error if a piece holds a blank after another character or a lone blank is no piece."""
    processor = SentencePieceProcessor(model_proto=model)
    if processor.is_unknown(processor.piece_to_id(BLANK)):
        raise ValueError("a blank is no piece of this model")
    for i in range(processor.get_piece_size()):
        if BLANK in processor.id_to_piece(i).lstrip(BLANK):
            raise ValueError(f"piece {i} spans a blank: pre-tokens of this model can't be counted on their own")


def _head(docs: DataFrame) -> list[str]:
    """The most frequent pre-tokens of a bounded sample."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            counts: Counter = Counter()
            for text in part.column("text").to_pylist():
                counts.update(pre_tokens(text or ""))
            yield pa.RecordBatch.from_arrays([pa.array(counts), pa.array(counts.values(), pa.int64())], ["token", "n"])

    counted = bounded_sample(docs.select("text"), SAMPLE_DOCS).mapInArrow(run, "token string, n long")
    top = counted.filter("length(token) <= 64").groupBy("token").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "token")
    return [r.token for r in top.limit(HEAD_ROWS).collect()]


def _pack_tokens(rows: list[int], tokens: list[str], counts: list[int]) -> dict:
    """Each token once, with the rows that have it and how often."""
    order = sorted(range(len(tokens)), key=tokens.__getitem__)
    names = Counter(tokens[i] for i in order)  # in order
    numbers = np.array([*names.values(), *(rows[i] for i in order), *(counts[i] for i in order)], np.uint32)
    # pre-tokens hold no spaces
    text = zstandard.ZstdCompressor().compress(" ".join(names).encode())
    return {"tokens": text, "numbers": pack_numbers(numbers)}


def _unpack_tokens(tokens: bytes, numbers: bytes) -> tuple[list[str], np.ndarray, np.ndarray, np.ndarray]:
    """Tokens, and for each row that has one: the token's place, the row and the count."""
    names = zstandard.ZstdDecompressor().decompress(tokens).decode().split(" ")
    values = unpack_numbers(numbers, np.uint32)
    shares, rest = values[: len(names)], values[len(names) :]
    return names, np.repeat(np.arange(len(names)), shares), rest[: len(rest) // 2], rest[len(rest) // 2 :]


def _stored(table: pa.RecordBatch) -> bytes:
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, table.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as writer:
        writer.write_batch(table)
    return sink.getvalue().to_pybytes()


def count_tokens(docs: DataFrame, model_file: str, max_tokens: int = MAX_TOKENS) -> DataFrame:
    """``doc_id, n_bytes, n_tokens, over_limit`` for every row of ``docs``; a null text is empty.

    ``docs`` must give the same rows in the same order when it is read again, as stored tables
    do; if a lost executor's rows come back in another order, an error is raised.
    """
    spark = configure(docs.sparkSession)
    with open(model_file, "rb") as file:
        model = file.read()
    check_model(model)
    head = _head(docs)
    shared = spark.sparkContext.broadcast((model, dict(zip(head, PieceCounter(model).count(head)))))
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    places = max(int(size // PLACE_BYTES), 2 * spark.sparkContext.defaultParallelism)

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Per group of documents: a row with what is known of them, and one for each place that counts some of their tokens."""
        known, task = shared.value[1], TaskContext.get().partitionId()
        for number, part in enumerate(slices(batches, GROUP_BYTES), task):
            group = f"{task}-{number}-{zlib.crc32(np.array(part.column('n_bytes')))}"
            sums, found = [], [([], [], []) for _ in range(places)]
            for row, text in enumerate(part.column("text")):
                total = 0
                for token, n in pre_tokens(text.as_py()).items() if text.is_valid and len(text.as_buffer()) else ():
                    pieces = known.get(token)
                    if pieces is None:
                        for values, value in zip(found[zlib.crc32(token.encode()) % places], (row, token, n)):
                            values.append(value)
                    else:
                        total += n * pieces
                sums.append(total)
            rows = [{"place": p, **_pack_tokens(*tokens)} for p, tokens in enumerate(found) if tokens[0]]
            texts = part.select(["doc_id", "n_bytes"]).append_column("n_tokens", pa.array(sums, pa.int64()))
            rows.append({"place": number % places, "docs": _stored(texts), "answers": len(rows)})
            yield pa.RecordBatch.from_pylist([{"group": group, **row} for row in rows], parts_schema)

    def join(table: pa.Table) -> pa.Table:
        """Pieces times frequency, summed per document; the pieces of each token are counted once."""
        rows, pieces, counter = table.to_pylist(), {}, PieceCounter(shared.value[0])
        for row in rows:
            if row["tokens"] is not None:
                names, token, owner, count = _unpack_tokens(row["tokens"], row["numbers"])
                fresh = [n for n in names if n not in pieces]
                for start in range(0, len(fresh), ENCODED_AT_ONCE):
                    some = fresh[start : start + ENCODED_AT_ONCE]
                    pieces.update(zip(some, counter.count(some)))
                sums = np.bincount(owner, np.array([pieces[n] for n in names])[token] * count).astype(np.uint64)
                row |= {"tokens": None, "numbers": pack_numbers(sums)}
        return pa.Table.from_pylist(rows, parts_schema)

    def add(table: pa.Table) -> pa.Table:
        texts = table.filter(pc.is_valid(table["docs"])).to_pylist()
        answers = [unpack_numbers(a, np.uint64) for a in table["numbers"].to_pylist() if a is not None]
        if [t["answers"] for t in texts] != [len(answers)]:
            raise RuntimeError("documents changed their order while they were counted")
        found = pa.ipc.open_stream(texts[0]["docs"]).read_all()
        total = found["n_tokens"].to_numpy().copy()
        for sums in answers:
            total[: len(sums)] += sums.astype(np.int64)
        return found.set_column(2, "n_tokens", pa.array(total))

    parts_schema = pa.schema(
        [("group", pa.string()), ("place", pa.int32()), ("tokens", pa.binary()), ("numbers", pa.binary()), ("docs", pa.binary()), ("answers", pa.int32())]
    )
    parts = "group string, place int, tokens binary, numbers binary, docs binary, answers int"
    texts = docs.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), "text")
    counted = texts.mapInArrow(split, parts).groupBy("place").applyInArrow(join, parts)
    kind = docs.schema["doc_id"].dataType.simpleString()
    totals = counted.groupBy("group").applyInArrow(add, f"doc_id {kind}, n_bytes long, n_tokens long")
    return totals.withColumn("over_limit", F.col("n_tokens") > max_tokens)
