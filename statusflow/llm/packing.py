"""Pack tokenized documents into training sequences of a fixed length.

Each document takes an end-of-document id.  Whole windows are cut off long
documents; what is left goes, as it arrives, where it keeps the sum of squares
of the counts of partially filled windows smallest.  An array of counts by fill
level tracks those windows.  When a task ends, or ``MAX_OPEN`` windows are
open, the fullest open windows are filled up with pieces cut from the emptiest
ones, and the last rest is cut into powers of two, which need no padding.

Every id lies in exactly one piece.  A null text is empty: its document has the
end id alone.  Sequences are numbered by the input's partitions, and each task
holds a bounded number of open windows.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from ..session import configure
from .byte_bpe import byte_characters
from .common import slices
from .segments import SegmentMemo

LENGTH = 4_096
END_ID = 2
MAX_OPEN = 1_024

# Latin letters, perhaps with marks after them: always one pre-token each.
PLAIN_WORD = re.compile("([A-Za-z\\u00c0-\\u00d6\\u00d8-\\u00f6\\u00f8-\\u012f\\u0131-\\u024f]+)([.,;:!?]*)")

#: doc_id, start, ids as bytes, tokens of the document
Piece = tuple[object, int, bytes, int]


def _tokens(piece: Piece) -> int:
    return len(piece[2]) // 4


def _cut(piece: Piece, tokens: int) -> tuple[Piece, Piece]:
    doc, start, ids, total = piece
    return (doc, start, ids[: 4 * tokens], total), (doc, start + tokens, ids[4 * tokens :], total)


class Packer:
    """Places documents one by one; ``closed`` collects finished windows."""

    def __init__(self, length: int = LENGTH, max_open: int = MAX_OPEN):
        self.length, self.max_open = length, max_open
        self.counts = np.zeros(length + 1, np.int64)
        self.windows: dict[int, list[list[Piece]]] = {}
        self.closed: list[list[Piece]] = []

    def add(self, doc: object, ids: bytes) -> None:
        rest: Piece = (doc, 0, ids, len(ids) // 4)
        while _tokens(rest) >= self.length:
            window, rest = _cut(rest, self.length)
            self.closed.append([window])
        if size := _tokens(rest):
            self._place(rest, size)
            if self.counts.sum() > self.max_open:
                self._put(self._fill_up())

    def _place(self, piece: Piece, size: int) -> None:
        # moving a window from level h to h + size changes the sum of squares by
        # 2 * (counts[h + size] - counts[h] + 1); closing one by 1 - 2 * counts[h];
        # opening one by 2 * counts[size] + 1
        levels = np.flatnonzero(self.counts[: self.length - size + 1])
        change = 2 * (self.counts[levels + size] - self.counts[levels] + 1)
        change[levels + size == self.length] -= 1
        if len(levels) and change.min() <= 2 * self.counts[size] + 1:
            level = int(levels[len(levels) - 1 - change[::-1].argmin()])
            window = self.windows[level].pop()
            self.counts[level] -= 1
            self._put([*window, piece])
        else:
            self._put([piece])

    def _put(self, window: list[Piece]) -> None:
        fill = sum(map(_tokens, window))
        if fill == self.length:
            self.closed.append(window)
        elif fill:
            self.windows.setdefault(fill, []).append(window)
            self.counts[fill] += 1

    def _fill_up(self) -> list[Piece]:
        """Close all open windows but for one rest, cutting pieces of the emptiest to fill the fullest."""
        waiting = [w for fill in sorted(self.windows) for w in self.windows[fill]]
        self.windows, first = {}, 0
        self.counts[:] = 0
        spare: list[Piece] = []
        while first < len(waiting) or sum(map(_tokens, spare)) >= self.length:
            window = waiting.pop() if first < len(waiting) else []
            room = self.length - sum(map(_tokens, window))
            while room:
                if not spare and first == len(waiting):
                    return window
                if not spare:
                    spare, first = waiting[first], first + 1
                piece = spare.pop()
                if _tokens(piece) > room:
                    piece, rest = _cut(piece, room)
                    spare.append(rest)
                window.append(piece)
                room -= _tokens(piece)
            self.closed.append(window)
        return spare

    def finish(self) -> None:
        rest = self._fill_up()
        while left := sum(map(_tokens, rest)):
            window, room = [], 1 << (left.bit_length() - 1)
            while room:
                piece = rest.pop()
                if _tokens(piece) > room:
                    piece, more = _cut(piece, room)
                    rest.append(more)
                window.append(piece)
                room -= _tokens(piece)
            self.closed.append(window)

    def take(self) -> list[list[Piece]]:
        closed, self.closed = self.closed, []
        return closed


@lru_cache(maxsize=1)
def _word_memo(tokenizer_json: str) -> SegmentMemo:
    """Ids of words as bytes; stays in the worker process for its later tasks.

    The library's model encodes the parts of plain words directly; all other
    words go through the whole tokenizer.
    """
    tokenizer = Tokenizer.from_str(tokenizer_json)
    model, characters = tokenizer.model, byte_characters()
    packed = lambda ids: np.array(ids, "<u4").tobytes()

    @lru_cache(maxsize=100_000)
    def part(text: str) -> bytes:
        return packed([t.id for t in model.tokenize("".join([characters[b] for b in text.encode()]))])

    def encode(word: bytes) -> bytes:
        text = word.decode()
        if plain := PLAIN_WORD.fullmatch(text):
            return part(plain[1].lower()) + (part(plain[2]) if plain[2] else b"")
        return packed(tokenizer.encode(text, add_special_tokens=False).ids)

    return SegmentMemo(encode)


def pack_documents(docs: DataFrame, tokenizer_file: str, length: int = LENGTH, end_id: int = END_ID) -> DataFrame:
    """One row per piece: ``doc_id, start, length, ids_crc32, doc_tokens, sequence_id, offset``.

    ``start`` counts the document's ids before the piece, ``offset`` the
    sequence's.  Ids are those of the tokenizer file, without special tokens,
    and ``end_id``.  The tokenizer must ignore white space and case, and split
    words into letters and marks.
    """
    spark = configure(docs.sparkSession)
    with open(tokenizer_file, encoding="utf-8") as file:
        shared = spark.sparkContext.broadcast(file.read())
    kind = docs.schema["doc_id"].dataType.simpleString()
    names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        memo = _word_memo(shared.value)
        packer, end = Packer(length), np.array([end_id], "<u4").tobytes()
        sequence = TaskContext.get().partitionId() << 32
        doc_type = None

        def rows(closed: list[list[Piece]]) -> pa.RecordBatch:
            nonlocal sequence
            columns: list[list] = [[] for _ in names]
            for window in closed:
                offset = 0
                for piece in window:
                    doc, start, ids, total = piece
                    for column, value in zip(columns, (doc, start, len(ids) // 4, zlib.crc32(ids), total, sequence, offset)):
                        column.append(value)
                    offset += len(ids) // 4
                sequence += 1
            return pa.RecordBatch.from_arrays([pa.array(columns[0], doc_type), *[pa.array(c, pa.int64()) for c in columns[1:]]], names)

        for part in slices(batches):
            doc_type = part.schema.field("doc_id").type
            # bytes split at ASCII white space only
            texts = [(t or b"").split() for t in part.column("text").cast(pa.large_binary()).to_pylist()]
            for doc, text in zip(part.column("doc_id").to_pylist(), texts):
                packer.add(doc, b"".join(map(memo.__getitem__, text)) + end)
            yield rows(packer.take())
        packer.finish()
        if packer.closed:
            yield rows(packer.take())

    schema = f"doc_id {kind}, " + ", ".join(f"{n} long" for n in names[1:])
    return docs.select("doc_id", "text").mapInArrow(run, schema)
