"""Mine collocations: short phrases whose words occur together far more often than apart.

A phrase can only be frequent if all phrases inside it are, so two passes over the
texts count them, however many there are:

1. Hashes of all phrases are counted.  What remains of them is a bitmap of
   ``BITMAP_BITS``, whatever the input, that tells which phrases may be frequent.
2. Phrases that may be frequent, and whose parts all may be too, are the candidates.
   Every occurrence of a candidate is counted where it is read, and the counts of all
   tasks are summed.

Hashes only decide what is counted: two phrases with one hash cost an idle
candidate, never a wrong count.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import configure
from .common import pack_numbers, slices, unpack_numbers

MIN_COUNT = 10
MAX_WORDS = 3
TOP = 2_000
ABSORBED_PERCENT = 50

CODE_BITS = 36
BITMAP_BITS = 28
FLUSH_CODES = 4_000_000
RANGE_BYTES = 8_000_000

_BYTES = np.arange(256, dtype=np.uint8)
LOWER = np.where((_BYTES >= ord("A")) & (_BYTES <= ord("Z")), _BYTES + 32, _BYTES)
BLANK = np.isin(_BYTES, list(b" \t"))
BREAK = np.isin(_BYTES, list(b".,;:!?\n\x0b\x0c\r"))
_POWERS = np.cumprod(np.full(4_096, 0x9E3779B97F4A7C15, np.uint64))
_STEPS = np.array([0xD6E8FEB86659FD93, 0xA0761D6478BD642F, 0xE7037ED1A0B428DB], np.uint64)


class Words:
    """The lower-cased words of many texts in a row.

    ``row`` is the text of each word; words of one ``piece`` have no break between them.
    """

    def __init__(self, texts: pa.Array):
        ended = pc.binary_join_element_wise(texts.fill_null(""), "", "\n")
        _, offsets, data = ended.buffers()
        offsets = np.frombuffer(offsets, np.int32)[ended.offset : ended.offset + len(ended) + 1]
        data = np.frombuffer(data, np.uint8)[: offsets[-1]] if len(ended) else np.zeros(0, np.uint8)
        breaks = BREAK[data]
        inside = ~(breaks | BLANK[data])
        edges = np.flatnonzero(np.diff(inside, prepend=False, append=False))
        starts, self.lengths = edges[::2], edges[1::2] - edges[::2]
        self.row = np.searchsorted(offsets, starts, side="right") - 1
        self.piece = np.cumsum(breaks, dtype=np.int32)[starts]
        self.bytes = LOWER[data[inside]]
        self.offsets = np.concatenate([[0], np.cumsum(self.lengths)]).astype(np.int32)

    def __len__(self) -> int:
        return len(self.row)

    def strings(self) -> pa.Array:
        return pa.StringArray.from_buffers(len(self), pa.py_buffer(self.offsets), pa.py_buffer(self.bytes))

    def follows(self, k: int) -> np.ndarray:
        """Whether the ``k``-th word after each word is in the same piece."""
        same = np.zeros(len(self), bool)
        same[: max(len(self) - k, 0)] = self.piece[k:] == self.piece[: len(self) - k] if k < len(self) else False
        return same

    def codes(self, langs: list[str]) -> list[np.ndarray]:
        """Hashes of the phrases of one, two, ... words that start at each word, a language's own;
        only meaningful where the phrase lies in one piece."""
        if not len(self):
            return [np.zeros(0, np.uint64)] * MAX_WORDS
        place = np.arange(len(self.bytes)) - np.repeat(self.offsets[:-1], self.lengths)
        hashes = np.add.reduceat((self.bytes + np.uint64(1)) * _POWERS[place % len(_POWERS)], self.offsets[:-1])
        total = np.array([zlib.crc32(lang.encode()) for lang in langs], np.uint64)[self.row]
        codes = []
        for k in range(MAX_WORDS):
            total = (total ^ (total >> np.uint64(29))) * _STEPS[k]
            total[: len(self) - k] += hashes[k:]
            mixed = (total ^ (total >> np.uint64(32))) * _STEPS[0]
            codes.append(mixed >> np.uint64(64 - CODE_BITS))
        return codes


def _languages(part: pa.RecordBatch) -> list[str]:
    return part.column("lang").fill_null("und").to_pylist()


def _possible(docs: DataFrame, min_count: int) -> np.ndarray:
    """Bits, by the first ``BITMAP_BITS`` of a hash, of phrases that may occur ``min_count`` times."""
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    # about half a hash a byte; the hashes of one range are summed in one task
    range_bits = min(max(int(size // RANGE_BYTES).bit_length(), 4), 20)
    bounds = np.arange((1 << range_bits) + 1, dtype=np.uint64) << np.uint64(CODE_BITS - range_bits)

    def packed(codes: list[np.ndarray]) -> pa.RecordBatch:
        found, hits = np.unique(np.concatenate(codes), return_counts=True)
        cuts = np.searchsorted(found, bounds)
        ranges = np.flatnonzero(np.diff(cuts))
        steps = [pack_numbers(np.diff(found[cuts[r] : cuts[r + 1]], prepend=np.uint64(0))) for r in ranges]
        counts = [pack_numbers(hits[cuts[r] : cuts[r + 1]].astype(np.uint32)) for r in ranges]
        return pa.RecordBatch.from_pydict({"range": pa.array(ranges, pa.int32()), "codes": pa.array(steps, pa.binary()), "hits": pa.array(counts, pa.binary())})

    def hash_phrases(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []
        for part in slices(batches):
            words = Words(part.column("text"))
            held += [codes[words.follows(k)] for k, codes in enumerate(words.codes(_languages(part)))]
            if sum(map(len, held)) >= FLUSH_CODES:
                yield packed(held)
                held = []
        if held:
            yield packed(held)

    def frequent(key: tuple, table: pa.Table) -> pa.Table:
        codes = np.concatenate([np.cumsum(unpack_numbers(c, np.uint64), dtype=np.uint64) for c in table.column("codes").to_pylist()])
        hits = np.concatenate([unpack_numbers(c, np.uint32) for c in table.column("hits").to_pylist()])
        order = np.argsort(codes, kind="stable")
        firsts = np.flatnonzero(np.diff(codes[order], prepend=np.uint64(1 << CODE_BITS)))
        often = codes[order][firsts[np.add.reduceat(hits[order].astype(np.int64), firsts) >= min_count]]
        bits = np.zeros(1 << (BITMAP_BITS - range_bits), np.uint8)
        bits[(often >> np.uint64(CODE_BITS - BITMAP_BITS)) % np.uint64(len(bits))] = 1
        return pa.table({"range": pa.array([key[0].as_py()], pa.int32()), "bits": pa.array([np.packbits(bits).tobytes()], pa.binary())})

    hashed = docs.mapInArrow(hash_phrases, "range int, codes binary, hits binary")
    bitmap = np.zeros((1 << range_bits, 1 << (BITMAP_BITS - range_bits - 3)), np.uint8)
    for row in hashed.groupBy("range").applyInArrow(frequent, "range int, bits binary").collect():
        bitmap[row.range] = np.frombuffer(row.bits, np.uint8)
    return bitmap.ravel()


def count_phrases(docs: DataFrame, min_count: int = MIN_COUNT) -> DataFrame:
    """``lang, phrase, n`` of every phrase of one to three words that occurs ``min_count`` times,
    and of each language's empty phrase, which stands for all its words."""
    spark = configure(docs.sparkSession)
    texts = docs.select(F.col("lang").cast("string"), F.col("text").cast("string"))
    possible = spark.sparkContext.broadcast(_possible(texts, min_count))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            words, langs = Words(part.column("text")), pa.array(_languages(part), pa.string())
            strings = words.strings()
            yield _occurrences(pa.array([""] * len(words), pa.string()), langs, words.row)
            before = np.ones(len(words) + 1, bool)
            for k, codes in enumerate(words.codes(langs.to_pylist())):
                bit = codes >> np.uint64(CODE_BITS - BITMAP_BITS)
                known = (possible.value[bit >> np.uint64(3)] >> (np.uint8(7) - (bit & np.uint64(7)).astype(np.uint8))) & 1
                # both phrases that are one word shorter
                safe = words.follows(k) & (known == 1) & before[:-1] & before[1:]
                starts = np.flatnonzero(safe)
                parts = [strings.take(pa.array(starts + i)) for i in range(k + 1)]
                yield _occurrences(pc.binary_join_element_wise(*parts, " ") if k else parts[0], langs, words.row[starts])
                before = np.append(safe, False)

    counted = texts.mapInArrow(run, "named string, n long").groupBy("named").agg(F.sum("n").alias("n"))
    phrase, lang = F.substring_index("named", "\n", 1), F.expr("substr(named, instr(named, '\n') + 1)")
    frequent = counted.filter((F.col("n") >= min_count) | F.col("named").startswith("\n"))
    counts = frequent.select(lang.alias("lang"), phrase.alias("phrase"), "n").checkpoint()
    possible.unpersist()
    return counts


def _occurrences(phrases: pa.Array, langs: pa.Array, rows: np.ndarray) -> pa.RecordBatch:
    """``named, n``: how often each phrase occurs in each language, given the text of each occurrence."""
    # one column takes less room in the shuffle than two; phrases hold no line breaks
    named = pc.binary_join_element_wise(phrases, langs.take(pa.array(rows)), "\n")
    return pa.RecordBatch.from_arrays(named.value_counts().flatten(), ["named", "n"])


def mine_phrases(docs: DataFrame, min_count: int = MIN_COUNT, top: int = TOP) -> DataFrame:
    """``lang, rank, phrase, a, l, r, n, score`` of each language's ``top`` collocations.

    ``docs`` has ``text`` (null: empty) and ``lang`` (null: ``und``); repeated rows count each
    time.  A phrase of ``a`` occurrences, cut in two parts with ``l`` and ``r``, scores
    a * a / (l * r) in millionths, rounded down; the cut with the lowest score counts.  Phrases of which half or
    more lie inside one longer phrase are left out.  Equal scores rank by ``a``, then by phrase.
    """
    counts = count_phrases(docs, min_count)
    phrases = counts.filter("phrase like '% %'").select("lang", "phrase", F.col("n").alias("a"), F.split("phrase", " ").alias("words"))
    size = F.size("words")
    cuts = phrases.withColumn("k", F.explode(F.sequence(F.lit(1), size - 1))).select(
        "lang", "phrase", "a", "k", _words(F.lit(1), F.col("k")).alias("head"), _words(F.col("k") + 1, size - F.col("k")).alias("tail")
    )
    heads, tails = (counts.select("lang", F.col("phrase").alias(part), F.col("n").alias(n)) for part, n in (("head", "l"), ("tail", "r")))
    a, left, right = (F.col(c).cast("decimal(16,0)") for c in "alr")
    scored = cuts.join(heads, ["lang", "head"]).join(tails, ["lang", "tail"]).withColumns(
        {"gain": F.lit(1_000_000).cast("decimal(7,0)") * a * a, "chance": left * right}
    )
    cut = F.struct(F.expr("gain div chance").alias("score"), "k", "a", "l", "r")
    lowest = scored.groupBy("lang", "phrase").agg(F.min(cut).alias("cut"))
    inner = F.explode(F.array(_words(F.lit(1), size - 1), _words(F.lit(2), size - 1)))
    longest = phrases.filter(size > 2).select("lang", "a", inner.alias("phrase")).groupBy("lang", "phrase").agg(F.max("a").alias("inside"))
    absorbed = 100 * F.coalesce("inside", F.lit(0)) >= ABSORBED_PERCENT * F.col("cut.a")
    kept = lowest.join(longest, ["lang", "phrase"], "left").filter(~absorbed).select("lang", "phrase", "cut.*")
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = kept.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= top)
    totals = counts.filter("phrase = ''").select("lang", "n")
    return ranked.join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def _words(start: Column, length: Column) -> Column:
    """A part of the phrase."""
    return F.array_join(F.slice("words", start, length), " ")
