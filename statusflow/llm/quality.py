"""Quality rules for documents as a short-circuit cascade of SQL expressions.

A rule rejects a document by a condition over text measures.  The cascade
times every rule on a bounded sample, counts what it rejects there, and
evaluates the rules in order of rejections per unit of cost; a document stops
at the first rule that rejects it.  The order never changes a verdict, only
how much work it takes.

A null text has no words.  Words are maximal runs of characters other than
blanks, tabs and line breaks.
"""

from __future__ import annotations

import time
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.plan_fence import fence
from ..session import configure
from .common import bounded_sample, let

SPACES = " \t\n\u000b\f\r"
SYMBOLS = "#*$%&|<>"
WINDOW = 8
SAMPLE_ROWS = 1_000


def words(text: Column) -> Column:
    """The words of a text in order."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), "[\\x20\\x09-\\x0D]+"), "")


def _without(text: Column, characters: str) -> Column:
    return F.length(F.translate(text, characters, ""))


def repeated_words(tokens: Column, window: int = WINDOW) -> Column:
    """Number of words inside windows of ``window`` words that occur twice or more.

    Windows are compared by 64-bit hashes.  Only texts with a repeated window
    sort them: equal hashes then stand side by side, and the covered words are
    the union of their positions.
    """

    def covered(hashes: Column) -> Column:
        ordered = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        repeated = let(
            ordered,
            lambda s: F.filter(
                F.transform(
                    s,
                    lambda x, k: F.when(
                        F.coalesce(F.get(s, k - 1)["h"] == x["h"], F.lit(False))
                        | F.coalesce(F.get(s, k + 1)["h"] == x["h"], F.lit(False)),
                        x["i"],
                    ),
                ),
                lambda i: i.isNotNull(),
            ),
        )
        return let(
            F.sort_array(repeated),
            lambda p: F.aggregate(
                F.transform(p, lambda x, k: F.least(F.lit(window), F.coalesce(F.get(p, k + 1) - x, F.lit(window)))),
                F.lit(0).cast("long"),
                lambda total, n: total + n,
            ),
        )

    def over(w: Column) -> Column:
        hashes = F.transform(
            F.sequence(F.lit(0), F.size(w) - window),
            lambda i: F.xxhash64(*[F.get(w, i + k) for k in range(window)]),
        )
        repeats = let(hashes, lambda h: F.when(F.size(F.array_distinct(h)) < F.size(h), covered(h)).otherwise(0))
        return F.when(F.size(w) > window, repeats).otherwise(0)

    return let(tokens, over).cast("long")


def echoed_words(tokens: Column) -> Column:
    """Number of words equal to the word before them."""
    return let(tokens, lambda w: F.size(F.filter(w, lambda x, i: (i > 0) & (x == F.get(w, i - 1))))).cast("long")


def measures(text: Column) -> dict[str, Column]:
    """Every text measure as an expression of its own."""
    text = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: _without(line, SPACES) > 0)
    return {
        "n_words": F.size(words(text)).cast("long"),
        "word_chars": _without(text, SPACES).cast("long"),
        "n_symbols": (F.length(text) - _without(text, SYMBOLS)).cast("long"),
        "n_lines": F.size(lines).cast("long"),
        "n_dup_lines": let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long"),
        "n_repeat_words": repeated_words(words(text)),
        "n_echoed_words": echoed_words(words(text)),
        "n_letters": F.length(F.regexp_replace(text, "\\P{L}+", "")).cast("long"),
        "n_capitals": F.length(F.regexp_replace(text, "\\P{Lu}+", "")).cast("long"),
    }


@dataclass(frozen=True)
class Rule:
    """``rejects`` turns a dictionary of measures into the rejecting condition."""

    name: str
    rejects: Callable[[dict[str, Column]], Column]


BASE_RULES = (
    Rule("few_words", lambda m: m["n_words"] < 20),
    Rule("repeated_passages", lambda m: 100 * m["n_repeat_words"] > 30 * m["n_words"]),
)
STYLE_RULES = (
    Rule("symbols", lambda m: 5 * m["n_symbols"] > m["n_words"]),
    Rule("word_length", lambda m: (m["word_chars"] < 2 * m["n_words"]) | (m["word_chars"] > 20 * m["n_words"])),
    Rule("duplicate_lines", lambda m: 2 * m["n_dup_lines"] > m["n_lines"]),
    Rule("echoed_words", lambda m: 5 * m["n_echoed_words"] > m["n_words"]),
    Rule("few_letters", lambda m: 2 * m["n_letters"] < m["word_chars"]),
    Rule("capitals", lambda m: 2 * m["n_capitals"] > m["n_letters"]),
)


def order_rules(docs: DataFrame, rules: tuple[Rule, ...], sample_rows: int = SAMPLE_ROWS) -> list[Rule]:
    """``rules`` ordered by rejections per second, as measured on about
    ``sample_rows`` random documents."""
    configure(docs.sparkSession)
    sample = bounded_sample(docs.select("text"), sample_rows).checkpoint()
    inline = measures(F.col("text"))

    def timed(condition: Column) -> tuple[float, int]:
        started = time.perf_counter()
        rejected = sample.select(F.count_if(condition)).first()[0]
        return time.perf_counter() - started, rejected

    timed(F.col("text").isNull())
    idle, _ = timed(F.col("text").isNull())
    gain = {}
    for rule in rules:
        seconds, rejected = timed(rule.rejects(inline))
        gain[rule.name] = rejected / max(seconds - idle, 0.001)
    return sorted(rules, key=lambda rule: -gain[rule.name])


def passes(rules: list[Rule], values: dict[str, Column]) -> Column:
    """True where no rule rejects; later rules are not evaluated after a rejection."""
    verdict = F.lit(True)
    for rule in reversed(rules):
        verdict = F.when(rule.rejects(values), False).otherwise(verdict)
    return verdict


def keep_good_documents(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` (any columns, ``text`` among them) that pass every rule."""
    rules = order_rules(docs, BASE_RULES + STYLE_RULES)
    return docs.filter(passes(rules, measures(F.col("text"))))


def rate_documents(docs: DataFrame) -> DataFrame:
    """Base measures and the verdict for every document.

    One row per input row: ``doc_id, n_words, word_chars, n_symbols,
    n_dup_lines, n_repeat_words, base_failed, kept``.  Documents that fail a
    base rule skip the style rules.
    """
    rules = order_rules(docs, STYLE_RULES)
    base = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    inline = measures(F.col("text"))
    rated = fence(docs.select("doc_id", "text", *[inline[name].alias(name) for name in base]), base)
    values = inline | {name: F.col(name) for name in base}
    failed = BASE_RULES[0].rejects(values) | BASE_RULES[1].rejects(values)
    return rated.select(
        "doc_id", *base, failed.alias("base_failed"), F.when(failed, False).otherwise(passes(rules, values)).alias("kept")
    )
