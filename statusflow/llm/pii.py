"""Find and mask personal data with SQL expressions only.

Regular expressions propose spans, validators confirm them (Luhn for card
numbers, mod-97 for IBANs, number ranges for addresses), and words shortly
before a span (after the previous span of its kind) raise its score, and that of
every span that continues a list with it.  Spans of the base kinds are kept whenever their validator passes; the other kinds are
kept from ``MIN_SCORE`` upwards.

Patterns use possessive repeats and anchored starts, so that a text of any
length is read once per kind.  A null text counts as empty.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.plan_fence import fence
from .common import let

MARK, MARK_STAND_IN = "\ue000", "\ue001"
CONTEXT_CHARS = 40
MIN_SCORE = 0.7
# Text between two items of a list: no word of its own stands before the second one.
LIST_GAP = "(?:^|[,;)\\]\\n|/])\\s*(?:(?:and|or|und|oder|et|ou|y|o|e)\\b)?[^\\p{L}]*$"
BLOCK = 256


def _digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def passes_luhn(match: Column) -> Column:
    """Whether the digits of a card number satisfy the Luhn checksum."""
    digits = F.transform(F.split(F.reverse(_digits(match)), ""), lambda d: F.try_to_number(d, F.lit("9")).cast("int"))
    doubled = F.transform(digits, lambda d, i: F.when(i % 2 == 0, d).otherwise(2 * d - F.when(d > 4, 9).otherwise(0)))
    return F.aggregate(doubled, F.lit(0), lambda total, d: total + d) % 10 == 0


def passes_mod97(match: Column) -> Column:
    """Whether an IBAN satisfies its mod-97 checksum."""
    plain = F.replace(match, F.lit(" "), F.lit(""))
    turned = F.concat(F.substr(plain, F.lit(5)), F.left(plain, F.lit(4)))
    values = F.transform(F.split(turned, ""), lambda c: F.ascii(c) - F.when(c >= "A", 55).otherwise(48))
    rest = F.aggregate(values, F.lit(0), lambda acc, v: (acc * F.when(v > 9, 100).otherwise(10) + v) % 97)
    return rest == 1


# Countries by the length of their IBANs.
IBAN_COUNTRIES = {
    15: "NO",
    16: "BE",
    18: "DK|FI|FK|FO|GL|NL|SD",
    19: "MK|SI",
    20: "AT|BA|EE|KZ|LT|LU|MN|XK",
    21: "CH|HR|LI|LV",
    22: "BG|BH|CR|DE|GB|GE|IE|ME|RS|VA",
    23: "AE|GI|IL|IQ|OM|SO|TL",
    24: "AD|CZ|ES|MD|PK|RO|SA|SE|SK|TN|VG",
    25: "AO|CV|GW|LY|MZ|PT|ST",
    26: "DZ|IR|IS|TR",
    27: "BI|CF|CG|CM|DJ|FR|GA|GQ|GR|IT|KM|MC|MG|MR|SM|TD",
    28: "AL|AZ|BF|BJ|BY|CI|CY|DO|GT|HN|HU|LB|MA|ML|NE|NI|PL|SN|SV|TG",
    29: "BR|EG|PS|QA|UA",
    30: "JO|KW|MU|YE",
    31: "MT|SC",
    32: "LC",
    33: "RU",
}


def _iban_pattern() -> str:
    """IBANs end at their country's length, whatever letters or digits follow after a blank."""
    rest = "|".join(f"(?:{names})[0-9]{{2}}(?:\\x20?[A-Z0-9]){{{n - 4}}}+" for n, names in IBAN_COUNTRIES.items())
    return f"(?<![A-Za-z0-9])(?=[A-Z]{{2}}[0-9]{{2}})(?:{rest})(?![A-Za-z0-9])"


@dataclass(frozen=True)
class Kind:
    """One kind of personal data: what proposes it, what confirms it, which
    words before it support it, and the score without them."""

    name: str
    pattern: str
    confirms: Callable[[Column], Column]
    context: str
    score: float
    base: bool = True


ANY = lambda match: F.lit(True)
KINDS = (
    Kind(
        "email",
        "(?:\\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\\.[A-Za-z0-9-]++)++",
        ANY,
        "mail|contact|courriel|correo",
        0.9,
    ),
    Kind(
        "ip",
        "(?<![0-9])[0-9]++(?:\\.[0-9]++){3}+",
        lambda m: m.rlike("^(0*([0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])(\\.|$)){4}$"),
        "\\bip\\b|address|host|server",
        0.8,
    ),
    Kind(
        "card",
        "(?<![0-9])(?<![0-9][\\x20-])[0-9](?:[\\x20-]?[0-9]){12,18}+(?![\\x20-]?[0-9])",
        passes_luhn,
        "card|visa|karte|carte|tarjeta",
        0.8,
    ),
    Kind(
        "phone",
        "\\+[0-9][\\x20().0-9-]+[0-9]",
        lambda m: F.length(_digits(m)).between(9, 15),
        "phone|call|mobile|\\btel",
        0.8,
    ),
    Kind(
        "iban",
        _iban_pattern(),
        passes_mod97,
        "iban|account|konto|compte|cuenta",
        0.8,
        False,
    ),
    Kind(
        "ssn",
        "(?<![0-9-])(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}(?![0-9-])",
        ANY,
        "ssn|social security",
        0.5,
        False,
    ),
)


def _pieces(text: Column, kind: Kind) -> Column:
    """The text cut at the proposed spans: text before, span, text between, span, ..."""
    return F.split(F.regexp_replace(text, kind.pattern, f"{MARK}$0{MARK}"), MARK)


def _unmarked(text: Column) -> Column:
    """The text without the mark character, at unchanged positions."""
    return F.translate(F.coalesce(text, F.lit("")), MARK, MARK_STAND_IN)


def _support(parts: Column, kind: Kind) -> Column:
    """One letter per part: S at a span that context words support.

    A text with a letter per span is rewritten in one go: S where the words
    before the span support it, J where it continues a list.  Every run of J
    behind an S becomes S, so that a list of any length keeps its context.
    """

    def letter(before: Column) -> Column:
        return (
            F.when(F.lower(F.right(before, F.lit(CONTEXT_CHARS))).rlike(kind.context), "S")
            .when((F.length(before) <= CONTEXT_CHARS) & before.rlike(LIST_GAP), "J")
            .otherwise("N")
        )

    letters = F.transform(parts, lambda p, i: F.when(i % 2 == 0, letter(p)).otherwise(""))
    return F.split(F.regexp_replace(F.array_join(letters, ""), "S|(?!^)\\GJ", "S"), "")


def _score(kind: Kind, support: Column, i: Column) -> Column:
    """Score of the span at part ``i``."""
    supported = F.get(support, ((i - 1) / 2).cast("int")) == "S"
    return F.when(supported, min(1.0, kind.score + 0.2)).otherwise(kind.score)


def _accepted(kind: Kind, match: Column, support: Column, i: Column) -> Column:
    return kind.confirms(match) if kind.base else kind.confirms(match) & (_score(kind, support, i) >= MIN_SCORE)


def _starts(lengths: Column) -> Column:
    """Sum of the lengths before each element, by blocks so that long arrays stay cheap."""

    def total(values: Column) -> Column:
        return F.aggregate(values, F.lit(0), lambda acc, n: acc + n)

    def over(n: Column) -> Column:
        blocks = F.aggregate(
            F.sequence(F.lit(0), (F.size(n) / BLOCK).cast("int")),
            F.array(F.lit(0)),
            lambda acc, b: F.array_append(acc, F.element_at(acc, -1) + total(F.slice(n, b * BLOCK + 1, F.lit(BLOCK)))),
        )
        return let(
            blocks,
            lambda b: F.transform(
                n,
                lambda _, i: F.get(b, (i / BLOCK).cast("int")) + total(F.slice(n, i - i % BLOCK + 1, i % BLOCK)),
            ),
        )

    return let(lengths, over)


def _spans(text: Column, kind: Kind) -> Column:
    """Accepted spans of one kind: array of (kind, start, end, score), end exclusive."""

    def over(parts: Column) -> Column:
        found = let(
            F.struct(_starts(F.transform(parts, lambda p: F.length(p))).alias("starts"), _support(parts, kind).alias("support")),
            lambda at: F.transform(
                parts,
                lambda p, i: F.when(
                    (i % 2 == 1) & _accepted(kind, p, at["support"], i),
                    F.struct(
                        F.lit(kind.name).alias("kind"),
                        F.get(at["starts"], i).alias("start"),
                        (F.get(at["starts"], i) + F.length(p)).alias("end"),
                        _score(kind, at["support"], i).alias("score"),
                    ),
                ),
            ),
        )
        return F.when(F.size(parts) > 1, F.filter(found, lambda s: s.isNotNull()))

    return F.coalesce(let(_pieces(text, kind), over), F.array())


def find_spans(docs: DataFrame, kinds: tuple[Kind, ...] = KINDS) -> DataFrame:
    """``doc_id`` and one array of spans per kind, named after it; a row per input row.

    Positions count code points; the spans of a kind are in text order and do
    not overlap, those of different kinds may.
    """
    text = fence(docs.select("doc_id", _unmarked(F.col("text")).alias("text")), ["text"])
    return fence(
        text.select("doc_id", *[_spans(F.col("text"), kind).alias(kind.name) for kind in kinds]),
        [kind.name for kind in kinds],
    )


def listed(spans: Column) -> Column:
    """Spans as ``kind:start:end`` texts."""
    return F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"]))


def report_spans(docs: DataFrame) -> DataFrame:
    """Counts per base kind, a digest of the base spans and the list of all spans.

    One row per input row: ``doc_id, n_email, n_ip, n_card, n_phone,
    base_sha256, spans``.
    """
    base = [kind.name for kind in KINDS if kind.base]
    extra = [kind.name for kind in KINDS if not kind.base]
    return find_spans(docs).select(
        "doc_id",
        *[F.size(name).cast("long").alias(f"n_{name}") for name in base],
        F.sha2(F.array_join(F.concat(*[listed(F.col(n)) for n in base]), ","), 256).alias("base_sha256"),
        F.array_join(F.concat(*[listed(F.col(n)) for n in base + extra]), ",").alias("spans"),
    )


def _masked(text: Column, kind: Kind) -> Column:
    label = F.lit(f"[{kind.name.upper()}]")

    def over(parts: Column) -> Column:
        return let(
            F.array() if kind.base else _support(parts, kind),
            lambda support: F.transform(
                parts, lambda p, i: F.when((i % 2 == 1) & _accepted(kind, p, support, i), label).otherwise(p)
            ),
        )

    return F.array_join(let(_pieces(text, kind), over), "")


def mask_personal_data(text: Column, kinds: tuple[Kind, ...] = KINDS) -> Column:
    """The text with every accepted span replaced by its kind in brackets; null stays null."""
    text = F.translate(text, MARK, MARK_STAND_IN)
    for kind in kinds:
        text = _masked(text, kind)
    return text
