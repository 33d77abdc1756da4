"""Extract the main text of web pages with boosted trees over DOM nodes.

Every element of a page is described by its tag, its class and id words, its
depth and place among its siblings, and how much text, links and elements its
subtree holds.  Gradient-boosted trees estimate whether an element belongs to
the article, given that its parent does.  Decoding goes from the root down: an
element is kept only if all its ancestors are, so that no choice contradicts
another one.

Pages come without labels.  The trees are fitted on layouts with known answers
(``layouts``): paragraphs from a bounded sample of the pages set among menus,
headers, sidebars, notices, adverts, forms, footers and comments.

Text is taken from whole pages.  Character references are decoded, white space
inside a block becomes one space, and blocks are joined by line breaks.  A null
page is empty, and so is the text of a page without an article.
"""

from __future__ import annotations

import functools
import random
import re
from collections.abc import Iterator
from html import escape
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import configure
from .boosting import BoostedTrees
from .common import bounded_sample, slices

SAMPLE_PAGES = 300
TRAINING_PAGES = 1_500

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
HIDDEN = frozenset("head script style noscript template title iframe object svg math canvas audio video".split())
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small "
    "span strike strong sub sup time tt u var wbr".split()
)
CONTROLS = frozenset("form button select textarea input option fieldset datalist dialog".split())
BOILERPLATE_TAGS = frozenset("nav footer aside menu".split())
CONTENT_TAGS = frozenset("article main section".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
LIST_TAGS = frozenset("ul ol li dl dt dd".split())
# What an opening tag closes if it is still open.
CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
SCOPES = frozenset("ul ol dl table tr td th div article section main aside nav header footer body form blockquote select".split())

# Words in class, id and role attributes, by what they usually mark.
TOKEN_GROUPS = (
    frozenset("nav navbar navigation menu breadcrumb breadcrumbs pagination pager toc tabs".split()),
    frozenset("header masthead topbar logo branding footer foot copyright colophon bottom".split()),
    frozenset("sidebar side aside widget related recommended trending rail share social tags".split()),
    frozenset("cookie cookies consent notice banner alert popup modal overlay gdpr toast".split()),
    frozenset("ad ads advert advertisement adverts sponsor sponsored promo promotion adsbygoogle dfp".split()),
    frozenset("form login signup subscribe newsletter search register contact".split()),
    frozenset("comment comments reply replies disqus respond discussion reader".split()),
    frozenset("article content main post entry story text body page".split()),
)

# Words that class names join to those above.
LAYOUT_WORDS = frozenset(
    "area bar block box center col column container group head home inner item left list new outer panel right row section site "
    "slot sub title top unit user view wrap wrapper zone".split()
)
KNOWN_WORDS = LAYOUT_WORDS.union(*TOKEN_GROUPS)
LONGEST_WORD = max(map(len, KNOWN_WORDS))
# A known word of this length counts at the start or end of any other.
TELLING_LETTERS = 6


def parts_of(word: str) -> list[str]:
    """The known words that a class name is made of: ``ad`` and ``box`` for ``adbox``."""
    best: list[list[str] | None] = [[]] + [None] * len(word)
    for end in range(1, len(word) + 1):
        for start in range(max(0, end - LONGEST_WORD), end):
            part = word[start:end]
            if best[start] is not None and part in KNOWN_WORDS and (best[end] is None or len(best[start]) + 1 < len(best[end])):
                best[end] = [*best[start], part]
    if best[-1] is None and word.endswith("s"):
        return parts_of(word[:-1])
    return best[-1] or [k for k in KNOWN_WORDS if len(k) >= TELLING_LETTERS and (word.startswith(k) or word.endswith(k))]


@functools.lru_cache(10_000)
def token_groups(names: str) -> tuple[bool, ...]:
    """For each of ``TOKEN_GROUPS``, whether the names hold one of its words."""
    words = re.split(r"[^a-z]+", re.sub(r"([a-z])([A-Z])", r"\1 \2", names).lower())
    parts = {part for word in words if word for part in parts_of(word)}
    return tuple(not group.isdisjoint(parts) for group in TOKEN_GROUPS)


class Node:
    __slots__ = ("tag", "parent", "depth", "place", "children", "tokens", "parts", "text", "links", "elements")

    def __init__(self, tag: str, parent: Node | None, tokens: str = ""):
        self.tag, self.parent, self.tokens = tag, parent, tokens
        self.depth = parent.depth + 1 if parent else 0
        self.place = sum(isinstance(p, Node) for p in parent.parts) if parent and len(parent.parts) < 64 else 64 * bool(parent)
        self.parts: list = []
        self.children = self.text = self.links = self.elements = 0


class Page(HTMLParser):
    """The elements of a page in document order, with what their subtrees hold."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.nodes = [Node("", None)]
        self.open = self.nodes[0]
        self.feed(html)
        self.close()
        for node in reversed(self.nodes):
            node.text += sum(len(p) for p in node.parts if isinstance(p, str))
            if node.tag == "a":
                node.links = node.text
            if node.parent:
                up = node.parent
                up.children += 1
                up.elements += node.elements + 1
                if node.tag not in HIDDEN:
                    up.text += node.text
                    up.links += node.links

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag not in INLINE:
            self._close({"p"} | CLOSES.get(tag, set()))
        words = " ".join(v for k, v in attrs if k in ("class", "id", "role") and v)
        node = Node(tag, self.open, words)
        self.open.parts.append(node)
        self.nodes.append(node)
        if tag not in VOID:
            self.open = node

    def handle_startendtag(self, tag: str, attrs: list) -> None:
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        node = self.open
        while node.parent and node.tag != tag:
            node = node.parent
        if node.parent:
            self.open = node.parent

    def handle_data(self, data: str) -> None:
        self.open.parts.append(data)

    def _close(self, tags: set[str]) -> None:
        """Close the nearest open element of ``tags`` within the current scope."""
        node = self.open
        while node.parent:
            if node.tag in tags:
                self.open = node.parent
                node = node.parent
                continue
            if node.tag in SCOPES:
                return
            node = node.parent


def features(page: Page) -> np.ndarray:
    """One row per element."""
    total = max(page.nodes[0].text, 1)
    rows = []
    for n in page.nodes:
        up = n.parent or n
        rows.append(
            [
                n.tag in BOILERPLATE_TAGS,
                n.tag == "header",
                n.tag in CONTROLS,
                n.tag in CONTENT_TAGS,
                n.tag in HEADINGS,
                n.tag == "p",
                n.tag in LIST_TAGS,
                n.tag in INLINE,
                up.tag in CONTENT_TAGS,
                *token_groups(n.tokens),
                min(n.depth, 30),
                n.place,
                min(up.children, 64),
                np.log1p(n.text),
                n.text / total,
                n.links / max(n.text, 1),
                np.log1p(n.elements),
                n.text / (n.elements + 1),
            ]
        )
    return np.array(rows, np.float32)


def kept_nodes(page: Page, wanted: np.ndarray) -> set[int]:
    """Identities of the elements that are wanted and whose ancestors all are."""
    kept = {id(page.nodes[0])}
    for node, want in zip(page.nodes[1:], wanted[1:]):
        if id(node.parent) in kept and node.tag not in HIDDEN and (want or node.tag in ("html", "body")):
            kept.add(id(node))
    return kept


def text_of(page: Page, kept: set[int]) -> str:
    """The text of the kept elements: blocks in page order, one a line."""
    blocks: list[str] = []
    run: list[str] = []

    def end_block() -> None:
        if text := " ".join("".join(run).split()):
            blocks.append(text)
        run.clear()

    stack: list = [iter(page.nodes[0].parts)]
    nodes = [page.nodes[0]]
    while stack:
        part = next(stack[-1], None)
        if part is None:
            stack.pop()
            if nodes.pop().tag not in INLINE:
                end_block()
        elif isinstance(part, str):
            run.append(part)
        elif part.tag == "br":
            run.append(" ")
        elif id(part) in kept:
            if part.tag not in INLINE:
                end_block()
            stack.append(iter(part.parts))
            nodes.append(part)
    return "\n".join(blocks)


def layouts(paragraphs: list[str], pages: int = TRAINING_PAGES, seed: int = 9) -> Iterator[str]:
    """Made-up pages around ``paragraphs``; elements outside the article carry ``data-out``."""
    rng = random.Random(seed)
    some = lambda low, high: [rng.choice(paragraphs) for _ in range(rng.randint(low, high))]
    short = lambda: " ".join(rng.choice(paragraphs).split()[: rng.randint(1, 6)])
    ps = lambda texts: "".join(f"<p>{escape(t)}</p>" for t in texts)
    links = lambda: "<ul>" + "".join(f"<li><a href='#'>{escape(short())}</a></li>" for _ in range(rng.randint(2, 9))) + "</ul>"
    form = lambda: f"<label>{escape(short())}</label><input><button>{escape(short())}</button>"
    layout_words, content_words = sorted(LAYOUT_WORDS), sorted(TOKEN_GROUPS[7])
    outside = (
        (("nav", "menu"), 0, links),
        (("header",), 1, lambda: rng.choice([links, lambda: f"<h1>{escape(short())}</h1>", lambda: escape(short())])()),
        (("footer",), 1, lambda: rng.choice([links, lambda: ps(some(1, 2)), lambda: escape(" ".join(some(1, 1)))])()),
        (("aside",), 2, lambda: rng.choice([links, lambda: ps(some(1, 4)), lambda: f"<h3>{escape(short())}</h3>" + links()])()),
        ((), 3, lambda: rng.choice([lambda: ps(some(1, 2)), lambda: escape(short()) + " <button>OK</button>"])()),
        ((), 4, lambda: rng.choice([lambda: ps(some(1, 2)), lambda: escape(" ".join(some(1, 1))), links])()),
        (("form",), 5, form),
        ((), 6, lambda: "".join(f"<div class='{rng.choice(['comment', 'reply', 'item'])}'>{ps(some(1, 2))}</div>" for _ in range(rng.randint(1, 6)))),
    )

    def named(group: int, others: list[str]) -> str:
        """A class name with a word of the group, alone or joined to another."""
        word, other, joint = rng.choice(sorted(TOKEN_GROUPS[group])), rng.choice(others), rng.choice(["-", "_", ""])
        return rng.choice([word, word, f"c1 {word}", word + joint + other, other + joint + word])

    def extra() -> str:
        tags, group, body = rng.choice(outside)
        mark = f" {rng.choice(['class', 'id'])}='{named(group, [*layout_words, *content_words])}'"
        if tags and rng.random() < 0.6:
            return f"<{(tag := rng.choice(tags))} data-out{rng.choice(['', mark])}>{body()}</{tag}>"
        return f"<{(tag := rng.choice(['div', 'div', 'section']))} data-out{mark}>{body()}</{tag}>"

    def article() -> str:
        texts = some(1, 9) if rng.random() < 0.7 else [short() for _ in range(rng.randint(1, 3))]
        blocks = [rng.choice(["<p>{}</p>"] * 6 + ["<p><b>{}<br>", "<blockquote>{}</blockquote>", "<ul><li>{}</li></ul>", "<h2>{}</h2>", "<div>{}</div>", "<p><a href='#'>{}</a></p>"]).format(escape(t)) for t in texts]
        if rng.random() < 0.25:
            blocks.insert(rng.randint(0, len(blocks)), extra())
        return f"<h1>{escape(short())}</h1>" + "".join(blocks)

    for _ in range(pages):
        word = named(7, [*layout_words, *content_words])
        tag, mark = rng.choice([("article", ""), ("article", ""), ("main", ""), ("div", f" class='{word}'"), ("div", f" id='{word}'"), ("section", f" class='{word}'")])
        before, after = ("".join(extra() for _ in range(rng.randint(0, 4))) for _ in range(2))
        page = f"{before}<{tag}{mark}>{article()}</{tag}>{after}"
        wrapped = rng.choice(["{}", "<div>{}</div>", "<div class='wrapper'><div>{}</div></div>", "<main>{}</main>"]).format(page)
        yield f"<html><body>{wrapped}</body></html>"


class _Marked(Page):
    """A page that knows which of its elements carry ``data-out``."""

    def __init__(self, html: str):
        self.outside: set[int] = set()
        super().__init__(html)

    def handle_starttag(self, tag: str, attrs: list) -> None:
        super().handle_starttag(tag, attrs)
        if any(k == "data-out" for k, _ in attrs):
            self.outside.add(id(self.nodes[-1]))


def fit(pages: DataFrame) -> BoostedTrees:
    """Trees fitted on layouts with paragraphs from about ``SAMPLE_PAGES`` of ``pages (html)``."""
    configure(pages.sparkSession)
    found = F.explode(F.slice(F.regexp_extract_all("html", F.lit("<p>([^<>]{3,2000})</p>"), 1), 1, 5))
    rows = bounded_sample(pages.select("html"), SAMPLE_PAGES).select(found.alias("p")).collect()
    paragraphs = [r.p for r in rows] or ["Some words of text.", "More of them, in a longer sentence."]
    x, y = [], []
    for html in layouts(paragraphs):
        page = _Marked(html)
        inside = np.array([id(n) not in page.outside for n in page.nodes])
        asked = kept_nodes(page, inside)
        rows = [i for i, n in enumerate(page.nodes[1:], 1) if id(n.parent) in asked and n.tag not in ("html", "body")]
        x.append(features(page)[rows])
        y.append(inside[rows])
    return BoostedTrees().fit(np.concatenate(x), np.concatenate(y).astype(float))


def extract(htmls: list[str | None], model: BoostedTrees) -> list[str]:
    """The main text of each page."""
    pages = [Page(html or "") for html in htmls]
    rows = [features(page) for page in pages]
    wanted = np.split(model.predict(np.concatenate(rows)) >= 0.5, np.cumsum([len(r) for r in rows])[:-1])
    return [text_of(page, kept_nodes(page, want)) for page, want in zip(pages, wanted)]


def extract_texts(pages: DataFrame, model: BoostedTrees) -> DataFrame:
    """``page_id, url, text, n_chars`` for every row of ``pages (page_id, url, html)``."""
    shared = configure(pages.sparkSession).sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, 2_000_000):
            texts = extract(part.column("html").to_pylist(), shared.value)
            yield pa.RecordBatch.from_arrays([part.column("page_id"), part.column("url"), pa.array(texts, pa.string())], ["page_id", "url", "text"])

    kind = pages.schema["page_id"].dataType.simpleString()
    texts = pages.select("page_id", "url", "html").mapInArrow(run, f"page_id {kind}, url string, text string")
    return texts.withColumn("n_chars", F.length("text").cast("long"))
