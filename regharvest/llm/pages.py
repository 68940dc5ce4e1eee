"""Extract the main text of web pages with a graphical model over the page's tree.

Every element is either main text or something else. Its tag, names and text speak for one or the other, and elements tend to be what
their parent is. Messages that pass up and down the tree (sum-product) combine both into each element's probability.
"""

from __future__ import annotations

import math
import random
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from html import unescape

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Odds that text right in a page's body, outside any other element, is main text.
TOP_ODDS = 0.3

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
RAW = frozenset("script style template textarea iframe noframes xmp".split())
INLINE = frozenset("a abbr b bdi bdo br cite code data dfn em font i img kbd label mark q s samp small span strong strike sub sup time tt u var wbr".split())
#: Open elements that a start tag closes, up to the nearest of the second group.
CLOSED_BY = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "tr": ({"tr"}, {"table"}),
    "td": ({"td", "th"}, {"tr", "table"}),
    "th": ({"td", "th"}, {"tr", "table"}),
    "option": ({"option"}, {"select"}),
}
_NOT_IN_P = frozenset(
    "address article aside blockquote details div dl fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 header hr main menu nav ol p pre section table ul".split()
)

_TOKEN = re.compile(
    r"""<!--.*?(?:-->|\Z) | <[!?][^>]*+(?:>|\Z) | </(?P<end>[a-zA-Z][^\s/>]*+)[^>]*+(?:>|\Z)
      | <(?P<tag>[a-zA-Z][^\s/>]*+)(?P<attributes>(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+'|[^\s>]*+))*+)(?:>|\Z)""",
    re.S | re.X,
)
_NAMES = re.compile(r"""(?:^|\s)(class|id|role|data-main)\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|([^\s>]*+))""", re.I)
_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


@dataclass
class Page:
    """Elements in page order: ``parent`` (-1 at the top), ``names`` (tag and name parts), lengths of own text and of link text in it; and the text in ``pieces``."""

    parent: list[int] = field(default_factory=list)
    names: list[tuple[str, ...]] = field(default_factory=list)
    length: list[int] = field(default_factory=list)
    linked: list[int] = field(default_factory=list)
    main: list[bool] = field(default_factory=list)
    pieces: list[tuple[int, int, str]] = field(default_factory=list)


def parse(html: str) -> Page:
    """Read a page leniently: end tags may be missing or stray, and a page may end anywhere. Inline elements belong to the element around them,
    and what stands in none to the body, which is the first element of every page."""
    page = Page([-1], [("body",)], [0], [0], [False])
    stack: list[tuple[str, int, bool]] = [("", 0, False)]  # tag, element, marked as main text
    places: dict[str, list[int]] = {}  # where each tag's open elements stand in the stack
    blocks = [0]  # where those that aren't inline do
    block = links = 0
    at, size = 0, len(html)

    def add(text: str) -> None:
        element = stack[-1][1]
        if text:
            text = unescape(text)
            page.pieces.append((element, block, text))
            page.length[element] += len(text)
            page.linked[element] += len(text) if links else 0

    def close(to: int) -> None:
        nonlocal block, links
        for tag, _, _ in reversed(stack[to:]):
            places[tag].pop()
            if tag not in INLINE:
                block += 1
                blocks.pop()
            links -= tag == "a"
        del stack[to:]

    def last(tags: Iterable[str]) -> int:
        return max((places[t][-1] for t in tags if places.get(t)), default=0)

    while at < size:
        found = _TOKEN.search(html, at)
        add(html[at : found.start()] if found else html[at:])
        if not found:
            break
        at = found.end()
        if end := found["end"]:
            i = last([end.lower()])
            if i and (i > blocks[-1] or end.lower() not in INLINE):  # an inline end tag doesn't close blocks
                close(i)
            continue
        if not (tag := found["tag"]):
            continue
        tag = tag.lower()
        closes, within = ({"p"}, {"td", "th", "table"}) if tag in _NOT_IN_P else CLOSED_BY.get(tag, ((), ()))
        if closes and (i := last(closes)) > last(within):
            close(i)
        names, main = [tag], stack[-1][2]
        for name, *value in _NAMES.findall(found["attributes"]) if "=" in found["attributes"] else ():
            if name.lower() == "data-main":
                main = "".join(value) == "1"
            else:
                names += [f".{part.lower()}" for part in _PART.findall("".join(value))]
        block += tag not in INLINE
        if tag == "br":
            add(" ")
        if tag in VOID:
            continue
        if tag in ("html", "body"):
            page.names[0] += tuple(names[1:])
            page.main[0] = main
            stack[0] = ("", 0, main)
            continue
        element = stack[-1][1]
        if tag not in INLINE:
            page.parent.append(element)
            page.names.append(tuple(names))
            page.length.append(0)
            page.linked.append(0)
            page.main.append(main)
            element = len(page.parent) - 1
            blocks.append(len(stack))
        links += tag == "a"
        places.setdefault(tag, []).append(len(stack))
        stack.append((tag, element, main))
        if tag in RAW:
            stop = re.compile(rf"</{tag}\b[^>]*+(?:>|\Z)", re.I).search(html, at)
            at = stop.end() if stop else size
            close(len(stack) - 1)
    return page


def element_features(names: tuple[str, ...], length: int, linked: int) -> list[str]:
    """What speaks for or against main text in an element itself."""
    steps = f"length {min(length, 2000).bit_length() // 2}"
    return [*names, steps, f"links {4 * linked // length if length else -1}"]


def sum_product(own: list[float], parent: list[int], below: list[list[float]]) -> list[float]:
    """Odds of main text for every element of a tree, or of several, from the elements' own odds.

    ``below[p][c]``: how often a child is c (1: main text) under a parent that is p. Messages go up first, each combining what an element's
    subtree says, and then down with what all the rest says. Parents come before their children.
    """
    (other, enter), (leave, stay) = below
    low, high = 1e-30, 1e30
    odds, up = list(own), [1.0] * len(own)
    for i in range(len(own) - 1, -1, -1):
        x = odds[i]
        up[i] = (leave + stay * x) / (other + enter * x)
        if (p := parent[i]) >= 0:
            odds[p] = min(max(odds[p] * up[i], low), high)
    for i, p in enumerate(parent):
        above = min(max(odds[p] / up[i], low), high) if p >= 0 else TOP_ODDS
        odds[i] = min(max(odds[i] * (enter + stay * above) / (other + leave * above), low), high)
    return odds


@dataclass
class Model:
    """``weights``: log-odds that a feature adds to an element; ``below``: see ``sum_product``."""

    weights: dict[str, float]
    below: list[list[float]]

    def marginals(self, page: Page) -> list[float]:
        """Odds of main text for each element, given the whole page."""
        weight = self.weights.get
        own = [
            math.exp(min(max(sum(weight(f, 0.0) for f in element_features(*x)), -60), 60))
            for x in zip(page.names, page.length, page.linked, strict=True)
        ]
        return sum_product(own, page.parent, self.below)


def train(pages: Iterable[str], passes: int = 150) -> Model:
    """Learn from labelled pages: ``data-main="1"`` marks an element as main text with all it holds, ``"0"`` the opposite.

    The weights maximise the likelihood of the labels given whole pages: in every pass, a feature's weight grows by how much more
    often it stands at main text than the marginals expect.
    """
    counts = np.ones((2, 2))
    rows, columns, labels, parents, known = [], [], [], [], {}
    for page in map(parse, pages):
        first = len(labels)
        for i, parent in enumerate(page.parent):
            parents.append(parent + first if parent >= 0 else -1)
            if parent >= 0:
                counts[int(page.main[parent]), int(page.main[i])] += 1
            for name in element_features(page.names[i], page.length[i], page.linked[i]):
                rows.append(len(labels))
                columns.append(known.setdefault(name, len(known)))
            labels.append(page.main[i])
    row, column, label = np.array(rows, np.int64), np.array(columns, np.int64), np.array(labels, float)
    below = (counts / counts.sum(1, keepdims=True)).tolist()
    weights, mean, square = np.zeros((3, len(known)))
    for t in range(1, passes + 1):
        own = np.exp(np.clip(np.bincount(row, weights[column], len(label)), -60, 60))
        odds = np.array(sum_product(own.tolist(), parents, below))
        slope = np.bincount(column, (odds / (1 + odds) - label)[row], len(known)) / max(1, len(label)) + 1e-5 * weights
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
        weights -= 0.15 * (mean / (1 - 0.9**t)) / (np.sqrt(square / (1 - 0.99**t)) + 1e-7)
    return Model(dict(zip(known, weights.tolist(), strict=True)), below)


#: Elements around main text, named and unnamed, and those around anything else, by what they hold.
MAIN_PARTS = ("article", "main", *(f'div class="{c}"' for c in ("content", "post-content", "entry-content", "article-body", "story text", "main-text", "body-copy", "post")), 'section id="article"')
PLAIN_PARTS = ("div", "section", "center", "td")
OTHER_PARTS = {
    "links": ("nav", "menu", 'ul class="menu"', 'div class="breadcrumbs"', 'div id="navigation"', 'div class="related-links"', 'div class="share social"', 'div class="tags"', 'div class="pagination pager"', 'div role="navigation"'),
    "words": (
        "header", "footer", "aside", 'div class="ad"', 'div class="ads banner"', 'div class="advert"', 'div class="advertisement"', 'div class="sponsored promo"', 'div id="sidebar"', 'div class="side-bar widget"',
        'div class="cookie-notice"', 'div class="notice"', 'div class="alert warning"', 'div class="consent popup modal"', 'div class="site-header"', 'div class="page-footer copyright"', 'div role="banner"', 'div class="disclaimer"',
        'section class="comments"', 'div id="comments"', 'ol class="comment-list"', 'div class="comment reply"', 'div class="reader-comments responses"', 'div class="discussion"',
    ),
    "fields": ("form", 'form class="search"', 'div class="newsletter subscribe"', 'form class="login"', 'div class="search-form"'),
}


def labelled_pages(n: int = 400, seed: int = 1) -> Iterator[str]:
    """Made-up pages in many common layouts, labelled for ``train``."""
    rng = random.Random(seed)
    prose = lambda low, high: " ".join("".join(rng.choices("etaoinshrdlu", k=rng.randrange(1, 10))) for _ in range(rng.randrange(low, high)))

    def other() -> str:
        kind = rng.choice([*OTHER_PARTS, "words"])
        part = rng.choice(OTHER_PARTS[kind])
        if kind == "links":
            inner = "".join(f'<li><a href="/x">{prose(1, 4)}</a></li>' for _ in range(rng.randrange(2, 9)))
            if rng.random() < 0.2:
                part, inner = rng.choice([part, "div", "p", "td"]), " | ".join(f'<a href="/x">{prose(1, 4)}</a>' for _ in range(rng.randrange(2, 9)))
        elif kind == "fields":
            inner = f"<label>{prose(1, 4)}</label><input><button>{prose(1, 3)}</button>"
        else:
            inner = rng.choice([prose(1, 30), "".join(f"<p>{prose(2, 60)}</p>" for _ in range(rng.randrange(1, 5))), f"<h3>{prose(1, 4)}</h3><div>{prose(2, 30)}</div>"])
        return f'<{part} data-main="0">{inner}</{part.split()[0]}>'

    def words(low: int, high: int) -> str:
        """Prose in which some words stand in named inline elements."""
        name = rng.choice(["a class=link href=/x", "span class=highlight", 'em class="term"', "b", "a href=/y"])
        return f"{prose(low, high)} <{name}>{prose(1, 4)}</{name.split()[0]}> {prose(low, high)}"

    def main() -> list[str]:
        parts = [f"<h1>{prose(1, 12)}</h1>"] if rng.random() < 0.8 else []
        for _ in range(rng.randrange(1, 14)):
            parts.append(
                rng.choices(
                    [f"<p>{prose(1, 120)}</p>", f"<p><b>{prose(1, 20)}<br>", f"<h2>{prose(1, 8)}</h2>", f"<ul><li>{prose(1, 20)}</li><li>{prose(1, 20)}</li></ul>",
                     f"<blockquote><p>{prose(3, 40)}</p></blockquote>", f"<p>{words(1, 40)}</p>", f"<div>{prose(3, 60)}</div>",
                     f"<table><tr><td>{prose(1, 4)}</td><td>{prose(1, 4)}</td></tr></table>", f"<pre>{prose(3, 30)}</pre>", f"<figure><figcaption>{prose(2, 12)}</figcaption></figure>", other()],
                    [12, 2, 2, 1, 1, 2, 1, 1, 1, 1, 4],
                )[0]
            )
        return parts

    for _ in range(n):
        before, after = ("".join(other() for _ in range(rng.randrange(4))) for _ in range(2))
        head, layout = f'<head data-main="0"><title>{prose(1, 12)}</title></head>', rng.random()
        if layout < 0.05:  # text without any markup, or with line breaks only
            yield f'<body data-main="1">{rng.choice(["<br>", " "]).join(prose(3, 80) for _ in range(3))}'
            continue
        if layout < 0.3:  # an article right in the body
            yield f'<html>{head}<body data-main="1">{before}{"".join(main()[: rng.randrange(1, 15)])}{after}</body></html>'
            continue
        part = rng.choice(MAIN_PARTS if layout < 0.8 else PLAIN_PARTS)
        body = f'{before}<{part} data-main="1">{"".join(main())}</{part.split()[0]}>{after}'
        if rng.random() < 0.4:
            body = f'<div class="{rng.choice(["wrapper", "container", "page", "row"])}">{body}</div>'
        yield f"<html>{head}<body>{body}</body></html>"


def main_text(html: str, model: Model) -> str:
    """The page's main text: white space in a block becomes one blank, and blocks are joined by line breaks."""
    page = parse(html)
    odds = model.marginals(page)
    blocks: dict[int, list[str]] = {}
    for element, block, text in page.pieces:
        if odds[element] >= 1:
            blocks.setdefault(block, []).append(text)
    lines = (" ".join("".join(parts).split()) for parts in blocks.values())
    return "\n".join(line for line in lines if line)


def extract(pages: DataFrame, model: Model) -> DataFrame:
    """``page_id``, ``url``, main ``text`` (empty if there is none) and ``n_chars``, its number of characters, for every page. A null page is empty."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 500):
                part = batch.slice(at, 500)
                texts = [main_text(html or "", model) for html in part.column(2).to_pylist()]
                columns = [part.column(0), part.column(1), pa.array(texts, pa.string()), pa.array(list(map(len, texts)), pa.int64())]
                yield pa.RecordBatch.from_arrays(columns, ["page_id", "url", "text", "n_chars"])

    kind = pages.schema["page_id"].dataType.simpleString()
    return pages.select("page_id", F.col("url").cast("string"), "html").mapInArrow(run, f"page_id {kind}, url string, text string, n_chars long")
