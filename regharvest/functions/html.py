"""Turn page HTML into an array of element nodes, one array per page.

This is the only Python that runs on executors for page extraction. Each page
is tokenised with one regular expression and rebuilt into a tree that
tolerates untidy markup (unclosed ``<p>``/``<li>``, stray end tags, void
elements); its nodes match those of the standard library's ``html.parser``
driving the same tree rules, at a multiple of its speed. The page keeps its
row: the stage adds the columns ``nodes`` and ``page_text``, so it is a narrow
map with no shuffle, and all selection, cleaning and nesting then happens in
Spark column expressions over them.

Each node (see ``NODE_TYPE``) holds:

* ``no``      1-based document (pre-)order; ``nodes[no - 1]`` is the node itself
* ``tag``     lower-case tag name
* ``cls``     the ``class`` attribute, ``''`` when absent
* ``sib``     1-based position among the parent's children with the same tag
* ``parent``  ``no`` of the parent element, 0 at the top
* ``div2``    ``no`` of the element's second child ``div`` (the value of a
              labelled cell), 0 when it has none
* ``text``    the element's own text up to its first child element, entities
              decoded, NULL when empty
* ``begin``, ``end``  where all text inside the element stands in ``page_text``,
              the page's whole text as UTF-8 bytes
* ``last``    ``no`` of the element's last descendant (its own ``no`` when it
              has none); its descendants are exactly ``nodes[no : last]``

Elements within others are found by number, and text is held once, so time and
memory are in proportion to the page, however deeply its elements are nested.

Markup inside ``<script>``, ``<style>`` and comments is not markup: it is
skipped along with the rest of their content.
"""

from __future__ import annotations

import re
from html import unescape
from itertools import accumulate

import pyarrow as pa
import pyarrow.compute as pc

# Elements that never have content or an end tag.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Start tags that close an open <p>, as browsers do.
CLOSES_P = frozenset(
    "address article aside blockquote details dialog div dl fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 header hgroup hr main menu nav ol p pre section table ul".split()
)
# Elements whose content is raw text rather than markup.
RAW_TEXT_TAGS = frozenset(("script", "style"))

NODE_TYPE = pa.struct(
    [
        ("no", pa.int32()),
        ("tag", pa.string()),
        ("cls", pa.string()),
        ("sib", pa.int32()),
        ("parent", pa.int32()),
        ("div2", pa.int32()),
        ("text", pa.string()),
        ("begin", pa.int32()),
        ("end", pa.int32()),
        ("last", pa.int32()),
    ]
)
NODES_DDL = (
    "ARRAY<STRUCT<no: INT, tag: STRING, cls: STRING, sib: INT, parent: INT, "
    "div2: INT, text: STRING, begin: INT, end: INT, last: INT>>"
)


# Token pattern: a start tag (a quote opens a value only after '=', and values may
# hold '>'; nothing is tried twice, so a tag that never ends costs no time), an end tag (space
# allowed after '</'; any other '</...>' is dropped), a comment, a marked section such as CDATA, a
# declaration, a processing instruction, or the opening of a comment or
# marked section that is never closed (kept as text up to the next '>').
_TOKEN = re.compile(
    r"""<(?:
        (?P<name>[a-zA-Z][^\t\n\r\f />\x00]*)(?P<attrs>(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+'|[^\s>]*+))*+)>
      | /\s*(?P<ename>[a-zA-Z][-.a-zA-Z0-9:_]*)\s*>
      | /(?P<tname>[a-zA-Z][^\t\n\r\f />\x00]*)[^>]*>
      | /[^>]*>
      | !--.*?--\s*>
      | !\[.*?\]\s*\]\s*>
      | (?P<open_comment>!(?:--|\[)[^>]*>)
      | ![^>]*>
      | \?[^>]*>
    )""",
    re.S | re.X,
)
_CLASS = re.compile(r"""(?:^|[\s/])class\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'=<>`]+))""", re.I)
_RAW_END = {t: re.compile(r"</\s*%s\s*>" % t, re.I) for t in RAW_TEXT_TAGS}

def parse_page(html):
    """Return one page's nodes as columns in ``NODE_TYPE`` order, and its whole text.

    One regular expression finds the next tag, comment or declaration; text
    between them is entity-decoded. Tree shaping follows the browser rules
    the register's untidy pages need: void elements, ``<p>`` closed by a
    block start tag, ``<li>`` closed by the next ``<li>``, stray end tags
    ignored, ``script``/``style`` content skipped to its end tag. Malformed
    input never raises; unparsable markup is kept as text.
    """
    tags, classes, sibs, parents, div2s = [], [], [], [], []
    begins, ends, lasts = [], [], []
    own_ends = []  # piece at which an element's own text stops: its first child or its end
    own_begins = []
    pieces = []
    size = 0  # bytes of text so far
    stack = []  # open elements, by index
    counts = [{}]  # per open element and for the top: children by tag
    where = {}  # stack positions of the open elements of each tag
    pos, n = 0, len(html or "")
    search = _TOKEN.search
    lowered = {}

    def add(text):
        nonlocal size
        if text:
            pieces.append(text)
            size += len(text) if text.isascii() else len(text.encode("utf-8", "surrogatepass"))

    def close(depth):
        """Close all open elements from stack position ``depth`` on."""
        done, at = len(tags), len(pieces)
        for el in reversed(stack[depth:]):
            where[tags[el]].pop()
            ends[el] = size
            lasts[el] = done
            if own_ends[el] < 0:
                own_ends[el] = at
        del stack[depth:], counts[depth + 1 :]

    while pos < n:
        m = search(html, pos)
        if m is None:
            add(unescape(html[pos:]))
            break
        start, stop = m.span()
        if start > pos:
            add(unescape(html[pos:start]))
        pos = stop
        name, attrs, ename, tname, open_comment = m.groups()
        if name is None:
            end_name = ename or tname
            if end_name is not None:
                tag = lowered.get(end_name)
                if tag is None:
                    tag = lowered[end_name] = end_name.lower()
                if where.get(tag):
                    close(where[tag][-1])
            elif open_comment is not None:
                add(unescape(m.group(0)))
            continue
        tag = lowered.get(name)
        if tag is None:
            tag = lowered[name] = name.lower()
        cls = ""
        if attrs and ("class" in attrs or "CLASS" in attrs.upper()):
            c = _CLASS.search(attrs)
            if c:
                v = c.group(1)
                if v is None:
                    v = c.group(2) if c.group(2) is not None else c.group(3)
                cls = unescape(v) if v else ""
        # Self-closing only when '/' sits right before '>' and does not end an
        # unquoted attribute value ('<a href=x/>' is not self-closing).
        selfclosing = attrs.endswith("/") and (len(attrs) == 1 or attrs[-2] in " \t\n\r\f\"'")
        if not selfclosing:
            if tag in CLOSES_P:
                if where.get("p"):
                    close(where["p"][-1])
            elif tag == "li" and where.get("li"):
                item = where["li"][-1]
                if all(not where.get(t) or where[t][-1] < item for t in ("ul", "ol")):
                    close(item)
        el = len(tags)
        parent = stack[-1] if stack else -1
        if parent >= 0 and own_ends[parent] < 0:
            own_ends[parent] = len(pieces)
        children = counts[-1]
        if children is None:
            children = counts[-1] = {}
        sib = children[tag] = children.get(tag, 0) + 1
        if sib == 2 and tag == "div" and parent >= 0:
            div2s[parent] = el + 1
        tags.append(tag)
        classes.append(cls)
        sibs.append(sib)
        parents.append(parent + 1)
        div2s.append(0)
        begins.append(size)
        ends.append(size)
        lasts.append(el + 1)
        own_begins.append(len(pieces))
        if selfclosing or tag in VOID_TAGS:
            own_ends.append(len(pieces))
            continue
        own_ends.append(-1)
        if tag in where:
            where[tag].append(len(stack))
        else:
            where[tag] = [len(stack)]
        stack.append(el)
        counts.append(None)
        if tag in RAW_TEXT_TAGS:
            e = _RAW_END[tag].search(html, pos)
            if e is None:
                break
            close(len(stack) - 1)
            pos = e.end()
    close(0)
    texts = [("".join(pieces[a:b]) if b - a > 1 else pieces[a]) if b > a else None for a, b in zip(own_begins, own_ends, strict=True)]
    columns = (range(1, len(tags) + 1), tags, classes, sibs, parents, div2s, texts, begins, ends, lasts)
    return columns, "".join(pieces).encode("utf-8", "surrogatepass")


def _page_arrays(pages):
    """Arrow arrays of the nodes and the texts of a list of HTML strings."""
    columns, counts, texts = [[] for _ in NODE_TYPE], [], []
    for html in pages:
        found, text = parse_page(html)
        for column, values in zip(columns, found, strict=True):
            column.extend(values)
        counts.append(len(found[0]))
        texts.append(text)
    fields = list(NODE_TYPE)
    structs = pa.StructArray.from_arrays([pa.array(c, type=f.type) for c, f in zip(columns, fields, strict=True)], fields=fields)
    offsets = pa.array(list(accumulate(counts, initial=0)), type=pa.int32())
    return [pa.ListArray.from_arrays(offsets, structs), pa.array(texts, pa.binary())]


# Most pages, and most bytes of HTML, parsed into one output batch. A page's nodes take many times its size while
# they are built, so output is emitted in small slices of each input batch to keep a Python worker's memory flat
# whatever the input batch and the pages' size. A larger page is a slice of its own.
PAGES_PER_OUTPUT_BATCH = 256
SIZE_PER_OUTPUT_BATCH = 1 << 20


def _slices(sizes, pages_per_batch):
    """Start and number of the pages of each output batch."""
    start = total = 0
    for i, size in enumerate(sizes):
        if i > start and (i - start == pages_per_batch or total + size > SIZE_PER_OUTPUT_BATCH):
            yield start, i - start
            start, total = i, 0
        total += size
    if len(sizes) > start:
        yield start, len(sizes) - start


def nodes_batches(batches, html_col, carry, pages_per_batch=PAGES_PER_OUTPUT_BATCH):
    """``mapInArrow`` body: page batches in, the carried columns plus ``nodes`` and ``page_text`` out."""
    for batch in batches:
        sizes = pc.binary_length(batch.column(html_col)).fill_null(0).to_pylist()
        for start, n in _slices(sizes, pages_per_batch):
            part = batch.slice(start, n)
            arrays = [part.column(c) for c in carry]
            arrays.extend(_page_arrays(part.column(html_col).to_pylist()))
            yield pa.RecordBatch.from_arrays(arrays, names=[*carry, "nodes", "page_text"])
        batch = part = arrays = None  # free this batch before the next one is read
