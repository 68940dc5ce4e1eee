"""The element-node builder on the standard library's ``html.parser``, kept
as the oracle for the library's own tokenizer: both must give the same nodes.

Original description of the node layout:

This is the only Python that runs on executors for page extraction. Each page
is tokenised with the standard library's ``html.parser`` and rebuilt into a
tree that tolerates untidy markup (unclosed ``<p>``/``<li>``, stray end tags,
void elements). The page keeps its row: the stage adds one column, ``nodes``,
so it is a narrow map with no shuffle, and all selection, cleaning and nesting
then happens in Spark column expressions over that array.

Each node (see ``NODE_TYPE``) holds:

* ``no``      1-based document (pre-)order; ``nodes[no - 1]`` is the node itself
* ``tag``     lower-case tag name
* ``cls``     the ``class`` attribute, ``''`` when absent
* ``sib``     1-based position among the parent's children with the same tag
* ``parent``  ``no`` of the parent element, 0 at the top
* ``path``    ``no`` of every ancestor, outermost first
* ``div2``    ``no`` of the element's second child ``div`` (the value of a
              labelled cell), 0 when it has none
* ``text``    the element's own text up to its first child element, entities
              decoded, NULL when empty
* ``full``    all descendant text, kept for ``a`` and ``span`` only

Markup inside ``<script>``, ``<style>`` and comments is not markup: the parser
reports it as data or comments, and both are dropped.
"""

from __future__ import annotations

from html.parser import HTMLParser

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
# Elements whose whole descendant text is kept in ``full``.
FULL_TEXT_TAGS = frozenset(("a", "span"))

class _Element:
    __slots__ = ("no", "tag", "cls", "sib", "parent", "path", "div2", "parts", "open_text", "counts", "full")

    def __init__(self, no, tag, cls, sib, parent, path):
        self.no = no
        self.tag = tag
        self.cls = cls
        self.sib = sib
        self.parent = parent
        self.path = path
        self.div2 = 0
        self.parts = []
        self.open_text = True
        self.counts = {}
        self.full = [] if tag in FULL_TEXT_TAGS else None


class _TreeBuilder(HTMLParser):
    """Collects elements in document order with their ancestor chain."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = _Element(0, "#root", "", 1, 0, ())
        self.stack = [self.root]
        self.elements = []
        self.raw_depth = 0

    def _pop_through(self, tag):
        for i in range(len(self.stack) - 1, 0, -1):
            if self.stack[i].tag == tag:
                del self.stack[i:]
                return
        # A stray end tag with no open element of that name is ignored.

    def _open(self, tag, attrs, push):
        parent = self.stack[-1]
        parent.open_text = False
        sib = parent.counts.get(tag, 0) + 1
        parent.counts[tag] = sib
        if tag == "div" and sib == 2:
            parent.div2 = len(self.elements) + 1
        cls = ""
        for name, value in attrs:
            if name == "class":
                cls = value or ""
                break
        path = parent.path + ((parent.no,) if parent.no else ())
        el = _Element(len(self.elements) + 1, tag, cls, sib, parent.no, path)
        self.elements.append(el)
        if push:
            self.stack.append(el)

    def handle_starttag(self, tag, attrs):
        if self.raw_depth:
            return
        if tag in CLOSES_P and any(e.tag == "p" for e in self.stack):
            self._pop_through("p")
        elif tag == "li":
            for i in range(len(self.stack) - 1, 0, -1):
                t = self.stack[i].tag
                if t == "li":
                    del self.stack[i:]
                    break
                if t in ("ul", "ol"):
                    break
        self._open(tag, attrs, tag not in VOID_TAGS)
        if tag in RAW_TEXT_TAGS:
            self.raw_depth = 1

    def handle_startendtag(self, tag, attrs):
        if self.raw_depth:
            return
        self._open(tag, attrs, False)

    def handle_endtag(self, tag):
        if self.raw_depth:
            if tag not in RAW_TEXT_TAGS:
                return
            self.raw_depth = 0
        self._pop_through(tag)

    def handle_data(self, data):
        if self.raw_depth:
            return
        top = self.stack[-1]
        if top.open_text:
            top.parts.append(data)
        for el in self.stack:
            if el.full is not None:
                el.full.append(data)


def parse_page(html):
    """Return the element nodes of one page as tuples in ``NODE_TYPE`` order.

    Malformed input never raises: whatever was built before the error is
    returned, so one bad page cannot fail its task.
    """
    builder = _TreeBuilder()
    try:
        builder.feed(html or "")
        builder.close()
    except Exception:
        pass
    out = []
    for el in builder.elements:
        text = "".join(el.parts) if el.parts else None
        full = "".join(el.full) if el.full else None
        out.append([el.no, el.tag, el.cls, el.sib, el.parent, el.path, el.div2, text or None, full or None, el.no])
    # last descendant: the largest number among elements that have it as an ancestor
    for row in out:
        for a in row[5]:
            if row[0] > out[a - 1][9]:
                out[a - 1][9] = row[0]
    return [tuple(row) for row in out]
