"""One page's nodes as plain tuples, with each element's ancestors and whole text spelled out."""

from regharvest.functions.html import parse_page as parse_columns

NAMES = ("no", "tag", "cls", "sib", "parent", "path", "div2", "text", "full", "last")


def parse_page(html):
    """Tuples in the order of ``NAMES``; ``full`` is given for links and spans only."""
    columns, page = parse_columns(html)
    out = []
    for no, tag, cls, sib, parent, div2, text, begin, end, last in zip(*columns, strict=True):
        path = out[parent - 1][5] + (parent,) if parent else ()
        full = page[begin:end].decode("utf-8", "surrogatepass") or None if tag in ("a", "span") else None
        out.append((no, tag, cls, sib, parent, path, div2, text, full, last))
    return out
