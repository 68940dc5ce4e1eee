"""Element selectors as Spark column expressions over a page's ``nodes`` array.

A page row carries ``nodes`` (see :mod:`regharvest.functions.html`): every
element in document order, where ``nodes[no - 1]`` is element ``no``. The
helpers here build native higher-order-function expressions (``filter``,
``exists``, ``get``) over that array, so selecting fields never leaves the JVM
and needs no shuffle: a page and its elements stay in one row.

Class tests are case-sensitive substring tests (``has``) or whole-attribute
equality (``exact``), not CSS token tests, because that is how the register's
pages are matched.
"""

from __future__ import annotations

import functools
from dataclasses import dataclass

from pyspark import SparkContext
from pyspark.sql import Column
from pyspark.sql import functions as F

NODES = "nodes"
PAGE_TEXT = "page_text"

_built: dict = {}
_built_for: list = [None]


def per_context(fn):
    """Build a column expression once per Spark context and reuse it.

    The extraction expressions are large trees, and building one from Python
    takes thousands of calls into the JVM; the result is immutable, so every
    query of the same context can share it.
    """

    @functools.wraps(fn)
    def wrapper(*args):
        sc = SparkContext._active_spark_context
        if sc is not _built_for[0]:
            _built.clear()
            _built_for[0] = sc
        key = (fn.__module__, fn.__qualname__, args)
        if key not in _built:
            _built[key] = fn(*args)
        return _built[key]

    return wrapper


@dataclass(frozen=True)
class Sel:
    """One element test: tag name, a class test and an optional sibling position."""

    tag: str = "div"
    has: str | None = None
    exact: str | None = None
    sib: int | None = None

    def test(self, n: Column) -> Column:
        cond = n["tag"] == F.lit(self.tag)
        if self.has is not None:
            cond = cond & n["cls"].contains(self.has)
        if self.exact is not None:
            cond = cond & (n["cls"] == F.lit(self.exact))
        if self.sib is not None:
            cond = cond & (n["sib"] == F.lit(self.sib))
        return cond


def has(cls: str, tag: str = "div") -> Sel:
    """Element whose class attribute contains ``cls``."""
    return Sel(tag=tag, has=cls)


def exact(cls: str, tag: str = "div") -> Sel:
    """Element whose whole class attribute equals ``cls``."""
    return Sel(tag=tag, exact=cls)


def tag(name: str, sib: int | None = None) -> Sel:
    """Element by tag name, optionally the ``sib``-th of that tag under its parent."""
    return Sel(tag=name, sib=sib)


def nodes_col() -> Column:
    """The page's ``nodes`` column."""
    return F.col(NODES)


def at(no: Column) -> Column:
    """The node numbered ``no``, or NULL for 0 or out of range."""
    return F.get(nodes_col(), no - 1)


def child_of(n: Column, chain: tuple | list) -> Column:
    """True when ``n``'s parent matches ``chain[-1]``, its parent ``chain[-2]``
    and so on: a direct chain like ``a/b/c`` in XPath."""
    cond = F.lit(True)
    cur = n
    for sel in reversed(chain):
        cur = at(cur["parent"])
        cond = cond & F.coalesce(sel.test(cur), F.lit(False))
    return cond


def full_text(n: Column) -> Column:
    """All text inside ``n``, its descendants' included; NULL when empty."""
    text = F.substring(F.col(PAGE_TEXT), n["begin"] + 1, n["end"] - n["begin"]).cast("string")
    return F.when(n["end"] > n["begin"], text)


def _descendants(n: Column) -> Column:
    """In document order an element's descendants are one contiguous slice of the page's nodes."""
    return F.slice(nodes_col(), n["no"] + 1, n["last"] - n["no"])


def _outermost(found: Column) -> Column:
    """Number and last descendant of those nodes of ``found`` (in document order) that lie in none of the others."""
    none = F.array().cast("array<struct<no: int, last: int>>")

    def keep(kept, n):
        within = n["no"] <= F.get(kept, F.size(kept) - 1)["last"]
        return F.when(within, kept).otherwise(F.concat(kept, F.array(F.struct(n["no"].alias("no"), n["last"].alias("last")))))

    return F.aggregate(found, none, keep)


def _source(row: Column | None, within=()) -> Column:
    """The nodes to search, in document order: the whole page, or only the descendants of the node
    ``row``; of these, the ones with ancestors matching ``within`` (outermost first), each inside the
    one before it. The links need not be direct parents. Each step reads every node once at most, so
    a lookup costs no more than the part of the page it looks at."""
    found = nodes_col() if row is None else _descendants(row)
    for box in within:
        found = F.flatten(F.transform(_outermost(F.filter(found, box.test)), _descendants))
    return found


def _test(sel: Sel, parents=()) -> callable:
    return (lambda n: sel.test(n) & child_of(n, parents)) if parents else sel.test


def find(sel: Sel, within=(), row: Column | None = None, parents=()) -> Column:
    """All nodes matching ``sel`` in document order, optionally inside the row node ``row``, inside the
    ancestor chain ``within`` (looked for inside the row, if there is one) and below the direct parent
    chain ``parents``."""
    return F.filter(_source(row, within), _test(sel, parents))


def first(sel: Sel, within=(), row: Column | None = None, parents=(), nth: int = 1) -> Column:
    """The ``nth`` node matching, or NULL."""
    return F.get(find(sel, within, row, parents), nth - 1)


def any_match(sel: Sel, within=(), row: Column | None = None, parents=()) -> Column:
    """True when some node matches (same scoping as :func:`find`)."""
    return F.exists(_source(row, within), _test(sel, parents))


def count(sel: Sel, within=(), row: Column | None = None, parents=()) -> Column:
    """How many nodes match (same scoping as :func:`find`)."""
    return F.size(find(sel, within, row, parents))


def cell(marker: Sel, within=(), row: Column | None = None, nth: int = 1) -> Column:
    """The value node of a labelled cell: the second child ``div`` of the
    ``nth`` element matching ``marker``, or NULL when either is missing."""
    return at(first(marker, within, row, nth=nth)["div2"])


def cells(marker: Sel, within=(), row: Column | None = None) -> Column:
    """Value nodes of every cell matching ``marker``, in document order; a
    cell with no second child ``div`` is skipped."""
    found = F.filter(find(marker, within, row), lambda m: m["div2"] > 0)
    return F.transform(found, lambda m: at(m["div2"]))


def has_cell(marker: Sel, within=()) -> Column:
    """True when some element matching ``marker`` has a second child ``div``."""
    return F.exists(_source(None, within), lambda n: marker.test(n) & (n["div2"] > 0))


def rows(row: Sel, within=(), parents=()) -> Column:
    """Repeated containers, in document order."""
    return find(row, within, parents=parents)
