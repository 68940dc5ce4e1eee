"""Scalar text rules used across the jobs, as native Spark column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One no-break space: the register's way of showing an empty value.
NBSP = "\u00a0"
# Results shown per listing page.
PAGE_SIZE = 200


def paren_id(label: Column) -> Column:
    """Company id inside a result label: the text after the last ``(`` up to
    the next ``)`` or the end. A label without ``(`` is returned whole."""
    cut = F.substring_index(F.substring_index(label, "(", -1), ")", 1)
    return F.when(label.contains("("), cut).otherwise(label)


def legacy_paren_id(label: Column) -> Column:
    """The older id rule: split the label at its first two ``(`` only and cut
    the last piece at its first ``)``. It differs from :func:`paren_id` only
    for labels with three or more ``(``."""
    last = F.element_at(F.split(label, r"\(", 3), -1)
    return F.when(label.contains("("), F.substring_index(last, ")", 1)).otherwise(label)


def blank_to_null(c: Column, zero: bool = False) -> Column:
    """Exactly one NBSP becomes NULL, and so does the empty string; with
    ``zero``, ``'0'`` too. Nothing is trimmed, so two NBSPs stay as they are."""
    out = F.when((c == F.lit(NBSP)) | (c == F.lit("")), F.lit(None)).otherwise(c)
    if zero:
        out = F.when(c == F.lit("0"), F.lit(None)).otherwise(out)
    return out


def is_blank(c: Column) -> Column:
    """NULL, empty, or nothing but spaces and NBSPs."""
    return c.isNull() | c.rlike(rf"^[ {NBSP}]*\z")


def page_of(n: Column, page_size: int = PAGE_SIZE) -> Column:
    """1-based listing page of the 1-based result position ``n``."""
    return (F.floor((n - 1) / page_size) + 1).cast("int")


def slot_of(n: Column, page_size: int = PAGE_SIZE) -> Column:
    """1-based slot on its page of the 1-based result position ``n``."""
    return (F.pmod(n - 1, F.lit(page_size)) + 1).cast("int")


def position_of(page_no: Column, slot: Column, page_size: int = PAGE_SIZE) -> Column:
    """1-based result position of a page and slot."""
    return (page_no.cast("bigint") - 1) * page_size + slot


def url_host(url: Column) -> Column:
    """Lower-case host of a URL, NULL when it has none. Host names may hold underscores."""
    host = F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@\s]*@)?([^/?#:@\s]+)(?::[0-9]*)?(?:[/?#]|\z)", 1)
    return F.lower(F.nullif(host, F.lit("")))


def host_suffixes(host: Column) -> Column:
    """The host and every parent domain of it: ``a.b.c`` gives
    ``[a.b.c, b.c, c]``. A host matches an allowed suffix exactly when the
    suffix is in this list."""
    parts = F.split(host, r"\.")
    return F.transform(
        F.sequence(F.lit(1), F.size(parts)),
        lambda i: F.array_join(F.slice(parts, i, F.size(parts) - i + 1), "."),
    )


def is_digits(c: Column) -> Column:
    """True when the text is one or more ASCII digits."""
    return c.rlike(r"^[0-9]+\z")
