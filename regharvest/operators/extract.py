"""Generic extraction for a caller's selector spec.

``extract_fields`` gives one row per page with one column per field, the text
of the field's first match; ``extract_rows`` gives one row per repeated
container, numbered from 0, with fields read inside that container only.
Required fields that are not found are listed in ``missing``, so a caller can
set such pages aside. Specs are data, so a layout change needs no code change.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regharvest.functions import layout as L
from regharvest.functions.selectors import Sel, at, exact, first, full_text, has, rows
from regharvest.operators.pages import dedup_captures, parse_pages
from regharvest.operators.sections import let


@dataclass(frozen=True)
class Field:
    """One field: the ``nth`` element matching ``sel`` inside the ancestor
    chain ``within`` (of a repeated container's field, inside the container) and
    directly below the chain ``parents``. ``value`` is ``cell`` (own text of the match's second
    child div), ``text`` (the match's own text) or ``full`` (all its text)."""

    sel: Sel
    within: tuple = ()
    value: str = "cell"
    nth: int = 1
    required: bool = False
    parents: tuple = ()


@dataclass(frozen=True)
class RowSpec:
    """Repeated containers matching ``row`` inside ``within``, and their fields."""

    row: Sel
    within: tuple
    fields: dict


def _node(f: Field, row=None):
    match = first(f.sel, within=f.within, row=row, parents=f.parents, nth=f.nth)
    return at(match["div2"]) if f.value == "cell" else match


def _value(f: Field, node):
    return full_text(node) if f.value == "full" else node["text"]


def _fields_struct(spec: dict, row=None):
    nodes = F.struct(*[_node(f, row).alias(n) for n, f in spec.items()])

    def build(s):
        flags = [F.when(s[n].isNull(), F.lit(n)) for n, f in spec.items() if f.required]
        missing = F.array_compact(F.array(*flags)) if flags else F.array().cast("array<string>")
        return F.struct(*[_value(f, s[n]).alias(n) for n, f in spec.items()], missing.alias("missing"))

    return let(nodes, build)


KEYS = ("capture_id", "visit_id", "request_key", "tab")


def extract_fields(captures: DataFrame, spec: dict) -> DataFrame:
    """One row per page (copies dropped): the caller's fields and the required ones ``missing``."""
    pages = parse_pages(captures, carry=KEYS)
    out = pages.select(*KEYS, _fields_struct(spec).alias("f")).select(*KEYS, "f.*")
    return dedup_captures(out)


def extract_rows(captures: DataFrame, spec: RowSpec) -> DataFrame:
    """One row per repeated container, numbered from 0 (``row_no``), fields read inside it."""
    pages = parse_pages(captures, carry=KEYS)
    containers = F.transform(rows(spec.row, within=spec.within), lambda r: _fields_struct(spec.fields, r))
    out = dedup_captures(pages.select(*KEYS, containers.alias("rows")))
    return out.select(*KEYS, F.posexplode("rows").alias("row_no", "r")).select(
        *KEYS, F.col("row_no").cast("int").alias("row_no"), "r.*"
    )


def general_spec() -> dict:
    """The general tab's scalar cells; the Khmer name cell is required."""
    spec = {
        name: Field(has(marker), required=(name == "company_name_in_khmer"))
        for name, marker in L.GENERAL_MARKERS.items()
    }
    spec["header_label"] = Field(has(L.HEADER_BOX))
    return spec


def current_director_spec() -> RowSpec:
    """Current director rows with their five required cells, as a generic row spec."""
    return RowSpec(
        row=has(L.DIALOG_ROW),
        within=(exact(L.CURRENT_EXACT),),
        fields={n: Field(has(m), required=True) for n, m in L.DIRECTOR_MARKERS.items()},
    )
