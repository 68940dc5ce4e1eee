"""Per-tab extraction: the sections of a company record, as struct columns.

Each builder returns one Column computed from a parsed page's ``nodes``; it
runs inside the projection that follows the parse, so a page is read once and
all its fields come out of one pass. Values keep a ``found`` distinction
where a field is required: a missing element rejects the visit, while a
present but empty value is only NULL.

Value rules shared by all sections: a cell's value is the own text of its
second child ``div`` up to its first child element, entities decoded; empty
text is NULL; nothing is trimmed. Scalar fields of the general tab also turn
a single NBSP into NULL, nested values keep it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from regharvest.functions import layout as L
from regharvest.functions.selectors import (
    NODES,
    PAGE_TEXT,
    any_match,
    at,
    cell,
    cells,
    child_of,
    count,
    exact,
    find,
    first,
    full_text,
    has,
    nodes_col,
    per_context,
    rows,
    tag,
)
from regharvest.functions.text import blank_to_null, legacy_paren_id, paren_id
from regharvest.operators.arrays import zip_fields
from regharvest.operators.pages import dedup_captures, parse_pages, ready_pages
from regharvest.schema import EMPLOYEE_FIELDS, PARENT_FIELDS, SCALAR_FIELDS


def let(value: Column, fn) -> Column:
    """Evaluate ``value`` once and pass it to ``fn`` as a bound variable."""
    return F.get(F.transform(F.array(value), fn), 0)


def _texts_and_missing(node_struct: Column, names, required, prefix: str, clean=None) -> Column:
    """From a struct of value nodes, a struct of their texts plus ``missing``:
    the dotted paths of required values whose element is absent."""
    clean = clean or {}

    def build(s):
        out = []
        for n in names:
            text = s[n]["text"]
            out.append((clean[n](text) if n in clean else text).alias(n))
        flags = [F.when(s[n].isNull(), F.lit(f"{prefix}{n}")) for n in required]
        missing = F.array_compact(F.array(*flags)) if flags else F.array().cast("array<string>")
        return F.struct(*out, missing.alias("missing"))

    return let(node_struct, build)


def _row_missing(rows_col: Column, names, prefix: str) -> Column:
    """Dotted paths of row fields that some row lacks."""
    def lacks(n):
        return lambda r: r[n].isNull()

    flags = [F.when(F.exists(rows_col, lacks(n)), F.lit(f"{prefix}{n}")) for n in names]
    return F.array_compact(F.array(*flags))


def _row_texts(rows_col: Column, names) -> Column:
    return F.transform(rows_col, lambda r: F.struct(*[r[n]["text"].alias(n) for n in names]))


# -- general tab ----------------------------------------------------------------

def general_scalars() -> Column:
    """The nine scalar fields, in record order."""
    fields = {
        name: blank_to_null(cell(has(marker))["text"]) for name, marker in L.GENERAL_MARKERS.items()
    }
    label = first(exact(L.ENGLISH_NAME_LABEL), within=(L.SELECTED,))
    fields["company_name_in_english"] = blank_to_null(at(at(label["parent"])["div2"])["text"])
    return F.struct(*[fields[f].alias(f) for f in SCALAR_FIELDS])


def header_label() -> Column:
    """The page-header label cell of a general tab."""
    return cell(has(L.HEADER_BOX))["text"]


def is_overseas() -> Column:
    """True when the second tab title of the overseas tab box reads 'Parent Company'."""
    chain = (has(L.OVERSEAS_TABS), tag("ul"), tag("li", 2), tag("a"))
    return F.coalesce(
        F.exists(
            nodes_col(),
            lambda n: (n["tag"] == "span")
            & (n["text"] == F.lit(L.PARENT_TAB_TITLE))
            & child_of(n, chain),
        ),
        F.lit(False),
    )


def activities() -> Column:
    """Activity rows as (objective, main_business_activities) value nodes."""
    found = rows(has(L.ACTIVITY_ROW), within=(has(L.ACTIVITIES_BOX),))
    return F.transform(
        found,
        lambda r: F.struct(
            first(exact(L.ATTR_VALUE), row=r).alias("objective"),
            first(exact(L.ATTR_VALUE), row=r, nth=2).alias("main_business_activities"),
        ),
    )


ACTIVITY_NAMES = ["objective", "main_business_activities"]


def employees() -> Column:
    """Employee counts with blanks and zeros dropped; NULL when none is left."""
    s = F.struct(
        *[
            blank_to_null(cell(has(L.EMPLOYEE_MARKERS[f]))["text"], zero=True).alias(f)
            for f in EMPLOYEE_FIELDS
        ]
    )
    return let(s, lambda v: F.when(F.coalesce(*[v[f] for f in EMPLOYEE_FIELDS]).isNotNull(), v))


def previous_names() -> Column:
    """Former names in order with the first start and end date; NULL when none."""
    box = (has(L.PREVIOUS_NAMES_BOX),)
    s = F.struct(
        F.transform(cells(has(L.PREVIOUS_NAME), within=box), lambda v: v["text"]).alias("names"),
        cell(has(L.START_DATE), within=box)["text"].alias("start_date"),
        cell(has(L.END_DATE), within=box)["text"].alias("end_date"),
    )
    return let(s, lambda v: F.when(F.size(v["names"]) > 0, v))


@per_context
def general_section() -> Column:
    """All general-tab values of a page: scalars, header, overseas flag, activities, employees,
    previous names and missing required values."""
    acts = activities()
    return let(
        F.struct(
            general_scalars().alias("scalars"),
            header_label().alias("header_label"),
            is_overseas().alias("is_overseas"),
            acts.alias("activity_nodes"),
            employees().alias("employees"),
            previous_names().alias("previous_names"),
        ),
        lambda g: F.struct(
            g["scalars"].alias("scalars"),
            g["header_label"].alias("header_label"),
            g["is_overseas"].alias("is_overseas"),
            _row_texts(g["activity_nodes"], ACTIVITY_NAMES).alias("activities"),
            _row_missing(g["activity_nodes"], ACTIVITY_NAMES, "business_activities.").alias("missing"),
            g["employees"].alias("employees"),
            g["previous_names"].alias("previous_names"),
        ),
    )


# -- parent tab -----------------------------------------------------------------

@per_context
def parent_section() -> Column:
    """The parent-company values of a parent tab and its missing required values."""
    scope = (L.SELECTED,)
    markers = {**L.PARENT_MARKERS, **L.PARENT_OPTIONAL_MARKERS}
    nodes = F.struct(*[cell(has(markers[f]), within=scope).alias(f) for f in PARENT_FIELDS])
    optional = "further_details_of_jurisdiction_of_parent_company"
    return _texts_and_missing(
        nodes,
        PARENT_FIELDS,
        list(L.PARENT_MARKERS),
        "parent_company.",
        clean={optional: lambda t: blank_to_null(t, zero=True)},
    )


# -- addresses tab ----------------------------------------------------------------

PHYSICAL_NAMES = ["Physical_registered_office_address", "start_date"]
POSTAL_NAMES = ["postal_registered_office_address", "start_date", "contact_email", "contact_telephone_number"]
PHYSICAL_HISTORY_NAMES = ["physical_registered_office_address", "start_date", "end_date"]
POSTAL_HISTORY_NAMES = ["postal_registered_office_address", "start_date", "end_date"]


def _history_rows(row_nodes: Column, address_name: str) -> Column:
    return F.transform(
        row_nodes,
        lambda r: F.struct(
            cell(has(L.ADDRESS_CELL), row=r).alias(address_name),
            cell(has(L.DATE_CELL), row=r, nth=1).alias("start_date"),
            cell(has(L.DATE_CELL), row=r, nth=2).alias("end_date"),
        ),
    )


@per_context
def addresses_section() -> Column:
    """Current and former physical and postal addresses of an addresses tab and its missing
    required values."""
    physical = F.struct(
        cell(has(L.ADDRESS_CELL), within=(has(L.CURRENT), has(L.PHYSICAL_ADDRESS))).alias(
            "Physical_registered_office_address"
        ),
        cell(has(L.START_DATE), within=(has(L.CURRENT),)).alias("start_date"),
    )
    postal_box = F.get(find(has(L.POSTAL_ADDRESS)), 0)
    postal = F.struct(
        let(
            postal_box,
            lambda box: F.struct(
                cell(has(L.ADDRESS_CELL), row=box).alias("address"),
                cell(has(L.START_DATE), row=box).alias("start"),
            ),
        ).alias("box"),
        cell(has(L.EMAIL)).alias("contact_email"),
        cell(has(L.PHONE)).alias("contact_telephone_number"),
    )
    physical_rows = rows(has(L.DIALOG_ROW), within=(has(L.PHYSICAL_BOX), L.HISTORIC))
    postal_rows = rows(
        tag("div"),
        within=(has(L.POSTAL_BOX), L.HISTORIC, has(L.POSTAL_HISTORY_BOX)),
        parents=(exact(L.POSTAL_HISTORY_ROWS),),
    )
    raw = F.struct(
        physical.alias("physical"),
        postal.alias("postal"),
        _history_rows(physical_rows, "physical_registered_office_address").alias("physical_history"),
        _history_rows(postal_rows, "postal_registered_office_address").alias("postal_history"),
    )

    def build(a):
        postal_nodes = F.struct(
            a["postal"]["box"]["address"].alias("postal_registered_office_address"),
            a["postal"]["box"]["start"].alias("start_date"),
            a["postal"]["contact_email"].alias("contact_email"),
            a["postal"]["contact_telephone_number"].alias("contact_telephone_number"),
        )
        phys = _texts_and_missing(
            a["physical"], PHYSICAL_NAMES, PHYSICAL_NAMES, "addresses.physical_office_addresses."
        )
        post = _texts_and_missing(
            postal_nodes, POSTAL_NAMES, POSTAL_NAMES, "addresses.postal_office_address."
        )
        missing = F.concat(
            phys["missing"],
            _row_missing(a["physical_history"], PHYSICAL_HISTORY_NAMES, "addresses.historic_office_addresses."),
            post["missing"],
            _row_missing(
                a["postal_history"], POSTAL_HISTORY_NAMES, "addresses.historic_postal_office_addresses."
            ),
        )
        return F.struct(
            F.struct(*[phys[n].alias(n) for n in PHYSICAL_NAMES]).alias("physical"),
            _row_texts(a["physical_history"], PHYSICAL_HISTORY_NAMES).alias("physical_history"),
            F.struct(*[post[n].alias(n) for n in POSTAL_NAMES]).alias("postal"),
            _row_texts(a["postal_history"], POSTAL_HISTORY_NAMES).alias("postal_history"),
            missing.alias("missing"),
        )

    return let(raw, build)


# -- directors tab ----------------------------------------------------------------

DIRECTOR_NAMES = list(L.DIRECTOR_MARKERS)
FORMER_NAMES = DIRECTOR_NAMES + ["ceased"]


def _director_rows(row_nodes: Column, former: bool) -> Column:
    def one(r):
        fields = [cell(has(m), row=r).alias(n) for n, m in L.DIRECTOR_MARKERS.items()]
        if former:
            fields.append(cell(has(L.CEASED), row=r).alias("ceased"))
        return F.struct(*fields)

    return F.transform(row_nodes, one)


@per_context
def directors_section() -> Column:
    """Current and former directors of a directors tab, read within each row, and missing required
    values."""
    raw = F.struct(
        _director_rows(rows(has(L.DIALOG_ROW), within=(exact(L.CURRENT_EXACT),)), False).alias("current"),
        _director_rows(rows(has(L.DIALOG_ROW), within=(L.HISTORIC,)), True).alias("former"),
    )
    return let(
        raw,
        lambda d: F.struct(
            _row_texts(d["current"], DIRECTOR_NAMES).alias("current"),
            _row_texts(d["former"], FORMER_NAMES).alias("former"),
            F.concat(
                _row_missing(d["current"], DIRECTOR_NAMES, "directors.current_directors."),
                _row_missing(d["former"], FORMER_NAMES, "directors.former_directors."),
            ).alias("missing"),
        ),
    )


@per_context
def director_lists() -> Column:
    """For the older positional rule: the number of current director rows and,
    per field, every matching cell's value under the selected tab in document
    order, former directors included."""
    n_rows = F.size(rows(has(L.DIALOG_ROW), within=(exact(L.CURRENT_EXACT),)))
    return F.struct(
        n_rows.alias("n"),
        *[
            F.transform(cells(has(m), within=(L.SELECTED,)), lambda v: v["text"]).alias(n)
            for n, m in L.DIRECTOR_MARKERS.items()
        ],
    )


# -- search and listing pages ------------------------------------------------------

@per_context
def search_section() -> Column:
    """Whether a search page shows a first hit, its label and id, and how many results it lists."""
    link = first(L.RESULT_LINK, within=(has(L.FIRST_ROW),))
    return let(
        link,
        lambda a: F.struct(
            a.isNotNull().alias("has_hit"),
            full_text(a).alias("first_label"),
            paren_id(full_text(a)).alias("hit_id"),
            count(L.LABEL_SPAN, within=(exact(L.RESULTS_BOX),)).alias("hits"),
        ),
    )


@per_context
def listing_labels() -> Column:
    """Result labels of a listing page, in document order."""
    return F.transform(find(L.LABEL_SPAN, within=(exact(L.RESULTS_BOX),)), lambda s: s["text"])


@per_context
def pager() -> Column:
    """The listing pager: current page number, linked page numbers (integers
    only, in document order) and whether an enabled Next holds a link."""
    scope = (has(L.PAGER),)
    pages_box = (exact(L.PAGER_PAGES),)
    current = first(tag("span"), within=scope, parents=pages_box)["text"].try_cast("int")
    linked = F.filter(
        F.transform(find(tag("a"), within=scope, parents=pages_box), lambda a: a["text"].try_cast("int")),
        lambda x: x.isNotNull(),
    )
    has_next = F.coalesce(any_match(tag("a"), within=scope, parents=(exact(L.NEXT_ENABLED),)), F.lit(False))
    return F.struct(current.alias("current_page"), linked.alias("linked_pages"), has_next.alias("has_next"))


# -- per-tab page tables -------------------------------------------------------------

SECTION_BUILDERS = {
    "search": search_section,
    "general": general_section,
    "parent": parent_section,
    "addresses": addresses_section,
    "directors": directors_section,
}


def section_pages(captures: DataFrame, tabs, extra=None) -> DataFrame:
    """Parse the captures of ``tabs`` once and extract each page's section.

    Returns the page columns, ``ready`` and one struct column per requested
    tab (NULL on pages of other tabs). ``extra`` maps more column names to
    Column builders evaluated on the same parse. Copies of a snapshot are kept:
    callers drop them from the few columns they return, or only take minima.
    """
    tabs = list(tabs)
    pages = ready_pages(parse_pages(captures.where(F.col("tab").isin(*tabs))))
    cols = [F.col(c) for c in pages.columns if c not in (NODES, PAGE_TEXT)]
    for t in tabs:
        if t in SECTION_BUILDERS:
            cols.append(F.when(F.col("tab") == t, SECTION_BUILDERS[t]()).alias(t))
    for name, build in (extra or {}).items():
        cols.append(build().alias(name))
    return pages.select(*cols)


def _loaded(captures: DataFrame, tab: str, *cols, where=None, extra=None) -> DataFrame:
    """``cols`` of each loaded page of ``tab`` that meets ``where``, one row per capture_id.

    Pages are filtered first and copies dropped last, so only these columns are shuffled.
    """
    pages = section_pages(captures, [tab], extra).where("ready")
    if where is not None:
        pages = pages.where(where)
    return dedup_captures(pages.select("capture_id", "visit_id", *cols))


def _fields(section: str, names) -> list:
    return [F.col(section)[n].alias(n) for n in names]


def company_general(captures: DataFrame) -> DataFrame:
    """The nine scalar fields of each loaded general tab, keyed by the requested id."""
    return _loaded(
        captures, "general", F.col("request_key").alias("company_id"), *_fields("general.scalars", SCALAR_FIELDS)
    )


def company_header_id(captures: DataFrame) -> DataFrame:
    """The header label of each loaded general tab with its id under both id rules."""
    g = _loaded(captures, "general", "request_key", F.col("general.header_label").alias("header_label"))
    label = F.col("header_label")
    return g.select("*", paren_id(label).alias("header_id"), legacy_paren_id(label).alias("legacy_id"))


def classify_overseas(captures: DataFrame) -> DataFrame:
    """Whether each loaded general tab is an overseas company's."""
    return _loaded(captures, "general", "request_key", F.col("general.is_overseas").alias("is_overseas"))


def business_activities(captures: DataFrame) -> DataFrame:
    """Activity rows of each loaded general tab, numbered from 0."""
    return _exploded(captures, "general", "general.activities", ["objective", "main_business_activities"])


def employee_counts(captures: DataFrame) -> DataFrame:
    """Employee counts of each loaded general tab; pages with none left give no row."""
    return _loaded(
        captures, "general", *_fields("general.employees", EMPLOYEE_FIELDS), where=F.col("general.employees").isNotNull()
    )


def previous_names_table(captures: DataFrame) -> DataFrame:
    """Former names of each loaded general tab with the first start and end date."""
    return _loaded(
        captures,
        "general",
        *_fields("general.previous_names", ["names", "start_date", "end_date"]),
        where=F.col("general.previous_names").isNotNull(),
    )


def parent_company(captures: DataFrame) -> DataFrame:
    """Parent-company values of each loaded parent tab."""
    return _loaded(captures, "parent", *_fields("parent", PARENT_FIELDS))


def physical_address(captures: DataFrame) -> DataFrame:
    """Current registered office and start date of each loaded addresses tab that has both."""
    dated = ~F.array_contains("addresses.missing", "addresses.physical_office_addresses.start_date")
    return _loaded(captures, "addresses", *_fields("addresses.physical", PHYSICAL_NAMES), where=dated)


def postal_address(captures: DataFrame) -> DataFrame:
    """Current postal address, start date, email and telephone of each addresses tab that has all
    four."""
    lacking = F.exists(
        F.col("addresses.missing"), lambda m: m.startswith("addresses.postal_office_address.")
    )
    return _loaded(captures, "addresses", *_fields("addresses.postal", POSTAL_NAMES), where=~lacking)


def _exploded(captures: DataFrame, tab: str, col: str, names) -> DataFrame:
    """One row per element of ``col`` on each loaded page of ``tab``, numbered from 0."""
    pages = _loaded(captures, tab, F.col(col).alias("rows"))
    return pages.select("capture_id", "visit_id", F.posexplode("rows").alias("row_no", "r")).select(
        "capture_id", "visit_id", F.col("row_no").cast("int").alias("row_no"), *_fields("r", names)
    )


def physical_address_history(captures: DataFrame) -> DataFrame:
    """Former registered offices of each loaded addresses tab, numbered from 0."""
    return _exploded(captures, "addresses", "addresses.physical_history", PHYSICAL_HISTORY_NAMES)


def postal_address_history(captures: DataFrame) -> DataFrame:
    """Former postal addresses of each loaded addresses tab, numbered from 0."""
    return _exploded(captures, "addresses", "addresses.postal_history", POSTAL_HISTORY_NAMES)


def current_directors(captures: DataFrame) -> DataFrame:
    """Current directors of each loaded directors tab, numbered from 0."""
    return _exploded(captures, "directors", "directors.current", DIRECTOR_NAMES)


def former_directors(captures: DataFrame) -> DataFrame:
    """Former directors of each loaded directors tab with the date each ceased."""
    return _exploded(captures, "directors", "directors.former", FORMER_NAMES)


def zip_director_fields(captures: DataFrame) -> DataFrame:
    """Directors by the older positional rule: the k-th cell of each field
    across the whole tab forms director k; a later value shifts into the gap
    a missing cell leaves, and a tab with a short list gives no rows."""
    d = _loaded(captures, "directors", "lists.*", extra={"lists": director_lists})
    return zip_fields(d, "n", DIRECTOR_NAMES, keep=["capture_id", "visit_id"])


def first_hit(captures: DataFrame) -> DataFrame:
    """Each search page's first result label, the id in it and its number of results."""
    s = section_pages(captures, ["search"]).select(
        "capture_id",
        "visit_id",
        "request_key",
        F.col("search.first_label").alias("first_label"),
        F.col("search.hit_id").alias("hit_id"),
        F.col("search.hits").cast("int").alias("hits"),
    )
    return dedup_captures(s)


def ready_table(captures: DataFrame) -> DataFrame:
    """Every capture with whether it holds its tab's loaded marker."""
    pages = ready_pages(parse_pages(captures, carry=("capture_id", "visit_id", "tab")))
    return dedup_captures(pages.select("capture_id", "visit_id", "tab", "ready"))
