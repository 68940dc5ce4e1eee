"""Small page builders for tests, following the register's page layout.

Every company, name, address and value written by these builders is made up
for the tests.
"""

from __future__ import annotations

import datetime as dt
import html as _html

from regharvest.functions import layout as L

NBSP = "\u00a0"
URL = "https://www.register.example/master/relay.html"


def esc(v: str) -> str:
    return _html.escape(v, quote=False)


def cell(cls: str, value: str | None, raw: bool = False) -> str:
    """A labelled cell; ``raw`` keeps markup inside the value."""
    if value is None:
        inner = ""
    else:
        inner = value if raw else esc(value).replace(NBSP, "&nbsp;")
    return (
        f'<div class="{cls}"><div class="appAttrLabelBox">label</div>'
        f'<div class="appAttrValue">{inner}</div></div>'
    )


def page(body: str, title: str = "View Company") -> str:
    return (
        f"<!DOCTYPE html><html><head><title>{title}</title></head><body>"
        f"{body}<div class=\"appFooter\">&copy; Register &nbsp;|&nbsp; Help</div></body></html>"
    )


def tabs(overseas: bool = False) -> str:
    box = "brViewOverseasCompany-tabsBox" if overseas else "brViewLocalCompany-tabsBox"
    names = ["General", "Parent Company", "Addresses", "Directors"] if overseas else ["General", "Addresses", "Directors"]
    lis = "".join(f"<li><a><span>{n}</span></a></li>" for n in names)
    return f'<div class="{box}"><ul class="appTabs">{lis}</ul></div>'


def general(
    label="ALPHA CO (00000007)",
    khmer="កៗ",
    english="ALPHA CO",
    status="Registered",
    overseas=False,
    activities=(("Trade", "Retail"),),
    employees=("1", "2", "3", "4"),
    previous=(),
    previous_dates=("01/01/2020", "01/02/2020"),
    extra="",
    raw_values=None,
) -> str:
    raw_values = raw_values or {}
    cells = [cell("appAttribute NameInKhmer", khmer)] if khmer is not None else []
    cells.append(cell("appAttribute Attribute-Status", status))
    for name, marker in L.GENERAL_MARKERS.items():
        if name in ("company_name_in_khmer", "company_status"):
            continue
        v = raw_values.get(name, f"v-{name}")
        cells.append(cell(marker if " " in marker else f"appAttribute {marker}", v, raw=name in raw_values))
    emp = "".join(
        cell(f"appAttribute {m}", v) for m, v in zip(L.EMPLOYEE_MARKERS.values(), employees) if v is not None
    )
    acts = "".join(
        '<div class="appRepeaterRowContent">' + "".join(cell("appAttribute", x) for x in row) + "</div>"
        for row in activities
    )
    prev = ""
    if previous:
        prev = (
            '<div class="brViewLocalCompany-x-previousEntityNames-previousEntityName">'
            + "".join(cell("appAttrText", n) for n in previous)
            + cell("appAttribute StartDate", previous_dates[0])
            + cell("appAttribute EndDate", previous_dates[1])
            + "</div>"
        )
    body = (
        tabs(overseas)
        + cell(L.HEADER_BOX, label)
        + '<div class="appTabSelected">'
        + f'<div class="appAttribute"><div class="appAttrLabelBox appCompanyName">Name</div><div class="appAttrValue">{esc(english)}</div></div>'
        + "".join(cells)
        + emp
        + f'<div class="brViewLocalCompany-tabsBox-x-{L.ACTIVITIES_BOX}">{acts}</div>'
        + prev
        + extra
        + "</div>"
    )
    return page(body)


def parent(values: dict | None = None, skip=()) -> str:
    values = values or {}
    markers = {**L.PARENT_MARKERS, **L.PARENT_OPTIONAL_MARKERS}
    cells = "".join(
        cell(f"appAttribute {m}", values.get(f, f"p-{f}")) for f, m in markers.items() if f not in skip
    )
    return page(tabs(True) + f'<div class="appTabSelected">{cells}</div>')


def history_row(address, start, end, postal=False):
    body = (
        "<div><div>"
        + cell("appAttribute address", address)
        + "<div><div>"
        + (cell("appAttribute StartDate", start) if start is not None else "")
        + (cell("appAttribute EndDate", end) if end is not None else "")
        + "</div></div></div></div>"
    )
    return f'<div class="appDialogRepeaterRowContent">{body}</div>'


def addresses(
    physical=("1 Main St", "01/01/2024"),
    physical_history=(),
    postal=("PO Box 1", "02/01/2024"),
    postal_history=(),
    email="c@example.com",
    phone="555-0100",
) -> str:
    phys = (
        f'<div class="brViewLocalCompany-tabsBox-addressesTab-roaBox-{L.PHYSICAL_BOX}">'
        '<div class="appCategory Current"><div class="appPhysicalAddress">'
        + (cell("appAttribute address", physical[0]) if physical[0] is not None else "")
        + (cell("appAttribute StartDate", physical[1]) if physical[1] is not None else "")
        + '</div></div><div class="appCategory Historic">'
        + "".join(history_row(*h) for h in physical_history)
        + "</div></div>"
    )
    pbox = f"brViewLocalCompany-tabsBox-addressesTab-x-{L.POSTAL_BOX}"
    post = (
        f'<div class="{pbox}"><div class="appCategory Current"><div class="appPostalAddress"><div>'
        + cell("appAttribute address", postal[0])
        + "<div><div>"
        + cell("appAttribute StartDate", postal[1])
        + "</div></div></div></div></div>"
        + f'<div class="appCategory Historic"><div class="{pbox}-postalAddresses"><div class="appDialogRepeaterContent">'
        + "".join(history_row(*h, postal=True) for h in postal_history)
        + "</div></div></div></div>"
    )
    contact = (cell("appAttribute EntityEmailAddresses", email) if email is not None else "") + (
        cell("appAttribute appPhoneNumber", phone) if phone is not None else ""
    )
    return page(tabs() + f'<div class="appTabSelected">{phys}{post}{contact}</div>')


def director(values: dict, former=False) -> str:
    fields = list(L.DIRECTOR_MARKERS.items()) + ([("ceased", L.CEASED)] if former else [])
    cells = "".join(cell(f"appAttribute {m}", values[f]) for f, m in fields if values.get(f, "") is not None)
    return f'<div class="appDialogRepeaterRowContent">{cells}</div>'


def directors(current=(), former=()) -> str:
    cur = "".join(director(d) for d in current)
    old = "".join(director(d, True) for d in former)
    return page(
        tabs()
        + '<div class="appTabSelected">'
        + f'<div class="appCategory Current">{cur}</div><div class="appCategory Historic">{old}</div></div>'
    )


def person(i: int, **over) -> dict:
    d = {
        "name_khmer": f"ខ{i}",
        "name_english": f"PERSON {i}",
        "postal_registered_office_address": f"{i} Road",
        "telephone": f"555-{i:04d}",
        "chairman_of_the_board_of_directors": "No",
        "ceased": "01/01/2023",
    }
    d.update(over)
    return d


def search(labels=("ALPHA CO (00000007)",)) -> str:
    rows = "".join(
        f'<div class="appRepeaterRowContent {"appRowOdd appRowFirst" if i == 0 else "appRowEven"}">'
        f'<a class="appItemSearchResult"><span class="appReceiveFocus">{esc(lab)}</span></a></div>'
        for i, lab in enumerate(labels)
    )
    return page(
        '<div class="appPagerContainerHeader"><div class="appPages"><span>1</span></div>'
        '<div class="appNext"><a>Next</a></div></div>'
        f'<div class="appSearchResultsChildren">{rows}</div>',
        "Search",
    )


def listing(page_no: int, labels, has_next: bool, linked=()) -> str:
    rows = "".join(
        f'<div class="appRepeaterRowContent {"appRowOdd appRowFirst" if i == 0 else "appRowEven"}">'
        f'<a class="appItemSearchResult"><span class="appReceiveFocus">{esc(lab)}</span></a></div>'
        for i, lab in enumerate(labels)
    )
    nxt = "appNext appNextEnabled" if has_next else "appNext"
    links = "".join(f"<a>{n}</a>" for n in linked)
    return page(
        f'<div class="appPagerContainerHeader"><div class="appPages"><span>{page_no}</span>{links}</div>'
        f'<div class="{nxt}"><a>Next</a></div></div>'
        f'<div class="appSearchResultsChildren">{rows}</div>',
        "Search",
    )


CAPTURE_DDL = (
    "capture_id BIGINT, visit_id BIGINT, request_key STRING, tab STRING, page_no INT, "
    "url STRING, html STRING, captured_at TIMESTAMP, loaded_at TIMESTAMP"
)


def captures(spark, rows):
    """rows: (capture_id, visit_id, request_key, tab, html[, page_no[, url]])."""
    base = dt.datetime(2024, 1, 1)
    data = []
    for r in rows:
        cid, vid, key, tab, html = r[:5]
        page_no = r[5] if len(r) > 5 else 1
        url = r[6] if len(r) > 6 else URL
        t = base + dt.timedelta(minutes=cid)
        data.append((cid, vid, key, tab, page_no, url, html, t, t))
    return spark.createDataFrame(data, CAPTURE_DDL)


def lookup_visit(vid: int, key: str, start_cid: int, gen=None, addr=None, dirs=None, srch=None, par=None):
    """Rows of one complete lookup visit (search, general, addresses, directors)."""
    label = f"ALPHA CO ({key})"
    rows = [(start_cid, vid, key, "search", srch if srch is not None else search((label,)))]
    if gen is not False:
        rows.append((start_cid + 1, vid, key, "general", gen or general(label=label)))
    if par:
        rows.append((start_cid + 2, vid, key, "parent", par))
    if addr is not False:
        rows.append((start_cid + 3, vid, key, "addresses", addr or addresses()))
    if dirs is not False:
        rows.append((start_cid + 4, vid, key, "directors", dirs or directors(current=[person(1)])))
    return rows
