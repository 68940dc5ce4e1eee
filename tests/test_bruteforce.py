"""Spark extraction against a plain-Python reading of the same rules, on the
real sample tables (odd pages included). Only the tokenizer is shared."""

import os

import pyarrow.parquet as pq
import pytest

from pagetree import parse_page
from regharvest.functions import layout as L
from regharvest.operators import listing as LS
from regharvest.operators import sections as S
from regharvest.sources.tables import read_table

NBSP = "\u00a0"


class Page:
    def __init__(self, html):
        self.nodes = [dict(zip(("no", "tag", "cls", "sib", "parent", "path", "div2", "text", "full"), n)) for n in parse_page(html)]

    def at(self, no):
        return self.nodes[no - 1] if 1 <= no <= len(self.nodes) else None

    def inside(self, n, chain):
        """Ancestors matching chain (outermost first), each inside the previous."""
        if not chain:
            return True
        *outer, last = chain
        return any(last(self.at(a)) and self.inside(self.at(a), outer) for a in n["path"])

    def find(self, test, chain=(), within=None):
        return [n for n in self.nodes if test(n) and self.inside(n, chain) and (within is None or within in n["path"])]

    def cell(self, test, chain=(), within=None, nth=1):
        found = self.find(test, chain, within)
        if len(found) < nth:
            return None
        return self.at(found[nth - 1]["div2"]) if found[nth - 1]["div2"] else None


def has(s, tag="div"):
    return lambda n: n["tag"] == tag and s in n["cls"]


def exact(s, tag="div"):
    return lambda n: n["tag"] == tag and n["cls"] == s


def text(node):
    return None if node is None else node["text"]


def clean(v):
    return None if v in (NBSP, "") else v


def pages(data_dir, tab):
    t = pq.read_table(os.path.join(data_dir, "captures.parquet"), columns=["capture_id", "visit_id", "request_key", "tab", "html"]).to_pylist()
    seen = {}
    for r in t:
        if r["tab"] == tab and r["capture_id"] not in seen:
            seen[r["capture_id"]] = r
    return list(seen.values())


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def data_dir(request, data_root):
    return os.path.join(data_root, request.param)


def test_general_scalars(spark, data_dir):
    expected = set()
    for r in pages(data_dir, "general"):
        p = Page(r["html"])
        if not any(n["div2"] for n in p.find(has(L.KHMER_NAME))):
            continue
        vals = {f: clean(text(p.cell(has(m)))) for f, m in L.GENERAL_MARKERS.items()}
        label = p.find(exact(L.ENGLISH_NAME_LABEL), (exact(L.SELECTED_TAB),))
        eng = None
        if label:
            parent = p.at(label[0]["parent"])
            eng = clean(text(p.at(parent["div2"]))) if parent and parent["div2"] else None
        vals["company_name_in_english"] = eng
        expected.add((r["capture_id"], r["request_key"]) + tuple(vals[f] for f in sorted(vals)))
    got = S.company_general(read_table(spark, data_dir, "captures")).collect()
    got = {(g["capture_id"], g["company_id"]) + tuple(g[f] for f in sorted(L.GENERAL_MARKERS.keys() | {"company_name_in_english"})) for g in got}
    assert got == expected


def test_directors(spark, data_dir):
    expected = set()
    for r in pages(data_dir, "directors"):
        p = Page(r["html"])
        if not any(n["div2"] for n in p.find(has("individualNameEnglish"), (exact(L.SELECTED_TAB),))):
            continue
        for i, row in enumerate(p.find(has(L.DIALOG_ROW), (exact(L.CURRENT_EXACT),))):
            vals = tuple(text(p.cell(has(m), within=row["no"])) for m in L.DIRECTOR_MARKERS.values())
            expected.add((r["capture_id"], i) + vals)
    got = {(g["capture_id"], g["row_no"]) + tuple(g[f] for f in L.DIRECTOR_MARKERS) for g in S.current_directors(read_table(spark, data_dir, "captures")).collect()}
    assert got == expected


def test_postal_address(spark, data_dir):
    expected = set()
    for r in pages(data_dir, "addresses"):
        p = Page(r["html"])
        ready = any(n["div2"] for n in p.find(has(L.ADDRESS_CELL), (has(L.CURRENT), has(L.PHYSICAL_ADDRESS))))
        if not ready:
            continue
        boxes = p.find(has(L.POSTAL_ADDRESS))
        box = boxes[0]["no"] if boxes else -1
        vals = (
            p.cell(has(L.ADDRESS_CELL), within=box),
            p.cell(has(L.START_DATE), within=box),
            p.cell(has(L.EMAIL)),
            p.cell(has(L.PHONE)),
        )
        if all(v is not None for v in vals):
            expected.add((r["capture_id"],) + tuple(text(v) for v in vals))
    got = {
        (g["capture_id"], g["postal_registered_office_address"], g["start_date"], g["contact_email"], g["contact_telephone_number"])
        for g in S.postal_address(read_table(spark, data_dir, "captures")).collect()
    }
    assert got == expected


def test_listing_labels(spark, data_dir):
    expected = set()
    for r in pages(data_dir, "listing"):
        p = Page(r["html"])
        if not p.find(exact(L.FIRST_ROW)):
            continue
        for i, s in enumerate(p.find(exact(L.RESULT_LABEL, "span"), (exact(L.RESULTS_BOX),))):
            lab = s["text"]
            cid = lab if lab is None or "(" not in lab else lab.rsplit("(", 1)[1].split(")")[0]
            expected.add((r["capture_id"], i + 1, lab, cid))
    rows = LS.listing_ids(LS.listing_pages(read_table(spark, data_dir, "captures"))).collect()
    assert {(g["capture_id"], g["slot"], g["label"], g["company_id"]) for g in rows} == expected


def cell_found(p, test, chain=(), within=None, nth=1):
    found = p.find(test, chain, within)
    return len(found) >= nth and found[nth - 1]["div2"] > 0


def python_rejects(data_dir):
    """Plain-Python reading of the reject rules over every visit."""
    t = pq.read_table(os.path.join(data_dir, "captures.parquet"), columns=["capture_id", "visit_id", "request_key", "tab", "html"]).to_pylist()
    by_visit = {}
    for r in t:
        if r["tab"] != "listing":
            by_visit.setdefault(r["visit_id"], {})[r["capture_id"]] = r
    sel = exact(L.SELECTED_TAB)
    ready_rules = {
        "general": lambda p: any(n["div2"] for n in p.find(has(L.KHMER_NAME))),
        "parent": lambda p: any(n["div2"] for n in p.find(has("Attribute-ParentCompanyName"), (sel,))),
        "addresses": lambda p: any(n["div2"] for n in p.find(has(L.ADDRESS_CELL), (has(L.CURRENT), has(L.PHYSICAL_ADDRESS)))),
        "directors": lambda p: any(n["div2"] for n in p.find(has("individualNameEnglish"), (sel,))),
    }
    out = set()
    for vid, caps in by_visit.items():
        rows = [caps[c] for c in sorted(caps)]
        key = rows[0]["request_key"]
        searches = [r for r in rows if r["tab"] == "search"]
        if searches:
            kind = "lookup"
        elif key.isdigit() and key.isascii():
            kind = "position"
        else:
            continue
        chosen = {}
        for r in rows:
            if r["tab"] in ready_rules and r["tab"] not in chosen:
                p = Page(r["html"])
                if ready_rules[r["tab"]](p):
                    chosen[r["tab"]] = p
        rej = set()
        if kind == "lookup":
            sp = Page(searches[0]["html"])
            if not sp.find(has(L.SEARCH_RESULT, "a"), (has(L.FIRST_ROW),)):
                rej.add(("no_search_result", "search"))
        g = chosen.get("general")
        overseas = False
        if g is not None:
            spans = [n for n in g.nodes if n["tag"] == "span" and n["text"] == "Parent Company"]
            for s in spans:
                a = g.at(s["parent"]); li = a and g.at(a["parent"]); ul = li and g.at(li["parent"]); box = ul and g.at(ul["parent"])
                if a and a["tag"] == "a" and li and li["tag"] == "li" and li["sib"] == 2 and ul and ul["tag"] == "ul" and box and box["tag"] == "div" and L.OVERSEAS_TABS in box["cls"]:
                    overseas = True
            for row in g.find(has(L.ACTIVITY_ROW), (has(L.ACTIVITIES_BOX),)):
                vals = g.find(exact(L.ATTR_VALUE), within=row["no"])
                if len(vals) < 1:
                    rej.add(("missing_element", "business_activities.objective"))
                if len(vals) < 2:
                    rej.add(("missing_element", "business_activities.main_business_activities"))
        for tab in ("general", "addresses", "directors") + (("parent",) if overseas else ()):
            if tab not in chosen:
                rej.add(("missing_tab", tab))
        if overseas and "parent" in chosen:
            p = chosen["parent"]
            for f, m in L.PARENT_MARKERS.items():
                if not cell_found(p, has(m), (sel,)):
                    rej.add(("missing_element", f"parent_company.{f}"))
        a = chosen.get("addresses")
        if a is not None:
            pre = "addresses.physical_office_addresses."
            if not cell_found(a, has(L.ADDRESS_CELL), (has(L.CURRENT), has(L.PHYSICAL_ADDRESS))):
                rej.add(("missing_element", pre + "Physical_registered_office_address"))
            if not cell_found(a, has(L.START_DATE), (has(L.CURRENT),)):
                rej.add(("missing_element", pre + "start_date"))
            boxes = a.find(has(L.POSTAL_ADDRESS))
            box = boxes[0]["no"] if boxes else -1
            pre = "addresses.postal_office_address."
            for f, ok in (
                ("postal_registered_office_address", cell_found(a, has(L.ADDRESS_CELL), within=box)),
                ("start_date", cell_found(a, has(L.START_DATE), within=box)),
                ("contact_email", cell_found(a, has(L.EMAIL))),
                ("contact_telephone_number", cell_found(a, has(L.PHONE))),
            ):
                if not ok:
                    rej.add(("missing_element", pre + f))
            phys_rows = a.find(has(L.DIALOG_ROW), (has(L.PHYSICAL_BOX), exact(L.HISTORIC_EXACT)))
            hist_content = a.find(exact(L.POSTAL_HISTORY_ROWS), (has(L.POSTAL_BOX), exact(L.HISTORIC_EXACT), has(L.POSTAL_HISTORY_BOX)))
            postal_rows = [n for n in a.nodes if n["tag"] == "div" and any(n["parent"] == c["no"] for c in hist_content)]
            for rows_, pre, addr in ((phys_rows, "addresses.historic_office_addresses.", "physical_registered_office_address"), (postal_rows, "addresses.historic_postal_office_addresses.", "postal_registered_office_address")):
                for r in rows_:
                    for f, ok in (
                        (addr, cell_found(a, has(L.ADDRESS_CELL), within=r["no"])),
                        ("start_date", cell_found(a, has(L.DATE_CELL), within=r["no"])),
                        ("end_date", cell_found(a, has(L.DATE_CELL), within=r["no"], nth=2)),
                    ):
                        if not ok:
                            rej.add(("missing_element", pre + f))
        d = chosen.get("directors")
        if d is not None:
            for chain, pre, extra in (((exact(L.CURRENT_EXACT),), "directors.current_directors.", {}), ((exact(L.HISTORIC_EXACT),), "directors.former_directors.", {"ceased": L.CEASED})):
                for r in d.find(has(L.DIALOG_ROW), chain):
                    for f, m in {**L.DIRECTOR_MARKERS, **extra}.items():
                        if not cell_found(d, has(m), within=r["no"]):
                            rej.add(("missing_element", pre + f))
        out |= {(vid, key) + x for x in rej}
    return out


def test_rejects_match_a_plain_reading_of_the_rules(spark, data_dir):
    from regharvest.operators.visits import split_rejects, visit_pages, visits, with_rejects

    caps = read_table(spark, data_dir, "captures")
    got = {tuple(r) for r in split_rejects(with_rejects(visits(visit_pages(caps)))).collect()}
    assert got == python_rejects(data_dir)
