"""Section extraction on hand-built pages, including odd ones."""

from pagekit import NBSP, addresses, captures, cell, directors, general, parent, person, search

from regharvest.operators import sections as S


def one(df):
    rows = df.collect()
    assert len(rows) == 1, rows
    return rows[0]


def test_general_scalars_blanks_and_inline_markup(spark):
    caps = captures(
        spark,
        [
            (1, 10, "00000001", "general", general(status=NBSP)),
            (2, 11, "00000002", "general", general(status=NBSP * 2)),
            (3, 12, "00000003", "general", general(raw_values={"original_entity_identifier": "x<i>y</i>z"})),
            (4, 13, "00000004", "general", general(raw_values={"original_entity_identifier": "<i>y</i>z"})),
            (5, 14, "00000005", "general", general(khmer=None)),  # not ready: no Khmer name cell
        ],
    )
    rows = {r["capture_id"]: r for r in S.company_general(caps).collect()}
    assert set(rows) == {1, 2, 3, 4}
    assert rows[1]["company_status"] is None
    assert rows[2]["company_status"] == NBSP * 2
    assert rows[3]["original_entity_identifier"] == "x"
    assert rows[4]["original_entity_identifier"] is None
    assert rows[1]["company_name_in_english"] == "ALPHA CO"
    assert rows[1]["company_id"] == "00000001"


def test_duplicate_deliveries_collapse(spark):
    g = general()
    caps = captures(spark, [(1, 10, "00000001", "general", g), (1, 10, "00000001", "general", g)])
    assert S.company_general(caps).count() == 1


def test_employee_counts(spark):
    caps = captures(
        spark,
        [
            (1, 10, "k", "general", general(employees=("0", NBSP, "00", None))),
            (2, 11, "k", "general", general(employees=("0", "0", "", NBSP))),
        ],
    )
    r = one(S.employee_counts(caps))
    assert (r["male"], r["female"], r["number_of_cambodian_employees"], r["number_of_foreign_employees"]) == (
        None,
        None,
        "00",
        None,
    )


def test_activities_and_previous_names(spark):
    caps = captures(
        spark,
        [
            (1, 10, "k", "general", general(activities=(("A", "B"), ("C", "D")), previous=("OLD", "OLDER"))),
            (2, 11, "k", "general", general(activities=(), previous=())),
            (3, 12, "k", "general", general(activities=(("only objective",),))),
        ],
    )
    acts = sorted((r["capture_id"], r["row_no"], r["objective"], r["main_business_activities"]) for r in S.business_activities(caps).collect())
    assert acts == [(1, 0, "A", "B"), (1, 1, "C", "D"), (3, 0, "only objective", None)]
    names = one(S.previous_names_table(caps))
    assert names["names"] == ["OLD", "OLDER"]
    assert (names["start_date"], names["end_date"]) == ("01/01/2020", "01/02/2020")


def test_overseas_and_header(spark):
    caps = captures(
        spark,
        [
            (1, 10, "00000003", "general", general(overseas=True, label="A (X) (Y) CO (0003)")),
            (2, 11, "00000004", "general", general(label="no brackets")),
        ],
    )
    flags = {r["capture_id"]: r["is_overseas"] for r in S.classify_overseas(caps).collect()}
    assert flags == {1: True, 2: False}
    ids = {r["capture_id"]: (r["header_id"], r["legacy_id"]) for r in S.company_header_id(caps).collect()}
    assert ids == {1: ("0003", "Y"), 2: ("no brackets", "no brackets")}


def test_parent_company(spark):
    caps = captures(
        spark,
        [
            (1, 10, "k", "parent", parent({"further_details_of_jurisdiction_of_parent_company": "0"})),
            (2, 11, "k", "parent", parent({"country_of_registration_of_parent_company": NBSP})),
        ],
    )
    rows = {r["capture_id"]: r for r in S.parent_company(caps).collect()}
    assert rows[1]["further_details_of_jurisdiction_of_parent_company"] is None
    assert rows[2]["country_of_registration_of_parent_company"] == NBSP
    assert rows[2]["full_name_of_parent_company"] == "p-full_name_of_parent_company"


def test_addresses(spark):
    hist = [("Old 1", "01/01/2020", "01/06/2020"), ("Old 2", "01/06/2020", None)]
    post_hist = [("PO Old", "01/02/2020", "01/03/2021")]
    caps = captures(
        spark,
        [
            (1, 10, "k", "addresses", addresses(physical_history=hist, postal_history=post_hist, email=NBSP)),
            (2, 11, "k", "addresses", addresses(email=None)),
        ],
    )
    phys = sorted(tuple(r[2:]) for r in S.physical_address_history(caps).collect())
    assert phys == [(0, "Old 1", "01/01/2020", "01/06/2020"), (1, "Old 2", "01/06/2020", None)]
    post = [tuple(r[2:]) for r in S.postal_address_history(caps).collect()]
    assert post == [(0, "PO Old", "01/02/2020", "01/03/2021")]  # its own two dates
    postal = one(S.postal_address(caps))  # the page without an email cell gives no row
    assert postal["capture_id"] == 1 and postal["contact_email"] == NBSP
    assert S.physical_address(caps).count() == 2


def test_directors_read_within_rows(spark):
    first_lacks_phone = [person(1, telephone=None), person(2)]
    eleven = [person(i) for i in range(11)]
    caps = captures(
        spark,
        [
            (1, 10, "k", "directors", directors(current=first_lacks_phone, former=[person(9)])),
            (2, 11, "k", "directors", directors(current=eleven)),
            (3, 12, "k", "directors", directors(current=first_lacks_phone)),
        ],
    )
    cur = {(r["capture_id"], r["row_no"]): r for r in S.current_directors(caps).collect()}
    assert cur[(1, 0)]["telephone"] is None
    assert cur[(1, 1)]["telephone"] == "555-0002"
    assert sorted(k[1] for k in cur if k[0] == 2) == list(range(11))
    former = one(S.former_directors(caps))
    assert S.current_directors(caps).where("capture_id = 3").count() == 2
    assert former["ceased"] == "01/01/2023" and former["name_english"] == "PERSON 9"
    zipped = S.zip_director_fields(caps).collect()
    # The positional rule fails on the tab whose telephone list is short, and
    # elsewhere shifts later values, borrowing a former director's telephone.
    assert {r["capture_id"] for r in zipped} == {1, 2}
    shifted = sorted((r["row_no"], r["telephone"]) for r in zipped if r["capture_id"] == 1)
    assert shifted == [(0, "555-0002"), (1, "555-0009")]
    ordered = sorted((r for r in zipped if r["capture_id"] == 2), key=lambda r: r["row_no"])
    assert [r["name_english"] for r in ordered] == [f"PERSON {i}" for i in range(11)]


def test_first_hit(spark):
    caps = captures(
        spark,
        [
            (1, 10, "00000002", "search", search(("BETA (00000009)", "ALPHA (00000002)"))),
            (2, 11, "00000003", "search", search(())),
        ],
    )
    rows = {r["capture_id"]: r for r in S.first_hit(caps).collect()}
    assert (rows[1]["first_label"], rows[1]["hit_id"], rows[1]["hits"]) == ("BETA (00000009)", "00000009", 2)
    assert (rows[2]["first_label"], rows[2]["hit_id"], rows[2]["hits"]) == (None, None, 0)


def test_ready_markers(spark):
    caps = captures(
        spark,
        [
            (1, 1, "k", "general", general()),
            (2, 1, "k", "general", general(khmer=None)),
            (3, 1, "k", "directors", directors(current=[person(1)])),
            (4, 1, "k", "directors", directors()),
            (5, 1, "k", "addresses", addresses()),
            (6, 1, "k", "addresses", addresses(physical=(None, "01/01/2020"))),
            (7, 1, "k", "parent", parent()),
            (8, 1, "k", "search", search(())),
        ],
    )
    ready = {r["capture_id"]: r["ready"] for r in S.ready_table(caps).collect()}
    assert ready == {1: True, 2: False, 3: True, 4: False, 5: True, 6: False, 7: True, 8: False}


def test_page_with_thousands_of_rows(spark):
    # Row fields are read from each row's own slice of the page, so a page
    # with thousands of rows is read in time linear in its size.
    many = [person(i) for i in range(2000)]
    caps = captures(spark, [(1, 10, "k", "directors", directors(current=many, former=[person(9999)]))])
    rows = S.current_directors(caps).collect()
    assert len(rows) == 2000
    last = max(rows, key=lambda r: r["row_no"])
    assert (last["row_no"], last["name_english"], last["telephone"]) == (1999, "PERSON 1999", "555-1999")
    assert S.former_directors(caps).first()["name_english"] == "PERSON 9999"


def test_generic_extraction_with_a_callers_spec(spark):
    from regharvest.functions.selectors import exact, has
    from regharvest.operators.extract import Field, RowSpec, extract_fields, extract_rows

    html = (
        '<div class="box"><span class="t">Title <b>bold</b></span>'
        + cell("appAttribute Kind", "k1")
        + '<div class="item">' + cell("v", "a") + "</div>"
        + '<div class="item">' + cell("v", "b") + cell("w", "x") + "</div></div>"
    )
    caps = captures(spark, [(1, 1, "k", "general", html), (2, 2, "k", "general", "<p>nothing here")])
    spec = {
        "title": Field(exact("t", "span"), value="text", required=True),
        "title_full": Field(exact("t", "span"), value="full"),
        "kind": Field(has("Kind"), within=(exact("box"),)),
        "absent": Field(has("Nope"), required=True),
    }
    rows = {r["capture_id"]: r for r in extract_fields(caps, spec).collect()}
    assert (rows[1]["title"], rows[1]["title_full"], rows[1]["kind"], rows[1]["missing"]) == ("Title ", "Title bold", "k1", ["absent"])
    assert rows[2]["missing"] == ["title", "absent"]
    items = RowSpec(row=exact("item"), within=(exact("box"),), fields={"v": Field(has("v")), "w": Field(has("w"), required=True)})
    got = sorted((r["row_no"], r["v"], r["w"], r["missing"]) for r in extract_rows(caps, items).collect())
    assert got == [(0, "a", None, ["w"]), (1, "b", "x", [])]
