"""Visit assembly and rejects on hand-built visits."""

import json

from pagekit import NBSP, addresses, captures, directors, general, lookup_visit, parent, person, search

from regharvest.operators.visits import assemble_company, split_rejects, visit_pages, visits, with_rejects


def run(spark, rows):
    v = with_rejects(visits(visit_pages(captures(spark, rows))))
    return v, assemble_company(v), split_rejects(v)


def test_complete_lookup_visit_record(spark):
    rows = lookup_visit(
        1,
        "00000007",
        1,
        gen=general(label="ALPHA CO (00000007)", activities=(), employees=("0", "0", "0", "0")),
        addr=addresses(postal_history=[("PO Old", "01/02/2020", "01/03/2021")]),
        dirs=directors(current=[person(i) for i in range(11)]),
    )
    _, recs, rej = run(spark, rows)
    assert rej.count() == 0
    r = recs.collect()[0]
    assert r["company_id"] == "00000007"
    assert json.loads(r["business_activities"]) == []
    assert r["number_of_employees"] is None and r["previous_names"] is None and r["parent_company"] is None
    addr = json.loads(r["addresses"])
    assert list(addr) == [
        "physical_office_addresses",
        "historic_office_addresses",
        "postal_office_address",
        "historic_postal_office_addresses",
    ]
    assert addr["historic_postal_office_addresses"] == [
        {"postal_registered_office_address": "PO Old", "start_date": "01/02/2020", "end_date": "01/03/2021"}
    ]
    assert addr["postal_office_address"]["contact_email"] == "c@example.com"
    d = json.loads(r["directors"])
    assert [x["name_english"] for x in d["current_directors"]] == [f"PERSON {i}" for i in range(11)]
    assert d["former_directors"] == []


def test_rejects(spark):
    rows = []
    rows += lookup_visit(1, "00000001", 10, dirs=False)  # directors tab never loaded
    rows += lookup_visit(2, "00000002", 20, addr=addresses(email=None))  # no email cell
    rows += lookup_visit(3, "00000003", 30, dirs=directors(current=[person(1, telephone=None), person(2)]))
    rows += lookup_visit(4, "00000004", 40, gen=general(overseas=True))  # overseas without a parent tab
    rows += lookup_visit(
        5, "00000005", 50, gen=general(overseas=True), par=parent(skip=("country_of_registration_of_parent_company",))
    )
    rows += [(60, 6, "00000099", "search", search(()))]  # unknown id: no result, nothing else
    rows += lookup_visit(7, "00000007", 70, addr=addresses(email=NBSP))  # NBSP email is not a reject
    _, recs, rej = run(spark, rows)
    got = sorted((r["visit_id"], r["reason"], r["field"]) for r in rej.collect())
    assert got == [
        (1, "missing_tab", "directors"),
        (2, "missing_element", "addresses.postal_office_address.contact_email"),
        (3, "missing_element", "directors.current_directors.telephone"),
        (4, "missing_tab", "parent"),
        (5, "missing_element", "parent_company.country_of_registration_of_parent_company"),
        (6, "missing_tab", "addresses"),
        (6, "missing_tab", "directors"),
        (6, "missing_tab", "general"),
        (6, "no_search_result", "search"),
    ]
    assert sorted(r["visit_id"] for r in recs.collect()) == [7]


def test_position_visit_takes_id_from_header(spark):
    label = "GAMMA (X) (Y) CO (00000042)"
    rows = [
        (1, 5, "601", "general", general(label=label)),
        (2, 5, "601", "addresses", addresses()),
        (3, 5, "601", "directors", directors(current=[person(1)])),
    ]
    v, recs, rej = run(spark, rows)
    assert v.first()["kind"] == "position"
    assert [r["company_id"] for r in recs.collect()] == ["00000042"]


def test_overseas_record_has_parent(spark):
    rows = lookup_visit(1, "00000008", 1, gen=general(overseas=True), par=parent())
    _, recs, rej = run(spark, rows)
    assert rej.count() == 0
    p = json.loads(recs.first()["parent_company"])
    assert p["full_name_of_parent_company"] == "p-full_name_of_parent_company"
    assert "further_details_of_jurisdiction_of_parent_company" in p
