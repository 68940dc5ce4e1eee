"""Listing walks, packed ids and positions."""

from pagekit import captures, listing

from regharvest.operators import listing as LS
from regharvest.sources.tables import read_packed_ids


def labels(start, n):
    return [f"CO {i} ({i:08d})" for i in range(start, start + n)]


def test_walk_stops_at_gap(spark):
    rows = [
        (1, 100, "000", "listing", listing(1, labels(1, 2), True), 1),
        (2, 100, "000", "listing", listing(2, labels(3, 2), True), 2),
        (3, 100, "000", "listing", listing(4, labels(7, 2), True), 4),
        (4, 200, "000", "listing", listing(1, labels(1, 2), True), 1),
        (5, 200, "000", "listing", listing(2, labels(3, 1), False), 2),
        (6, 300, "000", "listing", listing(2, labels(3, 1), False), 2),
    ]
    pages = LS.listing_pages(captures(spark, rows))
    walks = {r["visit_id"]: r for r in LS.walk_listing(pages).collect()}
    assert (walks[100]["pages_walked"], walks[100]["last_page"], walks[100]["complete"], walks[100]["captured_pages"]) == (2, 2, False, 3)
    assert (walks[200]["pages_walked"], walks[200]["complete"]) == (2, True)
    assert (walks[300]["pages_walked"], walks[300]["last_page"], walks[300]["complete"]) == (0, None, False)
    harvest = {r["visit_id"]: r for r in LS.harvest_walks(pages).collect()}
    assert harvest[100]["company_ids"] == "00000001,00000002,00000003,00000004"
    assert harvest[100]["id_count"] == 4
    assert harvest[300]["company_ids"] == "" and harvest[300]["id_count"] == 0


def test_packed_ids_round_trip(spark):
    rows = [
        (1, 100, "000", "listing", listing(1, labels(1, 3) + ["DUP (00000001)"], True), 1),
        (2, 100, "000", "listing", listing(2, labels(10, 2), False), 2),
    ]
    walks = LS.harvest_walks(LS.listing_pages(captures(spark, rows)))
    packed = walks.selectExpr("visit_id AS list_id", "'f' AS file_name", "current_timestamp() AS exported_at", "company_ids")
    back = [r["company_id"] for r in read_packed_ids(packed).orderBy("pos").collect()]
    assert back == ["00000001", "00000002", "00000003", "00000001", "00000010", "00000011"]


def test_pager_and_positions(spark):
    rows = [
        (1, 100, "000", "listing", listing(1, labels(1, 200), True, linked=(2, 3)), 1),
        (2, 100, "000", "listing", listing(2, labels(201, 5), False, linked=(1,)), 2),
    ]
    pages = LS.listing_pages(captures(spark, rows))
    pager = {r["page_no"]: r for r in LS.listing_pager(pages).collect()}
    assert (pager[1]["current_page"], pager[1]["linked_pages"], pager[1]["has_next"]) == (1, [2, 3], True)
    pos = {r["ordinal"]: r["company_id"] for r in LS.lookup_ordinals(pages, start=1, stop=1000).collect()}
    assert len(pos) == 205 and pos[200] == "00000200" and pos[201] == "00000201" and 206 not in pos
    assert LS.lookup_ordinals(pages).count() == 0  # default range starts at 601


def test_search_and_rule_disagreement(spark):
    rows = [(1, 100, "000", "listing", listing(1, ["A (X) (Y) CO (0003)", "B (0004)"], False), 1)]
    ids = LS.listing_ids(LS.listing_pages(captures(spark, rows)))
    assert LS.search_listing(ids, "0004").count() == 1
    assert LS.search_listing(ids, "").count() == 2
    dis = LS.label_id_rule_disagreement(ids).collect()
    assert [(r["company_id"], r["legacy_id"]) for r in dis] == [("0003", "Y")]


def test_visits_without_ready_pages_still_report(spark):
    from pagekit import page

    unloaded = page('<div class="appSearchResultsChildren"></div>', "Search")
    rows = [(1, 500, "000", "listing", unloaded, 1), (2, 100, "000", "listing", listing(1, labels(1, 1), False), 1)]
    pages = LS.listing_pages(captures(spark, rows))
    walks = {r["visit_id"]: (r["pages_walked"], r["last_page"], r["complete"], r["captured_pages"]) for r in LS.walk_listing(pages).collect()}
    assert walks == {500: (0, None, False, 0), 100: (1, 1, True, 1)}
    harvest = {r["visit_id"]: (r["id_count"], r["company_ids"]) for r in LS.harvest_walks(pages).collect()}
    assert harvest == {500: (0, ""), 100: (1, "00000001")}


def test_walk_page_gaps(spark):
    from pagekit import page

    from regharvest.plans.reports import walk_page_gaps

    unloaded = page('<div class="appSearchResultsChildren"></div>', "Search")
    rows = [
        (1, 100, "000", "listing", listing(1, labels(1, 2), True), 1),
        (2, 100, "000", "listing", listing(2, labels(3, 2), True), 2),
        (3, 100, "000", "listing", listing(4, labels(7, 2), True), 4),
        (4, 200, "000", "listing", listing(1, labels(1, 2), True), 1),
        (5, 300, "000", "listing", listing(2, labels(3, 1), False), 2),
        (6, 400, "000", "listing", listing(1, labels(1, 1), False), 1),
        (7, 500, "000", "listing", unloaded, 1),
    ]
    got = {r["visit_id"]: (r["kind"], r["last_page"], r["first_missing_page"], r["pages_after_gap"]) for r in walk_page_gaps(LS.listing_pages(captures(spark, rows))).collect()}
    assert got == {
        100: ("gap", 2, 3, [4]),
        200: ("stopped", 1, 2, []),
        300: ("no_first_page", None, 1, [2]),
        500: ("no_first_page", None, 1, []),
    }


def test_lookup_ordinals_in_a_chosen_walk(spark):
    rows = [
        (1, 100, "000", "listing", listing(1, labels(1, 3), False), 1),
        (2, 200, "000", "listing", listing(1, labels(50, 2), True), 1),  # incomplete walk
    ]
    pages = LS.listing_pages(captures(spark, rows))
    chosen = {r["ordinal"]: r["company_id"] for r in LS.lookup_ordinals(pages, start=1, stop=10, visit_id=200).collect()}
    assert chosen == {1: "00000050", 2: "00000051"}
    latest = {r["ordinal"]: r["company_id"] for r in LS.lookup_ordinals(pages, start=2, stop=10).collect()}
    assert latest == {2: "00000002", 3: "00000003"}  # the default is the latest complete walk
