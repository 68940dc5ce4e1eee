"""Reports and jobs on one small made-up register: three listing walks, lookups and position visits."""

import pytest
from pagekit import addresses, captures, directors, general, listing, lookup_visit, person, search

from regharvest.operators import listing as LS
from regharvest.operators.visits import split_rejects, visits_of
from regharvest.plans import jobs as J
from regharvest.plans import reports as R
from regharvest.schema import RECORD_DDL

A, B, C, D = "ALPHA (00000001)", "BETA (00000002)", "GAMMA (00000003)", "DELTA (00000004)"
OTHER = "OMEGA (00000007)"


def walk(visit, start, *pages):
    """A complete listing walk: only its last page has no Next."""
    return [
        (start + i, visit, "000", "listing", listing(i + 1, labels, i + 1 < len(pages)), i + 1)
        for i, labels in enumerate(pages)
    ]


def position_visit(visit, position, start, label, overseas=False, tabs=("general", "addresses", "directors")):
    html = {"general": general(label=label, overseas=overseas), "addresses": addresses(), "directors": directors([person(1)])}
    return [(start + i, visit, str(position), t, html[t]) for i, t in enumerate(tabs)]


@pytest.fixture(scope="module")
def register(spark):
    rows = [
        *walk(10, 1, [A, B], [C]),
        *walk(20, 11, [A, D], [C]),
        (21, 30, "000", "listing", listing(1, [B], True), 1),  # stops early
        *lookup_visit(100, "00000001", 101),
        *lookup_visit(101, "00000001", 111, gen=general(label=A, status="Removed")),
        *lookup_visit(102, "00000002", 121, dirs=False),
        *lookup_visit(103, "00000003", 131, gen=general(label=OTHER), srch=search((OTHER, C))),
        *lookup_visit(104, "00000005", 141, gen=general(label="EPSILON (00000005)", overseas=True)),
        *position_visit(105, 601, 151, "ZETA (00000006)", overseas=True),
    ]
    return captures(spark, rows + rows[:3])  # some pages are delivered twice


@pytest.fixture(scope="module")
def done_log(spark):
    lines = [(1, "ids", "00000003"), (2, "ordinals", "1,2"), (3, "ordinals", "201")]
    return spark.createDataFrame(lines, "line_no BIGINT, ledger STRING, line STRING")


@pytest.fixture(scope="module")
def store(spark):
    return spark.createDataFrame([("00000001",), ("00000008",)], "company_id STRING")


def got(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_growth_between_complete_walks(register):
    rows = R.register_growth(LS.listing_pages(register)).select("visit_id", "listed", "added", "removed")
    assert got(rows) == [(10, 3, 3, 0), (20, 3, 1, 1)]


def test_positions_that_moved(register, done_log):
    assert got(R.position_drift(LS.listing_pages(register), done_log)) == [(2, "00000002", "00000004")]


def test_work_left(spark, register, done_log):
    assert got(R.next_work_ids(LS.listing_pages(register), register, done_log)) == [("00000004", 2)]
    cell = "00000001,00000002,00000003,,00000009,00000001"
    lists = spark.createDataFrame([(1, cell)], "list_id BIGINT, company_ids STRING")
    assert got(R.id_list_progress(lists, done_log, register)) == [(1, 4, 1, 1, 1, 1)]


def test_visit_reports(register):
    v = visits_of(register)
    assert got(R.visit_outcomes(v)) == [
        ("00000001", 2, 2, 100, 101, False, False),
        ("00000002", 1, 0, None, 102, True, True),
        ("00000003", 1, 1, 103, 103, False, False),
        ("00000005", 1, 0, None, 104, True, True),
    ]
    assert got(R.visit_field_changes(v)) == [("00000001", 100, 101, "company_status", "Registered", "Removed")]
    assert got(R.search_hit_mismatch(v)) == [(103, "00000003", "00000007", "00000007")]
    assert got(R.overseas_visit_gaps(v)) == [
        (104, "00000005", "lookup", "00000005"), (105, "601", "position", "00000006"),
    ]
    assert got(R.reject_summary(split_rejects(v))) == [
        ("missing_tab", "directors", 1, 1), ("missing_tab", "parent", 2, 2),
    ]


def test_store_against_the_latest_walk(register, store):
    assert got(R.store_listing_reconcile(store, LS.listing_pages(register))) == [
        ("00000003", "not_stored", C), ("00000004", "not_stored", D), ("00000008", "not_listed", None),
    ]


@pytest.fixture(scope="module")
def hosts(spark):
    return spark.createDataFrame([("register.example",)], "host_suffix STRING")


def test_position_job_keeps_complete_local_companies(spark, scratch, done_log, hosts):
    pages = captures(
        spark,
        position_visit(1, 700, 1, "KAPPA (00000011)")
        + position_visit(2, 701, 11, "LAMBDA (00000012)", overseas=True)
        + position_visit(3, 702, 21, "SIGMA (00000013)", tabs=("general", "addresses")),
    )
    empty = spark.createDataFrame([], RECORD_DDL)
    new = J.run_fetch_by_position(
        spark, pages, done_log, hosts, empty, f"{scratch}/store", f"{scratch}/out", f"{scratch}/done"
    )
    assert got(new.select("company_id")) == [("00000011",)]
    assert got(spark.read.text(f"{scratch}/done")) == [("700",)]
    assert got(spark.read.parquet(f"{scratch}/out/rejects")) == [(3, "702", "missing_tab", "directors")]


def test_refresh_continues_from_its_own_files(spark, scratch, register, done_log, hosts):
    old = spark.createDataFrame([(c, *[None] * 15) for c in ("00000008", "00000003")], RECORD_DDL)
    first = J.run_refresh(register, hosts, done_log, old, scratch)
    # 00000003 is done already, 00000002 failed and 00000004 was never looked up.
    assert got(first.select("company_id", "company_status")) == [("00000001", "Removed"), ("00000003", None), ("00000008", None)]
    assert got(spark.read.text(f"{scratch}/ledger")) == [("00000001",)]
    again = J.run_refresh(register, hosts, done_log, old, scratch)
    assert got(again) == got(first)
    assert got(spark.read.text(f"{scratch}/ledger")) == [("00000001",)]
    rejects = spark.read.parquet(f"{scratch}/runs/*/rejects").distinct()
    assert got(rejects) == [(102, "00000002", "missing_tab", "directors")]


def test_refresh_takes_listed_ids_exactly(spark, scratch, hosts):
    """Made-up listing ids with blanks or a quote are other ids than the companies that were visited."""
    labels = ["FIRST ( 00000001)", 'QUOTED (00000002")', "GAMMA (00000003)", "LAST (00000004 )"]
    visits = [row for i in range(1, 5) for row in lookup_visit(100 + i, f"0000000{i}", 100 + 10 * i)]
    none = spark.createDataFrame([], "line_no BIGINT, ledger STRING, line STRING")
    stored = J.run_refresh(captures(spark, [*walk(10, 1, labels), *visits]), hosts, none, spark.createDataFrame([], RECORD_DDL), scratch)
    assert [r.company_id for r in stored.collect()] == ["00000003"]
