"""Salvaged records, archive pruning, revisit plans and field location."""

import itertools
import os

import pytest
from pyspark.sql import functions as F

from regharvest.operators.extract import extract_fields
from regharvest.operators.locate import best_rules, locate_fields, selector_spec
from regharvest.operators.numbering import number_in_order
from regharvest.operators.revisits import DAY, daily_lists
from regharvest.plans import jobs as J
from regharvest.schema import RECORD_DDL, RECORD_FIELDS, VALUE_FIELDS
from regharvest.sources.tables import read_table
import pagekit as P


@pytest.fixture(scope="module", params=["odd", "sf0.01"])
def tables(request, spark, data_root):
    folder = os.path.join(data_root, request.param)
    return {t: read_table(spark, folder, t) for t in ("captures", "allowed_hosts", "store_records")}


@pytest.fixture
def hosts(spark):
    return spark.createDataFrame([("register.example", "")], "host_suffix STRING, note STRING")


# -- salvage --------------------------------------------------------------------------

def test_failed_visits_keep_what_did_load(spark, scratch, hosts):
    ids = [f"0000000{i}" for i in range(8)]
    rows = [
        *P.lookup_visit(1, ids[1], 10, addr=P.addresses(email=None)),
        *P.lookup_visit(2, ids[2], 20, gen=P.general(activities=(("Trade", "Retail"), ("Farming",)))),
        *P.lookup_visit(3, ids[3], 30, dirs=False),
        *P.lookup_visit(4, ids[4], 40, gen=P.general(overseas=True)),
        *P.lookup_visit(5, ids[5], 50, gen=False, par=P.parent()),
        *P.lookup_visit(6, ids[6], 60),
        (70, 7, ids[7], "search", P.search(())),
        (80, 8, ids[3], "search", P.search()),
        *P.lookup_visit(9, ids[1], 90, gen=False),
    ]
    store = spark.createDataFrame([(ids[1], "old", *[None] * 14), ("kept", "old", *[None] * 14)], RECORD_DDL)
    partial = {r["visit_id"]: r for r in J.run_salvage(P.captures(spark, rows), hosts, store, scratch).collect()}
    assert partial.keys() == {1, 2, 3, 4, 5, 9}
    always_null = {"previous_names", "parent_company"}
    general = {f for f in VALUE_FIELDS if f not in ("addresses", "directors")}

    def missing(visit):
        return {f for f in VALUE_FIELDS if partial[visit][f] is None} - always_null

    assert missing(1) == {"addresses"} and missing(2) == {"business_activities"} and missing(3) == {"directors"}
    assert missing(4) == set() and partial[4]["parent_company"] is None
    assert missing(5) == general - always_null and partial[5]["parent_company"] is None

    merged = {r["company_id"]: r for r in spark.read.parquet(J.latest_store_snapshot(spark, f"{scratch}/store")).collect()}
    assert merged.keys() == {*ids[1:7], "kept"}
    assert merged[ids[1]]["company_name_in_english"] == "ALPHA CO" and merged[ids[1]]["addresses"] == partial[9]["addresses"]
    assert {tuple(r) for r in spark.read.parquet(f"{scratch}/to_fetch").collect()} == {
        (ids[2], "general"), (ids[3], "directors"), (ids[4], "parent"), (ids[5], "general"),
    }


# -- pruning --------------------------------------------------------------------------


def test_a_value_keeps_the_visit_it_came_from(spark, scratch, hosts):
    key = "00000007"
    rows = [
        *P.lookup_visit(1, key, 10),
        *P.lookup_visit(2, key, 20, gen=P.general(previous=("OLD NAME",))),
        *P.lookup_visit(3, key, 30, dirs=False),
        *P.lookup_visit(4, key, 40),
        *P.lookup_visit(5, key, 50, dirs=False),
    ]
    spent = J.run_prune(P.captures(spark, rows), hosts, scratch).collect()
    assert sorted((r["visit_id"], r["superseded_by"], r["snapshots"]) for r in spent) == [(1, 4, 4), (3, 4, 3)]


# -- revisits -------------------------------------------------------------------------


def test_numbers_run_on_over_ranges_and_days(spark):
    rows = spark.range(20_000).select(F.lpad(F.col("id").cast("string"), 8, "0").alias("company_id"), F.pmod(F.xxhash64("id"), F.lit(50)).alias("score"))
    placed = number_in_order(rows.repartition(8), [F.desc("score"), F.asc("company_id")], "place").withColumn("day", F.floor((F.col("place") - 1) / 8640) + 1)
    ordered = [r["company_id"] for r in sorted(rows.collect(), key=lambda r: (-r["score"], r["company_id"]))]
    assert [r["company_id"] for r in sorted(placed.collect(), key=lambda r: r["place"])] == ordered
    days = {r["day"]: r["company_ids"].split(",") for r in daily_lists(placed).collect()}
    assert days == {1: ordered[:8640], 2: ordered[8640:17280], 3: ordered[17280:]}
    assert DAY == 86400 * 10**6


# -- locating fields ------------------------------------------------------------------

def test_rules_read_the_first_element_exactly(spark):
    # Made-up pages: the value also stands in a script, in a later element of the same rule, and with another case.
    first = '<div class="a b"><div>x</div><div>Caf&eacute; &amp; Co<b>!</b></div></div><script><div class="s"><div>x</div></div></script>'
    other = '<div class="a b"><p>-</p><div>X</div><div>none</div></div><div class="a b"><div>x</div><div>Café &amp; Co</div></div><p class="c"><div>x</div>'
    rows = [(1, 1, "7", "general", first), (1, 1, "7", "general", first), (2, 2, "7", "general", other), (3, 3, "8", "general", first)]
    record = {f: None for f in RECORD_FIELDS} | {"company_id": "7", "company_status": "x", "company_name_in_english": "Café & Co", "incorporation_date": "  "}
    store = spark.createDataFrame([tuple(record.values())], RECORD_DDL)
    found = {tuple(r) for r in locate_fields(P.captures(spark, rows), store).collect()}
    assert found == {("company_status", "general", "a b", 1, 2, 1), ("company_name_in_english", "general", "a b", 2, 2, 1)}


def test_located_rules_extract_known_values(spark):
    pages, records = [], []
    for i in range(1, 5):
        key = f"{i:08d}"
        pages += P.lookup_visit(i, key, 10 * i, gen=P.general(english=f"COMPANY {i}", status=f"state {i}"), addr=P.addresses(email=f"{i}@company.example"))
        contact = (None, None, f"{i}@company.example", None)
        records.append({f: None for f in RECORD_FIELDS} | {"company_id": key, "company_status": f"state {i}", "addresses": (None, None, contact, None)})
    captures = P.captures(spark, pages)
    best = best_rules(locate_fields(captures, spark.createDataFrame([tuple(r.values()) for r in records], RECORD_DDL)))
    spec = selector_spec(best, "general")
    assert spec.keys() == {"company_status"}
    read = extract_fields(captures.where("tab = 'general'"), spec).collect()
    assert {(r["request_key"], r["company_status"]) for r in read} == {(f"{i:08d}", f"state {i}") for i in range(1, 5)}
    email = "addresses.postal_office_address.contact_email"
    read = extract_fields(captures.where("tab = 'addresses'"), selector_spec(best, "addresses")).collect()
    assert {r[email] for r in read} == {f"{i}@company.example" for i in range(1, 5)}
