"""Company history, board terms, groups and typed tables, against plain-Python readings."""

import datetime as dt
import itertools
import os
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from regharvest.operators import flat
from regharvest.operators.history import company_history, director_terms
from regharvest.operators.store import upsert_records
from regharvest.operators.visits import typed_records, visits_of
from regharvest.plans.reports import company_groups
from regharvest.schema import RECORD_DDL, RECORD_FIELDS, SCALAR_FIELDS
from regharvest.sources.tables import read_table
from regharvest.storage import materialize


@pytest.fixture(scope="module")
def visits(spark, data_root):
    return materialize(visits_of(read_table(spark, os.path.join(data_root, "odd"), "captures")))


@pytest.fixture(scope="module")
def store(spark, data_root):
    return read_table(spark, os.path.join(data_root, "odd"), "store_records")


@pytest.fixture(scope="module")
def records(visits):
    """Complete visits by company, in order."""
    by_company = defaultdict(list)
    for r in sorted(typed_records(visits).collect(), key=lambda r: r["visit_id"]):
        if r["company_id"] is not None:
            by_company[r["company_id"]].append(r)
    return by_company


def blank(text):
    return not (text or "").strip(" \u00a0")


def test_history_lists_each_value_that_took_effect(visits, store, records):
    expected = set()
    stored = {r["company_id"]: r for r in store.collect()}
    for company, field in itertools.product(stored.keys() | records.keys(), SCALAR_FIELDS):
        held = []
        old = [(None, None, stored[company][field])] if company in stored else []
        for visit, seen, value in old + [(r["visit_id"], r["first_captured_at"], r[field]) for r in records[company]]:
            if value is not None and (not held or held[-1][2] != value):
                held.append((visit, seen, value))
        for i, (visit, seen, value) in enumerate(held):
            until = held[i + 1][0] if i + 1 < len(held) else None
            expected.add((company, field, i + 1, value, "visit" if visit else "store", visit, seen, until))
    rows = [tuple(r) for r in company_history(visits, store).collect()]
    assert len(rows) == len(expected) and set(rows) == expected
    assert any(r[2] > 1 for r in rows)


def test_values_in_force_equal_the_merged_store(visits, store):
    updates = typed_records(visits).where("company_id IS NOT NULL").select(*RECORD_FIELDS, F.col("visit_id").alias("seq"))
    merged = {
        (r["company_id"], f): r[f] for r in upsert_records(store, updates).collect() for f in SCALAR_FIELDS if r[f] is not None
    }
    current = company_history(visits, store).where("until_visit IS NULL").collect()
    assert {(r["company_id"], r["field"]): r["value"] for r in current} == merged


def test_board_terms(visits, records):
    expected = {}
    for company, seen in records.items():
        people = {}
        for r in seen:
            board = r["directors"]
            for d in board["current_directors"] or []:
                p = people.setdefault((d["name_khmer"], d["name_english"]), {"on": [], "ceased": None})
                p["on"].append((r["visit_id"], r["first_captured_at"]))
            for d in board["former_directors"] or []:
                p = people.setdefault((d["name_khmer"], d["name_english"]), {"on": [], "ceased": None})
                p["ceased"] = d["ceased"]
        for names, p in people.items():
            if not all(map(blank, names)):
                on = p["on"] or [(None, None)]
                current = on[-1][0] == seen[-1]["visit_id"]
                expected[(company, *names)] = (on[0][0], on[-1][0], on[0][1], on[-1][1], current, p["ceased"])
    rows = director_terms(visits).collect()
    assert {tuple(r)[:3]: tuple(r)[3:] for r in rows} == expected and len(rows) == len(expected)


def test_groups_follow_chains_of_shared_directors(spark):
    # Made-up boards: a-b share X, b-c share Y (twice on c), d shares only blanks, e has no directors.
    boards = {"b": ["X", "Y"], "a": ["X", "x"], "c": ["Y", "Y", None], "d": ["", "\u00a0 ", "Z"], "f": ["", "\u00a0 ", None], "e": None}
    rows = [
        (c, None if names is None else {"current_directors": [{"name_english": n} for n in names], "former_directors": []})
        for c, names in boards.items()
    ]
    merged = spark.createDataFrame(
        rows, "company_id STRING, directors STRUCT<current_directors: ARRAY<STRUCT<name_english: STRING>>, former_directors: ARRAY<STRING>>"
    )
    assert sorted(tuple(r) for r in company_groups(merged).collect()) == [
        ("a", "a", 3, 1), ("b", "a", 3, 2), ("c", "a", 3, 1), ("d", "d", 1, 0), ("e", "e", 1, 0), ("f", "f", 1, 0),
    ]


def test_typed_tables_set_aside_what_does_not_convert(spark, scratch):
    from regharvest.plans.jobs import run_typed_tables

    # Made-up records with odd dates and counts.
    row = dict.fromkeys(RECORD_FIELDS) | {
        "company_id": "1",
        "incorporation_date": "29/02/2024",
        "re_registration_date": "29/02/2023",
        "tax_registration_date": " \u00a0",
        "annual_return_last_filed_on": "01/01/0000",
        "number_of_employees": ("00", "1,000", "9" * 18, "9" * 19),
        "addresses": (("Main St", "d"), [("Old St", "s", "e")], None, None),
        "directors": ([("k", "e", "a", "t", "Yes")] * 2, None),
        "previous_names": (["one", "two"], None, None),
    }
    frame = spark.createDataFrame([tuple(row.values()), ("2", *[None] * 15)], RECORD_DDL)
    first, second = sorted(run_typed_tables(frame, scratch).collect())
    assert first["incorporation_date"] == dt.date(2024, 2, 29) and first["re_registration_date"] is None
    assert [first[c] for c in flat.COUNT_FIELDS] == [0, None, int("9" * 18), None]
    assert (first["bad_values"], first["current_directors"], first["former_directors"], first["is_overseas"]) == (4, 2, 0, False)
    assert (second["bad_values"], second["current_directors"]) == (0, 0)

    def written(name):
        return sorted(tuple(r) for r in spark.read.parquet(f"{scratch}/{name}").collect())

    assert written("set_aside") == [
        ("1", "annual_return_last_filed_on", "01/01/0000"),
        ("1", "female_employees", "1,000"),
        ("1", "foreign_employees", "9" * 19),
        ("1", "re_registration_date", "29/02/2023"),
    ]
    assert written("previous_names") == [("1", 0, "one"), ("1", 1, "two")]
    assert [r[1:5] for r in written("addresses")] == [(0, "physical", "current", "Main St"), (0, "physical", "former", "Old St")]
    assert len(written("directors")) == 2 and written("activities") == []
