"""Store merges, first values, change audits and export, on hand-built records."""

import json

import pytest
from pyspark.sql import functions as F

from regharvest.operators.store import (
    export_records,
    field_state,
    merge_state,
    record_changes,
    state_values,
    stored_state,
    take_first,
    upsert_records,
)
from regharvest.schema import RECORD_DDL

FEED_DDL = "update_id BIGINT, seq BIGINT, " + RECORD_DDL


def rec(cid, **fields):
    base = {"company_id": cid}
    base.update(fields)
    return base


def frame(spark, rows, ddl=RECORD_DDL):
    schema = spark.createDataFrame([], ddl).schema
    data = [tuple(r.get(f.name) for f in schema.fields) for r in rows]
    return spark.createDataFrame(data, schema)


def test_upsert_overwrites_present_fields_only(spark):
    store = frame(spark, [rec("A", company_status="A", company_name_in_english="N", number_of_employees={"male": "1"})])
    feed = frame(
        spark,
        [
            dict(rec("A", company_status="B", number_of_employees={"female": "2"}), update_id=1, seq=1),
            dict(rec("A", company_status="B", number_of_employees={"female": "2"}), update_id=1, seq=1),  # a copy
            dict(rec("NEW", business_activities=[]), update_id=2, seq=2),
        ],
        FEED_DDL,
    )
    merged = {r["company_id"]: r for r in upsert_records(store, feed).collect()}
    a = merged["A"]
    assert (a["company_status"], a["company_name_in_english"]) == ("B", "N")
    assert a["number_of_employees"].asDict() == {
        "male": None,
        "female": "2",
        "number_of_cambodian_employees": None,
        "number_of_foreign_employees": None,
    }
    assert merged["NEW"]["business_activities"] == [] and merged["NEW"]["company_status"] is None
    again = upsert_records(upsert_records(store, feed), feed)
    assert sorted(map(str, again.collect())) == sorted(map(str, merged.values()))


def test_newest_by_seq_wins_in_any_order_and_in_batches(spark):
    store = frame(spark, [rec("A", company_status="old")])
    rows = [
        dict(rec("A", company_status="s3"), update_id=3, seq=3),
        dict(rec("A", company_status="s1", company_name_in_khmer="k1"), update_id=1, seq=1),
        dict(rec("A", company_status=None, company_name_in_khmer="k2"), update_id=2, seq=2),
    ]
    whole = upsert_records(store, frame(spark, rows, FEED_DDL)).first()
    assert (whole["company_status"], whole["company_name_in_khmer"]) == ("s3", "k2")
    state = stored_state(store)
    for r in rows:  # one update per batch, newest first
        state = merge_state(state, field_state(frame(spark, [r], FEED_DDL)))
    batched = state_values(state).first()
    assert batched.asDict() == whole.asDict()


def test_take_first_skips_null_and_empty_text(spark):
    rows = [
        dict(rec("A", company_status="", business_activities=[]), update_id=1, seq=1),
        dict(rec("A", company_status="X", business_activities=[{"objective": "o", "main_business_activities": "m"}]), update_id=2, seq=2),
    ]
    r = take_first(frame(spark, rows, FEED_DDL)).first()
    assert r["company_status"] == "X" and r["business_activities"] == []


def test_record_changes(spark):
    store = frame(spark, [rec("A", company_status="A", previous_names={"names": ["X"], "start_date": "1", "end_date": "2"})])
    merged = frame(spark, [rec("A", company_status="B", previous_names={"names": ["X"], "start_date": "1", "end_date": "2"}), rec("N", company_status="S")])
    got = sorted((r["company_id"], r["field"], r["old_value"], r["new_value"], r["is_new"]) for r in record_changes(store, merged).collect())
    assert got == [("A", "company_status", '"A"', '"B"', False), ("N", "company_status", None, '"S"', True)]


@pytest.mark.parametrize("fmt", ["json", "csv", "parquet"])
def test_export_maps_and_order(spark, scratch, fmt):
    people = [
        {"name_khmer": "k", "name_english": f"P{i}", "postal_registered_office_address": "a", "telephone": "t", "chairman_of_the_board_of_directors": "No"}
        for i in range(11)
    ]
    records = frame(
        spark,
        [
            rec(
                "A",
                business_activities=[],
                previous_names={"names": ["OLD"], "start_date": "1", "end_date": "2"},
                directors={"current_directors": people, "former_directors": []},
            ),
            rec("B"),
        ],
    )
    path = f"{scratch}/export-{fmt}"
    export_records(records, path, fmt)
    if fmt == "json":
        lines = [json.loads(r["value"]) for r in spark.read.text(path).collect()]
        assert [list(x)[:2] for x in lines] == [["company_id", "company_name_in_khmer"]] * 2
        assert all(list(x)[-1] == "directors" for x in lines)
        a = next(x for x in lines if x["company_id"] == "A")
    else:
        back = spark.read.option("header", True).option("escape", "\"").csv(path) if fmt == "csv" else spark.read.parquet(path)
        assert back.columns[:2] == ["company_id", "company_name_in_khmer"] and back.columns[-1] == "directors"
        a = back.where(F.col("company_id") == "A").first().asDict(recursive=True)

    def parse(v):
        return json.loads(v) if isinstance(v, str) else v

    directors = parse(a["directors"])
    assert list(directors["current_directors"]) == [str(i) for i in range(11)]
    assert directors["current_directors"]["10"]["name_english"] == "P10"
    assert parse(a["business_activities"]) == {}
    assert parse(a["previous_names"])["names"] == {"0": "OLD"}
