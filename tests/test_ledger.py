"""Ledgers and work lists on hand-built rows."""

import datetime as dt

from regharvest.operators.ledger import compact_ledger, new_ledger_entries, ordinal_range, pending_ordinals, pending_work
from regharvest.sources.tables import read_ledger, read_packed_ids, validate_packed_ids


def id_lists(spark, cells):
    t = dt.datetime(2024, 1, 1)
    return spark.createDataFrame(
        [(i + 1, f"f{i}.csv", t, c) for i, c in enumerate(cells)],
        "list_id BIGINT, file_name STRING, exported_at TIMESTAMP, company_ids STRING",
    )


def done_log(spark, lines):
    return spark.createDataFrame([(i + 1, led, line) for i, (led, line) in enumerate(lines)], "line_no BIGINT, ledger STRING, line STRING")


def test_pending_work_exact_strings_and_duplicates(spark):
    work = id_lists(spark, ["01,01,02, 00000012,12,00000012,,"])
    ledger = done_log(spark, [("ids", "02"), ("ids", "1"), ("ids", "00000012"), ("ids", "00000012"), ("ids", "")])
    got = [r["company_id"] for r in pending_work(work, ledger).orderBy("pos").collect()]
    # The empty ledger line holds no cell, so empty work items stay pending.
    assert got == ["01", "01", " 00000012", "12", "", ""]


def test_packed_ids_and_ledger_cells(spark):
    items = read_packed_ids(id_lists(spark, ["00000001,,00000002,"])).orderBy("pos").collect()
    assert [(r["pos"], r["company_id"]) for r in items] == [(1, "00000001"), (2, ""), (3, "00000002"), (4, "")]
    cells = read_ledger(done_log(spark, [("ids", "a,b"), ("ids", ""), ("ordinals", "601")])).collect()
    assert sorted((r["line_no"], r["cell_no"], r["value"]) for r in cells) == [(1, 1, "a"), (1, 2, "b"), (3, 1, "601")]


def test_validate_packed_ids(spark):
    bad = validate_packed_ids(id_lists(spark, ["00000001,, 00000002,1234567X,00000001,00000003"])).collect()
    assert sorted((r["pos"], r["reason"]) for r in bad) == [(2, "empty"), (3, "blank"), (4, "not_digits"), (5, "repeat")]


def test_positions(spark):
    ledger = done_log(spark, [("ordinals", "601"), ("ordinals", "601"), ("ordinals", "0603"), ("ids", "602")])
    rng = {r["ordinal"]: r["done"] for r in ordinal_range(spark, ledger, 601, 605).collect()}
    assert rng == {601: True, 602: False, 603: False, 604: False}
    pend = [(r["ordinal"], r["page_no"], r["slot"]) for r in pending_ordinals(spark, ledger, 600, 603).orderBy("ordinal").collect()]
    assert pend == [(600, 3, 200), (602, 4, 2)]
    assert ordinal_range(spark, ledger, 10, 5).count() == 0


def test_compact_and_append(spark):
    ledger = done_log(spark, [("ids", "b,a"), ("ids", "a"), ("ids", ",b"), ("ordinals", "7")])
    rows = {(r["ledger"], r["value"]): (r["first_line_no"], r["first_cell_no"], r["copies"]) for r in compact_ledger(ledger).collect()}
    assert rows == {("ids", "b"): (1, 1, 2), ("ids", "a"): (1, 2, 2), ("ordinals", "7"): (4, 1, 1)}
    finished = spark.createDataFrame([("a",), ("c",), ("c",)], "company_id STRING")
    new = [r["company_id"] for r in new_ledger_entries(finished, ledger).collect()]
    assert new == ["c"]


def test_zip_fields_refuses_short_lists(spark):
    from regharvest.operators.arrays import short_rows, zip_fields

    df = spark.createDataFrame(
        [(1, 2, ["a", "b", "x"], ["1", "2"]), (2, 2, ["a"], ["1", "2"]), (3, 0, [], [])],
        "id INT, n INT, names ARRAY<STRING>, phones ARRAY<STRING>",
    )
    got = [(r["id"], r["row_no"], r["names"], r["phones"]) for r in zip_fields(df, "n", ["names", "phones"], ["id"]).collect()]
    assert sorted(got) == [(1, 0, "a", "1"), (1, 1, "b", "2")]
    assert [r["id"] for r in short_rows(df, "n", ["names", "phones"], ["id"]).collect()] == [2]


def test_read_html_files(spark, scratch):
    import os
    import tempfile

    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for i, body in enumerate(["<div class='appAttrValue'>é &amp; x</div>", "<p>two"]):
        with open(os.path.join(folder, f"p{i}.html"), "w", encoding="utf-8") as f:
            f.write(body)
    with open(os.path.join(folder, "skip.txt"), "w") as f:
        f.write("not a page")
    from regharvest.sources.tables import read_html_files

    rows = sorted(r["html"] for r in read_html_files(spark, folder).collect())
    assert rows == ["<div class='appAttrValue'>é &amp; x</div>", "<p>two"]
