"""Loader reports on hand-built captures."""

import datetime as dt

from pagekit import CAPTURE_DDL

from regharvest.plans.reports import host_mix, late_arrivals


def caps(spark, rows):
    t = dt.datetime(2024, 1, 1)
    return spark.createDataFrame(
        [(cid, 1, "k", tab, 1, url, "<p>", t, t + dt.timedelta(hours=h)) for cid, tab, url, h in rows], CAPTURE_DDL
    )


def test_late_arrivals_counts_copies_once(spark):
    df = caps(spark, [(1, "general", "https://a/", 0), (1, "general", "https://a/", 0), (2, "general", "https://a/", 5), (3, "search", "https://a/", 0.5)])
    got = {r["tab"]: (r["captures"], r["late"], r["max_delay_seconds"]) for r in late_arrivals(df).collect()}
    assert got == {"general": (2, 1, 18000), "search": (1, 0, 1800)}


def test_host_mix(spark):
    hosts = spark.createDataFrame([("register.example", "n")], "host_suffix STRING, note STRING")
    df = caps(
        spark,
        [
            (1, "general", "https://WWW.Register.Example/x", 0),
            (2, "general", "https://fakeregister.example/x", 0),
            (3, "general", "https://register.example.proxy.example/x", 0),
            (4, "general", "https://www.register.example/y", 0),
        ],
    )
    got = {r["host"]: (r["captures"], r["allowed"]) for r in host_mix(df, hosts).collect()}
    assert got == {
        "www.register.example": (2, True),
        "fakeregister.example": (1, False),
        "register.example.proxy.example": (1, False),
    }


def test_next_walks_across_buckets(spark):
    from regharvest.plans.reports import next_walks

    walks = spark.createDataFrame([(i,) for i in (3, 7, 25, 26, 90)], "visit_id BIGINT")
    assert sorted(r[:] for r in next_walks(walks, bucket=10).collect()) == [(3, 7), (7, 25), (25, 26), (26, 90)]


def test_ids_with_a_line_break_are_not_digits(spark):
    from regharvest.sources.tables import validate_packed_ids

    lists = spark.createDataFrame([(1, "00000001\r,00000002\n,00000003,,00000003, 00000004")], "list_id BIGINT, company_ids STRING")
    got = {r["pos"]: r["reason"] for r in validate_packed_ids(lists).collect()}
    assert got == {1: "not_digits", 2: "not_digits", 4: "empty", 5: "repeat", 6: "blank"}


def test_text_values_keep_line_separators_in_json(spark):
    import json

    from regharvest.operators.store import value_json

    text = 'one\u2028two\n"three"'
    frame = spark.createDataFrame([(text,), (None,)], "company_status STRING")
    first, second = (r[0] for r in frame.select(value_json(frame, "company_status")).collect())
    assert json.loads(first) == text and second is None


def test_approx_listed_ids_at_size(spark):
    # Several hundred thousand listed ids: the sketch stays small and the
    # estimate within 2%; pages are counted exactly.
    from pyspark.sql import functions as F

    from regharvest.plans.reports import approx_listed_ids

    rows = spark.range(300000).select(
        (F.col("id") % 3).alias("visit_id"),
        (F.col("id") % 1500).alias("capture_id"),
        F.format_string("%08d", F.col("id") % 240000).alias("company_id"),
    )
    pages = rows.groupBy("visit_id", "capture_id").agg(F.collect_list("company_id").alias("labels")).withColumn("ready", F.lit(True))
    unloaded = spark.createDataFrame([(9, 9999, ["x"], False)], "visit_id BIGINT, capture_id BIGINT, labels ARRAY<STRING>, ready BOOLEAN")
    got = {r["visit_id"]: (r["approx_ids"], r["pages"]) for r in approx_listed_ids(pages.unionByName(unloaded)).collect()}
    assert got.pop(9) == (0, 0)
    exact = {v: rows.where(F.col("visit_id") == v).select("company_id").distinct().count() for v in (0, 1, 2)}
    exact[None] = 240000
    for k, n in exact.items():
        assert abs(got[k][0] - n) / n < 0.02, (k, got[k], n)
    assert got[0][1] == 500 and got[None][1] == 1500
