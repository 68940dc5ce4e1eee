import pytest
from pyspark.sql import functions as F

from regharvest.functions.text import blank_to_null, legacy_paren_id, page_of, paren_id, slot_of


@pytest.mark.parametrize(
    "label,last,legacy",
    [
        ("A (CO) LTD (0002)", "0002", "0002"),
        ("no brackets", "no brackets", "no brackets"),
        ("A (0004", "0004", "0004"),
        ("A (X) (Y) CO (0003)", "0003", "Y"),
        ("A) B", "A) B", "A) B"),
    ],
)
def test_id_rules(spark, label, last, legacy):
    row = spark.createDataFrame([(label,)], "l STRING").select(
        paren_id(F.col("l")).alias("a"), legacy_paren_id(F.col("l")).alias("b")
    ).first()
    assert (row["a"], row["b"]) == (last, legacy)


def test_page_and_slot(spark):
    df = spark.createDataFrame([(n,) for n in (1, 200, 201, 601, 27400)], "n BIGINT")
    got = [(r[0], r[1]) for r in df.select(page_of(F.col("n")), slot_of(F.col("n"))).collect()]
    assert got == [(1, 1), (1, 200), (2, 1), (4, 1), (137, 200)]


def test_blank_to_null(spark):
    vals = ["\u00a0", "\u00a0\u00a0", None, "0", "00", ""]
    df = spark.createDataFrame([(v,) for v in vals], "v STRING")
    plain = [r[0] for r in df.select(blank_to_null(F.col("v"))).collect()]
    zero = [r[0] for r in df.select(blank_to_null(F.col("v"), zero=True)).collect()]
    assert plain == [None, "\u00a0\u00a0", None, "0", "00", None]
    assert zero == [None, "\u00a0\u00a0", None, None, "00", None]


def test_url_hosts_and_parent_domains(spark):
    from regharvest.functions.text import host_suffixes, url_host

    # Made-up URLs: ports, user info, upper case, look-alikes and broken ones.
    urls = [
        "https://WWW.Register.Example:8443/x?y=1",
        "https://user@cache.register.example/p",
        "https://register.example.proxy.example/",
        "not a url",
        "https://bad host/",
    ]
    df = spark.createDataFrame([(u,) for u in urls], "url STRING").select(url_host(F.col("url")).alias("h"))
    hosts = [r["h"] for r in df.collect()]
    assert hosts == ["www.register.example", "cache.register.example", "register.example.proxy.example", None, None]
    suffixes = spark.createDataFrame([("a.b.c",)], "h STRING").select(host_suffixes(F.col("h"))).first()[0]
    assert suffixes == ["a.b.c", "b.c", "c"]
