"""Property tests: escaping round-trips through parse and extraction, and
packing ids then reading them back is the identity."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from pagekit import addresses, captures, directors, person
from regharvest.operators import sections as S
from regharvest.sources.tables import read_packed_ids

# Made-up text for the tests: letters, Khmer, markup characters, NBSP and spaces.
ALPHABET = st.sampled_from(list("abcXYZ019 &<>\"'();,.-") + ["\u00a0", "\u1780", "\u17b6", "\u00e9"])
VALUES = st.text(ALPHABET, min_size=1, max_size=30)


@settings(max_examples=4, deadline=None, suppress_health_check=[HealthCheck.too_slow, HealthCheck.function_scoped_fixture])
@given(st.lists(VALUES, min_size=1, max_size=25))
def test_cell_values_round_trip(spark, values):
    rows = [
        (i + 1, i + 1, "k", "directors", directors(current=[person(1, name_english=v, telephone=v)]))
        for i, v in enumerate(values)
    ]
    got = {r["capture_id"]: (r["name_english"], r["telephone"]) for r in S.current_directors(captures(spark, rows)).collect()}
    assert got == {i + 1: (v, v) for i, v in enumerate(values)}


@settings(max_examples=4, deadline=None, suppress_health_check=[HealthCheck.too_slow, HealthCheck.function_scoped_fixture])
@given(st.lists(VALUES, min_size=1, max_size=25))
def test_postal_email_round_trip(spark, values):
    rows = [(i + 1, i + 1, "k", "addresses", addresses(email=v)) for i, v in enumerate(values)]
    got = {r["capture_id"]: r["contact_email"] for r in S.postal_address(captures(spark, rows)).collect()}
    assert got == {i + 1: v for i, v in enumerate(values)}


IDS = st.text(st.sampled_from(list("0123456789 x")), min_size=0, max_size=9)


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.lists(IDS, min_size=1, max_size=30), min_size=1, max_size=4))
def test_pack_then_read_is_identity(spark, lists):
    packed = spark.createDataFrame(
        [(i, f"f{i}", None, ",".join(ids)) for i, ids in enumerate(lists)],
        "list_id BIGINT, file_name STRING, exported_at TIMESTAMP, company_ids STRING",
    )
    back = read_packed_ids(packed).groupBy("list_id").agg(
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("pos", "company_id"))), lambda x: x["company_id"]), ",").alias("c")
    )
    assert {r["list_id"]: r["c"] for r in back.collect()} == {i: ",".join(ids) for i, ids in enumerate(lists)}
