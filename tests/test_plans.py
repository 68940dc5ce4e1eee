"""Plan shape: filters reach the scan, parsing does not shuffle, results do
not depend on partitioning."""

import os
import re

from regharvest.operators import sections as S
from regharvest.sources.tables import read_table


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_tab_filter_reaches_scan_and_parse_is_narrow(spark, data_root):
    caps = read_table(spark, os.path.join(data_root, "sf0.001"), "captures")
    plan = plan_text(S.company_general(caps))
    assert "PushedFilters: [IsNotNull(tab), In(tab, [general])]" in plan or "EqualTo(tab,general)" in plan
    scan_to_python = plan.split("MapInArrow")[1]
    assert "Exchange" not in scan_to_python and "Sort [" not in scan_to_python
    assert "url" not in plan.split("ReadSchema:")[1].split("\n")[0]


def test_planning_a_fetch_starts_no_job(spark, data_root):
    from regharvest.plans import jobs as J

    d = os.path.join(data_root, "sf0.001")
    tables = [read_table(spark, d, t) for t in ("captures", "id_lists", "done_log", "allowed_hosts")]
    spark.sparkContext.setJobGroup("planning", "plan a fetch")
    J.plan_fetch_by_id(*tables, shared=False)
    assert not spark.sparkContext.statusTracker().getJobIdsForGroup("planning")


def test_results_do_not_depend_on_partitioning(spark, data_root):
    caps = read_table(spark, os.path.join(data_root, "odd"), "captures")
    one = sorted(map(str, S.current_directors(caps.coalesce(1)).collect()))
    many = sorted(map(str, S.current_directors(caps.repartition(7)).collect()))
    assert one == many


def test_reports_parse_pages_once(spark, data_root):
    from regharvest.operators import listing as LS
    from regharvest.plans import reports as R
    from regharvest.storage import materialize

    caps = read_table(spark, os.path.join(data_root, "sf0.001"), "captures")
    pages = LS.listing_pages(caps)
    assert plan_text(pages).count("MapInArrow") == 1
    shared = materialize(pages)
    assert plan_text(R.register_growth(shared)).count("MapInArrow") == 0


def test_only_returned_columns_are_shuffled(spark, data_root):
    caps = read_table(spark, os.path.join(data_root, "sf0.001"), "captures")
    plan = plan_text(S.classify_overseas(caps))
    assert set(re.findall(r"partial_first\((\w+)#", plan)) == {"visit_id", "request_key", "is_overseas"}


def test_pages_without_copies_are_not_shuffled(spark, data_root):
    """Of all exchanges, only the one for possible copies moves pages; the others move keys and the map of repeated ones."""
    from regharvest.sources.tables import scan_captures

    caps = read_table(spark, os.path.join(data_root, "odd"), "captures")
    valid, _ = scan_captures(caps)
    nodes = valid._jdf.queryExecution().explainString(spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")).split("\n\n")
    moved = [n for n in nodes if re.match(r"\(\d+\) (Broadcast)?Exchange", n)]
    width = [int(re.search(r"Input \[(\d+)\]", n)[1]) for n in moved]
    assert len(moved) >= 3 and sum(w > 4 for w in width) == 1 and "html" not in str([n for n, w in zip(moved, width, strict=True) if w <= 4])
    assert valid.count() == valid.select("capture_id").distinct().count() == caps.where("html != ''").select("capture_id").distinct().count()


def test_copies_are_dropped_with_any_map_size(spark):
    """Also when nearly all keys share a bit with a repeated one."""
    from pyspark.sql import functions as F

    from regharvest.operators.copies import drop_copies

    rows = spark.range(3000).select((F.col("id") % 2500).alias("k"), F.lit("text").alias("part")).unionByName(spark.range(400).select(F.lit(7).alias("k"), F.lit("text").alias("part")))
    for bits in (1, 64, 40_000, 1 << 27):
        found = drop_copies(rows, "k", bits)
        assert found.columns == ["k", "part"] and sorted(r.k for r in found.collect()) == list(range(2500))
