"""Writing jobs: safe write order, reruns and read-back of what they wrote."""

import os

from pyspark.sql import functions as F

from regharvest.operators.ledger import FIRST_POSITION
from regharvest.plans import jobs as J
from regharvest.sources.tables import read_packed_ids, read_table


def test_fetch_by_id_rerun_adds_nothing(spark, scratch, data_root):
    d = os.path.join(data_root, "sf0.01")
    caps, lists, done, hosts = (read_table(spark, d, t) for t in ("captures", "id_lists", "done_log", "allowed_hosts"))
    res = J.run_fetch_by_id(caps, lists, done, hosts, f"{scratch}/out", f"{scratch}/ledger")
    n = res.records.count()
    assert n > 0
    assert spark.read.json(f"{scratch}/out/records").count() == n
    appended = spark.read.text(f"{scratch}/ledger").select(F.col("value").alias("line"))
    assert appended.count() == n
    start = done.agg(F.max("line_no")).first()[0]
    more = appended.select((F.monotonically_increasing_id() + start + 1).alias("line_no"), F.lit("ids").alias("ledger"), "line")
    rerun = J.plan_fetch_by_id(caps, lists, done.unionByName(more), hosts)
    assert rerun.records.count() == 0


def test_harvest_files_read_back(spark, scratch, data_root):
    d = os.path.join(data_root, "sf0.01")
    caps, hosts = read_table(spark, d, "captures"), read_table(spark, d, "allowed_hosts")
    walks = J.run_harvest(caps, hosts, f"{scratch}/h")
    back = spark.read.option("header", True).csv(f"{scratch}/h/packed_ids")
    assert back.count() == walks.count()
    as_lists = back.select(
        F.col("visit_id").cast("bigint").alias("list_id"), F.lit("f").alias("file_name"),
        F.current_timestamp().alias("exported_at"), F.coalesce("company_ids", F.lit("")).alias("company_ids"),
    )
    n_items = read_packed_ids(as_lists).where(F.col("company_id") != "").count()
    assert n_items == walks.agg(F.sum("id_count")).first()[0]


def test_fetch_by_position_writes_a_complete_snapshot(spark, scratch, data_root):
    d = os.path.join(data_root, "sf0.01")
    caps, done, hosts, store = (read_table(spark, d, t) for t in ("captures", "done_log", "allowed_hosts", "store_records"))
    merged = J.run_fetch_by_position(
        spark, caps, done, hosts, store, f"{scratch}/store", f"{scratch}/out", f"{scratch}/ordinals", start=1, stop=FIRST_POSITION
    )
    latest = J.latest_store_snapshot(spark, f"{scratch}/store")
    assert latest is not None and spark.read.parquet(latest).count() == merged.count() >= store.count()
    assert spark.read.text(f"{scratch}/ordinals").count() >= 0


def test_scan_and_validate_writers(spark, scratch, data_root):
    d = os.path.join(data_root, "odd")
    caps = read_table(spark, d, "captures")
    valid = J.run_scan_captures(caps, f"{scratch}/scan")
    assert valid.count() == caps.select("capture_id").distinct().count() - spark.read.parquet(f"{scratch}/scan/quarantine").select("capture_id").distinct().count()
    bad = J.run_validate_packed_ids(read_table(spark, d, "id_lists"), f"{scratch}/ids")
    assert set(r["reason"] for r in bad.collect()) <= {"empty", "blank", "not_digits", "repeat"}


def test_compacted_ledger_files_keep_first_appearance_order(spark, scratch):
    from regharvest.operators.ledger import compact_ledger, write_compacted

    lines = [("ids", f"{i % 7:08d},{(i * 3) % 11:08d}") for i in range(40)] + [("ordinals", "601,602"), ("ordinals", "601")]
    done = spark.createDataFrame([(i + 1, led, line) for i, (led, line) in enumerate(lines)], "line_no BIGINT, ledger STRING, line STRING")
    compacted = compact_ledger(done)
    write_compacted(compacted, f"{scratch}/compacted")
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path
    fs = path(scratch).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    for ledger in ("ids", "ordinals"):
        folder = f"{scratch}/compacted/ledger={ledger}"
        parts = sorted(st.getPath().toString() for st in fs.listStatus(path(folder)) if st.getPath().getName().startswith("part-"))
        values = [r["value"] for p in parts for r in spark.read.text(p).collect()]
        expected = [r["value"] for r in compacted.where(f"ledger = '{ledger}'").orderBy("first_line_no", "first_cell_no").collect()]
        assert values == expected and len(values) == len(set(values))


def test_upsert_snapshot_is_read_back(spark, scratch, data_root):
    from regharvest.operators.store import upsert_records

    d = os.path.join(data_root, "odd")
    store, feed = read_table(spark, d, "store_records"), read_table(spark, d, "record_feed")
    J.run_upsert(store, feed, f"{scratch}/store")
    J.run_upsert(store, feed, f"{scratch}/store")  # a rerun writes an equal, newer snapshot
    latest = J.latest_store_snapshot(spark, f"{scratch}/store")
    assert sorted(map(str, spark.read.parquet(latest).collect())) == sorted(map(str, upsert_records(store, feed).collect()))


def test_captures_partitioned_by_tab_prune_and_agree(spark, scratch, data_root):
    from regharvest.operators import sections as S

    d = os.path.join(data_root, "odd")
    caps = read_table(spark, d, "captures")
    J.run_layout_captures(caps, f"{scratch}/captures.parquet")
    laid_out = read_table(spark, scratch, "captures")
    general = S.company_general(laid_out)
    plan = general._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(tab" in plan and "general" in plan.split("PartitionFilters:")[1].split("]")[0]
    assert sorted(map(str, general.collect())) == sorted(map(str, S.company_general(caps).collect()))


def test_command_line_runner(spark, scratch, data_root, capsys):
    from regharvest.__main__ import jobs, main

    assert {"assemble_company", "split_rejects", "walk_listing"} <= set(jobs())
    assert main(["--list"]) == 0
    assert "walk_listing" in capsys.readouterr().out
    d = os.path.join(data_root, "sf0.001")
    assert main(["walk_listing", "--data", d, "--out", f"{scratch}/walks", "--format", "json"]) == 0
    assert spark.read.json(f"{scratch}/walks").count() == spark.read.parquet(f"{d}/captures.parquet").where("tab = 'listing'").select("visit_id").distinct().count()


def test_a_second_fetch_of_harvested_ids_adds_nothing(spark, scratch, data_root):
    from regharvest.sources.tables import read_ledger_lines, read_packed_files

    d = os.path.join(data_root, "sf0.001")
    captures, hosts = read_table(spark, d, "captures"), read_table(spark, d, "allowed_hosts")
    J.run_harvest(captures, hosts, f"{scratch}/harvest")
    ledger = f"{scratch}/ledger"
    sizes = []
    for run in (1, 2):
        J.run_fetch_by_id(
            captures, read_packed_files(spark, f"{scratch}/harvest/packed_ids"), read_ledger_lines(spark, ledger), hosts,
            out=f"{scratch}/fetch-{run}", ledger_path=ledger, fmt="json",
        )
        sizes.append(read_ledger_lines(spark, ledger).count())
    assert sizes[0] == sizes[1] > 0


def test_packed_id_files_keep_exact_text(spark, scratch):
    """Blanks at either end, quotes, backslashes and line breaks come back as they were. The ids are made up."""
    from regharvest.plans.jobs import write_packed_ids
    from regharvest.sources.tables import read_packed_files, read_packed_ids

    cells = [
        " 00000012,00000013 ", "\t1\u00a0", 'say "7"', '"', '""', "\\", '\\"', "a\\", "1\n2,3", "\n", "4\r\n5", "6\r7", "\r", ",,", "", "#8", "9;'|", "company_ids",
        "\u1780,\U0001f600", ",".join(f"{i:08}" for i in range(50_000)),
    ]
    write_packed_ids(spark.createDataFrame(list(enumerate(cells)), "visit_id long, company_ids string"), f"{scratch}/packed")
    back = read_packed_files(spark, f"{scratch}/packed")
    assert {r.list_id: r.company_ids for r in back.collect()} == dict(enumerate(cells))
    assert read_packed_ids(back).where("list_id = 8").orderBy("pos").select("company_id").collect() == [("1\n2",), ("3",)]
