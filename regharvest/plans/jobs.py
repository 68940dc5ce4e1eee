"""End-to-end jobs: harvest listing ids, fetch companies by id or by position,
merge updates into the store, and the writers that make their effects durable.

Each job has a *plan* function that returns its DataFrames without side
effects, and a *run* function that writes them in a safe order: records (or
the store snapshot) first, the done ledger last, so a crash between the two
repeats work on the next run instead of losing it.
"""

from __future__ import annotations

import time
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regharvest.operators import flat
from regharvest.operators import listing as LS
from regharvest.operators.archive import spent_visits, visit_sizes
from regharvest.operators.hosts import filter_hosts
from regharvest.operators.locate import best_rules, locate_fields
from regharvest.operators.revisits import daily_lists, revisit_plan
from regharvest.operators.salvage import partial_records, tabs_to_fetch
from regharvest.storage import materialize, read_or_none
from regharvest.operators.ledger import (
    FIRST_POSITION,
    END_POSITION,
    new_ledger_entries,
    pending_ordinals,
    pending_work,
    write_ledger_lines,
)
from regharvest.operators.store import export_records, upsert_records
from regharvest.operators.visits import split_rejects, typed_records, visits_of
from regharvest.schema import RECORD_FIELDS, VALUE_FIELDS
from regharvest.sources.tables import PACKED_FILE_OPTIONS, read_ledger_lines, read_packed_files


# -- checking inputs ------------------------------------------------------------------

def run_scan_captures(captures: DataFrame, out: str) -> DataFrame:
    """Write the valid snapshots (one per capture_id) and the quarantined rows
    with their reason; returns the valid ones as written."""
    from regharvest.sources.tables import scan_captures

    valid, quarantine = scan_captures(captures)
    quarantine.write.parquet(f"{out}/quarantine")
    valid.write.parquet(f"{out}/captures")
    return valid.sparkSession.read.parquet(f"{out}/captures")


def run_validate_packed_ids(id_lists: DataFrame, out: str) -> DataFrame:
    """Write the packed id items set aside, with their reason."""
    from regharvest.sources.tables import validate_packed_ids

    bad = validate_packed_ids(id_lists)
    bad.write.parquet(f"{out}/invalid_ids")
    return bad.sparkSession.read.parquet(f"{out}/invalid_ids")


# -- harvesting listing ids --------------------------------------------------------

def plan_harvest(captures: DataFrame, allowed_hosts: DataFrame) -> DataFrame:
    """One row per listing walk from allowed hosts, with its packed id cell."""
    listing = filter_hosts(
        captures.where((F.col("request_key") == "000") & (F.col("tab") == "listing")), allowed_hosts
    )
    return LS.harvest_walks(materialize(LS.listing_pages(listing)))


def write_packed_ids(lists: DataFrame, path: str, key: str = "visit_id") -> None:
    """One CSV per list under ``<key>=<its number>/``: header ``company_ids`` and one quoted cell."""
    (
        lists.select(key, "company_ids")
        .repartition(key)
        .write
        .partitionBy(key)
        .options(**PACKED_FILE_OPTIONS, quoteAll=True)
        .csv(path)
    )


def run_harvest(captures: DataFrame, allowed_hosts: DataFrame, out: str) -> DataFrame:
    """Write each walk's packed id file and a table of walk summaries; returns the walks."""
    walks = plan_harvest(captures, allowed_hosts)
    write_packed_ids(walks, f"{out}/packed_ids")
    walks.select("visit_id", "pages_walked", "complete", "id_count").write.parquet(
        f"{out}/walks"
    )
    return walks


# -- fetching companies by id ------------------------------------------------------

@dataclass
class FetchResult:
    records: DataFrame  # typed company records, one per company
    rejects: DataFrame  # (visit_id, request_key, reason, field)
    done: DataFrame  # keys to append to the done ledger


def plan_fetch_by_id(
    captures: DataFrame,
    id_lists: DataFrame,
    done_log: DataFrame,
    allowed_hosts: DataFrame,
    shared: bool = True,
) -> FetchResult:
    """Records of pending listed ids from their latest complete lookup visit.

    The pending ids are applied to the captures *before* pages are parsed, so
    only pages of pending companies reach the Python stage. The pending list
    is bounded by the register's size, which lets the optimizer broadcast it.
    With ``shared`` the assembled visits are materialized once, because the
    records, the rejects and the ledger entries all read them; a caller that
    uses the records alone can skip that.
    """
    pending = pending_work(id_lists, done_log).where("company_id != ''").select(F.col("company_id").alias("request_key")).distinct()
    pages = filter_hosts(captures.join(pending, "request_key", "left_semi"), allowed_hosts)
    v = visits_of(pages).where(F.col("kind") == "lookup")
    v = materialize(v) if shared else v
    recs = typed_records(v)
    latest = recs.groupBy("request_key").agg(
        F.max_by(F.struct(*[F.col(f) for f in VALUE_FIELDS]), F.col("visit_id")).alias("r")
    )
    records = latest.select(F.col("request_key").alias("company_id"), "r.*")
    failed = v.where(F.size("rejects") > 0).join(latest.select("request_key"), "request_key", "left_anti")
    return FetchResult(records.select(*RECORD_FIELDS), split_rejects(failed), records.select("company_id"))


def run_fetch_by_id(
    captures: DataFrame,
    id_lists: DataFrame,
    done_log: DataFrame,
    allowed_hosts: DataFrame,
    out: str,
    ledger_path: str,
    fmt: str = "json",
) -> FetchResult:
    """Write rejects and records, then append the newly done ids to the ledger."""
    res = plan_fetch_by_id(captures, id_lists, done_log, allowed_hosts)
    res.rejects.write.parquet(f"{out}/rejects")
    export_records(res.records, f"{out}/records", fmt)
    write_ledger_lines(new_ledger_entries(res.done, done_log, "ids"), ledger_path)
    return res


# -- fetching companies by position ------------------------------------------------

def plan_fetch_by_position(
    spark: SparkSession,
    captures: DataFrame,
    done_log: DataFrame,
    allowed_hosts: DataFrame,
    start: int = FIRST_POSITION,
    stop: int = END_POSITION,
    shared: bool = True,
) -> FetchResult:
    """Records of local companies from position visits of pending positions.

    Overseas companies are dropped; several records of one company apply in
    visit order (``seq`` is the visit_id). ``shared`` as in :func:`plan_fetch_by_id`.
    """
    pending = pending_ordinals(spark, done_log, start, stop).select(
        F.col("ordinal").cast("string").alias("request_key")
    )
    pages = filter_hosts(captures.join(pending, "request_key", "left_semi"), allowed_hosts)
    v = visits_of(pages).where((F.col("kind") == "position") & ~F.col("is_overseas"))
    v = materialize(v) if shared else v
    recs = typed_records(v)
    records = recs.select(*RECORD_FIELDS, F.col("visit_id").alias("seq"))
    failed = v.where(F.size("rejects") > 0)
    return FetchResult(records, split_rejects(failed), recs.select(F.col("request_key").alias("company_id")))


def run_fetch_by_position(
    spark: SparkSession,
    captures: DataFrame,
    done_log: DataFrame,
    allowed_hosts: DataFrame,
    store: DataFrame,
    store_root: str,
    out: str,
    ledger_path: str,
    start: int = FIRST_POSITION,
    stop: int = END_POSITION,
) -> DataFrame:
    """Write rejects, then a new store snapshot, then the done positions."""
    res = plan_fetch_by_position(spark, captures, done_log, allowed_hosts, start, stop)
    res.rejects.write.parquet(f"{out}/rejects")
    merged = upsert_records(store, res.records, "seq")
    path = write_store_snapshot(merged, store_root)
    write_ledger_lines(new_ledger_entries(res.done, done_log, "ordinals"), ledger_path)
    return spark.read.parquet(path)


# -- the keyed store -----------------------------------------------------------------

SNAPSHOT_LOG_SCHEMA = "snapshot_id STRING, path STRING"


def write_store_snapshot(store: DataFrame, root: str, snapshot_id: str | None = None) -> str:
    """Write ``store`` as a new snapshot folder under ``root`` and return its path.

    The snapshot is recorded in ``root/_snapshots`` only after its data is
    written, so it is marked complete last; readers take the newest recorded
    snapshot. Snapshot ids sort by creation time.
    """
    spark = store.sparkSession
    stamp = time.strftime("%Y%m%d%H%M%S", time.gmtime()) + f"{int(time.time() * 1000) % 1000:03d}"
    sid = snapshot_id or f"{stamp}-{uuid.uuid4().hex[:8]}"
    path = f"{root}/snapshot={sid}"
    store.write.parquet(path)
    spark.createDataFrame([(sid, path)], SNAPSHOT_LOG_SCHEMA).coalesce(1).write.mode("append").parquet(
        f"{root}/_snapshots"
    )
    return path


def latest_store_snapshot(spark: SparkSession, root: str) -> str | None:
    """Path of the newest recorded (complete) snapshot under ``root``, or None."""
    log = read_or_none(lambda: spark.read.schema(SNAPSHOT_LOG_SCHEMA).parquet(f"{root}/_snapshots"))
    newest = log and log.orderBy(F.col("snapshot_id").desc()).first()
    return newest and newest["path"]


def run_upsert(store: DataFrame, updates: DataFrame, store_root: str) -> str:
    """Merge updates into the store and write the result as a new snapshot."""
    return write_store_snapshot(upsert_records(store, updates), store_root)


def run_typed_tables(store: DataFrame, out: str) -> DataFrame:
    """Write a store's typed flat tables and the values set aside; returns the company table."""
    tables = {
        "companies": flat.company_table,
        "previous_names": flat.name_table,
        "activities": flat.activity_table,
        "addresses": flat.address_table,
        "directors": flat.director_table,
        "set_aside": flat.values_set_aside,
    }
    for name, build in tables.items():
        build(store).write.parquet(f"{out}/{name}")
    return store.sparkSession.read.parquet(f"{out}/companies")


# -- the whole refresh -----------------------------------------------------------------

def run_refresh(
    captures: DataFrame, allowed_hosts: DataFrame, done_log: DataFrame, store: DataFrame, root: str, fmt: str = "json"
) -> DataFrame:
    """Harvest listed ids into id files, fetch those not yet done and merge them into the store.

    ``root`` holds the store's snapshots, the ledger and a folder per run. The next run continues from
    them: ``store`` is only used before the first snapshot, and ``done_log`` adds to the ledger there.
    The ledger is written last, so a run that stops early is repeated, not lost. Returns the new store.
    """
    spark = captures.sparkSession
    out, ledger, snapshots = f"{root}/runs/{uuid.uuid4().hex}", f"{root}/ledger", f"{root}/store"
    run_harvest(captures, allowed_hosts, f"{out}/harvest")
    listed = read_packed_files(spark, f"{out}/harvest/packed_ids")
    done = done_log.unionByName(read_ledger_lines(spark, ledger))
    res = plan_fetch_by_id(captures, listed, done, allowed_hosts)
    res.rejects.write.parquet(f"{out}/rejects")
    export_records(res.records, f"{out}/records", fmt)
    last = latest_store_snapshot(spark, snapshots)
    path = run_upsert(spark.read.parquet(last) if last else store, res.records.withColumn("seq", F.lit(1)), snapshots)
    write_ledger_lines(new_ledger_entries(res.done, done, "ids"), ledger)
    return spark.read.parquet(path)


# -- upkeep of the store and the archive -------------------------------------------------

def run_salvage(captures: DataFrame, allowed_hosts: DataFrame, store: DataFrame, out: str) -> DataFrame:
    """Merge complete lookup visits and what failed ones did load into the store, in visit order.

    Writes a new store snapshot under ``out/store`` and the tabs still to be fetched to ``out/to_fetch``; returns the partial records.
    """
    v = materialize(visits_of(filter_hosts(captures, allowed_hosts)).where(F.col("kind") == "lookup"))
    partial = partial_records(v)
    updates = typed_records(v).select("visit_id", *RECORD_FIELDS).unionByName(partial)
    write_store_snapshot(upsert_records(store, updates, "visit_id"), f"{out}/store")
    tabs_to_fetch(v).write.parquet(f"{out}/to_fetch")
    return partial


def run_prune(captures: DataFrame, allowed_hosts: DataFrame, out: str) -> DataFrame:
    """Write the captures without the lookup visits that no current record rests on, as a new snapshot under ``out``; the old table stays.

    Returns those visits with their number of snapshots and the size of their HTML.
    """
    spent = materialize(spent_visits(visits_of(filter_hosts(captures, allowed_hosts))))
    sizes = captures.select("visit_id", "capture_id", "url", F.octet_length("html").alias("bytes")).join(spent.select("visit_id"), "visit_id", "left_semi")
    write_store_snapshot(captures.join(spent.select("visit_id"), "visit_id", "left_anti").select(captures.columns), out)
    return spent.join(visit_sizes(filter_hosts(sizes, allowed_hosts)), "visit_id")


def run_revisit_plan(captures: DataFrame, allowed_hosts: DataFrame, out: str) -> DataFrame:
    """Plan the next visits to known companies; each day's ids are written as a packed id file under ``out/day=<n>/``."""
    allowed = filter_hosts(captures.select("url", "captured_at"), allowed_hosts)
    plan = materialize(revisit_plan(visits_of(filter_hosts(captures, allowed_hosts)), allowed.agg(F.max("captured_at").alias("now"))))
    write_packed_ids(daily_lists(plan), out, "day")
    return plan


def run_locate_fields(captures: DataFrame, store: DataFrame, out: str) -> DataFrame:
    """Find the page elements that hold known values; the best rule of each field is written to ``out``, for ``selector_spec`` to read."""
    found = materialize(locate_fields(captures, store))
    best_rules(found).coalesce(1).write.json(out)
    return found


# -- data layout -------------------------------------------------------------------

def run_layout_captures(captures: DataFrame, out: str) -> None:
    """Rewrite captures partitioned by ``tab`` (within a tab, rows are kept
    together by visit). Every job filters on tab first, so on this layout the
    filter prunes whole partitions: listing jobs never open detail pages and
    the other way round. Written to ``<folder>/captures.parquet``, it is read by
    ``read_captures(spark, folder)`` exactly like the flat table."""
    (
        captures.repartition("tab", "visit_id")
        .sortWithinPartitions("tab", "visit_id", "capture_id")
        .write
        .partitionBy("tab")
        .parquet(out)
    )
