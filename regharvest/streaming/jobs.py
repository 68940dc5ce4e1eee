"""Streaming jobs: the done ledger, rejects, company ingestion, feed merges and
listing harvests, kept up to date as captures or updates arrive.

Pages are parsed and their sections extracted as they arrive (narrow, no
shuffle). A visit's tabs, or a walk's pages, may arrive in different batches,
late or twice, so their facts are kept in Spark's state store, by the batch jobs' own aggregations run as
streaming ones or by the processors of :mod:`regharvest.streaming.state`. Each batch sees the visits or walks it
touched, as they stand now. ``foreachBatch`` writes outputs once per batch (:mod:`regharvest.streaming.common`),
and the checkpoint resumes after a stop.

Final tables are read back with the ``*_result`` functions, which take the
newest state of each key across batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from regharvest.operators import listing as LS
from regharvest.operators.hosts import filter_hosts
from regharvest.operators.store import field_state, merge_state, state_values, stored_state
from regharvest.operators.visits import page_facts, split_rejects, typed_records, visit_pages, visits_of
from regharvest.plans.jobs import write_packed_ids
from regharvest.schema import RECORD_DDL, RECORD_FIELDS
from regharvest.streaming.common import Batch, merge_batch, read_batch, read_batches, read_keyed, write_batch
from regharvest.streaming.state import NEW_KEYS, WALK_PAGES, NewKeys, WalkPages, keyed

REJECTS = "visit_id BIGINT, request_key STRING, rejects ARRAY<STRUCT<reason: STRING, field: STRING>>"
KEYS = "company_id STRING, first_seen TIMESTAMP"
RECORDS = f"{RECORD_DDL}, seq BIGINT"
WALKS = "visit_id BIGINT, pages_walked INT, complete BOOLEAN, id_count BIGINT, company_ids STRING"


_STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def _start(stream: DataFrame, fn, checkpoint: str, available_now: bool) -> StreamingQuery:
    """Run ``fn(rows, batch)`` on every batch. The rows are kept while it runs, as each
    output would otherwise compute them, and update their state, again. State is kept on disk (RocksDB), as it
    grows with the number of keys."""
    spark = stream.sparkSession

    def run(rows: DataFrame, batch_id: int) -> None:
        rows.persist()
        try:
            fn(rows, Batch(spark.sparkContext.getLocalProperty("sql.streaming.queryId"), batch_id))
        finally:
            rows.unpersist()

    w = stream.writeStream.outputMode("update").foreachBatch(run).option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 minute")
    before = spark.conf.get(_STATE_STORE, None)
    spark.conf.set(_STATE_STORE, _ROCKSDB)
    try:
        return w.start()
    finally:
        if before is None:
            spark.conf.unset(_STATE_STORE)
        else:
            spark.conf.set(_STATE_STORE, before)


def _dealt(captures: DataFrame) -> DataFrame:
    """Deal a batch's pages out to all tasks before they are parsed. A batch often has few files, or one large and some small
    ones, and parsing takes far longer than moving the pages."""
    return captures.repartition("capture_id", "loaded_at")


# -- rejects -------------------------------------------------------------------------

def _write_rejects(v: DataFrame, root: str, batch: Batch) -> None:
    """Every touched visit's reject list, also an empty one: it clears a visit whose missing tab arrived."""
    write_batch(v.select("visit_id", "request_key", "rejects"), f"{root}/visit_rejects", batch)


def rejects_result(spark: SparkSession, root: str) -> DataFrame:
    """The reject list as of the newest batch that touched each visit."""
    latest = read_batches(spark, f"{root}/visit_rejects", REJECTS).groupBy("visit_id").agg(
        F.max_by(F.struct("request_key", "rejects"), "batch_id").alias("s")
    )
    return split_rejects(latest.select("visit_id", "s.*"))


def stream_rejects(captures: DataFrame, root: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Report failed visits as their tabs arrive; the final list equals the batch one."""
    return _start(visits_of(_dealt(captures)), lambda v, batch: _write_rejects(v, root, batch), checkpoint, available_now)


# -- the done ledger as a stream -----------------------------------------------------------

def stream_new_keys(captures: DataFrame, root: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Emit each request key of a complete lookup visit once across restarts.

    The keys emitted so far are state of the stream. ``emitted`` holds every key once, in the batch that first saw it complete;
    ``seen`` also has a row whenever an earlier arrival among its complete visits turns up.
    """
    keys = keyed(page_facts(visit_pages(_dealt(captures))), "request_key", NewKeys(), NEW_KEYS)

    def run(found: DataFrame, batch: Batch) -> None:
        seen = found.withColumn("first_seen", F.timestamp_micros("first_seen"))
        write_batch(seen.drop("new"), f"{root}/seen", batch)
        write_batch(seen.where("new").drop("new"), f"{root}/emitted", batch)

    return _start(keys, run, checkpoint, available_now)


def new_keys_result(spark: SparkSession, root: str) -> DataFrame:
    """Every emitted key once, with the earliest arrival among its complete visits."""
    seen = read_batches(spark, f"{root}/seen", KEYS).groupBy("company_id").agg(F.min("first_seen").alias("first_seen"))
    return read_batches(spark, f"{root}/emitted", KEYS).select("company_id").join(seen, "company_id", "left")


# -- keyed store merges ------------------------------------------------------------------

def _merge_into_store(store: DataFrame, updates: DataFrame, root: str, batch: Batch) -> DataFrame:
    """Fold one batch of updates into the store, of which only the buckets with updated companies are written anew (the first
    batch writes all). Returns those buckets' companies. ``since`` is the batch that first updated a company."""
    return merge_batch(field_state(updates, "seq", batch.no), f"{root}/store", batch, "company_id", merge_state, lambda: stored_state(store))


def store_result(spark: SparkSession, root: str, store: DataFrame) -> DataFrame:
    """The newest finished store, or the initial ``store`` before any batch."""
    now = read_keyed(spark, f"{root}/store", stored_state(store).schema)
    return (store if now is None else state_values(now)).select(*RECORD_FIELDS)


def stream_upsert_feed(
    feed: DataFrame, store: DataFrame, root: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Apply the record feed to the keyed store as it arrives; the newest
    present value per field by ``seq`` wins whatever the arrival order."""
    return _start(
        feed, lambda updates, batch: _merge_into_store(store, updates, root, batch), checkpoint, available_now
    )


def stream_ingest(
    captures: DataFrame,
    store: DataFrame,
    allowed_hosts: DataFrame,
    root: str,
    checkpoint: str,
    ledger_path: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Assemble companies as their lookup visits complete and upsert them.

    Per batch: write the records of touched visits, fold them into the store (``seq`` is the
    visit_id), write rejects of incomplete visits, and only then append the newly done ids to the ledger.
    """

    def run(v: DataFrame, batch: Batch) -> None:
        records = typed_records(v.where(F.col("kind") == "lookup")).withColumn("seq", F.col("visit_id"))
        write_batch(records.select(*RECORD_FIELDS, "seq"), f"{root}/records", batch)
        records = read_batch(v.sparkSession, f"{root}/records", batch.no, RECORDS)
        updated = _merge_into_store(store, records, root, batch)
        _write_rejects(v, root, batch)
        new = updated.where(F.col("since") == batch.no).select("company_id")
        write_batch(new, ledger_path, batch, lambda df, folder: df.write.text(folder))

    return _start(visits_of(_dealt(filter_hosts(captures, allowed_hosts))), run, checkpoint, available_now)


# -- listing harvests ----------------------------------------------------------------------

def stream_harvest(
    captures: DataFrame, allowed_hosts: DataFrame, root: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Harvest listing ids as pages arrive; a walk is re-emitted with its new
    value whenever a page of it arrives, so late pages extend it. The state holds an entry for each of a
    walk's loaded pages."""
    listing = captures.where((F.col("request_key") == "000") & (F.col("tab") == "listing"))
    pages = LS.listing_pages(_dealt(filter_hosts(listing, allowed_hosts)), dedup=False)
    facts = pages.select(
        "visit_id", "capture_id", "page_no", F.unix_micros("captured_at").alias("captured_at"), "labels", F.col("pager.has_next").alias("has_next"), "ready"
    )

    def run(found: DataFrame, batch: Batch) -> None:
        loaded = found.select(
            "visit_id",
            "capture_id",
            "page_no",
            F.timestamp_micros("captured_at").alias("captured_at"),
            "labels",
            F.struct("has_next").alias("pager"),
            F.col("page_no").isNotNull().alias("ready"),
        )
        write_batch(LS.harvest_walks(loaded), f"{root}/walks", batch)
        settled = read_batch(found.sparkSession, f"{root}/walks", batch.no, WALKS)
        write_batch(settled, f"{root}/packed_ids", batch, write_packed_ids)

    return _start(keyed(facts, "visit_id", WalkPages(), WALK_PAGES), run, checkpoint, available_now)


def harvest_result(spark: SparkSession, root: str) -> DataFrame:
    """Each walk's newest harvest row."""
    latest = read_batches(spark, f"{root}/walks", WALKS).groupBy("visit_id").agg(
        F.max_by(F.struct("pages_walked", "complete", "id_count", "company_ids"), "batch_id").alias("w")
    )
    return latest.select("visit_id", "w.*")
