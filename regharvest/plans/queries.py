"""Every job as a function of (spark, data_dir) returning a DataFrame.

``data_dir`` is the folder holding the input tables (``captures.parquet``,
``id_lists.parquet``, ...). These functions only read and compute; the
writing jobs live in :mod:`regharvest.plans.jobs` and the streaming ones in
:mod:`regharvest.streaming`.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regharvest.operators import ledger as LG
from regharvest.operators import listing as LS
from regharvest.operators import sections as S
from regharvest.operators.copies import drop_copies
from regharvest.operators.history import company_history, director_terms
from regharvest.operators.lookalikes import lookalike_names
from regharvest.storage import checkpoint_root, materialize
from regharvest.operators.store import record_changes, take_first, upsert_records
from regharvest.operators.store import export_shape
from regharvest.operators.visits import assemble_company, nested_as_json, split_rejects, typed_records, visits_of
from regharvest.plans import jobs as J
from regharvest.plans import reports as R
from regharvest.sources import tables as T


def _captures(spark, data_dir):
    return T.read_captures(spark, data_dir)


def _table(spark, data_dir, name):
    return T.read_table(spark, data_dir, name)


def _listing(spark, data_dir, labels=True):
    # Walk reports read the parsed listing pages along several branches, so
    # the pages are materialized once rather than parsed per branch; without
    # ``labels``, their result labels are neither extracted nor written.
    pages = LS.listing_pages(_captures(spark, data_dir))
    return materialize(pages if labels else pages.drop("labels"))


def _visits(spark, data_dir):
    # Every visit query reads the assembled visits along one branch.
    return visits_of(_captures(spark, data_dir))


def _merged_store(spark, data_dir):
    return upsert_records(_table(spark, data_dir, "store_records"), _table(spark, data_dir, "record_feed"))


# -- sources -------------------------------------------------------------------------

def scan_captures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshots with the declared schema, one row per capture_id; rows with an unknown tab, a page
    number below 1 or empty HTML are left out (see ``run_scan_captures`` for the quarantine)."""
    valid, _ = T.scan_captures(_captures(spark, data_dir))
    return valid


def read_packed_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every item of every packed id cell, one row each, with its 1-based position; items are exact
    text."""
    return T.read_packed_ids(_table(spark, data_dir, "id_lists"))


def read_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every comma-separated cell of every non-empty done-ledger line, as exact text."""
    return T.read_ledger(_table(spark, data_dir, "done_log"))


def validate_packed_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Packed id items that are empty, blank-padded, not eight digits, or a repeat within their
    cell, with the reason."""
    return T.validate_packed_ids(_table(spark, data_dir, "id_lists"))


def duplicate_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per tab: delivered rows, distinct snapshots and snapshots delivered more than once."""
    return T.duplicate_deliveries(_captures(spark, data_dir))


# -- page sections ---------------------------------------------------------------------

def ready_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every snapshot with whether it holds its tab's loaded marker."""
    return S.ready_table(_captures(spark, data_dir))


def company_general(spark: SparkSession, data_dir: str) -> DataFrame:
    """The nine scalar company fields of each loaded general tab, keyed by the requested id."""
    return S.company_general(_captures(spark, data_dir))


def company_header_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """The page-header label of each loaded general tab, with its id by the last-bracket and the
    older two-split rule."""
    return S.company_header_id(_captures(spark, data_dir))


def classify_overseas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each loaded general tab belongs to an overseas company (second tab titled Parent
    Company)."""
    return S.classify_overseas(_captures(spark, data_dir))


def business_activities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each activity row of each loaded general tab, numbered from 0, with objective and main
    activity."""
    return S.business_activities(_captures(spark, data_dir))


def employee_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Employee counts of each loaded general tab, blanks and zeros dropped; pages with none left
    give no row."""
    return S.employee_counts(_captures(spark, data_dir))


def previous_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Former names of each loaded general tab in order, with the first start and end date."""
    return S.previous_names_table(_captures(spark, data_dir))


def parent_company(spark: SparkSession, data_dir: str) -> DataFrame:
    """The parent company fields of each loaded parent tab."""
    return S.parent_company(_captures(spark, data_dir))


def physical_address(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current registered office and its start date of each loaded addresses tab."""
    return S.physical_address(_captures(spark, data_dir))


def physical_address_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each former registered office, with its own start and end date."""
    return S.physical_address_history(_captures(spark, data_dir))


def postal_address(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current postal address, start date, email and telephone of each addresses tab that has all
    four."""
    return S.postal_address(_captures(spark, data_dir))


def postal_address_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each former postal address, with its own start and end date."""
    return S.postal_address_history(_captures(spark, data_dir))


def current_directors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current directors of each loaded directors tab, fields read within each director's row."""
    return S.current_directors(_captures(spark, data_dir))


def former_directors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Former directors of each loaded directors tab, with the date each ceased."""
    return S.former_directors(_captures(spark, data_dir))


def zip_director_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Directors by the older positional rule (k-th cell of each field across the tab)."""
    return S.zip_director_fields(_captures(spark, data_dir))


def first_hit(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first result of each company search, with the id in its label and the number of results."""
    return S.first_hit(_captures(spark, data_dir))


def extract_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """The generic page extraction applied to every general tab with the
    register's general-tab spec: one row per page, one column per field, and
    ``missing`` listing the required fields that were not found."""
    from regharvest.operators.extract import extract_fields as run, general_spec

    return run(_captures(spark, data_dir).where(F.col("tab") == "general"), general_spec())


def extract_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The generic repeated-container extraction applied to every directors
    tab with the register's current-director spec."""
    from regharvest.operators.extract import current_director_spec, extract_rows as run

    return run(_captures(spark, data_dir).where(F.col("tab") == "directors"), current_director_spec())


# -- listings --------------------------------------------------------------------------

def listing_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every result label of every loaded listing page, with its slot and the id inside it."""
    return LS.listing_ids(LS.listing_pages(_captures(spark, data_dir)))


def listing_pager(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each listing page's current page number, linked page numbers and whether Next is enabled."""
    return LS.listing_pager(LS.listing_pages(_captures(spark, data_dir)))


def walk_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each listing walk: pages walked until the first page without Next or a gap, and whether it
    finished."""
    return LS.walk_listing(_listing(spark, data_dir, labels=False))


def lookup_ordinals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Result positions 601 to 27400 resolved to the company at their page and slot in the latest
    complete walk."""
    return LS.lookup_ordinals(_listing(spark, data_dir))


def search_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listing results whose label contains '000', the search that lists the whole register."""
    return LS.search_listing(LS.listing_ids(LS.listing_pages(_captures(spark, data_dir))), "000")


def label_id_rule_disagreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Result labels where the last-bracket and the older two-split id rules disagree."""
    return LS.label_id_rule_disagreement(LS.listing_ids(LS.listing_pages(_captures(spark, data_dir))))


def harvest_listing_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each listing walk from allowed hosts with its ids packed in one comma-joined cell."""
    return J.plan_harvest(_captures(spark, data_dir), _table(spark, data_dir, "allowed_hosts"))


def register_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per complete walk: ids listed, added since and removed from the previous complete walk."""
    return R.register_growth(_listing(spark, data_dir))


def position_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Done result positions whose company differs between the earliest and the latest complete
    walk."""
    return R.position_drift(_listing(spark, data_dir), _table(spark, data_dir, "done_log"))


def approx_listed_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct listed ids per listing visit and overall (HyperLogLog, within 2%)."""
    return R.approx_listed_ids(LS.listing_pages(_captures(spark, data_dir)))


# -- ledgers ---------------------------------------------------------------------------

def ordinal_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Result positions 601 to 27400 with whether the position ledger holds them."""
    return LG.ordinal_range(spark, _table(spark, data_dir, "done_log"))


def pending_ordinals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Result positions 601 to 27400 that the position ledger does not hold, with page and slot."""
    return LG.pending_ordinals(spark, _table(spark, data_dir, "done_log"))


def pending_work(spark: SparkSession, data_dir: str) -> DataFrame:
    """Work items of the packed id files whose id is not in the ids ledger (exact text, repeats
    kept)."""
    return LG.pending_work(_table(spark, data_dir, "id_lists"), _table(spark, data_dir, "done_log"))


def compact_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each ledger's distinct values with their first appearance and number of copies."""
    return LG.compact_ledger(_table(spark, data_dir, "done_log"))


def append_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ids of complete lookup visits that the ids ledger does not hold yet: the lines to append."""
    captures, done_log = _captures(spark, data_dir), _table(spark, data_dir, "done_log")
    # A lookup visit's company is the one requested, so pages of done ones needn't be parsed.
    undone = captures.join(T.ledger_values(done_log, "ids"), F.col("request_key") == F.col("value"), "left_anti")
    return LG.new_ledger_entries(typed_records(visits_of(undone).where(F.col("kind") == "lookup")), done_log, "ids")


# -- visits ------------------------------------------------------------------------------

def assemble_company_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """One nested company record per complete visit; nested fields as JSON text."""
    return assemble_company(_visits(spark, data_dir))


def split_rejects_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every missing tab and missing required value of each failed visit, with the reason."""
    return split_rejects(_visits(spark, data_dir))


def reject_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Failed visits and requested ids per reason and field."""
    return R.reject_summary(split_rejects(_visits(spark, data_dir)))


def visit_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per requested id: lookup visits, complete ones, the first complete and the last visit."""
    return R.visit_outcomes(_visits(spark, data_dir))


def visit_field_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scalar fields that changed between a company's consecutive complete lookup visits."""
    return R.visit_field_changes(_visits(spark, data_dir))


def search_hit_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lookup visits whose first search hit or page header names another company than requested."""
    return R.search_hit_mismatch(_visits(spark, data_dir))


def overseas_visit_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visits of overseas companies without a loaded parent tab."""
    return R.overseas_visit_gaps(_visits(spark, data_dir))


def next_work_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ids of the latest complete walk that are neither done nor captured complete: the next run's
    work."""
    return R.next_work_ids(_listing(spark, data_dir), _captures(spark, data_dir), _table(spark, data_dir, "done_log"))


def id_list_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per id file: distinct ids done, ready to record, failed so far, and never captured."""
    return R.id_list_progress(
        _table(spark, data_dir, "id_lists"), _table(spark, data_dir, "done_log"), _captures(spark, data_dir)
    )


def fetch_companies_by_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each pending listed id, the record of its latest complete lookup visit from allowed
    hosts."""
    res = J.plan_fetch_by_id(
        _captures(spark, data_dir),
        _table(spark, data_dir, "id_lists"),
        _table(spark, data_dir, "done_log"),
        _table(spark, data_dir, "allowed_hosts"),
        shared=False,
    )
    return nested_as_json(res.records)


def fetch_companies_by_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """The store after upserting records of local companies from position visits of pending
    positions."""
    res = J.plan_fetch_by_position(
        spark,
        _captures(spark, data_dir),
        _table(spark, data_dir, "done_log"),
        _table(spark, data_dir, "allowed_hosts"),
        shared=False,
    )
    return nested_as_json(upsert_records(_table(spark, data_dir, "store_records"), res.records))


def company_history_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per company and scalar field, every value held in the store and in complete visits, in order."""
    return company_history(_visits(spark, data_dir), _table(spark, data_dir, "store_records"))


def director_terms_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Who sat on each company's board in its complete visits, from when to when, and when they ceased."""
    return director_terms(_visits(spark, data_dir))


def refresh_register(spark: SparkSession, data_dir: str) -> DataFrame:
    """The store after a whole refresh: ids harvested, pending companies fetched and merged. Its files lie in a new
    folder under the checkpoint folder."""
    store = J.run_refresh(
        *[_table(spark, data_dir, t) for t in ("captures", "allowed_hosts", "done_log", "store_records")],
        root=f"{checkpoint_root(spark)}/refresh-{uuid.uuid4().hex}",
    )
    return nested_as_json(store)


def _new_folder(spark, job):
    return f"{checkpoint_root(spark)}/{job}-{uuid.uuid4().hex}"


def salvage_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """What failed lookup visits did load, as partial records. They are merged into a new store snapshot, which lies with the list of
    tabs still to be fetched in a new folder under the checkpoint folder."""
    tables = [_table(spark, data_dir, t) for t in ("captures", "allowed_hosts", "store_records")]
    return nested_as_json(J.run_salvage(*tables, _new_folder(spark, "salvage")))


def prune_captures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lookup visits that no current record rests on, with their size. The captures without them are written to a new folder
    under the checkpoint folder."""
    return J.run_prune(_captures(spark, data_dir), _table(spark, data_dir, "allowed_hosts"), _new_folder(spark, "captures"))


def revisit_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Known companies in the order in which to visit them again, most expected changes first. Each day's packed id file lies in
    a new folder under the checkpoint folder."""
    return J.run_revisit_plan(_captures(spark, data_dir), _table(spark, data_dir, "allowed_hosts"), _new_folder(spark, "revisits"))


def locate_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each record field's known values stand on the pages. The best rule per field is written to a new folder under the
    checkpoint folder."""
    return J.run_locate_fields(_captures(spark, data_dir), _table(spark, data_dir, "store_records"), _new_folder(spark, "selectors"))


# -- the store ---------------------------------------------------------------------------

def upsert_company_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """The store after merging the record feed: newest present value per field wins, nothing
    deleted."""
    return nested_as_json(_merged_store(spark, data_dir))


def take_first_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per company and field, the first value in feed order that is neither NULL nor empty text."""
    return nested_as_json(take_first(_table(spark, data_dir, "record_feed")))


def record_changes_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fields the merge changes per company, with old and new values as JSON text."""
    return record_changes(_table(spark, data_dir, "store_records"), _merged_store(spark, data_dir))


def export_company_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored records in export shape: fixed field order, repeated groups as position-keyed
    maps."""
    return nested_as_json(export_shape(_table(spark, data_dir, "store_records")))


def store_field_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per record field of the merged store: companies holding a value and holding an empty one."""
    return R.store_field_coverage(_merged_store(spark, data_dir))


def director_company_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Director names on the boards of two or more companies of the merged store."""
    return R.director_company_index(_merged_store(spark, data_dir))


def company_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Companies of the merged store grouped by chains of shared current directors."""
    return R.company_groups(_merged_store(spark, data_dir))


def lookalike_names_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Companies of the merged store whose English names are the same as another's, or one character apart."""
    return lookalike_names(_merged_store(spark, data_dir))


def typed_company_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """The merged store as one typed row per company; its lists and the values that don't convert are
    written beside it, in a new folder under the checkpoint folder."""
    return J.run_typed_tables(
        materialize(_merged_store(spark, data_dir)), f"{checkpoint_root(spark)}/typed-{uuid.uuid4().hex}"
    )


def overseas_parent_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overseas companies of the merged store per parent country of registration."""
    return R.overseas_parent_countries(_merged_store(spark, data_dir))


def store_listing_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Companies listed in the latest complete walk but not stored, and stored but no longer
    listed."""
    return R.store_listing_reconcile(_merged_store(spark, data_dir), _listing(spark, data_dir))


# -- loader reports -----------------------------------------------------------------------

def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per tab: snapshots, late ones (over an hour), and the delay's 95th percentile and maximum."""
    return R.late_arrivals(_captures(spark, data_dir))


def host_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshots per URL host with whether the host is allowed."""
    return R.host_mix(_captures(spark, data_dir), _table(spark, data_dir, "allowed_hosts"))


def walk_page_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per incomplete listing walk: why it ended, its first missing page and the pages captured
    beyond it."""
    return R.walk_page_gaps(_listing(spark, data_dir, labels=False))
