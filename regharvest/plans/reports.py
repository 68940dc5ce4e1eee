"""Reports over walks, visits, ledgers and the merged store.

Each report is a composition of the operators: joins, grouped aggregates and
windows whose partitions are walks, visits or companies, never the hot
listing request key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from regharvest.functions.text import NBSP, PAGE_SIZE, is_blank, paren_id, position_of
from regharvest.operators import listing as LS
from regharvest.operators.components import connected_components
from regharvest.operators.visits import typed_records, visits_of
from regharvest.schema import SCALAR_FIELDS, VALUE_FIELDS
from regharvest.sources.tables import ledger_values, read_ledger, read_packed_ids
from regharvest.storage import materialize

# Relative standard deviation asked of the distinct-count sketch. At 0.8%, 2%
# is two and a half standard errors, so an estimate falls outside 2% of the
# exact count in about 1% of runs (well under the 5% allowed); small counts are
# counted exactly. A tighter setting doubles the sketch for little gain.
APPROX_RSD = 0.008


def next_walks(walks: DataFrame, bucket: int = 10_000) -> DataFrame:
    """Each walk but the last (``prev_visit``) with the walk that follows it.

    Walks are ordered within buckets of visit ids; only one row per bucket is
    ordered as a whole, to lead from one bucket into the next.
    """
    dealt = walks.select("visit_id", F.floor(F.col("visit_id") / bucket).alias("bucket"))
    after = dealt.groupBy("bucket").agg(F.min("visit_id").alias("first")).select(
        "bucket", F.lead("first").over(Window.orderBy("bucket")).alias("next_first")
    )
    within = F.lead("visit_id").over(Window.partitionBy("bucket").orderBy("visit_id"))
    return (
        dealt.withColumn("within", within)
        .join(after, "bucket")
        .select(F.col("visit_id").alias("prev_visit"), F.coalesce("within", "next_first").alias("walk"))
        .where(F.col("walk").isNotNull())
    )


def register_growth(pages: DataFrame) -> DataFrame:
    """Per complete walk: ids listed, ids added since the previous complete
    walk and ids removed from it."""
    walked = LS.walked_pages(pages)
    walks = LS.complete_walks(pages, walked).select("visit_id", "walk_start")
    ids = (
        LS.walked_ids(pages, walked)
        .join(walks.select("visit_id"), "visit_id", "left_semi")
        .select("visit_id", "company_id")
        .distinct()
    )
    nxt = next_walks(walks)
    cur = ids.select(F.col("visit_id").alias("walk"), "company_id", F.lit(True).alias("in_cur"))
    prev = ids.join(nxt, F.col("visit_id") == F.col("prev_visit")).select(
        "walk", "company_id", F.lit(True).alias("in_prev")
    )
    both = cur.join(prev, ["walk", "company_id"], "full")
    counts = both.groupBy("walk").agg(
        F.count(F.when(F.col("in_cur"), True)).cast("bigint").alias("listed"),
        F.count(F.when(F.col("in_cur") & F.col("in_prev").isNull(), True)).cast("bigint").alias("added"),
        F.count(F.when(F.col("in_prev") & F.col("in_cur").isNull(), True)).cast("bigint").alias("removed"),
    )
    return walks.join(counts, walks["visit_id"] == counts["walk"], "left").select(
        "visit_id",
        "walk_start",
        F.coalesce("listed", F.lit(0)).cast("bigint").alias("listed"),
        F.coalesce("added", F.lit(0)).cast("bigint").alias("added"),
        F.coalesce("removed", F.lit(0)).cast("bigint").alias("removed"),
    )


def _positions_in(pages: DataFrame, chosen: DataFrame, walked: DataFrame, name: str) -> DataFrame:
    rows = LS.walk_ids_of(pages, chosen, walked).where(F.col("slot") <= PAGE_SIZE)
    return rows.select(position_of(F.col("page_no"), F.col("slot")).alias("ordinal"), F.col("company_id").alias(name))


def done_positions(done_log: DataFrame) -> DataFrame:
    """Distinct positions of the ordinals ledger: decimal integer cells of at least 1."""
    cells = read_ledger(done_log.where(F.col("ledger") == "ordinals"))
    n = F.col("value").try_cast("bigint")
    return cells.where(F.col("value").rlike(r"^[0-9]+\z")).select(n.alias("ordinal")).where(
        F.col("ordinal") >= 1
    ).distinct()


def position_drift(pages: DataFrame, done_log: DataFrame) -> DataFrame:
    """Done result positions whose company differs between the earliest and the latest complete
    walk."""
    walked = LS.walked_pages(pages)
    first_ids = _positions_in(pages, LS.earliest_complete_walk(pages, walked), walked, "first_walk_id")
    last_ids = _positions_in(pages, LS.latest_complete_walk(pages, walked), walked, "last_walk_id")
    out = done_positions(done_log).join(first_ids, "ordinal", "left").join(last_ids, "ordinal", "left")
    return out.where(
        ~F.col("first_walk_id").eqNullSafe(F.col("last_walk_id"))
    ).select("ordinal", "first_walk_id", "last_walk_id")


def next_work_ids(pages: DataFrame, captures: DataFrame, done_log: DataFrame) -> DataFrame:
    """Ids of the latest complete walk neither in the ids ledger nor recorded by a complete lookup
    visit. Only visits of ids still open are parsed."""
    walked = LS.walked_pages(pages)
    listed = (
        LS.walk_ids_of(pages, LS.latest_complete_walk(pages, walked), walked)
        .groupBy("company_id")
        .agg(F.min(position_of(F.col("page_no"), F.col("slot"))).cast("bigint").alias("first_slot_ordinal"))
    )
    undone = listed.join(ledger_values(done_log, "ids"), F.col("company_id") == F.col("value"), "left_anti")
    captured = typed_records(visits_of(captures, undone)).where(F.col("kind") == "lookup").select("company_id")
    return undone.join(captured.distinct(), "company_id", "left_anti")


def director_company_index(merged: DataFrame) -> DataFrame:
    """Director names on the boards of two or more companies.

    Pairs of (name, company) are reduced first, map-side, so the per-name
    step only sees one row per company it lists.
    """
    d = merged.select("company_id", F.explode("directors.current_directors").alias("d")).select(
        "company_id",
        F.col("d.name_english").alias("name_english"),
        F.col("d.chairman_of_the_board_of_directors").alias("chair"),
    )
    d = d.where(F.col("name_english").isNotNull() & ~F.col("name_english").rlike(rf"^{NBSP}+\z"))
    pairs = d.groupBy("name_english", "company_id").agg(
        F.max((F.col("chair") == "Yes").cast("int")).alias("is_chair")
    )
    return (
        pairs.groupBy("name_english")
        .agg(
            F.array_sort(F.collect_list("company_id")).alias("companies"),
            F.count(F.lit(1)).cast("bigint").alias("n_companies"),
            F.sum(F.coalesce("is_chair", F.lit(0))).cast("bigint").alias("chair_count"),
        )
        .where(F.col("n_companies") >= 2)
    )


def company_groups(merged: DataFrame) -> DataFrame:
    """Companies tied by shared current directors (same English name), directly or through others.

    Each shared name ties its companies to the smallest of them, so a name on a great many boards costs
    one link per company, never one per pair.
    """
    boards = (
        merged.select("company_id", F.explode("directors.current_directors.name_english").alias("name"))
        .where(~is_blank(F.col("name")))
        .distinct()
    )
    shared = boards.groupBy("name").agg(F.min("company_id").alias("v"), F.count("*").alias("n")).where("n > 1")
    ties = materialize(boards.join(shared, "name").select(F.col("company_id").alias("u"), "v"))
    groups = connected_components(ties)
    sizes = groups.groupBy("component").agg(F.count("*").alias("companies"))
    names = ties.groupBy(F.col("u").alias("company_id")).agg(F.count("*").alias("shared_names"))
    tied = groups.join(sizes, "component").withColumnRenamed("node", "company_id")
    return merged.select("company_id").join(tied, "company_id", "left").join(names, "company_id", "left").select(
        "company_id",
        F.coalesce("component", "company_id").alias("group_id"),
        F.coalesce("companies", F.lit(1)).cast("bigint").alias("companies"),
        F.coalesce("shared_names", F.lit(0)).cast("bigint").alias("shared_names"),
    )


def overseas_parent_countries(merged: DataFrame) -> DataFrame:
    """Overseas companies of a store per parent country of registration (NULL is a group)."""
    return (
        merged.where(F.col("parent_company").isNotNull())
        .groupBy(F.col("parent_company.country_of_registration_of_parent_company").alias("country"))
        .agg(F.count(F.lit(1)).cast("bigint").alias("companies"))
    )


def visit_field_changes(v: DataFrame) -> DataFrame:
    """Scalar fields that differ between a company's consecutive complete lookup visits."""
    recs = typed_records(v).where(F.col("kind") == "lookup").select("company_id", "visit_id", *SCALAR_FIELDS)
    w = Window.partitionBy("company_id").orderBy("visit_id")
    lagged = recs.select(
        "company_id",
        F.lag("visit_id").over(w).alias("from_visit"),
        F.col("visit_id").alias("to_visit"),
        *SCALAR_FIELDS,
        *[F.lag(f).over(w).alias(f"prev_{f}") for f in SCALAR_FIELDS],
    ).where(F.col("from_visit").isNotNull())
    changes = F.array_compact(
        F.array(
            *[
                F.when(
                    ~F.col(f).eqNullSafe(F.col(f"prev_{f}")),
                    F.struct(F.lit(f).alias("field"), F.col(f"prev_{f}").alias("old_value"), F.col(f).alias("new_value")),
                )
                for f in SCALAR_FIELDS
            ]
        )
    )
    return lagged.select("company_id", "from_visit", "to_visit", F.explode(changes).alias("c")).select(
        "company_id", "from_visit", "to_visit", "c.field", "c.old_value", "c.new_value"
    )


def approx_listed_ids(pages: DataFrame) -> DataFrame:
    """Estimated distinct ids per listing visit and over all visits (``visit_id`` NULL), from listing pages.

    HyperLogLog++ sketches merge map-side, so the estimate costs a fixed few
    kilobytes per group however many ids a walk lists. Pages with results are counted by
    their first one, which needs no distinct count. Visits without a loaded page count zero.
    """
    rows = pages.select("visit_id", F.posexplode_outer(F.when(F.col("ready"), F.col("labels"))).alias("pos", "label"))
    return rows.rollup("visit_id").agg(
        F.approx_count_distinct(paren_id(F.col("label")), APPROX_RSD).cast("bigint").alias("approx_ids"),
        F.count(F.when(F.col("pos") == 0, True)).cast("bigint").alias("pages"),
    )


def store_field_coverage(merged: DataFrame) -> DataFrame:
    """Per top-level field, how many companies hold a value and how many hold an empty one."""
    aggs = [F.count(F.lit(1)).alias("companies")]
    for f in VALUE_FIELDS:
        aggs.append(F.count(F.col(f)).alias(f"filled_{f}"))
        if f in SCALAR_FIELDS:
            empty = F.col(f) == ""
        elif f == "business_activities":
            empty = F.size(F.col(f)) == 0
        else:
            empty = F.lit(False)
        aggs.append(F.count(F.when(empty, True)).alias(f"empty_{f}"))
    one = merged.agg(*aggs)
    entries = F.array(
        *[
            F.struct(F.lit(f).alias("field"), F.col(f"filled_{f}").alias("filled"), F.col(f"empty_{f}").alias("empty"))
            for f in VALUE_FIELDS
        ]
    )
    return one.select(F.explode(entries).alias("e"), "companies").select(
        "e.field",
        F.col("e.filled").cast("bigint").alias("filled"),
        F.col("e.empty").cast("bigint").alias("empty"),
        F.col("companies").cast("bigint").alias("companies"),
    )


def visit_outcomes(v: DataFrame) -> DataFrame:
    """Per requested id of lookup visits: visits, completions and the latest outcome."""
    lookups = v.where(F.col("kind") == "lookup").withColumn("ok", F.size("rejects") == 0)
    return lookups.groupBy("request_key").agg(
        F.count("visit_id").cast("bigint").alias("visits"),
        F.count(F.when(F.col("ok"), True)).cast("bigint").alias("complete"),
        F.min(F.when(F.col("ok"), F.col("visit_id"))).alias("first_complete_visit"),
        F.max("visit_id").alias("last_visit"),
        (F.count(F.when(F.col("ok"), True)) == 0).alias("never_complete"),
        (~F.max_by("ok", "visit_id")).alias("last_failed"),
    )


def reject_summary(rejects: DataFrame) -> DataFrame:
    """Failed visits and requested ids per reason and field."""
    return rejects.groupBy("reason", "field").agg(
        F.count("visit_id").cast("bigint").alias("visits"),
        F.countDistinct("request_key").cast("bigint").alias("request_keys"),
    )


def id_list_progress(id_lists: DataFrame, done_log: DataFrame, captures: DataFrame) -> DataFrame:
    """Per id file: distinct ids done, ready, failed and never captured. Only visits of ids not done are parsed."""
    items = read_packed_ids(id_lists).where(F.col("company_id") != "").select("list_id", "company_id").distinct()
    done = ledger_values(done_log, "ids").withColumnRenamed("value", "company_id")
    undone = items.join(done, "company_id", "left_anti")
    outcome = visit_outcomes(visits_of(captures, undone)).select(
        F.col("request_key").alias("company_id"), (F.col("complete") > 0).alias("any_complete")
    )
    joined = items.join(done.withColumn("is_done", F.lit(True)), "company_id", "left").join(outcome, "company_id", "left")
    not_done = F.col("is_done").isNull()
    return joined.groupBy("list_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("ids"),
        F.count(F.when(~not_done, True)).cast("bigint").alias("done"),
        F.count(F.when(not_done & F.col("any_complete"), True)).cast("bigint").alias("ready"),
        F.count(F.when(not_done & ~F.col("any_complete"), True)).cast("bigint").alias("failed"),
        F.count(F.when(not_done & F.col("any_complete").isNull(), True)).cast("bigint").alias("unseen"),
    )


def store_listing_reconcile(merged: DataFrame, pages: DataFrame) -> DataFrame:
    """Ids in exactly one of the store and the latest complete walk, with the side and first label."""
    walked = LS.walked_pages(pages)
    listed = (
        LS.walk_ids_of(pages, LS.latest_complete_walk(pages, walked), walked)
        .groupBy("company_id")
        .agg(F.min_by("label", F.struct("page_no", "slot")).alias("label"))
        .withColumn("listed", F.lit(True))
    )
    stored = merged.select("company_id", F.lit(True).alias("stored")).distinct()
    both = listed.join(stored, "company_id", "full")
    return both.where(F.col("listed").isNull() | F.col("stored").isNull()).select(
        "company_id",
        F.when(F.col("stored").isNull(), F.lit("not_stored")).otherwise(F.lit("not_listed")).alias("side"),
        F.when(F.col("stored").isNull(), F.col("label")).alias("label"),
    )


def overseas_visit_gaps(v: DataFrame) -> DataFrame:
    """Visits of overseas companies that have no loaded parent tab."""
    gaps = v.where(F.col("is_overseas") & F.col("parent").isNull())
    return gaps.select(
        "visit_id",
        "request_key",
        F.col("kind"),
        paren_id(F.col("general.header_label")).alias("company_id"),
    )


def search_hit_mismatch(v: DataFrame) -> DataFrame:
    """Lookup visits whose first hit or page header names another company than requested."""
    lookups = v.where(F.col("kind") == "lookup").select(
        "visit_id",
        "request_key",
        F.col("search.hit_id").alias("hit_id"),
        paren_id(F.col("general.header_label")).alias("header_id"),
    )
    differs = (F.col("hit_id").isNotNull() & (F.col("hit_id") != F.col("request_key"))) | (
        F.col("header_id").isNotNull() & (F.col("header_id") != F.col("request_key"))
    )
    return lookups.where(differs)


def late_arrivals(captures: DataFrame, late_after_hours: float = 1.0) -> DataFrame:
    """Per tab: snapshots, how many reached the table more than
    ``late_after_hours`` after they were taken, and the delay's 95th
    percentile and maximum in seconds. Sizes how long a stream must keep a
    visit's sections staged. Copies of a snapshot count once."""
    snaps = captures.groupBy("tab", "capture_id").agg(
        F.min("captured_at").alias("captured_at"), F.min("loaded_at").alias("loaded_at")
    )
    delay = F.col("loaded_at").cast("double") - F.col("captured_at").cast("double")
    return snaps.groupBy("tab").agg(
        F.count(F.lit(1)).cast("bigint").alias("captures"),
        F.count(F.when(delay > late_after_hours * 3600, True)).cast("bigint").alias("late"),
        F.percentile_approx(delay, 0.95, 10000).cast("bigint").alias("p95_delay_seconds"),
        F.max(delay).cast("bigint").alias("max_delay_seconds"),
    )


def host_mix(captures: DataFrame, allowed_hosts: DataFrame) -> DataFrame:
    """Snapshots per URL host (lower case, NULL when the URL cannot be parsed)
    with whether the host is allowed; look-alike hosts show up here."""
    from regharvest.functions.text import host_suffixes, url_host

    suffixes = allowed_hosts.select(F.lower("host_suffix").alias("suffix")).distinct()
    hosts = captures.select("capture_id", url_host(F.col("url")).alias("host")).distinct()
    per_host = hosts.groupBy("host").agg(F.count(F.lit(1)).cast("bigint").alias("captures"))
    candidates = per_host.select("host", F.explode(host_suffixes(F.col("host"))).alias("suffix"))
    allowed = candidates.join(suffixes, "suffix", "left_semi").select("host").distinct().withColumn("allowed", F.lit(True))
    return per_host.join(allowed, "host", "left").select(
        "host", "captures", F.coalesce("allowed", F.lit(False)).alias("allowed")
    )


def walk_page_gaps(pages: DataFrame) -> DataFrame:
    """Why each incomplete listing walk ended: ``no_first_page`` (page 1 never
    loaded), ``gap`` (a later page was captured after a missing one) or
    ``stopped`` (Next was enabled but nothing after it was captured). Lists the
    first missing page and the loaded pages captured beyond it, so a rerun can
    fetch only what is missing."""
    walked = LS.walked_pages(pages)
    summary = LS.walk_summary(walked, pages).where(~F.col("complete"))
    stop = F.coalesce(F.col("last_page"), F.lit(0))
    beyond = walked.groupBy("visit_id").agg(F.array_sort(F.collect_set("page_no")).alias("loaded"))
    out = summary.join(beyond, "visit_id", "left").select(
        "visit_id",
        "pages_walked",
        "last_page",
        (stop + 1).cast("int").alias("first_missing_page"),
        F.filter(F.coalesce("loaded", F.array().cast("array<int>")), lambda p: p > stop).alias("pages_after_gap"),
    )
    kind = (
        F.when(F.col("last_page").isNull(), F.lit("no_first_page"))
        .when(F.size("pages_after_gap") > 0, F.lit("gap"))
        .otherwise(F.lit("stopped"))
    )
    return out.select("visit_id", kind.alias("kind"), "pages_walked", "last_page", "first_missing_page", "pages_after_gap")
