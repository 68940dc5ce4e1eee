"""Listing walks: result labels, pagers, walks through the pages, and positions.

A listing *walk* is one listing visit: pages 1, 2, ... captured while clicking
Next. All walks share the request key ``"000"``, which makes it a hot key, so
nothing here groups by request key: walks are keyed by ``visit_id``, and a
walk's size is bounded by the register (200 results a page).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from regharvest.functions.selectors import NODES, PAGE_TEXT
from regharvest.functions.text import PAGE_SIZE, legacy_paren_id, paren_id, position_of
from regharvest.operators.pages import dedup_captures, parse_pages, ready_pages
from regharvest.operators.sections import listing_labels, pager


def listing_pages(captures: DataFrame, dedup: bool = True) -> DataFrame:
    """Listing captures with ``ready``, their result ``labels`` (document
    order) and their ``pager``; with ``dedup`` one row per capture_id (a
    stream leaves copies to its per-walk state instead)."""
    pages = ready_pages(parse_pages(captures.where(F.col("tab") == "listing")))
    cols = [F.col(c) for c in pages.columns if c not in (NODES, PAGE_TEXT)]
    out = pages.select(*cols, listing_labels().alias("labels"), pager().alias("pager"))
    return dedup_captures(out) if dedup else out


def listing_ids(pages: DataFrame) -> DataFrame:
    """Every result label of every ready listing page, with the id inside it."""
    return (
        pages.where("ready")
        .select("capture_id", "visit_id", "page_no", F.posexplode("labels").alias("pos", "label"))
        .select(
            "capture_id",
            "visit_id",
            "page_no",
            (F.col("pos") + 1).cast("int").alias("slot"),
            "label",
            paren_id(F.col("label")).alias("company_id"),
        )
    )


def listing_pager(pages: DataFrame) -> DataFrame:
    """Each listing page's current page, linked pages and whether Next is enabled."""
    return pages.select(
        "capture_id",
        "visit_id",
        "page_no",
        F.col("pager.current_page").alias("current_page"),
        F.col("pager.linked_pages").alias("linked_pages"),
        F.col("pager.has_next").alias("has_next"),
    )


def walked_pages(pages: DataFrame) -> DataFrame:
    """Ready listing pages with ``walked``: the walk takes page 1, then page
    j+1 while page j has an enabled Next and a ready page j+1 exists.

    Per visit, ordered by page number, a page is walked when its number equals
    its rank (no gap before it) and every earlier page has Next enabled. Only
    lean per-page rows reach the window.
    """
    per_page = (
        pages.where("ready")
        .groupBy("visit_id", "page_no")
        .agg(
            F.min_by(
                F.struct(
                    F.col("capture_id"),
                    F.col("pager.has_next").alias("has_next"),
                    F.col("captured_at"),
                ),
                F.col("capture_id"),
            ).alias("p")
        )
        .select("visit_id", "page_no", "p.*")
    )
    by_page = Window.partitionBy("visit_id").orderBy("page_no")
    before = by_page.rowsBetween(Window.unboundedPreceding, -1)
    return per_page.withColumn(
        "walked",
        (F.col("page_no") == F.row_number().over(by_page))
        & F.coalesce(F.bool_and("has_next").over(before), F.lit(True)),
    )


def walk_summary(walked: DataFrame, pages: DataFrame | None = None) -> DataFrame:
    """One row per listing visit: pages walked, last page, completeness and
    the number of distinct ready pages. With ``pages``, visits none of whose
    pages is ready are kept too (nothing walked, not complete)."""
    summary = walked.groupBy("visit_id").agg(
        F.count(F.when(F.col("walked"), True)).cast("int").alias("pages_walked"),
        F.max(F.when(F.col("walked"), F.col("page_no"))).cast("int").alias("last_page"),
        F.coalesce(
            ~F.max_by("has_next", F.when(F.col("walked"), F.col("page_no"))), F.lit(False)
        ).alias("complete"),
        F.count("page_no").cast("int").alias("captured_pages"),
        F.min(F.when(F.col("walked"), F.col("captured_at"))).alias("walk_start"),
    )
    if pages is None:
        return summary
    every = pages.select("visit_id").distinct()
    return every.join(summary, "visit_id", "left").select(
        "visit_id",
        F.coalesce("pages_walked", F.lit(0)).cast("int").alias("pages_walked"),
        "last_page",
        F.coalesce("complete", F.lit(False)).alias("complete"),
        F.coalesce("captured_pages", F.lit(0)).cast("int").alias("captured_pages"),
        "walk_start",
    )


def walk_listing(pages: DataFrame) -> DataFrame:
    """One row per listing visit: pages walked, last page, completeness and ready pages."""
    return walk_summary(walked_pages(pages), pages).select(
        "visit_id", "pages_walked", "last_page", "complete", "captured_pages"
    )


def walked_ids(pages: DataFrame, walked: DataFrame | None = None) -> DataFrame:
    """Listing rows (as in :func:`listing_ids`) of walked pages only."""
    walked = walked if walked is not None else walked_pages(pages)
    keep = walked.where("walked").select("capture_id")
    return listing_ids(pages).join(keep, "capture_id", "left_semi")


def complete_walks(pages: DataFrame, walked: DataFrame | None = None) -> DataFrame:
    """Walk summaries of the walks that reached a page without Next."""
    walked = walked if walked is not None else walked_pages(pages)
    return walk_summary(walked).where("complete")


def latest_complete_walk(pages: DataFrame, walked: DataFrame | None = None) -> DataFrame:
    """A one-row frame holding the visit_id of the complete walk with the largest visit_id."""
    return complete_walks(pages, walked).agg(F.max("visit_id").alias("visit_id")).where(
        F.col("visit_id").isNotNull()
    )


def earliest_complete_walk(pages: DataFrame, walked: DataFrame | None = None) -> DataFrame:
    """A one-row frame holding the visit_id of the complete walk with the smallest visit_id."""
    return complete_walks(pages, walked).agg(F.min("visit_id").alias("visit_id")).where(
        F.col("visit_id").isNotNull()
    )


def walk_ids_of(pages: DataFrame, chosen: DataFrame, walked: DataFrame | None = None) -> DataFrame:
    """Walked listing rows of the walks in ``chosen`` (a frame of visit_ids;
    one or a few rows, so the join broadcasts it)."""
    return walked_ids(pages, walked).join(F.broadcast(chosen.select("visit_id")), "visit_id")


def harvest_walks(pages: DataFrame) -> DataFrame:
    """Each walk's ids, packed as one comma-joined cell in page then document order.

    Each page's ids are joined on the page's own row first (no shuffle), so the
    per-walk step only orders and joins one short string per page.
    """
    walked = walked_pages(pages)
    page_ids = pages.where("ready").select(
        "capture_id",
        F.array_join(F.transform("labels", lambda lab: paren_id(lab)), ",").alias("ids"),
        F.size("labels").cast("bigint").alias("n_ids"),
    )
    flagged = walked.join(page_ids, "capture_id")
    packed = flagged.groupBy("visit_id").agg(
        F.array_sort(
            F.collect_list(
                F.when(F.col("walked") & (F.col("n_ids") > 0), F.struct("page_no", "ids"))
            )
        ).alias("parts"),
        F.sum(F.when(F.col("walked"), F.col("n_ids")).otherwise(0)).cast("bigint").alias("id_count"),
    )
    summary = walk_summary(walked, pages)
    return summary.join(packed, "visit_id", "left").select(
        "visit_id",
        "pages_walked",
        "complete",
        F.coalesce("id_count", F.lit(0)).cast("bigint").alias("id_count"),
        F.coalesce(F.array_join(F.transform("parts", lambda p: p["ids"]), ","), F.lit("")).alias("company_ids"),
    )


def lookup_ordinals(
    pages: DataFrame,
    start: int = 601,
    stop: int = 27401,
    visit_id: int | None = None,
    page_size: int = PAGE_SIZE,
) -> DataFrame:
    """Resolve result positions in ``[start, stop)`` to the company at their
    page and slot in one walk: ``visit_id``, or by default the latest complete
    walk. Positions are computed from the walk's rows, so no range of
    positions is generated and joined."""
    walked = walked_pages(pages)
    if visit_id is None:
        chosen = latest_complete_walk(pages, walked)
    else:
        chosen = pages.sparkSession.createDataFrame([(visit_id,)], "visit_id BIGINT")
    rows = walk_ids_of(pages, chosen, walked)
    ordinal = position_of(F.col("page_no"), F.col("slot"), page_size)
    return rows.where((F.col("slot") <= page_size) & (ordinal >= start) & (ordinal < stop)).select(
        ordinal.alias("ordinal"), "page_no", "slot", "label", "company_id"
    )


def search_listing(rows: DataFrame, query: str = "000") -> DataFrame:
    """Listing rows whose label contains ``query`` (case-sensitive substring)."""
    return rows.where(F.col("label").contains(query))


def label_id_rule_disagreement(rows: DataFrame) -> DataFrame:
    """Listing rows whose id differs between the last-bracket and the two-split rule."""
    legacy = legacy_paren_id(F.col("label"))
    return rows.where(~F.col("company_id").eqNullSafe(legacy)).select(
        "capture_id", "slot", "label", "company_id", legacy.alias("legacy_id")
    )
