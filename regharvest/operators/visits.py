"""Visits: combine one visit's tabs into a company record, or reject it.

A *visit* is one attempt at one request. Lookup visits start with a search
page; position visits (an all-digit request key, no search page) open a
company by its result position. Pages are parsed and their sections
extracted first, per page and without a shuffle; only the small section
structs are then grouped by ``visit_id`` (one shuffle), where each tab's
smallest ready capture is chosen.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regharvest.functions.text import is_digits, paren_id
from regharvest.operators.sections import section_pages
from regharvest.schema import NESTED_FIELDS, NESTED_TYPES, PARENT_FIELDS, SCALAR_FIELDS

VISIT_TABS = ["search", "general", "parent", "addresses", "directors"]
DETAIL_TABS = ["general", "parent", "addresses", "directors"]


def visit_pages(captures: DataFrame) -> DataFrame:
    """Parsed visit pages (not listings) with their sections. Copies of a
    snapshot are kept: :func:`visits` picks per tab by smallest capture_id and
    takes minima and maxima, which copies cannot change."""
    return section_pages(captures, VISIT_TABS)


def _pick(tab: str, ready_only: bool = True):
    cond = f"tab = '{tab}'" + (" AND ready" if ready_only else "")
    return F.expr(f"min_by(`{tab}`, capture_id) FILTER (WHERE {cond})").alias(tab)


def visits(pages: DataFrame) -> DataFrame:
    """One row per visit: kind, request key and each tab's chosen section.

    For each tab the ready capture with the smallest capture_id counts; the
    search page counts whether or not it shows a hit.
    """
    grouped = pages.groupBy("visit_id").agg(
        F.min("request_key").alias("request_key"),
        F.max((F.col("tab") == "search").cast("int")).alias("n_search"),
        F.min("captured_at").alias("first_captured_at"),
        F.min("loaded_at").alias("first_loaded_at"),
        _pick("search", ready_only=False),
        *[_pick(t) for t in DETAIL_TABS],
    )
    return classify_visits(grouped)


def classify_visits(grouped: DataFrame) -> DataFrame:
    """Name each visit's kind from its request key and whether it has a
    search page (``n_search``), and drop visits that are neither kind."""
    kind = (
        F.when(F.col("n_search") > 0, F.lit("lookup"))
        .when(is_digits(F.col("request_key")), F.lit("position"))
    )
    return grouped.withColumn("kind", kind).where(F.col("kind").isNotNull()).drop("n_search")


def with_rejects(v: DataFrame) -> DataFrame:
    """Add ``is_overseas`` and ``rejects``: every missing tab and every missing
    required value of the visit, as (reason, field) pairs. A missing tab's
    values are not reported; the parent tab is required only for overseas
    companies."""
    overseas = F.coalesce(F.col("general.is_overseas"), F.lit(False))

    def tab_missing(tab, cond):
        return F.when(cond, F.struct(F.lit("missing_tab").alias("reason"), F.lit(tab).alias("field")))

    def elements(col, cond=F.lit(True)):
        return F.when(
            cond & F.col(col).isNotNull(),
            F.transform(
                F.col(f"{col}.missing"),
                lambda f: F.struct(F.lit("missing_element").alias("reason"), f.alias("field")),
            ),
        ).otherwise(F.array().cast("array<struct<reason:string,field:string>>"))

    flags = F.array_compact(
        F.array(
            F.when(
                (F.col("kind") == "lookup") & ~F.coalesce(F.col("search.has_hit"), F.lit(False)),
                F.struct(F.lit("no_search_result").alias("reason"), F.lit("search").alias("field")),
            ),
            tab_missing("general", F.col("general").isNull()),
            tab_missing("parent", overseas & F.col("parent").isNull()),
            tab_missing("addresses", F.col("addresses").isNull()),
            tab_missing("directors", F.col("directors").isNull()),
        )
    )
    rejects = F.array_distinct(
        F.concat(
            flags,
            elements("general"),
            elements("parent", overseas),
            elements("addresses"),
            elements("directors"),
        )
    )
    return v.withColumn("is_overseas", overseas).withColumn("rejects", rejects)


def page_facts(pages: DataFrame) -> DataFrame:
    """What a lookup visit's completeness needs to know of each page: ``counts`` tells whether the page can stand for its tab, ``whole``
    whether nothing is missing on it. A visit is complete (has no rejects) when all its tabs are whole, the parent tab for overseas companies only.
    """
    tab, search = F.col("tab"), F.col("tab") == "search"
    missing = F.coalesce(*[F.when(tab == t, F.size(F.col(f"{t}.missing"))) for t in DETAIL_TABS])
    return pages.select(
        "request_key",
        "visit_id",
        "tab",
        "capture_id",
        F.unix_micros("loaded_at").alias("loaded"),
        (search | F.col("ready")).alias("counts"),
        F.when(search, F.coalesce(F.col("search.has_hit"), F.lit(False))).otherwise(F.coalesce(missing, F.lit(0)) == 0).alias("whole"),
        F.coalesce(F.col("general.is_overseas"), F.lit(False)).alias("overseas"),
    )


def visits_of(captures: DataFrame, ids: DataFrame | None = None) -> DataFrame:
    """Visits with their rejects; with ``ids``, only those that request a ``company_id`` among them, chosen
    before any page is parsed."""
    if ids is not None:
        captures = captures.join(ids.select(F.col("company_id").alias("request_key")), "request_key", "left_semi")
    return with_rejects(visits(visit_pages(captures)))


def split_rejects(v: DataFrame) -> DataFrame:
    """One row per (visit, reason, field) of failed visits."""
    return v.select("visit_id", "request_key", F.explode("rejects").alias("r")).select(
        "visit_id", "request_key", F.col("r.reason").alias("reason"), F.col("r.field").alias("field")
    )


def _typed(col, field: str):
    return col.cast(NESTED_TYPES[field])


def record_values() -> dict:
    """The value of every record field but the key, read from a visit's tabs; NULL where its tab is missing."""
    parent = F.when(
        F.col("is_overseas") & F.col("parent").isNotNull(), F.struct(*[F.col("parent")[f].alias(f) for f in PARENT_FIELDS])
    )
    addresses = F.struct(
        F.col("addresses.physical").alias("physical_office_addresses"),
        F.col("addresses.physical_history").alias("historic_office_addresses"),
        F.col("addresses.postal").alias("postal_office_address"),
        F.col("addresses.postal_history").alias("historic_postal_office_addresses"),
    )
    directors = F.struct(
        F.col("directors.current").alias("current_directors"),
        F.col("directors.former").alias("former_directors"),
    )
    nested = {
        "previous_names": F.col("general.previous_names"),
        "business_activities": F.col("general.activities"),
        "number_of_employees": F.col("general.employees"),
        "parent_company": parent,
        "addresses": F.when(F.col("addresses").isNotNull(), addresses),
        "directors": F.when(F.col("directors").isNotNull(), directors),
    }
    return {f: F.col("general.scalars")[f] for f in SCALAR_FIELDS} | {f: _typed(nested[f], f) for f in NESTED_FIELDS}


def typed_records(v: DataFrame) -> DataFrame:
    """Complete visits as nested company records (struct-typed), keyed by
    ``visit_id``, with the visit's kind, request key, first capture and arrival."""
    complete = v.where(F.size("rejects") == 0)
    company_id = F.when(F.col("kind") == "lookup", F.col("request_key")).otherwise(
        paren_id(F.col("general.header_label"))
    )
    return complete.select(
        "visit_id",
        "kind",
        "request_key",
        "is_overseas",
        "first_captured_at",
        "first_loaded_at",
        company_id.alias("company_id"),
        *[value.alias(f) for f, value in record_values().items()],
    )


def json_text(col, ignore_nulls: bool = False):
    """A nested value as JSON text, members in schema order, NULL members kept."""
    return F.to_json(col, {"ignoreNullFields": "true" if ignore_nulls else "false"})


def nested_as_json(df: DataFrame) -> DataFrame:
    """Replace the nested record fields by their JSON text."""
    return df.select(
        *[json_text(F.col(c)).alias(c) if c in NESTED_FIELDS else F.col(c) for c in df.columns]
    )


def assemble_company(v: DataFrame) -> DataFrame:
    """One record per complete visit, nested fields as JSON text."""
    recs = typed_records(v)
    return nested_as_json(recs.select("visit_id", "company_id", *SCALAR_FIELDS, *NESTED_FIELDS))
