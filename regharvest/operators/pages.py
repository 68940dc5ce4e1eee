"""Parse captured pages once, into a ``nodes`` and a ``page_text`` column, and test their readiness.

``parse_pages`` is a narrow ``mapInArrow`` stage: each input partition of
captures becomes the same partition of parsed pages, so parsing never
shuffles. Filters and projections belong *before* it, because Catalyst cannot
push them through a Python stage; every caller selects its tabs and columns
first, and the scan then reads only those columns and pushes the tab filter
into Parquet.
"""

from __future__ import annotations

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, DataType, StructField, StructType

from regharvest.functions import html as html_module
from regharvest.functions import layout as L
from regharvest.functions.html import NODES_DDL, nodes_batches
from regharvest.functions.selectors import NODES, PAGE_TEXT, any_match, exact, has, has_cell, per_context

# Ship the parser with each task, so executors need no installed copy of it.
cloudpickle.register_pickle_by_value(html_module)

PAGE_COLUMNS = ("capture_id", "visit_id", "request_key", "tab", "page_no", "captured_at", "loaded_at")


def parse_pages(captures: DataFrame, carry=PAGE_COLUMNS, partitions: int | None = None) -> DataFrame:
    """Add ``nodes`` (the page's elements) and ``page_text``, and drop ``html``;
    other carried columns are kept unchanged.

    Pages are parsed in the partitions they arrive in. ``partitions`` deals them
    out anew first, which shuffles their HTML: it only pays for a table of few
    row groups on a cluster with many cores.
    """
    cols = [c for c in carry if c in captures.columns]
    src = captures.select(*cols, "html")
    if partitions:
        src = src.repartition(partitions)
    fields = [f for f in src.schema.fields if f.name != "html"]
    schema = StructType(fields + [StructField(NODES, DataType.fromDDL(NODES_DDL)), StructField(PAGE_TEXT, BinaryType())])

    def run(batches):
        return nodes_batches(batches, "html", cols)

    return src.mapInArrow(run, schema)


@per_context
def ready_marker() -> Column:
    """True when the page holds its tab's loaded marker, the element the
    capture waited for before taking the snapshot."""
    tab = F.col("tab")
    return (
        F.when(tab == "listing", any_match(exact(L.FIRST_ROW)))
        .when(tab == "search", any_match(L.RESULT_LINK, within=(has(L.FIRST_ROW),)))
        .when(tab == "general", has_cell(has(L.KHMER_NAME)))
        .when(tab == "parent", has_cell(has("Attribute-ParentCompanyName"), within=(L.SELECTED,)))
        .when(
            tab == "addresses",
            has_cell(has(L.ADDRESS_CELL), within=(has(L.CURRENT), has(L.PHYSICAL_ADDRESS))),
        )
        .when(tab == "directors", has_cell(has("individualNameEnglish"), within=(L.SELECTED,)))
        .otherwise(F.lit(False))
    )


def ready_pages(pages: DataFrame) -> DataFrame:
    """One row per parsed page with its ``ready`` flag."""
    return pages.withColumn("ready", F.coalesce(ready_marker(), F.lit(False)))


def dedup_captures(df: DataFrame) -> DataFrame:
    """One row per capture_id. Copies of a snapshot are identical, so callers
    apply this to small extracted rows rather than to raw HTML."""
    return df.dropDuplicates(["capture_id"])

