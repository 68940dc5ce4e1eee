"""Find visits whose pages can leave the archive."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regharvest.operators.visits import record_values
from regharvest.storage import materialize


def spent_visits(v: DataFrame) -> DataFrame:
    """Lookup visits that no current record rests on, with the company's latest complete visit (``superseded_by``).

    A complete visit is needed while it is the latest one that holds some field, because the store's value comes from it. A failed
    visit is needed until a later one is complete. Merging the remaining visits gives the same store as merging all of them.
    """
    complete = F.size("rejects") == 0
    held = F.array_compact(F.array(*[F.when(complete & value.isNotNull(), F.lit(f)) for f, value in record_values().items()]))
    facts = materialize(v.where(F.col("kind") == "lookup").select("visit_id", "request_key", complete.alias("complete"), held.alias("held")))
    latest = [F.max(F.when(F.array_contains("held", f), F.col("visit_id"))) for f in record_values()]
    # Written before the join, so that a company with very many visits can be split over tasks.
    companies = materialize(
        facts.where("complete").groupBy("request_key").agg(F.max("visit_id").alias("superseded_by"), F.array_compact(F.array(*latest)).alias("needed"))
    )
    return (
        facts.join(companies, "request_key")
        .where((F.col("visit_id") < F.col("superseded_by")) & ~F.array_contains("needed", F.col("visit_id")))
        .select("visit_id", "request_key", "superseded_by")
    )


def visit_sizes(captures: DataFrame) -> DataFrame:
    """Per visit: its distinct snapshots and their size (``bytes``)."""
    return (
        captures.groupBy("visit_id", "capture_id")
        .agg(F.max("bytes").alias("bytes"))
        .groupBy("visit_id")
        .agg(F.count(F.lit(1)).alias("snapshots"), F.sum("bytes").alias("html_bytes"))
    )
