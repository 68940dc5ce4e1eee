"""How companies changed over their complete visits: field values and board members."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from regharvest.functions.text import is_blank
from regharvest.operators.visits import typed_records
from regharvest.schema import SCALAR_FIELDS


def company_history(v: DataFrame, store: DataFrame) -> DataFrame:
    """Every value that each scalar field has held: the stored one first, then those of complete visits in order.

    A missing value changes nothing, and one that equals the value in force is no new step. ``until_visit``
    names the visit that replaced the value. A company's rows meet in one shuffle, one row per visit;
    only values that took effect become rows of their own.
    """
    seen = typed_records(v).select("company_id", "visit_id", F.col("first_captured_at").alias("seen_at"), *SCALAR_FIELDS)
    sources = store.select("company_id", *SCALAR_FIELDS).unionByName(
        seen.where(F.col("company_id").isNotNull()), allowMissingColumns=True
    )
    in_order = Window.partitionBy("company_id").orderBy(F.asc_nulls_first("visit_id"))
    before = in_order.rowsBetween(Window.unboundedPreceding, -1)
    steps = [
        F.when(
            F.col(f).isNotNull() & ~F.col(f).eqNullSafe(F.last(f, ignorenulls=True).over(before)),
            F.struct(F.lit(f).alias("field"), F.col(f).alias("value")),
        )
        for f in SCALAR_FIELDS
    ]
    taken = sources.select("company_id", "visit_id", "seen_at", F.array_compact(F.array(*steps)).alias("steps")).select(
        "company_id", "visit_id", "seen_at", F.inline("steps")
    )
    by_field = Window.partitionBy("company_id", "field").orderBy(F.asc_nulls_first("visit_id"))
    return taken.select(
        "company_id",
        "field",
        F.row_number().over(by_field).alias("step"),
        "value",
        F.when(F.col("visit_id").isNull(), "store").otherwise("visit").alias("source"),
        "visit_id",
        "seen_at",
        F.lead("visit_id").over(by_field).alias("until_visit"),
    )


def director_terms(v: DataFrame) -> DataFrame:
    """Who sat on each company's board, and when: one row per company and person (both names, exact).

    ``first_visit`` to ``last_visit`` list the person as current director; ``on_board`` tells whether the company's
    latest complete visit still does. ``ceased`` comes from the latest visit that lists the person as former.
    """
    latest = F.max("visit_id").over(Window.partitionBy("company_id"))
    boards = typed_records(v).where(F.col("company_id").isNotNull()).select(
        "company_id", "visit_id", F.col("first_captured_at").alias("seen_at"), latest.alias("latest_visit"), "directors.*"
    )

    def people(column, current):
        return F.transform(
            F.coalesce(column, F.array()),
            lambda d, i: F.struct(
                d["name_khmer"].alias("name_khmer"),
                d["name_english"].alias("name_english"),
                F.lit(current).alias("current"),
                i.alias("row"),
                (F.lit(None).cast("string") if current else d["ceased"]).alias("ceased"),
            ),
        )

    listed = boards.select(
        "company_id", "visit_id", "seen_at", "latest_visit",
        F.inline(F.concat(people(F.col("current_directors"), True), people(F.col("former_directors"), False))),
    ).where(~(is_blank(F.col("name_khmer")) & is_blank(F.col("name_english"))))
    sitting = F.when(F.col("current"), F.col("visit_id"))
    return listed.groupBy("company_id", "name_khmer", "name_english").agg(
        F.min(sitting).alias("first_visit"),
        F.max(sitting).alias("last_visit"),
        F.min_by("seen_at", sitting).alias("first_seen"),
        F.max_by("seen_at", sitting).alias("last_seen"),
        F.coalesce(F.max(sitting) == F.max("latest_visit"), F.lit(False)).alias("on_board"),
        F.max_by("ceased", F.when(~F.col("current"), F.struct("visit_id", "row"))).alias("ceased"),
    )
