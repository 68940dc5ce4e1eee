"""Plan when to visit known companies again."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from regharvest.operators.numbering import number_in_order
from regharvest.operators.visits import typed_records
from regharvest.schema import VALUE_FIELDS
from regharvest.storage import materialize

DAY = 86_400_000_000  # microseconds
#: Companies that one day can fetch, at ten seconds each.
PER_DAY = 8_640


def revisit_plan(v: DataFrame, newest: DataFrame) -> DataFrame:
    """Companies with a complete lookup visit, those with the most changes to expect since then first.

    A company's rate of change comes from its own visits, drawn towards the rate of all companies where it was watched for a short time
    only. ``newest`` holds one row, the time of the newest snapshot (``now``), up to which changes are expected.
    """
    # A digest stands for the record, so that records themselves aren't shuffled.
    record = F.sha2(F.to_json(F.struct(*VALUE_FIELDS), {"ignoreNullFields": "false"}), 256)
    seen = typed_records(v).where(F.col("kind") == "lookup").select("company_id", "visit_id", "first_captured_at", record.alias("record"))
    in_order = Window.partitionBy("company_id").orderBy("visit_id")
    changed = F.col("record") != F.lag("record").over(in_order)
    time = F.unix_micros("first_captured_at")
    companies = materialize(
        seen.withColumn("changed", changed)
        .groupBy("company_id")
        .agg(
            F.count(F.lit(1)).alias("visits"),
            F.count_if("changed").alias("changes"),
            F.max("first_captured_at").alias("last_seen"),
            (F.max(time) - F.min(time)).alias("watched"),
        )
    )
    usual = companies.agg(((F.coalesce(F.sum("watched"), F.lit(0)) / DAY + 1) / (F.coalesce(F.sum("changes"), F.lit(0)) + 1)).alias("usual"))
    age = (F.unix_micros("now") - F.unix_micros("last_seen")) / DAY
    expected = companies.join(F.broadcast(usual)).join(F.broadcast(newest)).select(
        "company_id", "visits", "changes", "last_seen",
        (age * (F.col("changes") + 1) / (F.col("watched") / DAY + F.col("usual"))).alias("expected_changes"),
    )
    placed = number_in_order(expected, [F.desc("expected_changes"), F.asc("company_id")], "place")
    return placed.withColumn("day", F.floor((F.col("place") - 1) / PER_DAY) + 1)


def daily_lists(plan: DataFrame) -> DataFrame:
    """Each day's ids in order, as one packed cell; a day holds ``PER_DAY`` ids at most."""
    ids = F.transform(F.array_sort(F.collect_list(F.struct("place", "company_id"))), lambda r: r["company_id"])
    return plan.groupBy("day").agg(F.array_join(ids, ",").alias("company_ids"))
