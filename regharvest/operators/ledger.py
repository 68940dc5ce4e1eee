"""Done ledgers: work still to do, result positions, appending and compacting.

Ledger values are exact text: ``' 00000012'`` and ``'12'`` never match
``'00000012'``. Work lists are subtracted with anti-joins, which keep repeated
work items and ignore repeated ledger values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regharvest.functions.text import page_of, slot_of
from regharvest.sources.tables import ledger_values, read_ledger, read_packed_ids

FIRST_POSITION = 601
END_POSITION = 27401


def ordinal_range(
    spark: SparkSession, done_log: DataFrame, start: int = FIRST_POSITION, stop: int = END_POSITION
) -> DataFrame:
    """Every position in ``[start, stop)`` with ``done`` when the ordinals
    ledger holds its unpadded decimal text."""
    positions = spark.range(start, max(start, stop)).select(F.col("id").alias("ordinal"))
    done = ledger_values(done_log, "ordinals").select(F.col("value").alias("key"), F.lit(True).alias("hit"))
    return positions.join(done, F.col("ordinal").cast("string") == F.col("key"), "left").select(
        "ordinal", F.coalesce(F.col("hit"), F.lit(False)).alias("done")
    )


def pending_ordinals(
    spark: SparkSession, done_log: DataFrame, start: int = FIRST_POSITION, stop: int = END_POSITION
) -> DataFrame:
    """Positions in range that the ordinals ledger does not hold, with their page and slot."""
    positions = spark.range(start, max(start, stop)).select(F.col("id").alias("ordinal"))
    done = ledger_values(done_log, "ordinals")
    pending = positions.join(done, F.col("ordinal").cast("string") == F.col("value"), "left_anti")
    return pending.select(
        "ordinal", page_of(F.col("ordinal")).alias("page_no"), slot_of(F.col("ordinal")).alias("slot")
    )


def pending_work(id_lists: DataFrame, done_log: DataFrame) -> DataFrame:
    """Work items of the packed id files whose id is not in the ids ledger."""
    done = ledger_values(done_log, "ids")
    return read_packed_ids(id_lists).join(done, F.col("company_id") == F.col("value"), "left_anti")


def new_ledger_entries(finished: DataFrame, done_log: DataFrame, ledger: str = "ids", key: str = "company_id") -> DataFrame:
    """Distinct finished keys that the ledger does not hold yet."""
    done = ledger_values(done_log, ledger)
    return (
        finished.select(F.col(key).cast("string").alias(key))
        .where(F.col(key).isNotNull())
        .distinct()
        .join(done, F.col(key) == F.col("value"), "left_anti")
    )


def compact_ledger(done_log: DataFrame) -> DataFrame:
    """Each ledger's distinct non-empty values with where they first appear and
    how often. The grouped minimum aggregates map-side, so a value repeated
    very often costs one partial row per task."""
    cells = read_ledger(done_log).where(F.col("value") != "")
    return (
        cells.groupBy("ledger", "value")
        .agg(
            F.min(F.struct("line_no", "cell_no")).alias("first"),
            F.count(F.lit(1)).cast("bigint").alias("copies"),
        )
        .select(
            "ledger",
            "value",
            F.col("first.line_no").alias("first_line_no"),
            F.col("first.cell_no").alias("first_cell_no"),
            "copies",
        )
    )


def write_ledger_lines(keys: DataFrame, path: str, key: str = "company_id") -> None:
    """Append keys as headerless one-cell lines to a ledger folder."""
    keys.select(F.col(key).cast("string")).write.mode("append").text(path)


def write_compacted(compacted: DataFrame, path: str) -> None:
    """Write one folder per ledger with its values in order of first appearance."""
    (
        compacted.repartitionByRange("ledger", "first_line_no", "first_cell_no")
        .sortWithinPartitions("ledger", "first_line_no", "first_cell_no")
        .select("ledger", "value")
        .write
        .partitionBy("ledger")
        .text(path)
    )
