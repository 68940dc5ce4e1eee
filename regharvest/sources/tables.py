"""Readers for the input tables, with declared schemas and input checks.

Every reader takes the folder that holds the tables and reads one Parquet
table by name with its declared schema, so a file whose columns drift fails
loudly instead of being inferred differently. Selections and filters applied
after these readers reach the Parquet scan (column pruning, pushed filters).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regharvest.operators.copies import drop_copies
from regharvest.schema import TABS, table_schema
from regharvest.storage import read_or_none


def table_path(data_dir: str, name: str) -> str:
    """Where table ``name`` lives under ``data_dir``."""
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One input table, read with its declared schema."""
    return spark.read.schema(table_schema(name)).parquet(table_path(data_dir, name))


def read_captures(spark: SparkSession, data_dir: str) -> DataFrame:
    """The captures table with its declared schema."""
    return read_table(spark, data_dir, "captures")


def capture_problem(df: DataFrame):
    """Why a capture row breaks the table's rules, or NULL when it is valid."""
    return (
        F.when(F.col("capture_id").isNull(), F.lit("null_capture_id"))
        .when(~F.col("tab").isin(*TABS) | F.col("tab").isNull(), F.lit("bad_tab"))
        .when(F.coalesce(F.col("page_no"), F.lit(0)) < 1, F.lit("bad_page_no"))
        .when(F.coalesce(F.col("html"), F.lit("")) == "", F.lit("empty_html"))
    )


def scan_captures(captures: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split page snapshots into (valid, quarantine).

    ``valid`` keeps one row per capture_id among rows that pass the table's
    rules; redelivered copies of a snapshot collapse to one (pages without copies aren't shuffled for it). ``quarantine``
    holds the rejected rows with a ``reason``.
    """
    checked = captures.withColumn("reason", capture_problem(captures))
    valid = drop_copies(checked.where(F.col("reason").isNull()).drop("reason"), "capture_id")
    quarantine = checked.where(F.col("reason").isNotNull())
    return valid, quarantine


def read_packed_ids(id_lists: DataFrame) -> DataFrame:
    """One row per item of every packed ``company_ids`` cell, in file order.

    Items are exact text: empty items and blanks are kept, zeros stay.
    """
    return id_lists.select(
        "list_id",
        F.posexplode(F.split(F.col("company_ids"), ",", -1)).alias("pos", "company_id"),
    ).select("list_id", (F.col("pos") + 1).cast("int").alias("pos"), "company_id")


def read_ledger(done_log: DataFrame) -> DataFrame:
    """Every comma-separated cell of every done-ledger line, as exact text."""
    return done_log.where(F.col("line") != "").select(
        "ledger",
        "line_no",
        F.posexplode(F.split(F.col("line"), ",", -1)).alias("cell_no", "value"),
    ).select("ledger", "line_no", (F.col("cell_no") + 1).cast("int").alias("cell_no"), "value")


def ledger_values(done_log: DataFrame, ledger: str) -> DataFrame:
    """Distinct done values of one ledger (``ids`` or ``ordinals``)."""
    return (
        read_ledger(done_log.where(F.col("ledger") == ledger))
        .select(F.col("value"))
        .distinct()
    )


def validate_packed_ids(id_lists: DataFrame) -> DataFrame:
    """Items of the packed id files that are not a fresh eight-digit id.

    ``reason`` is ``empty``, ``blank`` (leading or trailing space),
    ``not_digits`` or ``repeat`` (a valid id already seen earlier in the same
    cell). The first position of each id is found by a grouped minimum, which
    aggregates map-side, so an id repeated very often does not pile up in one
    task the way a window over it would.
    """
    items = read_packed_ids(id_lists)
    valid = F.col("company_id").rlike(r"^[0-9]{8}\z")
    first_pos = (
        items.where(valid)
        .groupBy("list_id", "company_id")
        .agg(F.min("pos").alias("first_pos"))
    )
    # Only valid items are joined: a file's empty items share one key.
    repeats = items.where(valid).join(first_pos, ["list_id", "company_id"]).where("pos > first_pos")
    malformed = items.where(~valid).select(
        "list_id",
        "pos",
        "company_id",
        F.when(F.col("company_id") == "", F.lit("empty"))
        .when(F.col("company_id").startswith(" ") | F.col("company_id").endswith(" "), F.lit("blank"))
        .otherwise(F.lit("not_digits"))
        .alias("reason"),
    )
    return malformed.unionByName(repeats.select("list_id", "pos", "company_id", F.lit("repeat").alias("reason")))


def read_ledger_lines(spark: SparkSession, path: str, ledger: str = "ids") -> DataFrame:
    """The ledger a job appends to, as ``done_log`` rows. A folder that does not
    exist yet is an empty ledger."""
    lines = read_or_none(lambda: spark.read.text(path))
    if lines is None:
        return spark.createDataFrame([], table_schema("done_log"))
    return lines.select(
        (F.monotonically_increasing_id() + 1).alias("line_no"), F.lit(ledger).alias("ledger"), F.col("value").alias("line")
    )


#: How packed id files are written and read: quotes are doubled, as in any CSV file, and nothing else is changed, so
#: that blanks, quotes, backslashes and line breaks in ids come back as they were.
PACKED_FILE_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def read_packed_files(spark: SparkSession, path: str, key: str = "visit_id") -> DataFrame:
    """Packed id files as ``id_lists`` rows: ``list_id`` is the number in the name of their folder, such as a walk's visit id."""
    files = spark.read.options(**PACKED_FILE_OPTIONS, multiLine=True).schema(f"company_ids STRING, {key} BIGINT").csv(path)
    return files.select(
        F.col(key).alias("list_id"),
        F.col("_metadata.file_name").alias("file_name"),
        F.col("_metadata.file_modification_time").alias("exported_at"),
        F.coalesce("company_ids", F.lit("")).alias("company_ids"),
    )


def duplicate_deliveries(captures: DataFrame) -> DataFrame:
    """Per tab: delivered rows, distinct snapshots and snapshots delivered twice or more."""
    per_capture = captures.groupBy("tab", "capture_id").agg(F.count(F.lit(1)).alias("copies"))
    return per_capture.groupBy("tab").agg(
        F.sum("copies").cast("bigint").alias("rows"),
        F.count(F.lit(1)).cast("bigint").alias("captures"),
        F.count(F.when(F.col("copies") > 1, True)).cast("bigint").alias("repeated"),
    )


__all__ = [
    "read_table",
    "read_captures",
    "scan_captures",
    "read_packed_ids",
    "read_ledger",
    "ledger_values",
    "read_ledger_lines",
    "read_packed_files",
    "validate_packed_ids",
    "duplicate_deliveries",
]


def read_html_files(spark: SparkSession, path: str, glob: str = "*.html") -> DataFrame:
    """Saved HTML pages from a folder (recursively), one row per file: the
    file's path, its modification time as ``captured_at`` and its text as
    ``html``. Pages saved outside the capture table can be put through the
    same extraction after the caller adds visit, tab and page columns."""
    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", glob)
        .option("recursiveFileLookup", "true")
        .load(path)
    )
    return files.select(
        F.col("path"),
        F.col("modificationTime").alias("captured_at"),
        F.decode(F.col("content"), "UTF-8").alias("html"),
    )
