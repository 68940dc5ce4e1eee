"""Number the rows of a table in order, over many tasks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from regharvest.storage import materialize

PART, BEFORE = "range of rows", "rows before"


def number_in_order(df: DataFrame, order: list[Column], name: str) -> DataFrame:
    """Add ``name``, each row's place from 1 in the given order.

    Rows are dealt out by ranges of the order. Each range is numbered on its own, after the rows of all ranges before it,
    so only one count per range meets in one task.
    """
    ranges = materialize(df.repartitionByRange(*order).withColumn(PART, F.spark_partition_id()))
    earlier = Window.orderBy(PART).rowsBetween(Window.unboundedPreceding, -1)
    starts = ranges.groupBy(PART).count().select(PART, F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias(BEFORE))
    within = F.row_number().over(Window.partitionBy(PART).orderBy(*order))
    return ranges.withColumn(name, within).join(F.broadcast(starts), PART).withColumn(name, F.col(name) + F.col(BEFORE)).drop(PART, BEFORE)
