"""Positional joins of array columns."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def zip_fields(df: DataFrame, n: str, arrays: list[str], keep: list[str] = ()) -> DataFrame:
    """Row ``k`` (0-based, ``row_no``) takes the k-th element of every array
    column, for ``k`` below the count in column ``n``.

    A row whose arrays are not all at least ``n`` long gives no rows: a short
    list is an error, never padded with NULLs (``arrays_zip`` would pad).
    Values past ``n`` are ignored.
    """
    shortest = F.least(*[F.size(F.col(a)) for a in arrays])
    ok = df.where(shortest >= F.col(n))
    positions = F.when(F.col(n) > 0, F.sequence(F.lit(0), F.col(n) - 1)).otherwise(F.array().cast("array<int>"))
    rows = F.transform(positions, lambda k: F.struct(k.alias("row_no"), *[F.get(F.col(a), k).alias(a) for a in arrays]))
    return ok.select(*keep, F.inline(rows)).select(*keep, F.col("row_no").cast("int").alias("row_no"), *arrays)


def short_rows(df: DataFrame, n: str, arrays: list[str], keep: list[str] = ()) -> DataFrame:
    """The rows :func:`zip_fields` refuses, with the length of each array."""
    shortest = F.least(*[F.size(F.col(a)) for a in arrays])
    return df.where(shortest < F.col(n)).select(*keep, n, *[F.size(F.col(a)).alias(f"{a}_count") for a in arrays])
