"""Drop repeated rows of a table of large rows without shuffling those that occur once."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Size of the map of repeated keys: 16 MB, whatever the table's size. Keys that share a bit with a repeated one are
#: shuffled as well, so a table with very many repeated keys gains from a larger map.
MAP_BITS = 1 << 27


PART, MARKS = "part of the key map", "marked keys"


def _place(key: str, bits: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(bits)) + 1


def repeated_keys(df: DataFrame, key: str, bits: int = MAP_BITS) -> DataFrame:
    """A bit map of the keys that occur twice or more, in rows of 32,768 bits (``PART``, ``MARKS``). Only keys are shuffled."""
    place = _place(key, bits)
    repeated = df.groupBy(key).agg(F.count(F.lit(1)).alias("rows")).where("rows > 1")
    return repeated.groupBy(F.bitmap_bucket_number(place).alias(PART)).agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias(MARKS))


def drop_copies(df: DataFrame, key: str, bits: int = MAP_BITS) -> DataFrame:
    """One row per ``key``, any of those that share it.

    Rows whose key isn't marked in the map of repeated keys occur once and stay where they are. The others are shuffled by key. The map
    has a fixed size, so it goes to every task. The table is read three times, the first time for its keys alone.
    """
    marks = F.broadcast(repeated_keys(df, key, bits))
    at = F.bitmap_bit_position(_place(key, bits))
    byte = F.conv(F.hex(F.substring(MARKS, (at / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    marked = F.coalesce(F.getbit(byte, (at % 8).cast("int")) == 1, F.lit(False))
    placed = df.join(marks, F.bitmap_bucket_number(_place(key, bits)) == F.col(PART), "left")
    once = placed.where(~marked).select(df.columns)
    return once.unionByName(placed.where(marked).select(df.columns).dropDuplicates([key]))
