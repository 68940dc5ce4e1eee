"""Find companies whose names are the same or one character apart."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from regharvest.storage import materialize


def name_core(name: Column) -> Column:
    """A name's letters, marks and digits in lower case."""
    return F.regexp_replace(F.lower(name), r"[^\p{L}\p{M}\p{N}]", "")


def near_cores(cores: DataFrame) -> DataFrame:
    """Per core with any other one character away: the companies that have such a core (``near_name``) and their smallest id.

    ``cores`` has one row per core, with its digest (``key``), its number of companies and their smallest id (``first``). Every core gives
    one row per character, without that character. Cores that are equal without the character at the same place differ in that character alone;
    a core that equals another one without a character is that one's shorter neighbour. So each pair of neighbours meets exactly once, and a
    group holds no more cores than there are characters. Only digests are shuffled.
    """
    places = cores.select("*", F.explode(F.sequence(F.lit(1), F.length("core"))).alias("at"))
    core, at = F.col("core"), F.col("at")
    shortened = materialize(
        places.select(
            "key", "companies", "first", "at",
            F.md5(F.concat(F.substring(core, F.lit(1), at - 1), F.substring(core, at + 1, F.length(core)))).alias("rest"),
            # Without either of two equal neighbouring characters, the rest is the same.
            ((at == 1) | (F.substring(core, at, F.lit(1)) != F.substring(core, at - 1, F.lit(1)))).alias("counts"),
        )
    )
    group = Window.partitionBy("rest", "at")
    by_id = group.orderBy("first")
    replaced = shortened.select(
        "key",
        (F.sum("companies").over(group) - F.col("companies")).alias("near_name"),
        F.when(F.row_number().over(by_id) == 1, F.lead("first").over(by_id)).otherwise(F.min("first").over(group)).alias("nearest"),
    ).where("near_name > 0")
    shorter = cores.select(F.col("key").alias("rest"), F.col("companies").alias("short_companies"), F.col("first").alias("short_first"))
    links = shortened.where("counts").join(shorter, "rest").select(
        F.inline(
            F.array(
                F.struct("key", F.col("short_companies").alias("near_name"), F.col("short_first").alias("nearest")),
                F.struct(F.col("rest").alias("key"), F.col("companies").alias("near_name"), F.col("first").alias("nearest")),
            )
        )
    )
    return replaced.unionByName(links).groupBy("key").agg(F.sum("near_name").alias("near_name"), F.min("nearest").alias("nearest"))


def lookalike_names(companies: DataFrame) -> DataFrame:
    """Companies with the same name core as another company, or one that is a single character away.

    ``closest`` is the smallest other id with the same core, or with a near one if there is none. Names are counted per distinct core,
    so a name that very many companies share costs no more than their rows.
    """
    named = materialize(
        companies.select("company_id", "company_name_in_english", name_core(F.col("company_name_in_english")).alias("core")).where("core <> ''")
    )
    cores = materialize(
        named.groupBy("core").agg(F.count(F.lit(1)).alias("companies"), F.min("company_id").alias("first")).withColumn("key", F.md5("core"))
    )
    second = (
        named.join(cores.where("companies > 1"), "core").where(F.col("company_id") != F.col("first")).groupBy("key").agg(F.min("company_id").alias("second"))
    )
    alike = materialize(
        cores.join(second, "key", "left").join(near_cores(cores), "key", "left").where("companies > 1 OR near_name IS NOT NULL").drop("key")
    )
    same = F.when(F.col("company_id") == F.col("first"), F.col("second")).otherwise(F.col("first"))
    return named.join(alike, "core").select(
        "company_id",
        "company_name_in_english",
        (F.col("companies") - 1).alias("same_name"),
        F.coalesce("near_name", F.lit(0)).alias("near_name"),
        F.coalesce(same, "nearest").alias("closest"),
    )
