"""Connected components of a graph whose links are spread over the cluster."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regharvest.storage import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """Each linked node with the smallest node it can reach: ``node``, ``component``.

    ``links`` has two columns ``u`` and ``v`` of one sortable type; their order, repeats, nulls and
    links of a node to itself don't matter. Nodes without a link to another one don't appear.
    Links are redirected to ever smaller neighbours (large-star, small-star) until every
    node points at its component's smallest one, which takes a number of passes that grows
    with the logarithm of the graph's size. Minima combine before each shuffle. They are written before the
    joins: a node with very many links is a skewed join key, which adaptive execution only splits if
    neither side is an aggregate.
    """
    stars = materialize(
        links.where("u != v").select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct()
    )
    seen = None
    while True:
        now = stars.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == seen or not now[0]:
            return stars.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(
                stars.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
            )
        seen = now
        both = stars.unionByName(stars.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = materialize(both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m")))
        large = materialize(both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct())
        least = materialize(large.groupBy("u").agg(F.min("v").alias("m")))
        small = large.join(least, "u").where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        stars = materialize(small.unionByName(least.withColumnRenamed("m", "v")).distinct())
