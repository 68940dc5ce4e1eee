"""Prepare a corpus of documents for training, stage by stage.

Each stage gets all documents that the one before it kept: texts of poor quality go, one text of each near-duplicate group stays,
repeated passages are cut out, texts that hold benchmark passages go, and the rest is encoded as token ids.
"""

from __future__ import annotations

import functools
import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regharvest.llm import bpe, decontaminate, quality, queries, repeats, simhash
from regharvest.storage import materialize


#: Columns that stages read by name.
OWN = ("doc_id", "text", "n_chars")

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def keeps_columns(stage: Stage) -> Stage:
    """Let a stage work on documents with any further columns: it sees them under plain names, and they come out as they were."""

    @functools.wraps(stage)
    def run(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
        plain = [c if c in OWN else f"column {i}" for i, c in enumerate(docs.columns)]
        return stage(spark, docs.toDF(*plain), sf_dir).toDF(*docs.columns)

    return run


def number_rows(docs: DataFrame) -> DataFrame:
    """Add ``row``, a number of its own for each row of a table that is read from files. It stays the same in every read."""
    place = docs.select("*", F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("at"))
    files = sorted(r.file for r in place.select("file").distinct().collect())
    numbers = docs.sparkSession.createDataFrame([(f, i << 40) for i, f in enumerate(files)], "file string, start long")
    return place.join(F.broadcast(numbers), "file").select(*docs.columns, (F.col("start") + F.col("at")).alias("row"))


@keeps_columns
def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that most likely don't have the highest grade: poor or toxic ones."""
    ratings = queries.ratings(spark.read.parquet(f"{sf_dir}/labels.parquet"))
    graded = quality.grade(docs, quality.train(docs, ratings))
    return graded.where("top_chance >= 0.5").select(docs.columns)


@keeps_columns
def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row of each near-duplicate group: the one of smallest id, or any if none has an id. Ids may be missing or repeated."""
    rows = number_rows(docs)
    groups = simhash.near_duplicates(rows.select(F.col("row").alias("doc_id"), "text")).select(F.col("doc_id").alias("row"), "component_id")
    members = materialize(groups.join(rows.select("row", "doc_id"), "row"))
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row")).alias("first")
    kept = members.groupBy("component_id").agg(first).select("first.row")
    others = materialize(members.join(kept, "row", "left_anti").select("row"))
    return rows.join(others, "row", "left_anti").select(docs.columns)


@keeps_columns
def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut out passages that stand in several places; documents stay, with what is left of their text."""
    left = repeats.remove_repeats(docs)
    return left.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


@keeps_columns
def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share ten consecutive words with a benchmark item."""
    rows = number_rows(docs)
    leaks = decontaminate.leaks(rows.select(F.col("row").alias("doc_id"), "text"), spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return rows.join(leaks.where("contaminated").select(F.col("doc_id").alias("row")), "row", "left_anti").select(docs.columns)


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode every text; digests show that decoding gives it back."""
    return bpe.token_digests(docs, bpe.load_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")))


STAGES = [
    ("quality classifier", keep_good_quality),
    ("simhash near-dedup", drop_near_duplicates),
    ("suffix-array dedup", cut_repeated_passages),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("byte-level bpe", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``; each stage's result is written before the next reads it."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES[:-1]:
        docs = materialize(stage(spark, docs, sf_dir))
    return STAGES[-1][1](spark, docs, sf_dir)
