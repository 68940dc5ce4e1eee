"""The package's jobs over the tables of a folder, each as a function of (spark, data_dir)."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from regharvest.llm import bpe, chat, decontaminate, licenses, pages, quality, repeats, resample, rules, scoring, simhash, topk, whiten


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _rank_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def token_digests(spark: SparkSession, data_dir: str, rank_file: str | None = None) -> DataFrame:
    """Token counts and digests of all documents; ranks come from ``byte_bpe_50k.tiktoken`` in the folder TOKENIZER_DIR by default."""
    ranks = bpe.load_ranks(rank_file or _rank_file())
    return bpe.token_digests(_table(spark, data_dir, "documents"), ranks)


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents."""
    return simhash.near_duplicates(_table(spark, data_dir, "documents"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of each document that stand in benchmark items too, with the digest of the items' ids."""
    found = decontaminate.leaks(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence notices and identifier tags in all documents."""
    return licenses.scan_licenses(_table(spark, data_dir, "documents"))


def _finite(vector: str) -> Column:
    return F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten embeddings of largest inner product for every hundredth one, in steps of 1/1024."""
    steps = F.transform("embedding", lambda x: F.floor(x.cast("double") * 1024).cast("double"))
    vectors = _table(spark, data_dir, "embeddings").where(_finite("embedding")).select("vec_id", steps.alias("embedding"))
    found = topk.top_k(vectors, vectors.where("vec_id % 100 = 0"), 10)
    return found.withColumn("score", F.col("score").cast("long"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without passages that occur elsewhere too."""
    return repeats.removal_digests(_table(spark, data_dir, "documents"))


def ratings(labels: DataFrame) -> DataFrame:
    """Grades from labels: a point for quality, and one for not being toxic."""
    return labels.select("doc_id", (F.col("quality") + 1 - F.col("toxic")).alias("grade"))


def document_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected grade of every document, and whether it most likely has the highest one."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    grader = quality.train(docs, ratings(_table(spark, data_dir, "labels")))
    return quality.grade(docs, grader).select("doc_id", "expected_grade", "top_chance", (F.col("top_chance") >= 0.5).alias("selected"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every web page."""
    return pages.extract(_table(spark, data_dir, "pages"), pages.train(pages.labelled_pages()))


def text_scores(spark: SparkSession, data_dir: str, rank_file: str | None = None) -> DataFrame:
    """Log probability of every document by a model that learns from six sevenths of them."""
    docs = _table(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2
    return scoring.score_texts(docs.select("doc_id", "text", held_out.alias("held_out")), bpe.load_ranks(rank_file or _rank_file()))


def formatted_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every conversation as training text, with its turn order repaired."""
    return chat.format_conversations(_table(spark, data_dir, "conversations"))


def resampled_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """A tenth of all documents of at least 20 words, drawn with a preference for texts like the benchmark's."""
    return resample.resample(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """All embeddings on their 32 leading components, one row per vector and component. Entries are taken in steps of 1/64.

    A ``deviation`` beyond a long integer is null.
    """
    steps = F.transform("embedding", lambda x: F.floor(x.cast("double") * 64) + 1_000_000)
    vectors = _table(spark, data_dir, "embeddings").where(_finite("embedding")).select("vec_id", steps.alias("vector"))
    parts = F.posexplode(F.arrays_zip("whitened", "explained")).alias("pos", "part")
    rows = whiten.whiten(vectors, 32).select("vec_id", "n", F.expr("try_cast(deviation as long)").alias("deviation"), "identity_error", parts)
    return rows.select("vec_id", (F.col("pos") + 1).alias("component"), "n", "deviation", "part.whitened", "part.explained", "identity_error")


def document_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule measures of every document, and whether it stays; a document's host is its source."""
    judged = rules.check_documents(_table(spark, data_dir, "documents"), "source")
    first = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"]
    return judged.select(*first, *[c for c in judged.columns if c not in first])
