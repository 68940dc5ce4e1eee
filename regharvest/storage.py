"""Where intermediate tables live: the cluster's shared checkpoint folder."""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder the cluster names in ``spark.checkpoint.dir``."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; jobs need a shared checkpoint folder")
    return root


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into a Parquet table under the checkpoint folder and
    read it back, cutting its lineage.

    Used where a job reads the same extracted pages or visits along several
    branches: column pruning makes each branch's plan differ, so Spark could
    not reuse the work and would parse the pages again per branch. The table
    holds small extracted rows, not HTML; it is written once (unlike an eager
    ``checkpoint()`` of an unpersisted plan, which computes it twice) and,
    being in the shared folder, survives the loss of executors.
    """
    spark = df.sparkSession
    path = f"{checkpoint_root(spark)}/tables/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def read_or_none(read) -> DataFrame | None:
    """What ``read()`` returns, or None when its path does not exist."""
    try:
        return read()
    except AnalysisException as problem:
        if problem.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
