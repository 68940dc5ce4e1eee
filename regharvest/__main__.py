"""Run one job from the command line.

    spark-submit --py-files regharvest.zip regharvest/__main__.py <job> --data /path/to/tables --out /path/to/result
    python -m regharvest --list

``<job>`` is any function of :mod:`regharvest.plans.queries`; the result is
written to ``--out`` in the chosen format, or shown when ``--out`` is omitted.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from regharvest.plans import queries as Q


def jobs() -> dict:
    """Every public ``(spark, data_dir)`` job of the queries module, by name."""
    out = {}
    for name, fn in inspect.getmembers(Q, inspect.isfunction):
        if fn.__module__ == Q.__name__ and not name.startswith("_"):
            out[name.removesuffix("_query")] = fn
    return out


def main(argv=None) -> int:
    """Parse the command line, run one job and write or show its result."""
    parser = argparse.ArgumentParser(prog="regharvest", description=__doc__.split("\n\n")[0])
    parser.add_argument("job", nargs="?", help="job to run")
    parser.add_argument("--data", help="folder holding the input tables")
    parser.add_argument("--out", help="where to write the result; shown when omitted")
    parser.add_argument("--format", default="parquet", choices=["parquet", "json", "csv"])
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    registry = jobs()
    if args.list or not args.job:
        for name, fn in sorted(registry.items()):
            print(f"{name:32s} {(inspect.getdoc(fn) or '').splitlines()[0] if inspect.getdoc(fn) else ''}")
        return 0
    if args.job not in registry or not args.data:
        parser.error("a known job and --data are required")
    from pyspark.sql import SparkSession

    # Pages are large rows: smaller Parquet reader batches keep task memory
    # flat (a value set by the caller's own configuration wins).
    spark = SparkSession.builder.appName(f"regharvest-{args.job}").getOrCreate()
    if "spark.sql.parquet.columnarReaderBatchSize" not in dict(spark.sparkContext.getConf().getAll()):
        spark.conf.set("spark.sql.parquet.columnarReaderBatchSize", "256")
    result = registry[args.job](spark, args.data)
    if args.out:
        writer = result.write
        if args.format == "csv":
            writer = writer.option("header", True).option("escape", '"')
        getattr(writer, args.format)(args.out)
    else:
        result.show(truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
