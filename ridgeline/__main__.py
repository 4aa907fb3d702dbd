"""Run one job from the command line.

    python -m ridgeline plans.text.run_word_count /data/tables --show 20

    spark-submit --py-files ridgeline.zip --conf spark.checkpoint.dir=hdfs:///shared/ridgeline \\
        ridgeline/__main__.py plans.text.run_word_count hdfs:///data/tables --output hdfs:///out/words

The job is named by its module path below ``ridgeline`` and its ``run_*``
function, which takes the session and the folder of tables. The result is
shown, written as Parquet with ``--output``, or both.
"""

from __future__ import annotations

import argparse
import importlib

from pyspark.sql import SparkSession


def resolve(name: str):
    """The ``run_*`` function named ``module.path.run_name`` inside ridgeline."""
    module_name, _, function_name = name.rpartition(".")
    if not function_name.startswith("run_"):
        raise SystemExit(f"{name}: name a run_* function, e.g. plans.text.run_word_count")
    module = importlib.import_module(f"ridgeline.{module_name}")
    return getattr(module, function_name)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="ridgeline", description=__doc__.split("\n\n")[0])
    parser.add_argument("job", help="module path and run_* function, e.g. plans.logs.run_host_traffic")
    parser.add_argument("tables", help="folder holding one <table>.parquet per input table")
    parser.add_argument("--output", help="write the result here as Parquet, replacing earlier output")
    parser.add_argument("--show", type=int, default=0, help="print this many result rows")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"ridgeline {args.job}").getOrCreate()
    result = resolve(args.job)(spark, args.tables)
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    if args.show:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
