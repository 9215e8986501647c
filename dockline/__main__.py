"""Run one job of ``dockline.plans`` on a folder of tables.

    python -m dockline warehouse.feed_to_mart /data/tables --show 20
    python -m dockline charts.describe_chart_entries /data/tables --output /data/out/describe

The job is named ``<module>.<function>`` within ``dockline.plans``; it takes
(spark, tables folder) and returns a DataFrame, which is shown or written as
Parquet.  Session settings come from ``spark-submit`` or spark-defaults; set
``spark.checkpoint.dir`` to shared storage on a cluster.
"""

from __future__ import annotations

import argparse
import importlib

from pyspark.sql import SparkSession


def resolve(job: str):
    """The plan function named ``<module>.<function>``."""
    module_name, _, function_name = job.rpartition(".")
    if not module_name:
        raise SystemExit("name the job as <module>.<function>, for example warehouse.feed_to_mart")
    module = importlib.import_module(f"dockline.plans.{module_name}")
    function = getattr(module, function_name, None)
    if not callable(function):
        raise SystemExit(f"no job {function_name} in dockline.plans.{module_name}")
    return function


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m dockline", description=__doc__.splitlines()[0])
    parser.add_argument("job", help="<module>.<function> within dockline.plans")
    parser.add_argument("tables", help="folder holding the Parquet tables")
    parser.add_argument("--show", type=int, default=20, help="rows to print when no output is given")
    parser.add_argument("--output", help="write the result here as Parquet instead of printing it")
    args = parser.parse_args(argv)
    job = resolve(args.job)
    spark = SparkSession.builder.appName(f"dockline {args.job}").getOrCreate()
    result = job(spark, args.tables)
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
