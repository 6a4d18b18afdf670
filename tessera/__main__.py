"""Run one report from the command line and write its result as Parquet.

    python -m tessera orders.top_products_by_revenue /data/tables /data/out/top_products
    spark-submit --master yarn --py-files tessera.zip tessera/__main__.py census.clean_census /data/tables /data/out/census

The report is ``<module>.<function>`` under ``tessera.plans``. The output folder must not exist
yet. With ``--show N`` the first N rows are printed instead of being written.
"""

from __future__ import annotations

import argparse
import importlib
import sys


def resolve(report: str):
    """The report function named ``<module>.<function>`` under tessera.plans."""
    module_name, _, function_name = report.rpartition(".")
    if not module_name:
        raise SystemExit(f"report must be <module>.<function>, got {report!r}")
    try:
        module = importlib.import_module(f"tessera.plans.{module_name}")
    except ModuleNotFoundError:
        raise SystemExit(f"no report module tessera.plans.{module_name}") from None
    fn = getattr(module, function_name, None)
    if not callable(fn):
        raise SystemExit(f"no report {function_name!r} in tessera.plans.{module_name}")
    return fn


def main(argv: list[str] | None = None) -> int:
    """Parse arguments, run the report, write or show its result."""
    parser = argparse.ArgumentParser(prog="python -m tessera", description=__doc__.splitlines()[0])
    parser.add_argument("report", help="<module>.<function> under tessera.plans, e.g. orders.top_products_by_revenue")
    parser.add_argument("data_folder", help="folder holding one Parquet file per table")
    parser.add_argument("output", nargs="?", help="new folder for the Parquet result")
    parser.add_argument("--master", default=None, help="Spark master when not launched by spark-submit")
    parser.add_argument("--show", type=int, default=0, help="print this many rows instead of writing")
    args = parser.parse_args(argv)
    if not args.output and not args.show:
        parser.error("give an output folder or --show N")
    report = resolve(args.report)

    from pyspark.sql import SparkSession

    from tessera.session import DEFAULT_CONF

    builder = SparkSession.builder.appName(f"tessera {args.report}")
    if args.master:
        builder = builder.master(args.master)
    for key, value in DEFAULT_CONF.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    result = report(spark, args.data_folder)
    if args.show:
        result.show(args.show, truncate=False)
    else:
        result.write.parquet(args.output)
    spark.stop()
    return 0


if __name__ == "__main__":
    sys.exit(main())
