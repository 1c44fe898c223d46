"""Command line: run one query over a data folder and show it or write it as a table.

    python -m shoplens DATA_DIR QUERY [--out PATH] [--format parquet|csv] [--show N]

``QUERY`` is the name of any job in :mod:`shoplens.plans.analyses`, :mod:`shoplens.plans.intake`,
:mod:`shoplens.plans.loads`, :mod:`shoplens.plans.suites` or :mod:`shoplens.streaming.feed`,
for example ``conversion_funnel`` or ``clickstream_report``. ``csv_folder_report`` reads a folder of
delivered CSV files instead, and ``--labels`` names the table of weekday labels:

    python -m shoplens CSV_DIR csv_folder_report --labels weekday_labels.parquet
"""

import argparse
from collections.abc import Callable

from pyspark.sql import SparkSession

from shoplens.plans import analyses, intake, loads, suites
from shoplens.streaming import feed

_JOB_MODULES = (analyses, intake, loads, suites, feed)


def find_job(name: str) -> Callable:
    """The job called ``name`` taking ``(spark, data_dir)``."""
    for module in _JOB_MODULES:
        job = getattr(module, name, None)
        if callable(job) and not name.startswith("_"):
            return job
    raise SystemExit(f"unknown query: {name}")


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="shoplens", description="Run one clickstream query.")
    parser.add_argument("data_dir", help="folder holding the tables as <name>.parquet, or the CSV files")
    parser.add_argument("query", help="query name, e.g. conversion_funnel")
    parser.add_argument("--labels", help="weekday labels, for csv_folder_report")
    parser.add_argument("--out", help="write the result as a table here instead of showing it")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv"])
    parser.add_argument("--show", type=int, default=20, help="rows to show when not writing")
    args = parser.parse_args(argv)
    if args.query == "csv_folder_report" and not args.labels:
        parser.error("csv_folder_report needs --labels")

    spark = SparkSession.builder.appName(f"shoplens-{args.query}").getOrCreate()
    inputs = [spark.read.parquet(args.labels)] if args.labels else []
    result = find_job(args.query)(spark, args.data_dir, *inputs)
    if args.out:
        suites.write_result(result, args.out, args.format)
    else:
        result.show(args.show, truncate=False)
