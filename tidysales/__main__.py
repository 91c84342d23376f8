"""Run one job from the command line.

    python -m tidysales JOB TABLES_DIR [--out PATH] [--show N]
    python -m tidysales fuel_sales_etl --landing FOLDER --run-date YYYY-MM-DD --root STORE
    spark-submit --py-files tidysales.zip tidysales/__main__.py JOB TABLES_DIR [--out PATH]

JOB is a name from `tidysales.entrypoints` (e.g. oil_derivative_sales, monthly_product_totals);
TABLES_DIR is the folder holding one Parquet table per input name.  With --out the result is
written there as Parquet (the path must not exist yet); otherwise N rows are shown.  The second
form is the daily refresh: it lands the run day's workbooks of a real folder into a lasting store
and publishes its tables in the catalog; a rerun of a day replaces what that day landed.  The
session comes from spark-submit's configuration; the master is never set here.
"""

from __future__ import annotations

import argparse
import datetime
import inspect
import sys

from pyspark.sql import SparkSession

from tidysales import entrypoints
from tidysales.plans import ingest
from tidysales.sources.tables import read_workbook_folder


def jobs() -> dict:
    return {
        name: fn
        for name, fn in inspect.getmembers(entrypoints, inspect.isfunction)
        if not name.startswith("_") and fn.__module__ == entrypoints.__name__
    }


def main(argv: list[str] | None = None) -> int:
    available = jobs()
    parser = argparse.ArgumentParser(prog="tidysales", description="Run a tidysales job over a folder of tables.")
    parser.add_argument("job", choices=sorted(available))
    parser.add_argument("tables_dir", nargs="?", help="folder with one Parquet table per input name")
    parser.add_argument("--landing", help="fuel_sales_etl: landing folder of workbooks, with a folder per day")
    parser.add_argument("--run-date", type=datetime.date.fromisoformat, help="fuel_sales_etl: folder day to land")
    parser.add_argument("--root", help="fuel_sales_etl: folder of the lasting store")
    parser.add_argument("--out", help="write the result here as Parquet; the path must not exist")
    parser.add_argument("--show", type=int, default=20, help="rows to show when --out is not given")
    args = parser.parse_args(argv)
    daily = [args.landing, args.run_date, args.root]
    if any(daily) and (args.job != "fuel_sales_etl" or not all(daily)):
        parser.error("--landing, --run-date and --root belong together, and to fuel_sales_etl")
    if not any(daily) and not args.tables_dir:
        parser.error("tables_dir is required")
    spark = SparkSession.builder.appName(f"tidysales {args.job}").getOrCreate()
    if any(daily):
        result = ingest.fuel_sales_etl(spark, read_workbook_folder(spark, args.landing), args.run_date, args.root)
    else:
        result = available[args.job](spark, args.tables_dir)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
