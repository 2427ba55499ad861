"""Run one job over a tables folder and write its result as Parquet, or bring a lasting mart up to date.

    python -m shelfmart fact_grid_prices /data/tables /data/out/fact_grid_prices
    python -m shelfmart --list
    python -m shelfmart nightly /data/feeds /data/mart --shop grid api --first 2024-05-01 --last 2024-05-31
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from shelfmart.plans.nightly import run_nights
from shelfmart.plans.registry import JOBS
from shelfmart.workspace import with_recommended_conf


def nightly(argv: list[str]) -> int:
    """Take the feed dates that the mart lacks into it and print the checks that fail."""
    parser = argparse.ArgumentParser(prog="python -m shelfmart nightly", description=nightly.__doc__)
    parser.add_argument("feeds", help="folder holding <shop>_feed.parquet, or JSON feed files in a folder per shop")
    parser.add_argument("root", help="folder of the mart; made if it doesn't exist")
    parser.add_argument("--shop", nargs="+", choices=["grid", "api"], default=["grid", "api"])
    parser.add_argument("--first", help="first feed date, yyyy-mm-dd (default: all)")
    parser.add_argument("--last", help="last feed date, yyyy-mm-dd (default: all)")
    args = parser.parse_args(argv)
    spark = with_recommended_conf(SparkSession.builder.appName("shelfmart-nightly")).getOrCreate()
    mart = run_nights(spark, args.feeds, args.root, args.shop, args.first, args.last)
    for shop in args.shop:
        failed = mart.check(shop).where("failures > 0").collect()
        print(f"{shop}: {mart.finished_nights().where(F.col('source') == shop).count()} nights, {len(failed)} of 17 checks fail")
        for r in failed:
            print(f"  {r.table_name}.{r.column_name} {r.check_name}: {r.failures}")
    return 0


def main(argv: list[str] | None = None) -> int:
    argv = sys.argv[1:] if argv is None else argv
    if argv[:1] == ["nightly"]:
        return nightly(argv[1:])
    parser = argparse.ArgumentParser(prog="python -m shelfmart", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("tables_dir", nargs="?", help="folder holding <table>.parquet inputs")
    parser.add_argument("output", nargs="?", help="folder to write the result to (Parquet); omit to print rows")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    parser.add_argument("--show", type=int, default=20, help="rows to print when no output is given")
    args = parser.parse_args(argv)
    if args.list:
        for name, fn in JOBS.items():
            print(f"{name:34s} {(fn.__doc__ or '').strip().splitlines()[0] if fn.__doc__ else ''}")
        return 0
    if not args.job or not args.tables_dir or args.job not in JOBS:
        parser.error("give a job from --list and a tables folder")
    spark = with_recommended_conf(SparkSession.builder.appName(f"shelfmart-{args.job}")).getOrCreate()
    result = JOBS[args.job](spark, args.tables_dir)
    if args.output:
        result.write.mode("errorifexists").parquet(args.output)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
