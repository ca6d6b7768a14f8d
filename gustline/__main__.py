"""Run one named query over a folder of tables and show or save its result.

    python -m gustline labelled_hourly_average /data/tables --show 50
    python -m gustline daily_distinct_timestamps /data/tables --out /data/reports/daily
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from gustline import queries


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="gustline", description=__doc__.splitlines()[0])
    parser.add_argument("query", choices=sorted(n for n in queries.__all__ if n not in queries.TABLE_HELPERS))
    parser.add_argument("folder", help="folder holding <table>.parquet")
    parser.add_argument("--show", type=int, default=20, help="rows to print when --out is not given")
    parser.add_argument("--out", help="write the result as Parquet to this folder instead of printing")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"gustline {args.query}").getOrCreate()
    result = getattr(queries, args.query)(spark, args.folder)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
