"""Command line: run one report job over a data folder.

    python -m retailscope list
    python -m retailscope segment_summary /data/retail
    python -m retailscope market_kpis /data/retail --param market=France --out /data/out/kpis
    python -m retailscope export_filtered_customers /data/retail --param segments=Champions,At\\ Risk

Parameters are ``name=value`` pairs; values that look like numbers are passed
as numbers and comma-separated values as lists.  Without ``--out`` the first
rows are printed; with it the result is written as Parquet (or CSV with
``--format csv``).  The Spark session comes from the usual ``spark-submit`` /
``SparkSession.builder`` configuration.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from retailscope.plans import (
    clusters,
    cohorts,
    dashboard,
    incremental,
    lifecycle,
    market_report,
    markets,
    quality,
    scoring,
    significance,
)

MODULES = (quality, scoring, dashboard, markets, cohorts, significance, clusters, market_report, incremental, lifecycle)


def jobs() -> dict:
    out = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_"):
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "data_dir"]:
                out[name] = fn
    return out


def _value(text: str):
    if "," in text:
        return [_value(t) for t in text.split(",") if t != ""]
    for cast in (int, float):
        try:
            return cast(text)
        except ValueError:
            pass
    return text


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m retailscope", description="Run one report job.")
    parser.add_argument("job", help="job name, or 'list'")
    parser.add_argument("data_dir", nargs="?", help="folder with retail_lines, view_requests, focus_markets")
    parser.add_argument("--param", action="append", default=[], help="name=value (repeatable)")
    parser.add_argument("--out", help="write the result here instead of printing it")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv"])
    parser.add_argument("--rows", type=int, default=20, help="rows to print without --out")
    args = parser.parse_args(argv)

    available = jobs()
    if args.job == "list":
        for name in sorted(available):
            doc = (available[name].__doc__ or "").strip().splitlines()
            print(f"{name:32s} {doc[0] if doc else ''}")
        return 0
    if args.job not in available or not args.data_dir:
        parser.error(f"unknown job {args.job!r} or missing data_dir (try 'list')")
    params = {}
    for item in args.param:
        key, _, value = item.partition("=")
        params[key] = _value(value)

    spark = SparkSession.builder.appName(f"retailscope-{args.job}").getOrCreate()
    result = available[args.job](spark, args.data_dir, **params)
    if args.out:
        writer = result.write.mode("overwrite")
        if args.format == "csv":
            writer.option("header", True).csv(args.out)
        else:
            writer.parquet(args.out)
    else:
        result.show(args.rows, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
