"""Run one report over a folder of extracts and write the result.

    python -m rentalytics day_wise_analytics /data/extracts/2025-06-30 /data/out/day_wise \\
        --param start=2025-01-01 --param end=2025-03-31 --format parquet

Any function of ``rentalytics.plans.reports`` can be named; ``--param`` values are passed
as keyword arguments (text; dates as YYYY-MM-DD). ``--list`` prints the report names.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from .plans import reports


def report_names() -> list[str]:
    names = []
    for name, fn in inspect.getmembers(reports, inspect.isfunction):
        if fn.__module__ != reports.__name__ or name.startswith("_") or name == "tables":
            continue
        params = list(inspect.signature(fn).parameters)
        if params[:2] == ["spark", "base"]:
            names.append(name)
    return names


def typed_params(report, texts: list[str]) -> dict[str, object]:
    """``name=value`` texts as keyword arguments; where the report's default is a number, so is the value."""
    params = dict(text.split("=", 1) for text in texts)
    defaults = {name: p.default for name, p in inspect.signature(report).parameters.items()}
    return {name: type(defaults[name])(value) if isinstance(defaults.get(name), (int, float)) else value
            for name, value in params.items()}


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="rentalytics", description=__doc__.split("\n\n")[0])
    parser.add_argument("report", nargs="?")
    parser.add_argument("tables", nargs="?", help="folder holding one <table>.parquet per table")
    parser.add_argument("output", nargs="?", help="folder to write the result to")
    parser.add_argument("--param", action="append", default=[], help="name=value keyword argument")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv", "json"])
    parser.add_argument("--master", default=None, help="Spark master; default: the environment's")
    parser.add_argument("--list", action="store_true", help="print the report names and exit")
    args = parser.parse_args(argv)
    if args.list:
        print("\n".join(report_names()))
        return 0
    if not (args.report and args.tables and args.output):
        parser.error("report, tables and output are required")
    if args.report not in report_names():
        parser.error(f"unknown report {args.report!r}; see --list")
    report = getattr(reports, args.report)
    params = typed_params(report, args.param)
    from .session import build_session
    from .sources import sinks

    spark = build_session(master=args.master)
    df = report(spark, args.tables, **params)
    options = sinks.CSV_OPTIONS if args.format == "csv" else sinks.JSON_OPTIONS if args.format == "json" else {}
    sinks.write_table(df, args.output, args.format, **options)
    return 0


if __name__ == "__main__":
    sys.exit(main())
