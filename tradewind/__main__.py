"""Command line: run the daily refresh, or one named job and write its result.

    python -m tradewind refresh --landing DIR --warehouse DIR
    python -m tradewind job NAME --tables DIR --out DIR [--format parquet]
    python -m tradewind list
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import DataFrame

from tradewind import jobs
from tradewind.plans.refresh import daily_refresh
from tradewind.session import build_session


def job_names() -> list[str]:
    return sorted(
        name
        for name, fn in inspect.getmembers(jobs, inspect.isfunction)
        if fn.__module__ == jobs.__name__
        and not name.startswith("_")
        and list(inspect.signature(fn).parameters)[:2] == ["spark", "tables_dir"]
        and inspect.signature(fn).return_annotation in ("DataFrame", DataFrame)
    )


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="tradewind")
    sub = parser.add_subparsers(dest="command", required=True)
    refresh = sub.add_parser("refresh", help="load landing files, stage, check, build marts")
    refresh.add_argument("--landing", required=True)
    refresh.add_argument("--warehouse", required=True)
    refresh.add_argument("--single-line", nargs="*", default=[], help="tables whose text has no line breaks")
    run = sub.add_parser("job", help="run one named job over a folder of raw tables")
    run.add_argument("name", choices=job_names())
    run.add_argument("--tables", required=True)
    run.add_argument("--out", required=True)
    run.add_argument("--format", default="parquet")
    sub.add_parser("list", help="list the named jobs")
    parser.add_argument("--master", default=None)
    args = parser.parse_args(argv)

    if args.command == "list":
        print("\n".join(job_names()))
        return
    spark = build_session(master=args.master)
    if args.command == "refresh":
        daily_refresh(
            spark, args.landing, args.warehouse, single_line_tables=frozenset(args.single_line)
        ).show(100, truncate=False)
    else:
        result = getattr(jobs, args.name)(spark, args.tables)
        result.write.mode("overwrite").format(args.format).save(args.out)


if __name__ == "__main__":
    main()
