"""Command line: run a report or one incremental pipeline run.

    python -m orderlake report NAME --folder DIR [--out PATH] [--as-of YYYY-MM-DD]
    python -m orderlake pipeline --root DIR [--hot-users 1000] [--hot-products 7] [--gold-refresh full]
    python -m orderlake list

Reports read the tables stored as ``DIR/<table>.parquet`` and either show the
first rows or write the whole result as Parquet to ``--out``.
"""

from __future__ import annotations

import argparse
import datetime as dt
import inspect

from orderlake import jobs
from orderlake.session import build_session

# Jobs that need a folder of their own to store tables in.
_STORING = {"gold_refresh", "csv_landing_roundtrip", "named_tables_audit", "fact_changes_by_run", "month_close_restatement"}


def report_names() -> list[str]:
    return sorted(n for n, f in inspect.getmembers(jobs, inspect.isfunction)
                  if not n.startswith("_") and f.__module__ == jobs.__name__)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="orderlake")
    sub = parser.add_subparsers(dest="command", required=True)
    rep = sub.add_parser("report", help="run one report")
    rep.add_argument("name", choices=report_names())
    rep.add_argument("--folder", required=True)
    rep.add_argument("--out")
    rep.add_argument("--root", help="folder for jobs that store tables")
    rep.add_argument("--as-of", type=dt.date.fromisoformat)
    rep.add_argument("--gold", help="folder of stored gold tables that reports over the fact read")
    pipe = sub.add_parser("pipeline", help="one incremental run of the bronze/silver/gold chain")
    pipe.add_argument("--root", required=True)
    pipe.add_argument("--hot-users", type=int, nargs="*", default=[])
    pipe.add_argument("--hot-products", type=int, nargs="*", default=[])
    pipe.add_argument("--gold-refresh", choices=["merge", "full"], default="merge")
    pipe.add_argument("--csv-folder", nargs="*", default=[], metavar="FEED=DIR",
                      help="where a feed's CSV files arrive, such as orders=/landing/orders")
    sub.add_parser("list", help="list the reports")
    args = parser.parse_args(argv)

    if args.command == "list":
        for name in report_names():
            doc = (inspect.getdoc(getattr(jobs, name)) or "").split("\n")[0]
            print(f"{name}\t{doc}")
        return

    spark = build_session()
    if args.command == "pipeline":
        from orderlake.streaming.pipeline import IncrementalPipeline

        stats = IncrementalPipeline(spark, args.root, args.hot_users, args.hot_products,
                                    gold_refresh=args.gold_refresh,
                                    csv_folders=dict(f.split("=", 1) for f in args.csv_folder)).run()
        for stream, rows in sorted(stats.items()):
            print(f"{stream}\t{rows}")
        return

    fn = getattr(jobs, args.name)
    kwargs = {}
    if args.name in _STORING:
        if not args.root:
            parser.error(f"{args.name} needs --root")
        kwargs["root"] = args.root
    if args.as_of is not None and "as_of" in inspect.signature(fn).parameters:
        kwargs["as_of"] = args.as_of
    if args.gold is not None and "gold" in inspect.signature(fn).parameters:
        kwargs["gold"] = args.gold
    df = fn(spark, args.folder, **kwargs)
    if args.out:
        df.write.mode("overwrite").parquet(args.out)
    else:
        df.show(20, truncate=False)


if __name__ == "__main__":
    main()
