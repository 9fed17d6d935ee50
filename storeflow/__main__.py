"""Command line: run a packaged job over a data folder, or the daily refresh.

    python -m storeflow list
    python -m storeflow run curated_orders_table /data/landing --out /data/out/curated
    python -m storeflow refresh /data/landing /shared/warehouse --run-ts "2025-02-01 06:00:00"

The same module works under ``spark-submit``; the session settings come from
:func:`storeflow.session.build_session` plus whatever ``--conf`` provides.
"""

from __future__ import annotations

import argparse
import datetime as dt
import inspect
import sys

from storeflow.plans import (
    all_checks,
    calendar,
    checks,
    core,
    customers,
    cutover,
    enrichment,
    generated,
    history,
    identities,
    insights,
    planning,
    privacy,
    products,
    profiles,
    refresh,
    reports,
    sketches,
    star,
    warehouse,
)
from storeflow.session import build_session
from storeflow.sources.collections import table_path
from storeflow.streaming import orders as streaming

MODULES = [core, checks, reports, enrichment, calendar, sketches, history, insights,
           generated, warehouse, refresh, streaming, all_checks, customers, products, cutover,
           planning, profiles, star, privacy, identities]


def jobs() -> dict:
    """Every public function of the job modules taking (spark, data_dir)."""
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_"):
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "data_dir"]:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="storeflow")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the packaged jobs")
    run = sub.add_parser("run", help="run one job over a data folder")
    run.add_argument("job")
    run.add_argument("data_dir")
    run.add_argument("--out", help="write the result as Parquet to this new folder "
                                   "instead of showing it")
    ref = sub.add_parser("refresh", help="run the daily refresh")
    ref.add_argument("data_dir", help="folder holding order_docs and customer_docs exports")
    ref.add_argument("warehouse", help="shared folder for landed and curated tables")
    ref.add_argument("--run-ts", default=None,
                     help="run time (UTC); give the same value to resume a stopped run; "
                          "default: now")
    ref.add_argument("--master", default=None)
    run.add_argument("--master", default=None)
    args = parser.parse_args(argv)

    if args.command == "list":
        for name, fn in sorted(jobs().items()):
            print(f"{name}: {(fn.__doc__ or '').strip().splitlines()[0]}")
        return 0
    spark = build_session(master=args.master)
    if args.command == "run":
        registry = jobs()
        if args.job not in registry:
            print(f"unknown job {args.job!r}; see 'python -m storeflow list'", file=sys.stderr)
            return 2
        df = registry[args.job](spark, args.data_dir)
        if args.out:
            df.write.mode("errorifexists").parquet(args.out)
        else:
            df.show(20, truncate=False)
        return 0
    sources = {"order_docs": table_path(args.data_dir, "order_docs"),
               "customer_docs": table_path(args.data_dir, "customer_docs")}
    run_ts = args.run_ts or dt.datetime.now(dt.timezone.utc).strftime("%Y-%m-%d %H:%M:%S")
    report = refresh.refresh(spark, sources, args.warehouse, run_ts=run_ts)
    report.show(16, truncate=False)
    failed = report.filter("status = 'error'").limit(1).count() > 0
    return 1 if failed else 0


if __name__ == "__main__":
    sys.exit(main())
