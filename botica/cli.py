"""Command line: run one job over a data folder and store its result.

    python -m botica list
    python -m botica run order_totals --data /data/pharmacy --out /data/out/order_totals
    python -m botica append order_headers --batch /data/new_orders --data /data/pharmacy --show 20

The result is written as Parquet to ``--out`` (which must not exist yet), or
shown when ``--show N`` is given instead.
"""

from __future__ import annotations

import argparse
import inspect

from botica.plans import catalog, changes, credit, estimates, ingest, pricing, quality, reports, sales, streams, upkeep

_MODULES = [pricing, reports, changes, quality, credit, catalog, sales, estimates, ingest, streams, upkeep]


def jobs() -> dict:
    """Every job of the plan modules: public functions taking (spark, data_dir)."""
    found = {}
    for module in _MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "data_dir"]:
                found[name] = fn
    return found


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="botica")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job")
    run.add_argument("--data", required=True, help="folder holding <table>.parquet")
    run.add_argument("--out", help="where to write the result as Parquet")
    run.add_argument("--show", type=int, help="show this many rows instead of writing")
    run.add_argument("--master", default=None, help="Spark master when not set by spark-submit")
    append = sub.add_parser("append", help="append a batch of new rows to a table")
    append.add_argument("table")
    append.add_argument("--batch", required=True, help="Parquet file or folder with the table's columns and seq")
    append.add_argument("--data", required=True, help="folder holding <table>.parquet; rows are added to the table there")
    append.add_argument("--out", help="where to write the outcome of every row as Parquet")
    append.add_argument("--show", type=int, help="show the outcome of this many rows instead")
    append.add_argument("--master", default=None, help="Spark master when not set by spark-submit")
    args = parser.parse_args(argv)

    registry = jobs()
    if args.command == "list":
        for name, fn in sorted(registry.items()):
            doc = (inspect.getdoc(fn) or "").splitlines()
            print(f"{name:40s} {doc[0] if doc else ''}")
        return
    args.job = "append_table_batches" if args.command == "append" else args.job
    if args.job not in registry:
        parser.error(f"unknown job {args.job}; see 'botica list'")
    if not args.out and not args.show:
        parser.error("give --out or --show")
    from pyspark.sql import SparkSession

    from botica.session import RECOMMENDED_CONF, build_session, ensure_checkpoint_dir

    if args.master:
        spark = build_session(args.master, app=f"botica-{args.job}")
    else:
        builder = SparkSession.builder.appName(f"botica-{args.job}")
        for key, value in RECOMMENDED_CONF.items():
            builder = builder.config(key, value)
        spark = builder.getOrCreate()
        ensure_checkpoint_dir(spark)
    if args.command == "append":
        batches = {args.table: spark.read.parquet(args.batch)}
        result = upkeep.append_table_batches(spark, args.data, batches, into=args.data)
    else:
        result = registry[args.job](spark, args.data)
    if args.show:
        result.show(args.show, truncate=False)
    else:
        result.write.parquet(args.out)
    spark.stop()
