"""Run one catalog job from the command line.

    python -m catalog_engine JOB TABLES_FOLDER [--show N] [--write PATH] [--master URL]

JOB is a function name of ``catalog_engine.plans.<module>`` (for example
``clean_catalog`` or ``recommend_for_watch_lists``); ``--list`` prints them.
Under spark-submit the cluster's session is used as configured.
"""

from __future__ import annotations

import argparse
import inspect

from catalog_engine.plans import access, backup, catalog, crawl, recommend, refresh, reports, star

MODULES = [catalog, star, reports, recommend, crawl, access, backup, refresh]


def jobs() -> dict:
    """Public functions of the plan modules that take (spark, tables_folder)."""
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "base_dir"] and fn.__annotations__.get("return") == "DataFrame":
                found[name] = fn
    return found


def main() -> None:
    parser = argparse.ArgumentParser(description="Run one catalog job.")
    parser.add_argument("job", nargs="?")
    parser.add_argument("tables", nargs="?", help="folder holding the stored tables")
    parser.add_argument("--show", type=int, default=20, help="rows to print (0 for none)")
    parser.add_argument("--write", help="also write the result as Parquet to this folder")
    parser.add_argument("--master", default=None, help="Spark master when not under spark-submit")
    parser.add_argument("--list", action="store_true", help="list the jobs")
    args = parser.parse_args()
    available = jobs()
    if args.list or not args.job:
        print("\n".join(sorted(available)))
        return
    from pyspark.sql import SparkSession

    from catalog_engine.session import build_session

    spark = build_session(args.master) if args.master else SparkSession.builder.getOrCreate()
    result = available[args.job](spark, args.tables)
    if args.write:
        result.write.mode("errorifexists").parquet(args.write)
    if args.show:
        result.show(args.show, truncate=60)


if __name__ == "__main__":
    main()
