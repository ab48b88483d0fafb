"""Run one dirlens job from the command line and write its result as Parquet.

    python -m dirlens --list
    python -m dirlens catalog_batch_job /data/tables /data/out/catalog
    python -m dirlens catalog_batch_job /data/tables /data/out/hub --site base_url=https://hub.example --max-pages 5
    spark-submit --py-files dirlens.zip -m dirlens top_categories /data/tables /data/out/top

The session comes from ``SparkSession.builder.getOrCreate()``, so ``spark-submit`` settings
apply; without a master (a plain ``python -m`` run) a local session is started.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from dirlens.plans import queries as Q
from dirlens.site import SiteProfile
from dirlens.streaming import jobs as S


def jobs() -> dict:
    """Every job of ``(spark, tables_dir)``, by name."""
    found = {}
    for module in (Q, S):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module.__name__:
                continue
            if list(inspect.signature(fn).parameters)[:2] == ["spark", "tables_dir"]:
                found[name.removesuffix("_query")] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m dirlens", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("tables_dir", nargs="?", help="folder holding <table>.parquet files")
    parser.add_argument("out", nargs="?", help="where to write the result as Parquet (overwritten)")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    parser.add_argument("--site", action="append", default=[], metavar="NAME=VALUE",
                        help="a setting of the directory site (see dirlens.site), for whole catalog jobs")
    parser.add_argument("--max-pages", type=int, help="listing pages to read of each category, for whole catalog jobs")
    args = parser.parse_args(argv)
    available = jobs()
    if args.list or not args.job:
        for name in sorted(available):
            doc = (available[name].__doc__ or "").strip().splitlines()
            print(f"{name:28s} {doc[0] if doc else ''}")
        return 0
    if args.job not in available or not args.tables_dir or not args.out:
        parser.error("give a job from --list, a tables folder and an output path")

    options = {}
    if args.site:
        options["site"] = SiteProfile(**dict(setting.split("=", 1) for setting in args.site))
    if args.max_pages is not None:
        options["max_pages"] = args.max_pages
    if unknown := set(options) - set(inspect.signature(available[args.job]).parameters):
        parser.error(f"{args.job} takes no {' or '.join(sorted(unknown))}")

    from pyspark.sql import SparkSession

    from dirlens.session import local_session

    active = SparkSession.getActiveSession()
    spark = active or (
        SparkSession.builder.getOrCreate() if "spark.master" in _submitted_conf() else local_session()
    )
    result = available[args.job](spark, args.tables_dir, **options)
    result.write.mode("overwrite").parquet(args.out)
    return 0


def _submitted_conf() -> dict:
    """Settings passed by spark-submit, if any (it exports them to the Python process)."""
    from pyspark import SparkConf

    return dict(SparkConf().getAll())


if __name__ == "__main__":
    sys.exit(main())
