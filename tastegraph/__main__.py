"""Run one job from the command line and write its result as Parquet.

    spark-submit --py-files tastegraph.zip tastegraph/__main__.py cf_top10 /data/music /data/out/cf_top10
    python -m tastegraph nb_top10 /data/music /data/out/nb_top20 --set k=20 --set factor=0.2
    python -m tastegraph --list

The session comes from ``spark-submit`` (or a local one when run with plain
``python``); the result folder must not exist yet.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from tastegraph import jobs


def available() -> dict:
    return {
        name: fn
        for name, fn in inspect.getmembers(jobs, inspect.isfunction)
        if fn.__module__ == jobs.__name__ and not name.startswith("_")
    }


def parameters(job) -> dict:
    """The values of a job that a run may set, with their defaults."""
    return {
        name: p.default for name, p in inspect.signature(job).parameters.items() if p.default is not inspect.Parameter.empty
    }


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="tastegraph", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?", help="job name, e.g. cf_top10")
    parser.add_argument("data_dir", nargs="?", help="folder holding taste.parquet and the other tables")
    parser.add_argument("out", nargs="?", help="folder to write the result to")
    parser.add_argument("--set", action="append", default=[], metavar="NAME=VALUE", help="a value of the job, e.g. k=20")
    parser.add_argument("--list", action="store_true", help="list the jobs with the values they take, and exit")
    args = parser.parse_args(argv)
    table = available()
    if args.list or not args.job:
        for name in sorted(table):
            print(f"{name:32s} {(table[name].__doc__ or '').strip()}")
            if usual := parameters(table[name]):
                print(" " * 33 + "--set " + " ".join(f"{key}={value}" for key, value in usual.items()))
        return 0
    if args.job not in table or not (args.data_dir and args.out):
        parser.error("give a known job, a data folder and an output folder")
    usual, chosen = parameters(table[args.job]), {}
    for setting in args.set:
        name, _, text = setting.partition("=")
        try:
            chosen[name] = type(usual[name])(text)
        except (KeyError, ValueError):
            parser.error(f"{args.job} takes no {setting!r}; it takes {usual or 'no values'}")
    spark = SparkSession.builder.appName(f"tastegraph-{args.job}").getOrCreate()
    table[args.job](spark, args.data_dir, **chosen).write.mode("error").parquet(args.out)
    return 0


if __name__ == "__main__":
    sys.exit(main())
