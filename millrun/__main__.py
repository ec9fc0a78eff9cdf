"""Command line: list the jobs, run one over a folder of extracts, or refresh every layer.

    python -m millrun list
    python -m millrun run material_availability /data/extracts --out /data/results/material_availability
    python -m millrun refresh /landing/text /warehouse/millrun --as-of 2024-08-08

The session comes from ``SparkSession.builder.getOrCreate()``, so cluster
settings (master, ``spark.checkpoint.dir``, shuffle partitions) are taken
from ``spark-submit`` or the environment.  Without ``--out`` a job's first
rows are printed.
"""

from __future__ import annotations

import argparse
import datetime as _dt
import inspect
import sys

from millrun import config, queries


def jobs() -> dict:
    """Every ``(spark, folder)`` job of :mod:`millrun.queries`, by name."""
    out = {}
    for name, fn in vars(queries).items():
        if name.startswith("_") or not inspect.isfunction(fn) or fn.__module__ != queries.__name__:
            continue
        if list(inspect.signature(fn).parameters) == ["spark", "folder"]:
            out[name] = fn
    return dict(sorted(out.items()))


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="python -m millrun", description=__doc__.split("\n")[0])
    sub = p.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job over a folder of Parquet extracts")
    run.add_argument("job")
    run.add_argument("folder", help="folder holding <table>.parquet")
    run.add_argument("--out", help="write the result here as Parquet (replacing it) instead of printing")
    run.add_argument("--rows", type=int, default=20, help="rows to print without --out")
    ref = sub.add_parser("refresh", help="text extracts to stored analyses, restartable")
    ref.add_argument("source_dir", help="folder holding <table>.csv (';'-separated, with a header)")
    ref.add_argument("root", help="folder of the raw, clean, analyses and control layers")
    ref.add_argument("--as-of", default=config.AS_OF.isoformat(), help="as-of date, yyyy-mm-dd")
    return p


def main(argv=None, spark=None) -> int:
    args = _parser().parse_args(argv)
    if args.command == "list":
        for name, fn in jobs().items():
            doc = (inspect.getdoc(fn) or "").split("\n")[0]
            print(f"{name}{'  ' + doc if doc else ''}")
        return 0
    if spark is None:
        from pyspark.sql import SparkSession

        spark = SparkSession.builder.appName("millrun").getOrCreate()
    if args.command == "run":
        table = jobs().get(args.job)
        if table is None:
            print(f"unknown job {args.job!r}; see 'python -m millrun list'", file=sys.stderr)
            return 2
        result = table(spark, args.folder)
        if args.out:
            result.write.mode("overwrite").parquet(args.out)
        else:
            result.show(args.rows, truncate=False)
        return 0
    from millrun.plans.refresh import refresh_all_layers

    as_of = _dt.date.fromisoformat(args.as_of)
    refresh_all_layers(spark, args.source_dir, args.root, as_of=as_of).show(truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
