"""Run a job from the command line.

    python -m tablewright list
    python -m tablewright run <module>.<job> <folder> [--output PATH] [--show N]

A job is a public function of a ``tablewright.plans`` module (or of
``tablewright.streaming.scoring``) taking (spark, folder). Results are written
as Parquet to ``--output`` or shown. Submit with spark-submit on a cluster and
set ``spark.checkpoint.dir`` to a shared folder.
"""

from __future__ import annotations

import argparse
import importlib
import inspect
import pkgutil

import tablewright.plans

EXTRA_MODULES = ("tablewright.streaming.scoring",)


def jobs() -> dict[str, object]:
    found = {}
    names = [f"tablewright.plans.{m.name}" for m in pkgutil.iter_modules(tablewright.plans.__path__)]
    for modname in names + list(EXTRA_MODULES):
        mod = importlib.import_module(modname)
        for name, fn in inspect.getmembers(mod, inspect.isfunction):
            if fn.__module__ != modname or name.startswith("_"):
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "folder"] and inspect.signature(fn).return_annotation in ("DataFrame", "'DataFrame'"):
                found[f"{modname.rsplit('.', 1)[-1]}.{name}"] = fn
    return found


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="tablewright")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list")
    run = sub.add_parser("run")
    run.add_argument("job")
    run.add_argument("folder")
    run.add_argument("--output")
    run.add_argument("--show", type=int, default=20)
    args = parser.parse_args(argv)
    registry = jobs()
    if args.command == "list":
        for name, fn in sorted(registry.items()):
            doc = (inspect.getdoc(fn) or "").splitlines()
            print(f"{name:50s} {doc[0] if doc else ''}")
        return
    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"tablewright {args.job}").getOrCreate()
    result = registry[args.job](spark, args.folder)
    if args.output:
        result.write.mode("errorifexists").parquet(args.output)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
