"""Run one query or job over a folder of landed tables and write its result.

    python -m candlewick list
    python -m candlewick ohlc_candles_1m /data/landed /data/out/candles_1m
    spark-submit --master yarn -m candlewick ... (or a driver script calling main)

The result is written as Parquet to the output path, which must not exist yet.
Jobs keep their working files under ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from candlewick.plans import batch, jobs


def catalogue() -> dict:
    """Every batch query and job of the library, by name."""
    out = {}
    for module in (batch, jobs):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_"):
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "folder"] and len(params) == 2:
                out[name] = fn
    return out


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="candlewick", description=__doc__.splitlines()[0])
    parser.add_argument("query", help="query or job name, or 'list'")
    parser.add_argument("folder", nargs="?", help="folder holding the landed tables")
    parser.add_argument("output", nargs="?", help="Parquet output path")
    parser.add_argument("--master", default=None, help="Spark master, e.g. local[8]")
    args = parser.parse_args(argv)
    queries = catalogue()
    if args.query == "list":
        for name, fn in sorted(queries.items()):
            print(f"{name:28s} {(fn.__doc__ or '').strip().splitlines()[0]}")
        return 0
    if args.query not in queries or not args.folder or not args.output:
        parser.error("give a known query, a folder and an output path")
    from candlewick.session import build_session

    spark = build_session(f"candlewick-{args.query}", master=args.master)
    queries[args.query](spark, args.folder).write.mode("errorifexists").parquet(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
