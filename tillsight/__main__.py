"""Run one query or job from the command line.

    python -m tillsight QUERY DATA_DIR [--out PATH] [--rows N]
    python -m tillsight --list

QUERY is the name of a function in ``tillsight.plans.batch`` or
``tillsight.plans.jobs`` (for example ``yoy_revenue_decline`` or
``etl_job``); DATA_DIR holds the stored tables.  Without ``--out`` the first
rows are printed; with it the whole result is written as Parquet.
"""

from __future__ import annotations

import argparse
import inspect

from tillsight.plans import batch, jobs
from tillsight.session import build_session


def available() -> dict:
    """Public functions of the query and job modules that take (spark, data_dir)."""
    found = {}
    for module in (batch, jobs):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if fn.__module__ == module.__name__ and not name.startswith("_") and params == ["spark", "data_dir"]:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m tillsight", description=__doc__.splitlines()[0])
    parser.add_argument("query", nargs="?")
    parser.add_argument("data_dir", nargs="?")
    parser.add_argument("--list", action="store_true", help="list the queries and exit")
    parser.add_argument("--out", help="write the whole result as Parquet here (must not exist)")
    parser.add_argument("--rows", type=int, default=20, help="rows to print when not writing")
    args = parser.parse_args(argv)
    queries = available()
    if args.list:
        print("\n".join(sorted(queries)))
        return
    if not args.query or not args.data_dir:
        parser.error("QUERY and DATA_DIR are required")
    fn = queries.get(args.query)
    if fn is None:
        parser.error(f"unknown query {args.query!r}; see --list")
    spark = build_session(f"tillsight {args.query}")
    result = fn(spark, args.data_dir)
    if args.out:
        result.write.parquet(args.out)
    else:
        result.show(args.rows, truncate=False)


if __name__ == "__main__":
    main()
