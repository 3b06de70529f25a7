"""Run a named query from the command line.

    python -m downline --list
    python -m downline family_pairs /data/network --output /shared/out/family_pairs
    python -m downline top_payees /data/network --show 20

Without ``--output`` the first rows are printed.  ``--master`` and ``--conf key=value``
configure the session; on a cluster pass ``--conf spark.checkpoint.dir=<shared folder>``.
"""

from __future__ import annotations

import argparse
import inspect

from downline.plans import catalog
from downline.session import build_session


def query_names() -> list[str]:
    """Every public catalog function that returns a DataFrame from ``(spark, base_dir)`` alone."""
    names = []
    for name, fn in inspect.getmembers(catalog, inspect.isfunction):
        sig = inspect.signature(fn)
        params = list(sig.parameters.values())
        if (fn.__module__ == catalog.__name__ and not name.startswith("_")
                and [p.name for p in params[:2]] == ["spark", "base_dir"]
                and all(p.default is not p.empty for p in params[2:])
                and sig.return_annotation in ("DataFrame", "'DataFrame'")):
            names.append(name)
    return sorted(names)


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m downline", description="Run a named query.")
    parser.add_argument("query", nargs="?", help="query name, see --list")
    parser.add_argument("base_dir", nargs="?", help="folder holding one Parquet dataset per table")
    parser.add_argument("--list", action="store_true", help="list the query names and exit")
    parser.add_argument("--output", help="write the result as Parquet to this new folder")
    parser.add_argument("--show", type=int, default=20, help="rows to print without --output")
    parser.add_argument("--master", help="Spark master, e.g. local[8]")
    parser.add_argument("--conf", action="append", default=[], help="extra session setting key=value")
    args = parser.parse_args(argv)
    if args.list:
        print("\n".join(query_names()))
        return 0
    if not args.query or not args.base_dir:
        parser.error("give a query name and a base folder, or --list")
    if args.query not in query_names():
        parser.error(f"unknown query {args.query!r}; see --list")
    conf = dict(item.split("=", 1) for item in args.conf)
    spark = build_session(args.master, app_name=f"downline-{args.query}", conf=conf)
    result = getattr(catalog, args.query)(spark, args.base_dir)
    if args.output:
        result.write.mode("error").parquet(args.output)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    raise SystemExit(main())
