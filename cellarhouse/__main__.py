"""Command line: ``python -m cellarhouse ...``, or on a cluster
``spark-submit --py-files cellarhouse.zip cellarhouse/__main__.py ...``.

    python -m cellarhouse list
    python -m cellarhouse query customer_summary --exports PATH --out PATH
    python -m cellarhouse refresh --exports PATH --run-id 2026-08-01

``query`` writes the query's result as Parquet (replacing ``--out``);
``refresh`` runs bronze, silver, calendar, gold and the checks into the
warehouse under ``spark.checkpoint.dir`` and prints what it wrote.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from cellarhouse.plans import jobs, refresh
from cellarhouse.session import build_session

HELPERS = {"Exports", "silver_in_memory", "read_source", "state_tag"}


def query_names() -> list[str]:
    """Names of the queries the command line can run."""
    return sorted(n for n, f in vars(jobs).items()
                  if inspect.isfunction(f) and f.__module__ == jobs.__name__
                  and not n.startswith("_") and n not in HELPERS)


def main(argv: list[str] | None = None) -> int:
    """Run the command line with ``argv`` (default: the process arguments)."""
    parser = argparse.ArgumentParser(prog="cellarhouse")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the available queries")
    q = sub.add_parser("query", help="run one query and write its result as Parquet")
    q.add_argument("name")
    q.add_argument("--exports", required=True, help="folder of raw exports")
    q.add_argument("--out", required=True, help="output folder (replaced)")
    r = sub.add_parser("refresh", help="refresh the whole warehouse (resumable)")
    r.add_argument("--exports", required=True, help="folder of raw exports")
    r.add_argument("--run-id", required=True, help="run id; the same id resumes a stopped run")
    for p in (q, r):
        p.add_argument("--input-bytes", type=int, help="approximate input size, to size partitions")
        p.add_argument("--cores", type=int, help="total executor cores, to size partitions")
    args = parser.parse_args(argv)

    if args.command == "list":
        print("\n".join(query_names()))
        return 0
    spark = build_session(input_bytes=args.input_bytes, total_cores=args.cores)
    if args.command == "query":
        if args.name not in query_names():
            parser.error(f"unknown query {args.name!r}; see 'list'")
        getattr(jobs, args.name)(spark, args.exports).write.mode("overwrite").parquet(args.out)
        return 0
    store = refresh.default_store(spark, args.exports)
    refresh.warehouse_refresh(spark, args.exports, store, args.run_id).show(100, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
