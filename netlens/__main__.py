"""Command line: ``python -m netlens list | run NAME --data ROOT | job NAME --data ROOT --target DIR``."""

from __future__ import annotations

import argparse
import sys


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="netlens", description=__doc__)
    sub = parser.add_subparsers(dest="action", required=True)
    sub.add_parser("list", help="list queries and jobs")
    run = sub.add_parser("run", help="run a query and show or save its rows")
    run.add_argument("name")
    run.add_argument("--data", required=True, help="folder holding the landed tables")
    run.add_argument("--show", type=int, default=20, help="rows to print")
    run.add_argument("--out", help="write the result as Parquet to this new folder instead")
    run.add_argument("--master", default=None)
    job = sub.add_parser("job", help="run a side-effecting job (state tables, exports)")
    job.add_argument("name")
    job.add_argument("--data", required=True)
    job.add_argument("--target", required=True, help="state or export folder")
    job.add_argument("--master", default=None)
    args = parser.parse_args(argv)

    from netlens.plans.catalog import QUERIES
    from netlens.plans.jobs import JOBS
    if args.action == "list":
        print("queries:", *sorted(QUERIES), sep="\n  ")
        print("jobs:", *sorted(JOBS), sep="\n  ")
        return 0
    from netlens.session import build_session
    spark = build_session(args.master)
    if args.action == "run":
        df = QUERIES[args.name](spark, args.data)
        if args.out:
            df.write.mode("errorifexists").parquet(args.out)
        else:
            df.show(args.show, truncate=False)
    else:
        JOBS[args.name](spark, args.data, args.target)
    return 0


if __name__ == "__main__":
    sys.exit(main())
