"""Run one job from the command line.

    python -m candela list
    python -m candela run JOB DATA_DIR [--show N] [--out PATH] [--master URL]

DATA_DIR holds the raw tables as <table>.parquet. With --out the result is
written there as Parquet (replacing it); otherwise the first N rows are shown.
"""

from __future__ import annotations

import argparse
import sys


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="candela")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the job names")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job")
    run.add_argument("data_dir")
    run.add_argument("--show", type=int, default=20)
    run.add_argument("--out")
    run.add_argument("--master")
    args = parser.parse_args(argv)

    from candela.jobs import all_jobs

    jobs = all_jobs()
    if args.command == "list":
        print("\n".join(sorted(jobs)))
        return 0
    if args.job not in jobs:
        print(f"unknown job {args.job!r}; try: python -m candela list", file=sys.stderr)
        return 2
    from candela.session import build_session

    spark = build_session(args.master)
    result = jobs[args.job](spark, args.data_dir)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
