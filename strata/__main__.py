"""Command line: run one job over a folder of feed tables.

    python -m strata list
    python -m strata run build_daily_summary /data/sales --show 20
    python -m strata run validate_contract /data/sales --out /data/reports/contract

``run`` prints the first rows (``--show``) and, with ``--out``, writes the whole
result as Parquet. Tables the job stores go under ``strata.storage.dir`` or the
session's ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from strata.plans import jobs


def available_jobs() -> dict:
    return {
        name: function
        for name, function in inspect.getmembers(jobs, inspect.isfunction)
        if function.__module__ == jobs.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m strata", description=__doc__.splitlines()[0])
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser("list", help="list the jobs")
    run = commands.add_parser("run", help="run one job")
    run.add_argument("job")
    run.add_argument("data_dir")
    run.add_argument("--show", type=int, default=20)
    run.add_argument("--out")
    run.add_argument("--master")
    args = parser.parse_args(argv)

    known = available_jobs()
    if args.command == "list":
        for name, function in sorted(known.items()):
            doc = (inspect.getdoc(function) or "").splitlines()
            print(f"{name:32} {doc[0] if doc else ''}")
        return 0
    if args.job not in known:
        parser.error(f"unknown job {args.job!r}; see `python -m strata list`")

    from strata.session import build_session

    spark = build_session(args.master)
    result = known[args.job](spark, args.data_dir)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
