"""Command line: list the jobs, run one over a folder of tables, or run the whole study.

    python -m cabwise list
    python -m cabwise run airport_driver_cancellations_by_pickup --data /data/cabs [--out /out/flagship]
    python -m cabwise suite --data /data/cabs --out /out/study
"""

from __future__ import annotations

import argparse
import inspect

from cabwise.plans import jobs
from cabwise.plans.suite import report_suite
from cabwise.session import get_session


def _job_names() -> list[str]:
    return sorted(
        name for name, fn in inspect.getmembers(jobs, inspect.isfunction)
        if fn.__module__ == jobs.__name__ and not name.startswith("_") and name != "trips_from"
    )


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="cabwise", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("name", choices=_job_names())
    run.add_argument("--data", required=True, help="folder holding bookings.parquet and the other tables")
    run.add_argument("--out", help="write the result here as Parquet instead of printing it")
    run.add_argument("--show", type=int, default=20, help="rows to print when --out is not given")
    suite = sub.add_parser("suite", help="clean once and write every report")
    suite.add_argument("--data", required=True)
    suite.add_argument("--out", required=True)
    args = parser.parse_args(argv)

    if args.command == "list":
        print("\n".join(_job_names()))
        return
    spark = get_session()
    if args.command == "run":
        result = getattr(jobs, args.name)(spark, args.data)
        if args.out:
            result.write.mode("overwrite").parquet(args.out)
        else:
            result.show(args.show, truncate=False)
    else:
        report_suite(spark, args.data, args.out).show(100, truncate=False)


if __name__ == "__main__":
    main()
