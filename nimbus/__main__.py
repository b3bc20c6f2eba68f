"""Run one job from the command line.

    python -m nimbus <job> <source_dir> [--out PATH] [--format parquet|json|csv]
                     [--master local[8]] [--warehouse DIR] [--show N]

``<job>`` is any function of :mod:`nimbus.jobs` (``python -m nimbus --list``
prints them). Without ``--out`` the first ``--show`` rows are printed.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from nimbus import jobs
from nimbus.session import WAREHOUSE_CONF, build_session


def job_names() -> list[str]:
    return sorted(name for name, fn in inspect.getmembers(jobs, inspect.isfunction)
                  if fn.__module__ == jobs.__name__ and not name.startswith("_"))


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m nimbus", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job", nargs="?")
    parser.add_argument("source_dir", nargs="?")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    parser.add_argument("--out", help="write the result here instead of printing it")
    parser.add_argument("--format", default="parquet", choices=["parquet", "json", "csv"])
    parser.add_argument("--master", default=None)
    parser.add_argument("--warehouse", default=None, help="root folder of the warehouse layers")
    parser.add_argument("--show", type=int, default=20)
    args = parser.parse_args(argv)
    if args.list or not args.job:
        print("\n".join(job_names()))
        return 0
    if args.job not in job_names() or not args.source_dir:
        parser.error("give a job from --list and the folder of delivered tables")
    conf = {WAREHOUSE_CONF: args.warehouse} if args.warehouse else {}
    spark = build_session(master=args.master, conf=conf)
    result = getattr(jobs, args.job)(spark, args.source_dir)
    if args.out:
        result.write.mode("overwrite").format(args.format).save(args.out)
    else:
        result.show(args.show, truncate=False)
    spark.stop()
    return 0


if __name__ == "__main__":
    sys.exit(main())
