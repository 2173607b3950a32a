"""Command line: run one job over a folder of input tables and write its result as Parquet.

    python -m cohortix --list
    python -m cohortix cohort_retention /data/shop /out/cohort_retention \
        --checkpoint-dir hdfs:///shared/ckpt [--master local[8]]
"""

from __future__ import annotations

import argparse
import inspect
import sys

from cohortix import jobs
from cohortix.session import build_session


def job_names() -> list[str]:
    out = []
    for name, fn in inspect.getmembers(jobs, inspect.isfunction):
        if fn.__module__ != jobs.__name__ or name.startswith("_") or name == "write_tables":
            continue
        params = list(inspect.signature(fn).parameters)
        if params[:2] == ["spark", "folder"]:
            out.append(name)
    return sorted(out)


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="cohortix", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("input", nargs="?", help="folder holding the input tables")
    parser.add_argument("output", nargs="?", help="where to write the result as Parquet")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    parser.add_argument("--master", default=None)
    parser.add_argument("--checkpoint-dir", default=None, help="folder shared by all executors")
    parser.add_argument("--shuffle-partitions", type=int, default=2000)
    args = parser.parse_args(argv)
    if args.list:
        for name in job_names():
            doc = (getattr(jobs, name).__doc__ or "").strip().splitlines()
            print(f"{name:34s} {doc[0] if doc else ''}")
        return 0
    if not (args.job and args.input and args.output):
        parser.error("job, input and output are required")
    if args.job not in job_names():
        parser.error(f"unknown job {args.job}")
    spark = build_session(master=args.master, shuffle_partitions=args.shuffle_partitions,
                          checkpoint_dir=args.checkpoint_dir)
    getattr(jobs, args.job)(spark, args.input).write.mode("overwrite").parquet(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
