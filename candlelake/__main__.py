"""Run one job and show or save its result.

    python -m candlelake list
    python -m candlelake <job> <data_dir> [--master local[8]] [--show 20] [--out path]
"""

from __future__ import annotations

import argparse

from candlelake.jobs import catalogue
from candlelake.session import build_session


def main() -> None:
    parser = argparse.ArgumentParser(prog="candlelake")
    parser.add_argument("job")
    parser.add_argument("data_dir", nargs="?")
    parser.add_argument("--master", default=None)
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--out", default=None, help="write the result as Parquet here instead of showing it")
    args = parser.parse_args()
    jobs = catalogue()
    if args.job == "list":
        for name, fn in sorted(jobs.items()):
            print(f"{name}: {(fn.__doc__ or '').strip().splitlines()[0]}")
        return
    if args.job not in jobs or not args.data_dir:
        parser.error("give a job name from 'list' and the folder of landed tables")
    spark = build_session(master=args.master)
    df = jobs[args.job](spark, args.data_dir)
    if args.out:
        df.write.mode("overwrite").parquet(args.out)
    else:
        df.show(args.show, truncate=False)
    spark.stop()


if __name__ == "__main__":
    main()
