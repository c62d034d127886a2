"""Run one job from ``laneway.plans`` over a data directory.

    python -m laneway visits.new_users_per_day /data/ops --out /warehouse/out/new_users
    spark-submit --py-files laneway.zip laneway/__main__.py routes.top10_routes /data/ops --show 10

JOB is ``<module>.<function>`` under ``laneway.plans``. With ``--out`` the result is written as Parquet
(the folder must not exist); otherwise ``--show`` rows are printed.
"""

from __future__ import annotations

import argparse
import importlib

from pyspark.sql import SparkSession

from laneway.session import local_session


def resolve(job: str):
    module, _, name = job.rpartition(".")
    if not module or not name or name.startswith("_"):
        raise SystemExit(f"job must look like <module>.<function>, got {job!r}")
    fn = getattr(importlib.import_module(f"laneway.plans.{module}"), name, None)
    if not callable(fn):
        raise SystemExit(f"no job {job!r}")
    return fn


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m laneway", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job")
    parser.add_argument("data_dir")
    parser.add_argument("--out", help="write the result as Parquet to this new folder")
    parser.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    parser.add_argument("--master", help="run locally, e.g. local[8]; omit under spark-submit")
    args = parser.parse_args(argv)
    fn = resolve(args.job)
    if args.master:
        spark = local_session("laneway", cores=args.master.removeprefix("local[").removesuffix("]"))
    else:
        spark = SparkSession.builder.appName(f"laneway {args.job}").getOrCreate()
    result = fn(spark, args.data_dir)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
