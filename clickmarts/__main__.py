"""Run one job from the command line.

    python -m clickmarts JOB DATA_DIR [--show N] [--out PATH]
    spark-submit --py-files clickmarts.zip clickmarts/__main__.py JOB DATA_DIR

JOB is the name of a function in ``clickmarts.jobs`` or
``clickmarts.operator_jobs`` without its ``_job`` suffix (for example
``gold_most_popular_brand`` or ``agg_count``).  The result is shown, or
written as Parquet to ``--out``.  The master
and all settings given to spark-submit hold; without it, Spark runs locally.
"""

from __future__ import annotations

import argparse

from clickmarts import jobs, operator_jobs
from clickmarts.session import build_session


def find_job(name: str):
    for module in (jobs, operator_jobs):
        job = getattr(module, f"{name}_job", None)
        if job is not None:
            return job
    raise SystemExit(f"unknown job {name!r}")


def job_names() -> list[str]:
    names = {n[:-len("_job")] for module in (jobs, operator_jobs)
             for n in dir(module) if n.endswith("_job") and not n.startswith("_")}
    return sorted(names)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="clickmarts", description="Run one clickmarts job.")
    parser.add_argument("job", help="job name; 'list' prints every name")
    parser.add_argument("data_dir", nargs="?", help="folder holding the delivered <table>.parquet files")
    parser.add_argument("--show", type=int, default=20, help="rows to show when --out is not given")
    parser.add_argument("--out", help="write the result as Parquet to this path")
    args = parser.parse_args(argv)
    if args.job == "list":
        print("\n".join(job_names()))
        return
    if not args.data_dir:
        parser.error("data_dir is required")
    spark = build_session()
    result = find_job(args.job)(spark, args.data_dir)
    if args.out:
        result.write.parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
