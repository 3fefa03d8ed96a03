"""Run a job from the command line, for example under spark-submit.

    python -m churnlens list
    python -m churnlens run monthly_billing_totals --source s3a://billing/exports/2026-07-01 --show 20
    python -m churnlens run build_features --source DIR --output DIR
    python -m churnlens run churn_rate_by_city --source DIR --write DIR/out --format csv

The session comes from ``SparkSession.builder.getOrCreate()``, so spark-submit
options and spark-defaults apply.  Jobs that store results take ``--output`` (a
folder on the shared file system); otherwise they use a fresh folder under
``spark.checkpoint.dir``.
"""

from __future__ import annotations

import argparse
import datetime as dt
import inspect
import sys

from pyspark.sql import SparkSession

from churnlens.plans import feature_jobs, model_jobs, reports, storage_jobs, synthetic_jobs
from churnlens.streaming import jobs as streaming_jobs
from churnlens.sources.csv import write_csv
from churnlens.streaming import scores as streaming_scores

_MODULES = [reports, feature_jobs, model_jobs, storage_jobs, synthetic_jobs, streaming_jobs, streaming_scores]


def available_jobs() -> dict:
    """Every public job taking (spark, source_dir, ...), by name."""
    found = {}
    for module in _MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module.__name__:
                continue
            sig = inspect.signature(fn)
            returns_frame = "DataFrame" in str(sig.return_annotation)
            if list(sig.parameters)[:2] == ["spark", "source_dir"] and returns_frame:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="churnlens", description="Billing churn jobs on Spark")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job over an export folder")
    run.add_argument("job")
    run.add_argument("--source", required=True, help="export folder holding <table>.parquet")
    run.add_argument("--output", help="folder for stored results, for jobs that store them")
    run.add_argument("--as-of", type=dt.date.fromisoformat,
                     help="day that tenure and recency are measured to (required by jobs that depend on one)")
    run.add_argument("--budget", type=int, help="rows of the feature table the language model scores")
    run.add_argument("--model", help="saved model to score with, instead of fitting one")
    run.add_argument("--show", type=int, default=0, help="print this many result rows")
    run.add_argument("--write", help="also write the result here")
    run.add_argument("--format", default="parquet", choices=["parquet", "csv"])
    args = parser.parse_args(argv)

    jobs = available_jobs()
    if args.command == "list":
        for name in sorted(jobs):
            doc = (inspect.getdoc(jobs[name]) or "").splitlines()
            print(f"{name:34s} {doc[0] if doc else ''}")
        return 0

    if args.job not in jobs:
        parser.error(f"unknown job {args.job!r}; see `python -m churnlens list`")
    fn = jobs[args.job]
    if "as_of" in inspect.signature(fn).parameters and args.as_of is None:
        parser.error(f"{args.job} measures to a day: give --as-of")
    spark = SparkSession.builder.appName(f"churnlens-{args.job}").getOrCreate()
    kwargs = {}
    if args.output and "output_dir" in inspect.signature(fn).parameters:
        kwargs["output_dir"] = args.output
    if args.output and "run_dir" in inspect.signature(fn).parameters:
        kwargs["run_dir"] = args.output
    for name, value in (("as_of", args.as_of), ("budget", args.budget), ("model_path", args.model)):
        if value is not None:
            if name not in inspect.signature(fn).parameters:
                parser.error(f"{args.job} takes no {name}")
            kwargs[name] = value
    result = fn(spark, args.source, **kwargs)
    if args.write:
        if args.format == "csv":
            write_csv(result, args.write, single_file=False)
        else:
            result.write.mode("overwrite").parquet(args.write)
    if args.show:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
