"""Run one job by name: ``python -m botsift JOB DATA_DIR [OUTPUT]``.

With OUTPUT the result is written there as Parquet; without it, the first
rows are shown.  Under ``spark-submit`` the submitted session is used;
otherwise a local session is started.
"""

from __future__ import annotations

import argparse
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from botsift.plans import activity, classifier, feed, mining, models, posts, runs, streams

JOB_MODULES = (posts, activity, models, mining, feed, runs, classifier, streams)


def find_job(name: str) -> Callable[[SparkSession, str], DataFrame]:
    """The job function of that name in the plans modules."""
    for module in JOB_MODULES:
        job = getattr(module, name, None)
        if callable(job) and getattr(job, "__module__", "") == module.__name__ and not name.startswith("_"):
            return job
    raise SystemExit(f"unknown job {name!r}")


def run_job(spark: SparkSession, name: str, data_dir: str, output: str | None = None) -> DataFrame:
    """Run a job over a data folder; write its result as Parquet when ``output`` is given."""
    result = find_job(name)(spark, data_dir)
    if output:
        result.write.mode("errorifexists").parquet(output)
    return result


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m botsift", description=__doc__)
    parser.add_argument("job", help="job name, e.g. sentiment_comparison")
    parser.add_argument("data_dir", help="folder holding <table>.parquet datasets")
    parser.add_argument("output", nargs="?", help="Parquet output folder (must not exist)")
    args = parser.parse_args(argv)
    active = SparkSession.getActiveSession()
    if active is None:
        from botsift.session import build_session

        active = build_session()
    result = run_job(active, args.job, args.data_dir, args.output)
    if not args.output:
        result.show(20, truncate=80)


if __name__ == "__main__":
    main()
