"""Run a corpus job on a folder of Parquet tables, and write its result as Parquet."""

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from playmart.folders import Folder
from playmart.jobs import discover_jobs
from playmart.llm import jobs
from playmart.scratch import temporary_steps
from playmart.session import build_session

JOBS = discover_jobs(jobs)


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run the requested job, failing fast if the output path already exists."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    spark = spark or build_session()
    if Folder(spark, args.output).exists():
        parser.error(f"{args.output} exists already")
    if not Folder(spark, args.tables).exists():
        parser.error(f"{args.tables} does not exist")
    with temporary_steps(spark):
        JOBS[args.job](spark, args.tables).write.parquet(args.output)


def _build_parser() -> argparse.ArgumentParser:
    summaries = (
        f"  {name}\n      {job.__doc__.splitlines()[0]}" for name, job in JOBS.items()
    )
    parser = argparse.ArgumentParser(
        prog="python -m playmart.llm",
        description=__doc__,
        epilog="\n".join(["jobs:", *summaries]),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "job", choices=JOBS, metavar="job", help="one of the jobs below"
    )
    parser.add_argument(
        "tables", help="the folder that holds each table as NAME.parquet"
    )
    parser.add_argument("output", help="a new folder for the result")
    return parser


if __name__ == "__main__":
    main()
