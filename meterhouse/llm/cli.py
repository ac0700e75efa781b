"""Run a job on a corpus folder and write its whole result as Parquet."""

import inspect
import sys
from argparse import ArgumentParser
from collections.abc import Callable, Mapping, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from meterhouse.errors import MeterhouseError
from meterhouse.llm import queries
from meterhouse.session import build_session
from meterhouse.sources.parquet import write_parquet

Job = Callable[[SparkSession, str], DataFrame]

JOBS: dict[str, Job] = {
    name.replace("_", "-"): job
    for name, job in inspect.getmembers(queries, inspect.isfunction)
    if job.__module__ == queries.__name__ and not name.startswith("_")
}


def main(jobs: Mapping[str, Job] = JOBS, argv: Sequence[str] | None = None) -> int:
    """Run the selected job. Return 0 on success, or print the error and return 1."""
    parser = ArgumentParser(description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="job", dest="job")
    for name, job in jobs.items():
        subparser = subparsers.add_parser(name, help=job.__doc__.splitlines()[0])
        subparser.add_argument(
            "--corpus", required=True, help="folder of the corpus's tables"
        )
        subparser.add_argument(
            "--to", required=True, help="new Parquet folder for the result"
        )
        subparser.add_argument(
            "--conf", metavar="KEY=VALUE", action="append", default=[]
        )
    args = parser.parse_args(argv)
    spark = build_session(
        settings=dict(setting.partition("=")[::2] for setting in args.conf)
    )
    try:
        write_parquet(jobs[args.job](spark, args.corpus), args.to)
    except (MeterhouseError, AnalysisException) as exc:
        print(f"error: {exc}", file=sys.stderr)
        return 1
    return 0
