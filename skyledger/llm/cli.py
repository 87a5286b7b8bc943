"""Run a corpus job over a data folder and write its result as Parquet."""

import argparse
import inspect
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from skyledger.llm import queries
from skyledger.session import build_session
from skyledger.sources.files import Folder

Job = Callable[[SparkSession, str], DataFrame]

OPERATORS = (
    queries.repeated_passages,
    queries.archive_round_trip,
    queries.quality_scores,
    queries.source_mix,
    queries.near_duplicates,
    queries.token_counts,
    queries.languages,
    queries.benchmark_leaks,
    queries.nearest_vectors,
    queries.toxicity_scores,
)


def main(argv: Sequence[str] | None = None, jobs: Sequence[Job] = OPERATORS) -> None:
    """Run the job named by the subcommand, failing fast if the output folder already exists."""
    parser = argparse.ArgumentParser(description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job in jobs:
        subparser = subparsers.add_parser(
            job.__name__, help=inspect.getdoc(job).replace("%", "%%")
        )
        subparser.add_argument("data_dir", help="the folder with the input tables")
        subparser.add_argument("output", help="a new folder for the result")
        subparser.set_defaults(job=job)
    options = parser.parse_args(argv)

    spark = build_session()
    if Folder(spark, options.output).exists():
        parser.error(f"{options.output} exists already; results go to a new folder.")
    options.job(spark, options.data_dir).write.parquet(options.output)
