"""Command-line interface for the corpus jobs: `python -m tickloom.llm JOB DATA_DIR RESULT_DIR`."""

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import SparkSession

from tickloom import scratch
from tickloom.llm import jobs
from tickloom.session import build_session


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run a job and write its result, creating a Spark session if needed."""
    parser = argparse.ArgumentParser(
        prog="tickloom.llm", description="Corpus preparation on Spark."
    )
    parser.add_argument(
        "--local",
        type=int,
        metavar="CORES",
        help="run on this machine instead of a cluster",
    )
    commands = parser.add_subparsers(required=True, metavar="job")
    for name, job in inspect.getmembers(jobs, inspect.isfunction):
        if list(inspect.signature(job).parameters) == ["spark", "data_dir"]:
            command = commands.add_parser(name, help=inspect.getdoc(job))
            command.set_defaults(job=job)
            command.add_argument("data_dir", help="the folder of input tables")
            command.add_argument(
                "result_dir", help="a new folder for the result, as Parquet"
            )
    options = parser.parse_args(argv)
    with scratch.scope():
        options.job(
            spark or build_session(options.local), options.data_dir
        ).write.parquet(options.result_dir)


if __name__ == "__main__":
    main()
