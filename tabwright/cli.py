"""Command-line interface: ``python -m tabwright JOB --input FOLDER --output FOLDER``."""

import argparse
import inspect
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from tabwright.plans import (
    audits,
    catalog,
    catalog_maps,
    clusters,
    feeds,
    genres,
    panel,
    passenger_models,
    passengers,
    risk,
    scores,
    segments,
    titles,
)
from tabwright.session import build_session
from tabwright.sources.storage import Location
from tabwright.sources.tables import write_table
from tabwright.streaming import jobs as streams

_JOB_MODULES = (
    scores,
    titles,
    catalog,
    catalog_maps,
    segments,
    genres,
    feeds,
    passengers,
    passenger_models,
    panel,
    risk,
    clusters,
    audits,
    streams,
)
Jobs = Mapping[str, Callable[..., DataFrame]]
JOBS: Jobs = {job.__name__: job for module in _JOB_MODULES for job in module.JOBS}


def run_job(
    spark: SparkSession,
    name: str,
    source: str,
    output: str,
    jobs: Jobs = JOBS,
    **options,
) -> None:
    """Run a job and write its result to ``<output>/<name>.parquet``. Streaming jobs write their own output tables."""
    job = jobs[name]
    if "output" in inspect.signature(job).parameters:
        options["output"] = output
    result_df = job(spark, source, **options)
    if job not in streams.JOBS:
        write_table(result_df, Location(spark, output) / f"{name}.parquet")


def build_parser(jobs: Jobs = JOBS) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job, exposing the job's keyword-only parameters as options."""
    parser = argparse.ArgumentParser(
        prog="tabwright", description="Tabular analytics jobs on Spark."
    )
    subparsers = parser.add_subparsers(dest="name", metavar="JOB", required=True)
    for name, job in jobs.items():
        description = inspect.getdoc(job)
        summary = description.splitlines()[0].replace("%", "%%")
        command = subparsers.add_parser(name, help=summary, description=description)
        command.add_argument(
            "--input",
            dest="source",
            required=True,
            help="folder of <table>.parquet or <table>.csv",
        )
        command.add_argument(
            "--output", required=True, help="folder for the result, reports and models"
        )
        command.add_argument(
            "--master", help="Spark master URL, if not given to spark-submit"
        )
        for param in inspect.signature(job).parameters.values():
            if param.kind is param.KEYWORD_ONLY:
                flag = "--" + param.name.replace("_", "-")
                is_boolean = param.annotation is bool
                kwargs = (
                    {"action": argparse.BooleanOptionalAction}
                    if is_boolean
                    else {"type": param.annotation}
                )
                command.add_argument(
                    flag, default=param.default, help="default: %(default)s", **kwargs
                )
    return parser


def main(argv: Sequence[str] | None = None, jobs: Jobs = JOBS) -> None:
    args = vars(build_parser(jobs).parse_args(argv))
    spark = build_session(f"tabwright {args['name']}", args.pop("master"))
    run_job(spark, jobs=jobs, **args)
    output_dir = Location(spark, args["output"])
    print(*[(output_dir / name).path for name in output_dir.children()], sep="\n")
