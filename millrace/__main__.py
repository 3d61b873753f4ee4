"""Run any job from the command line: ``python -m millrace JOB ARGUMENTS``.

A job is a public function whose first parameter is the Spark session. Its other parameters become CLI arguments.
"""

import argparse
import inspect
import json
import logging
import typing
from collections.abc import Callable, Mapping, Sequence
from datetime import UTC, date, datetime, timedelta
from types import UnionType

from pyspark.sql import SparkSession

from millrace.plans import (
    air_features,
    air_models,
    air_reports,
    change_capture,
    leaderboards,
    linucb,
    orders,
    policies,
    product_features,
    sales,
    user_features,
)
from millrace.sources import connectors
from millrace.streaming import change_capture as change_streams
from millrace.streaming import leaderboards as score_streams
from millrace.streaming import orders as order_streams
from millrace.streaming import recommender as recommender_streams
from millrace.streaming import sales as sales_streams

JOB_MODULES = [
    leaderboards,
    score_streams,
    orders,
    order_streams,
    change_capture,
    change_streams,
    sales,
    sales_streams,
    air_features,
    air_models,
    air_reports,
    user_features,
    product_features,
    linucb,
    policies,
    recommender_streams,
    connectors,
]

# Helpers that take a Spark session but are not standalone jobs.
EXCLUDED_JOB_NAMES = {
    "board_table",
    "copy_daily_tables",
    "daily_features",
    "daily_labels",
    "last_delivery_days",
    "live_boards",
    "load_served_models",
    "served_models",
    "start_board",
    "table_of_changes",
}


def find_jobs() -> dict[str, Callable]:
    """Return all job functions, keyed by name."""
    return {
        name: function
        for module in JOB_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and list(inspect.signature(function).parameters)[:1] == ["spark"]
        and name not in EXCLUDED_JOB_NAMES
        and not name.startswith("_")
    }


def instant(text: str) -> datetime:
    """Parse an ISO 8601 timestamp, defaulting to UTC if it has no time zone."""
    parsed = datetime.fromisoformat(text)
    return parsed if parsed.tzinfo else parsed.replace(tzinfo=UTC)


def get_argument_options(annotation: type) -> dict:
    """Return the ``argparse`` argument options for a parameter's type annotation."""
    if isinstance(annotation, UnionType):
        annotation = typing.get_args(annotation)[0]
    if annotation is bool:
        return {"action": "store_true"}
    if annotation is datetime:
        return {"type": instant, "help": "an ISO 8601 time"}
    if annotation is date:
        return {
            "type": lambda text: None if text == "latest" else date.fromisoformat(text),
            "help": "YYYY-MM-DD",
        }
    if annotation is timedelta:
        return {"type": lambda text: timedelta(seconds=float(text)), "help": "seconds"}
    if typing.get_origin(annotation) is Sequence:
        return {"nargs": "+"}
    if typing.get_origin(annotation) is Mapping:
        key_type = typing.get_args(annotation)[0]
        return {
            "type": lambda text: {key_type(k): v for k, v in json.loads(text).items()},
            "help": "a JSON object",
        }
    return {"type": annotation}


def build_parser(jobs: Mapping[str, Callable] | None = None) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job. Defaults to the jobs returned by `find_jobs`."""
    parser = argparse.ArgumentParser(
        prog="millrace", description="Run one of the Spark jobs."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in (jobs or find_jobs()).items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name,
            help=description.splitlines()[0].replace("%", "%%"),
            description=description,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        subparser.set_defaults(job=job)
        for parameter in list(inspect.signature(job).parameters.values())[1:]:
            options = get_argument_options(parameter.annotation)
            if parameter.default is parameter.empty:
                subparser.add_argument(parameter.name, **options)
            else:
                subparser.add_argument(
                    f"--{parameter.name.replace('_', '-')}",
                    default=parameter.default,
                    **options,
                )
        subparser.add_argument(
            "--save-to",
            help="write the result to this new Parquet folder instead of showing it",
        )
    return parser


def main(
    argv: Sequence[str] | None = None, jobs: Mapping[str, Callable] | None = None
) -> None:
    """Run the job selected on the command line, then show or save its result."""
    options = vars(build_parser(jobs).parse_args(argv))
    job = options.pop("job")
    output_path = options.pop("save_to")
    logging.basicConfig(format="%(asctime)s %(name)s %(message)s")
    logging.getLogger("millrace").setLevel(logging.INFO)

    spark = (
        SparkSession.builder.appName(job.__name__)
        .config("spark.ui.enabled", False)
        .getOrCreate()
    )
    result_df = job(spark, **options)
    if result_df is None:
        return
    if output_path:
        result_df.write.parquet(output_path)
    else:
        result_df.show(50, truncate=60)


if __name__ == "__main__":
    main()
