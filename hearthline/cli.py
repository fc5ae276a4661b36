"""Command-line interface with one subcommand per job."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable, Sequence
from pkgutil import resolve_name

from pyspark.sql import DataFrame, SparkSession

from hearthline.jobs import (
    message_classifier,
    message_intake,
    rental_inputs,
    rental_studies,
)
from hearthline.session import build_session
from hearthline.sources.reports import ReportFolder

RENTAL_PATHS = {
    "calendar_csv": "CSV file or folder with a row per listing and day",
    "listings_csv": "CSV file or folder with a row per listing",
    "output": "folder for the result tables",
}
MESSAGE_PATHS = {
    "messages_csv": "CSV file or folder of messages",
    "categories_csv": "CSV file or folder of their packed labels",
    "target": "folder (with a slash in it) or catalog database for the table 'messages'",
}
MAX_DISPLAY_ROWS = 40


def find_query(name: str) -> Callable[..., DataFrame]:
    """Resolve a ``module.function`` name to a query in :mod:`hearthline.plans`."""
    try:
        query = resolve_name(f"hearthline.plans.{name}")
    except (ImportError, AttributeError, ValueError):
        query = None
    if not inspect.isfunction(query):
        raise argparse.ArgumentTypeError(
            f"there is no query {name!r} in hearthline.plans"
        )
    return query


def run_query(
    spark: SparkSession, query: Callable[..., DataFrame], data_dir: str, output: str
) -> DataFrame:
    """Run a predefined query, audit, upsert or stream, and write its output as 'result'."""
    accepts_output = "output" in inspect.signature(query).parameters
    result = (
        query(spark, data_dir, output=output)
        if accepts_output
        else query(spark, data_dir)
    )
    return ReportFolder(spark, output).write("result", result)


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser. Subcommand argument names match the job's parameter names."""
    parser = argparse.ArgumentParser(
        prog="hearthline", description="Run a job on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="job")

    def add_job(
        name: str, job: Callable[..., DataFrame], **paths: str
    ) -> argparse.ArgumentParser:
        summary = job.__doc__.splitlines()[0]
        command = subparsers.add_parser(
            name, help=summary, description=summary, argument_default=argparse.SUPPRESS
        )
        for arg_name, help_text in paths.items():
            command.add_argument(arg_name, help=help_text)
        command.set_defaults(job=job)
        return command

    def add_validation_args(command: argparse.ArgumentParser, error: str) -> None:
        command.add_argument("--strict", action="store_true", help=f"fail on {error}")
        command.add_argument(
            "--quarantine", help="where to set ragged records aside, not failing"
        )

    listing_days = add_job(
        "listing-days", rental_inputs.build_listing_days, **RENTAL_PATHS
    )
    add_validation_args(listing_days, "money that doesn't parse")
    price_study = add_job("price-study", rental_studies.run_price_study, **RENTAL_PATHS)
    price_study.add_argument(
        "--predictors", nargs="+", help="numeric or indicator columns"
    )
    add_job("superhost-study", rental_studies.run_superhost_study, **RENTAL_PATHS)
    popularity_study = add_job(
        "popularity-study", rental_studies.run_popularity_study, **RENTAL_PATHS
    )
    popularity_study.add_argument("--neighbourhoods", type=int, help="how many to list")
    add_job("rental-report", rental_studies.run_full_report, **RENTAL_PATHS)
    message_table = add_job(
        "message-table", message_intake.build_message_table, **MESSAGE_PATHS
    )
    message_table.add_argument(
        "--labels", type=int, help="how many to take from each text"
    )
    add_validation_args(message_table, "a bad label")
    discovery = add_job(
        "discover-labels", message_intake.discover_labels, **MESSAGE_PATHS
    )
    add_validation_args(discovery, "a bad label")
    train = add_job(
        "train",
        message_classifier.run_training,
        table="the stored message table: a folder or a catalog name",
        model_path="where to save the model",
    )
    train.add_argument("--output", help="folder for the search scores and metrics")
    train.add_argument(
        "--max-training-rows", type=int, help="examples that a forest learns from"
    )
    add_job(
        "score",
        message_classifier.run_scoring,
        model_path="a saved model",
        table="table with delivery_id, id and message: a folder or a catalog name",
        output="folder for the scored messages",
    )
    query = add_job("query", run_query)
    query.add_argument(
        "query", type=find_query, help="such as popularity.top_neighbourhoods"
    )
    query.add_argument("data_dir", help="folder with a <table>.parquet for each input")
    query.add_argument("output", help="folder for the result tables")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run the selected job and show the first rows of its main result."""
    options = vars(build_parser().parse_args(argv))
    job = options.pop("job")
    job(build_session(f"hearthline {job.__name__}"), **options).show(MAX_DISPLAY_ROWS)
