"""The command line: one subcommand per job."""

import argparse
import sys
from collections.abc import Callable, Sequence
from dataclasses import fields
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from shelfcast.forecasting.fitting import METHODS
from shelfcast.forecasting.forecast import SalesForecast, forecast_sales
from shelfcast.forecasting.histories import DEFAULT_HORIZON
from shelfcast.functions.calendar import GRAINS
from shelfcast.operators.cleaning import clean_sales
from shelfcast.operators.joins import analytic_table
from shelfcast.operators.segments import Segment
from shelfcast.plans import FEATURED_SEGMENT
from shelfcast.plans.dashboard import publish_dashboard
from shelfcast.plans.forecasts import (
    keep_forecasts_current,
    publish_diagnostics,
    publish_forecast,
)
from shelfcast.plans.late_sales import merge_late_sales
from shelfcast.plans.rendering import markdown_table
from shelfcast.plans.report import publish_report, render_report
from shelfcast.plans.validation import publish_validation
from shelfcast.plans.workflow import run_workflow
from shelfcast.session import build_session
from shelfcast.sources import inputs
from shelfcast.sources.csv_files import require_paths
from shelfcast.sources.results import ResultFolder
from shelfcast.streaming import (
    arrivals,
    ingest,
    metrics,
    outputs,
    quality,
    totals,
    tracking,
)

ParsedArgs = argparse.Namespace

# The jobs on the message feed, each with the inputs that it takes after the feed.
FEED_JOBS = {
    "load": (ingest.append_messages, ("stores", "holidays")),
    "daily-totals": (totals.keep_daily_totals, ()),
    "weekly-totals": (totals.keep_weekly_totals, ()),
    "category-trend": (totals.keep_category_trend, ()),
    "store-ranking": (totals.keep_store_ranking, ("stores",)),
    "validation": (quality.keep_validation, ()),
    "date-gaps": (quality.keep_date_gaps, ("sales",)),
    "series-metrics": (metrics.keep_series_metrics, ("sales",)),
    "forecast-errors": (tracking.keep_forecast_errors, ("sales",)),
}

_ALL_INPUTS = ("sales", "stores", "holidays")


def main(argv: Sequence[str] | None = None) -> int:
    """Run one subcommand, and return the exit status."""
    arguments = _build_parser().parse_args(argv)
    spark = build_session(f"shelfcast {arguments.command}")
    try:
        arguments.run(spark, arguments)
    except (FileNotFoundError, ValueError) as error:
        print(f"shelfcast: {error}", file=sys.stderr)
        return 1
    return 0


def workflow(spark: SparkSession, arguments: ParsedArgs) -> None:
    """Validate, clean, analyze and forecast in one run."""
    paths = [getattr(arguments, name) for name in (*_ALL_INPUTS, "output")]
    run_workflow(spark, *paths, **_build_job_options(arguments))


def report(spark: SparkSession, arguments: ParsedArgs) -> None:
    """Publish the tables of the periodic report, and print it as Markdown."""
    paths = [getattr(arguments, name) for name in (*_ALL_INPUTS, "output")]
    print(render_report(publish_report(spark, *paths, **_build_job_options(arguments))))


def validate(spark: SparkSession, arguments: ParsedArgs) -> None:
    """Store all data-quality findings, and print their counts."""
    sales = analytic_table(*_read_tables(spark, arguments, *_ALL_INPUTS))
    print(markdown_table(publish_validation(sales, arguments.output).read("summary")))


def clean(spark: SparkSession, arguments: ParsedArgs) -> None:
    """Store the clean table by day, week or month."""
    sales, stores, holidays = _read_tables(spark, arguments, *_ALL_INPUTS)
    table = clean_sales(sales, arguments.grain, stores=stores, holidays=holidays)
    ResultFolder(spark, arguments.output).publish(
        {f"clean_by_{arguments.grain}": table}
    )


def dashboard(spark: SparkSession, arguments: ParsedArgs) -> None:
    """Store the tables behind the dashboard."""
    publish_dashboard(
        *_read_tables(spark, arguments, "sales", "stores"), arguments.output
    )


def forecast(spark: SparkSession, arguments: ParsedArgs) -> None:
    """Store forecasts with their histories and models."""
    publish_forecast(
        _fit_forecast(spark, arguments, arguments.horizon), arguments.output
    )


def diagnose(spark: SparkSession, arguments: ParsedArgs) -> None:
    """Store the models' residuals, and the days that they fail to explain."""
    publish_diagnostics(
        _fit_forecast(spark, arguments, DEFAULT_HORIZON), arguments.output
    )


def refresh(spark: SparkSession, arguments: ParsedArgs) -> None:
    """Refit the stored forecasts of the series that the feed has changed."""
    keep_forecasts_current(
        *_read_tables(spark, arguments, "sales", "feed"), arguments.output
    )


def merge(spark: SparkSession, arguments: ParsedArgs) -> None:
    """Merge the feed's new and late sales into the stored clean table."""
    merge_late_sales(*_read_tables(spark, arguments, "sales", "feed"), arguments.output)


def stream(spark: SparkSession, arguments: ParsedArgs) -> None:
    """Keep a stored table current from the feed of sales messages."""
    job, needs = FEED_JOBS[arguments.job]
    require_paths(spark, feed=arguments.feed)
    feed = arrivals.read_feed(spark, arguments.feed)
    tables = _read_tables(spark, arguments, *needs)
    job(
        feed, *tables, ResultFolder(spark, arguments.output), arguments.every
    ).awaitTermination()


def watch(spark: SparkSession, arguments: ParsedArgs) -> None:
    """Keep monthly totals current from a folder of arriving sales CSV files."""
    require_paths(spark, folder=arguments.folder)
    totals.start_monthly_totals_stream(
        arrivals.watch_folder(spark, arguments.folder),
        ResultFolder(spark, arguments.output),
        arguments.every,
        multiline=arguments.multiline,
    ).awaitTermination()


def compact(spark: SparkSession, arguments: ParsedArgs) -> None:
    """Rewrite the tables of a stopped stream with one row per key, in few files."""
    require_paths(spark, output=arguments.output)
    outputs.compact_outputs(ResultFolder(spark, arguments.output))


def show(spark: SparkSession, arguments: ParsedArgs) -> None:
    """List the tables of an output folder, or print the first rows of one."""
    results = ResultFolder(spark, arguments.output)
    if arguments.table is None:
        print("\n".join(results.current().names))
    else:
        print(
            markdown_table(
                outputs.read_output(results, arguments.table), arguments.rows
            )
        )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "shelfcast", description="Retail sales analytics on Spark."
    )
    commands = parser.add_subparsers(dest="command", required=True)

    def add(
        run: Callable, *paths: str, optional: Sequence[str] = ()
    ) -> argparse.ArgumentParser:
        command = commands.add_parser(
            run.__name__, help=run.__doc__, description=run.__doc__
        )
        command.set_defaults(run=run)
        for name in (*paths, *optional, "output"):
            command.add_argument(
                f"--{name}", required=name not in optional, metavar="PATH"
            )
        if "sales" in (*paths, *optional):
            command.add_argument(
                "--format",
                choices=inputs.FILE_FORMATS,
                default="csv",
                help="of sales, stores and holidays (default: csv); the feed is always Parquet",
            )
        if {"sales", "folder"}.intersection((*paths, *optional)):
            command.add_argument(
                "--multiline",
                action=argparse.BooleanOptionalAction,
                default=True,
                help="whether fields of the sales CSV may hold line breaks; ruling that out saves a"
                " pass, but all files must then have the same header",
            )
        return command

    for command in (add(workflow, *_ALL_INPUTS), add(report, *_ALL_INPUTS)):
        segment = command.add_argument_group(
            "segment to examine instead of the featured one"
        )
        for option in ("--city", "--state", "--store-type", "--category"):
            segment.add_argument(option, action="append", help="may be repeated")
        for option in ("--date-from", "--date-to"):
            segment.add_argument(option, metavar="YYYY-MM-DD")

    add(validate, *_ALL_INPUTS)
    add(clean, *_ALL_INPUTS).add_argument("--grain", choices=GRAINS, default="day")
    add(dashboard, "sales", "stores")

    ahead = add(forecast, "sales")
    ahead.add_argument("--horizon", type=int, default=DEFAULT_HORIZON, metavar="DAYS")
    for command in (ahead, add(diagnose, "sales")):
        command.add_argument("--store", type=int)
        command.add_argument("--category")
        command.add_argument(
            "--method", action="append", choices=METHODS, help="default: both"
        )

    add(refresh, "sales", "feed")
    add(merge, "sales", "feed")

    on_feed = add(stream, "feed", optional=_ALL_INPUTS)
    on_files = add(watch, "folder")
    on_feed.add_argument("job", choices=FEED_JOBS)
    for command in (on_feed, on_files):
        command.add_argument(
            "--every", metavar="INTERVAL", help="keep running, as in '1 minute'"
        )

    add(compact)
    command = add(show)
    command.add_argument("table", nargs="?")
    command.add_argument("--rows", type=int, default=20)
    return parser


def _read_tables(
    spark: SparkSession, arguments: ParsedArgs, *names: str
) -> list[DataFrame]:
    paths = {name: getattr(arguments, name) for name in names}
    for name, path in paths.items():
        if path is None:
            raise ValueError(f"this job needs --{name}")
    require_paths(spark, **paths)
    readers = {
        "sales": partial(inputs.read_sales, multiline=arguments.multiline),
        "stores": inputs.read_stores,
        "holidays": inputs.read_holidays,
        "feed": lambda spark, path, file_format: spark.read.parquet(path),
    }
    return [
        readers[name](spark, path, arguments.format) for name, path in paths.items()
    ]


def _fit_forecast(
    spark: SparkSession, arguments: ParsedArgs, horizon: int
) -> SalesForecast:
    (sales,), methods = (
        _read_tables(spark, arguments, "sales"),
        arguments.method or METHODS,
    )
    return forecast_sales(
        sales, arguments.store, arguments.category, horizon=horizon, methods=methods
    )


def _build_job_options(arguments: ParsedArgs) -> dict:
    reading = {"file_format": arguments.format, "multiline": arguments.multiline}
    return {"segment": _resolve_segment(arguments), **reading}


def _resolve_segment(arguments: ParsedArgs) -> Segment:
    chosen = Segment(
        **{field.name: getattr(arguments, field.name) for field in fields(Segment)}
    )
    return FEATURED_SEGMENT if chosen == Segment() else chosen
