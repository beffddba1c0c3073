"""Command-line interface. See `python -m screentide --help`."""

import argparse
import inspect
from collections.abc import Sequence
from dataclasses import replace
from datetime import date

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql.functions import desc

from screentide.catalog import get_jobs
from screentide.functions.calendar import PARIS
from screentide.operators.comparison import GENDER, SEXE
from screentide.operators.series import SMOOTHING_WIDTH
from screentide.plans.report.analysis import (
    read_report,
    count_rows_per_member,
    get_male_series,
)
from screentide.plans.report.refresh import RefreshableReport
from screentide.plans.report.trend import ENGLISH_SETTINGS, FRENCH_SETTINGS, save_report
from screentide.plans.upkeep.archive import ActivityArchive
from screentide.schemas import ACTIVITY_SCHEMA, CATEGORIES_SCHEMA, COUNTERS
from screentide.session import build_session
from screentide.sources.filesystem import Folder
from screentide.sources.parquet import save_parquet
from screentide.sources.tables import read_files
from screentide.streaming.alerts import ScreenTimeAlerts
from screentide.streaming.comparison import LiveComparison
from screentide.streaming.csv_ingest import CsvIngest
from screentide.streaming.current_activity import CurrentActivity
from screentide.streaming.followups import NotificationFollowups
from screentide.streaming.lateness import LateDeliveries
from screentide.streaming.live import read_feed
from screentide.streaming.sessions import LiveSessions
from screentide.streaming.top_apps import LiveRanking

_STREAMING_JOBS = {
    "comparison": LiveComparison,
    "current-activity": CurrentActivity,
    "sessions": LiveSessions,
    "top-apps": LiveRanking,
    "alerts": ScreenTimeAlerts,
    "late-rows": LateDeliveries,
    "followups": NotificationFollowups,
}

_PATH_ERRORS = {
    "PATH_ALREADY_EXISTS": "{} already exists and was left as it is.",
    "PATH_NOT_FOUND": "{} does not exist.",
}


def _report(options: argparse.Namespace) -> None:
    settings = replace(
        FRENCH_SETTINGS if options.french else ENGLISH_SETTINGS,
        counter=options.counter,
        zone=options.zone,
        width=options.width,
    )
    spark = build_session()
    report = save_report(
        spark, options.activity, options.categories, options.output, settings
    )
    report.orderBy(desc("timestamp"), "criterion", "variable", "value").show()


def _analyse(options: argparse.Namespace) -> None:
    report = read_report(build_session(), options.report)
    results = {
        "age_band_counts": count_rows_per_member(report),
        "men_series": get_male_series(report, options.criterion),
    }
    for name, result in results.items():
        _write_or_show(result, options.output and f"{options.output}/{name}")


def _refresh(options: argparse.Namespace) -> None:
    spark = build_session()
    report = RefreshableReport(spark, options.target)
    categories = read_files(spark, options.categories, CATEGORIES_SCHEMA)
    for path in options.activity:
        report.apply(
            Folder(spark, path).path,
            read_files(spark, path, ACTIVITY_SCHEMA),
            categories,
        )
    _write_or_show(report.read(), options.output)


def _archive(options: argparse.Namespace) -> None:
    spark = build_session()
    archive = ActivityArchive(spark, options.target)
    archive.store(read_files(spark, options.activity, ACTIVITY_SCHEMA), options.days)
    _write_or_show(archive.manifest(), options.output)


def _ingest(options: argparse.Namespace) -> None:
    ingest = CsvIngest(build_session(), options.landing, options.target)
    ingest.start(options.every).awaitTermination()


def _follow(options: argparse.Namespace) -> None:
    job_class = _STREAMING_JOBS[options.job]
    if (job_class is LiveComparison) != bool(options.categories):
        raise SystemExit(
            "--categories is needed for the comparison, and for no other job."
        )
    spark = build_session()
    lookups = (
        [read_files(spark, options.categories, CATEGORIES_SCHEMA)]
        if options.categories
        else []
    )
    streaming_job = job_class(spark, options.target, *lookups)
    streaming_job.start(
        read_feed(spark, options.feed), options.every
    ).awaitTermination()
    _write_or_show(streaming_job.read(), options.output)


def _list_jobs(_: argparse.Namespace) -> None:
    for name, job_fn in get_jobs().items():
        print(f"{name:32}{inspect.getdoc(job_fn).splitlines()[0]}")


def _run_job(options: argparse.Namespace) -> None:
    job_fn = get_jobs()[options.job]
    if options.target and "target" not in inspect.signature(job_fn).parameters:
        raise SystemExit(
            f"{options.job} keeps no tables of its own; use --output for its result."
        )
    job_kwargs = {"target": options.target} if options.target else {}
    _write_or_show(job_fn(build_session(), options.data, **job_kwargs), options.output)


def _write_or_show(df: DataFrame, output_path: str | None) -> None:
    if output_path:
        save_parquet(df, output_path)
    else:
        df.show()


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "screentide", description="Trends in application usage."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    shared_options = {
        "--activity": {
            "nargs": "+",
            "required": True,
            "help": "activity exports, CSV or Parquet",
        },
        "--categories": {
            "nargs": "+",
            "required": True,
            "help": "the lookup, CSV or Parquet",
        },
        "--target": {
            "required": True,
            "help": "folder of the tables that the job maintains",
        },
        "--output": {
            "help": "new folder for the result; without it, the first rows are shown"
        },
        "--every": {"help": "keep running at an interval such as '5 minutes'"},
    }

    def add_command(
        name: str, handler, help_text: str, *flags: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=help_text, description=help_text)
        subparser.set_defaults(action=handler)
        for flag in flags:
            subparser.add_argument(flag, **shared_options[flag])
        return subparser

    input_flags = ("--activity", "--categories")
    report = add_command(
        "report", _report, "build and save the trend report", *input_flags
    )
    report.add_argument(
        "--french", action="store_true", help="call the gender criterion 'sexe'"
    )
    report.add_argument("--output", required=True, help="new folder for the report")
    report.add_argument("--counter", choices=COUNTERS, default=ENGLISH_SETTINGS.counter)
    report.add_argument("--zone", default=PARIS, help="time zone in which days are cut")
    report.add_argument(
        "--width", type=int, default=SMOOTHING_WIDTH, help="rows to average over"
    )

    analyse = add_command("analyse", _analyse, "query a saved report", "--output")
    analyse.add_argument("--report", required=True, help="folder that holds the report")
    analyse.add_argument(
        "--criterion",
        choices=(SEXE.criterion, GENDER.criterion),
        default=SEXE.criterion,
        help="what the report calls the gender criterion",
    )

    add_command(
        "refresh",
        _refresh,
        "fold new exports into a report",
        *input_flags,
        "--target",
        "--output",
    )

    archive = add_command(
        "archive", _archive, "store by day", "--activity", "--target", "--output"
    )
    archive.add_argument(
        "--days", nargs="+", type=date.fromisoformat, help="redo only these days"
    )

    ingest = add_command(
        "ingest", _ingest, "stream CSV files into a table", "--target", "--every"
    )
    ingest.add_argument(
        "--landing", required=True, help="folder in which the files land"
    )

    follow = add_command(
        "follow", _follow, "follow the live feed", "--target", "--every", "--output"
    )
    follow.add_argument("job", choices=_STREAMING_JOBS)
    follow.add_argument(
        "--feed", required=True, help="folder in which Parquet deliveries land"
    )
    follow.add_argument(
        "--categories", nargs="+", help=shared_options["--categories"]["help"]
    )

    add_command("list", _list_jobs, "list the named jobs")

    run = add_command("run", _run_job, "run a named job on a data folder", "--output")
    run.add_argument("job", choices=get_jobs(), metavar="job")
    run.add_argument("--data", required=True, help="folder with the input tables")
    run.add_argument("--target", help=shared_options["--target"]["help"])
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a subcommand. Exit with a short error if an input is missing or the output exists."""
    options = _build_parser().parse_args(argv)
    try:
        options.action(options)
    except AnalysisException as error:
        if error.getCondition() not in _PATH_ERRORS:
            raise
        message = _PATH_ERRORS[error.getCondition()].format(
            *error.getMessageParameters().values()
        )
        raise SystemExit(message) from error
