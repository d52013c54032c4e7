"""Build, load, check and query the star schema of taxi trips and air temperature."""

from __future__ import annotations

import inspect
import logging
import sys
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from fareweather import catalog, schemas
from fareweather.operators import checks
from fareweather.operators.preview import preview
from fareweather.period import STUDY_MONTH, Period
from fareweather.plans.loads.backfill import MonthlyStar
from fareweather.plans.loads.monthly import TripDeliveryTable
from fareweather.plans.loads.publish import has_release, publish_star, read_published
from fareweather.plans.loads.quarantine import LINE_FORMATS, validate_lines
from fareweather.plans.loads.refresh import refresh_locations, parse_zone_snapshot
from fareweather.plans.loads.update import IncrementalStar
from fareweather.plans.loads.upsert import CurrentReadingsTable
from fareweather.plans.star.builders import StarSchema, StarConfig
from fareweather.plans.star.hours import TimeDimension
from fareweather.plans.star.jobs import build_from_files, expected_row_counts
from fareweather.plans.star.staging import InputFiles, RawInputs, parse_nta_rows
from fareweather.plans.star.store import StarStore
from fareweather.plans.star.views import export_query_result, preview_files, query_star
from fareweather.sources.archive import read_numbered_lines
from fareweather.sources.delimited import read_csv
from fareweather.sources.json_rows import read_documents
from fareweather.sources.scratch import materialize, noted_tables, release
from fareweather.sources.settings import SUGGESTED_SETTINGS
from fareweather.streaming.facts import trips_fact_job

_MAX_DISPLAY_ROWS = 50

_OPTIONS = {
    "--input": {
        "required": True,
        "help": "folder with trips/, readings/, zones/ and ntas/",
    },
    **{
        f"--{name}": {"help": f"read {name} from here instead"}
        for name in RawInputs._fields
    },
    "--files": {"required": True, "help": "the delivered file, folder or glob"},
    "--output": {"required": True, "help": "folder to write to"},
    "--star": {
        "required": True,
        "help": "folder of a built, published or updated star",
    },
    "--month": {
        "type": Period.parse,
        "default": STUDY_MONTH,
        "help": "YYYY-MM[:YYYY-MM]",
    },
    "--months": {
        "type": Period.parse,
        "help": "YYYY-MM[:YYYY-MM]; all with readings by default",
    },
    "--file-month": {
        "type": Period.parse,
        "required": True,
        "help": "the delivery, YYYY-MM",
    },
    "--batch": {"required": True, "help": "a name for this delivery"},
    "--by-route": {
        "action": "store_true",
        "help": "partition trips by drop-off zone as well",
    },
    "--year-blind": {
        "action": "store_true",
        "help": "match hours by month, day and hour only",
    },
    "--distinct-links": {
        "action": "store_true",
        "help": "one copy of a reading per zone",
    },
    "--redo": {"action": "store_true", "help": "write finished months again"},
    "--every": {
        "help": 'keep running and look for input this often, such as "5 minutes"'
    },
    "--save": {"help": "overwrite this Parquet folder with the whole answer"},
    "source": {"choices": list(LINE_FORMATS)},
    "query": {"help": "SQL over times, locations, trips and temperatures"},
}
_INPUT_OPTIONS = ("--input", *(f"--{name}" for name in RawInputs._fields))
_RULE_OPTIONS = ("--month", "--year-blind", "--distinct-links")


def _build(spark: SparkSession, args: Namespace) -> None:
    """Build the four tables from input files, then run quality checks."""
    store = StarStore(spark, args.output, args.by_route)
    _enforce_quality_checks(
        build_from_files(_resolve_input_files(args), store, _build_star_rules(args)),
        args.month,
    )


def _publish(spark: SparkSession, args: Namespace) -> None:
    """Build the four tables without incomplete rows, and publish them if quality checks pass."""
    _show(
        publish_star(
            spark,
            _resolve_input_files(args),
            args.output,
            _build_star_rules(args),
            enforce=True,
        )
    )


def _backfill(spark: SparkSession, args: Namespace) -> None:
    """Backfill the star schema month by month, skipping completed months."""
    star = MonthlyStar(spark, args.output)
    star.backfill(
        RawInputs.from_files(spark, _resolve_input_files(args)),
        args.months,
        redo=args.redo,
    )
    _show(star.summary().orderBy("month_start"))


def _update(spark: SparkSession, args: Namespace) -> None:
    """Incrementally load one month's files, deferring trips until their hours have readings."""
    star = IncrementalStar(spark, args.output)
    star.update(
        args.file_month.start, RawInputs.from_files(spark, _resolve_input_files(args))
    )
    _show(star.history())


def _check(spark: SparkSession, args: Namespace) -> None:
    """Check a stored star schema for missing hours and missing values."""
    _enforce_quality_checks(
        checks.summarise_tables(_read_star(spark, args.star)._asdict()), args.month
    )


def _preview(spark: SparkSession, args: Namespace) -> None:
    """Show five rows of each table in a stored star schema."""
    _show(preview(_read_star(spark, args.star)._asdict()))


def _preview_files(spark: SparkSession, args: Namespace) -> None:
    """Show five staged rows of each input, read directly from the raw files."""
    _show(preview_files(spark, _resolve_input_files(args)))


def _sql(spark: SparkSession, args: Namespace) -> None:
    """Run SQL on a stored star schema; show the first rows or save the full result."""
    star = _read_star(spark, args.star)
    if args.save:
        export_query_result(star, args.query, args.save)
    else:
        _show(query_star(star, args.query))


def _validate(spark: SparkSession, args: Namespace) -> None:
    """Parse CSV lines into typed rows and quarantine the invalid ones."""
    invalid_lines = validate_lines(
        read_numbered_lines(spark, args.files), args.source, args.output
    )
    _show(
        invalid_lines.groupBy("file_name", "reason")
        .count()
        .orderBy("file_name", "reason")
    )


def _load_trips(spark: SparkSession, args: Namespace) -> None:
    """Load or reload one month's trip CSV files into the table partitioned by pickup month."""
    trips_table = TripDeliveryTable(spark, args.output)
    trips_table.load(
        read_csv(spark, args.files, schemas.TRIP_FILE), args.file_month.start
    )


def _upsert_readings(spark: SparkSession, args: Namespace) -> None:
    """Upsert readings from Parquet files into the current readings table."""
    readings = spark.read.schema(schemas.DELIVERED_READINGS).parquet(args.files)
    CurrentReadingsTable(spark, args.output).merge(readings, args.batch)


def _refresh_locations(spark: SparkSession, args: Namespace) -> None:
    """Merge a new zone lookup snapshot into a built star schema, and count the changes."""
    files = _resolve_input_files(args)
    zones = parse_zone_snapshot(read_numbered_lines(spark, files.zones))
    ntas = parse_nta_rows(read_documents(spark, files.ntas))
    _show(
        refresh_locations(StarStore(spark, args.star), zones, ntas)
        .groupBy("change")
        .count()
    )


def _stream_trips(spark: SparkSession, args: Namespace) -> None:
    """Stream trip CSV files into a fact table keyed by a stored star schema's time dimension."""
    time_dim = TimeDimension.counted(_read_star(spark, args.star).times)
    trips_fact_job(args.files, time_dim, args.output).run(args.every)


def _run(spark: SparkSession, args: Namespace) -> None:
    """Run a job by name on a directory of source tables."""
    result = catalog.jobs()[args.job](spark, args.data, **_get_job_options(args))
    if args.save:
        result.write.parquet(args.save)
    else:
        _show(result)


_COMMANDS = {
    "build": (_build, *_INPUT_OPTIONS, "--output", *_RULE_OPTIONS, "--by-route"),
    "publish": (_publish, *_INPUT_OPTIONS, "--output", *_RULE_OPTIONS),
    "backfill": (_backfill, *_INPUT_OPTIONS, "--output", "--months", "--redo"),
    "update": (_update, *_INPUT_OPTIONS, "--file-month", "--output"),
    "check": (_check, "--star", "--month"),
    "preview": (_preview, "--star"),
    "preview-files": (_preview_files, *_INPUT_OPTIONS),
    "sql": (_sql, "--star", "--save", "query"),
    "validate": (_validate, "source", "--files", "--output"),
    "load-trips": (_load_trips, "--files", "--file-month", "--output"),
    "upsert-readings": (_upsert_readings, "--files", "--batch", "--output"),
    "refresh-locations": (_refresh_locations, *_INPUT_OPTIONS, "--star"),
    "stream-trips": (_stream_trips, "--files", "--star", "--output", "--every"),
}


def _resolve_input_files(args: Namespace) -> InputFiles:
    overrides = {
        name: path for name in RawInputs._fields if (path := getattr(args, name))
    }
    return replace(InputFiles.under(args.input), **overrides)


def _build_star_rules(args: Namespace) -> StarConfig:
    return StarConfig(args.month, args.year_blind, args.distinct_links)


def _get_job_options(args: Namespace) -> dict[str, object]:
    options = {
        name: getattr(args, name) for name in ("period", "output", "every", "enforce")
    }
    return {name: value for name, value in options.items() if value}


def _read_star(spark: SparkSession, path: str) -> StarSchema:
    if has_release(spark, path):
        return read_published(spark, path)
    incremental = IncrementalStar(spark, path)
    return (
        incremental.read()
        if incremental.exists()
        else StarStore(spark, path).read_star()
    )


def _get_or_create_session() -> SparkSession:
    """Return the active session, or create one with suggested defaults for any unset settings."""
    if spark := SparkSession.getActiveSession():
        return spark
    spark = SparkSession.builder.appName("fareweather").getOrCreate()
    for key, value in SUGGESTED_SETTINGS.items():
        spark.conf.set(key, spark.conf.get(key, value))
    return spark


def _show(df: DataFrame) -> None:
    df.show(_MAX_DISPLAY_ROWS, truncate=False)


def _enforce_quality_checks(summary: DataFrame, period: Period) -> None:
    report = materialize(
        checks.build_check_report(summary, expected_row_counts(period))
    )
    _show(report.orderBy("check_name", "table_name"))
    checks.enforce(report)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="fareweather", description=__doc__)
    commands = parser.add_subparsers(dest="command", required=True, metavar="command")

    def add_command(
        name: str, handler: Callable[..., None], *options: str
    ) -> ArgumentParser:
        command = commands.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        command.set_defaults(handler=handler)
        for option in options:
            command.add_argument(option, **_OPTIONS[option])
        return command

    for name, definition in _COMMANDS.items():
        add_command(name, *definition)
    commands.add_parser("list", help="List the jobs that can be run by name.")
    run_parser = add_command("run", _run, "--every")
    run_parser.add_argument("job", choices=catalog.jobs(), metavar="job")
    run_parser.add_argument("--data", required=True, help="folder of source tables")
    run_parser.add_argument("--period", type=Period.parse, help="YYYY-MM[:YYYY-MM]")
    run_parser.add_argument(
        "--output", help="folder for the tables that the job stores"
    )
    run_parser.add_argument(
        "--enforce", action="store_true", help="fail if a quality check fails"
    )
    run_parser.add_argument(
        "--save", help="write the result to this new Parquet folder"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command. The exit code is 1 for a failed quality check and 2 for a usage error."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.command == "list":
        jobs = sorted(catalog.jobs().items())
        sys.stdout.write(
            "".join(
                f"{name:34}{catalog.get_job_description(job)}\n" for name, job in jobs
            )
        )
        return 0
    if args.command == "run":
        job_params = inspect.signature(catalog.jobs()[args.job]).parameters
        for name in _get_job_options(args).keys() - job_params.keys():
            parser.error(f"{args.job} does not take --{name}")

    logging.basicConfig()
    logging.getLogger("fareweather").setLevel(logging.INFO)
    exit_code = 0
    with noted_tables() as scratch_tables:
        try:
            args.handler(_get_or_create_session(), args)
        except checks.QualityError as error:
            print(error, file=sys.stderr)
            exit_code = 1
    release(*scratch_tables)
    return exit_code
