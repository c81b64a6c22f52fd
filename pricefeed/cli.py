"""The command line: `python -m pricefeed <command>`."""

import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date, datetime, timedelta
from functools import partial

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from pricefeed.catalog import parse_parameters, discover_queries
from pricefeed.errors import DownloadError, LoadError
from pricefeed.jobs.backfill import ResumableBackfill, run_backfill
from pricefeed.jobs.daily import load_day, run_daily, run_reload
from pricefeed.jobs.facts import Overlap
from pricefeed.jobs.loading import BadInput, LoadOptions, Outcome
from pricefeed.jobs.warehouse import DEFAULT_TABLE_NAME, Warehouse
from pricefeed.ledger.database import SqlLedger
from pricefeed.ledger.inherited import InheritedLedger
from pricefeed.ledger.runs import (
    PUMP_PRICE_SOURCE_ID,
    Clock,
    Ledger,
    TableLedger,
    fixed_clock,
)
from pricefeed.ledger.states import STUCK_RUN_TIMEOUT
from pricefeed.plans.worklists import CATCHUP_WINDOW_DAYS, available_days, year_range
from pricefeed.schemas import PRICE_UPDATES, RUN_EVENTS
from pricefeed.session import build_session
from pricefeed.sources import fetch, flatten
from pricefeed.sources.feeds import DAILY, YEARLY, Feed, day_period, year_period
from pricefeed.sources.inputs import file_stream_reader
from pricefeed.sources.jdbc import SETTINGS_PREFIX, Database
from pricefeed.sources.landing import Landing
from pricefeed.streaming.archives import ArchiveIngest
from pricefeed.streaming.jumps import PriceJumpAlerts
from pricefeed.streaming.means import LiveDailyMeans
from pricefeed.streaming.runs import RunMonitor
from pricefeed.streaming.sessions import UpdateSessions
from pricefeed.streaming.updates import DistinctUpdates

log = logging.getLogger("pricefeed")

# The jobs of the `stream` command, and the schema of the files that each reads.
STREAMS = {
    "means": (LiveDailyMeans, PRICE_UPDATES),
    "updates": (DistinctUpdates, PRICE_UPDATES),
    "jumps": (PriceJumpAlerts, PRICE_UPDATES),
    "sessions": (UpdateSessions, PRICE_UPDATES),
    "runs": (RunMonitor, RUN_EVENTS),
}


def _build_clock(args: Namespace) -> Clock:
    return fixed_clock(args.now) if args.now else datetime.now


def _build_landing(spark: SparkSession, args: Namespace, feed: Feed) -> Landing:
    return Landing(
        spark, args.landing, Feed(feed.name, args.prefix or feed.prefix, feed.is_daily)
    )


def _build_sql_ledger(spark: SparkSession, args: Namespace) -> Ledger | None:
    database = Database.from_settings(spark)
    if args.existing_ledger and not database:
        raise ValueError(
            f"Set {SETTINGS_PREFIX}url to the database that holds {args.existing_ledger}."
        )
    if args.existing_ledger:
        return InheritedLedger(spark, database, args.existing_ledger)
    return SqlLedger(spark, database) if database else None


def _build_warehouse(spark: SparkSession, args: Namespace) -> Warehouse:
    return Warehouse.at(
        spark, args.warehouse, args.table, _build_sql_ledger(spark, args), args.format
    )


def _build_site(spark: SparkSession, args: Namespace) -> fetch.Site | None:
    if not args.url:
        return None
    sectors = spark.range(1).select(F.explode(F.lit(args.sectors)).alias("sector"))
    return fetch.Site(fetch.Remote(args.url, args.tasks), sectors)


def _build_load_options(spark: SparkSession, args: Namespace) -> LoadOptions:
    return LoadOptions(
        Overlap(args.on_overlap),
        BadInput(args.on_bad_input),
        source_id=args.source_id,
        triggered_at=args.triggered_at,
        site=_build_site(spark, args),
    )


def _log_load_result(outcome: Outcome) -> None:
    log.info("Run %s wrote %d rows.", outcome.run.run_id, outcome.run.rows_written)


def _daily(spark: SparkSession, args: Namespace) -> None:
    """Load the days that the fact table lacks, up to yesterday."""
    landing = _build_landing(spark, args, DAILY)
    warehouse = _build_warehouse(spark, args)
    _log_load_result(
        run_daily(
            landing,
            warehouse,
            _build_clock(args),
            _build_load_options(spark, args),
            args.window_days,
        )
    )


def _reload(spark: SparkSession, args: Namespace) -> None:
    """Replace the days to which a sector has delivered since they were loaded."""
    _log_load_result(
        run_reload(
            _build_landing(spark, args, DAILY),
            _build_warehouse(spark, args),
            _build_clock(args),
            _build_load_options(spark, args),
        )
    )


def _backfill(spark: SparkSession, args: Namespace) -> None:
    """Load a range of years from the yearly archives."""
    job = (
        _build_landing(spark, args, YEARLY),
        _build_warehouse(spark, args),
        *args.years,
    )
    if args.progress:
        _log_load_result(
            ResumableBackfill(
                *job, args.progress, _build_load_options(spark, args)
            ).run(_build_clock(args))
        )
    else:
        _log_load_result(
            run_backfill(*job, _build_clock(args), _build_load_options(spark, args))
        )


def _refresh(spark: SparkSession, args: Namespace) -> None:
    """Load a new edition of one year's archives, by default the running year's, in place of the backfilled one."""
    job = (
        _build_landing(spark, args, YEARLY),
        _build_warehouse(spark, args),
        *args.years,
        args.progress,
        _build_load_options(spark, args),
    )
    _log_load_result(ResumableBackfill(*job).refresh(_build_clock(args), args.year))


def _day(spark: SparkSession, args: Namespace) -> None:
    """Show the means of one day, by default yesterday, without publishing them."""
    load_day(_build_landing(spark, args, DAILY), args.day, _build_clock(args)).orderBy(
        "nom"
    ).show(100, truncate=False)


def _fetch(spark: SparkSession, args: Namespace) -> None:
    """Download the recent daily archives, or those of some years, that have not landed yet."""
    if args.years:
        feed = YEARLY
        periods = [year_period(year) for year in year_range(*args.years)]
    else:
        feed = DAILY
        periods = [
            day_period(day) for day in available_days(_build_clock(args)().date())
        ]
    running_year = year_period(_build_clock(args)().year)
    report = fetch.fetch_periods(
        _build_site(spark, args),
        _build_landing(spark, args, feed),
        periods,
        [running_year],
    )
    report.groupBy("status").count().orderBy("status").show()
    if failure := report.filter(F.col("status") == fetch.FAILED).first():
        raise DownloadError(f"{failure.path} could not be fetched. {failure.error}")


def _flatten(spark: SparkSession, args: Namespace) -> None:
    """Write the daily archives as the tables of price updates and station snapshots that queries read."""
    flatten.write_tables(_build_landing(spark, args, DAILY), args.data)


def _watch(spark: SparkSession, args: Namespace) -> None:
    """Fold daily archives into the fact table as they land."""
    landing = _build_landing(spark, args, DAILY)
    job = ArchiveIngest(
        landing, _build_warehouse(spark, args), args.folder, _build_clock(args)
    )
    job.run(landing.arrivals(args.max_files), args.every)


def _stream(spark: SparkSession, args: Namespace) -> None:
    """Run a streaming job on the Parquet files of price updates or run events that appear in a folder."""
    job_type, schema = STREAMS[args.job]
    source = (
        file_stream_reader(spark, args.max_files).schema(schema).parquet(args.source)
    )
    job_type(spark, args.folder).run(source, args.every)


def _compact(spark: SparkSession, args: Namespace) -> None:
    """Drop the rows of the fact table that later runs have superseded, and gather the ledger's small files."""
    warehouse = _build_warehouse(spark, args)
    log.info("%d rows are left.", warehouse.facts.compact())
    if isinstance(warehouse.ledger, TableLedger):
        warehouse.ledger.compact()


def _sweep(spark: SparkSession, args: Namespace) -> None:
    """Close as failed the ledger entries that dead runs have left open."""
    _build_warehouse(spark, args).ledger.close_abandoned(
        datetime.now(), timedelta(hours=args.after_hours)
    )


def _status(spark: SparkSession, args: Namespace) -> None:
    """Show the latest means and the latest runs."""
    warehouse = _build_warehouse(spark, args)
    warehouse.facts.read().orderBy(F.desc("date"), "fuel_type").show(args.rows)
    warehouse.ledger.runs().orderBy(F.desc("start_date_time")).show(
        args.rows, truncate=60
    )


def _query(spark: SparkSession, args: Namespace) -> None:
    """Run a ready-made query on a folder of input tables."""
    query = discover_queries()[args.name]
    result = query(spark, args.data, **parse_parameters(query, args.set))
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(args.rows, truncate=40)


def _landing_options(command: ArgumentParser) -> None:
    command.add_argument(
        "--landing",
        required=True,
        help="folder of <sector>/<archive>.zip, or a .parquet table",
    )
    command.add_argument(
        "--prefix",
        help="what the archives' names have before the period, if not the usual",
    )
    command.add_argument(
        "--now", type=datetime.fromisoformat, help="run as of this local time"
    )


def _warehouse_options(command: ArgumentParser) -> None:
    command.add_argument(
        "--warehouse",
        required=True,
        help="folder of the fact table, ledger and quarantine",
    )
    command.add_argument(
        "--table",
        default=DEFAULT_TABLE_NAME,
        help="the fact table's name in the catalog",
    )


def _takeover_options(command: ArgumentParser) -> None:
    command.add_argument(
        "--format", help="use an ordinary catalog table of this format, such as delta"
    )
    command.add_argument(
        "--existing-ledger",
        help="log in this table of the ledger database, keeping its columns",
    )


def _site_options(command: ArgumentParser, required: bool = False) -> None:
    command.add_argument(
        "--url",
        required=required,
        help="where to download; may use {sector}, {period} and {path}",
    )
    command.add_argument("--sectors", nargs="+", default=["all"])
    command.add_argument(
        "--tasks",
        type=int,
        default=fetch.Remote.tasks,
        help="how many tasks download at once",
    )


def _run_options(command: ArgumentParser) -> None:
    command.add_argument(
        "--on-bad-input",
        choices=[mode.value for mode in BadInput],
        default=BadInput.FAIL.value,
    )
    command.add_argument("--source-id", type=int, default=PUMP_PRICE_SOURCE_ID)
    command.add_argument(
        "--triggered-at", type=datetime.fromisoformat, help="when the scheduler fired"
    )


def _overlap_option(command: ArgumentParser) -> None:
    command.add_argument("--on-overlap", choices=[mode.value for mode in Overlap])


def _stream_options(command: ArgumentParser) -> None:
    command.add_argument(
        "--folder", required=True, help="where the stream keeps its tables and progress"
    )
    command.add_argument(
        "--every",
        help='such as "5 minutes"; by default, stop once all landed files are in',
    )
    command.add_argument("--max-files", type=int, help="most files per batch")


def _rows_option(command: ArgumentParser) -> None:
    command.add_argument("--rows", type=int, default=20, help="how many rows to show")


def build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="pricefeed", description="Load and analyse feeds of pump prices."
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def add(
        run: Callable, *options: Callable[[ArgumentParser], None]
    ) -> ArgumentParser:
        command = commands.add_parser(
            run.__name__.lstrip("_"), help=run.__doc__, description=run.__doc__
        )
        command.set_defaults(
            run=run,
            url=None,
            format=None,
            existing_ledger=None,
            on_overlap=Overlap.APPEND.value,
        )
        for add_options in options:
            add_options(command)
        return command

    load = _landing_options, _warehouse_options, _run_options
    years = {"type": int, "nargs": 2, "metavar": ("FIRST", "LAST")}

    add(_fetch, _landing_options, partial(_site_options, required=True)).add_argument(
        "--years", **years
    )

    backfill = add(_backfill, *load, _site_options, _takeover_options, _overlap_option)
    backfill.add_argument("--years", required=True, **years)
    backfill.add_argument(
        "--progress", help="save finished years in this folder, and resume from it"
    )

    refresh = add(_refresh, *load, _site_options)
    refresh.add_argument(
        "--years", required=True, help="as given to the backfill", **years
    )
    refresh.add_argument("--progress", required=True, help="as given to the backfill")
    refresh.add_argument("--year", type=int)

    daily = add(_daily, *load, _site_options, _takeover_options, _overlap_option)
    daily.add_argument("--window-days", type=int, default=CATCHUP_WINDOW_DAYS)

    add(_reload, *load)
    add(_day, _landing_options).add_argument("--day", type=date.fromisoformat)
    add(_flatten, _landing_options).add_argument(
        "--data", required=True, help="folder for the new tables"
    )
    add(_watch, _landing_options, _warehouse_options, _stream_options)

    stream = add(_stream, _stream_options)
    stream.add_argument("job", choices=list(STREAMS))
    stream.add_argument(
        "--source", required=True, help="folder in which the files appear"
    )

    add(_compact, _warehouse_options)
    add(_sweep, _warehouse_options).add_argument(
        "--after-hours", type=float, default=STUCK_RUN_TIMEOUT / timedelta(hours=1)
    )
    add(_status, _warehouse_options, _takeover_options, _rows_option)

    query = add(_query, _rows_option)
    query.add_argument(
        "name",
        choices=list(discover_queries()),
        metavar="name",
        help="one of: %(choices)s",
    )
    query.add_argument("--data", required=True, help="folder of the input tables")
    query.add_argument(
        "--set",
        nargs="+",
        default=[],
        metavar="NAME=VALUE",
        help="such as day=2022-05-31",
    )
    query.add_argument(
        "--output",
        help="write the result as Parquet to this new folder instead of showing it",
    )
    return parser


def main(
    arguments: Sequence[str] | None = None, spark: SparkSession | None = None
) -> int:
    """Run one command. The exit status is 1 if the input did not allow the load."""
    args = build_parser().parse_args(arguments)
    logging.basicConfig(format="%(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    try:
        args.run(spark or build_session(), args)
    except LoadError as error:
        log.error("%s", error)
        return 1
    return 0
