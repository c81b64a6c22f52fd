"""Steps shared by all loads: fetch and read the requested archives, handle bad input and publish the means."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime
from enum import Enum

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricefeed.errors import DownloadError, InvalidArchiveError, MissingArchiveError
from pricefeed.functions.prices import UnitChange
from pricefeed.jobs.facts import Overlap, with_lineage
from pricefeed.jobs.warehouse import Warehouse
from pricefeed.ledger.runs import PUMP_PRICE_SOURCE_ID, Clock, Run
from pricefeed.operators.means import with_average
from pricefeed.operators.tallies import summarize_archives
from pricefeed.plans.worklists import CatchupPlan
from pricefeed.sources import fetch
from pricefeed.sources.feeds import year_period
from pricefeed.sources.landing import Landing
from pricefeed.sources.listing import with_distributed_listing
from pricefeed.sources.tables import IdempotencyKey
from pricefeed.sources.unzip import BAD_ZIP


class BadInput(str, Enum):
    """How a load handles missing periods, invalid archives and malformed observations."""

    FAIL = "fail"
    """Fail the load without publishing anything."""
    QUARANTINE = "quarantine"
    """Quarantine invalid input and publish the rest."""


@dataclass(frozen=True)
class LoadOptions:
    """Load configuration. A scheduler may pass its own `run_id` and trigger time.

    If `site` is set, the load first downloads the requested periods as part of its recorded run.
    """

    on_overlap: Overlap = Overlap.APPEND
    on_bad_input: BadInput = BadInput.FAIL
    units: UnitChange = UnitChange()
    source_id: int = PUMP_PRICE_SOURCE_ID
    triggered_at: datetime | None = None
    run_id: str | None = None
    site: fetch.Site | None = None

    def start_run(self, clock: Clock) -> Run:
        return Run.start(clock, self.source_id, self.triggered_at, self.run_id)


@dataclass(frozen=True)
class Outcome:
    """Result of a successful load: the run, its totals per fuel and day, and its catch-up plan, if any."""

    run: Run
    totals: DataFrame
    plan: CatchupPlan | None = None


def read_totals_strict(
    landing: Landing, periods: Sequence[str] | None, units: UnitChange = UnitChange()
) -> DataFrame:
    """Return the totals per fuel and day for `periods`. Raise if a period is missing or an archive is invalid."""
    archives = landing.archives(periods)
    if periods:
        landed_periods = archives.agg(F.collect_set("period")).first()[0]
        if missing := sorted(set(periods).difference(landed_periods)):
            raise MissingArchiveError(
                f"No {landing.feed.name} archive has landed for {', '.join(missing)}."
            )

    summary = summarize_archives(archives, landing.feed, units)
    if summary.reasons:
        problem = summary.problems.orderBy("path", "ordinal").first()
        error_location = f" in observation {problem.ordinal}" if problem.ordinal else ""
        raise InvalidArchiveError(
            f"{problem.path} is faulty: {problem.reason}{error_location}."
        )
    return summary.totals


def download(
    landing: Landing,
    periods: Sequence[str],
    warehouse: Warehouse,
    run: Run,
    options: LoadOptions,
    force: bool = False,
) -> None:
    """Download the archives for `periods` from `options.site`. The current year is always re-downloaded.

    A response that is not a valid zip counts as bad input. A failed transfer raises regardless of the policy.
    """
    refresh_periods = periods if force else [year_period(run.started_at.year)]
    report = fetch.fetch_periods(options.site, landing, periods, refresh_periods)
    fatal_statuses = (
        [fetch.FAILED]
        if options.on_bad_input == BadInput.QUARANTINE
        else [fetch.FAILED, fetch.BROKEN]
    )
    statuses = set(report.agg(F.collect_set("status")).first()[0])
    if statuses.intersection(fatal_statuses):
        failure = (
            report.filter(F.col("status").isin(fatal_statuses)).orderBy("path").first()
        )
        raise DownloadError(f"{failure.path} could not be fetched. {failure.error}")
    if fetch.BROKEN in statuses:
        corrupt_archives = report.filter(F.col("status") == fetch.BROKEN).withColumn(
            "reason", F.lit(BAD_ZIP)
        )
        warehouse.quarantine.keep(corrupt_archives, {BAD_ZIP}, run.run_id)


def read_totals(
    landing: Landing,
    periods: Sequence[str] | None,
    warehouse: Warehouse,
    run: Run,
    options: LoadOptions,
    step: IdempotencyKey | None = None,
) -> DataFrame:
    """Return the totals per fuel and day for `periods` (all landed periods if None), applying the bad input policy."""
    if options.site and periods is not None:
        download(landing, periods, warehouse, run, options)
        landing = with_distributed_listing(landing)
    if options.on_bad_input == BadInput.FAIL:
        return read_totals_strict(landing, periods, options.units)
    summary = summarize_archives(landing.archives(periods), landing.feed, options.units)
    warehouse.quarantine.keep(summary.problems, summary.reasons, run.run_id, step)
    return summary.totals


def publish_totals(
    totals: DataFrame,
    warehouse: Warehouse,
    run: Run,
    options: LoadOptions,
    step: IdempotencyKey | None = None,
) -> None:
    """Write the means of `totals` to the fact table in a single commit and record the row count on the run."""
    run.rows_written = warehouse.facts.publish(
        with_lineage(with_average(totals), run), options.on_overlap, step
    )


def run_load(
    landing: Landing,
    warehouse: Warehouse,
    periods: Sequence[str] | None = None,
    clock: Clock = datetime.now,
    options: LoadOptions = LoadOptions(),
) -> Outcome:
    """Load the given periods of a feed (all landed periods by default) as one run recorded in the ledger."""
    with warehouse.ledger.entry(options.start_run(clock), clock) as run:
        totals = read_totals(landing, periods, warehouse, run, options)
        publish_totals(totals, warehouse, run, options)
    return Outcome(run, totals)
