"""Plan the days of a catch-up and the years of a backfill, and find their missing archives."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricefeed.errors import EmptyFactTableError
from pricefeed.functions.times import date_sequence
from pricefeed.sources.feeds import DAILY, day_of_period, period_of_day, sector_of
from pricefeed.sources.landing import Landing

# Number of past days for which the source retains daily archives.
CATCHUP_WINDOW_DAYS = 29

EMPTY_FACT_TABLE_MESSAGE = "The fact table is empty or missing. Run a backfill first."


@dataclass(frozen=True)
class CatchupPlan:
    """The `days` to load, and any earlier missing date range outside the source's retention window."""

    days: list[date]
    unfilled_from: date | None = None
    unfilled_to: date | None = None


def yesterday(today: date) -> date:
    return today - timedelta(days=1)


def available_days(today: date, window_days: int = CATCHUP_WINDOW_DAYS) -> list[date]:
    """Return the days available from the source as of `today`, oldest first."""
    return [today - timedelta(days=days_ago) for days_ago in range(window_days, 0, -1)]


def year_range(first_year: int, last_year: int) -> list[int]:
    """Return the inclusive range of years to backfill."""
    if first_year > last_year:
        raise ValueError(
            f"The first year, {first_year}, is after the last, {last_year}."
        )
    return list(range(first_year, last_year + 1))


def plan_catchup(
    facts: DataFrame, today: date, window_days: int = CATCHUP_WINDOW_DAYS
) -> CatchupPlan:
    """Plan a run that loads all available days on or after the fact table's latest date."""
    latest_date = facts.agg(F.max("date")).first()[0]
    if latest_date is None:
        raise EmptyFactTableError(EMPTY_FACT_TABLE_MESSAGE)
    days = [day for day in available_days(today, window_days) if day >= latest_date]
    first_missing_date = latest_date + timedelta(days=1)
    if days and first_missing_date < days[0]:
        return CatchupPlan(days, first_missing_date, yesterday(days[0]))
    return CatchupPlan(days)


def find_stale_days(facts: DataFrame, deliveries: DataFrame) -> list[date]:
    """Return days in the table's date range that have a daily archive but no rows loaded since it landed."""
    min_date, max_date = facts.agg(F.min("date"), F.max("date")).first()
    loaded_df = facts.groupBy("date").agg(
        F.max("execution_date_time").alias("loaded_at")
    )
    landed_df = deliveries.groupBy(day_of_period(F.col("period")).alias("date")).agg(
        F.max("landed_at").alias("landed_at")
    )
    is_stale = F.col("loaded_at").isNull() | (F.col("landed_at") > F.col("loaded_at"))
    stale_df = (
        landed_df.filter(F.col("date").between(min_date, max_date))
        .join(loaded_df, "date", "left")
        .filter(is_stale)
    )
    return sorted(stale_df.agg(F.collect_set("date")).first()[0])


def catchup_calendar(
    facts: DataFrame,
    first_run_day: date,
    last_run_day: date,
    window_days: int = CATCHUP_WINDOW_DAYS,
) -> DataFrame:
    """Return the dates `plan_catchup` would load on each `run_day` in a range, assuming the table is unchanged.

    `branch` is "gap" once the table is a full window behind, and "catchup" otherwise.
    """
    if facts.isEmpty():
        raise EmptyFactTableError(EMPTY_FACT_TABLE_MESSAGE)
    oldest_available = F.date_sub("run_day", window_days)
    days_to_load = date_sequence(
        F.greatest("latest", oldest_available), F.date_sub("run_day", 1)
    )
    return (
        facts.agg(F.max("date").alias("latest"))
        .withColumn(
            "run_day",
            F.explode(date_sequence(F.lit(first_run_day), F.lit(last_run_day))),
        )
        .withColumn("date", F.explode(days_to_load))
        .select(
            "run_day",
            "date",
            F.when(F.col("latest") > oldest_available, "catchup")
            .otherwise("gap")
            .alias("branch"),
            DAILY.file_name(period_of_day(F.col("date"))).alias("file_name"),
        )
    )


def missing_archives(landing: Landing, periods: Sequence[str]) -> DataFrame:
    """Return the `periods` with no archive for each sector that has ever delivered. Reads only file names."""
    expected = F.array(*(F.lit(period) for period in periods))
    delivered = F.collect_set(
        F.when(F.col("period").isin(list(periods)), F.col("period"))
    )
    return (
        landing.archives()
        .groupBy("feed", sector_of(F.col("path")).alias("sector"))
        .agg(F.array_except(expected, delivered).alias("missing"))
        .select("feed", "sector", F.explode("missing").alias("period"))
        .withColumn(
            "expected_path", landing.feed.path(F.col("sector"), F.col("period"))
        )
    )
