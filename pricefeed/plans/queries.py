"""Predefined work list queries for a data directory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from pricefeed.errors import EmptyFactTableError
from pricefeed.plans import worklists
from pricefeed.sources import files
from pricefeed.sources.feeds import day_period, year_period
from pricefeed.sources.inputs import input_path, read_input
from pricefeed.sources.landing import daily_landing, yearly_landing


def catchup_dates(
    spark: SparkSession,
    data_dir: str,
    first_run_day: date = date(2021, 12, 27),
    last_run_day: date = date(2022, 2, 5),
) -> DataFrame:
    """Return the dates and file names that the daily job would fetch for each possible restart day."""
    if not files.exists(spark, input_path(data_dir, "daily_prices")):
        raise EmptyFactTableError(worklists.EMPTY_FACT_TABLE_MESSAGE)
    return worklists.catchup_calendar(
        read_input(spark, data_dir, "daily_prices"), first_run_day, last_run_day
    )


def missing_archives(
    spark: SparkSession,
    data_dir: str,
    today: date = date(2022, 1, 20),
    first_year: int = 2019,
    last_year: int = 2022,
) -> DataFrame:
    """Return the expected daily and yearly archives that have not landed, by sector."""
    daily_periods = [day_period(day) for day in worklists.available_days(today)]
    yearly_periods = [
        year_period(year) for year in worklists.year_range(first_year, last_year)
    ]
    missing_daily_df = worklists.missing_archives(
        daily_landing(spark, data_dir), daily_periods
    )
    return missing_daily_df.unionByName(
        worklists.missing_archives(yearly_landing(spark, data_dir), yearly_periods)
    )
