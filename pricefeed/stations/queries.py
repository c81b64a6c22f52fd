"""Predefined station reports over a data directory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from pricefeed.sources.inputs import read_input, read_observations
from pricefeed.stations import areas, competition, descriptions, histories, leaders
from pricefeed.workspace import materialize

REPORT_DAY = date(2022, 6, 30)


def _read_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "station_snapshots")


def _read_price_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "price_updates")


def station_history(
    spark: SparkSession, data_dir: str, table_path: str | None = None
) -> DataFrame:
    """Materialize station snapshots as a versioned (SCD Type 2) table with validity dates."""
    return materialize(
        descriptions.station_versions(_read_snapshots(spark, data_dir)),
        "station-versions",
        table_path,
    )


def price_validity_intervals(
    spark: SparkSession, data_dir: str, table_path: str | None = None
) -> DataFrame:
    """Materialize each station's prices with validity intervals, for point-in-time lookups."""
    return materialize(
        histories.validity_intervals(_read_price_updates(spark, data_dir)),
        "price-history",
        table_path,
    )


def station_monthly_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each station's open, high, low, close and time-weighted price per fuel and month."""
    return histories.monthly_prices(_read_price_updates(spark, data_dir))


def price_change_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the frequency and size of price changes by weekday and hour."""
    return histories.change_profile(_read_price_updates(spark, data_dir))


def station_reporting_gaps(
    spark: SparkSession, data_dir: str, day: date = REPORT_DAY
) -> DataFrame:
    """Find station reporting gaps of two weeks or more, flagging those still ongoing on `day`."""
    return histories.find_reporting_gaps(read_observations(spark, data_dir), day)


def station_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new, returning and churned stations per month. Turnover changes the population that a mean covers."""
    return histories.monthly_churn(_read_price_updates(spark, data_dir))


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find quotes far from their fuel's daily median, such as typos and wrong units."""
    return histories.find_outliers(read_observations(spark, data_dir))


def area_daily_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily mean by postal area and road type, using each station's attributes as of that day."""
    return areas.area_means(
        read_observations(spark, data_dir), _read_snapshots(spark, data_dir)
    )


def cheapest_stations(
    spark: SparkSession, data_dir: str, day: date = REPORT_DAY
) -> DataFrame:
    """Return the three cheapest stations for each fuel in each postal area on `day`."""
    prices = areas.latest_prices_as_of(_read_price_updates(spark, data_dir), day)
    return areas.cheapest_by_area(prices, _read_snapshots(spark, data_dir))


def neighbour_price_comparison(
    spark: SparkSession, data_dir: str, day: date = REPORT_DAY
) -> DataFrame:
    """Compare each station's price on `day` with those of its competitors within 5 km."""
    prices = areas.latest_prices_as_of(_read_price_updates(spark, data_dir), day)
    return competition.compare_with_neighbours(prices, _read_snapshots(spark, data_dir))


def local_markets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group stations into local markets: connected components of the graph linking competitors within 5 km."""
    return competition.markets(_read_snapshots(spark, data_dir))


def price_leader_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank stations by how much their neighbours follow their price changes, directly or transitively."""
    return leaders.rank_price_leaders(
        _read_price_updates(spark, data_dir), _read_snapshots(spark, data_dir)
    )
