"""Predefined market statistics queries over the price updates in a data directory."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from pricefeed.market import indexes, reliability, robust_means, sketches, summaries
from pricefeed.operators.observations import (
    QUOTE_LIFE_DAYS,
    accepted_observations,
    filter_by_date_range,
)
from pricefeed.sources.exports import export_by_year, read_export
from pricefeed.sources.inputs import read_input, read_observations
from pricefeed.workspace import materialize, create_scratch_folder


def period_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate prices by month, by year and overall, per fuel and across all fuels."""
    return summaries.rollup_by_period(read_observations(spark, data_dir))


def moving_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each fuel's daily mean, 7- and 30-day moving averages and day-over-day ratio."""
    return summaries.moving_averages(read_observations(spark, data_dir))


def daily_price_dispersion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact price percentiles, min, max and standard deviation per fuel and day."""
    return summaries.daily_dispersion(read_observations(spark, data_dir))


def daily_means_wide_export(
    spark: SparkSession, data_dir: str, export_dir: str | None = None
) -> DataFrame:
    """Export the daily means as CSV, pivoted by fuel and partitioned by year, and read them back."""
    export_dir = export_dir or create_scratch_folder(spark, "daily-means-export")
    pivoted_means = summaries.pivot_means_by_fuel(read_observations(spark, data_dir))
    return read_export(
        spark, export_by_year(pivoted_means, export_dir), pivoted_means.schema
    )


def station_weighted_daily_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a daily mean with equal station weights, and the plain mean, which frequent reporters dominate."""
    return robust_means.station_weighted_means(read_observations(spark, data_dir))


def in_force_daily_mean(
    spark: SparkSession,
    data_dir: str,
    start_date: date = date(2021, 1, 1),
    end_date: date = date(2022, 6, 30),
) -> DataFrame:
    """Compute the mean end-of-day price, forward-filling each station's latest price."""
    lookback_start = start_date - timedelta(days=QUOTE_LIFE_DAYS - 1)
    raw_updates = filter_by_date_range(
        read_input(spark, data_dir, "price_updates"), lookback_start, end_date
    )
    return robust_means.forward_filled_means(
        accepted_observations(raw_updates), start_date, end_date
    )


def clipped_daily_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a daily mean that is robust to data entry errors by removing outliers until none remain."""
    return robust_means.sigma_clipped_means(read_observations(spark, data_dir))


def daily_mean_convergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the daily means that late data would still change after 1 to 29 days, to help decide when to publish."""
    return reliability.convergence(read_observations(spark, data_dir))


def daily_mean_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each daily mean's most influential station and the mean without it, to help explain anomalies."""
    return reliability.most_influential_stations(read_observations(spark, data_dir))


def year_over_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute year-over-year inflation per fuel on matched stations, including across the price unit change."""
    return indexes.yearly_inflation(read_observations(spark, data_dir))


def chained_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a weekly chained price index per fuel that is not biased by which stations report."""
    return indexes.chained_index(read_observations(spark, data_dir))


def fuel_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the price correlation for each pair of fuels sold at the same stations."""
    return indexes.fuel_correlations(read_observations(spark, data_dir))


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate monthly price percentiles per fuel."""
    return sketches.monthly_quantiles(read_observations(spark, data_dir))


def approx_reporting_stations(
    spark: SparkSession, data_dir: str, table_path: str | None = None
) -> DataFrame:
    """Store a sketch per fuel and day, and use the sketches to estimate 1- and 30-day distinct station counts."""
    daily_sketches = sketches.daily_station_sketches(read_observations(spark, data_dir))
    return sketches.estimate_reporting_stations(
        materialize(daily_sketches, "station-sketches", table_path)
    )


def approx_busiest_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each month's heavy-hitter stations without keeping a count for every station."""
    return sketches.busiest_stations(read_input(spark, data_dir, "price_updates"))
