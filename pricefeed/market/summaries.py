"""Summaries of all priced observations by day, month and year."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricefeed.functions.prices import PRICE_SUM_TYPE, compute_mean, multiply_by_count
from pricefeed.functions.times import truncate_to_month
from pricefeed.operators.means import DAY_KEY, daily_means, price_totals
from pricefeed.operators.observations import filter_priced
from pricefeed.operators.quantiles import count_values, percentiles

# Maps the feed's names for the six main fuels to export column names.
EXPORT_COLUMNS = {
    "Gazole": "gazole",
    "SP95": "sp95",
    "Éthanol": "ethanol",
    "GPL": "gpl",
    "E10": "e10",
    "SP98": "sp98",
}


def rollup_by_period(observations: DataFrame) -> DataFrame:
    """Compute count, distinct stations, mean, min and max by month, by year and overall, per fuel and across fuels.

    The six grouping sets run on data pre-aggregated by station, fuel and month rather than on every observation.
    """
    station_months = (
        filter_priced(observations)
        .groupBy(
            "station_id", "fuel_type", truncate_to_month(F.col("date")).alias("month")
        )
        .agg(
            F.count("*").alias("prices"),
            F.sum("price").alias("price_sum"),
            F.min("price").alias("lowest"),
            F.max("price").alias("highest"),
        )
        .withColumn("year", F.trunc("month", "year"))
    )
    grouping_sets = [
        [*period, *fuel]
        for period in (["month"], ["year"], [])
        for fuel in (["fuel_type"], [])
    ]
    grain = (
        F.when(F.col("month").isNotNull(), "month")
        .when(F.col("year").isNotNull(), "year")
        .otherwise("all")
    )
    measures = {
        "observations": F.sum("prices"),
        "stations": F.count_distinct("station_id"),
        "mean_price": compute_mean(F.sum("price_sum"), F.sum("prices")),
        "min_price": F.min("lowest").cast("double"),
        "max_price": F.max("highest").cast("double"),
    }
    return (
        station_months.groupingSets(grouping_sets, "month", "year", "fuel_type")
        .agg(*(measure.alias(name) for name, measure in measures.items()))
        .select(
            grain.alias("grain"),
            F.coalesce("month", "year").alias("period_start"),
            "fuel_type",
            *measures,
        )
    )


def moving_averages(observations: DataFrame) -> DataFrame:
    """Compute each fuel's daily mean, moving averages over 7 and 30 calendar days, and day-over-day ratio."""

    def rolling_mean(start_offset: int, end_offset: int) -> Column:
        fuel_window = Window.partitionBy("fuel_type").orderBy("day_number")
        return F.avg("mean_price").over(
            fuel_window.rangeBetween(start_offset, end_offset)
        )

    return (
        price_totals(filter_priced(observations))
        .withColumns(
            {
                "mean_price": compute_mean(F.col("price_sum"), F.col("prices")),
                "day_number": F.unix_date("date"),
            }
        )
        .select(
            *DAY_KEY,
            "mean_price",
            rolling_mean(-6, 0).alias("mean_7d"),
            rolling_mean(-29, 0).alias("mean_30d"),
            F.try_divide("mean_price", rolling_mean(-1, -1)).alias("day_ratio"),
        )
    )


def daily_dispersion(observations: DataFrame) -> DataFrame:
    """Compute exact percentiles, min, max and sample standard deviation per fuel and day."""
    counts = count_values(filter_priced(observations), DAY_KEY, F.col("price"))
    quantiles = {"min_price": 0, "p10": 0.1, "p50": 0.5, "p90": 0.9, "max_price": 1}
    return (
        percentiles(counts, DAY_KEY, quantiles)
        .join(variance_from_counts(counts), list(DAY_KEY))
        .select(
            *DAY_KEY,
            F.col("total").alias("observations"),
            *(F.col(name).cast("double") for name in quantiles),
            F.sqrt("variance").alias("stddev_price"),
        )
    )


def deviation_from_mean() -> Column:
    """Return `value - price_sum / prices`, using exact subtraction so that identical prices deviate by exactly 0."""
    return compute_mean(
        multiply_by_count(F.col("value"), F.col("prices")) - F.col("price_sum"),
        F.col("prices"),
    )


def variance_from_counts(counts: DataFrame) -> DataFrame:
    """Compute totals and sample `variance` per fuel and day from price value counts."""
    totals = counts.groupBy(*DAY_KEY).agg(
        F.sum(multiply_by_count(F.col("value"), F.col("weight")))
        .cast(PRICE_SUM_TYPE)
        .alias("price_sum"),
        F.sum("weight").alias("prices"),
    )
    deviation = F.col("deviation")
    return (
        counts.join(totals, list(DAY_KEY))
        .withColumn("deviation", deviation_from_mean())
        .groupBy(*totals.columns)
        .agg(
            F.try_divide(
                F.sum(F.col("weight") * deviation * deviation), F.col("prices") - 1
            ).alias("variance")
        )
    )


def pivot_means_by_fuel(
    observations: DataFrame, fuel_columns: Mapping[str, str] = EXPORT_COLUMNS
) -> DataFrame:
    """Pivot the published means to one row per day and one column per fuel in `fuel_columns`."""
    means = daily_means(
        filter_priced(observations).filter(F.col("fuel_type").isin(*fuel_columns))
    )
    pivot_columns = (
        F.max(F.when(F.col("fuel_type") == fuel, F.col("average_price"))).alias(column)
        for fuel, column in fuel_columns.items()
    )
    return means.groupBy("date").agg(*pivot_columns)
