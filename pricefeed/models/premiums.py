"""Decompose a station's log price into the daily market level and a station-specific premium."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from pricefeed.models.linear import clamp
from pricefeed.operators.means import DAY_KEY
from pricefeed.operators.observations import SERIES_KEY, last_quotes
from pricefeed.operators.quantiles import medians
from pricefeed.operators.sizing import prepare_lookup_table
from pricefeed.workspace import materialize

# Deviations from the market beyond these limits are treated as data errors and are clamped or excluded.
MAX_PREMIUM = 0.25
MAX_RESIDUAL = 0.08


def station_days() -> WindowSpec:
    """Return a date-ordered window per station and fuel, for closing prices (at most one per calendar day)."""
    return Window.partitionBy(*SERIES_KEY).orderBy("date")


def closing_prices(observations: DataFrame) -> DataFrame:
    """Materialize the last `price` per station, fuel and day."""
    closes = last_quotes(observations, per=["date"])
    return materialize(
        closes.select(*SERIES_KEY, "date", F.col("price").cast("double")),
        "closing-prices",
    )


def closing_prices_and_ranges(all_quotes: DataFrame) -> DataFrame:
    """Aggregate quotes into the closing, `lowest` and `highest` price per station, fuel and day.

    Timestamps are unique within a series, so the last quote can be found without sorting.
    """
    price = F.col("price")
    daily_groups = all_quotes.withColumn("price", price.cast("double")).groupBy(
        *SERIES_KEY, "date"
    )
    closing_price = F.max_by(price, "updated_at").alias("price")
    return daily_groups.agg(
        closing_price, F.min(price).alias("lowest"), F.max(price).alias("highest")
    )


def with_recent_medians(
    closes: DataFrame, value: Column, lengths: Mapping[str, int]
) -> DataFrame:
    """Add trailing medians of `value`, which are null on a series' first day.

    `lengths` maps each output column to its window size in previous reporting days.
    """

    def sorted_array_median(array_col: str) -> Column:
        size = F.size(array_col)
        return (
            F.get(array_col, F.shiftright(size - 1, 1))
            + F.get(array_col, F.shiftright(size, 1))
        ) / 2

    sorted_arrays = {
        name: F.sort_array(
            F.collect_list(value).over(station_days().rowsBetween(-days, -1))
        )
        for name, days in lengths.items()
    }
    return closes.withColumns(sorted_arrays).withColumns(
        {name: sorted_array_median(name) for name in lengths}
    )


def market_levels(closes: DataFrame) -> DataFrame:
    """Estimate the `market` level per fuel and day from closing prices up to and including that day.

    The daily median is biased upward when expensive stations report. This composition bias is corrected
    using the reporting stations' mean deviation from their own historical premium over the median.
    """
    daily_medians = prepare_lookup_table(
        medians(closes, DAY_KEY, F.log("price"), "middle").drop("total"),
        "daily-medians",
    )
    premium = F.log("price") - F.col("middle")
    historical_premium = F.avg(clamp(premium, MAX_PREMIUM)).over(
        station_days().rowsBetween(Window.unboundedPreceding, -1)
    )
    valid_residual = F.when(F.abs("surprise") <= MAX_RESIDUAL, F.col("surprise"))
    return (
        closes.join(daily_medians, list(DAY_KEY))
        .withColumn("surprise", premium - historical_premium)
        .groupBy(*DAY_KEY, "middle")
        .agg(
            (F.col("middle") + F.coalesce(F.avg(valid_residual), F.lit(0.0))).alias(
                "market"
            )
        )
        .drop("middle")
    )
