"""Compute the published mean price per fuel and day from mergeable partial aggregates.

The mean is taken over the updates timestamped on a day, not over the prices in effect: a station
that reports its price twice counts twice, and one that does not report is not counted.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricefeed.functions.prices import PRICE_SUM_TYPE, compute_rounded_mean

DAY_KEY = ("fuel_type", "date")
TOTALS_SCHEMA = f"fuel_type string, date date, price_sum {PRICE_SUM_TYPE}, prices bigint, observations bigint"


def observation_aggregates() -> list[Column]:
    """Return aggregate expressions for the price sum, price count and observation count (which includes "nan")."""
    return [
        F.sum("price").cast(PRICE_SUM_TYPE).alias("price_sum"),
        F.count("price").alias("prices"),
        F.count("*").alias("observations"),
    ]


def merge_aggregates() -> list[Column]:
    """Return aggregate expressions that merge the partial totals produced by `observation_aggregates`."""
    return [
        F.sum("price_sum").cast(PRICE_SUM_TYPE).alias("price_sum"),
        F.sum("prices").alias("prices"),
        F.sum("observations").alias("observations"),
    ]


def mean_where(condition: Column) -> Column:
    """Return an aggregate expression for the published mean over the partial totals matching `condition`."""
    return compute_rounded_mean(
        *(F.sum(F.when(condition, F.col(name))) for name in ("price_sum", "prices"))
    )


def price_totals(observations: DataFrame, keys: Sequence[str] = DAY_KEY) -> DataFrame:
    return observations.groupBy(*keys).agg(*observation_aggregates())


def merge_totals(totals: DataFrame, keys: Sequence[str] = DAY_KEY) -> DataFrame:
    return totals.groupBy(*keys).agg(*merge_aggregates())


def with_average(totals: DataFrame) -> DataFrame:
    """Add `average_price`, rounded half to even to three decimals, or null if there are no prices."""
    return totals.withColumn(
        "average_price", compute_rounded_mean(F.col("price_sum"), F.col("prices"))
    )


def daily_means(observations: DataFrame) -> DataFrame:
    """Compute daily means by event date, regardless of source file, as the backfill does."""
    return with_average(price_totals(observations)).select(
        *DAY_KEY, "average_price", "observations"
    )


def same_day_means(observations: DataFrame) -> DataFrame:
    """Compute daily means from observations whose event date matches their file date, as the daily job does."""
    return daily_means(observations.filter(F.col("date") == F.col("file_date")))
