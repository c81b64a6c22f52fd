"""Reliability metrics for published daily means: convergence as late data arrives, and single-station influence."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricefeed.functions.prices import (
    PRICE_SUM_TYPE,
    NANOS_PER_EURO,
    compute_mean,
    compute_rounded_mean,
)
from pricefeed.operators.means import DAY_KEY, mean_where, price_totals
from pricefeed.operators.observations import filter_priced
from pricefeed.operators.sizing import prepare_lookup_table
from pricefeed.workspace import materialize

WAITS_IN_DAYS = (1, 2, 3, 7, 14, 29)


def convergence(
    observations: DataFrame, wait_days: Sequence[int] = WAITS_IN_DAYS
) -> DataFrame:
    """Compute the share of prices received and compare provisional to final means, per fuel and wait period.

    A day is `unsettled` if its published mean would still change, or if no price had arrived yet.
    """
    delay = F.datediff(F.col("received_at").cast("date"), "date")
    is_received = F.col("delay") <= F.col("wait_days")
    return (
        price_totals(
            filter_priced(observations).withColumn("delay", delay), [*DAY_KEY, "delay"]
        )
        .withColumn("wait_days", F.explode(F.lit(list(wait_days))))
        .groupBy(*DAY_KEY, "wait_days")
        .agg(
            F.sum(F.when(is_received, F.col("prices")).otherwise(0)).alias("received"),
            F.sum("prices").alias("all_prices"),
            mean_where(is_received).alias("early"),
            compute_rounded_mean(F.sum("price_sum"), F.sum("prices")).alias("final"),
        )
        .groupBy("fuel_type", "wait_days")
        .agg(
            (F.sum("received") / F.sum("all_prices")).alias("received_share"),
            F.count("*").alias("days"),
            F.count_if(~F.col("early").eqNullSafe(F.col("final"))).alias(
                "unsettled_days"
            ),
            F.max(F.abs(F.col("early") - F.col("final"))).alias("largest_revision"),
        )
    )


def most_influential_stations(observations: DataFrame) -> DataFrame:
    """Return the station with the largest leave-one-out effect on the mean, per fuel and day.

    Ties are broken by lowest station id. Days on which all prices come from one station are omitted.
    """
    station_totals = materialize(
        price_totals(filter_priced(observations), ["station_id", *DAY_KEY]),
        "station-days",
    )
    daily_totals = station_totals.groupBy(*DAY_KEY).agg(
        F.sum("price_sum").alias("day_sum"), F.sum("prices").alias("day_prices")
    )
    station_sum = F.col("price_sum")
    day_sum = F.col("day_sum").cast(PRICE_SUM_TYPE)
    station_count = F.col("prices")
    day_count = F.col("day_prices")

    # Use an integer numerator so that stations with equal influence tie exactly.
    station_nanos, day_nanos = (
        (total * NANOS_PER_EURO).cast("decimal(38,0)")
        for total in (station_sum, day_sum)
    )
    influence = compute_mean(
        F.abs(station_nanos * day_count - day_nanos * station_count),
        day_count - station_count,
    )
    influence_window = Window.partitionBy(*DAY_KEY).orderBy(
        F.desc("pull"), "station_id"
    )
    return (
        station_totals.filter(F.col("station_id").isNotNull())
        .join(prepare_lookup_table(daily_totals), list(DAY_KEY))
        .filter(station_count < day_count)
        .withColumn("pull", influence)
        .withColumn("place", F.row_number().over(influence_window))
        .filter(F.col("place") == 1)
        .select(
            *DAY_KEY,
            "station_id",
            station_count.alias("station_observations"),
            compute_mean(day_sum, day_count).alias("mean_price"),
            compute_mean(day_sum - station_sum, day_count - station_count).alias(
                "mean_without_station"
            ),
        )
    )
