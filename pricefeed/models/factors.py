"""Decompose prices into station and week fixed effects, allowing for stations that report in different weeks."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricefeed.functions.times import truncate_to_week
from pricefeed.operators.observations import SERIES_KEY, accepted_observations, quotes
from pricefeed.operators.quantiles import medians
from pricefeed.operators.sizing import (
    BROADCAST_LIMIT,
    GROUP_LIMIT,
    broadcast_if_small,
    apply_by_group_size,
    total_bytes,
)
from pricefeed.workspace import (
    materialize,
    materialize_with_metric,
    partitioned_by,
    repartition_by_row_count,
)

NUM_ITERATIONS = 10
WEEK_KEY = ["fuel_type", "week"]


def _weekly_log_prices(raw: DataFrame, short: bool) -> DataFrame:
    observations = (
        repartition_by_row_count(accepted_observations(raw), SERIES_KEY, raw.count())
        if short
        else accepted_observations(raw)
    )
    weekly_quotes = quotes(observations, short).withColumn(
        "week", truncate_to_week(F.col("date"))
    )
    weekly_medians = medians(
        weekly_quotes,
        [*SERIES_KEY, "week"],
        F.col("price").cast("double"),
        "price",
        small=short,
    )
    return weekly_medians.select(*SERIES_KEY, "week", F.log("price").alias("value"))


def price_factors(
    raw: DataFrame,
    num_iterations: int = NUM_ITERATIONS,
    broadcast_limit: int = BROADCAST_LIMIT,
    group_limit: int = GROUP_LIMIT,
) -> DataFrame:
    """Fit log weekly median price = week effect + station effect by alternating least squares.

    A `price_factor` of 1.05 means about 5% above the market. The weekly prices, at most one row per station,
    fuel and week, are partitioned by station once and cached; each iteration then moves only the week effects.
    """
    weekly_prices = apply_by_group_size(
        raw.dropna(subset="station_id"), "station_id", _weekly_log_prices, group_limit
    )
    with partitioned_by(weekly_prices, SERIES_KEY) as cached_prices:
        initial_effects = cached_prices.groupBy(*WEEK_KEY).agg(
            F.avg("value").alias("week_effect")
        )
        week_effects, size_bytes = materialize_with_metric(
            initial_effects, total_bytes(initial_effects), "week-effects"
        )
        station_effect = F.avg(F.col("value") - F.col("week_effect"))

        def join_week_effects(effects: DataFrame) -> DataFrame:
            return cached_prices.join(
                broadcast_if_small(effects, size_bytes, broadcast_limit), WEEK_KEY
            )

        for _ in range(num_iterations - 1):
            week_effects = (
                join_week_effects(week_effects)
                .withColumn(
                    "station_effect",
                    station_effect.over(Window.partitionBy(*SERIES_KEY)),
                )
                .groupBy(*WEEK_KEY)
                .agg(
                    F.avg(F.col("value") - F.col("station_effect")).alias("week_effect")
                )
            )
        factors = (
            join_week_effects(week_effects)
            .groupBy(*SERIES_KEY)
            .agg(
                F.count("*").alias("weeks"), F.exp(station_effect).alias("price_factor")
            )
        )
        return materialize(factors, "price-factors")
