"""Daily means that are more robust than the published mean to frequent reporters, missing updates and typos."""

import math
from bisect import bisect_left, bisect_right
from datetime import date
from itertools import accumulate

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricefeed.functions.prices import NANOS_PER_EURO, compute_mean
from pricefeed.functions.times import date_sequence
from pricefeed.operators.means import DAY_KEY, price_totals
from pricefeed.operators.observations import (
    QUOTE_LIFE_DAYS,
    SERIES_KEY,
    last_quotes,
    filter_priced,
)
from pricefeed.operators.quantiles import count_values
from pricefeed.operators.sizing import (
    GROUP_LIMIT,
    find_skewed_keys,
    prepare_lookup_table,
)
from pricefeed.workspace import materialize

CLIP_DEVIATIONS = 3


def station_weighted_means(observations: DataFrame) -> DataFrame:
    """Compute the mean with equal station weights and the mean of all updates, per fuel and day."""
    station_observations = filter_priced(observations).where(
        F.col("station_id").isNotNull()
    )
    return (
        price_totals(station_observations, ["station_id", *DAY_KEY])
        .groupBy(*DAY_KEY)
        .agg(
            F.count("*").alias("stations"),
            compute_mean(F.sum("price_sum"), F.sum("prices")).alias("update_mean"),
            F.avg(compute_mean(F.col("price_sum"), F.col("prices"))).alias(
                "station_mean"
            ),
            (F.max("prices") / F.sum("prices")).alias("top_station_share"),
        )
    )


def forward_filled_means(
    observations: DataFrame,
    start_date: date,
    end_date: date,
    ttl_days: int = QUOTE_LIFE_DAYS,
) -> DataFrame:
    """Compute the mean end-of-day price, forward-filling each quote until the next one, for at most `ttl_days`.

    To avoid exploding each quote into one row per day, its price is added to a running total when it
    takes effect and subtracted when it expires.
    """
    next_quote_day = F.lead("date").over(
        Window.partitionBy(*SERIES_KEY).orderBy("date")
    )
    boundary_events = F.array(
        F.struct(F.col("date"), F.lit(1).alias("sign")),
        F.struct(F.col("lapses").alias("date"), F.lit(-1).alias("sign")),
    )
    daily_deltas = (
        last_quotes(observations, per=["date"])
        .withColumn("lapses", F.least(next_quote_day, F.date_add("date", ttl_days)))
        .select("fuel_type", "price", F.inline(boundary_events))
        .groupBy(*DAY_KEY)
        .agg(
            F.sum(
                F.when(F.col("sign") > 0, F.col("price")).otherwise(-F.col("price"))
            ).alias("price_change"),
            F.sum("sign").alias("station_change"),
            F.count_if(F.col("sign") > 0).alias("updates"),
        )
        .withColumnRenamed("date", "since")
    )

    cumulative_window = Window.partitionBy("fuel_type").orderBy("since")
    running_totals = daily_deltas.withColumns(
        {
            "price_sum": F.sum("price_change").over(cumulative_window),
            "stations": F.sum("station_change").over(cumulative_window),
            "until": F.date_sub(F.lead("since").over(cumulative_window), 1),
        }
    )
    dates = date_sequence(
        F.greatest("since", F.lit(start_date)), F.least("until", F.lit(end_date))
    )
    return (
        running_totals.where(F.col("stations") > 0)
        .withColumn("date", F.explode(dates))
        .select(
            *DAY_KEY,
            "stations",
            F.when(F.col("date") == F.col("since"), F.col("updates"))
            .otherwise(0)
            .alias("updated_stations"),
            compute_mean(F.col("price_sum"), F.col("stations")).alias("mean_price"),
        )
    )


def sigma_clipped_means(
    observations: DataFrame, group_limit: int = GROUP_LIMIT
) -> DataFrame:
    """Compute the mean per fuel and day, dropping prices beyond three standard deviations until convergence.

    Prices are first aggregated into value counts. A day with at most `group_limit` distinct prices is
    clipped in a single task. Skewed days are clipped with one distributed pass per iteration. Both paths
    apply the same rule using exact integer arithmetic.
    """
    counts = count_values(filter_priced(observations), DAY_KEY, F.col("price"))
    skewed_keys = find_skewed_keys(counts, DAY_KEY, group_limit)
    if skewed_keys.isEmpty():
        return _clip_with_udf(counts)
    regular_counts, skewed_counts = (
        counts.join(skewed_keys, list(DAY_KEY), how)
        for how in ("left_anti", "left_semi")
    )
    return _clip_with_udf(regular_counts).unionByName(_clip_iteratively(skewed_counts))


def _integer_price() -> Column:
    return (F.col("value") * NANOS_PER_EURO).cast("bigint")


def _clip_bounds(
    count: int, total: int, sum_squares: int, min_price: int, max_price: int
) -> tuple[int, int]:
    """Return the inclusive integer bounds for one clipping iteration, given the price summary statistics."""
    scaled_variance = count * (count * sum_squares - total * total)
    scaled_margin = math.isqrt(
        CLIP_DEVIATIONS**2 * scaled_variance // max(count - 1, 1)
    )
    return max(min_price, -((scaled_margin - total) // count)), min(
        max_price, (total + scaled_margin) // count
    )


def _clip_sorted(prices: list[int], weights: list[int]) -> tuple[int, int, int, float]:
    """Sigma-clip ascending integer prices and return (retained count, discarded count, iterations, mean)."""
    prefix_sums = [
        list(
            accumulate(
                (weight * price**power for price, weight in zip(prices, weights)),
                initial=0,
            )
        )
        for power in range(3)
    ]
    start, stop, iterations = 0, len(prices), 0
    while True:
        count, total, sum_squares = (sums[stop] - sums[start] for sums in prefix_sums)
        low, high = _clip_bounds(
            count, total, sum_squares, prices[start], prices[stop - 1]
        )
        if (low, high) == (prices[start], prices[stop - 1]):
            return (
                count,
                sum(weights) - count,
                iterations,
                total / (count * NANOS_PER_EURO),
            )
        start, stop, iterations = (
            bisect_left(prices, low),
            bisect_right(prices, high),
            iterations + 1,
        )


def _clip_with_udf(counts: DataFrame) -> DataFrame:
    @F.pandas_udf("kept bigint, discarded bigint, rounds int, mean_price double")
    def clip_udf(prices: pd.Series, weights: pd.Series) -> pd.DataFrame:
        results = [
            _clip_sorted(group[0].tolist(), group[1].tolist())
            for group in zip(prices, weights)
        ]
        return pd.DataFrame(
            results, columns=["kept", "discarded", "rounds", "mean_price"]
        )

    entry = F.struct(_integer_price().alias("price"), "weight")
    return (
        counts.groupBy(*DAY_KEY)
        .agg(F.sort_array(F.collect_list(entry)).alias("entries"))
        .withColumn("clipped", clip_udf("entries.price", "entries.weight"))
        .select(*DAY_KEY, "clipped.*")
    )


def _daily_clip_bounds(retained_prices: DataFrame) -> DataFrame:
    """Return each day's `count`, `total`, clip bounds (`low`, `high`) and whether any price is out of bounds."""

    @F.pandas_udf("low bigint, high bigint")
    def clip_bounds_udf(stats: pd.DataFrame) -> pd.DataFrame:
        bounds = []
        for row in stats.itertuples(index=False):
            (
                count,
                total,
                min_price,
                max_price,
                euro_squares,
                cross_products,
                nano_squares,
            ) = map(int, row)
            sum_squares = (
                euro_squares * NANOS_PER_EURO + 2 * cross_products
            ) * NANOS_PER_EURO + nano_squares
            bounds.append(_clip_bounds(count, total, sum_squares, min_price, max_price))
        return pd.DataFrame(bounds, columns=["low", "high"])

    def weighted_sum(value: Column) -> Column:
        return F.sum(
            value.cast("decimal(19,0)") * F.col("weight").cast("decimal(18,0)")
        )

    # The sum of squares could overflow the widest decimal type, so split prices into whole euros and remaining nanos.
    euros = F.call_function("div", F.col("price"), F.lit(NANOS_PER_EURO))
    nanos = F.col("price") % NANOS_PER_EURO
    aggregations = {
        "count": F.sum("weight"),
        "total": weighted_sum(F.col("price")),
        "lowest": F.min("price"),
        "highest": F.max("price"),
        "large": weighted_sum(euros * euros),
        "mixed": weighted_sum(euros * nanos),
        "small": weighted_sum(nanos * nanos),
    }
    daily_stats = retained_prices.groupBy(*DAY_KEY).agg(
        *(value.alias(name) for name, value in aggregations.items())
    )
    has_outliers = (F.col("range.low") > F.col("lowest")) | (
        F.col("range.high") < F.col("highest")
    )
    with_bounds = daily_stats.withColumn(
        "range", clip_bounds_udf(F.struct(*aggregations))
    )
    return with_bounds.select(
        *DAY_KEY, "count", "total", "range.*", has_outliers.alias("loses_prices")
    )


def _clip_iteratively(counts: DataFrame) -> DataFrame:
    retained_prices = counts.select(
        *DAY_KEY, _integer_price().alias("price"), "weight", F.lit(0).alias("rounds")
    )
    while (
        not (
            bounds := prepare_lookup_table(
                _daily_clip_bounds(retained_prices), "kept-ranges"
            )
        )
        .where("loses_prices")
        .isEmpty()
    ):
        retained_prices = materialize(
            retained_prices.join(bounds, list(DAY_KEY))
            .where(F.col("price").between(F.col("low"), F.col("high")))
            .withColumn("rounds", F.col("rounds") + F.col("loses_prices").cast("int"))
            .select(retained_prices.columns)
        )
    group_sizes = counts.groupBy(*DAY_KEY).agg(F.sum("weight").alias("size"))
    iterations = retained_prices.groupBy(*DAY_KEY).agg(F.max("rounds").alias("rounds"))
    return (
        group_sizes.join(iterations, list(DAY_KEY))
        .join(bounds, list(DAY_KEY))
        .select(
            *DAY_KEY,
            F.col("count").alias("kept"),
            (F.col("size") - F.col("count")).alias("discarded"),
            "rounds",
            (compute_mean(F.col("total"), F.col("count")) / NANOS_PER_EURO).alias(
                "mean_price"
            ),
        )
    )
