"""Price changes measured on matched stations, so results are not biased by which stations report."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricefeed.functions.prices import compute_mean
from pricefeed.functions.times import truncate_to_month, truncate_to_week
from pricefeed.operators.observations import SERIES_KEY, last_quotes, quotes
from pricefeed.operators.quantiles import count_values, medians, rank_values
from pricefeed.operators.sizing import prepare_lookup_table
from pricefeed.workspace import materialize

# A week-over-week price change beyond this factor is treated as a data error.
MAX_WEEKLY_RATIO = 2
MIN_PAIRS = 30
FUEL_PAIR = ["fuel_a", "fuel_b"]


def yearly_inflation(observations: DataFrame) -> DataFrame:
    """Compare each station's monthly mean quote year over year, and aggregate per fuel and month."""
    keys = ["fuel_type", "month_start"]
    month_number = F.year("month_start") * 12 + F.month("month_start")
    prev_year_window = (
        Window.partitionBy(*SERIES_KEY).orderBy(month_number).rangeBetween(-12, -12)
    )
    pairs = materialize(
        quotes(observations)
        .groupBy(*SERIES_KEY, truncate_to_month(F.col("date")).alias("month_start"))
        .agg(compute_mean(F.sum("price"), F.count("*")).alias("price"))
        .select(
            *keys, "price", F.max("price").over(prev_year_window).alias("price_before")
        )
        .filter(F.col("price_before").isNotNull()),
        "month-pairs",
    )
    means = pairs.groupBy(*keys).agg(
        F.count("*").alias("stations"),
        F.avg("price").alias("mean_price"),
        F.avg("price_before").alias("mean_price_year_before"),
    )
    ratios = medians(
        pairs, keys, F.col("price") / F.col("price_before"), "median_ratio"
    )
    return means.join(ratios.drop("total"), keys)


def chained_index(observations: DataFrame) -> DataFrame:
    """Compute a weekly index per fuel (base 100), chained by the geometric mean of per-station price ratios."""
    series_window = Window.partitionBy(*SERIES_KEY).orderBy("week_start")
    is_consecutive_week = (
        F.datediff("week_start", F.lag("week_start").over(series_window)) == 7
    )
    price = F.col("price")
    prev_price = F.col("before")
    is_plausible = (price <= prev_price * MAX_WEEKLY_RATIO) & (
        prev_price <= price * MAX_WEEKLY_RATIO
    )
    log_ratio = F.when(
        is_plausible, F.log(price.cast("double") / prev_price.cast("double"))
    )
    cumulative_window = Window.partitionBy("fuel_type").orderBy("week_start")
    return (
        last_quotes(
            observations.withColumn("week_start", truncate_to_week(F.col("date"))),
            per=["week_start"],
        )
        .withColumn(
            "before", F.when(is_consecutive_week, F.lag("price").over(series_window))
        )
        .groupBy("fuel_type", "week_start")
        .agg(
            F.count(log_ratio).alias("matched_stations"),
            F.coalesce(F.avg(log_ratio), F.lit(0.0)).alias("log_link"),
        )
        .withColumns(
            {
                "link": F.exp("log_link"),
                "price_index": 100 * F.exp(F.sum("log_link").over(cumulative_window)),
            }
        )
        .drop("log_link")
    )


def fuel_correlations(observations: DataFrame, min_pairs: int = MIN_PAIRS) -> DataFrame:
    """Compute the median price ratio and Spearman correlation per fuel pair, matching on station and day."""
    pairs = materialize(_count_price_pairs(observations, min_pairs), "price-pairs")
    weight = F.col("pairs")
    ratio = F.col("price_b").cast("double") / F.col("price_a").cast("double")

    unpivoted = pairs.unpivot(
        [*FUEL_PAIR, "pairs"], ["price_a", "price_b"], "side", "price"
    )
    side_key = [*FUEL_PAIR, "side"]
    ranks = rank_values(
        count_values(unpivoted, side_key, F.col("price"), weight), side_key
    )

    def get_centred_ranks(side: str) -> DataFrame:
        """Return the average rank of each price on one side of the pair, minus the overall mean rank."""
        rank = F.col("below") + (F.col("weight") - F.col("total")) / 2
        return ranks.filter(F.col("side") == f"price_{side}").select(
            *FUEL_PAIR,
            F.col("value").alias(f"price_{side}"),
            rank.alias(f"rank_{side}"),
        )

    def sum_rank_products(left_side: str, right_side: str) -> Column:
        return F.sum(weight * F.col(f"rank_{left_side}") * F.col(f"rank_{right_side}"))

    correlations = (
        pairs.join(get_centred_ranks("a"), [*FUEL_PAIR, "price_a"])
        .join(get_centred_ranks("b"), [*FUEL_PAIR, "price_b"])
        .groupBy(*FUEL_PAIR)
        .agg(
            F.try_divide(
                sum_rank_products("a", "b"),
                F.sqrt(sum_rank_products("a", "a") * sum_rank_products("b", "b")),
            ).alias("rank_correlation")
        )
    )
    ratios = medians(pairs, FUEL_PAIR, ratio, "median_ratio", weight).withColumnRenamed(
        "total", "pairs"
    )
    return ratios.filter(F.col("pairs") >= min_pairs).join(correlations, FUEL_PAIR)


def _count_price_pairs(observations: DataFrame, min_pairs: int) -> DataFrame:
    """Count station-days for each fuel pair and combination of closing prices.

    The self-join is keyed on station and day. Fuel types too rare to reach `min_pairs` are filtered out
    first, which leaves the result unchanged and prevents join fan-out from misspelled names.
    """
    join_keys = ["station_id", "date"]
    closing_prices = materialize(
        last_quotes(observations, per=["date"]).drop("updated_at"), "closing-prices"
    )
    frequent_fuels = (
        closing_prices.groupBy("fuel_type").count().filter(F.col("count") >= min_pairs)
    )
    closing_prices = closing_prices.join(
        prepare_lookup_table(frequent_fuels), "fuel_type", "left_semi"
    )
    left, right = (
        closing_prices.withColumnsRenamed(
            {"fuel_type": f"fuel_{side}", "price": f"price_{side}"}
        )
        for side in "ab"
    )
    return (
        left.join(right, join_keys)
        .filter(F.col("fuel_a") < F.col("fuel_b"))
        .groupBy(*FUEL_PAIR, "price_a", "price_b")
        .agg(F.count("*").alias("pairs"))
    )
