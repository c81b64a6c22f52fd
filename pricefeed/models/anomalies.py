"""Detect anomalous quotes by modelling each station's expected daily price and ranking the residuals.

The expected price is the daily market level plus a premium, which is regressed on the station's own
recent premium, that of the other stations in its postal area, and its road type. A quote's score is
its absolute residual divided by a robust residual scale. A consistently expensive motorway station
therefore scores low, while a cheap station that suddenly charges the same price scores high.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricefeed.functions.places import postal_area, road_type
from pricefeed.functions.times import truncate_to_week
from pricefeed.models.linear import LinearModel, clamp
from pricefeed.models.premiums import (
    MAX_PREMIUM,
    MAX_RESIDUAL,
    closing_prices_and_ranges,
    market_levels,
    with_recent_medians,
)
from pricefeed.operators.means import DAY_KEY
from pricefeed.operators.observations import SERIES_KEY, quotes
from pricefeed.operators.quantiles import count_values, medians, rank_values
from pricefeed.operators.sizing import prepare_lookup_table
from pricefeed.stations.descriptions import latest_snapshots
from pricefeed.workspace import materialize, partitioned_by, store

FEATURES = (
    "own_premium",
    "area_premium",
    "newcomer_area_premium",
    "on_motorway",
    "newcomer_on_motorway",
)
REVIEW_THRESHOLD = 6.0
SCORE_DECIMALS = 3

# Residuals are quantized to this many steps per unit to keep their cardinality low.
RESIDUAL_QUANTIZATION_STEPS = 10_000

# Scales the median absolute residual to a standard deviation estimate, which is floored at 0.5%.
MAD_TO_STDDEV = 1.4826
MIN_RESIDUAL_SCALE = 0.005

# Area premiums are shrunk toward zero by adding this many pseudo-observations at the market level.
AREA_PRIOR_REPORTS = 5


def _smooth_market_levels(closes: DataFrame) -> DataFrame:
    """Return market levels, replacing outliers caused by a single bad price with the centred rolling median."""
    rolling_median = F.percentile("market", 0.5).over(
        Window.partitionBy("fuel_type").orderBy("date").rowsBetween(-3, 3)
    )
    smoothed = F.when(
        F.abs(F.col("market") - rolling_median) > MAX_RESIDUAL, rolling_median
    ).otherwise(F.col("market"))
    return prepare_lookup_table(
        market_levels(closes).withColumn("market", smoothed), "market-levels"
    )


def examples(all_quotes: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Build one row per station, fuel and day with its `premium` over the `market` and the model features."""
    locations = latest_snapshots(snapshots, ["cp", "pop"]).select(
        "station_id",
        postal_area(F.col("cp")).alias("area"),
        road_type(F.col("pop")).alias("road"),
    )
    premium = F.col("premium")
    valid_premium = F.when(F.abs(premium) <= MAX_PREMIUM, premium)
    week_window = Window.partitionBy(*SERIES_KEY, "week")
    # Most days have a single price, so extremes equal to the closing price are stored as null to save space.
    extreme_premiums = {
        f"{bound}_premium": F.when(
            F.col(bound) != F.col("price"), F.log(bound) - F.col("market")
        )
        for bound in ("lowest", "highest")
    }
    with partitioned_by(
        closing_prices_and_ranges(all_quotes), ["station_id"], ["fuel_type", "date"]
    ) as closes:
        daily_premiums = materialize(
            closes.join(_smooth_market_levels(closes), list(DAY_KEY))
            .withColumns(
                {
                    "premium": F.log("price") - F.col("market"),
                    "week": truncate_to_week(F.col("date")),
                    **extreme_premiums,
                }
            )
            .drop("price", "lowest", "highest")
            .transform(with_recent_medians, valid_premium, {"usual": 9})
            .withColumns(
                {
                    "own_sum": F.sum(valid_premium).over(week_window),
                    "own_reports": F.count(valid_premium).over(week_window),
                }
            )
            .join(locations, "station_id", "left")
            .fillna("unknown", ["area", "road"]),
            "premiums",
        )

    area_key = ["area", "fuel_type", "week"]
    area_totals = daily_premiums.groupBy(*area_key).agg(
        F.sum(valid_premium).alias("area_sum"),
        F.count(valid_premium).alias("area_reports"),
    )
    leave_one_out_sum = F.coalesce(
        F.col("area_sum") - F.coalesce("own_sum", F.lit(0.0)), F.lit(0.0)
    )
    area_premium = leave_one_out_sum / (
        F.col("area_reports") - F.col("own_reports") + AREA_PRIOR_REPORTS
    )
    is_newcomer = F.col("usual").isNull()
    on_motorway = F.col("road") == "motorway"
    return daily_premiums.join(prepare_lookup_table(area_totals), area_key).select(
        *SERIES_KEY,
        "date",
        "market",
        "premium",
        "lowest_premium",
        "highest_premium",
        is_newcomer.alias("is_newcomer"),
        F.coalesce("usual", F.lit(0.0)).alias("own_premium"),
        area_premium.alias("area_premium"),
        F.when(is_newcomer, area_premium).otherwise(0.0).alias("newcomer_area_premium"),
        on_motorway.alias("on_motorway"),
        (is_newcomer & on_motorway).alias("newcomer_on_motorway"),
    )


def score_quotes(
    observations: DataFrame,
    snapshots: DataFrame,
    model_dir: str,
    min_score: float = 0.0,
) -> DataFrame:
    """Return quotes scoring at least `min_score`, with their `expected_price` and `score`.

    Saves the model weights and residual scales. A day's largest residual belongs to its lowest or highest
    price, so only days on which one of these reaches `min_score` are joined back to their quotes.
    """
    spark = observations.sparkSession
    all_quotes = materialize(quotes(observations), "quotes")
    examples_df = examples(all_quotes, snapshots)
    inliers = examples_df.filter(F.abs("premium") <= MAX_PREMIUM)
    LinearModel.least_squares(inliers, FEATURES, F.col("premium")).save(
        spark, model_dir
    )
    expected_premium = clamp(LinearModel.load(spark, model_dir).score(), MAX_PREMIUM)

    def abs_residual(premium_col: str) -> Column:
        return F.abs(F.col(premium_col) - expected_premium)

    scale_key = ["fuel_type", "is_newcomer"]
    median_residuals = medians(
        examples_df,
        scale_key,
        F.floor(abs_residual("premium") * RESIDUAL_QUANTIZATION_STEPS + 0.5)
        / RESIDUAL_QUANTIZATION_STEPS,
        "miss",
    )
    residual_scale = F.greatest(
        F.col("miss") * MAD_TO_STDDEV, F.lit(MIN_RESIDUAL_SCALE)
    )
    residual_scales = store(
        median_residuals.select(*scale_key, residual_scale.alias("typical_miss")),
        f"{model_dir}/typical_misses",
    )

    max_abs_residual = F.greatest(
        *map(abs_residual, ("premium", "lowest_premium", "highest_premium"))
    )
    expected_log_prices = (
        examples_df.join(
            prepare_lookup_table(residual_scales, "typical-misses"), scale_key
        )
        .filter(
            max_abs_residual / F.col("typical_miss") >= min_score - 10**-SCORE_DECIMALS
        )
        .select(
            *SERIES_KEY,
            "date",
            (F.col("market") + expected_premium).alias("expected"),
            "typical_miss",
        )
    )
    scored_quotes = all_quotes.join(
        prepare_lookup_table(expected_log_prices, "expectations"), [*SERIES_KEY, "date"]
    ).select(
        *SERIES_KEY,
        "updated_at",
        F.col("price").cast("double"),
        F.round(F.exp("expected"), 4).alias("expected_price"),
        F.round(
            F.abs(F.log("price") - F.col("expected")) / F.col("typical_miss"),
            SCORE_DECIMALS,
        ).alias("score"),
    )
    return scored_quotes.filter(F.col("score") >= min_score)


def review_queue(
    scored_quotes: DataFrame, min_score: float = REVIEW_THRESHOLD
) -> DataFrame:
    """Return quotes scoring at least `min_score` with a per-fuel `review_rank` (1 is highest; ties share a rank)."""
    anomalies = materialize(
        scored_quotes.filter(F.col("score") >= min_score), "odd-quotes"
    )
    ranks = rank_values(
        count_values(anomalies, ["fuel_type"], -F.col("score")), ["fuel_type"]
    ).select(
        "fuel_type",
        (-F.col("value")).alias("score"),
        (F.col("below") + 1).alias("review_rank"),
    )
    return anomalies.join(ranks, ["fuel_type", "score"]).select(
        *scored_quotes.columns, "review_rank"
    )
