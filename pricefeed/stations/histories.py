"""Price history analytics per station.

Functions that process quotes in time order take raw observations, so they can detect skewed stations
from a single column before any text is parsed. The others take validated, typed observations.
"""

from datetime import date
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricefeed.functions.times import microseconds_between, truncate_to_month
from pricefeed.operators.means import DAY_KEY
from pricefeed.operators.observations import SERIES_KEY, accepted_observations, quotes
from pricefeed.operators.quantiles import count_values, medians, percentiles
from pricefeed.operators.sequences import collapse_runs, with_previous
from pricefeed.operators.sizing import (
    GROUP_LIMIT,
    apply_by_group_size,
    prepare_lookup_table,
)
from pricefeed.workspace import (
    materialize,
    materialize_with_metric,
    repartition_by_row_count,
)

MIN_GAP_DAYS = 14

# Iglewicz and Hoaglin's modified z-score, with a minimum spread for days with near-identical prices.
Z_SCORE_FACTOR = Decimal("0.6745")
OUTLIER_THRESHOLD = Decimal("3.5")
MIN_SPREAD = Decimal("0.05")
MIN_QUOTES = 5


def quotes_with_previous(raw: DataFrame, group_limit: int = GROUP_LIMIT) -> DataFrame:
    """Return each quote with the `previous` quote for the same station and fuel."""

    def add_previous(df: DataFrame, small_groups: bool) -> DataFrame:
        observations = (
            repartition_by_row_count(accepted_observations(df), SERIES_KEY, raw.count())
            if small_groups
            else accepted_observations(df)
        )
        return with_previous(
            quotes(observations, small_groups),
            SERIES_KEY,
            "updated_at",
            ["price"],
            small_groups,
        )

    return apply_by_group_size(
        raw.dropna(subset="station_id"), "station_id", add_previous, group_limit
    )


def validity_intervals(raw: DataFrame, group_limit: int = GROUP_LIMIT) -> DataFrame:
    """Return one row per period of constant price, valid from its first quote until the next price change."""

    def collapse_price_runs(df: DataFrame, small_groups: bool) -> DataFrame:
        return collapse_runs(
            quotes(accepted_observations(df), small_groups),
            SERIES_KEY,
            ["updated_at"],
            "price",
            small_groups,
        )

    return apply_by_group_size(
        raw.dropna(subset="station_id"), "station_id", collapse_price_runs, group_limit
    ).select(
        *SERIES_KEY,
        F.col("first.updated_at").alias("valid_from"),
        F.col("next.updated_at").alias("valid_to"),
        F.col("price").cast("double"),
        F.col("length").alias("quotes"),
    )


def monthly_prices(raw: DataFrame) -> DataFrame:
    """Compute the open, high, low, close and time-weighted price per station, fuel and month.

    Each quote contributes the previous price, weighted by how long it was in effect during the month.
    The closing price is weighted by the remainder of the month.
    """
    month_start = F.col("month_start").cast("timestamp_ntz")
    month_end = F.add_months("month_start", 1).cast("timestamp_ntz")
    duration = microseconds_between(
        F.greatest("previous.updated_at", month_start), F.col("updated_at")
    )
    previous_duration = F.when(F.col("previous").isNotNull(), duration).otherwise(0)
    previous_price = F.coalesce(F.col("previous.price").cast("double"), F.lit(0.0))

    price = F.col("price").cast("double")
    close_price = F.max_by(price, "updated_at")
    close_duration = microseconds_between(F.max("updated_at"), month_end)
    weighted_price = (
        F.sum(previous_price * previous_duration) + close_price * close_duration
    ) / (F.sum(previous_duration) + close_duration)
    return (
        quotes_with_previous(raw)
        .withColumn("month_start", truncate_to_month(F.col("updated_at")))
        .groupBy(*SERIES_KEY, "month_start")
        .agg(
            F.count("*").alias("quotes"),
            F.min_by(price, "updated_at").alias("open_price"),
            F.max(price).alias("high_price"),
            F.min(price).alias("low_price"),
            close_price.alias("close_price"),
            weighted_price.alias("time_weighted_price"),
        )
    )


def change_profile(raw: DataFrame) -> DataFrame:
    """Count rises, falls and unchanged prices per fuel, weekday (1 is Monday) and hour, with median change sizes."""
    keys = ["fuel_type", "day_of_week", "hour_of_day"]
    change = F.col("price") - F.col("previous.price")
    comparisons = (
        quotes_with_previous(raw)
        .filter(F.col("previous").isNotNull())
        .withColumns(
            {
                "day_of_week": F.weekday("updated_at") + 1,
                "hour_of_day": F.hour("updated_at"),
                "direction": F.signum(change).cast("int"),
            }
        )
    )

    def get_for_direction(direction: int, column_name: str) -> Column:
        return F.max(F.when(F.col("direction") == direction, F.col(column_name)))

    return (
        medians(comparisons, [*keys, "direction"], F.abs(change), "size")
        .groupBy(*keys)
        .agg(
            F.coalesce(get_for_direction(1, "total"), F.lit(0)).alias("rises"),
            F.coalesce(get_for_direction(-1, "total"), F.lit(0)).alias("falls"),
            F.coalesce(get_for_direction(0, "total"), F.lit(0)).alias("unchanged"),
            get_for_direction(1, "size").cast("double").alias("median_rise"),
            get_for_direction(-1, "size").cast("double").alias("median_fall"),
        )
    )


def find_reporting_gaps(
    observations: DataFrame, end_date: date, min_gap_days: int = MIN_GAP_DAYS
) -> DataFrame:
    """Find gaps of at least `min_gap_days` without a report, between each station's first report and `end_date`."""
    next_report_date = F.lead("date").over(
        Window.partitionBy("station_id").orderBy("date")
    )
    return (
        observations.filter(
            F.col("station_id").isNotNull() & (F.col("date") <= end_date)
        )
        .select("station_id", "date")
        .distinct()
        .select(
            "station_id",
            F.date_add("date", 1).alias("silent_from"),
            F.coalesce(F.date_sub(next_report_date, 1), F.lit(end_date)).alias(
                "silent_to"
            ),
        )
        .withColumns(
            {
                "silent_days": F.datediff("silent_to", "silent_from") + 1,
                "ongoing": F.col("silent_to") == end_date,
            }
        )
        .filter(F.col("silent_days") >= min_gap_days)
    )


def monthly_churn(raw: DataFrame) -> DataFrame:
    """Count active, new, returning and churned stations per month of `file_date`.

    A station counts as churned in the first month it is absent. No text columns are read.
    """
    month = F.col("month_start")
    previous_active_month = F.lag(month).over(
        Window.partitionBy("station_id").orderBy(month)
    )
    counts = (
        raw.dropna(subset="station_id")
        .select(
            "station_id", truncate_to_month(F.col("file_date")).alias("month_start")
        )
        .distinct()
        .withColumn("before", previous_active_month)
        .groupBy(month)
        .agg(
            F.count("*").alias("active"),
            F.count_if(F.col("before").isNull()).alias("joined"),
            F.count_if(F.col("before") < F.add_months(month, -1)).alias("returned"),
        )
    )
    counts, last_month = materialize_with_metric(
        counts, F.max(month).cast("string"), "station-months"
    )
    previous_counts = counts.select(
        F.add_months(month, 1).alias("month_start"),
        F.col("active").alias("active_before"),
    )
    retained = F.col("active") - F.col("joined") - F.col("returned")
    return (
        counts.join(previous_counts.filter(month <= last_month), "month_start", "full")
        .fillna(0)
        .select(
            *counts.columns, (F.col("active_before") - retained).alias("dropped_out")
        )
    )


def find_outliers(observations: DataFrame) -> DataFrame:
    """Find quotes far from their fuel's daily median, measured in median absolute deviations (MAD)."""
    all_quotes = materialize(quotes(observations), "quotes")
    counts = count_values(all_quotes, DAY_KEY, F.col("price"))
    daily_medians = percentiles(counts, DAY_KEY, {"median_price": 0.5}).filter(
        F.col("total") >= MIN_QUOTES
    )
    abs_deviation = F.abs(F.col("value") - F.col("median_price"))
    daily_stats = medians(
        counts.join(daily_medians, list(DAY_KEY)),
        [*DAY_KEY, "median_price"],
        abs_deviation,
        "spread",
        F.col("weight"),
    )

    scaled_deviation = (F.col("price") - F.col("median_price")) * Z_SCORE_FACTOR
    spread = F.greatest("spread", F.lit(MIN_SPREAD))
    return (
        all_quotes.join(prepare_lookup_table(daily_stats), list(DAY_KEY))
        .filter(F.abs(scaled_deviation) > spread * OUTLIER_THRESHOLD)
        .select(
            *SERIES_KEY,
            "updated_at",
            F.col("price").cast("double"),
            F.col("median_price").cast("double"),
            (scaled_deviation.cast("double") / spread.cast("double")).alias("score"),
        )
    )
