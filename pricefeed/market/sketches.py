"""Approximate statistics from fixed-size sketches, which are merged before the shuffle and so tolerate skew."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricefeed.functions.times import truncate_to_month
from pricefeed.operators.means import DAY_KEY
from pricefeed.operators.observations import filter_priced

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000

# The theta sketch keeps the 2^14 smallest hashes: exact up to 16,384 stations, and beyond that a standard
# error of 0.8% using 128 KiB. Unlike HyperLogLog, its estimate does not depend on row order.
STATION_SKETCH_BITS = 14


def monthly_quantiles(
    observations: DataFrame, accuracy: int = QUANTILE_ACCURACY
) -> DataFrame:
    """Estimate the 5th, 50th and 95th percentiles per fuel and month. Each estimate is an observed price."""
    quantiles = {"p05": 0.05, "p50": 0.5, "p95": 0.95}
    estimates = F.percentile_approx(
        F.col("price").cast("double"), list(quantiles.values()), accuracy
    )
    return (
        filter_priced(observations)
        .groupBy("fuel_type", truncate_to_month(F.col("date")).alias("month_start"))
        .agg(F.count("*").alias("observations"), estimates.alias("estimates"))
        .withColumns(
            {name: F.col("estimates")[index] for index, name in enumerate(quantiles)}
        )
        .drop("estimates")
    )


def daily_station_sketches(
    observations: DataFrame, lg_nom_entries: int = STATION_SKETCH_BITS
) -> DataFrame:
    """Build a theta `sketch` of the reporting stations per fuel and day, to be stored and merged later."""
    return (
        filter_priced(observations)
        .filter(F.col("station_id").isNotNull())
        .groupBy(*DAY_KEY)
        .agg(
            F.count("*").alias("observations"),
            F.theta_sketch_agg("station_id", lg_nom_entries).alias("sketch"),
        )
    )


def estimate_reporting_stations(
    sketches: DataFrame, lg_nom_entries: int = STATION_SKETCH_BITS
) -> DataFrame:
    """Estimate distinct stations per day and over a trailing 30-day window, using only the daily sketches."""
    trailing_window = (
        Window.partitionBy("fuel_type")
        .orderBy(F.unix_date("date"))
        .rangeBetween(-29, 0)
    )
    return sketches.select(
        *DAY_KEY,
        "observations",
        F.theta_sketch_estimate("sketch").alias("stations_1d"),
        F.theta_sketch_estimate(
            F.theta_union_agg("sketch", lg_nom_entries).over(trailing_window)
        ).alias("stations_30d"),
    )


def busiest_stations(raw_updates: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Return all stations with at least `min_share` of the rows per `file_date` month, and none below half that.

    A frequent-items sketch with m counters has an error below 3.5/m of the row count. It is sized for an error
    of a quarter of `min_share`, and the reporting threshold is three quarters of `min_share`.
    """
    threshold = 0.75 * min_share
    n_counters = int(14 / min_share) + 1
    top_k = int(2 / min_share) + 1
    top_stations = F.call_function(
        "approx_top_k", F.col("station_id"), F.lit(top_k), F.lit(n_counters)
    )
    return (
        raw_updates.filter(F.col("station_id").isNotNull())
        .groupBy(truncate_to_month(F.col("file_date")).alias("month_start"))
        .agg(F.count("*").alias("month_rows"), top_stations.alias("top"))
        .select(
            "month_start",
            "month_rows",
            F.inline("top").alias("station_id", "estimated_rows"),
        )
        .filter(F.col("estimated_rows") >= threshold * F.col("month_rows"))
        .select("month_start", "station_id", "month_rows", "estimated_rows")
    )
