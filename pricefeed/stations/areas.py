"""Prices by postal area."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricefeed.functions.places import postal_area, road_type
from pricefeed.operators.means import DAY_KEY, merge_totals, price_totals, with_average
from pricefeed.operators.observations import (
    QUOTE_LIFE_DAYS,
    accepted_observations,
    last_quotes,
    filter_priced,
    filter_by_date_range,
)
from pricefeed.stations.descriptions import latest_snapshots, build_scd2_history

UNKNOWN = "unknown"


def latest_prices_as_of(
    raw_df: DataFrame, day: date, lookback_days: int = QUOTE_LIFE_DAYS
) -> DataFrame:
    """Return the latest quote per station and fuel within the `lookback_days` ending on `day`."""
    return last_quotes(
        accepted_observations(
            filter_by_date_range(raw_df, day - timedelta(days=lookback_days - 1), day)
        )
    )


def area_means(observations_df: DataFrame, snapshots_df: DataFrame) -> DataFrame:
    """Compute the daily mean price by postal area and road type, using station attributes as of each day.

    Observations are pre-aggregated per station and day, and snapshots are reduced to changes of area
    or road type, so stations with many observations or snapshots do not inflate the join.
    """
    enriched_df = snapshots_df.withColumns(
        {"area": postal_area(F.col("cp")), "road": road_type(F.col("pop"))}
    )
    history_df = build_scd2_history(enriched_df, ["area", "road"]).withColumnRenamed(
        "station_id", "described_id"
    )
    as_of_condition = (
        (F.col("station_id") == F.col("described_id"))
        & (F.col("valid_from") <= F.col("date"))
        & (F.col("valid_to").isNull() | (F.col("date") < F.col("valid_to")))
    )
    joined_df = (
        price_totals(filter_priced(observations_df), ["station_id", *DAY_KEY])
        .join(history_df, as_of_condition, "left")
        .fillna(UNKNOWN, ["area", "road"])
    )
    keys = ["area", "road", *DAY_KEY]
    return with_average(merge_totals(joined_df, keys)).select(
        *keys, "observations", "average_price"
    )


def cheapest_by_area(
    prices_df: DataFrame, snapshots_df: DataFrame, top_n: int = 3
) -> DataFrame:
    """Return the `top_n` cheapest stations per postal area and fuel, breaking ties by lowest station id.

    Spark applies the rank limit before the shuffle, so even a large area shuffles few rows per task.
    """
    stations_df = latest_snapshots(snapshots_df, ["cp", "ville"]).withColumn(
        "area", postal_area(F.col("cp"))
    )
    price_window = Window.partitionBy("area", "fuel_type").orderBy(
        "price", "station_id"
    )
    return (
        prices_df.join(stations_df.filter(F.col("area").isNotNull()), "station_id")
        .withColumn("place", F.row_number().over(price_window))
        .filter(F.col("place") <= top_n)
        .select(
            "area",
            "fuel_type",
            "place",
            "station_id",
            "ville",
            F.col("price").cast("double"),
            "updated_at",
        )
    )
