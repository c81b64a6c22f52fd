"""Station descriptions over time.

Snapshots of the same station and day are duplicates. After deduplication, a station has at most
one row per day, which bounds the size of every window partition in this module.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricefeed.functions.places import is_valid_location, to_cartesian

VERSIONED_COLUMNS = ("latitude", "longitude", "cp", "pop", "services")


def latest_snapshots(snapshots_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return `columns` from each station's most recent snapshot, including null values."""
    latest = F.max_by(F.struct(*columns), "file_date").alias("latest")
    return (
        snapshots_df.groupBy("station_id").agg(latest).select("station_id", "latest.*")
    )


def located_stations(snapshots_df: DataFrame) -> DataFrame:
    """Return the `site` of each station whose latest snapshot has valid coordinates, with no fallback to older ones."""
    coordinates = F.col("latitude"), F.col("longitude")
    return (
        latest_snapshots(snapshots_df, ["latitude", "longitude"])
        .filter(is_valid_location(*coordinates))
        .select("station_id", to_cartesian(*coordinates).alias("site"))
    )


def build_scd2_history(snapshots_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Build each station's SCD Type 2 history, with a new row whenever `columns` change. `valid_to` is exclusive."""
    station_window = Window.partitionBy("station_id").orderBy("file_date")
    tracked_values = F.struct(*columns)
    return (
        snapshots_df.select("station_id", "file_date", *columns)
        .distinct()
        .withColumn(
            "is_new",
            ~tracked_values.eqNullSafe(F.lag(tracked_values).over(station_window)),
        )
        .filter("is_new")
        .select(
            "station_id",
            F.row_number().over(station_window).alias("version"),
            F.col("file_date").alias("valid_from"),
            F.lead("file_date").over(station_window).alias("valid_to"),
            *columns,
        )
    )


def station_versions(snapshots_df: DataFrame) -> DataFrame:
    """Build the SCD Type 2 station table. Reordered or duplicate services do not create a new version."""
    services = F.coalesce(
        F.sort_array(F.array_distinct(F.array_compact("services"))), F.array()
    )
    return build_scd2_history(
        snapshots_df.withColumn("services", services), VERSIONED_COLUMNS
    )
