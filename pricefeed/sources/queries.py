"""Predefined extraction queries over the archives in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from pricefeed.sources import archives, flatten
from pricefeed.sources.landing import all_archives, daily_landing, yearly_landing
from pricefeed.workspace import materialize


def archive_members(
    spark: SparkSession, data_dir: str, table_path: str | None = None
) -> DataFrame:
    """Materialize the extracted members of every intact archive and list them with sizes and checksums."""
    chunks_df = archives.unpack_members(all_archives(spark, data_dir), ["feed"])
    return archives.list_members(materialize(chunks_df, "archive-members", table_path))


def extract_observations(
    spark: SparkSession, data_dir: str, table_path: str | None = None
) -> DataFrame:
    """Materialize the raw observations of both feeds as one table, with each row's source file and position."""
    return materialize(
        archives.raw_observations(all_archives(spark, data_dir)),
        "raw-observations",
        table_path,
    )


def extract_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract station descriptions and services from the yearly archives."""
    return archives.station_descriptions(yearly_landing(spark, data_dir).archives())


def flatten_price_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the daily archives into `price_updates` rows so that every report can run on a zipped feed."""
    return flatten.price_updates(daily_landing(spark, data_dir))


def flatten_station_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the daily archives into `station_snapshots` rows, one per station and day."""
    return flatten.station_snapshots(daily_landing(spark, data_dir))
