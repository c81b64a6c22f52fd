"""Flatten daily archives into the two tables that the audits, reports and models read."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricefeed.operators.observations import RAW_COLUMNS
from pricefeed.sources.archives import raw_observations, station_descriptions
from pricefeed.sources.feeds import day_of_period
from pricefeed.sources.inputs import input_path
from pricefeed.sources.landing import Landing

STATION_ID_FORMAT = r"\A\d+\z"
DESCRIPTION_COLUMNS = (
    "latitude",
    "longitude",
    "cp",
    "pop",
    "adresse",
    "ville",
    "services",
)


def _station_id() -> Column:
    raw_id = F.col("station")
    return F.when(raw_id.rlike(STATION_ID_FORMAT), raw_id.try_cast("bigint")).alias(
        "station_id"
    )


def _file_date() -> Column:
    return day_of_period(F.col("period")).alias("file_date")


def price_updates(landing: Landing) -> DataFrame:
    """Return all observations from readable archives as raw strings. Non-numeric station ids become null."""
    observations = raw_observations(landing.deliveries(), ["period", "landed_at"])
    return observations.select(
        _station_id(),
        *RAW_COLUMNS,
        _file_date(),
        F.col("landed_at").alias("received_at")
    )


def station_snapshots(landing: Landing) -> DataFrame:
    """Deduplicate descriptions per station and day, keeping the last one in the most recently landed archive."""
    latest_description = F.max_by(
        F.struct(*DESCRIPTION_COLUMNS), F.struct("landed_at", "path", "ordinal")
    ).alias("last")
    return (
        station_descriptions(landing.deliveries(), ["period", "landed_at"])
        .groupBy(_station_id(), _file_date())
        .agg(latest_description)
        .filter(F.col("station_id").isNotNull())
        .select("station_id", "file_date", "last.*")
    )


def write_tables(landing: Landing, data_dir: str) -> None:
    """Write `price_updates` and `station_snapshots` to `data_dir`. Neither table may already exist."""
    price_updates(landing).write.parquet(input_path(data_dir, "price_updates"))
    station_snapshots(landing).write.parquet(input_path(data_dir, "station_snapshots"))
