"""Predefined data quality queries over a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricefeed.operators.observations import rejected
from pricefeed.quality import archives, deliveries, facts, observations, repairs
from pricefeed.sources.inputs import read_input, read_observations
from pricefeed.sources.landing import (
    all_archives,
    all_landed_files,
    daily_landing,
    yearly_landing,
)
from pricefeed.workspace import materialize


def archive_validation(
    spark: SparkSession, data_dir: str, table_path: str | None = None
) -> DataFrame:
    """Validate each landed file and materialize the report."""
    return materialize(
        archives.validate_files(all_landed_files(spark, data_dir)),
        "validation-report",
        table_path,
    )


def daily_run_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the strict daily load, reporting which days would load, their row counts, and which would fail."""
    return archives.dry_run_by_day(daily_landing(spark, data_dir).archives())


def attribute_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the attributes of price elements in each period, to detect schema drift early."""
    return archives.attribute_usage(all_archives(spark, data_dir))


def daily_vs_yearly_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the mean price per fuel and day between the daily and yearly archives."""
    daily = daily_landing(spark, data_dir)
    yearly = yearly_landing(spark, data_dir)
    return archives.compare_feeds(daily.archives(), yearly.archives())


def sector_punctuality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often each sector's daily archive is late for the morning run or missing."""
    return deliveries.delivery_timeliness(daily_landing(spark, data_dir).deliveries())


def morning_run_shortfall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the means published by the morning run, which exclude late sectors, with the final means."""
    return deliveries.late_archive_impact(daily_landing(spark, data_dir).deliveries())


def archive_volume_drops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find readable daily archives with less than half of their sector's typical volume."""
    return deliveries.find_volume_drops(daily_landing(spark, data_dir).deliveries())


def rejected_observations(
    spark: SparkSession, data_dir: str, table_path: str | None = None
) -> DataFrame:
    """Materialize every raw observation that a load would drop or fail on, with its rejection reason."""
    raw_df = read_input(spark, data_dir, "price_updates").drop("received_at")
    return materialize(rejected(raw_df), "rejected-observations", table_path)


def repaired_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rejected observations with an unambiguous repair as typed rows, listing the repaired attributes."""
    repaired_df = repairs.repaired(read_input(spark, data_dir, "price_updates"))
    price = F.col("price").cast("double")
    return repaired_df.select(
        "station_id", "fuel_type", "updated_at", price, "file_date", "repaired"
    )


def feed_quality_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in each day's feed that were valid, dropped, timestamped on another day or duplicated."""
    return observations.quality_by_day(read_input(spark, data_dir, "price_updates"))


def arrival_delay_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distribution of arrival delays in days, for sizing the lookback window of a catch-up run."""
    return observations.arrival_delays(read_observations(spark, data_dir))


def unit_scale_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the days on which unit conversion scales prices incorrectly, and the impact on the mean."""
    return observations.find_unit_errors(read_observations(spark, data_dir))


def fuel_label_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check fuel codes against names, and find spelling variants that split one fuel into several."""
    return observations.find_label_conflicts(
        read_input(spark, data_dir, "price_updates")
    )


def daily_mean_merged_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily means with each fuel's spelling variants merged under its most frequent name."""
    return repairs.means_by_normalized_name(read_observations(spark, data_dir))


def fact_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the date ranges missing from the fact table for each fuel."""
    return facts.find_date_gaps(read_input(spark, data_dir, "daily_prices"))
