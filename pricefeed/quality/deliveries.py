"""Timeliness and completeness checks for sector deliveries, and the impact of late data on mean prices.

The daily job cannot detect late or partial deliveries: one archive marks a day as landed, and an archive
with missing observations is still well formed. Functions take the daily feed's `Landing.deliveries`.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricefeed.functions.prices import compute_rounded_mean
from pricefeed.functions.times import interval_literal, microseconds_between
from pricefeed.operators.means import DAY_KEY, mean_where
from pricefeed.operators.tallies import tally_archives
from pricefeed.sources.archives import scan_archives
from pricefeed.sources.feeds import DAILY, day_of_period, sector_of
from pricefeed.sources.unzip import EMPTY

# The daily job runs this long after the start of the day it loads, i.e. at 06:00 the next day.
DUE_AFTER = timedelta(hours=30)
MICROSECONDS_PER_HOUR = 3600e6

BASELINE_ARCHIVE_COUNT = 7
MIN_VOLUME_RATIO = 0.5


def _hours_late(due_after: timedelta) -> Column:
    due_at = day_of_period(F.col("period")).cast("timestamp_ntz") + interval_literal(
        due_after
    )
    return microseconds_between(due_at, F.col("landed_at")) / MICROSECONDS_PER_HOUR


def delivery_timeliness(
    deliveries: DataFrame, due_after: timedelta = DUE_AFTER
) -> DataFrame:
    """Report each sector's total and late archives, skipped days and maximum delay, without opening any files.

    A sector is expected to deliver every day from its first through the latest day delivered by any sector.
    """
    day = day_of_period(F.col("period"))
    hours_late = _hours_late(due_after)
    last_day = F.lit(deliveries.agg(F.max(day)).first()[0])
    return deliveries.groupBy(sector_of(F.col("path")).alias("sector")).agg(
        F.count("*").alias("archives"),
        F.count_if(hours_late > 0).alias("late_archives"),
        (F.datediff(last_day, F.min(day)) + 1 - F.count("*")).alias("skipped_days"),
        F.max(F.when(hours_late > 0, hours_late)).alias("most_hours_late"),
    )


def late_archive_impact(
    deliveries: DataFrame, due_after: timedelta = DUE_AFTER
) -> DataFrame:
    """Compare the mean price at the scheduled run with the final mean, for each fuel and day with late archives."""
    is_late = F.col("is_late")
    late_flags = deliveries.select(
        F.col("path").alias("archive"), (_hours_late(due_after) > 0).alias("is_late")
    )
    return (
        tally_archives(deliveries, DAILY)
        .filter(F.col("date").isNotNull())
        .join(late_flags, "archive")
        .groupBy(*DAY_KEY)
        .agg(
            F.count("*").alias("archives"),
            F.count_if(is_late).alias("late_archives"),
            mean_where(~is_late).alias("morning_price"),
            compute_rounded_mean(F.sum("price_sum"), F.sum("prices")).alias(
                "final_price"
            ),
        )
        .filter(F.col("late_archives") > 0)
    )


def find_volume_drops(
    deliveries: DataFrame, min_volume_ratio: float = MIN_VOLUME_RATIO
) -> DataFrame:
    """Return readable archives whose observation count is below `min_volume_ratio` times their sector's baseline.

    The baseline is the median of the sector's previous seven readable archives. A sector has at most one per day.
    """
    window = (
        Window.partitionBy(sector_of(F.col("path")))
        .orderBy("period")
        .rowsBetween(-BASELINE_ARCHIVE_COUNT, -1)
    )
    return (
        scan_archives(deliveries, ["period"])
        .filter(F.col("fault").isNull() | (F.col("fault") == EMPTY))
        .groupBy("path", "period")
        .agg(F.count("ordinal").alias("observations"))
        .withColumn(
            "usual_observations", F.percentile("observations", 0.5).over(window)
        )
        .filter(F.col("observations") < min_volume_ratio * F.col("usual_observations"))
        .select(
            "path",
            day_of_period(F.col("period")).alias("date"),
            "observations",
            "usual_observations",
        )
    )
