"""Data quality checks to run on landed files before a load."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricefeed.functions.prices import compute_rounded_mean
from pricefeed.functions.times import date_sequence
from pricefeed.operators.means import DAY_KEY, price_totals
from pricefeed.operators.observations import (
    INCOMPLETE,
    RAW_COLUMNS,
    accepted_observations,
    classify,
    is_malformed,
    filter_priced,
    filter_by_date_range,
)
from pricefeed.operators.tallies import tally_archives
from pricefeed.sources.archives import price_attributes, raw_observations, scan_archives
from pricefeed.sources.feeds import DAILY, day_of_period
from pricefeed.sources.unzip import UNREADABLE
from pricefeed.workspace import materialize


def validate_files(landed_files: DataFrame) -> DataFrame:
    """Return each landed file's `status` and, if readable, its total, incomplete and malformed observation counts."""
    is_observation = F.col("fault").isNull()
    counts = {
        "observations": F.count_if(is_observation),
        "incomplete": F.count_if(is_observation & (F.col("reason") == INCOMPLETE)),
        "malformed": F.count_if(is_malformed()),
    }
    status = F.coalesce(
        "fault", F.when(F.col("malformed") > 0, "malformed").otherwise("ok")
    )
    validated_df = (
        classify(
            scan_archives(landed_files.filter(F.col("period").isNotNull()), ["feed"])
        )
        .groupBy("feed", "path", "fault")
        .agg(*(count.alias(name) for name, count in counts.items()))
        .select(
            "feed",
            "path",
            status.alias("status"),
            *(
                F.when(~status.isin(*UNREADABLE), F.col(name)).alias(name)
                for name in counts
            ),
        )
    )
    unrecognized_df = landed_files.filter(F.col("period").isNull()).select(
        "feed", "path", F.lit("stray").alias("status")
    )
    return validated_df.unionByName(unrecognized_df, allowMissingColumns=True)


def _archive_date_range(daily_archives: DataFrame) -> DataFrame:
    day = day_of_period(F.col("period"))
    return daily_archives.agg(F.min(day).alias("first"), F.max(day).alias("last"))


def dry_run_by_day(daily_archives: DataFrame) -> DataFrame:
    """Report the status and row count a strict load would produce for each day in the archives' date range."""
    daily_stats = (
        tally_archives(daily_archives, DAILY)
        .groupBy(F.col("archive_day").alias("date"))
        .agg(
            F.count_distinct("archive").alias("archives"),
            F.count_distinct("problem.path").alias("faulty_archives"),
            F.count_distinct("fuel_type").alias("fuels"),
        )
    )
    calendar = _archive_date_range(daily_archives).select(
        F.explode(date_sequence(F.col("first"), F.col("last"))).alias("date")
    )
    is_loadable = (F.col("archives") > 0) & (F.col("faulty_archives") == 0)
    return (
        calendar.join(daily_stats, "date", "left")
        .fillna(0)
        .select(
            "date",
            "archives",
            "faulty_archives",
            F.when(is_loadable, "OK").otherwise("FAILED").alias("status"),
            F.when(is_loadable, F.col("fuels")).otherwise(0).alias("nb_rows"),
        )
    )


def attribute_usage(archives: DataFrame) -> DataFrame:
    """Count how often each attribute, known or new, appears on price elements, per feed and period."""
    period_key = ["feed", "period"]
    # Count each element once, using its first attribute or the null row emitted when it has none.
    attribute_counts = materialize(
        price_attributes(archives, period_key)
        .select(
            *period_key,
            F.posexplode_outer("attributes").alias("position", "attribute", "value"),
        )
        .groupBy(*period_key, "attribute")
        .agg(
            F.count("*").alias("present"),
            F.count_if(F.col("value") == "").alias("blank"),
            F.count_if(F.coalesce("position", F.lit(0)) == 0).alias("leading"),
        ),
        "attribute-usage",
    )
    element_counts = attribute_counts.groupBy(*period_key).agg(
        F.sum("leading").alias("elements")
    )
    return (
        attribute_counts.filter(F.col("attribute").isNotNull())
        .join(element_counts, period_key)
        .select(
            *period_key,
            "attribute",
            "present",
            "blank",
            (F.col("elements") - F.col("present")).alias("absent"),
            F.col("attribute").isin(*RAW_COLUMNS).alias("required"),
        )
    )


def compare_feeds(daily_archives: DataFrame, yearly_archives: DataFrame) -> DataFrame:
    """Reconcile mean prices per fuel and day between the daily and yearly feeds, over the daily feed's date range."""
    start_date, end_date = _archive_date_range(daily_archives).first()
    daily_df = accepted_observations(raw_observations(daily_archives, ["period"]))
    yearly_df = raw_observations(yearly_archives)
    yearly_df = (
        filter_by_date_range(yearly_df, start_date, end_date)
        if start_date
        else yearly_df.filter(F.lit(False))
    )

    def compute_means(observations: DataFrame, prefix: str) -> DataFrame:
        mean = compute_rounded_mean(F.col("price_sum"), F.col("prices"))
        return price_totals(filter_priced(observations)).select(
            *DAY_KEY,
            F.col("prices").alias(f"{prefix}_count"),
            mean.alias(f"{prefix}_price"),
        )

    match_status = (
        F.when(F.col("yearly_count") == 0, "daily_only")
        .when(F.col("daily_count") == 0, "yearly_only")
        .when(F.col("daily_price") == F.col("yearly_price"), "equal")
        .otherwise("different")
    )
    return (
        compute_means(
            daily_df.filter(F.col("date") == day_of_period(F.col("period"))), "daily"
        )
        .join(
            compute_means(accepted_observations(yearly_df), "yearly"),
            list(DAY_KEY),
            "full",
        )
        .fillna(0, ["daily_count", "yearly_count"])
        .select(
            *DAY_KEY,
            "daily_count",
            "yearly_count",
            "daily_price",
            "yearly_price",
            match_status.alias("verdict"),
        )
    )
