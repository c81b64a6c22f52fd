"""Data quality checks on flattened observations: dropped rows, late arrivals, unit errors and label conflicts."""

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricefeed.functions.names import normalize_name
from pricefeed.functions.prices import VALID_PRICE_RANGE, UnitChange, compute_mean
from pricefeed.functions.times import truncate_to_month
from pricefeed.operators.means import DAY_KEY
from pricefeed.operators.observations import (
    INCOMPLETE,
    RAW_COLUMNS,
    SERIES_KEY,
    classify,
    is_malformed,
    filter_priced,
)
from pricefeed.operators.sizing import GROUP_LIMIT, apply_by_group_size
from pricefeed.workspace import materialize, repartition_by_row_count

# A price is considered plausible if it is within VALID_PRICE_RANGE, in euros per litre.


def quality_by_day(raw_df: DataFrame, group_limit: int = GROUP_LIMIT) -> DataFrame:
    """Count the raw rows per `file_date` in six categories that sum to the total, and count duplicates.

    Nearly all rows are distinct, so they are repartitioned into bounded partitions before duplicates are counted.
    Only rows from skewed stations, which may all be identical, are partially aggregated before the shuffle.
    """
    is_accepted = F.col("reason").isNull()
    is_priced = is_accepted & F.col("price").isNotNull()
    categories = {
        "total": F.lit(True),
        "incomplete": F.col("reason") == INCOMPLETE,
        "malformed": is_malformed(),
        "unpriced": is_accepted & F.col("price").isNull(),
        "same_day": is_priced & (F.col("date") == F.col("file_date")),
        "earlier_day": is_priced & (F.col("date") < F.col("file_date")),
        "later_day": is_priced & (F.col("date") > F.col("file_date")),
    }
    station_day_key = ["file_date", "station_id"]

    def count_by_station(df: DataFrame, is_small: bool) -> DataFrame:
        if is_small:
            df = repartition_by_row_count(df, station_day_key, raw_df.count())
        distinct_rows = df.groupBy(*station_day_key, *RAW_COLUMNS).agg(
            F.count("*").alias("copies")
        )
        counts = (
            F.sum(F.when(cond, F.col("copies")).otherwise(0)).alias(name)
            for name, cond in categories.items()
        )
        return (
            classify(distinct_rows)
            .groupBy(*station_day_key)
            .agg(*counts, F.sum(F.col("copies") - 1).alias("repeats"))
        )

    station_counts = apply_by_group_size(
        raw_df.withColumn("sender", F.xxhash64("station_id")),
        "sender",
        count_by_station,
        group_limit,
    )
    sums = (F.sum(name).alias(name) for name in [*categories, "repeats"])
    return station_counts.groupBy("file_date").agg(
        *sums, F.count("station_id").alias("stations")
    )


def arrival_delays(observations: DataFrame) -> DataFrame:
    """Count updates by month and days until first arrival, with the cumulative share within each month."""
    month_window = Window.partitionBy("month_start")
    delay = F.datediff(
        F.col("received_at").cast("date"), F.col("updated_at").cast("date")
    )
    cumulative_share = F.sum("updates").over(
        month_window.orderBy("delay_days")
    ) / F.sum("updates").over(month_window)
    return (
        observations.groupBy(*SERIES_KEY, "updated_at")
        .agg(F.min("received_at").alias("received_at"))
        .groupBy(
            truncate_to_month(F.col("updated_at")).alias("month_start"),
            delay.alias("delay_days"),
        )
        .agg(F.count("*").alias("updates"))
        .withColumn("cumulative_share", cumulative_share)
    )


def find_unit_errors(
    observations: DataFrame, factor: int = UnitChange().divisor
) -> DataFrame:
    """Return the fuels and dates with prices off by the unit `factor`, with the original and corrected means."""
    price = F.col("price")

    def is_in_scaled_range(scale: Decimal) -> Column:
        return price.between(*(bound * scale for bound in VALID_PRICE_RANGE))

    def sum_where(condition: Column) -> Column:
        return F.sum(F.when(condition, price).otherwise(0)).cast("double")

    too_large = is_in_scaled_range(Decimal(factor))
    too_small = is_in_scaled_range(1 / Decimal(factor))
    repaired_sum = (
        sum_where(~too_large & ~too_small)
        + sum_where(too_large) / factor
        + sum_where(too_small) * factor
    )
    return (
        filter_priced(observations)
        .groupBy(*DAY_KEY)
        .agg(
            F.count("*").alias("observations"),
            F.count_if(too_large).alias("too_large"),
            F.count_if(too_small).alias("too_small"),
            compute_mean(F.sum(price), F.count("*")).alias("mean_price"),
            compute_mean(repaired_sum, F.count("*")).alias("repaired_price"),
        )
        .filter(F.col("too_large") + F.col("too_small") > 0)
    )


def count_labels(raw_df: DataFrame) -> DataFrame:
    """Count the `observations` for each pair of fuel code and name."""
    return (
        raw_df.dropna(subset=["id", "nom"])
        .groupBy("id", "nom")
        .agg(F.count("*").alias("observations"))
    )


def most_frequent(col_name: str) -> Column:
    """Aggregate to the `col_name` value with the most `observations`, breaking ties by the smallest value."""
    return F.min_by(col_name, F.struct(-F.col("observations"), col_name))


def find_label_conflicts(raw_df: DataFrame) -> DataFrame:
    """Classify each name seen for a fuel code as its most frequent name, a spelling variant or a conflict."""
    label_counts = materialize(count_labels(raw_df), "labels")
    canonical_names = label_counts.groupBy("id").agg(
        most_frequent("nom").alias("usual_nom")
    )
    name = F.col("nom")
    canonical_name = F.col("usual_nom")
    relation = (
        F.when(name == canonical_name, "usual")
        .when(normalize_name(name) == normalize_name(canonical_name), "spelling")
        .otherwise("conflict")
    )
    return label_counts.join(canonical_names, "id").withColumn("relation", relation)
