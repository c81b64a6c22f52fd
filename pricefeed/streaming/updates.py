"""Deduplicate price updates across source files and redeliveries."""

from collections import Counter
from collections.abc import Collection, Mapping
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricefeed.functions.times import is_in_dates, truncate_to_month
from pricefeed.operators.observations import (
    QUOTE_SCHEMA,
    accepted_observations,
    filter_priced,
)
from pricefeed.operators.sizing import (
    BROADCAST_LIMIT,
    BYTES_PER_VALUE,
    GROUP_LIMIT,
    apply_by_group_size,
)
from pricefeed.sources.tables import IdempotencyKey, Table, partition_of
from pricefeed.streaming.base import StreamJob, compact_partitions
from pricefeed.workspace import materialize_with_metric, repartition_by_row_count

# Detect heavily duplicated updates by counting hash buckets of about this many rows, which uses little memory.
ROWS_PER_BUCKET = 1000

# `approx_top_k` is exact for up to this many distinct values. A batch with more days is counted in a separate pass.
DAYS_COUNTED = 10_000

# Up to this many incoming rows, broadcasting their hashes is cheaper than scanning a month partition for its dates.
FEW_ARRIVALS = 10_000


class DistinctUpdates(StreamJob):
    """Deduplicates the priced updates in a stream of raw observations and appends the new ones.

    Duplicates can arrive arbitrarily late, so deduplication state can never expire. The output table
    itself serves as that state and is scanned only for the dates in a batch. A streaming `dropDuplicates`
    would keep a second copy of it in the state store, and send all duplicates of a row to one task.

    Nearly all updates are distinct, so they are repartitioned into tasks of bounded size before comparison.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.updates = Table(
            spark,
            f"{folder}/updates",
            f"{QUOTE_SCHEMA}, date date",
            truncate_to_month(F.col("date")),
        )

    def apply(self, batch: DataFrame, idempotency_key: IdempotencyKey) -> None:
        columns = self.updates.schema.names
        metrics = F.struct(
            F.collect_set("date"),
            F.count("*"),
            F.expr(f"approx_top_k(date, {DAYS_COUNTED})"),
        )
        incoming_df, (days, incoming_count, top_day_counts) = materialize_with_metric(
            filter_priced(accepted_observations(batch)).select(columns), metrics
        )
        counts_by_day = dict(
            top_day_counts
            if len(days) <= DAYS_COUNTED
            else incoming_df.groupBy("date").count().collect()
        )
        candidates_df, candidate_count = _find_duplicate_candidates(
            self.updates, incoming_df, counts_by_day
        )
        combined_df = _deduplicate_skewed_updates(
            incoming_df, incoming_count
        ).withColumn("is_new", F.lit(True))
        combined_df = combined_df.unionByName(
            candidates_df.withColumn("is_new", F.lit(False))
        )
        updates_df = (
            repartition_by_row_count(
                combined_df, columns, incoming_count + candidate_count
            )
            .groupBy(*columns)
            .agg(F.every("is_new").alias("is_new"))
        )
        self.updates.append(updates_df.filter("is_new"), idempotency_key)
        compact_partitions(self.updates)

    def result(self) -> DataFrame:
        return (
            self.updates.read()
            .drop("date")
            .withColumn("price", F.col("price").cast("double"))
        )


def _row_hash(updates_df: DataFrame) -> Column:
    return F.xxhash64(*updates_df.columns).alias("digest")


def _deduplicate_skewed_updates(updates_df: DataFrame, row_count: int) -> DataFrame:
    """Deduplicate hash buckets too large for one task using map-side aggregation. No distinct update is lost."""
    bucketed_df = updates_df.withColumn(
        "bucket", F.pmod(_row_hash(updates_df), F.lit(row_count // ROWS_PER_BUCKET + 1))
    )
    reduced_df = apply_by_group_size(
        bucketed_df,
        "bucket",
        lambda df, is_small: df if is_small else df.distinct(),
        GROUP_LIMIT,
    )
    return reduced_df.drop("bucket")


def _month_partition(day: date) -> str:
    return str(day.replace(day=1))


def _read_updates_for_days(table: Table, days: Collection[date]) -> DataFrame:
    return table.read(set(map(_month_partition, days))).filter(
        is_in_dates(F.col("date"), days)
    )


def _find_duplicate_candidates(
    table: Table, incoming_df: DataFrame, counts_by_day: Mapping[date, int]
) -> tuple[DataFrame, int]:
    """Return the stored rows that `incoming_df` may duplicate, and an approximate upper bound on their count.

    Only incoming rows whose date is already stored can match. If their hashes are small enough to broadcast,
    a semi join filters the scan. `counts_by_day` holds the incoming row counts. A month partition with few
    incoming rows is not worth scanning for its dates, so all its incoming dates are assumed to be stored.
    """
    counts_by_month = Counter()
    for day, count in counts_by_day.items():
        counts_by_month[_month_partition(day)] += count
    low_volume_months = {
        month
        for month in map(partition_of, table.version().folders)
        if counts_by_month[month] <= FEW_ARRIVALS
    }
    assumed_days = {
        day for day in counts_by_day if _month_partition(day) in low_volume_months
    }
    found_days, found_row_count = (
        _read_updates_for_days(table, counts_by_day.keys() - assumed_days)
        .agg(F.collect_set("date"), F.count("*"))
        .first()
    )

    days = assumed_days.union(found_days)
    stored_df = _read_updates_for_days(table, days)
    late_count = sum(counts_by_day[day] for day in days)
    if late_count * BYTES_PER_VALUE > BROADCAST_LIMIT:
        return (
            stored_df,
            found_row_count + _read_updates_for_days(table, assumed_days).count(),
        )
    late_hashes_df = incoming_df.filter(is_in_dates(F.col("date"), days)).select(
        _row_hash(incoming_df)
    )
    matched_df = stored_df.select("*", _row_hash(stored_df)).join(
        F.broadcast(late_hashes_df), "digest", "left_semi"
    )
    return matched_df.drop("digest"), late_count
