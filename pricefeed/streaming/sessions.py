"""Sessionize each station's price updates by inactivity gap."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pricefeed.functions.times import (
    interval_literal,
    get_time_bucket,
    truncate_to_week,
)
from pricefeed.operators.observations import accepted_observations
from pricefeed.operators.sizing import prepare_lookup_table
from pricefeed.sources.tables import IdempotencyKey, Table, partition_of
from pricefeed.streaming.base import StreamJob
from pricefeed.workspace import materialize_with_metric, repartition_by_row_count

SESSION_GAP = timedelta(minutes=30)


class UpdateSessions(StreamJob):
    """Groups each station's observations into sessions separated by gaps of more than 30 minutes.

    Late data can extend a session or merge two, so sessions are never final. Observations are
    pre-aggregated into 30-minute buckets, which caps even a continuously active station at 48 rows a day.
    Sessions are partitioned by the first and last week of their time range, padded by the session gap.
    A batch reads only the partitions that cover one of its weeks, and recomputes only the sessions near
    its time range for each of its stations. Fuel names are free text, so sessions store their hashes.
    """

    SCHEMA = (
        "station_id bigint, session_start timestamp_ntz, session_end timestamp_ntz, "
        "observations bigint, fuel_hashes array<bigint>"
    )

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        padded_bounds = F.col("session_start") - interval_literal(SESSION_GAP), F.col(
            "session_end"
        ) + interval_literal(SESSION_GAP)
        partition = F.concat_ws("_", *map(_week_partition, padded_bounds))
        self.sessions = Table(spark, f"{folder}/sessions", self.SCHEMA, partition)

    def apply(self, batch: DataFrame, idempotency_key: IdempotencyKey) -> None:
        bucketed_df = (
            accepted_observations(batch.filter(F.col("station_id").isNotNull()))
            .groupBy(
                "station_id",
                get_time_bucket(F.col("updated_at"), SESSION_GAP).alias("slot"),
            )
            .agg(
                F.min("updated_at").alias("session_start"),
                F.max("updated_at").alias("session_end"),
                F.count("*").alias("observations"),
                F.sort_array(F.collect_set(F.xxhash64("fuel_type"))).alias(
                    "fuel_hashes"
                ),
            )
            .drop("slot")
        )
        metrics = F.struct(
            F.collect_set(_week_partition(F.col("session_start"))), F.count("*")
        )
        partial_df, (weeks, partial_count) = materialize_with_metric(
            bucketed_df, metrics
        )
        week_ranges = {
            partition_of(folder) for folder in self.sessions.version().folders
        }
        affected_partitions = {
            span
            for span in week_ranges
            if any(span[: len(week)] <= week <= span[-len(week) :] for week in weeks)
        }
        if affected_partitions:
            self.sessions.rewrite(
                lambda stored_df: _merge_into_stored_sessions(
                    stored_df, partial_df, partial_count
                ),
                affected_partitions,
                idempotency_key,
            )
        else:
            self.sessions.append(
                _merge_sessions(
                    repartition_by_row_count(partial_df, ["station_id"], partial_count)
                ),
                idempotency_key,
            )

    def result(self) -> DataFrame:
        return (
            self.sessions.read()
            .withColumn("fuels", F.size("fuel_hashes").cast("bigint"))
            .drop("fuel_hashes")
        )


def _week_partition(time: Column) -> Column:
    return truncate_to_week(time).cast("string")


def _merge_into_stored_sessions(
    stored_df: DataFrame, partial_df: DataFrame, partial_count: int
) -> DataFrame:
    """Merge partial sessions with stored sessions within the session gap, leaving the rest unchanged."""
    bounds_df = partial_df.groupBy("station_id").agg(
        (F.min("session_start") - interval_literal(SESSION_GAP)).alias("earliest"),
        (F.max("session_end") + interval_literal(SESSION_GAP)).alias("latest"),
    )
    overlaps_batch = (F.col("session_end") >= F.col("earliest")) & (
        F.col("session_start") <= F.col("latest")
    )
    joined_df = stored_df.join(prepare_lookup_table(bounds_df), "station_id", "left")
    affected_df, unaffected_df = (
        joined_df.filter(overlaps_batch.eqNullSafe(True) == is_affected).select(
            partial_df.columns
        )
        for is_affected in (True, False)
    )
    repartitioned_df = repartition_by_row_count(
        affected_df.unionByName(partial_df),
        ["station_id"],
        stored_df.count() + partial_count,
    )
    return unaffected_df.unionByName(_merge_sessions(repartitioned_df).drop("session"))


def _merge_sessions(partial_df: DataFrame) -> DataFrame:
    """Merge each station's partial sessions that overlap or are at most `SESSION_GAP` apart."""
    station_window = Window.partitionBy("station_id").orderBy("session_start")
    previous_max_end = F.max("session_end").over(
        station_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        partial_df.withColumn(
            "follows_pause",
            F.col("session_start") > previous_max_end + interval_literal(SESSION_GAP),
        )
        .withColumn("session", F.count_if("follows_pause").over(station_window))
        .groupBy("station_id", "session")
        .agg(
            F.min("session_start").alias("session_start"),
            F.max("session_end").alias("session_end"),
            F.sum("observations").alias("observations"),
            F.sort_array(
                F.array_distinct(F.flatten(F.collect_set("fuel_hashes")))
            ).alias("fuel_hashes"),
        )
    )
