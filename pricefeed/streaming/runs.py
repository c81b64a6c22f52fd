"""Streaming monitor for the run ledger."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricefeed.functions.times import interval_literal, truncate_to_week
from pricefeed.ledger.states import TERMINAL_STATUSES, OPEN
from pricefeed.sources.tables import IdempotencyKey, Table
from pricefeed.streaming.base import StreamJob

SLOW_RUN_THRESHOLD = timedelta(minutes=15)


class RunMonitor(StreamJob):
    """Matches each run's start and end events, and classifies the run as open, orphan, slow or on time.

    Each stored row keeps the earliest start event and the latest end event seen so far, so events may
    be duplicated, out of order or arbitrarily late.

    Rows are partitioned by the week of the start time in their events, and a batch reads and rewrites only
    the affected partitions. Events of one run that disagree on that week are therefore matched only in `result`.
    """

    SCHEMA = (
        "run_id string, source_id bigint, started_at timestamp_ntz, ended_at timestamp_ntz, "
        "outcome string, verdict string, "
        "opening struct<seq:int,source_id:bigint,start_date_time:timestamp_ntz>, "
        "closing struct<seq:int,source_id:bigint,start_date_time:timestamp_ntz,"
        "end_date_time:timestamp_ntz,status:string>"
    )

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        slow_threshold: timedelta = SLOW_RUN_THRESHOLD,
    ):
        super().__init__(spark, folder)
        self.verdicts = Table(
            spark,
            f"{folder}/verdicts",
            self.SCHEMA,
            truncate_to_week(F.col("started_at")),
        )
        self.slow_after = slow_threshold

    def apply(self, batch: DataFrame, idempotency_key: IdempotencyKey) -> None:
        common_columns = ["seq", "source_id", "start_date_time"]
        status = F.col("status")
        events = batch.filter(status.isin(OPEN, *TERMINAL_STATUSES)).select(
            "run_id",
            F.when(status == OPEN, F.struct(*common_columns)).alias("opening"),
            F.when(
                status != OPEN, F.struct(*common_columns, "end_date_time", "status")
            ).alias("closing"),
        )
        affected_weeks = self.verdicts.partitions_of(
            batch.select(F.col("start_date_time").alias("started_at"))
        )
        week = truncate_to_week(
            F.coalesce("opening.start_date_time", "closing.start_date_time")
        )
        self.verdicts.rewrite(
            lambda existing: self._pair_up(
                existing.select(*events.columns).unionByName(events), week
            ),
            affected_weeks,
            idempotency_key,
        )

    def _pair_up(self, events: DataFrame, *extra_keys: Column) -> DataFrame:
        classification = (
            F.when(F.col("closing").isNull(), "open")
            .when(F.col("opening").isNull(), "orphan")
            .when(
                F.col("ended_at")
                > F.col("started_at") + interval_literal(self.slow_after),
                "slow",
            )
            .otherwise("on_time")
        )
        return (
            events.groupBy("run_id", *extra_keys)
            .agg(F.min("opening").alias("opening"), F.max("closing").alias("closing"))
            .withColumns(
                {
                    "source_id": F.coalesce("opening.source_id", "closing.source_id"),
                    "started_at": F.coalesce(
                        "opening.start_date_time", "closing.start_date_time"
                    ),
                    "ended_at": F.col("closing.end_date_time"),
                    "outcome": F.col("closing.status"),
                }
            )
            .withColumn("verdict", classification)
        )

    def result(self) -> DataFrame:
        return self._pair_up(self.verdicts.read()).drop("opening", "closing")
