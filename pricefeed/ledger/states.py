"""Derive the state of each run from events that may be duplicated or out of order."""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricefeed.functions.times import timestamp_ntz_literal

OPEN = "WIP"
SUCCEEDED = "OK"
FAILED = "FAILED"
TERMINAL_STATUSES = [SUCCEEDED, FAILED]

STUCK_RUN_TIMEOUT = timedelta(hours=24)


def is_stuck(now: datetime, timeout: timedelta = STUCK_RUN_TIMEOUT) -> Column:
    """Return a predicate matching runs that have been open for longer than `timeout`."""
    return (F.col("status") == OPEN) & (
        F.col("start_date_time") < timestamp_ntz_literal(now - timeout)
    )


def get_latest_run_states(
    events_df: DataFrame, columns: Sequence[str] | None = None
) -> DataFrame:
    """Return the event with the highest `seq` for each `run_id`, selecting `columns` (all by default)."""
    columns = columns or [name for name in events_df.columns if name != "run_id"]
    latest_event = F.max_by(F.struct(*columns), "seq").alias("latest")
    return events_df.groupBy("run_id").agg(latest_event).select("run_id", "latest.*")


def union_ledger_runs(events_df: DataFrame, backfill_runs_df: DataFrame) -> DataFrame:
    """Union the runs from the event ledger and the legacy ledger, which has no run ID or error type."""
    daily_df = (
        get_latest_run_states(events_df)
        .drop("seq")
        .select(F.lit("daily").alias("ledger"), "*")
    )
    backfill_df = backfill_runs_df.distinct().withColumn("ledger", F.lit("backfill"))
    return daily_df.unionByName(backfill_df, allowMissingColumns=True)
