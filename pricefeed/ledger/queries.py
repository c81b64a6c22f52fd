"""Predefined reports on the ledgers in a data folder."""

import uuid
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pricefeed.ledger.runs import TableLedger
from pricefeed.ledger.states import union_ledger_runs
from pricefeed.sources.inputs import read_input
from pricefeed.sources.jdbc import Database
from pricefeed.workspace import materialize, create_scratch_folder


def ledger_current_state(
    spark: SparkSession, data_dir: str, table_path: str | None = None
) -> DataFrame:
    """Materialize the current state of every run from both ledgers as one table."""
    runs_df = union_ledger_runs(
        read_input(spark, data_dir, "run_events"),
        read_input(spark, data_dir, "backfill_runs"),
    )
    return materialize(runs_df, "run-states", table_path)


def abandoned_run_sweep(
    spark: SparkSession, data_dir: str, now: datetime = datetime(2022, 7, 1)
) -> DataFrame:
    """Close the runs that have been open for over a day in a copy of the ledger, and return the new events."""
    ledger = TableLedger(spark, create_scratch_folder(spark, "swept-ledger"))
    ledger.record(read_input(spark, data_dir, "run_events"))
    start_version = ledger.events.version()
    ledger.close_abandoned(now)
    return ledger.events.written_since(start_version)
