"""Replay a data directory's history through the streaming jobs, stopping and restarting after every batch."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricefeed.jobs.rehearsals import create_sandbox_warehouse
from pricefeed.sources.inputs import read_input
from pricefeed.sources.landing import daily_landing
from pricefeed.streaming.archives import ArchiveIngest
from pricefeed.streaming.jumps import PriceJumpAlerts
from pricefeed.streaming.means import LiveDailyMeans
from pricefeed.streaming.replay import replay
from pricefeed.streaming.runs import RunMonitor
from pricefeed.streaming.sessions import UpdateSessions
from pricefeed.streaming.updates import DistinctUpdates
from pricefeed.workspace import create_scratch_folder


def stream_archive_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest each daily archive as it arrives and return the resulting daily means."""
    warehouse = create_sandbox_warehouse(spark, "streamed")
    job = ArchiveIngest(
        daily_landing(spark, data_dir),
        warehouse,
        create_scratch_folder(spark, "archive-ingest"),
    )
    return replay(
        read_input(spark, data_dir, "daily_archives"), F.col("landed_at"), job
    )


def stream_daily_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily means with three days of allowed lateness, routing later arrivals to a side output."""
    job = LiveDailyMeans(spark, create_scratch_folder(spark, "live-means"))
    return replay(
        read_input(spark, data_dir, "price_updates"), F.col("received_at"), job
    )


def stream_deduplicate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate price updates, however late the duplicates arrive."""
    job = DistinctUpdates(spark, create_scratch_folder(spark, "distinct-updates"))
    return replay(
        read_input(spark, data_dir, "price_updates"), F.col("received_at"), job
    )


def stream_price_jumps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return alerts for new prices that differ from the last known price by more than 10%."""
    job = PriceJumpAlerts(spark, create_scratch_folder(spark, "price-jumps"))
    return replay(
        read_input(spark, data_dir, "price_updates"), F.col("received_at"), job
    )


def stream_update_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each station's price updates and count the fuels changed in each session."""
    job = UpdateSessions(spark, create_scratch_folder(spark, "update-sessions"))
    return replay(
        read_input(spark, data_dir, "price_updates"), F.col("received_at"), job
    )


def stream_run_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each run's start and end events to detect slow, open and orphaned runs."""
    job = RunMonitor(spark, create_scratch_folder(spark, "run-monitor"))
    return replay(
        read_input(spark, data_dir, "run_events"),
        F.greatest("start_date_time", "end_date_time"),
        job,
    )
