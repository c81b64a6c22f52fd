"""Tests for replaying historical data in batches."""

from datetime import datetime
from unittest.mock import Mock

from pyspark.sql import functions as F

from pricefeed.schemas import PRICE_UPDATES
from pricefeed.streaming.replay import replay
from tests.support import assert_same_rows, create_df, collect_stage_metrics, update


def test_replay_writes_batches_without_buffering_rows(spark, tmp_path):
    rows = [
        update(station, "A", datetime(2022, 3, day), "1.5")
        for station in range(50)
        for day in (1, 30)
    ]
    history_df = create_df(spark, rows, PRICE_UPDATES)
    job = Mock(folder=str(tmp_path))
    stages = collect_stage_metrics(
        spark, lambda: replay(history_df, F.col("received_at"), job)
    )
    assert {
        stage.peakExecutionMemory() for stage in stages if stage.outputRecords()
    } == {0}
    assert job.run.call_count == 2
    assert_same_rows(spark.read.parquet(f"{tmp_path}/inbox/*"), rows)
