"""Tests for the row counts in the daily feed quality report."""

from datetime import date, datetime
from itertools import product

import pytest

from pricefeed.quality.observations import quality_by_day
from pricefeed.schemas import PRICE_UPDATES
from pricefeed.sources.inputs import read_input
from tests.support import (
    assert_same_rows,
    create_df,
    max_avg_rows_per_task,
    get_duckdb_rows,
    update,
)


@pytest.mark.usefixtures("tiny_tasks")
def test_duplicate_counting_keeps_rows_per_task_bounded(spark):
    rows = [
        update(station, "A", datetime(2022, 3, 1, hour), "1.5")
        for station, hour in product(range(200), range(20))
    ]
    report_df = quality_by_day(create_df(spark, rows + rows[:5], PRICE_UPDATES))
    expected = [(date(2022, 3, 1), 4005, 0, 0, 0, 4005, 0, 0, 5, 200)]
    assert (
        max_avg_rows_per_task(spark, lambda: assert_same_rows(report_df, expected))
        <= 100
    )


def test_skewed_stations_produce_same_counts(spark, awkward_dir):
    report_df = quality_by_day(
        read_input(spark, awkward_dir, "price_updates"), group_limit=145
    )
    assert_same_rows(report_df, get_duckdb_rows(awkward_dir, "feed_quality_by_day"))
