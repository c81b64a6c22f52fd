"""Tests for task sizing in the price factor computation."""

from datetime import datetime, timedelta
from itertools import product

import pytest

from pricefeed.models.factors import _weekly_log_prices
from pricefeed.schemas import PRICE_UPDATES
from tests.support import create_df, max_avg_rows_per_task, update


@pytest.mark.usefixtures("tiny_tasks")
def test_weekly_medians_keep_rows_per_task_bounded(spark):
    start = datetime(2022, 1, 3)
    station_days = product(range(200), range(21))
    updates_df = create_df(
        spark,
        [
            update(station, "A", start + timedelta(day), "1")
            for station, day in station_days
        ],
        PRICE_UPDATES,
    )
    weekly_rows = []
    assert (
        max_avg_rows_per_task(
            spark,
            lambda: weekly_rows.extend(
                _weekly_log_prices(updates_df, short=True).collect()
            ),
        )
        <= 100
    )
    assert [row.value for row in weekly_rows] == [0.0] * 600
