"""Tests for partition sizing of the station calendars."""

from datetime import date, datetime

import pytest

from pricefeed.models import reporting
from tests.support import create_observations_df, update


@pytest.mark.usefixtures("tiny_tasks")
def test_partitions_are_sized_by_calendar_length_not_update_count(spark):
    updates = [
        update(station, "A", datetime(2022, 1, 1), "1.5") for station in range(200)
    ]
    examples_df = reporting.examples(
        create_observations_df(spark, updates), date(2022, 1, 10), date(2022, 1, 20)
    )
    partition_sizes = [
        row["count"]
        for row in examples_df.selectExpr("spark_partition_id() AS task")
        .groupBy("task")
        .count()
        .collect()
    ]
    assert sum(partition_sizes) == 200 * 19 and max(partition_sizes) < 300
