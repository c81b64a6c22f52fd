"""Tests for task sizing, scan volume and edge cases in price jump detection."""

from datetime import datetime, timedelta
from itertools import product

import pytest

from pricefeed.operators.sizing import GROUP_LIMIT
from pricefeed.schemas import PRICE_UPDATES
from pricefeed.sources.tables import IdempotencyKey
from pricefeed.streaming.jumps import PriceJumpAlerts
from tests.support import (
    assert_same_rows,
    create_df,
    count_scanned_rows,
    collect_stage_metrics,
    update,
)


def at(hour):
    return datetime(2022, 3, 1) + timedelta(hours=hour)


def apply_batch(job, batch_id, rows):
    job.apply(
        create_df(job.spark, rows, PRICE_UPDATES), IdempotencyKey("batch", batch_id)
    )


@pytest.mark.usefixtures("tiny_tasks")
def test_task_count_scales_with_batch_size(spark, tmp_path):
    start = datetime(2022, 3, 1)
    station_hours = product(range(100), range(40))
    rows = [
        update(station, "A", start + timedelta(hours=hour), f"{1 + hour % 2}")
        for station, hour in station_hours
    ]
    job = PriceJumpAlerts(spark, str(tmp_path))
    batch_df = create_df(spark, rows, PRICE_UPDATES)
    assert (
        max(
            stage.numTasks()
            for stage in collect_stage_metrics(
                spark, lambda: job.apply(batch_df, IdempotencyKey("batch", 0))
            )
        )
        >= 40
    )
    assert job.result().count() == 3900


@pytest.mark.parametrize(
    "group_limit",
    [GROUP_LIMIT, 300],
    ids=["quiet_stations", "busy_stations_with_short_series"],
)
def test_batch_is_scanned_only_to_list_size_and_compare_series(
    spark, tmp_path, group_limit
):
    def build_hourly_updates(hours):
        return [
            update(*series_key, at(hour), "1.5")
            for *series_key, hour in product(range(5), "AB", hours)
        ]

    job = PriceJumpAlerts(spark, str(tmp_path), group_limit=group_limit)
    first_batch = build_hourly_updates(range(200))
    second_batch = build_hourly_updates(range(200, 400))
    assert count_scanned_rows(
        spark, lambda: apply_batch(job, 0, first_batch)
    ) < 2.1 * len(first_batch)
    assert count_scanned_rows(
        spark, lambda: apply_batch(job, 1, second_batch)
    ) < 3.1 * len(second_batch)
    assert job.known.read().count() == 20


@pytest.mark.parametrize(
    "group_limit", [GROUP_LIMIT, 3], ids=["short_series", "crowded_series"]
)
def test_handles_ties_duplicates_nulls_and_empty_batches(spark, tmp_path, group_limit):
    # These rows are synthetic and intentionally invalid.
    invalid_rows = [
        update(None, "A", at(1), "9"),
        update(1, None, at(1), "9"),
        update(1, "A", at(1), None),
    ]
    invalid_rows += [update(1, "A", at(1), price) for price in ("", "nan", "0")]
    tied_rows = [
        update(1, "A", at(2), price, at(arrival_hour))
        for price, arrival_hour in [("2", 3), ("3", 3), ("4", 4)]
    ]
    null_arrival_row = (*update(2, "A", at(9), "9")[:-1], None)
    batches = [
        invalid_rows,
        [
            update(1, "A", at(0), "1", at(0)),
            update(2, "A", at(0), "1", at(0)),
            *tied_rows * 2,
            *invalid_rows,
        ],
        [],
        [update(3, "", at(0), "1", at(5)), null_arrival_row],
        [update(1, "A", at(hour), "5", at(6)) for hour in (1, 2, 2)],
        [
            update(*series_key, at(7), "6", at(7))
            for series_key in [(1, "A"), (2, "A"), (3, "")]
        ]
        * 3,
    ]
    job = PriceJumpAlerts(spark, str(tmp_path), group_limit=group_limit)
    for batch_id, rows in enumerate(batches):
        apply_batch(job, batch_id, rows)
    expected = [
        (1, "A", at(2), 3.0, at(3), at(0), 1.0),
        (1, "A", at(7), 6.0, at(7), at(2), 3.0),
        (2, "A", at(7), 6.0, at(7), at(0), 1.0),
        (3, "", at(7), 6.0, at(7), at(0), 1.0),
    ]
    assert_same_rows(job.result(), expected)
    assert job.known.read().count() == 6
