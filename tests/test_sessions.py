"""Tests for parallelism, scan cost and edge cases when merging partial sessions."""

from datetime import datetime, timedelta
from itertools import product

import pytest

from pricefeed.schemas import PRICE_UPDATES
from pricefeed.sources.tables import IdempotencyKey
from pricefeed.streaming.sessions import UpdateSessions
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
    job = UpdateSessions(spark, str(tmp_path))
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
    assert job.result().count() == 4000


def test_rescans_partial_sessions_only_when_stored_sessions_are_in_range(
    spark, tmp_path
):
    def generate_updates(hours):
        return [
            update(station, "A", at(hour), "1.5")
            for station, hour in product(range(10), hours)
        ]

    job = UpdateSessions(spark, str(tmp_path))
    same_week = generate_updates(range(100))
    later_week = generate_updates(range(400, 500))
    apply_batch(job, 0, generate_updates([0]))
    assert count_scanned_rows(
        spark, lambda: apply_batch(job, 1, same_week)
    ) < 2.1 * len(same_week)
    assert count_scanned_rows(spark, lambda: apply_batch(job, 2, later_week)) == len(
        later_week
    )
    assert job.result().count() == 2000


def test_handles_duplicates_nulls_and_empty_batches(spark, tmp_path):
    # The invalid rows are synthetic.
    invalid_rows = [
        update(None, "A", at(1), "1.5"),
        update(1, None, at(1), "1.5"),
        update(1, "A", at(1), ""),
    ]
    batches = [
        invalid_rows,
        [update(1, "A", at(1), "1.5"), update(1, "", at(2), "nan")] * 2,
        [],
        [
            update(1, "A", at(400), "1.5"),
            update(1, "B", at(400.5), "1.5"),
            *invalid_rows,
        ],
        [update(1, "A", at(1.5), "1.5"), update(2, "A", at(1), "1.5")],
    ]
    job = UpdateSessions(spark, str(tmp_path))
    for batch_id, rows in enumerate(batches):
        apply_batch(job, batch_id, rows)
    assert_same_rows(
        job.result(),
        [
            (1, at(1), at(2), 5, 2),
            (1, at(400), at(400.5), 2, 2),
            (2, at(1), at(1), 1, 1),
        ],
    )
