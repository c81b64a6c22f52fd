"""Tests for parallelism, scan and shuffle cost, and edge cases in streaming deduplication."""

from datetime import datetime, timedelta
from itertools import product

import pytest

from pricefeed.operators.sizing import BROADCAST_LIMIT, BYTES_PER_VALUE
from pricefeed.schemas import PRICE_UPDATES
from pricefeed.sources.tables import IdempotencyKey
from pricefeed.streaming.updates import DistinctUpdates
from tests.support import (
    assert_same_rows,
    create_df,
    count_scanned_rows,
    count_shuffled_rows,
    collect_stage_metrics,
    update,
)


def generate_hourly_updates(stations):
    return [
        (station, "A", datetime(2022, 3, 1, hour), 1.5)
        for station, hour in product(stations, range(20))
    ]


def apply_batch(job, batch_id, updates):
    rows = [
        update(station, fuel, time, str(price))
        for station, fuel, time, price in updates
    ]
    job.apply(
        create_df(job.spark, rows, PRICE_UPDATES), IdempotencyKey("batch", batch_id)
    )


@pytest.mark.usefixtures("tiny_tasks")
def test_task_count_scales_with_batch_size(spark, tmp_path):
    job = DistinctUpdates(spark, str(tmp_path))
    updates = generate_hourly_updates(range(200))
    assert (
        max(
            stage.numTasks()
            for stage in collect_stage_metrics(
                spark, lambda: apply_batch(job, 0, updates + updates[:5])
            )
        )
        >= 40
    )
    assert_same_rows(job.result(), updates)


@pytest.mark.parametrize("limit", [BROADCAST_LIMIT, 0], ids=["few_late", "many_late"])
@pytest.mark.usefixtures("tiny_tasks")
def test_join_with_stored_updates_bounds_shuffle_rows_per_task(
    spark, tmp_path, monkeypatch, limit
):
    monkeypatch.setattr("pricefeed.streaming.updates.BROADCAST_LIMIT", limit)
    job = DistinctUpdates(spark, str(tmp_path))
    apply_batch(job, 0, generate_hourly_updates([None, *range(200)]))
    stages = collect_stage_metrics(
        spark, lambda: apply_batch(job, 1, generate_hourly_updates([None, 7, 200, 200]))
    )
    assert (
        max(stage.shuffleReadRecords() / max(stage.numTasks(), 1) for stage in stages)
        <= 100
    )
    assert_same_rows(job.result(), generate_hourly_updates([None, *range(201)]))


def test_hot_key_is_deduplicated_before_shuffle(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("pricefeed.streaming.updates.GROUP_LIMIT", 2000)
    job = DistinctUpdates(spark, str(tmp_path))
    updates = generate_hourly_updates([None, 1])
    assert (
        count_shuffled_rows(
            spark, lambda: apply_batch(job, 0, updates + updates[:1] * 5000)
        )
        < 500
    )
    assert_same_rows(job.result(), updates)


def test_small_late_batch_scans_its_month_only_once(spark, tmp_path):
    job = DistinctUpdates(spark, str(tmp_path))
    stored_updates = generate_hourly_updates(range(200))
    late_updates = generate_hourly_updates(range(190, 210))
    apply_batch(job, 0, stored_updates)
    assert count_scanned_rows(spark, lambda: apply_batch(job, 1, late_updates)) <= len(
        stored_updates
    ) + 3 * len(late_updates)
    assert_same_rows(job.result(), generate_hourly_updates(range(210)))


def test_large_batch_for_new_day_is_not_treated_as_late(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("pricefeed.streaming.updates.FEW_ARRIVALS", 100)
    monkeypatch.setattr(
        "pricefeed.streaming.updates.BROADCAST_LIMIT", 100 * BYTES_PER_VALUE
    )
    job = DistinctUpdates(spark, str(tmp_path))
    stored_updates = generate_hourly_updates(range(200))
    next_day_updates = [
        (station, "A", datetime(2022, 3, 2), 1.5) for station in range(200)
    ]
    apply_batch(job, 0, stored_updates)
    assert (
        count_shuffled_rows(
            spark, lambda: apply_batch(job, 1, next_day_updates + stored_updates[:5])
        )
        < 500
    )
    assert_same_rows(job.result(), stored_updates + next_day_updates)


@pytest.mark.parametrize(
    "settings",
    [{}, {"BROADCAST_LIMIT": 0}, {"FEW_ARRIVALS": 2}, {"DAYS_COUNTED": 1}],
    ids=[
        "few_late",
        "many_late",
        "busy_and_quiet_months",
        "more_days_than_are_counted",
    ],
)
def test_handles_duplicates_nulls_and_empty_batches(
    spark, tmp_path, monkeypatch, settings
):
    for name, value in settings.items():
        monkeypatch.setattr(f"pricefeed.streaming.updates.{name}", value)
    # The invalid rows and far-future timestamps are synthetic.
    noon = datetime(2022, 3, 1, 12)
    invalid_rows = [(1, None, noon, 1.5), (1, "A", noon, "nan"), (1, "A", noon, "")]
    first_batch = [
        (None, "A", noon, 1.5),
        (1, "", noon, 1.5),
        (1, "A", noon, 1.5),
        (1, "A", datetime(9999, 1, 1), 1.5),
    ]
    second_batch = [
        (1, "A", noon, 1.6),
        *((None, "A", noon + timedelta(days=days), 1.5) for days in (1, 40)),
    ]
    job = DistinctUpdates(spark, str(tmp_path))
    for batch_id, updates in enumerate(
        [
            invalid_rows,
            first_batch * 2,
            [],
            first_batch + second_batch + invalid_rows,
            second_batch,
        ]
    ):
        apply_batch(job, batch_id, updates)
    assert_same_rows(job.result(), first_batch + second_batch)
