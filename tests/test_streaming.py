"""Tests for streaming job recovery after mid-batch failures."""

from datetime import datetime, timedelta
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from pricefeed.jobs.warehouse import Warehouse
from pricefeed.operators.sizing import GROUP_LIMIT
from pricefeed.schemas import PRICE_UPDATES, RUN_EVENTS
from pricefeed.sources.inputs import file_stream_reader, read_input
from pricefeed.sources.landing import daily_landing
from pricefeed.sources.tables import IdempotencyKey, Table
from pricefeed.streaming.archives import ArchiveIngest
from pricefeed.streaming.jumps import PriceJumpAlerts
from pricefeed.streaming.means import LiveDailyMeans
from pricefeed.streaming.queries import stream_archive_ingest
from pricefeed.streaming.runs import RunMonitor
from pricefeed.streaming.sessions import UpdateSessions
from pricefeed.streaming.updates import DistinctUpdates
from tests import brute_force as plain
from tests.support import (
    assert_same_rows,
    create_df,
    to_tuples,
    count_shuffled_rows,
    get_duckdb_rows,
    update,
)


def run_with_a_crash(spark, job_factory, df, in_first_batch, base_dir, monkeypatch):
    """Stream `df` in two batches, crashing and restarting the job each time a table commits the second."""
    original_rewrite = Table.rewrite
    input_dir = str(base_dir / "inbox")

    def crash_after_commit(table, *args, **kwargs):
        batches_before = table.version().steps
        rows_written = original_rewrite(table, *args, **kwargs)
        if table.version().steps != batches_before:
            raise RuntimeError("crashed on purpose")
        return rows_written

    def run_job():
        job = job_factory(spark, str(base_dir / "job"))
        job.run(file_stream_reader(spark).schema(df.schema).parquet(input_dir))
        return job

    df.filter(in_first_batch).write.parquet(f"{input_dir}/first")
    run_job()
    df.filter(~in_first_batch).write.parquet(f"{input_dir}/second")
    with monkeypatch.context() as patch:
        patch.setattr(Table, "rewrite", crash_after_commit)
        for crash_count in range(5):
            try:
                job = run_job()
            except StreamingQueryException as error:
                assert "crashed on purpose" in str(error)
            else:
                assert crash_count
                return job
    pytest.fail("The stream never got past its second batch.")


def hash_split_condition(df):
    return F.xxhash64(*df.columns) % 2 == 0


@pytest.mark.parametrize(
    "job_type, table, query",
    [
        (DistinctUpdates, "price_updates", "stream_deduplicate"),
        (UpdateSessions, "price_updates", "stream_update_sessions"),
        (RunMonitor, "run_events", "stream_run_monitor"),
    ],
)
def test_result_is_independent_of_batching_order_and_crashes(
    spark, awkward_dir, tmp_path, monkeypatch, job_type, table, query
):
    df = read_input(spark, awkward_dir, table)
    job = run_with_a_crash(
        spark, job_type, df, hash_split_condition(df), tmp_path, monkeypatch
    )
    assert_same_rows(job.result(), get_duckdb_rows(awkward_dir, query))


def test_late_observations_are_recorded_exactly_once(
    spark, awkward_dir, tmp_path, monkeypatch
):
    df = read_input(spark, awkward_dir, "price_updates")
    job = run_with_a_crash(
        spark, LiveDailyMeans, df, hash_split_condition(df), tmp_path, monkeypatch
    )
    expected = get_duckdb_rows(awkward_dir, "stream_daily_mean")
    assert_same_rows(job.result(), expected)
    late_counts_df = job.late_observations().groupBy("fuel_type", "date").count()
    assert_same_rows(
        late_counts_df, [(*row[:2], row[-1]) for row in expected if row[-1]]
    )


@pytest.mark.parametrize(
    "group_limit", [GROUP_LIMIT, 65], ids=["no_crowd", "crowded_stations"]
)
@pytest.mark.usefixtures("tiny_slices")
def test_alerts_are_emitted_exactly_once_after_crash(
    spark, awkward_dir, tmp_path, monkeypatch, group_limit
):
    df = read_input(spark, awkward_dir, "price_updates")
    in_first_batch = F.col("received_at").cast("date") <= "2022-01-01"
    job_factory = partial(PriceJumpAlerts, group_limit=group_limit)
    job = run_with_a_crash(
        spark, job_factory, df, in_first_batch, tmp_path, monkeypatch
    )
    assert_same_rows(job.result(), get_duckdb_rows(awkward_dir, "stream_price_jumps"))


def expected_means(data_dir):
    daily_prices = plain.prices_by_day(plain.archives(data_dir, "daily"))
    return [
        (*key, plain.mean(prices), len(prices)) for key, prices in daily_prices.items()
    ]


def test_archive_ingest(spark, sample_dir):
    assert_same_rows(
        stream_archive_ingest(spark, sample_dir), expected_means(sample_dir)
    )


def test_archives_are_ingested_and_quarantined_exactly_once(
    spark, awkward_dir, tmp_path, monkeypatch
):
    df = read_input(spark, awkward_dir, "daily_archives")
    warehouse = Warehouse.at(spark, str(tmp_path / "warehouse"), "stream_tests.facts")

    def create_ingest_job(session, job_dir):
        return ArchiveIngest(daily_landing(session, awkward_dir), warehouse, job_dir)

    job = run_with_a_crash(
        spark,
        create_ingest_job,
        df,
        F.col("path").startswith("nord"),
        tmp_path,
        monkeypatch,
    )
    assert_same_rows(job.result(), expected_means(awkward_dir))

    files = plain.archives(awkward_dir, "daily")
    unreadable = [(file.path, file.status) for file in files if file.root is None]
    malformed = [
        (file.path, record.reason)
        for file in files
        for record in file.observations
        if record.is_malformed
    ]
    assert_same_rows(
        warehouse.quarantine.archives.read().select("path", "reason"), unreadable
    )
    assert_same_rows(
        warehouse.quarantine.observations.read().select("path", "reason"), malformed
    )
    assert dict(to_tuples(warehouse.ledger.runs().groupBy("status").count())) == {
        "OK": 2,
        "FAILED": 4,
    }


def price_update(number, time):
    return update(number, "A", time, "1.5")


def run_opening(number, time):
    return f"run-{number}", 1, 4, time, time, datetime(1970, 1, 1), "WIP", 0, None, None


@pytest.mark.parametrize(
    "job_type, state, row, schema",
    [
        (DistinctUpdates, "updates", price_update, PRICE_UPDATES),
        (UpdateSessions, "sessions", price_update, PRICE_UPDATES),
        (PriceJumpAlerts, "known", price_update, PRICE_UPDATES),
        (RunMonitor, "verdicts", run_opening, RUN_EVENTS),
    ],
)
def test_small_batch_does_not_shuffle_or_rewrite_existing_state(
    spark, tmp_path, job_type, state, row, schema
):
    job = job_type(spark, str(tmp_path))
    start_time = datetime(2022, 3, 1, 12)
    history = [row(i, start_time + timedelta(days=i % 20)) for i in range(2000)]
    job.apply(create_df(spark, history, schema), IdempotencyKey("batch", 0))
    table = getattr(job, state)
    batch_df = create_df(spark, [row(7, datetime(2022, 3, 30, 12))], schema)
    old_version = table.version()
    assert (
        0
        < count_shuffled_rows(
            spark, lambda: job.apply(batch_df, IdempotencyKey("batch", 1))
        )
        < 50
    )
    assert table.written_since(old_version).count() == 1 and set(
        old_version.folders
    ) < set(table.version().folders)


def test_compaction_removes_superseded_prices(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("pricefeed.streaming.base.MOST_FOLDERS_PER_PARTITION", 1)
    job = PriceJumpAlerts(spark, str(tmp_path))
    for day, price in enumerate(["1", "2", "2.1"], start=1):
        job.apply(
            create_df(
                spark, [update(1, "A", datetime(2022, 3, day), price)], PRICE_UPDATES
            ),
            IdempotencyKey("batch", day),
        )
    assert job.known.read().count() == 1
    assert to_tuples(job.result().select("previous_price", "price")) == [(1.0, 2.0)]
