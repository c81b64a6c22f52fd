"""End-to-end CLI tests against a fresh deployment."""

from datetime import datetime

import pytest

from pricefeed.cli import main
from pricefeed.jobs.queries import daily_load_quarantine, daily_mean_same_day
from pricefeed.jobs.warehouse import Warehouse
from pricefeed.quality.queries import fact_gaps
from pricefeed.sources.inputs import read_input
from pricefeed.streaming.runs import RunMonitor
from tests import brute_force as plain
from tests.support import assert_same_rows, get_duckdb_rows, write_files


@pytest.fixture
def published(awkward_dir, tmp_path):
    archives = plain.archives(awkward_dir, "daily") + plain.archives(
        awkward_dir, "yearly"
    )
    write_files(tmp_path / "remote", {file.path: file.content for file in archives})
    return tmp_path / "remote"


def test_watch_produces_same_facts_as_batch_load(
    spark, awkward_dir, published, tmp_path
):
    warehouse_args = [
        "--warehouse",
        str(tmp_path / "warehouse"),
        "--table",
        "cli_tests.watched",
        "--now",
        "2022-07-01",
    ]
    stream_args = ["--folder", str(tmp_path / "stream"), "--max-files", "50"]
    assert (
        main(
            ["watch", "--landing", str(published), *warehouse_args, *stream_args], spark
        )
        == 0
    )
    files = plain.archives(awkward_dir, "daily")
    assert_same_rows(
        spark.table("cli_tests.watched"), plain.fact_rows(files, datetime(2022, 7, 1))
    )

    quarantined_df = Warehouse.at(
        spark, str(tmp_path / "warehouse")
    ).quarantine.archives.read()
    assert any(file.content == b"" for file in files)
    assert_same_rows(
        quarantined_df.select("path"),
        [[file.path] for file in files if file.root is None],
    )


def test_backfill_downloads_archives_and_can_be_refreshed(
    spark, awkward_dir, published, tmp_path
):
    path_args = [
        f"--{name}={tmp_path / name}" for name in ("landing", "warehouse", "progress")
    ]
    job_args = [
        *path_args,
        "--table",
        "cli_tests.refreshed",
        "--years",
        "2022",
        "2022",
        "--now",
        "2022-12-31",
    ]
    source_args = ["--url", published.as_uri() + "/{path}", "--sectors", "nord"]
    assert main(["backfill", *job_args, *source_args], spark) == 0
    assert main(["refresh", *job_args, *source_args, "est"], spark) == 0
    expected = plain.fact_rows(
        plain.archives(awkward_dir, "yearly", ["2022"]), datetime(2022, 12, 31)
    )
    assert_same_rows(spark.table("cli_tests.refreshed"), expected)


def test_stream_reads_directory_in_micro_batches(spark, awkward_dir, tmp_path):
    source_dir = str(tmp_path / "events")
    stream_dir = str(tmp_path / "stream")
    read_input(spark, awkward_dir, "run_events").repartition(3).write.parquet(
        source_dir
    )
    assert (
        main(
            [
                "stream",
                "runs",
                "--source",
                source_dir,
                "--folder",
                stream_dir,
                "--max-files",
                "2",
            ],
            spark,
        )
        == 0
    )
    assert_same_rows(
        RunMonitor(spark, stream_dir).result(),
        get_duckdb_rows(awkward_dir, "stream_run_monitor"),
    )


def test_flattened_archives_produce_same_means_as_batch_load(
    spark, awkward_dir, published, tmp_path
):
    tables_dir = str(tmp_path / "tables")
    assert (
        main(["flatten", "--landing", str(published), "--data", tables_dir], spark) == 0
    )
    assert_same_rows(
        daily_mean_same_day(spark, tables_dir),
        daily_load_quarantine(spark, awkward_dir).drop("archives"),
    )
    assert main(["query", "station_history", "--data", tables_dir], spark) == 0


def test_query_writes_result_to_output_path(spark, awkward_dir, tmp_path):
    assert (
        main(
            [
                "query",
                "fact_gaps",
                "--data",
                awkward_dir,
                "--output",
                str(tmp_path / "gaps"),
            ],
            spark,
        )
        == 0
    )
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "gaps")), fact_gaps(spark, awkward_dir)
    )
