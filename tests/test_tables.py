"""Tests for versioned tables, exports and the shared folder."""

from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime, timedelta
from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from pricefeed.errors import ConcurrentWriteError
from pricefeed.jobs.facts import FactTable
from pricefeed.schemas import FACTS
from pricefeed.sources import files
from pricefeed.sources.exports import export_by_year, read_export
from pricefeed.sources.tables import IdempotencyKey, Table
from pricefeed.workspace import materialize, scratch_scope, get_shared_folder
from tests.support import assert_same_rows, create_df, to_tuples

SCHEMA = "key bigint, label string"


@pytest.fixture(params=["partitioned", "plain"])
def table(request, spark, tmp_path):
    partition_expr = F.col("key") % 2 if request.param == "partitioned" else None
    return Table(spark, str(tmp_path / "table"), SCHEMA, partition_expr)


def create_labelled_df(spark, key_range, label):
    return spark.range(*key_range, numPartitions=4).select(
        F.col("id").alias("key"), F.lit(label).alias("label")
    )


def test_table_is_empty_until_first_write(spark, table):
    assert table.read().dtypes == [("key", "bigint"), ("label", "string")]
    assert table.append(create_labelled_df(spark, (0, 0), "a")) == 0
    assert table.read().isEmpty()
    assert (
        table.append(create_labelled_df(spark, (0, 2), "a").select("label", "key")) == 2
    )
    assert_same_rows(table.read(), [(0, "a"), (1, "a")])


def test_reads_have_snapshot_isolation(spark, table):
    table.append(create_labelled_df(spark, (0, 3), "old"))
    snapshot_df = table.read()
    table.upsert(create_labelled_df(spark, (2, 4), "new"), ["key"])
    assert_same_rows(snapshot_df, [(0, "old"), (1, "old"), (2, "old")])
    assert_same_rows(table.read(), [(0, "old"), (1, "old"), (2, "new"), (3, "new")])


def test_append_applies_once_per_idempotency_key(spark, table):
    rows_written = [
        table.append(
            create_labelled_df(spark, (0, 2), "a"), IdempotencyKey("feed", batch_id)
        )
        for batch_id in (0, 0, 1, 0)
    ]
    assert rows_written == [2, 0, 2, 0]
    assert table.read().count() == 4


def test_failed_write_leaves_table_unchanged(spark, table):
    table.append(create_labelled_df(spark, (0, 8), "old"))
    failing_expr = F.when(F.col("key") == 7, F.raise_error(F.lit("stopped"))).otherwise(
        "new"
    )
    with pytest.raises(Exception, match="stopped"):
        table.rewrite(lambda df: df.withColumn("label", failing_expr))
    assert_same_rows(table.read(), create_labelled_df(spark, (0, 8), "old"))


def test_task_retries_do_not_duplicate_or_miscount_rows(spark, table):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("lost on purpose")

    df = create_labelled_df(spark, (0, 40), "a")
    assert table.append(df.mapInArrow(fail_first_attempt, SCHEMA)) == 40
    assert_same_rows(table.read(), df)


def test_superseded_folders_exclude_retained_versions(spark, table):
    for label in ("first", "second", "third"):
        table.upsert(create_labelled_df(spark, (0, 1), label), ["key"])
    assert table.superseded_folders(versions_kept=3) == []
    assert to_tuples(
        spark.read.parquet(*table.superseded_folders(versions_kept=2))
    ) == [(0, "first")]


def test_interrupt_before_commit_leaves_table_unchanged(spark, table, monkeypatch):
    table.append(create_labelled_df(spark, (0, 2), "old"))
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(files, "rename", Mock(side_effect=KeyboardInterrupt))
        table.upsert(create_labelled_df(spark, (0, 2), "lost"), ["key"])
    table.append(create_labelled_df(spark, (2, 3), "next"))
    assert_same_rows(table.read(), [(0, "old"), (1, "old"), (2, "next")])


def test_concurrent_appends_all_commit_atomically(spark, table):
    with ThreadPoolExecutor(8) as pool:
        futures = [
            pool.submit(
                table.append, create_labelled_df(spark, (0, 100), str(writer_id))
            )
            for writer_id in range(8)
        ]
        while not all(future.done() for future in futures):
            assert {
                row_count
                for _, row_count in to_tuples(table.read().groupBy("label").count())
            } <= {100}
    assert [future.result() for future in futures] == [100] * 8
    assert [table.read(version=version).count() for version in range(9)] == list(
        range(0, 900, 100)
    )


def test_rewrite_raises_on_concurrent_write(spark, table):
    table.append(create_labelled_df(spark, (0, 1), "old"))

    def append_during_rewrite(df):
        table.append(create_labelled_df(spark, (1, 2), "in between"))
        return df

    with pytest.raises(ConcurrentWriteError):
        table.rewrite(append_during_rewrite)
    assert_same_rows(table.read(), [(0, "old"), (1, "in between")])


def test_empty_fact_table_can_be_queried_by_name(spark, tmp_path):
    fact_table = FactTable(spark, str(tmp_path / "it's here"), "table_tests.empty")
    fact_table.register()
    assert spark.catalog.databaseExists("table_tests")
    assert spark.table("table_tests.empty").dtypes == fact_table.read().dtypes


def test_catalog_reads_see_only_complete_runs_during_concurrent_appends(
    spark, tmp_path
):
    def append_three_runs(writer_id):
        row = (
            "A",
            date(2022, 1, 1),
            1.5,
            writer_id,
            datetime(2022, 1, 2),
            datetime(2022, 1, 2),
        )
        for _ in range(3):
            FactTable(spark, str(tmp_path), "table_tests.busy").publish(
                create_df(spark, [row] * 10, FACTS)
            )

    FactTable(spark, str(tmp_path), "table_tests.busy").register()
    with ThreadPoolExecutor(4) as pool:
        futures = [pool.submit(append_three_runs, writer_id) for writer_id in range(4)]
        while not all(future.done() for future in futures):
            assert spark.table("table_tests.busy").count() % 10 == 0
    assert [future.exception() for future in futures] == [None] * 4
    assert spark.table("table_tests.busy").count() == 120


def test_rejects_object_store_path(spark, table):
    table.path = "s3a://bucket/table"
    with pytest.raises(ValueError, match="catalog table"):
        table.append(create_labelled_df(spark, (0, 1), "a"))


def test_export_writes_one_sorted_file_per_year_and_overwrites_previous(
    spark, tmp_path
):
    schema = "date date, price double"
    rows = [
        (
            date(2021, 12, 1) + timedelta(days=offset * 7 % 60),
            None if offset == 3 else 1.5,
        )
        for offset in range(60)
    ]
    path = export_by_year(
        create_df(spark, [(date(1999, 1, 1), 9.0)], schema), str(tmp_path)
    )
    assert (
        export_by_year(create_df(spark, rows, schema).repartition(4), str(tmp_path))
        == path
    )

    assert_same_rows(read_export(spark, path, schema), rows)
    assert_same_rows(
        spark.read.csv(str(tmp_path), schema, header=True, recursiveFileLookup=True),
        rows,
    )
    csv_files = sorted(Path(path).rglob("*.csv"))
    assert [file.parent.name for file in csv_files] == ["year=2021", "year=2022"]
    for file in csv_files:
        header, *lines = file.read_text().splitlines()
        assert header == "date,price" and lines == sorted(lines)


def test_scratch_scope_writes_to_shared_folder_and_cleans_up(spark):
    outer_df = materialize(spark.range(2))
    with scratch_scope(spark):
        (path,) = materialize(spark.range(3, numPartitions=1)).inputFiles()
        assert files.qualify_path(spark, path).startswith(
            files.qualify_path(spark, get_shared_folder(spark))
        )
    assert not files.exists(spark, path)
    assert outer_df.count() == 2


def test_cluster_requires_configured_shared_folder():
    mock_spark = Mock(
        **{
            "sparkContext.master": "yarn",
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    mock_spark.conf.get.return_value = "hdfs:///shared"
    assert get_shared_folder(mock_spark) == "hdfs:///shared"
    mock_spark.conf.get.return_value = None
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_folder(mock_spark)
