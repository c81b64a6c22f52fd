"""Materialize intermediate results in the cluster's shared folder so they survive executor loss."""

import math
import tempfile
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from pricefeed.sources import files

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# A task can sort or aggregate several times this many narrow rows without spilling.
ROWS_PER_TASK = 500_000

_scope_folder: ContextVar[str | None] = ContextVar("scope_folder", default=None)


def is_local_mode(spark: SparkSession) -> bool:
    master = spark.sparkContext.master
    return master == "local" or master.startswith("local[")


def get_shared_folder(spark: SparkSession) -> str:
    """Return the configured checkpoint folder. Fall back to a temporary folder in local mode only."""
    folder = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if folder:
        return folder
    if not is_local_mode(spark):
        raise ValueError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that every executor can reach."
        )
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="pricefeed-"))
    return spark.sparkContext.getCheckpointDir()


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Create an empty folder that lasts until the enclosing `scratch_scope` (or, without one, the application) exits."""
    if scope_folder := _scope_folder.get():
        return files.make_unique_folder(spark, scope_folder, label)
    return files.make_temp_folder(spark, get_shared_folder(spark), label)


def store(rows: DataFrame, path: str) -> DataFrame:
    """Write `rows` as a new Parquet table at `path`, which must not exist, and read it back."""
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize(
    rows: DataFrame, label: str = "step", path: str | None = None
) -> DataFrame:
    """Compute `rows` once and truncate the lineage. This also gives downstream plans accurate size statistics.

    Writes to a scratch folder unless a new `path` is given.
    """
    return store(
        rows, path or f"{create_scratch_folder(rows.sparkSession, label)}/rows"
    )


def materialize_with_metric(
    rows: DataFrame, metric: Column, label: str = "step"
) -> tuple[DataFrame, Any]:
    """Materialize `rows` and evaluate the aggregate `metric` in the same pass."""
    observation = Observation()
    materialized_df = materialize(
        rows.observe(observation, metric.alias("measure")), label
    )
    return materialized_df, observation.get["measure"]


def repartition_by_row_count(
    rows: DataFrame, keys: Sequence[str], row_count: int
) -> DataFrame:
    """Repartition `rows` by `keys`, scaling the number of partitions with `row_count`.

    Spark sizes tasks by compressed bytes, which is a poor estimate of memory use after decompression.
    """
    default_parallelism = rows.sparkSession.sparkContext.defaultParallelism
    return rows.repartition(
        max(default_parallelism, math.ceil(row_count / ROWS_PER_TASK)), *keys
    )


@contextmanager
def partitioned_by(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str] = ()
) -> Iterator[DataFrame]:
    """Materialize `rows`, repartition by `keys`, sort each partition by `keys` and `order`, and cache for reuse."""
    materialized_df = materialize(rows)
    cached_df = (
        repartition_by_row_count(materialized_df, keys, materialized_df.count())
        .sortWithinPartitions(*keys, *order)
        .persist()
    )
    try:
        yield cached_df
    finally:
        cached_df.unpersist()


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the block's scratch folders on exit, so that long-running streams do not accumulate them."""
    with files.temporary_folder(spark, get_shared_folder(spark)) as folder:
        token = _scope_folder.set(folder)
        try:
            yield
        finally:
            _scope_folder.reset(token)


def materialize_result(
    spark: SparkSession, label: str, build_df: Callable[[], DataFrame]
) -> DataFrame:
    """Write the result of `build_df` to the shared folder, and clean up its intermediate tables and shuffle files."""
    path = f"{create_scratch_folder(spark, label)}/rows"
    previous_setting = spark.conf.get(SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(SHUFFLE_CLEANUP_SETTING, "true")
    try:
        with scratch_scope(spark):
            return store(build_df(), path)
    finally:
        spark.conf.set(SHUFFLE_CLEANUP_SETTING, previous_setting)
