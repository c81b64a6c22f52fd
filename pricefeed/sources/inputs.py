"""Readers for the input tables in a data directory, each stored as `<table_name>.parquet`."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from pricefeed.operators.observations import accepted_observations
from pricefeed.schemas import INPUT_TABLES


def input_path(data_dir: str, table_name: str) -> str:
    return f"{data_dir}/{table_name}.parquet"


def read_input(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return spark.read.schema(INPUT_TABLES[table_name]).parquet(
        input_path(data_dir, table_name)
    )


def read_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the accepted observations from `price_updates`, with typed columns and prices in euros."""
    return accepted_observations(read_input(spark, data_dir, "price_updates"))


def file_stream_reader(
    spark: SparkSession, max_files_per_batch: int | None = None
) -> DataStreamReader:
    """Return a streaming reader that discovers files recursively, regardless of modification time."""
    # By default, a file stream ignores files more than a week older than the newest file it has seen.
    reader = spark.readStream.options(recursiveFileLookup=True, maxFileAge="36500d")
    return (
        reader.option("maxFilesPerTrigger", max_files_per_batch)
        if max_files_per_batch
        else reader
    )
