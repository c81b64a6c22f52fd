"""Replay historical data through a streaming job to backfill or rebuild its tables."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricefeed.sources import files
from pricefeed.sources.inputs import file_stream_reader
from pricefeed.streaming.base import StreamJob
from pricefeed.workspace import store

DEFAULT_NUM_BATCHES = 3


def replay(
    history: DataFrame,
    arrival_time: Column,
    job: StreamJob,
    num_batches: int = DEFAULT_NUM_BATCHES,
) -> DataFrame:
    """Replay `history` through `job` in `arrival_time` order, and return the job's result.

    The rows are split, unchanged, into batches covering equal date ranges. The job is started for each
    batch and stops after it, so every run but the first resumes from a checkpoint.
    """
    spark = history.sparkSession
    day = F.unix_date(arrival_time.cast("date"))
    first_day, last_day = history.agg(F.min(day), F.max(day)).first()
    if first_day is None:
        return job.result()

    staging_dir = f"{job.folder}/undelivered"
    input_dir = f"{job.folder}/inbox"
    batch_index = F.floor((day - first_day) * num_batches / (last_day - first_day + 1))
    files.make_folder(spark, input_dir)
    for index in range(num_batches):
        # Filter per batch to avoid a partitioned write, which would sort each task's entire input.
        if not store(
            history.filter(batch_index == index), f"{staging_dir}/delivery-{index}"
        ).isEmpty():
            files.rename(
                spark,
                f"{staging_dir}/delivery-{index}",
                f"{input_dir}/delivery-{index}",
            )
            job.run(file_stream_reader(spark).schema(history.schema).parquet(input_dir))
    return job.result()
