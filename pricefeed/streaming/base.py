"""Shared streaming job infrastructure: checkpoints, triggers and exactly-once micro-batch processing."""

from abc import ABC, abstractmethod
from collections import Counter
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from pricefeed.sources import files
from pricefeed.sources.tables import IdempotencyKey, Table, partition_of
from pricefeed.workspace import scratch_scope

MOST_FOLDERS_PER_PARTITION = 32


def compact_partitions(
    table: Table, transform: Callable[[DataFrame], DataFrame] = lambda df: df
) -> None:
    """Compact partitions fragmented by many appends, so that later batches open fewer files."""
    folder_counts = Counter(map(partition_of, table.version().folders))
    if fragmented := {
        partition
        for partition, count in folder_counts.items()
        if count > MOST_FOLDERS_PER_PARTITION
    }:
        table.rewrite(transform, fragmented)


class StreamJob(ABC):
    """A job that stores its tables and checkpoints under `folder`, and resumes from them when restarted."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = files.qualify_path(spark, folder)

    @abstractmethod
    def apply(self, batch: DataFrame, idempotency_key: IdempotencyKey) -> None:
        """Apply one micro-batch to the tables.

        Spark replays the last batch after a failure, so every write must pass `idempotency_key` to let
        tables skip batches they have already committed. Scratch tables are dropped when the batch ends.
        """

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's output as of the last completed batch."""

    def start(
        self, source: DataFrame, interval: str | None = None
    ) -> list[StreamingQuery]:
        """Process `source` every `interval`, such as "1 minute", or by default process all available data and stop."""
        return [
            self._launch(
                source.writeStream.foreachBatch(self._on_batch), "tables", interval
            )
        ]

    def run(self, source: DataFrame, interval: str | None = None) -> None:
        """Like `start`, but block until termination. If one of the job's queries fails, all are stopped."""
        queries = running = self.start(source, interval)
        try:
            while running:
                running = [
                    query for query in running if not query.awaitTermination(timeout=1)
                ]
        finally:
            for query in queries:
                query.stop()

    def _on_batch(self, batch: DataFrame, batch_id: int) -> None:
        with scratch_scope(self.spark):
            self.apply(batch, IdempotencyKey("batch", batch_id))

    def _launch(
        self, writer: DataStreamWriter, checkpoint_name: str, interval: str | None
    ) -> StreamingQuery:
        writer = (
            writer.trigger(processingTime=interval)
            if interval
            else writer.trigger(availableNow=True)
        )
        return writer.option(
            "checkpointLocation", f"{self.folder}/progress/{checkpoint_name}"
        ).start()
