"""Streaming version of the daily ingestion job."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricefeed.jobs.facts import Overlap
from pricefeed.jobs.loading import LoadOptions, publish_totals
from pricefeed.jobs.warehouse import Warehouse
from pricefeed.ledger.runs import PUMP_PRICE_SOURCE_ID, Clock
from pricefeed.operators.means import DAY_KEY, TOTALS_SCHEMA, merge_totals
from pricefeed.operators.tallies import summarize_archives
from pricefeed.sources.landing import Landing
from pricefeed.sources.tables import IdempotencyKey, Table
from pricefeed.streaming.base import StreamJob
from pricefeed.workspace import materialize


class ArchiveIngest(StreamJob):
    """Merges each daily archive in `landing` into the warehouse's daily means, however late it arrives.

    The exact totals behind the means are stored under `folder`, so a late sector is added without rereading
    the others. Each micro-batch is recorded as a ledger run, which upserts only the affected fuels and dates
    and tags them with its lineage. Invalid input is quarantined.
    """

    def __init__(
        self,
        landing: Landing,
        warehouse: Warehouse,
        folder: str,
        clock: Clock = datetime.now,
        source_id: int = PUMP_PRICE_SOURCE_ID,
    ):
        super().__init__(landing.spark, folder)
        self.landing = landing
        self.warehouse = warehouse
        self.totals = Table(
            self.spark, f"{folder}/totals", TOTALS_SCHEMA, F.year("date")
        )
        self.clock = clock
        self.options = LoadOptions(Overlap.UPSERT, source_id=source_id)

    def apply(self, batch: DataFrame, idempotency_key: IdempotencyKey) -> None:
        # Other streams may write to the warehouse too, so namespace the idempotency key with this job's folder.
        namespaced_key = IdempotencyKey(
            f"{self.folder}#{idempotency_key.name}", idempotency_key.number
        )
        incoming_files = batch.unionByName(
            self._unreported_empty_files().select(batch.columns)
        )
        archives = incoming_files.withColumn(
            "period", self.landing.feed.period_of(F.col("path"))
        ).dropna(subset="period")
        with self.warehouse.ledger.entry(
            self.options.start_run(self.clock), self.clock
        ) as run:
            summary = summarize_archives(archives, self.landing.feed)
            self.warehouse.quarantine.keep(
                summary.problems, summary.reasons, run.run_id, namespaced_key
            )
            batch_totals = materialize(summary.totals.drop("archives"), "totals")
            years = self.totals.partitions_of(batch_totals)

            def read_affected_totals() -> DataFrame:
                return self.totals.read(years).join(
                    batch_totals, list(DAY_KEY), "left_semi"
                )

            self.totals.upsert(
                materialize(
                    merge_totals(read_affected_totals().unionByName(batch_totals))
                ),
                DAY_KEY,
                idempotency_key,
            )
            publish_totals(
                read_affected_totals(),
                self.warehouse,
                run,
                self.options,
                namespaced_key,
            )

    def _unreported_empty_files(self) -> DataFrame:
        return self.landing.empty_files().join(
            self.warehouse.quarantine.archives.read(), "path", "left_anti"
        )

    def result(self) -> DataFrame:
        published = self.warehouse.facts.read().join(self.totals.read(), list(DAY_KEY))
        return published.select(*DAY_KEY, "average_price", "observations")
