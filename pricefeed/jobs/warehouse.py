"""The tables that the jobs write to."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricefeed.jobs.facts import CatalogFactTable, FactTable
from pricefeed.ledger.runs import Ledger, TableLedger
from pricefeed.operators.observations import BAD_PRICE, BAD_TIME
from pricefeed.sources.tables import IdempotencyKey, Table
from pricefeed.sources.unzip import UNREADABLE

DEFAULT_TABLE_NAME = "pricefeed.daily_prices"

QUARANTINED_ARCHIVES_SCHEMA = "run_id string, path string, reason string"
QUARANTINED_OBSERVATIONS_SCHEMA = (
    "run_id string, path string, ordinal bigint, station string, "
    "nom string, id string, maj string, valeur string, reason string"
)


class Quarantine:
    """Quarantine tables for unreadable `archives` and malformed `observations`, including their raw text."""

    def __init__(self, spark: SparkSession, folder: str):
        self.archives = Table(spark, f"{folder}/archives", QUARANTINED_ARCHIVES_SCHEMA)
        self.observations = Table(
            spark, f"{folder}/observations", QUARANTINED_OBSERVATIONS_SCHEMA
        )

    def keep(
        self,
        rejected_df: DataFrame,
        reasons: set[str],
        run_id: str,
        idempotency_key: IdempotencyKey | None = None,
    ) -> None:
        """Quarantine `rejected_df`. The caller passes the `reasons` present, so tables with no new rows are skipped."""
        rejected_df = rejected_df.withColumn("run_id", F.lit(run_id))
        for table, table_reasons in [
            (self.archives, UNREADABLE),
            (self.observations, (BAD_PRICE, BAD_TIME)),
        ]:
            if reasons.intersection(table_reasons):
                table.append(
                    rejected_df.filter(F.col("reason").isin(*table_reasons)),
                    idempotency_key,
                )


@dataclass(frozen=True)
class Warehouse:
    facts: FactTable | CatalogFactTable
    ledger: Ledger
    quarantine: Quarantine

    @classmethod
    def at(
        cls,
        spark: SparkSession,
        folder: str,
        table_name: str = DEFAULT_TABLE_NAME,
        ledger: Ledger | None = None,
        table_format: str | None = None,
    ) -> "Warehouse":
        """Return a warehouse with all tables stored under `folder`.

        Pass a `ledger` to record runs elsewhere, such as in a database, and a `table_format` to make
        the fact table a regular catalog table.
        """
        if table_format:
            facts = CatalogFactTable(
                spark, f"{folder}/facts-{table_format}", table_name, table_format
            )
        else:
            facts = FactTable(spark, f"{folder}/facts", table_name)
        return cls(
            facts,
            ledger or TableLedger(spark, f"{folder}/ledger"),
            Quarantine(spark, f"{folder}/quarantine"),
        )
