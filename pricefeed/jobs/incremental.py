"""Tables updated incrementally by merging each batch, without reprocessing earlier batches."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricefeed.operators.means import (
    DAY_KEY,
    TOTALS_SCHEMA,
    price_totals,
    merge_aggregates,
    with_average,
)
from pricefeed.operators.observations import QUOTE_SCHEMA, last_quotes, filter_priced
from pricefeed.sources import files
from pricefeed.sources.tables import IdempotencyKey, Table
from pricefeed.workspace import materialize, create_scratch_folder, scratch_scope


class RestatedMeans:
    """Published daily means that late-arriving observations may restate.

    Each row stores the exact totals for its mean, so an incremental merge matches a full rebuild.
    """

    SCHEMA = f"{TOTALS_SCHEMA}, average_price double, previous_price double, added bigint, load_number int"

    def __init__(self, spark: SparkSession, path: str):
        self.table = Table(spark, path, self.SCHEMA, partition=F.year("date"))

    def merge(self, observations: DataFrame, load_number: int) -> None:
        """Merge one load idempotently. Load numbers must increase; an already processed number is skipped."""
        with scratch_scope(self.table.spark):
            new_totals = materialize(price_totals(filter_priced(observations)))
            self.table.merge(
                new_totals,
                lambda existing: self._restate(existing, new_totals, load_number),
                IdempotencyKey("load", load_number),
            )

    @staticmethod
    def _restate(
        existing: DataFrame, new_totals: DataFrame, load_number: int
    ) -> DataFrame:
        matched = existing.join(new_totals, list(DAY_KEY), "left_semi").drop("added")
        restated = (
            matched.unionByName(
                new_totals.withColumn("added", F.col("prices")),
                allowMissingColumns=True,
            )
            .groupBy(*DAY_KEY)
            .agg(
                *merge_aggregates(),
                F.max("average_price").alias("previous_price"),
                F.sum("added").alias("added"),
                F.lit(load_number).alias("load_number"),
            )
        )
        return existing.join(new_totals, list(DAY_KEY), "left_anti").unionByName(
            with_average(restated)
        )

    def latest_restatement(self) -> DataFrame:
        """Return every mean before (`first_price`) and after the latest load, with the merge action applied."""
        version = self.table.version()
        in_latest_load = F.col("load_number") == version.steps.get("load", 0)
        action = (
            F.when(~in_latest_load, "kept")
            .when(F.col("previous_price").isNull(), "inserted")
            .otherwise("restated")
        )
        return self.table.read(version=version.number).select(
            *DAY_KEY,
            F.when(in_latest_load, F.col("previous_price"))
            .otherwise(F.col("average_price"))
            .alias("first_price"),
            "average_price",
            F.when(in_latest_load, F.col("added")).otherwise(0).alias("added"),
            action.alias("action"),
        )


class CurrentPrices:
    """The latest quote per station and fuel.

    A merge keeps the latest timestamp and breaks ties by the highest price, so merges are
    idempotent and independent of batch order.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.table = Table(spark, path, QUOTE_SCHEMA)

    def merge(self, batch: DataFrame, batch_name: str) -> None:
        """Upsert typed observations, unless a batch with this name has already been merged."""
        batch = batch.select(*self.table.schema.names)
        self.table.rewrite(
            lambda existing: last_quotes(existing.unionByName(batch)),
            step=IdempotencyKey(batch_name),
        )

    def merge_by_quarter(self, observations: DataFrame) -> None:
        """Merge historical observations one `received_at` quarter at a time, resuming after an interruption.

        The input is scanned once and reduced to each quarter's latest quotes before it is partitioned.
        """
        spark = self.table.spark
        quarter = F.trunc(F.col("received_at").cast("date"), "quarter")
        batches = last_quotes(
            observations.withColumn("quarter", quarter), per=["quarter"]
        )
        with scratch_scope(spark):
            folder = create_scratch_folder(spark, "quarters")
            batches.write.partitionBy("quarter").parquet(f"{folder}/batches")
            for name in files.list_folder(spark, f"{folder}/batches"):
                if name.startswith("quarter="):
                    self.merge(
                        spark.read.schema(QUOTE_SCHEMA).parquet(
                            f"{folder}/batches/{name}"
                        ),
                        name,
                    )

    def read(self) -> DataFrame:
        return self.table.read().withColumn("price", F.col("price").cast("double"))
