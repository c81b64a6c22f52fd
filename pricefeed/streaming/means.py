"""Streaming aggregation of daily mean prices."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pricefeed.functions.prices import compute_rounded_mean
from pricefeed.operators.means import DAY_KEY
from pricefeed.operators.observations import accepted_observations, filter_priced
from pricefeed.sources.tables import IdempotencyKey, Table
from pricefeed.streaming.base import StreamJob
from pricefeed.workspace import materialize

ALLOWED_LATENESS_DAYS = 3


class LiveDailyMeans(StreamJob):
    """Maintains each fuel's daily mean from raw observations, routing rows past the allowed lateness to a side output.

    Lateness is based on each row's `received_at`, so it does not depend on batch boundaries. Spark's state
    store holds one total per fuel and day, and each batch upserts the days whose totals changed.
    """

    SCHEMA = "fuel_type string, date date, average_price double, observations bigint, late_observations bigint"

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        allowed_lateness_days: int = ALLOWED_LATENESS_DAYS,
    ):
        super().__init__(spark, folder)
        self.means = Table(spark, f"{folder}/means", self.SCHEMA, F.year("date"))
        self.late_path = f"{self.folder}/late"
        self.days_kept_open = allowed_lateness_days

    def start(
        self, source: DataFrame, interval: str | None = None
    ) -> list[StreamingQuery]:
        observations = filter_priced(accepted_observations(source))
        is_late = (
            F.datediff(F.col("received_at").cast("date"), "date") > self.days_kept_open
        )
        totals = observations.groupBy(*DAY_KEY).agg(
            F.sum(F.when(~is_late, F.col("price"))).alias("price_sum"),
            F.count_if(~is_late).alias("observations"),
            F.count_if(is_late).alias("late_observations"),
        )
        means_writer = totals.writeStream.outputMode("update").foreachBatch(
            self._on_batch
        )
        late_writer = (
            observations.filter(is_late)
            .writeStream.format("parquet")
            .option("path", self.late_path)
        )
        return [
            self._launch(means_writer, "means", interval),
            self._launch(late_writer, "late", interval),
        ]

    def apply(self, batch: DataFrame, idempotency_key: IdempotencyKey) -> None:
        totals = materialize(batch)
        means = totals.withColumn(
            "average_price",
            compute_rounded_mean(F.col("price_sum"), F.col("observations")),
        )
        self.means.upsert(means, DAY_KEY, idempotency_key)

    def result(self) -> DataFrame:
        return self.means.read()

    def late_observations(self) -> DataFrame:
        return self.spark.read.parquet(self.late_path)
