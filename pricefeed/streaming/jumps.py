"""Alerts on sudden price jumps."""

from datetime import datetime
from decimal import Decimal
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pricefeed.functions.times import timestamp_ntz_literal
from pricefeed.operators.observations import (
    QUOTE_SCHEMA,
    SERIES_KEY,
    accepted_observations,
    last_quotes,
    filter_valid_quotes,
)
from pricefeed.operators.sequences import drop_out_of_order, with_previous
from pricefeed.operators.sizing import (
    GROUP_LIMIT,
    apply_by_group_size,
    prepare_lookup_table,
)
from pricefeed.sources.tables import IdempotencyKey, Table
from pricefeed.streaming.base import StreamJob, compact_partitions
from pricefeed.workspace import (
    materialize,
    materialize_with_metric,
    repartition_by_row_count,
)

JUMP_THRESHOLD = Decimal("0.10")


class PriceJumpAlerts(StreamJob):
    """Alerts when the relative change from a station's last known price exceeds `threshold`.

    Raw observations must arrive in `received_at` order, with no `received_at` value split across batches.
    A price is accepted only if its event time is later than that of all earlier arrivals. State is kept
    in a table and compared using window functions, because a stateful function would have to sort all of a
    skewed station's rows in one task. Each batch loads state only for its own series and appends only the
    updated prices; superseded rows are removed by periodic compaction.
    """

    ALERTS = (
        "station_id bigint, fuel_type string, updated_at timestamp_ntz, price double, "
        "received_at timestamp_ntz, previous_at timestamp_ntz, previous_price double"
    )

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        threshold: Decimal = JUMP_THRESHOLD,
        group_limit: int = GROUP_LIMIT,
    ):
        super().__init__(spark, folder)
        self.known = Table(spark, f"{folder}/known", QUOTE_SCHEMA)
        self.alerts = Table(
            spark, f"{folder}/alerts", self.ALERTS, F.year("received_at")
        )
        self.share = threshold
        self.group_limit = group_limit

    def apply(self, batch: DataFrame, idempotency_key: IdempotencyKey) -> None:
        incoming_quotes = filter_valid_quotes(accepted_observations(batch)).select(
            *self.known.schema.names, "received_at"
        )
        prices, n_prices = materialize_with_metric(incoming_quotes, F.count("*"))
        # Known prices get the minimum `received_at`, so they count as arriving before every row in the batch.
        min_timestamp = timestamp_ntz_literal(datetime.min)
        if self.known.version().folders:
            affected_state = self.known.read().join(
                prepare_lookup_table(prices.select(*SERIES_KEY).distinct()),
                [*SERIES_KEY],
                "semi",
            )
            known_prices, n_known = materialize_with_metric(
                last_quotes(affected_state), F.count("*")
            )
            prices = prices.unionByName(
                known_prices.withColumn("received_at", min_timestamp)
            )
            n_prices = n_prices + n_known
        keyed_prices = prices.withColumn("series", F.xxhash64(*SERIES_KEY))
        changes = materialize(
            apply_by_group_size(
                keyed_prices,
                "series",
                partial(self._jumps, n_prices=n_prices),
                self.group_limit,
            )
        )
        # Write alerts first: if the batch is retried, they must be computed from the state before the batch.
        self.alerts.append(changes.filter("is_jump"), idempotency_key)
        self.known.append(
            changes.filter(F.col("is_last") & (F.col("received_at") > min_timestamp)),
            idempotency_key,
        )
        compact_partitions(self.known, last_quotes)
        compact_partitions(self.alerts)

    def _jumps(
        self, keyed_prices: DataFrame, small_groups: bool, n_prices: int
    ) -> DataFrame:
        """Return the prices that trigger an alert (`is_jump`) or are the latest in their series (`is_last`)."""
        prices = keyed_prices.drop("series")
        if small_groups:
            # A task buffers each row twice: once for the descending sort and once for the ascending sort.
            prices = repartition_by_row_count(prices, SERIES_KEY, 2 * n_prices)
        in_order_prices = drop_out_of_order(
            _build_price_timelines(prices, small_groups),
            SERIES_KEY,
            "updated_at",
            "received_at",
            small_groups,
        )
        previous_price = F.col("previous.price")
        return (
            with_previous(
                in_order_prices, SERIES_KEY, "updated_at", ["price"], small_groups
            )
            .withColumn(
                "is_jump",
                F.abs(F.col("price") - previous_price) > previous_price * self.share,
            )
            .filter("is_jump OR is_last")
            .withColumns(
                {
                    "previous_at": F.col("previous.updated_at"),
                    "previous_price": previous_price,
                }
            )
            .drop("previous")
        )

    def result(self) -> DataFrame:
        return self.alerts.read()


def _build_price_timelines(prices: DataFrame, small_groups: bool) -> DataFrame:
    """Deduplicate by series and event time, keeping the earliest arrival and breaking ties by highest price.

    `is_last` marks the latest event time in each series. With `small_groups`, rows are sorted latest first,
    so that `drop_out_of_order` needs no additional shuffle or sort.
    """
    if small_groups:
        latest_first = Window.partitionBy(*SERIES_KEY).orderBy(
            F.desc("updated_at"), "received_at", F.desc("price")
        )
        return (
            prices.withColumn("next_time", F.lag("updated_at").over(latest_first))
            .withColumn("is_last", F.col("next_time").isNull())
            .filter("is_last OR next_time > updated_at")
            .drop("next_time")
        )
    key = [*SERIES_KEY, "updated_at"]
    first_seen = F.min(
        F.struct("received_at", (-F.col("price")).alias("negated"))
    ).alias("first")
    timelines = materialize(
        prices.groupBy(*key)
        .agg(first_seen)
        .select(*key, (-F.col("first.negated")).alias("price"), "first.received_at")
    )
    latest_times = timelines.groupBy(*SERIES_KEY).agg(
        F.max("updated_at").alias("updated_at")
    )
    return timelines.join(
        prepare_lookup_table(latest_times.withColumn("is_last", F.lit(True))),
        key,
        "left",
    )
