"""Parse the feed's four raw string columns into typed observations and quotes.

A raw observation has `nom` (fuel name), `id` (fuel code), `maj` (time) and `valeur` (price). It is

* incomplete if any of the four is null,
* malformed if its time or price cannot be parsed,
* accepted otherwise, and priced unless the price is "nan".

A quote is the highest positive price that a known station set for one fuel at one timestamp.
"""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricefeed.functions.prices import (
    PRICE_TYPE,
    UnitChange,
    convert_to_euros,
    parse_amount,
    is_missing_price,
)
from pricefeed.functions.times import parse_time

RAW_COLUMNS = ("nom", "id", "maj", "valeur")
SERIES_KEY = ("station_id", "fuel_type")
QUOTE_SCHEMA = (
    f"station_id bigint, fuel_type string, updated_at timestamp_ntz, price {PRICE_TYPE}"
)

# A quote is considered active on its own day and the following 29 days, unless superseded.
QUOTE_LIFE_DAYS = 30

INCOMPLETE = "incomplete"
BAD_PRICE = "bad_price"
BAD_TIME = "bad_time"


def _is_complete() -> Column:
    has_name, has_code, has_time, has_price = (
        F.col(name).isNotNull() for name in RAW_COLUMNS
    )
    return has_name & has_code & has_time & has_price


def is_malformed() -> Column:
    """Return whether a classified row has a malformed time or price. The result is never null."""
    return F.coalesce(F.col("reason").isin(BAD_PRICE, BAD_TIME), F.lit(False))


def classify(raw_df: DataFrame, unit_change: UnitChange = UnitChange()) -> DataFrame:
    """Add `fuel_type`, `updated_at`, `date`, `price` in euros and a rejection `reason` (null if accepted).

    No rows are dropped and invalid input never raises, so callers decide how to handle bad rows.
    """
    parsed = F.struct(
        parse_time(F.col("maj")).alias("updated_at"),
        parse_amount(F.col("valeur")).alias("amount"),
    )
    reason = (
        F.when(~_is_complete(), INCOMPLETE)
        .when(F.col("amount").isNull() & ~is_missing_price(F.col("valeur")), BAD_PRICE)
        .when(F.col("updated_at").isNull(), BAD_TIME)
    )
    # A single-row generator stops Spark from duplicating the parsing expressions in every downstream filter.
    return (
        raw_df.select("*", F.inline(F.array(parsed)))
        .withColumns(
            {
                "fuel_type": F.col("nom"),
                "date": F.col("updated_at").cast("date"),
                "price": convert_to_euros(
                    F.col("amount"), F.col("updated_at"), unit_change
                ),
                "reason": reason,
            }
        )
        .drop("amount")
    )


def accepted_observations(
    raw_df: DataFrame, unit_change: UnitChange = UnitChange()
) -> DataFrame:
    """Return accepted observations with typed columns replacing the raw ones. A "nan" price becomes null."""
    complete_df = raw_df.filter(_is_complete())
    return (
        classify(complete_df, unit_change)
        .filter(F.col("reason").isNull())
        .drop("reason", *RAW_COLUMNS)
    )


def rejected(raw_df: DataFrame) -> DataFrame:
    """Return the raw rows that `accepted_observations` excludes, with their rejection `reason`."""
    return (
        classify(raw_df)
        .filter(F.col("reason").isNotNull())
        .select(*raw_df.columns, "reason")
    )


def filter_by_date_range(
    raw_df: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Filter raw rows to an inclusive date range.

    Well-formed timestamps sort lexicographically, so the filter needs no parsing and is pushed down to the scan.
    """
    end_exclusive = end_date + timedelta(days=1)
    return raw_df.filter(
        (F.col("maj") >= start_date.isoformat())
        & (F.col("maj") < end_exclusive.isoformat())
    )


def filter_priced(observations: DataFrame) -> DataFrame:
    return observations.filter(F.col("price").isNotNull())


def filter_valid_quotes(observations: DataFrame) -> DataFrame:
    """Keep observations with a non-null station ID and a positive price."""
    return observations.filter(F.col("station_id").isNotNull() & (F.col("price") > 0))


def quotes(observations: DataFrame, small: bool = False) -> DataFrame:
    """Deduplicate valid observations to the highest `price` per station, fuel and `updated_at`, and add `date`.

    Set `small` if every series is known to fit in one task. Each series is then sorted in full, so
    downstream windows over the series key need no additional shuffle.
    """
    df = filter_valid_quotes(observations).select(*SERIES_KEY, "updated_at", "price")
    if small:
        next_time = F.lead("updated_at").over(
            Window.partitionBy(*SERIES_KEY).orderBy("updated_at", "price")
        )
        df = (
            df.withColumn("outbid", next_time.eqNullSafe(F.col("updated_at")))
            .filter("NOT outbid")
            .drop("outbid")
        )
    else:
        df = df.groupBy(*SERIES_KEY, "updated_at").agg(F.max("price").alias("price"))
    return df.withColumn("date", F.col("updated_at").cast("date"))


def last_quotes(observations: DataFrame, per: Sequence[str] = ()) -> DataFrame:
    """Return the latest quote for each station and fuel, optionally grouped by the period columns in `per`."""
    keys = [*SERIES_KEY, *per]
    latest = F.max(F.struct("updated_at", "price")).alias("latest")
    return (
        filter_valid_quotes(observations)
        .groupBy(*keys)
        .agg(latest)
        .select(*keys, "latest.*")
    )
