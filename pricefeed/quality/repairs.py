"""Recover data lost to strict validation: rejected rows with an unambiguous repair, and spelling variants.

Loads never apply repairs automatically. These results are intended for manual review, or as input to
`RestatedMeans`.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricefeed.functions.names import normalize_name
from pricefeed.functions.prices import (
    PRICE_TYPE,
    UnitChange,
    convert_to_euros,
    is_plausible,
    parse_amount,
    is_missing_price,
)
from pricefeed.functions.times import parse_time
from pricefeed.operators.means import price_totals, merge_aggregates, with_average
from pricefeed.operators.observations import RAW_COLUMNS, rejected
from pricefeed.operators.sizing import prepare_lookup_table
from pricefeed.quality.observations import most_frequent, count_labels
from pricefeed.workspace import materialize

FEED_TIME_ZONE = "Europe/Paris"

# Patterns for a timestamp with a UTC offset, and for the formatting found in manually entered prices.
ZONED_TIME = r"\A(.{19,26})(Z|[+-](?:0\d|1[0-4]):[0-5]\d)\z"
CURRENCY_SIGN = r" *€ *\z"
THOUSANDS_SEPARATOR = r"(?<=\d)[ ,](?=\d{3}(?!\d))"


def _candidate_prices(text: Column) -> Column:
    """Return the distinct plausible prices in euros that `text` can be parsed as.

    A comma may be a decimal or thousands separator. A euro sign determines the unit; without one, a
    malformed price may be in either of the feed's units, regardless of the year.
    """
    stripped = F.regexp_replace(text, CURRENCY_SIGN, "")
    variants = F.regexp_replace(stripped, THOUSANDS_SEPARATOR, ""), F.replace(
        stripped, F.lit(","), F.lit(".")
    )
    amounts = [parse_amount(variant) for variant in variants]
    rescaled = (
        F.when(stripped == text, (amount / UnitChange().divisor).cast(PRICE_TYPE))
        for amount in amounts
    )
    return F.array_distinct(F.filter(F.array(*amounts, *rescaled), is_plausible))


def _local_time_text(text: Column, time_zone: str) -> Column:
    naive_time, offset = (F.regexp_extract(text, ZONED_TIME, group) for group in (1, 2))
    return F.coalesce(
        F.convert_timezone(offset, F.lit(time_zone), parse_time(naive_time)).cast(
            "string"
        ),
        text,
    )


def repaired(raw_df: DataFrame, time_zone: str = FEED_TIME_ZONE) -> DataFrame:
    """Return the repairable rejected rows as typed observations, listing the affected attributes in `repaired`.

    A missing name is looked up by code, and a missing code is allowed. A timestamp with an offset is converted
    to the feed's `time_zone`. A price may have a comma, spaces as thousands separators, a euro sign or the other
    unit. Unless it is "nan", it must parse to exactly one plausible value, or the row stays rejected.
    """
    canonical_names = (
        count_labels(raw_df).groupBy("id").agg(most_frequent("nom").alias("usual_nom"))
    )
    repaired_columns = {
        "fuel_type": F.coalesce("nom", "usual_nom"),
        "updated_at": parse_time(_local_time_text(F.col("maj"), time_zone)),
        "readings": _candidate_prices(F.col("valeur")),
    }
    price = F.get("readings", 0)
    repair_flags = {
        "nom": F.col("nom").isNull(),
        "id": F.col("id").isNull(),
        "maj": parse_time(F.col("maj")).isNull(),
        "valeur": ~price.eqNullSafe(
            convert_to_euros(parse_amount(F.col("valeur")), F.col("updated_at"))
        ),
    }
    return (
        rejected(raw_df)
        .join(prepare_lookup_table(canonical_names), "id", "left")
        .withColumns(repaired_columns)
        .dropna(subset=["fuel_type", "updated_at"])
        .filter((F.size("readings") == 1) | is_missing_price(F.col("valeur")))
        .select(
            *(name for name in raw_df.columns if name not in RAW_COLUMNS),
            F.concat_ws(
                ",", *(F.when(flag, name) for name, flag in repair_flags.items())
            ).alias("repaired"),
            "fuel_type",
            "updated_at",
            F.col("updated_at").cast("date").alias("date"),
            price.alias("price"),
        )
    )


def means_by_normalized_name(observations: DataFrame) -> DataFrame:
    """Compute daily means, merging case, whitespace and Unicode variants of a name under the most frequent one."""
    totals = materialize(
        price_totals(observations).withColumn(
            "spelling", normalize_name(F.col("fuel_type"))
        ),
        "totals",
    )
    canonical_names = (
        totals.groupBy("spelling", "fuel_type")
        .agg(F.sum("observations").alias("observations"))
        .groupBy("spelling")
        .agg(most_frequent("fuel_type").alias("usual_name"))
    )
    merged_totals = (
        totals.join(canonical_names, "spelling")
        .groupBy(F.col("usual_name").alias("fuel_type"), "date")
        .agg(*merge_aggregates(), F.count("*").alias("spellings"))
    )
    return with_average(merged_totals).select(
        "fuel_type", "date", "average_price", "observations", "spellings"
    )
