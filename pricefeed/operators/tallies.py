"""Collect the price totals and data quality problems for a load in a single pass over its archives.

Unzipping and parsing is by far the most expensive step of a load. A tally holds both the totals and
the problems, so validation, quarantine and publication all share one small result. It also ensures
that every observation is validated before those from other days are dropped, which a filter would
not guarantee because of predicate pushdown.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricefeed.functions.prices import UnitChange
from pricefeed.operators.means import DAY_KEY, observation_aggregates, merge_aggregates
from pricefeed.operators.observations import RAW_COLUMNS, classify, is_malformed
from pricefeed.sources.archives import scan_archives
from pricefeed.sources.feeds import Feed, day_of_period
from pricefeed.workspace import materialize_with_metric


class ArchiveSummary(NamedTuple):
    """Summary of a set of archives: `totals` per fuel and day, `problems`, and their distinct `reasons`."""

    totals: DataFrame
    problems: DataFrame
    reasons: set[str]


def summarize_archives(
    archives: DataFrame, feed: Feed, unit_change: UnitChange = UnitChange()
) -> ArchiveSummary:
    tally, reasons = materialize_with_metric(
        tally_archives(archives, feed, unit_change),
        F.collect_set("problem.reason"),
        "tally",
    )
    return ArchiveSummary(extract_totals(tally), extract_problems(tally), set(reasons))


def tally_archives(
    archives: DataFrame, feed: Feed, unit_change: UnitChange = UnitChange()
) -> DataFrame:
    """Aggregate archives into price totals per fuel and day, plus one row per `problem`.

    A daily archive contributes only observations dated on its own day, and its totals are keyed by
    `archive` and `archive_day`. Yearly archives are aggregated together, over all days they contain.
    """
    archive_day = (
        day_of_period(F.col("period")) if feed.is_daily else F.lit(None).cast("date")
    )
    classified_df = classify(
        scan_archives(archives.withColumn("archive_day", archive_day), ["archive_day"]),
        unit_change,
    )

    include_in_totals = F.col("reason").isNull()
    if feed.is_daily:
        include_in_totals &= F.col("date") == F.col("archive_day")
    problem = F.struct(
        "path",
        "ordinal",
        "station",
        *RAW_COLUMNS,
        F.coalesce("fault", "reason").alias("reason"),
    )
    return classified_df.groupBy(
        "archive_day",
        F.when(F.lit(feed.is_daily), F.col("path")).alias("archive"),
        F.when(F.col("fault").isNotNull() | is_malformed(), problem).alias("problem"),
        *(F.when(include_in_totals, F.col(name)).alias(name) for name in DAY_KEY),
    ).agg(*observation_aggregates())


def extract_totals(tally: DataFrame) -> DataFrame:
    """Return the totals per fuel and day, with the number of contributing daily `archives`."""
    partial_totals = tally.filter(F.col("date").isNotNull())
    return partial_totals.groupBy(*DAY_KEY).agg(
        *merge_aggregates(), F.count("archive").alias("archives")
    )


def extract_problems(tally: DataFrame) -> DataFrame:
    """Return one row per malformed observation and per unreadable or empty archive, with `path` and `reason`."""
    return tally.filter(F.col("problem").isNotNull()).select("problem.*")
