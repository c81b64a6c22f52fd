"""Exact ranks, medians and percentiles per group, for groups of any size.

Spark's built-in exact `percentile` holds all distinct values of a group in one task's memory. This
module first aggregates rows into value counts. If a group still has too many distinct values for one
task, they are split into narrow buckets (the `band` column): the group's task receives only one count
per bucket, and each bucket is sorted independently.
"""

from collections.abc import Callable, Mapping, Sequence
from decimal import Decimal
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricefeed.operators.sizing import GROUP_LIMIT, find_skewed_keys
from pricefeed.workspace import materialize

# Buckets per factor of e, chosen so that all prices and price ratios fit in 350,000 buckets.
BUCKETS_PER_LOG_UNIT = 8192

RankRangeFilter = Callable[[Column, Column], Column]


def count_values(
    df: DataFrame, keys: Sequence[str], value: Column, weight: Column | None = None
) -> DataFrame:
    """Materialize each group's distinct non-null `value`s with their total `weight` (row count by default)."""
    weight_agg = F.count("*") if weight is None else F.sum(weight)
    value_counts = df.groupBy(*keys, value.alias("value")).agg(
        weight_agg.alias("weight")
    )
    return materialize(value_counts.filter(F.col("value").isNotNull()), "value-counts")


def rank_values(
    counts: DataFrame,
    keys: Sequence[str],
    rank_filter: RankRangeFilter | None = None,
    group_limit: int = GROUP_LIMIT,
) -> DataFrame:
    """Add `below` (the weight of the group's smaller values) and the group's `total` weight to value counts.

    The optional `rank_filter(below, weight)` selects the rank ranges to keep. Other values are dropped,
    and buckets with no matching rank are pruned before sorting.
    """
    if find_skewed_keys(counts, keys, group_limit).isEmpty():
        ranked_df = _with_cumulative_weights(counts, keys, "value")
    else:
        ranked_df = _rank_by_bucket(counts, keys, rank_filter)
    return _filter_ranks(ranked_df, rank_filter)


def _filter_ranks(
    ranked_df: DataFrame, rank_filter: RankRangeFilter | None
) -> DataFrame:
    return (
        ranked_df.filter(rank_filter(F.col("below"), F.col("weight")))
        if rank_filter
        else ranked_df
    )


def _cumulative_weight(end: int, keys: Sequence[str], order_col: str) -> Column:
    return F.sum("weight").over(
        Window.partitionBy(*keys)
        .orderBy(order_col)
        .rowsBetween(Window.unboundedPreceding, end)
    )


def _weight_below(keys: Sequence[str], order_col: str) -> Column:
    return _cumulative_weight(Window.currentRow, keys, order_col) - F.col("weight")


def _with_cumulative_weights(
    counts: DataFrame, keys: Sequence[str], order_col: str
) -> DataFrame:
    total = _cumulative_weight(Window.unboundedFollowing, keys, order_col)
    return counts.withColumns({"below": _weight_below(keys, order_col), "total": total})


def _rank_by_bucket(
    counts: DataFrame, keys: Sequence[str], rank_filter: RankRangeFilter | None
) -> DataFrame:
    value = F.col("value").cast("double")
    bucketed_df = counts.withColumn(
        "band", F.floor(F.signum(value) * F.log1p(F.abs(value)) * BUCKETS_PER_LOG_UNIT)
    )
    bucket_key = [*keys, "band"]
    bucket_weights = bucketed_df.groupBy(*bucket_key).agg(
        F.sum("weight").alias("weight")
    )
    offsets = _filter_ranks(
        _with_cumulative_weights(bucket_weights, keys, "band"), rank_filter
    ).drop("weight")
    return (
        bucketed_df.join(offsets, bucket_key)
        .withColumn("below", F.col("below") + _weight_below(bucket_key, "value"))
        .drop("band")
    )


def percentiles(
    counts: DataFrame,
    keys: Sequence[str],
    quantiles: Mapping[str, float],
    group_limit: int = GROUP_LIMIT,
) -> DataFrame:
    """Return one row per group of value counts, with its `total` weight and a column per named quantile.

    Quantile q lies at position q * (total - 1) of the ascending values, with linear interpolation.
    Decimal values give exact decimal results.
    """
    return _interpolate(
        rank_values(counts, keys, _build_percentile_filter(quantiles), group_limit),
        keys,
        quantiles,
    )


def _percentile_position(quantile: float) -> tuple[Column, int]:
    """Return a percentile's zero-based position as an integer numerator and denominator."""
    numerator, denominator = Decimal(str(quantile)).as_integer_ratio()
    return (F.col("total") - 1) * numerator, denominator


def _overlaps_percentile(quantile: float, below: Column, weight: Column) -> Column:
    numerator, denominator = _percentile_position(quantile)
    return ((below - 1) * denominator < numerator) & (
        numerator < (below + weight) * denominator
    )


def _build_percentile_filter(quantiles: Mapping[str, float]) -> RankRangeFilter:
    return lambda below, weight: reduce(
        or_, (_overlaps_percentile(q, below, weight) for q in quantiles.values())
    )


def _interpolate(
    ranked_df: DataFrame, keys: Sequence[str], quantiles: Mapping[str, float]
) -> DataFrame:
    def compute_percentile(quantile: float) -> Column:
        numerator, denominator = _percentile_position(quantile)
        fraction = (numerator % denominator).cast(
            f"decimal({len(str(denominator))},0)"
        ) * (1 / Decimal(denominator))
        adjacent_value = F.when(
            _overlaps_percentile(quantile, F.col("below"), F.col("weight")),
            F.col("value"),
        )
        return (
            F.min(adjacent_value)
            + (F.max(adjacent_value) - F.min(adjacent_value)) * fraction
        )

    return ranked_df.groupBy(*keys, "total").agg(
        *(compute_percentile(q).alias(name) for name, q in quantiles.items())
    )


def medians(
    df: DataFrame,
    keys: Sequence[str],
    value: Column,
    output_col: str,
    weight: Column | None = None,
    small: bool = False,
) -> DataFrame:
    """Return the median as `output_col` and the value count as `total` for each group with a non-null value.

    Set `small` if every group is known to fit in one task. Rows are then sorted without pre-aggregation.
    """
    quantiles = {output_col: 0.5}
    if not small:
        return percentiles(count_values(df, keys, value, weight), keys, quantiles)
    weighted_df = df.select(
        *keys,
        value.alias("value"),
        (F.lit(1) if weight is None else weight).alias("weight"),
    )
    ranked_df = _with_cumulative_weights(
        weighted_df.filter(F.col("value").isNotNull()), keys, "value"
    )
    return _interpolate(
        _filter_ranks(ranked_df, _build_percentile_filter(quantiles)), keys, quantiles
    )
