"""Skew-resistant window operations that avoid sorting a key's entire time series in one task.

A window partitioned by station would send all rows of a high-volume station to one task. These
operators instead sort the rows globally, split them into fixed-size slices, and run in two stages:
within each slice, then across slices, where a key's task sees at most two rows per slice.

Set `small` if every series is known to fit in one task, to use a single ordinary window instead.
Keys must not be null, and the ordering columns must uniquely identify the rows of each key.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricefeed.operators.sizing import GROUP_LIMIT
from pricefeed.workspace import materialize

ROWS_PER_SLICE = GROUP_LIMIT


def _assign_range_partitions(df: DataFrame, order_cols: Sequence[str]) -> DataFrame:
    """Add a `slice` ID that increases with `order_cols`, materialized so that all consumers see the same IDs."""
    slice_id = F.call_function(
        "div", F.monotonically_increasing_id(), F.lit(ROWS_PER_SLICE)
    )
    return materialize(df.orderBy(*order_cols).withColumn("slice", slice_id), "slices")


def with_previous(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    value_cols: Sequence[str],
    small: bool = False,
) -> DataFrame:
    """Add `previous`, a struct of the preceding row's `time_col` and `value_cols` (null for a key's first row)."""
    row_struct = F.struct(time_col, *value_cols)

    def lag_row(partition_cols: Sequence[str]) -> Column:
        return F.lag(row_struct).over(
            Window.partitionBy(*partition_cols).orderBy(time_col)
        )

    if small:
        return df.withColumn("previous", lag_row(keys))

    sliced_df = _assign_range_partitions(df, [*keys, time_col])
    slice_key = ["slice", *keys]
    previous_slice_ends = (
        sliced_df.groupBy(*slice_key)
        .agg(
            *(F.max_by(name, time_col).alias(name) for name in [time_col, *value_cols])
        )
        .select(*slice_key, lag_row(keys).alias("handover"))
    )
    return (
        sliced_df.withColumn("previous", lag_row(slice_key))
        .join(previous_slice_ends, slice_key)
        .select(*df.columns, F.coalesce("previous", "handover").alias("previous"))
    )


def collapse_runs(
    df: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[str],
    value_col: str,
    small: bool = False,
) -> DataFrame:
    """Run-length encode each key's rows, collapsing consecutive rows with equal `value_col` into one.

    The result has the keys, the value, the run `length` in rows and three structs of `order_cols`:
    the run's `first` and `last` rows, and the `next` row after it, which is null for the final run.
    """
    order_struct = F.struct(*order_cols)
    df = df.select(*keys, value_col, *order_cols)
    initial_run_cols = {
        "first": order_struct,
        "next": F.when(F.lit(False), order_struct),
        "length": F.lit(1),
    }
    if small:
        runs = _merge_adjacent_runs(
            df.withColumns(initial_run_cols), keys, order_cols, value_col
        )
    else:
        slice_key = ["slice", *keys]
        runs = _merge_adjacent_runs(
            _assign_range_partitions(df, [*keys, *order_cols]).withColumns(
                initial_run_cols
            ),
            slice_key,
            order_cols,
            value_col,
        )
        # Only a slice's first and last runs can cross its boundaries; set their slice to null to merge them.
        is_interior = (F.col("number") > 1) & F.col("next").isNotNull()
        runs = _merge_adjacent_runs(
            runs.withColumn("slice", F.when(is_interior, F.col("slice"))),
            slice_key,
            order_cols,
            value_col,
        )
    return runs.select(
        *keys, value_col, "first", order_struct.alias("last"), "next", "length"
    )


def _merge_adjacent_runs(
    runs: DataFrame, keys: Sequence[str], order_cols: Sequence[str], value_col: str
) -> DataFrame:
    """Merge each key's adjacent partial runs with the same value, and assign each result a row `number`.

    A run's `order_cols` come from its last row. A run with a non-null `next` is already closed and is
    never merged with the following run.
    """
    window = Window.partitionBy(*keys).orderBy(*order_cols)
    cumulative_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    helper_cols = {
        "opening": F.first("first").over(cumulative_window),
        "following": F.lead("first").over(window),
        "following_value": F.lead(value_col).over(window),
        "position": F.sum("length").over(cumulative_window),
    }
    has_same_value = F.col(value_col).eqNullSafe(F.col("following_value"))
    run_continues = (
        F.col("next").isNull() & F.col("following").isNotNull() & has_same_value
    )
    merged_run_cols = {
        "first": F.coalesce(F.lag("following").over(window), "opening"),
        "next": F.coalesce("next", "following"),
        "length": F.col("position") - F.lag("position", default=0).over(window),
        "number": F.row_number().over(window),
    }
    return (
        runs.withColumns(helper_cols)
        .filter(~run_continues)
        .withColumns(merged_run_cols)
        .drop(*helper_cols)
    )


def drop_out_of_order(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    arrival_col: str,
    small: bool = False,
) -> DataFrame:
    """Keep rows that arrived no later than every row with the same key and a later `time_col`."""

    def reverse_cumulative_min(partition_cols: Sequence[str]) -> Column:
        descending_window = Window.partitionBy(*partition_cols).orderBy(
            F.desc(time_col)
        )
        return F.min(arrival_col).over(
            descending_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        )

    if small:
        deadline_df = df.withColumn("deadline", reverse_cumulative_min(keys))
    else:
        sliced_df = _assign_range_partitions(df, [*keys, time_col])
        slice_key = ["slice", *keys]
        later_slices = (
            Window.partitionBy(*keys)
            .orderBy(F.desc("slice"))
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        slice_deadlines = (
            sliced_df.groupBy(*slice_key)
            .agg(F.min(arrival_col).alias("earliest"))
            .select(*slice_key, F.min("earliest").over(later_slices).alias("deadline"))
        )
        deadline_df = sliced_df.join(slice_deadlines, slice_key)
        deadline_df = deadline_df.withColumn(
            "deadline", F.least("deadline", reverse_cumulative_min(slice_key))
        )
    return deadline_df.filter(F.col(arrival_col) <= F.col("deadline")).select(
        *df.columns
    )
