"""Choose join and skew-handling strategies based on measured data size."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricefeed.workspace import materialize_with_metric

# Maximum bytes to broadcast to each executor, and maximum rows of a group to process in one task.
BROADCAST_LIMIT = 32 << 20
GROUP_LIMIT = 100_000

BYTES_PER_VALUE = 16

# Up to this many keys use an `isin` filter, which is pushed down to the scan. Larger sets use a join.
MAX_COLLECTED_KEYS = 1000


def total_bytes(df: DataFrame) -> Column:
    """Return an aggregate that estimates the in-memory size of `df`, including strings and numeric arrays."""
    string_sizes = [
        F.octet_length(name) for name, dtype in df.dtypes if dtype == "string"
    ]
    array_sizes = [
        F.array_size(name).cast("bigint") * BYTES_PER_VALUE
        for name, dtype in df.dtypes
        if dtype[:5] == "array"
    ]
    fixed_size = F.lit(BYTES_PER_VALUE * len(df.columns)).cast("bigint")
    return F.zeroifnull(
        F.sum(sum(map(F.zeroifnull, string_sizes + array_sizes), fixed_size))
    )


def broadcast_if_small(
    df: DataFrame, size_bytes: int, max_bytes: int = BROADCAST_LIMIT
) -> DataFrame:
    """Add a broadcast hint if the `total_bytes` of `df` fit in `max_bytes`; otherwise let Spark choose the join."""
    return F.broadcast(df) if size_bytes <= max_bytes else df


def prepare_lookup_table(df: DataFrame, label: str = "lookup") -> DataFrame:
    """Materialize a lookup table and broadcast it if it fits, to avoid shuffling the large side on a hot key."""
    return broadcast_if_small(*materialize_with_metric(df, total_bytes(df), label))


def prepare_for_skew_join(aggregated_df: DataFrame) -> DataFrame:
    """Rebalance an aggregate before a join on its grouping key, so Spark can split hot keys on the other side.

    Skew join optimization needs both sides to come directly from a shuffle, so the existing partitioning is discarded.
    """
    return aggregated_df.hint("rebalance")


def find_skewed_keys(
    df: DataFrame, keys: Sequence[str], group_limit: int = GROUP_LIMIT
) -> DataFrame:
    """Return the keys of groups with more than `group_limit` rows."""
    return df.groupBy(*keys).count().filter(F.col("count") > group_limit).drop("count")


def apply_by_group_size(
    df: DataFrame,
    key: str,
    transform: Callable[[DataFrame, bool], DataFrame],
    group_limit: int = GROUP_LIMIT,
    max_collected_keys: int = MAX_COLLECTED_KEYS,
) -> DataFrame:
    """Split `df` by group size and union `transform(small_df, True)` with `transform(skewed_df, False)`.

    This lets small groups take the simple path, so only skewed groups incur the cost of being split.
    Groups are counted first, so `key` should be cheap to read. It must not be null.
    """
    skewed_keys = find_skewed_keys(df, [key], group_limit)
    collected_keys = [row[0] for row in skewed_keys.take(max_collected_keys + 1)]
    if not collected_keys:
        return transform(df, True)
    if len(collected_keys) <= max_collected_keys:
        small_df = df.filter(~F.col(key).isin(collected_keys))
        skewed_df = df.filter(F.col(key).isin(collected_keys))
    else:
        skewed_keys = prepare_lookup_table(skewed_keys, "crowded-keys")
        small_df, skewed_df = (
            df.join(skewed_keys, key, how) for how in ("left_anti", "left_semi")
        )
    return transform(small_df, True).unionByName(transform(skewed_df, False))
