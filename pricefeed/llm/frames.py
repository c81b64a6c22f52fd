"""DataFrame helpers shared by the corpus operators. All of them run entirely in the JVM."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pricefeed.operators.sizing import GROUP_LIMIT, apply_by_group_size
from pricefeed.workspace import materialize

# Number of low bits that monotonically_increasing_id() uses for the row index within a partition.
ROW_BITS = 33

# Maximum number of identical rows allowed in one task without pre-aggregation.
MAX_DUPLICATE_ROWS = 16


def row_key() -> Column:
    """Build a compact `row` key that distinguishes documents even with duplicate or null ids. It sorts by id."""
    return F.struct("doc_id", F.xxhash64("text").alias("text_hash")).alias("row")


def left_join_by_row_key(documents: DataFrame, results_df: DataFrame) -> DataFrame:
    """Left-join `results_df` on `row`, nesting the input columns in a `document` struct to avoid name collisions."""
    return documents.select(F.struct("*").alias("document"), row_key()).join(
        results_df, "row", "left"
    )


def unpack_document(df: DataFrame, **extra_columns: Column) -> DataFrame:
    """Flatten the `document` struct and add `extra_columns`, replacing any fields with the same name."""
    fields = {
        name.lower(): F.col("document")[name].alias(name)
        for name in df.schema["document"].dataType.names
    }
    return df.select(
        *(
            fields
            | {name: column.alias(name) for name, column in extra_columns.items()}
        ).values()
    )


def collapse_duplicate_texts(
    documents: DataFrame, most_equal: int = MAX_DUPLICATE_ROWS
) -> DataFrame:
    """Return `doc_id`, `text` and the `count` of input rows represented, leaving at most `most_equal` identical rows.

    Hash partitioning cannot distribute identical rows, so they are aggregated map-side. Detecting them reads
    only the ids, and texts are shuffled only for ids that exceed the limit.
    """

    def add_counts(df: DataFrame, small: bool) -> DataFrame:
        texts_df = df.drop("key")
        return (
            texts_df.withColumn("count", F.lit(1).cast("long"))
            if small
            else texts_df.groupBy("doc_id", "text").count()
        )

    keyed_df = documents.select("doc_id", "text", F.xxhash64("doc_id").alias("key"))
    return apply_by_group_size(keyed_df, "key", add_counts, most_equal)


def explode_by_count(df: DataFrame, rows_at_once: int = GROUP_LIMIT) -> DataFrame:
    """Repeat each row `count` times, distributing large counts across tasks."""
    chunk_offsets = F.explode(
        F.sequence(F.lit(0), F.col("count") - 1, F.lit(rows_at_once))
    )
    chunks_df = df.withColumn("first", chunk_offsets).repartition(*df.columns, "first")
    n_copies = F.least(F.lit(rows_at_once), F.col("count") - F.col("first")).cast("int")
    return chunks_df.withColumn(
        "first", F.explode(F.array_repeat("first", n_copies))
    ).drop("first", "count")


def uniform(*columns: Column) -> Column:
    """Hash `columns` to a pseudorandom number in [0, 1) that is deterministic across task retries."""
    return F.shiftrightunsigned(F.xxhash64(*columns), 11) / float(1 << 53)


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` only once even if `func` references it in a loop over an array."""
    return F.transform(F.array(value), lambda bound: func(bound))[0]


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def with_ordered_id(
    df: DataFrame, order_by: Sequence[Column | str], name: str
) -> DataFrame:
    """Add increasing, non-consecutive ids in `order_by` order, materialized so they are stable across reads."""
    return materialize(
        df.orderBy(*order_by).withColumn(name, F.monotonically_increasing_id()), name
    )


def with_row_index(
    df: DataFrame, order_by: Sequence[Column | str], name: str
) -> DataFrame:
    """Add a consecutive zero-based index in `order_by` order, without moving all rows to a single partition."""
    partitioned_df = with_ordered_id(df, order_by, name).withColumn(
        "part", F.shiftright(name, ROW_BITS)
    )
    offset_df = _with_partition_offsets(partitioned_df, {name: F.lit(1)})
    return offset_df.withColumn(
        name, F.col(name) % (1 << ROW_BITS) + F.col("earlier")[name]
    ).drop("part", "earlier")


def with_prefix_sums(
    df: DataFrame, order_by: Sequence[Column | str], amounts: Mapping[str, Column]
) -> DataFrame:
    """Add an exclusive prefix sum column for each entry in `amounts`, without moving all rows to a single partition."""
    partitioned_df = materialize(
        df.repartitionByRange(*order_by).withColumn("part", F.spark_partition_id()),
        "parts",
    )
    window = (
        Window.partitionBy("part")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    sums = {
        name: F.zeroifnull(F.sum(amount).over(window)) + F.col("earlier")[name]
        for name, amount in amounts.items()
    }
    return (
        _with_partition_offsets(partitioned_df, amounts)
        .withColumns(sums)
        .drop("part", "earlier")
    )


def _with_partition_offsets(df: DataFrame, amounts: Mapping[str, Column]) -> DataFrame:
    """Add the totals of all preceding partitions as `earlier`. The broadcast table has one row per partition."""
    totals_df = df.groupBy("part").agg(
        *(F.sum(amount).alias(name) for name, amount in amounts.items())
    )
    window = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = F.struct(
        *(F.zeroifnull(F.sum(name).over(window)).alias(name) for name in amounts)
    )
    return df.join(
        F.broadcast(totals_df.select("part", offsets.alias("earlier"))), "part"
    )
