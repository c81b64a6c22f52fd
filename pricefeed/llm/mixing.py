"""Mix corpus sources to target weights by upsampling or downsampling their documents.

Sizes are summed per source, the budget is allocated by weight, and a source's sampling rate is target / size.
Each document is emitted floor(rate) times, plus once more if a hash of its id falls below the fractional
part of the rate. The documents themselves are never grouped, so a source can be arbitrarily large.

Edge cases: null is treated as a regular source. A null or empty text has size 0; a source with size 0 or
without a positive weight has target 0 and contributes no rows. Duplicate rows are each counted and get the
same number of copies. Rows with a null id are sampled by a hash of their text. Other columns pass through
regardless of their names, and empty input returns no rows.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricefeed.llm.frames import with_row_index, with_prefix_sums, uniform
from pricefeed.operators.sizing import prepare_lookup_table

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

SizeFunction = Callable[[Column], Column]


def word_count(text: Column) -> Column:
    return F.zeroifnull(F.regexp_count(text, F.lit(WORD_PATTERN))).cast("long")


def compute_source_sizes(
    documents: DataFrame, size_fn: SizeFunction = word_count
) -> DataFrame:
    """Return one row per `source`, with the total size of its texts as `source_size`."""
    return documents.groupBy("source").agg(
        F.sum(size_fn(F.col("text"))).alias("source_size")
    )


def with_round_robin_weights(sources: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Assign `weights` round-robin to the sources, ordered by name with nulls last."""
    weight_array = F.lit([float(weight) for weight in weights])
    indexed = with_row_index(sources, [F.col("source").asc_nulls_last()], "place")
    return indexed.withColumn(
        "weight", weight_array[(F.col("place") % len(weights)).cast("int")]
    ).drop("place")


def compute_source_targets(
    sources: DataFrame, budget_share: float, max_epochs: float
) -> DataFrame:
    """Compute the `target` size for each row of `sources` (`source`, `source_size`, `weight`).

    A budget of `budget_share` times the corpus size is allocated by weight. Each target is capped at `max_epochs`
    times the source size; the excess is redistributed by weight, or left unused if all sources are capped.

    Sources saturate in order of cap / weight. Assuming any other saturated set gives the rest a smaller allocation
    per unit weight, so the correct allocation is the maximum over that order and no iteration is needed.
    """
    cap = F.col("source_size") * float(max_epochs)
    weight = F.col("weight").cast("double")
    positive_weight = F.when(F.nanvl(weight, F.lit(0.0)) > 0, weight)
    saturation_order = [(cap / positive_weight).asc_nulls_last(), F.col("source")]
    cumulative = with_prefix_sums(
        sources.select("source", "source_size", "weight"),
        saturation_order,
        {"full": cap, "full_weight": positive_weight},
    )
    total_size, total_weight = cumulative.agg(
        F.zeroifnull(F.sum("source_size")), F.zeroifnull(F.sum(positive_weight))
    ).first()
    budget_per_weight = F.try_divide(
        budget_share * total_size - F.col("full"), total_weight - F.col("full_weight")
    )
    (unit_allocation,) = (
        cumulative.filter(positive_weight.isNotNull())
        .agg(F.zeroifnull(F.max(budget_per_weight)))
        .first()
    )
    return cumulative.select(
        "source",
        "source_size",
        F.least(cap, unit_allocation * F.zeroifnull(positive_weight)).alias("target"),
    )


def sample_document_copies(
    documents: DataFrame,
    targets: DataFrame,
    seed: int = 0,
    size_fn: SizeFunction = word_count,
) -> DataFrame:
    """Return one row per sampled `copy` (1, 2, ...) of each `document`, with its `size`, `source_size` and `target`.

    A document that is not sampled gets a single row with a null `copy`.
    """
    draw = uniform(
        F.lit(seed), F.col("doc_id"), F.when(F.col("doc_id").isNull(), F.col("text"))
    )
    packed = documents.select(
        F.struct("*").alias("document"),
        size_fn(F.col("text")).alias("size"),
        draw.alias("draw"),
    )
    target_lookup = prepare_lookup_table(
        targets.select("source", "source_size", "target"), "targets"
    )
    rate = F.zeroifnull(F.try_divide("target", "source_size"))
    n_copies = F.floor(rate) + (F.col("draw") < rate - F.floor(rate)).cast("long")
    copy_number = F.explode_outer(
        F.when(n_copies > 0, F.sequence(F.lit(1), n_copies))
    ).alias("copy")
    with_targets = packed.join(
        target_lookup, F.col("document.source").eqNullSafe(F.col("source")), "left"
    )
    return with_targets.select("document", "size", "source_size", "target", copy_number)


def mix_corpus(documents: DataFrame, targets: DataFrame, seed: int = 0) -> DataFrame:
    """Resample `documents` to the per-source `targets`, returning one row per sampled copy."""
    return (
        sample_document_copies(documents, targets, seed)
        .filter(F.col("copy").isNotNull())
        .select("document.*")
    )
