"""Deduplicate repeated runs of lines using a suffix array over line ids.

A unique line cannot be part of a repeat, so it only separates segments of repeated lines. The suffixes of all
segments are sorted by prefix doubling (Manber and Myers): pass k ranks every suffix by its first 2^k lines, and
fully sorted segments are excluded from later passes. The ranks from all passes then give the longest common prefix
(LCP) of adjacent suffixes, one bit at a time. Each suffix array interval with an LCP of at least `min_lines` is
a repeated run, of which only the first occurrence is kept.

A line is therefore removed if and only if it is in a run of `min_lines` lines that also starts earlier, either in
a document with a lower id or in the same document. Lines are trimmed and compared by a 96-bit hash.
Blank lines are skipped and never removed, and runs never span documents.

Edge cases: null and empty texts are unchanged. Null ids sort first, and texts with the same id are ordered by hash.
Rows with the same id and text count as one document and get the same result. Long texts are not truncated. Other
columns pass through unless their name collides with the added column. Empty input returns no rows.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricefeed.llm.frames import (
    left_join_by_row_key,
    bind,
    collapse_duplicate_texts,
    with_row_index,
    with_prefix_sums,
    with_ordered_id,
    row_key,
    unpack_document,
)
from pricefeed.operators.sizing import prepare_lookup_table, prepare_for_skew_join
from pricefeed.workspace import materialize, materialize_result


def remove_repeated_lines(documents: DataFrame, min_lines: int = 1) -> DataFrame:
    """Remove repeated runs of lines from `text` and add their zero-based line numbers as `removed_lines`."""
    if min_lines < 1:
        raise ValueError("min_lines must be at least 1.")
    removals = materialize_result(
        documents.sparkSession,
        "removed-lines",
        lambda: _find_lines_to_remove(documents, min_lines),
    )

    def join_remaining_lines(lines: Column) -> Column:
        keep_indices = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), F.col("numbers")
        )
        return F.array_join(F.transform(keep_indices, lambda index: lines[index]), "\n")

    text = F.col("document.text")
    return unpack_document(
        left_join_by_row_key(
            documents, prepare_lookup_table(removals, "removed-lines")
        ),
        text=F.when(F.col("numbers").isNull(), text).otherwise(
            bind(F.split(text, "\n"), join_remaining_lines)
        ),
        removed_lines=F.coalesce("numbers", F.array()),
    )


def _find_lines_to_remove(documents: DataFrame, min_lines: int) -> DataFrame:
    lines = _find_repeated_segments(documents, min_lines)
    (max_length,) = lines.agg(F.zeroifnull(F.max("length"))).first()
    suffixes = build_suffix_array(
        lines.select("place", "end", "length", "name"), max_length
    )
    duplicate_runs = _find_repeat_occurrences(
        with_common_prefixes(suffixes, max_length), min_lines
    )
    max_run_end = F.max(F.col("place") + F.col("run")).over(
        Window.partitionBy("end").orderBy("place")
    )
    duplicate_lines = (
        lines.join(duplicate_runs, "place", "left")
        .withColumn("reach", max_run_end)
        .filter(F.col("reach") > F.col("place"))
    )
    return duplicate_lines.groupBy("row").agg(
        F.sort_array(F.collect_list("number")).alias("numbers")
    )


def _find_repeated_segments(documents: DataFrame, min_lines: int) -> DataFrame:
    """Return each segment's lines with their id (`name`), corpus position (`place`), and segment `length` and `end`."""

    def hash_line(line: Column, line_number: Column) -> Column:
        return F.when(
            line != "",
            F.struct(
                line_number.alias("number"),
                F.xxhash64(line).alias("hash"),
                F.hash(line).alias("check"),
            ),
        )

    trimmed = F.transform(
        F.split("text", "\n"), lambda line: F.btrim(line, F.lit(" \t\r"))
    )
    texts = collapse_duplicate_texts(documents).select(row_key(), "text")
    exploded = texts.select(
        "row", F.posexplode(F.array_compact(F.transform(trimmed, hash_line)))
    )
    lines = materialize(exploded.select("row", "pos", "col.*"), "lines")
    repeated_hashes = (
        lines.groupBy("hash", "check").count().filter(F.col("count") > 1).drop("count")
    )
    repeated_lines = lines.join(
        with_ordered_id(repeated_hashes, ["hash", "check"], "name"), ["hash", "check"]
    ).select("row", "pos", "number", "name")

    document_window = Window.partitionBy("row").orderBy("pos")
    segment_window = Window.partitionBy("row", "stretch")
    segmented = (
        repeated_lines.repartition("row")
        .distinct()
        .withColumn("stretch", F.col("pos") - F.row_number().over(document_window))
        .withColumns(
            {
                "length": F.count("*").over(segment_window),
                "left": F.max("pos").over(segment_window) + 1 - F.col("pos"),
            }
        )
    )
    indexed = with_row_index(
        segmented.filter(F.col("length") >= min_lines),
        ["row.doc_id", "row.text_hash", "pos"],
        "place",
    )
    return indexed.withColumn("end", F.col("place") + F.col("left"))


def build_suffix_array(lines: DataFrame, max_length: int) -> DataFrame:
    """Assign a suffix array index (`slot`) to each suffix (`place`, `end`, `length`, `name` of its first line).

    `names[k]` is its rank in pass k, up to the pass that covers the whole suffix. These arrays sort in suffix order.
    """
    unsorted = lines.withColumn("names", F.array("name"))
    finished = []
    width = 1
    while width < max_length:
        finished.append(unsorted.filter(F.col("length") <= width))
        next_rank = F.lead("name", width, -1).over(
            Window.partitionBy("end").orderBy("place")
        )
        rank_pairs = unsorted.filter(F.col("length") > width).withColumn(
            "sequel", next_rank
        )
        new_ranks = with_ordered_id(
            rank_pairs.select("name", "sequel").distinct(),
            ["name", "sequel"],
            "doubled",
        )
        rank_history = F.when(
            F.col("end") - F.col("place") > width,
            F.array_append("names", F.col("doubled")),
        )
        reranked = rank_pairs.join(new_ranks, ["name", "sequel"]).select(
            "place",
            "end",
            "length",
            F.col("doubled").alias("name"),
            F.coalesce(rank_history, "names").alias("names"),
        )
        unsorted = materialize(reranked, "suffixes")
        width = 2 * width
    suffixes = reduce(DataFrame.unionByName, finished, unsorted).select(
        "place", "end", "names"
    )
    return with_row_index(suffixes, [F.col("names")[0], "names", "place"], "slot")


def with_common_prefixes(suffixes: DataFrame, max_length: int) -> DataFrame:
    """Return each `slot` with its `place` and `common`, the LCP length in lines with the previous suffix."""
    with_lengths = suffixes.withColumn("left", F.col("end") - F.col("place"))
    previous = with_lengths.select(
        (F.col("slot") + 1).alias("slot"),
        F.struct("place", "left", "names").alias("before"),
    )
    trivial_lcp = F.when(F.col("names") == F.col("before.names"), F.col("left")).when(
        ~F.col("names")[0].eqNullSafe(F.col("before.names")[0]), 0
    )
    neighbours = with_lengths.join(previous, "slot", "left").select(
        "slot",
        "place",
        F.col("before.place").alias("other"),
        F.least("left", "before.left").alias("most"),
        trivial_lcp.alias("common"),
    )
    neighbours = materialize(neighbours, "neighbours")

    pairs = neighbours.filter(F.col("common").isNull()).withColumn(
        "common", F.lit(0).cast("long")
    )
    for level in reversed(range(max_length.bit_length())):
        width = 1 << level
        ranks = with_lengths.filter(F.col("left") >= width).select(
            "place", F.get("names", level)
        )
        for side in ("place", "other"):
            shifted = pairs.withColumn("ahead", F.col(side) + F.col("common"))
            pairs = shifted.join(ranks.toDF("ahead", f"{side}_name"), "ahead", "left")
        is_match = (F.col("common") + width <= F.col("most")) & (
            F.col("place_name") == F.col("other_name")
        )
        pairs = pairs.withColumn(
            "common", F.col("common") + F.when(is_match, width).otherwise(0)
        ).select(neighbours.columns)
    return (
        neighbours.filter(F.col("common").isNotNull())
        .unionByName(pairs)
        .select("slot", "place", "common")
    )


def _find_repeat_occurrences(lcp_array: DataFrame, min_lines: int) -> DataFrame:
    """Return the start (`place`) and length (`run`) of every occurrence of a repeated run except the first."""
    is_interval_start = (F.col("common") < min_lines).cast("long")
    cumulative = with_prefix_sums(lcp_array, ["slot"], {"interval": is_interval_start})
    members = cumulative.withColumn("interval", F.col("interval") + is_interval_start)
    run_length = F.min(F.when(is_interval_start == 0, F.col("common")))
    intervals = members.groupBy("interval").agg(
        F.min("place").alias("earliest"), run_length.alias("run")
    )
    occurrences = members.join(prepare_for_skew_join(intervals), "interval")
    return occurrences.filter(F.col("place") > F.col("earliest")).select("place", "run")
