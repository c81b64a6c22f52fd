"""Exact substring deduplication: remove every long substring that occurs more than once in the corpus.

1. Parse all texts into prefix-free phrases and count them across the corpus. A window that contains a complete
   unique phrase cannot repeat, so only the repetitive part of the corpus remains a candidate.
2. Shard the suffix sort by content. A window's anchor is its minimizer, the minimum hash of its short substrings,
   so equal windows have equal anchors. Consecutive windows with the same anchor form a segment, and identical
   segments are counted rather than sorted repeatedly. The distinct segments of a skewed anchor are split again
   with longer anchors, up to the full window width.
3. In each shard, combine the suffix arrays of the dictionary and the parse to sort the windows, then compare
   adjacent windows byte for byte.

Texts are processed as UTF-8 bytes, and matches never cross documents. All occurrences are removed, including the
first and any that overlap. Duplicates are detected in the input only, not in the text left after removal.

Edge cases: null text is treated as empty, and text shorter than a window is unchanged. Duplicate rows count as
repeats of each other. IDs may be null or non-unique. Long texts are not truncated. Other columns pass through
unless their names collide with an output column. Empty input produces no rows.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pricefeed.llm import prefix_free
from pricefeed.llm.arrays import (
    Rows,
    binary_array,
    differs_from_previous,
    eight_byte_windows,
    flatten_text_bytes,
    lengths_to_offsets,
    concat_ranges,
    find_run_boundaries,
    mix64,
    slice_by_text_bytes,
    hash_spans,
)
from pricefeed.llm.frames import (
    left_join_by_row_key,
    bind,
    collapse_duplicate_texts,
    row_key,
    get_shuffle_partitions,
    unpack_document,
)
from pricefeed.llm.repeat_counts import (
    BYTES_PER_BATCH,
    CountLookup,
    map_with_repeat_counts,
)
from pricefeed.operators.sizing import prepare_lookup_table
from pricefeed.workspace import materialize, materialize_with_metric, materialize_result

ANCHOR_BYTES = 32
MAX_WINDOWS_PER_SEGMENT = 4096
SHARD_BYTES = 1 << 19
# Each time skewed segments are split again, the part of a window outside its anchor shrinks by this factor.
ANCHOR_GROWTH = 6

SEGMENT_COLUMNS = "count long, origin long, anchor long, content binary"
SPAN_SCHEMA = "anchor long, digest long, start long, stop long"


def remove_repeated_strings(
    documents: DataFrame, min_bytes: int = 200, shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Add the maximal `removed_spans` (`start` and `stop` byte offsets) and the remaining `kept` bytes to `documents`.

    A span may end inside a character, so `kept` is binary. Each suffix sort processes about `shard_bytes`.
    """
    if min_bytes < ANCHOR_BYTES:
        raise ValueError(f"min_bytes must be at least {ANCHOR_BYTES}.")

    def build_spans() -> DataFrame:
        texts = collapse_duplicate_texts(documents).select(row_key(), "text", "count")
        find_candidates = partial(_find_candidate_segments, width=min_bytes)
        segments = map_with_repeat_counts(
            texts, _hash_phrases, find_candidates, _segment_schema(texts)
        )
        return _find_repeated_spans(segments, ANCHOR_BYTES, min_bytes, shard_bytes)

    joined = left_join_by_row_key(
        documents,
        materialize_result(documents.sparkSession, "repeated-spans", build_spans),
    )
    starts, stops = (F.coalesce(name, F.array()) for name in ("starts", "stops"))
    content = F.coalesce("document.text", F.lit("")).cast("binary")
    return unpack_document(
        joined,
        removed_spans=F.zip_with(
            starts,
            stops,
            lambda start, stop: F.struct(start.alias("start"), stop.alias("stop")),
        ),
        kept=_remove_spans(content, starts, stops),
    )


def _remove_spans(content: Column, starts: Column, stops: Column) -> Column:
    def extract_gaps(text: Column) -> Column:
        gap_starts = F.array_prepend(stops, 0)
        gap_stops = F.array_append(starts, F.octet_length(text))
        return F.zip_with(
            gap_starts,
            gap_stops,
            lambda start, stop: F.substring(text, start + 1, stop - start).cast(
                "string"
            ),
        )

    return F.array_join(bind(content, extract_gaps), "").cast("binary")


def _find_complete_phrases(
    data: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    phrases = prefix_free.parse_phrases(data, offsets)
    starts = phrases.starts[phrases.is_whole]
    stops = phrases.stops[phrases.is_whole]
    return starts, stops, hash_spans(data, starts, stops - starts)


def _hash_phrases(rows: pa.Table) -> np.ndarray:
    return _find_complete_phrases(*flatten_text_bytes(rows["text"]))[2]


def _segment_schema(texts: DataFrame) -> StructType:
    return StructType([texts.schema["row"], *StructType.fromDDL(SEGMENT_COLUMNS)])


def _find_candidate_segments(
    rows: pa.Table, count: CountLookup, width: int
) -> pa.Table:
    """Return the segments covering all windows that may be duplicates."""
    data, offsets = flatten_text_bytes(rows["text"])
    starts, stops, hashes = _find_complete_phrases(data, offsets)
    is_unique = (count(hashes) == 1) & (
        rows["count"].to_numpy()[np.searchsorted(offsets, starts, "right") - 1] == 1
    )
    # A region runs from just inside one unique phrase (or the text's start) to just inside the next (or the text's
    # end). A window within a long phrase would therefore fall in two regions, so assign it to the second.
    region_starts = np.sort(np.concatenate([starts[is_unique] + 1, offsets[:-1]]))
    region_stops = np.sort(np.concatenate([stops[is_unique] - 1, offsets[1:]]))
    lengths = np.minimum(
        region_stops - region_starts,
        np.diff(region_starts, append=len(data)) + width - 1,
    )
    return _split_into_segments(
        rows,
        region_starts[lengths >= width],
        lengths[lengths >= width],
        ANCHOR_BYTES,
        width,
    )


def _split_into_segments(
    rows: Rows, starts: np.ndarray, lengths: np.ndarray, anchor_bytes: int, width: int
) -> pa.Table:
    """Split regions of the concatenated texts into segments, each with one `anchor` and an `origin` offset in its `row`."""
    data, offsets = flatten_text_bytes(rows["text"])
    n_windows = lengths - width + 1
    anchors = _compute_minimizers(
        data[concat_ranges(starts, lengths)], anchor_bytes, width
    )[concat_ranges(lengths_to_offsets(lengths)[:-1], n_windows)]
    split_points = np.flatnonzero(
        differs_from_previous(anchors)
        | (concat_ranges(0, n_windows) % MAX_WINDOWS_PER_SEGMENT == 0)
    )
    segment_starts = concat_ranges(starts, n_windows)[split_points]
    row_indices = np.searchsorted(offsets, segment_starts, "right") - 1
    return pa.table(
        {
            "row": rows["row"].take(row_indices),
            "count": rows["count"].take(row_indices),
            "origin": segment_starts - offsets[row_indices],
            "anchor": anchors[split_points].view(np.int64),
            "content": binary_array(
                data,
                segment_starts,
                np.diff(split_points, append=len(anchors)) + width - 1,
            ),
        }
    )


def _compute_minimizers(data: np.ndarray, anchor_bytes: int, width: int) -> np.ndarray:
    """Return the minimum hash over the substrings of length `anchor_bytes` in each sliding window."""
    hashes = eight_byte_windows(data)
    covered_bytes = 8
    while covered_bytes < anchor_bytes:
        step = min(covered_bytes, anchor_bytes - covered_bytes)
        hashes = mix64(mix64(hashes[:-step]) + hashes[step:])
        covered_bytes = covered_bytes + step
    while covered_bytes < width:
        step = min(covered_bytes - anchor_bytes + 1, width - covered_bytes)
        hashes = np.minimum(hashes[:-step], hashes[step:])
        covered_bytes = covered_bytes + step
    return hashes


def _find_repeated_spans(
    segments: DataFrame, anchor_bytes: int, width: int, shard_bytes: int
) -> DataFrame:
    """Return the `starts` and `stops` of the runs of repeated windows per `row`. Each segment occurs `count` times."""
    metadata_columns = {
        "digest": F.xxhash64("content"),
        "length": F.octet_length("content"),
    }
    segments = materialize(segments.withColumns(metadata_columns), "segments")
    segment_sizes = segments.select("anchor", "digest", "length").distinct()
    anchor_sizes = segment_sizes.groupBy("anchor").agg(F.sum("length").alias("load"))
    anchor_sizes, total_bytes = materialize_with_metric(
        anchor_sizes, F.zeroifnull(F.sum("load")), "loads"
    )
    n_shards = max(
        get_shuffle_partitions(segments.sparkSession),
        math.ceil(total_bytes / shard_bytes),
    )

    def find_spans_by_shard(distinct_segments: DataFrame) -> DataFrame:
        shards = distinct_segments.withColumn(
            "shard", F.pmod(F.xxhash64("anchor"), F.lit(n_shards))
        ).groupBy("shard")
        return shards.applyInArrow(
            lambda shard: _find_shard_spans(shard, width), SPAN_SCHEMA
        )

    distinct_segments = segments.groupBy("anchor", "digest", "content").agg(
        F.sum("count").alias("count")
    )
    skewed_anchors = anchor_sizes.filter(F.col("load") > shard_bytes).select("anchor")
    if anchor_bytes == width or skewed_anchors.isEmpty():
        segment_spans = find_spans_by_shard(distinct_segments)
    else:
        skewed_anchors = prepare_lookup_table(skewed_anchors, "crowded-anchors")
        non_skewed, skewed = (
            distinct_segments.join(skewed_anchors, "anchor", how)
            for how in ("left_anti", "left_semi")
        )
        next_anchor_bytes = width - (width - anchor_bytes) // ANCHOR_GROWTH
        segment_spans = find_spans_by_shard(non_skewed).unionByName(
            _find_spans_with_longer_anchor(
                skewed, next_anchor_bytes, width, shard_bytes
            )
        )
    span_columns = (
        (F.col("origin") + F.col(name)).cast("int").alias(name)
        for name in ("start", "stop")
    )
    return _merge_spans(
        segments.join(segment_spans, ["anchor", "digest"]).select("row", *span_columns)
    )


def _find_spans_with_longer_anchor(
    distinct_segments: DataFrame, anchor_bytes: int, width: int, shard_bytes: int
) -> DataFrame:
    """Recurse on the distinct segments as a separate corpus, using a longer anchor to reduce skew."""

    def resegment(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in (
            part
            for batch in batches
            for part in slice_by_text_bytes(batch, BYTES_PER_BATCH)
        ):
            offsets = flatten_text_bytes(rows["text"])[1]
            yield from _split_into_segments(
                rows, offsets[:-1], np.diff(offsets), anchor_bytes, width
            ).to_batches()

    texts = distinct_segments.select(
        F.struct("anchor", "digest").alias("row"),
        F.col("content").alias("text"),
        "count",
    )
    spans = _find_repeated_spans(
        texts.mapInArrow(resegment, _segment_schema(texts)),
        anchor_bytes,
        width,
        shard_bytes,
    )
    return spans.select(
        "row.*", F.inline(F.arrays_zip("starts", "stops")).alias("start", "stop")
    )


def _find_shard_spans(shard: pa.Table, width: int) -> pa.Table:
    """Return the repeated spans of each distinct segment. A duplicated segment yields one full-length span."""
    anchors = shard["anchor"].to_numpy()
    is_unique = shard["count"].to_numpy() == 1
    lengths = np.diff(flatten_text_bytes(shard["content"])[1])
    candidate_rows = np.flatnonzero(np.isin(anchors, anchors[is_unique]))
    data, offsets = flatten_text_bytes(shard["content"].take(candidate_rows))
    order = prefix_free.sort_suffixes(
        data,
        offsets,
        concat_ranges(offsets[:-1], lengths[candidate_rows] - width + 1),
        width,
    )

    left = order[:-1]
    right = order[1:]
    words = eight_byte_windows(data)
    for offset in [width - 8, *range(0, width - 8, 8)]:
        is_equal = words[left + offset] == words[right + offset]
        left, right = left[is_equal], right[is_equal]
    is_repeated = np.zeros(len(data), bool)
    is_repeated[left] = is_repeated[right] = True
    run_bounds = find_run_boundaries(is_repeated)
    run_starts, run_stops = (
        bounds[is_repeated[run_bounds[:-1]]]
        for bounds in (run_bounds[:-1], run_bounds[1:])
    )
    parent_indices = np.searchsorted(offsets, run_starts, "right") - 1

    def build_span_table(
        rows: np.ndarray, starts: np.ndarray, stops: np.ndarray
    ) -> pa.Table:
        return pa.table(
            {
                "anchor": anchors[rows],
                "digest": shard["digest"].take(rows),
                "start": starts,
                "stop": stops,
            }
        )

    partial_spans = build_span_table(
        candidate_rows[parent_indices],
        run_starts - offsets[parent_indices],
        run_stops - 1 + width - offsets[parent_indices],
    )
    duplicate_rows = np.flatnonzero(~is_unique)
    return pa.concat_tables(
        [
            partial_spans.filter(is_unique[candidate_rows[parent_indices]]),
            build_span_table(
                duplicate_rows, 0 * duplicate_rows, lengths[duplicate_rows]
            ),
        ]
    )


def _merge_spans(spans: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent spans per `row` by sorting starts and stops separately and splitting at gaps."""
    endpoints = spans.groupBy("row").agg(
        *(F.sort_array(F.collect_list(name)).alias(name) for name in ("start", "stop"))
    )
    starts = F.filter(
        "start", lambda start, i: F.ifnull(start > F.get("stop", i - 1), F.lit(True))
    )
    stops = F.filter(
        "stop", lambda stop, i: F.ifnull(stop < F.get("start", i + 1), F.lit(True))
    )
    return endpoints.select("row", starts.alias("starts"), stops.alias("stops"))
