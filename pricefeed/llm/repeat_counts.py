"""Map over texts with access to corpus-wide counts of their hashed features, such as shingles or phrases.

Most features occur once, so shuffling a row for each and joining the counts back would move the corpus many
times over. Instead, texts are hash-partitioned into blocks of bounded size. Each block pre-aggregates its features
and sends the partial counts, packed into a few bytes each, to hash buckets. The buckets merge them and return
totals only for repeated features. Even a hot key contributes at most one entry per block, which limits skew.
"""

import math
from collections.abc import Callable

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricefeed.llm.arrays import (
    flatten_text_bytes,
    lengths_to_offsets,
    find_run_boundaries,
    slice_by_text_bytes,
)
from pricefeed.llm.frames import get_shuffle_partitions
from pricefeed.llm.memory import release_memory_and_return

BLOCK_BYTES = 12 << 20
BYTES_PER_BATCH = 1 << 19
BYTES_PER_ROW = 64

HALF_WORD_BITS = np.uint64(32)

CountLookup = Callable[[np.ndarray], np.ndarray]


def map_with_repeat_counts(
    texts: DataFrame,
    hash_features: Callable[[pa.Table], np.ndarray],
    transform: Callable[[pa.Table, CountLookup], pa.Table],
    schema: str,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Apply `transform(rows, lookup_counts)` to `texts` in batches, with `text` cast to binary.

    `hash_features(rows)` returns unsigned 64-bit hashes, and `lookup_counts(hashes)` returns their corpus-wide
    counts. Counts are consistent across batches, and a count of 1 guarantees that a feature is unique. Collisions
    may cause overcounting, because a bucket identifies its features by only 32 bits.
    """
    (total_bytes,) = texts.agg(
        F.zeroifnull(F.sum(F.zeroifnull(F.octet_length("text")) + BYTES_PER_ROW))
    ).first()
    n_blocks = max(
        get_shuffle_partitions(texts.sparkSession), math.ceil(total_bytes / block_bytes)
    )
    block_id = F.pmod(F.xxhash64(*texts.columns), F.lit(n_blocks))
    blocks = texts.withColumns(
        {"block": block_id, "text": F.col("text").cast("binary")}
    )

    def compute_slots(hashes: np.ndarray) -> np.ndarray:
        """Build 64-bit slot keys: the bucket ID followed by the low 32 bits of the hash."""
        return (
            (hashes >> HALF_WORD_BITS) * np.uint64(n_blocks)
            >> HALF_WORD_BITS
            << HALF_WORD_BITS
        ) | hashes.astype(np.uint32)

    def count_block(rows: pa.Table) -> pa.Table:
        slots = np.concatenate(
            [
                compute_slots(hash_features(batch))
                for batch in slice_by_text_bytes(rows, BYTES_PER_BATCH)
            ]
        )
        return _build_partial_counts(rows["block"][0].as_py(), slots)

    def transform_block(rows: pa.Table, totals: pa.Table) -> pa.Table:
        slot_index = pd.Index(_unpack(totals["slots"], np.uint64)[0])
        counts = np.append(_unpack(totals["counts"], np.int64)[0], 1)

        def lookup_counts(hashes: np.ndarray) -> np.ndarray:
            return counts[slot_index.get_indexer(compute_slots(hashes))]

        return pa.concat_tables(
            transform(batch, lookup_counts)
            for batch in slice_by_text_bytes(rows, BYTES_PER_BATCH)
        )

    partial_counts = blocks.groupBy("block").applyInArrow(
        lambda rows: release_memory_and_return(count_block(rows)),
        "bucket long, asker long, residues binary, counts binary",
    )
    total_counts = partial_counts.groupBy("bucket").applyInArrow(
        lambda partials: release_memory_and_return(_merge_partial_counts(partials)),
        "asker long, slots binary, counts binary",
    )
    cogrouped = blocks.groupBy("block").cogroup(total_counts.groupBy("asker"))
    return cogrouped.applyInArrow(
        lambda rows, totals: release_memory_and_return(transform_block(rows, totals)),
        schema,
    )


def _pack(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    offsets = (bounds * values.itemsize).astype(np.int32)
    return pa.Array.from_buffers(
        pa.binary(),
        len(bounds) - 1,
        [None, pa.py_buffer(offsets), pa.py_buffer(values)],
    )


def _unpack(packed: pa.ChunkedArray, dtype: type) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = flatten_text_bytes(packed)
    return data.view(dtype), offsets // np.dtype(dtype).itemsize


def _build_partial_counts(block_id: int, slots: np.ndarray) -> pa.Table:
    """Return one row per bucket with the block's distinct features and their counts within the block."""
    slots.sort()
    bounds = find_run_boundaries(slots)
    distinct_slots = slots[bounds[:-1]]
    counts = np.minimum(np.diff(bounds), np.iinfo(np.uint16).max).astype(np.uint16)
    bucket_bounds = find_run_boundaries(distinct_slots >> HALF_WORD_BITS)
    return pa.table(
        {
            "bucket": (distinct_slots[bucket_bounds[:-1]] >> HALF_WORD_BITS).astype(
                np.int64
            ),
            "asker": np.full(len(bucket_bounds) - 1, block_id),
            "residues": _pack(distinct_slots.astype(np.uint32), bucket_bounds),
            "counts": _pack(counts, bucket_bounds),
        }
    )


def _merge_partial_counts(partial_counts: pa.Table) -> pa.Table:
    """Sum a bucket's partial counts and return the totals of repeated features, one row per block that has any."""
    residues, block_offsets = _unpack(partial_counts["residues"], np.uint32)
    # Sorting the residue and index packed into one integer is several times faster than an argsort.
    sort_keys = residues.astype(np.uint64) << HALF_WORD_BITS | np.arange(
        len(residues), dtype=np.uint32
    )
    sort_keys.sort()
    order = sort_keys.astype(np.uint32)
    bounds = find_run_boundaries(sort_keys >> HALF_WORD_BITS)
    sums = np.diff(
        lengths_to_offsets(_unpack(partial_counts["counts"], np.uint16)[0][order])[
            bounds
        ]
    )
    totals = np.empty(len(residues), np.int64)
    totals[order] = np.repeat(sums, np.diff(bounds))
    repeated_indices = np.flatnonzero(totals > 1)
    bounds = np.searchsorted(repeated_indices, block_offsets)
    slots = (
        np.uint64(partial_counts["bucket"][0].as_py()) << HALF_WORD_BITS
        | residues[repeated_indices]
    )
    columns = {
        "asker": partial_counts["asker"],
        "slots": _pack(slots, bounds),
        "counts": _pack(totals[repeated_indices], bounds),
    }
    return pa.table(columns).filter(np.diff(bounds) > 0)
