"""Remove exact and near-duplicate training examples, so that ordinary words in repeated texts do not look predictive.

Texts are near-duplicates if the MinHash signatures of their word shingles mostly agree. Signatures, not texts, are
collected to the driver, and each is compared with one other per LSH band, so the work is linear in cluster size.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricefeed.llm.arrays import (
    GOLDEN_GAMMA,
    flatten_lists,
    list_array,
    lengths_to_offsets,
    mix64,
)
from pricefeed.llm.jaccard import build_shingle_sets
from pricefeed.llm.memory import releasing
from pricefeed.llm.terms import text_slices

# These settings detect two texts with Jaccard similarity 0.8 as duplicates with probability above 99.9%.
SHINGLE_WORDS = 5
NUM_BANDS = 16
NUM_HASHES = 4 * NUM_BANDS
MIN_SIGNATURE_SIMILARITY = 0.6

HASH_MULTIPLIERS = mix64(
    np.arange(1, NUM_HASHES + 1, dtype=np.uint64) * GOLDEN_GAMMA
) | np.uint64(1)


def deduplicate_examples(examples_df: DataFrame) -> DataFrame:
    """Keep one example per duplicate cluster in a materialized, bounded sample (`text`, `target`, unique `place`).

    A cluster with targets on both sides of 0.5 keeps one example per class, as their difference may be predictive.
    """

    @releasing
    def add_signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            signatures = list_array(
                _compute_minhash_signatures(batch).view(np.int64).ravel(),
                np.full(len(batch), NUM_HASHES),
            )
            yield batch.select(["place", "order", "target"]).append_column(
                "signature", signatures
            )

    schema = "place long, order long, target double, signature array<long>"
    table = (
        examples_df.withColumn("order", F.xxhash64("text", "target"))
        .mapInArrow(add_signatures, schema)
        .toArrow()
    )
    table = table.sort_by("order")
    cluster_ids = _cluster_duplicates(
        flatten_lists(table["signature"])[0].reshape(-1, NUM_HASHES)
    )
    _, first_indices = np.unique(
        2 * cluster_ids + (table["target"].to_numpy() >= 0.5), return_index=True
    )
    representatives_df = examples_df.sparkSession.createDataFrame(
        table.select(["place"]).take(first_indices)
    )
    return examples_df.join(F.broadcast(representatives_df), "place", "left_semi")


def _compute_minhash_signatures(batch: pa.RecordBatch) -> np.ndarray:
    """Compute each text's MinHash signature using `NUM_HASHES` permutations. Texts with no words get all zeros."""
    shingles, sizes = build_shingle_sets(batch, SHINGLE_WORDS)
    signatures = np.zeros((len(batch), NUM_HASHES), np.uint64)
    starts = lengths_to_offsets(sizes)[:-1][sizes > 0]
    for hash_index, multiplier in enumerate(HASH_MULTIPLIERS):
        signatures[sizes > 0, hash_index] = np.minimum.reduceat(
            shingles * multiplier, starts
        )
    return signatures


def _cluster_duplicates(signatures: np.ndarray) -> np.ndarray:
    """Cluster near-duplicates with union-find, labeling each signature with the lowest index in its cluster."""
    parents = list(range(len(signatures)))

    def find_root(node: int) -> int:
        while parents[node] != node:
            parents[node] = parents[parents[node]]
            node = parents[node]
        return node

    for band in np.split(signatures, NUM_BANDS, axis=1):
        _, first_indices, buckets = np.unique(
            np.bitwise_xor.reduce(band, axis=1), return_index=True, return_inverse=True
        )
        representatives = first_indices[buckets]
        candidates = np.flatnonzero(representatives != np.arange(len(representatives)))
        duplicates = candidates[
            (signatures[candidates] == signatures[representatives[candidates]]).mean(
                axis=1
            )
            >= MIN_SIGNATURE_SIMILARITY
        ]
        for pair in zip(
            duplicates.tolist(), representatives[duplicates].tolist(), strict=True
        ):
            min_root, max_root = sorted(map(find_root, pair))
            parents[max_root] = min_root
    return np.array([find_root(node) for node in range(len(parents))], np.int64)
