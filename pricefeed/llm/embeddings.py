"""Find near-duplicate embeddings by counting LSH collisions on sorted one-dimensional projections.

Unit vectors are projected onto random directions, and each projection is sorted. A vector collides with a query if it
falls in a window centred on the query (Huang et al., "Query-Aware Locality-Sensitive Hashing", 2015). The collision
count is binomial, which gives the minimum count that a pair at the threshold reaches with the target recall.
Only pairs that reach this count are verified, using cosine similarity in double precision.

A window covers a fixed fraction of a projection, so counting over the whole table would be quadratic. Instead,
vectors are bucketed into cells by the signs of additional projections. This split is repeated as often as the recall
requires, and a pair is counted in the first split where it shares a cell. Identical vectors are deduplicated first,
skewed cells are tiled, and each tile returns only node degrees and a spanning forest rather than all pairs. Splits run
in small batches, so disk usage stays a fixed multiple of the table size regardless of the number of splits.

Edge cases: a vector that is null, empty or zero, or has a null or non-finite component, has no matches. Neither does
a row with a null id, which is kept with a null `component_id`. Vectors of different dimensions never match. Rows that
share an id are deduplicated, with the vector chosen by hash. Other columns are ignored. Empty input gives empty output.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricefeed.llm.arrays import flatten_lists, list_array
from pricefeed.operators.graphs import connected_components
from pricefeed.operators.sizing import prepare_lookup_table
from pricefeed.workspace import materialize, materialize_with_metric, materialize_result

NUM_PROJECTIONS = 48
# Window half-width, as a multiple of the distance at the threshold. This best separates similar and unrelated pairs.
COLLISION_RADIUS = 1.5
VECTORS_PER_CELL = 512
# A cell is tiled once it exceeds its target size by this factor.
CELL_SKEW_FACTOR = 3
# Every split shuffles all vectors once.
SPLITS_PER_BATCH = 2


@dataclass(frozen=True)
class CollisionPlan:
    threshold: float
    radius: float
    least_collisions: int
    sign_bits: int
    splits: int
    seed: int


def calibrate(
    n_vectors: int, threshold: float, recall: float, cell_vectors: int, seed: int = 0
) -> CollisionPlan:
    """Choose a collision cutoff and split count that each miss at most `(1 - recall) / 2` of pairs at `threshold`."""
    if not (0 < threshold <= 1 and 0 < recall < 1):
        raise ValueError("threshold must lie in (0, 1] and recall in (0, 1).")
    max_miss_rate = (1 - recall) / 2
    p_collision = math.erf(COLLISION_RADIUS / math.sqrt(2))
    pmf = (
        math.comb(NUM_PROJECTIONS, count)
        * p_collision**count
        * (1 - p_collision) ** (NUM_PROJECTIONS - count)
        for count in range(NUM_PROJECTIONS)
    )
    min_collisions = sum(miss_rate <= max_miss_rate for miss_rate in accumulate(pmf))
    sign_bits = math.ceil(math.log2(max(n_vectors / cell_vectors, 1)))
    p_separated = 1 - (1 - math.acos(threshold) / math.pi) ** sign_bits
    n_splits = (
        math.ceil(math.log(max_miss_rate) / math.log(p_separated)) if p_separated else 1
    )
    return CollisionPlan(
        threshold,
        COLLISION_RADIUS * math.sqrt(2 - 2 * threshold),
        min_collisions,
        sign_bits,
        n_splits,
        seed,
    )


def embedding_classes(
    embeddings: DataFrame,
    threshold: float = 0.95,
    recall: float = 0.999,
    cell_vectors: int = VECTORS_PER_CELL,
    seed: int = 0,
) -> DataFrame:
    """Group embeddings into connected components, matching pairs with cosine similarity of at least `threshold`.

    Returns one row per `vec_id` with its match count (`n_links`), the minimum id in its component (`component_id`),
    and whether it is that component's representative (`kept`). A pair exactly at the threshold is found with
    probability `recall`, and more similar pairs with higher probability.
    """

    def build() -> DataFrame:
        hashed_df = embeddings.filter(F.col("vec_id").isNotNull()).select(
            "vec_id",
            F.col("embedding").alias("vector"),
            _hash_vector(F.col("embedding")).alias("digest"),
        )
        members_df = materialize(
            hashed_df.groupBy("vec_id").agg(F.max("digest").alias("digest")), "members"
        )
        groups_df = members_df.filter(F.col("digest").isNotNull()).groupBy("digest")
        groups_df = groups_df.agg(
            F.min("vec_id").cast("long").alias("node"), F.count("*").alias("copies")
        )
        groups_df, n_vectors = materialize_with_metric(
            groups_df, F.count("*"), "equal-vectors"
        )
        distinct_df = (
            hashed_df.select("digest", "vector")
            .dropDuplicates(["digest"])
            .join(groups_df, "digest")
            .drop("digest")
        )

        plan = calibrate(n_vectors, threshold, recall, cell_vectors, seed)
        edges_df = _find_edges(
            _assign_tiles(distinct_df, plan, CELL_SKEW_FACTOR * cell_vectors), plan
        )
        representatives_df = groups_df.join(
            edges_df.groupBy("node").agg(F.sum("links").alias("links")), "node", "left"
        ).join(connected_components(edges_df.select("node", "other")), "node", "left")
        with_id_df = members_df.join(representatives_df, "digest", "left").select(
            "vec_id",
            (F.zeroifnull("links") + F.zeroifnull(F.col("copies") - 1)).alias(
                "n_links"
            ),
            F.coalesce("component", "node", "vec_id").alias("component_id"),
        )
        null_id_df = embeddings.filter(F.col("vec_id").isNull()).select(
            "vec_id", F.lit(0).alias("n_links")
        )
        labelled_df = with_id_df.unionByName(null_id_df, allowMissingColumns=True)
        return labelled_df.withColumn(
            "kept", F.col("vec_id").eqNullSafe(F.col("component_id"))
        )

    return materialize_result(embeddings.sparkSession, "embedding-classes", build)


def _hash_vector(vector: Column) -> Column:
    """Return a 96-bit hash to use as the vector's join key, or null if the vector is invalid for matching."""
    is_finite = F.forall(
        vector, lambda value: F.ifnull(F.abs(value) < math.inf, F.lit(False))
    )
    digest = F.struct(F.xxhash64(vector).alias("hash"), F.hash(vector).alias("check"))
    return F.when(is_finite & F.exists(vector, lambda value: value != 0), digest)


def _normalize_vectors(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    matrix = flatten_lists(vectors)[0].astype(np.float64).reshape(len(vectors), -1)
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _project(unit_vectors: np.ndarray, n_projections: int, *seed: int) -> np.ndarray:
    return unit_vectors @ np.random.default_rng(seed).standard_normal(
        (unit_vectors.shape[1], n_projections)
    )


def _assign_tiles(
    vectors_df: DataFrame, plan: CollisionPlan, stripe_size: int
) -> DataFrame:
    """Return one row per vector, split and tile. Cells are hashed into stripes; a tile is a `low`/`high` stripe pair."""

    def assign_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            dimensions = batch["vector"].value_lengths().to_numpy()
            for dimension in np.unique(dimensions).tolist():
                rows = batch.filter(dimensions == dimension)
                signs = (
                    _project(
                        _normalize_vectors(rows["vector"]),
                        plan.splits * plan.sign_bits,
                        plan.seed,
                        0,
                    )
                    > 0
                )
                hash_codes = signs.reshape(len(rows), plan.splits, plan.sign_bits) @ (
                    1 << np.arange(plan.sign_bits)
                )
                cells = hash_codes.ravel() + (dimension << plan.sign_bits)
                yield rows.append_column(
                    "cells", list_array(cells, np.full(len(rows), plan.splits))
                )

    bucketed_df = materialize(
        vectors_df.mapInArrow(
            assign_cells, f"{vectors_df.schema.toNullable().toDDL()}, cells array<long>"
        ),
        "cells",
    )
    members_df = bucketed_df.select("*", F.posexplode("cells").alias("split", "cell"))
    sizes_df = members_df.groupBy("split", "cell").agg(
        F.ceil(F.count("*") / stripe_size).alias("stripes")
    )
    striped_df = members_df.join(
        prepare_lookup_table(sizes_df.filter(F.col("stripes") > 1), "crowded-cells"),
        ["split", "cell"],
        "left",
    )
    n_stripes = F.coalesce("stripes", F.lit(1))
    replicated_df = striped_df.withColumn(
        "stripe", F.pmod(F.xxhash64("node"), n_stripes)
    ).withColumn("visited", F.explode(F.sequence(F.lit(0), n_stripes - 1)))
    return replicated_df.select(
        *("split", "cell", "stripe", "node", "copies", "vector"),
        F.least("stripe", "visited").alias("low"),
        F.greatest("stripe", "visited").alias("high"),
        F.slice("cells", 1, F.col("split")).alias("earlier_cells"),
    )


def _find_edges(tiles_df: DataFrame, plan: CollisionPlan) -> DataFrame:
    """Return the edges of all tiles. Each batch of splits is materialized to free its shuffle before the next starts."""

    def process_batch(first_split: int) -> DataFrame:
        batch_df = tiles_df.filter(
            F.col("split").between(first_split, first_split + SPLITS_PER_BATCH - 1)
        )
        edges_df = batch_df.groupBy("split", "cell", "low", "high").applyInArrow(
            lambda tile: _find_tile_edges(tile, plan),
            "node long, other long, links long",
        )
        return materialize(edges_df, "links")

    return reduce(
        DataFrame.unionByName,
        map(process_batch, range(0, plan.splits, SPLITS_PER_BATCH)),
    )


def count_collisions(
    queries: np.ndarray, targets: np.ndarray, radius: float
) -> np.ndarray:
    """For each pair of projected query and target vectors, count the projections that differ by at most `radius`."""
    counts = np.zeros((len(queries), len(targets)), np.uint8)
    rank_dtype = np.min_scalar_type(len(targets))
    ranks = np.empty(len(targets), rank_dtype)
    for centres, projection in zip(queries.T, targets.T, strict=True):
        order = np.argsort(projection)
        ranks[order] = np.arange(len(targets))
        start = np.searchsorted(projection[order], centres - radius, "left").astype(
            rank_dtype
        )[:, None]
        stop = np.searchsorted(projection[order], centres + radius, "right").astype(
            rank_dtype
        )[:, None]
        # Unsigned subtraction wraps ranks before the window to large values, so one comparison checks both bounds.
        counts += (ranks - start < stop - start).view(np.uint8)
    return counts


def _find_tile_edges(tile: pa.Table, plan: CollisionPlan) -> pa.Table:
    """Return each matched `node` with the minimum node in its component within this tile (`other`).

    `links` is the node's match count, excluding pairs that shared a cell in an earlier split.
    """
    split, low, high = (tile[name][0].as_py() for name in ("split", "low", "high"))
    tile = tile.sort_by("node")
    nodes, copies, stripes = (
        tile[name].to_numpy() for name in ("node", "copies", "stripe")
    )
    queries = np.flatnonzero(stripes == low)
    targets = np.flatnonzero(stripes == high)
    is_candidate = (queries[:, None] < targets) | (low != high)
    for cells in flatten_lists(tile["earlier_cells"])[0].reshape(len(tile), split).T:
        is_candidate &= cells[queries, None] != cells[targets]

    unit_vectors = _normalize_vectors(tile["vector"])
    projections = _project(unit_vectors, NUM_PROJECTIONS, plan.seed, 1)
    is_candidate &= (
        count_collisions(projections[queries], projections[targets], plan.radius)
        >= plan.least_collisions
    )

    degrees = np.zeros(len(tile), np.int64)
    components = np.arange(len(tile))
    for row in np.flatnonzero(is_candidate.any(axis=1)):
        query = queries[row]
        candidates = targets[is_candidate[row]]
        matches = candidates[
            unit_vectors[candidates] @ unit_vectors[query] >= plan.threshold
        ]
        degrees[query] += copies[matches].sum()
        degrees[matches] += copies[query]
        to_merge = components[np.append(matches, query)]
        components[np.isin(components, to_merge)] = to_merge.min()
    return pa.table(
        {"node": nodes, "other": nodes[components], "links": degrees}
    ).filter(degrees > 0)
