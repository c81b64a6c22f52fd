import math
from collections import Counter

import numpy as np

from pricefeed.llm.embeddings import (
    NUM_PROJECTIONS,
    calibrate,
    count_collisions,
    embedding_classes,
)
from tests.llm.support import create_df, connected_components

SCHEMA = "vec_id long, embedding array<float>"


def test_calibrated_collision_threshold_keeps_near_pairs_and_prunes_others():
    rng = np.random.default_rng(0)
    plan = calibrate(1, threshold=0.95, recall=0.9, cell_vectors=1)
    queries, noise = rng.standard_normal((2, 2000, NUM_PROJECTIONS))
    neighbors = queries + math.sqrt(2 - 2 * 0.95) * noise
    collision_counts = count_collisions(queries, neighbors, plan.radius)
    assert (
        collision_counts[:9]
        == (np.abs(queries[:9, None] - neighbors) <= plan.radius).sum(axis=2)
    ).all()
    is_candidate = collision_counts >= plan.least_collisions
    assert is_candidate.diagonal().mean() >= 0.95 and is_candidate.mean() < 0.001


def test_neighbor_counts_and_components_match_brute_force_with_skewed_cells(spark):
    rng = np.random.default_rng(1)
    centroids = rng.standard_normal((200, 32))
    vectors = [
        centroids,
        centroids[:60] + 0.3 * rng.standard_normal((60, 32)),
        centroids[:5],
        centroids[:5] * 1e-20,
    ]
    vectors = np.concatenate(
        [*vectors, centroids[0] + 0.05 * rng.standard_normal((250, 32))]
    ).astype(np.float32)
    unit_vectors = vectors / np.linalg.norm(
        vectors.astype(float), axis=1, keepdims=True
    )
    adjacency = (unit_vectors @ unit_vectors.T >= 0.95) & ~np.eye(
        len(unit_vectors), dtype=bool
    )
    components = connected_components(
        range(len(unit_vectors)), np.argwhere(adjacency).tolist()
    )
    expected = [
        (vec_id, adjacency[vec_id].sum(), component_id, component_id == vec_id)
        for vec_id, component_id in components.items()
    ]

    invalid_vectors = [
        None,
        [],
        [0.0] * 32,
        [0.0] * 32,
        [1.0, None],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ]
    rows = [
        *enumerate(vectors.tolist()),
        *enumerate(invalid_vectors, 1000),
        (0, vectors[0].tolist()),
        (None, vectors[0].tolist()),
    ]
    rows += [(2000, [1.0, 2.0]), (2001, [2.0, 4.1])]
    expected += [(vec_id, 0, vec_id, True) for vec_id in [*range(1000, 1008), None]]
    expected += [(2000, 1, 2000, True), (2001, 1, 2000, False)]
    result_df = embedding_classes(
        create_df(spark, rows, SCHEMA), recall=0.99999, cell_vectors=32
    )
    assert Counter(map(tuple, result_df.collect())) == Counter(expected)


def test_empty_input_returns_no_rows(spark):
    assert embedding_classes(create_df(spark, [], SCHEMA)).collect() == []
