"""Tests for skew-resistant operators, checked against naive single-task implementations."""

import math
import random
from datetime import datetime, timedelta
from itertools import groupby, pairwise

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from pricefeed.functions.places import is_within_distance, to_cartesian
from pricefeed.operators.graphs import connected_components, page_rank
from pricefeed.operators.proximity import build_neighbourhoods, with_cells
from pricefeed.operators.quantiles import (
    count_values,
    medians,
    percentiles,
    rank_values,
)
from pricefeed.operators.sequences import (
    drop_out_of_order,
    collapse_runs,
    with_previous,
)
from pricefeed.operators.sizing import GROUP_LIMIT, apply_by_group_size
from tests import brute_force as plain
from tests.support import assert_same_rows, create_df, to_tuples

TIMELINE_SCHEMA = "key int, time timestamp_ntz, value int, arrival int"


@pytest.fixture(params=[False, True], ids=["sliced", "short"])
def short(request, tiny_slices):
    return request.param


def generate_samples():
    rng = random.Random(0)
    return {
        "single": [2.5],
        "pair": [-1.0, 1.0],
        "equal": [1.5] * 40,
        "wide": [rng.choice([-1, 0, 1]) * 10 ** rng.uniform(-9, 9) for _ in range(500)],
        "narrow": [1 + rng.randint(0, 400) * 1e-6 for _ in range(1001)],
    }


def generate_timeline():
    rng = random.Random(0)
    return [
        (
            key,
            datetime(1969, 12, 31, 20) + timedelta(minutes=minute),
            rng.choice(values),
            minute + rng.randint(0, 90),
        )
        for key, length, values in [
            (1, 400, [1, 2, None]),
            (2, 300, [1] * 60 + [2]),
            (3, 9, [1, 2]),
            (4, 1, [1]),
        ]
        for minute in sorted(rng.sample(range(600), length))
    ]


@pytest.mark.parametrize("group_limit", [GROUP_LIMIT, 3], ids=["whole_groups", "bands"])
def test_percentiles_and_ranks_are_exact(spark, group_limit):
    groups = generate_samples()
    rows = [
        (name, value) for name, values in groups.items() for value in [*values, None]
    ]
    counts_df = count_values(
        create_df(spark, rows, "name string, number double"), ["name"], F.col("number")
    )
    quantiles = {"least": 0, "low": 0.1, "middle": 0.5, "high": 0.975, "most": 1}

    expected = [
        (name, len(values), *np.quantile(values, [*quantiles.values()]).tolist())
        for name, values in groups.items()
    ]
    assert_same_rows(
        percentiles(counts_df, ["name"], quantiles, group_limit),
        expected,
        tolerance=1e-12,
    )
    assert_same_rows(
        rank_values(counts_df, ["name"], group_limit=group_limit).select(
            "name", "value", "below"
        ),
        [
            (name, value, sorted(values).index(value))
            for name, values in groups.items()
            for value in set(values)
        ],
    )


def test_medians_with_small_group_hint(spark):
    rows = [
        (name, value)
        for name, values in generate_samples().items()
        for value in [*values, None]
    ]
    actual_df = medians(
        create_df(spark, rows, "name string, number double"),
        ["name"],
        F.col("number"),
        "middle",
        small=True,
    )
    expected = [
        (name, len(values), float(np.median(values)))
        for name, values in generate_samples().items()
    ]
    assert_same_rows(actual_df, expected, tolerance=1e-12)


def test_with_previous_matches_window_lag(spark, short):
    df = create_df(spark, generate_timeline(), TIMELINE_SCHEMA)
    previous = F.lag(F.struct("time", "value")).over(
        Window.partitionBy("key").orderBy("time")
    )
    assert_same_rows(
        with_previous(df, ["key"], "time", ["value"], short),
        df.withColumn("previous", previous),
    )


def test_collapse_runs_matches_sequential_scan(spark, short):
    expected = []
    for key, rows in groupby(generate_timeline(), lambda row: row[0]):
        runs = [
            (value, [{"time": row[1]} for row in run])
            for value, run in groupby(rows, lambda row: row[2])
        ]
        for (value, run), (_, next_run) in pairwise([*runs, (None, [None])]):
            expected.append((key, value, run[0], run[-1], next_run[0], len(run)))
    actual_df = collapse_runs(
        create_df(spark, generate_timeline(), TIMELINE_SCHEMA),
        ["key"],
        ["time"],
        "value",
        short,
    )
    assert_same_rows(
        actual_df.select("key", "value", "first", "last", "next", "length"), expected
    )


def test_drops_out_of_order_rows(spark, short):
    rows = generate_timeline()
    expected = [
        row
        for row in rows
        if all(
            row[3] <= other[3]
            for other in rows
            if other[0] == row[0] and other[1] > row[1]
        )
    ]
    assert 0 < len(expected) < len(rows)
    assert_same_rows(
        drop_out_of_order(
            create_df(spark, rows, TIMELINE_SCHEMA), ["key"], "time", "arrival", short
        ),
        expected,
    )


@pytest.mark.parametrize(
    "limit, most_listed, crowded",
    [(400, 2, set()), (9, 2, {1, 2}), (9, 1, {1, 2})],
    ids=["none", "listed", "joined"],
)
def test_apply_by_group_size_processes_each_group_once(
    spark, limit, most_listed, crowded
):
    def add_size_flag(df, is_small):
        return df.withColumn("is_small", F.lit(is_small))

    flagged_df = apply_by_group_size(
        create_df(spark, generate_timeline(), TIMELINE_SCHEMA),
        "key",
        add_size_flag,
        limit,
        most_listed,
    )
    assert_same_rows(
        flagged_df, [(*row, row[0] not in crowded) for row in generate_timeline()]
    )


def create_sites_df(spark, locations):
    rows = [(site_id, *location) for site_id, location in enumerate(locations)]
    points_df = create_df(spark, rows, "id int, north double, east double")
    return points_df.select(
        "id", to_cartesian(F.col("north"), F.col("east")).alias("site")
    )


def generate_edge_case_locations():
    """Generate coordinates in a town with one hotspot, near the North Pole and across the antimeridian."""
    rng = random.Random(0)
    locations = [
        (48 + rng.uniform(0, 0.2), 2 + rng.uniform(0, 0.2)) for _ in range(150)
    ] + [(48.1, 2.1)] * 20
    locations += [(rng.uniform(89.9, 90), rng.uniform(-180, 180)) for _ in range(40)]
    locations += [
        (rng.uniform(-0.05, 0.05), rng.choice([-1, 1]) * rng.uniform(179.95, 180))
        for _ in range(40)
    ]
    return locations


def expected_nearby_pairs(locations):
    sites = list(enumerate(locations))
    return [
        (a, b)
        for a, point_a in sites
        for b, point_b in sites
        if plain.haversine_km(point_a, point_b) <= 5
    ]


@pytest.mark.parametrize("few_sites", [1000, 3], ids=["site_by_site", "split_cubes"])
def test_neighbourhoods_contain_each_nearby_site_exactly_once(spark, few_sites):
    sites_df = create_sites_df(spark, generate_edge_case_locations())
    neighbourhoods = build_neighbourhoods(sites_df, 5.0, few_sites)
    members_df = sites_df.join(neighbourhoods.members, "site").select(
        "block", F.col("id").alias("other")
    )
    pairs_df = (
        sites_df.join(neighbourhoods.reach, "site")
        .join(members_df, "block")
        .select("id", "other")
    )
    assert_same_rows(pairs_df, expected_nearby_pairs(generate_edge_case_locations()))


def test_cell_join_matches_each_nearby_pair_exactly_once(spark):
    cells_df = with_cells(create_sites_df(spark, generate_edge_case_locations()), 5.0)
    home_cells_df = cells_df.filter("is_home").select(
        "cell", F.col("id").alias("other"), F.col("site").alias("other_site")
    )
    pairs_df = cells_df.join(home_cells_df, "cell").filter(
        is_within_distance(F.col("site"), F.col("other_site"), 5.0)
    )
    assert_same_rows(
        pairs_df.select("id", "other"),
        expected_nearby_pairs(generate_edge_case_locations()),
    )


def test_dense_cluster_avoids_pairwise_explosion(spark):
    rng = random.Random(0)
    locations = [
        (48 + rng.uniform(0, 0.02), 2 + rng.uniform(0, 0.02)) for _ in range(5000)
    ]
    assert build_neighbourhoods(
        create_sites_df(spark, locations), 5.0
    ).reach.count() <= 8 * len(locations)


def test_connected_components_of_long_chains_stars_and_cycles(spark):
    rng = random.Random(0)
    shuffled = rng.sample(range(-100, 200), 300)
    ordered = list(range(1000, 1300))
    star = list(range(2000, 2100))
    cycle = [3002, 3000, 3001]
    star_edges = [(2099, node) for node in star]
    edges = [
        *pairwise(shuffled),
        *pairwise(ordered),
        *star_edges,
        *pairwise(cycle * 2),
        (5000, 5000),
    ]
    expected = [
        (node, min(nodes))
        for nodes in (shuffled, ordered, star, cycle)
        for node in nodes
    ]
    assert_same_rows(
        connected_components(create_df(spark, edges, "node bigint, other bigint")),
        expected,
    )


@pytest.mark.parametrize(
    "edges",
    [[], [(1, 2, 3), (1, 3, 1), (2, 1, 1), (4, 1, 5)]],
    ids=["no_edges", "edges"],
)
def test_page_rank_matches_power_iteration(spark, edges):
    nodes_df = spark.range(1, 6).toDF("node")
    scores = to_tuples(
        page_rank(
            nodes_df,
            create_df(spark, edges, "source bigint, target bigint, weight bigint"),
            7,
            0.85,
        )
    )
    assert_same_rows(
        scores, plain.page_rank(range(1, 6), edges, 7).items(), tolerance=1e-12
    )
    assert math.isclose(sum(score for _, score in scores), 1)
