"""Tests for neighbour price comparison, local markets and price leader ranking."""

from bisect import bisect_left
from collections import Counter
from datetime import date, datetime, timedelta
from itertools import pairwise, product

from pricefeed.schemas import PRICE_UPDATES, STATION_SNAPSHOTS
from pricefeed.sources.inputs import read_input
from pricefeed.stations import competition, leaders, queries
from pricefeed.stations.areas import latest_prices_as_of
from pricefeed.stations.descriptions import located_stations
from pricefeed.workspace import materialize, store
from tests import brute_force as plain
from tests.support import assert_same_rows, create_df, count_shuffled_rows, update


def get_valid_station_locations(data_dir):
    latest_locations = {
        row[0]: row[2:4]
        for row in sorted(
            plain.table(data_dir, "station_snapshots"), key=lambda row: row[1]
        )
    }
    return {
        station: location
        for station, location in latest_locations.items()
        if None not in location
        and abs(location[0]) <= 90
        and abs(location[1]) <= 180
        and any(location)
    }


def expected_ranks(data_dir):
    locations = get_valid_station_locations(data_dir)
    change_times = plain.group_by_key(
        ((*current[:2], current[3] > previous[3]), current[2])
        for previous, current in pairwise(plain.quotes(data_dir))
        if previous[:2] == current[:2]
        and previous[3] != current[3]
        and current[0] in locations
    )
    weights = Counter()
    for (follower, *fuel_and_direction), times in change_times.items():
        for leader in locations:
            if (
                leader != follower
                and plain.haversine_km(locations[leader], locations[follower]) <= 5
            ):
                leader_times = change_times.get((leader, *fuel_and_direction), [])
                followed_flags = (
                    bisect_left(leader_times, time - timedelta(hours=12))
                    < bisect_left(leader_times, time)
                    for time in times
                )
                weights[follower, leader] += sum(followed_flags)
    edges = [(*pair, weight) for pair, weight in weights.items() if weight]
    follower_counts = Counter(leader for _, leader, _ in edges)
    assert edges
    return [
        (station, follower_counts[station], score)
        for station, score in plain.page_rank(locations, edges, 20).items()
    ]


def test_price_leader_rank(spark, data_dir):
    assert_same_rows(
        queries.price_leader_rank(spark, data_dir),
        expected_ranks(data_dir),
        tolerance=1e-10,
    )


def test_running_sums_over_dense_blocks_produce_same_ranks(spark, awkward_dir):
    input_dfs = (
        read_input(spark, awkward_dir, name)
        for name in ("price_updates", "station_snapshots")
    )
    assert_same_rows(
        leaders.rank_price_leaders(*input_dfs, crowd=2),
        expected_ranks(awkward_dir),
        tolerance=1e-10,
    )


def test_materialized_rows_for_dense_block_scale_roughly_linearly(spark, monkeypatch):
    def count_materialized_rows(n_stations):
        start, row_counts = datetime(2022, 6, 1), []
        quotes = [
            update(n, "A", start + timedelta(day, n), f"1.{day}")
            for n in range(n_stations)
            for day in (1, 2)
        ]
        snapshots = [
            (n, start.date(), 45.0, 2.0, *[None] * 5) for n in range(n_stations)
        ]

        def store_and_count(df, path):
            stored_df = store(df, path)
            row_counts.append(stored_df.count())
            return stored_df

        monkeypatch.setattr("pricefeed.workspace.store", store_and_count)
        ranks_df = leaders.rank_price_leaders(
            create_df(spark, quotes, PRICE_UPDATES),
            create_df(spark, snapshots, STATION_SNAPSHOTS),
        )
        assert_same_rows(
            ranks_df.drop("score"), [(n, n_stations - 1 - n) for n in range(n_stations)]
        )
        return sum(row_counts)

    monkeypatch.setattr(leaders, "RANK_PASSES", 2)
    assert count_materialized_rows(2000) < 6 * count_materialized_rows(500)


def compute_follower_weights(spark, quotes, n_stations):
    """Return the edge weights between co-located stations, materializing their price changes and grid cells first."""
    snapshots = [
        (n, date(2022, 1, 1), 45.0, 2.0, *[None] * 5) for n in range(n_stations)
    ]
    stations_df = located_stations(create_df(spark, snapshots, STATION_SNAPSHOTS))
    cells_df = materialize(
        leaders._salt_cells(stations_df, 5, leaders.DENSE_BLOCK_STATIONS)
    )
    return leaders._count_followed_changes(
        materialize(leaders._price_changes(create_df(spark, quotes, PRICE_UPDATES))),
        cells_df,
        5,
    )


def test_neighbour_join_avoids_shuffling_one_row_per_change(spark):
    start = datetime(2022, 1, 1, 23)
    quotes = [
        update(n, "A", start + timedelta(day, hours=12 * n), f"{day + 1}")
        for n in (0, 1)
        for day in range(401)
    ]
    weights_df = compute_follower_weights(spark, quotes, 2)
    assert (
        count_shuffled_rows(
            spark, lambda: assert_same_rows(weights_df, [(1, 0, 400), (0, 1, 399)])
        )
        < 100
    )


def test_counts_all_changes_when_multi_fuel_bursts_exceed_page_size(spark, monkeypatch):
    monkeypatch.setattr(leaders, "CHANGES_PER_SHEET", 3)
    start = datetime(2022, 1, 1)
    combinations = product((0, 1), range(20), range(11))
    quotes = [
        update(n, f"{fuel}", start + timedelta(minutes=2 * step + n), f"{step + 1}")
        for n, fuel, step in combinations
    ]
    assert_same_rows(
        compute_follower_weights(spark, quotes, 2), [(1, 0, 20 * 10), (0, 1, 20 * 9)]
    )


def test_treating_all_locations_as_dense_preserves_results(spark, awkward_dir):
    snapshots_df = read_input(spark, awkward_dir, "station_snapshots")
    prices_df = latest_prices_as_of(
        read_input(spark, awkward_dir, "price_updates"), date(2022, 6, 30)
    )
    assert_same_rows(
        competition.markets(snapshots_df, few_sites=1),
        queries.local_markets(spark, awkward_dir),
    )
    assert_same_rows(
        competition.compare_with_neighbours(prices_df, snapshots_df, few_sites=1),
        queries.neighbour_price_comparison(spark, awkward_dir),
    )
