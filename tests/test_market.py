"""Tests for iterative and approximate market statistics, checked against exact results."""

import random
import statistics
from bisect import bisect_left, bisect_right
from collections import Counter
from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from pricefeed.market import queries, sketches
from pricefeed.market.robust_means import sigma_clipped_means
from pricefeed.operators.sizing import GROUP_LIMIT
from pricefeed.sources.inputs import read_observations
from tests import brute_force as plain
from tests.support import (
    assert_same_rows,
    create_df,
    create_observations_df,
    to_tuples,
    update,
)

NOON = datetime(2022, 6, 30, 12)


def clipped(prices):
    retained, iterations = prices, 0
    while len(retained) > 1:
        mean, variance = statistics.mean(retained), statistics.variance(retained)
        inliers = [price for price in retained if (price - mean) ** 2 <= 9 * variance]
        if len(inliers) == len(retained):
            break
        retained, iterations = inliers, iterations + 1
    return (
        len(retained),
        len(prices) - len(retained),
        iterations,
        float(statistics.mean(retained)),
    )


def expected_clipping(data_dir):
    daily_prices = plain.group_by_key(
        ((fuel, time.date()), price)
        for _, fuel, time, price in plain.priced_updates(data_dir)
    )
    return [(*key, *clipped(prices)) for key, prices in daily_prices.items()]


def test_clipped_daily_mean(spark, data_dir):
    assert_same_rows(
        queries.clipped_daily_mean(spark, data_dir),
        expected_clipping(data_dir),
        tolerance=1e-12,
    )


def test_sigma_clipping_handles_skewed_days(spark, awkward_dir):
    means_df = sigma_clipped_means(read_observations(spark, awkward_dir), group_limit=7)
    assert_same_rows(means_df, expected_clipping(awkward_dir), tolerance=1e-12)


@pytest.mark.parametrize("group_limit", [GROUP_LIMIT, 0], ids=["in_tasks", "in_passes"])
def test_keeps_price_at_exactly_three_sigma(spark, group_limit):
    prices_by_fuel = {
        "tie": ["1.7"] * 17 + ["1.6", "1.8"],
        "out": ["1.7"] * 18 + ["1.6", "1.8"],
        "one": ["1.7"],
    }
    updates = [
        update(1, fuel, NOON, price)
        for fuel, prices in prices_by_fuel.items()
        for price in prices
    ]
    means_df = sigma_clipped_means(
        create_observations_df(spark, updates), group_limit
    ).drop("date")
    assert_same_rows(
        means_df,
        [("tie", 19, 0, 0, 1.7), ("out", 18, 2, 1, 1.7), ("one", 1, 0, 0, 1.7)],
        tolerance=1e-12,
    )


@pytest.mark.parametrize("group_limit", [GROUP_LIMIT, 0], ids=["in_tasks", "in_passes"])
def test_drops_price_exceeding_three_sigma_by_less_than_double_precision(
    spark, group_limit
):
    prices = ["0"] * 17 + ["-900000000", "900000000.000001"]
    observations_df = create_observations_df(
        spark, [update(1, "A", NOON, price) for price in prices]
    )
    assert to_tuples(
        sigma_clipped_means(observations_df, group_limit).drop("date")
    ) == [("A", 17, 2, 2, 0.0)]


def test_approx_quantiles_are_observed_prices_within_rank_tolerance(spark, data_dir):
    updates = plain.priced_updates(data_dir)
    monthly_prices = plain.group_by_key(
        ((fuel, time.date().replace(day=1)), float(price))
        for _, fuel, time, price in updates
    )
    actual = to_tuples(queries.approx_price_quantiles(spark, data_dir))
    assert_same_rows(
        [row[:3] for row in actual],
        [(*key, len(prices)) for key, prices in monthly_prices.items()],
    )
    for fuel, month, row_count, *estimates in actual:
        prices, tolerance = sorted(monthly_prices[fuel, month]), 0.01 * row_count + 1
        for quantile, estimate in zip((0.05, 0.5, 0.95), estimates):
            min_rank = bisect_left(prices, estimate) + 1
            max_rank = bisect_right(prices, estimate)
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= quantile * row_count <= max_rank + tolerance
            )


def test_station_counts_are_exact_at_low_cardinality(spark, data_dir):
    valid_updates = (
        row for row in plain.priced_updates(data_dir) if row[0] is not None
    )
    daily_stations = plain.group_by_key(
        ((fuel, time.date()), station) for station, fuel, time, _ in valid_updates
    )
    expected = []
    for (fuel, day), stations in daily_stations.items():
        window_stations = set().union(
            *(
                daily_stations.get((fuel, day - timedelta(days=lag)), ())
                for lag in range(30)
            )
        )
        expected.append(
            (fuel, day, len(stations), len(set(stations)), len(window_stations))
        )
    assert_same_rows(queries.approx_reporting_stations(spark, data_dir), expected)


def test_high_cardinality_sketches_are_accurate_bounded_and_ignore_duplicates(spark):
    """Each of three days has 200,000 stations, half of them shared with the day before."""
    day_offset = (F.col("id") / 200_000).cast("int")
    observations_df = spark.range(600_000).select(
        (F.col("id") - 100_000 * day_offset).alias("station_id"),
        F.lit("A").alias("fuel_type"),
        F.date_add(F.lit(date(2022, 1, 1)), day_offset).alias("date"),
        F.lit(1).alias("price"),
    )
    sketches_df = sketches.daily_station_sketches(observations_df)
    estimates_df = sketches.estimate_reporting_stations(sketches_df).drop(
        "observations"
    )
    for (_, _, daily_count, rolling_count), expected in zip(
        sorted(to_tuples(estimates_df)), (200_000, 300_000, 400_000), strict=True
    ):
        assert (daily_count, rolling_count) == pytest.approx(
            (200_000, expected), rel=0.03
        )
    assert sketches_df.agg(F.max(F.length("sketch"))).first()[0] < 132_000

    duplicate_sketches_df = sketches.daily_station_sketches(
        observations_df.union(observations_df).repartition(50)
    )
    assert_same_rows(
        sketches.estimate_reporting_stations(duplicate_sketches_df).drop(
            "observations"
        ),
        estimates_df,
    )


def assert_heavy_hitters(actual, counts_by_month):
    for month, counts in counts_by_month.items():
        total = counts.total()
        reported = {
            station: (row_count, estimate)
            for month_start, station, row_count, estimate in actual
            if month_start == month
        }
        assert {
            station
            for station, row_count in counts.items()
            if row_count >= 0.01 * total
        } <= reported.keys()
        for station, (month_total, estimate) in reported.items():
            assert month_total == total and counts[station] >= 0.005 * total
            assert abs(estimate - counts[station]) <= 0.005 * total


def test_busiest_stations(spark, data_dir):
    rows = (row for row in plain.table(data_dir, "price_updates") if row[0] is not None)
    monthly_stations = plain.group_by_key(
        (row[5].replace(day=1), row[0]) for row in rows
    )
    actual = to_tuples(queries.approx_busiest_stations(spark, data_dir))
    assert_heavy_hitters(
        actual,
        {month: Counter(stations) for month, stations in monthly_stations.items()},
    )


def test_busiest_stations_when_cardinality_exceeds_sketch_capacity(spark):
    counts = Counter({-1: 100_000, -2: 3000, -3: 2200, -4: 1499})
    counts.update(range(300_000 - counts.total()))
    stations = random.Random(0).sample(list(counts.elements()), counts.total())
    raw_df = create_df(
        spark,
        [(station, NOON.date()) for station in stations],
        "station_id bigint, file_date date",
    )
    assert_heavy_hitters(
        to_tuples(sketches.busiest_stations(raw_df)), {date(2022, 6, 1): counts}
    )
