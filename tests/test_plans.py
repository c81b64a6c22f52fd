"""Regression tests for the query plan properties that the jobs need to scale."""

import re

import pytest
from pyspark.sql import functions as F

from pricefeed.catalog import discover_queries
from pricefeed.operators.sizing import prepare_lookup_table
from pricefeed.sources.archives import scan_archives
from pricefeed.sources.inputs import read_input
from pricefeed.sources.landing import daily_landing
from pricefeed.stations.histories import monthly_prices, validity_intervals
from tests.support import get_query_plan

QUERIES = discover_queries()


def get_scanned_columns(plan):
    return set(re.findall(r"(\w+):", " ".join(re.findall(r"ReadSchema: (.*)", plan))))


def get_pushed_filters(plan):
    return " ".join(re.findall(r"PushedFilters: (.*)", plan))


def count_operators(operator, plan):
    return len(re.findall(rf"^\(\d+\) {operator}$", plan, re.MULTILINE))


@pytest.mark.parametrize(
    "name, columns",
    [
        ("missing_archives", {"path"}),
        ("sector_punctuality", {"path", "landed_at"}),
        ("catchup_dates", {"date"}),
        ("approx_busiest_stations", {"station_id", "file_date"}),
        ("daily_mean_same_day", {"nom", "id", "maj", "valeur", "file_date"}),
    ],
)
def test_prunes_unused_columns(spark, small_dir, name, columns):
    assert (
        get_scanned_columns(get_query_plan(QUERIES[name](spark, small_dir))) == columns
    )


def test_daily_mean_parses_once_and_shuffles_only_partial_aggregates(spark, small_dir):
    plan = get_query_plan(QUERIES["daily_mean_same_day"](spark, small_dir))
    assert plan.count("RLIKE(maj") == 1
    assert count_operators("Exchange", plan) == 1 and "partial_sum" in plan


def test_archive_name_filter_is_pushed_down(spark, small_dir):
    assert "20220105.zip" in get_pushed_filters(
        get_query_plan(daily_landing(spark, small_dir).archives(["20220105"]))
    )


def test_archive_sizing_does_not_read_content(spark, small_dir, monkeypatch):
    archives_df = daily_landing(spark, small_dir).archives(["20220105"])
    plans = []
    original_first = type(archives_df).first
    monkeypatch.setattr(
        type(archives_df),
        "first",
        lambda df: plans.append(get_query_plan(df)) or original_first(df),
    )
    scan_archives(archives_df)
    assert [get_scanned_columns(plan) for plan in plans] == [{"path"}]


def test_cheapest_stations_pushes_down_date_filter_and_limits_before_shuffle(
    spark, small_dir
):
    plan = get_query_plan(QUERIES["cheapest_stations"](spark, small_dir))
    assert "GreaterThanOrEqual(maj,2022-06-01)" in get_pushed_filters(plan)
    assert count_operators("WindowGroupLimit", plan) == 2


@pytest.mark.parametrize("history", [validity_intervals, monthly_prices])
def test_non_skewed_stations_are_shuffled_once(spark, small_dir, history):
    assert (
        count_operators(
            "Exchange",
            get_query_plan(history(read_input(spark, small_dir, "price_updates"))),
        )
        == 1
    )


@pytest.mark.parametrize("name_length, is_broadcast", [(10, True), (1 << 20, False)])
def test_lookup_broadcast_depends_on_byte_size_not_row_count(
    spark, name_length, is_broadcast
):
    lookup_df = prepare_lookup_table(
        spark.range(40).withColumn("name", F.repeat(F.lit("x"), name_length))
    )
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        assert (
            "BroadcastHashJoin"
            in get_query_plan(spark.range(100).join(lookup_df, "id"))
        ) == is_broadcast
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
