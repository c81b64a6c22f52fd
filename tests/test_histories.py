"""Tests for price histories when only some stations or sources are treated as skewed."""

from pricefeed.sources.inputs import read_input
from pricefeed.stations.histories import quotes_with_previous, validity_intervals
from tests.support import assert_same_rows, get_duckdb_rows

TYPICAL_ROWS_PER_STATION = 145


def test_skewed_stations_produce_same_intervals(spark, awkward_dir, tiny_slices):
    intervals_df = validity_intervals(
        read_input(spark, awkward_dir, "price_updates"), TYPICAL_ROWS_PER_STATION
    )
    assert_same_rows(
        intervals_df,
        get_duckdb_rows(awkward_dir, "price_validity_intervals"),
        tolerance=1e-12,
    )


def test_skewed_stations_produce_same_previous_quotes(spark, awkward_dir, tiny_slices):
    updates_df = read_input(spark, awkward_dir, "price_updates")
    assert_same_rows(
        quotes_with_previous(updates_df, TYPICAL_ROWS_PER_STATION),
        quotes_with_previous(updates_df),
    )
