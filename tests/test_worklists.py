"""Tests for catch-up and backfill planning."""

from datetime import date

import pytest

from pricefeed.errors import EmptyFactTableError
from pricefeed.plans.worklists import catchup_calendar, plan_catchup, year_range
from tests.support import create_df, to_tuples

LATEST_DAY = date(2022, 6, 2)


@pytest.mark.parametrize(
    "today, length, first, unfilled",
    [
        (date(2022, 5, 1), 0, None, (None, None)),
        (date(2022, 6, 2), 0, None, (None, None)),
        (date(2022, 6, 3), 1, LATEST_DAY, (None, None)),
        (date(2022, 6, 30), 28, LATEST_DAY, (None, None)),
        (date(2022, 7, 1), 29, LATEST_DAY, (None, None)),
        (date(2022, 7, 2), 29, date(2022, 6, 3), (None, None)),
        (date(2022, 7, 3), 29, date(2022, 6, 4), (date(2022, 6, 3), date(2022, 6, 3))),
        (
            date(2023, 1, 1),
            29,
            date(2022, 12, 3),
            (date(2022, 6, 3), date(2022, 12, 2)),
        ),
    ],
)
def test_catchup_covers_latest_loaded_date_through_yesterday(
    spark, today, length, first, unfilled
):
    facts_df = create_df(spark, [(date(2020, 1, 1),), (LATEST_DAY,)], "date date")
    plan = plan_catchup(facts_df, today)
    assert [(today - day).days for day in plan.days] == list(range(length, 0, -1))
    assert min(plan.days, default=None) == first
    assert (plan.unfilled_from, plan.unfilled_to) == unfilled
    assert [
        row[1] for row in sorted(to_tuples(catchup_calendar(facts_df, today, today)))
    ] == plan.days


def test_catchup_window_is_configurable(spark):
    plan = plan_catchup(
        create_df(spark, [(LATEST_DAY,)], "date date"), date(2022, 6, 30), window_days=2
    )
    assert plan.days == [date(2022, 6, 28), date(2022, 6, 29)]


def test_rejects_empty_fact_table(spark):
    empty_df = create_df(spark, [], "date date")
    with pytest.raises(EmptyFactTableError, match="backfill"):
        plan_catchup(empty_df, LATEST_DAY)
    with pytest.raises(EmptyFactTableError, match="backfill"):
        catchup_calendar(empty_df, LATEST_DAY, LATEST_DAY)


def test_year_range_is_inclusive_and_rejects_reversed_bounds():
    assert year_range(2019, 2022) == [2019, 2020, 2021, 2022]
    with pytest.raises(ValueError):
        year_range(2022, 2019)
