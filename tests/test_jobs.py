"""Tests for the load jobs, using landing directories of real zip files."""

import os
from datetime import date, datetime
from itertools import count

import pytest
from pricefeed.jobs.incremental import CurrentPrices, RestatedMeans
from pricefeed.jobs.warehouse import Warehouse
from pricefeed.ledger.runs import fixed_clock
from pricefeed.schemas import FACTS
from pricefeed.sources.feeds import DAILY, YEARLY
from pricefeed.sources.landing import Landing
from tests.support import (
    build_xml_archive,
    daily_path,
    document,
    create_df,
    create_observations_df,
    to_tuples,
    update,
    write_files,
    yearly_path,
    build_zip,
)

DAY = date(2022, 6, 30)
NOW = datetime(2022, 7, 1, 6)
CLOCK = fixed_clock(NOW)
EARLIER = datetime(2022, 6, 30, 23)
OLD_ROWS = [("A", DAY, 9.0), ("Z", DAY, 8.0), ("A", date(2021, 1, 1), 7.0)]
PRICE_ENTRIES = [
    ("A", "1", "2022-06-30 08:00:00", "1.500"),
    ("A", "1", "2022-06-30 09:00:00", "1.800"),
    ("B", "2", "2022-06-29 23:59:59", "2.0"),
    ("C", "3", None, "2"),
]
NEW_ROW = ("A", DAY, 1.65)
OTHER_SECTOR_PATH = daily_path("sud", DAY)

# Intentionally invalid archives, keyed by the failure reason a load should report.
INVALID_ARCHIVES = {
    "bad_zip": b"not a zip",
    "no_document": build_zip([("other.xml", document(PRICE_ENTRIES))]),
    "bad_xml": build_xml_archive(OTHER_SECTOR_PATH, document(PRICE_ENTRIES)[:-1]),
    "empty": build_xml_archive(OTHER_SECTOR_PATH, document([])),
    "bad_price": build_xml_archive(
        OTHER_SECTOR_PATH, document([("A", "1", "2020-01-01 00:00:00", "")])
    ),
    "bad_time": build_xml_archive(
        OTHER_SECTOR_PATH, document([("A", "1", "2020-01-01T00:00:00+01:00", "1")])
    ),
}


@pytest.fixture
def new_warehouse(spark, tmp_path):
    return Warehouse.at(spark, str(tmp_path / "warehouse"), "job_tests.facts")


@pytest.fixture
def warehouse(spark, new_warehouse):
    new_warehouse.facts.append(
        create_df(spark, [(*row, 4, EARLIER, EARLIER) for row in OLD_ROWS], FACTS)
    )
    return new_warehouse


@pytest.fixture
def daily(spark, tmp_path):
    path = daily_path("nord", DAY)
    return Landing(
        spark,
        write_files(
            tmp_path / "daily", {path: build_xml_archive(path, document(PRICE_ENTRIES))}
        ),
        DAILY,
    )


@pytest.fixture
def yearly(spark, tmp_path):
    observations_by_year = {
        2021: [("A", "1", "2021-12-31 23:59:59", "1450")],
        2022: [
            ("A", "2", "2021-12-31 10:00:00", "1551"),
            ("A", "1", "2022-01-01 00:00:00", "1.5"),
        ],
    }
    documents = {
        yearly_path("nord", year): document(observations)
        for year, observations in observations_by_year.items()
    }
    files = {path: build_xml_archive(path, xml) for path, xml in documents.items()}
    return Landing(spark, write_files(tmp_path / "yearly", files), YEARLY)


def means(warehouse):
    return warehouse.facts.read().select("fuel_type", "date", "average_price")


def get_run_outcomes(warehouse):
    return warehouse.ledger.runs().select("status", "nb_rows")


def test_restatement_rewrites_only_affected_years_and_is_idempotent(spark, tmp_path):
    restated_means = RestatedMeans(spark, str(tmp_path))
    ts_2021 = datetime(2021, 5, 5)
    ts_2022 = datetime(2022, 5, 5)
    restated_means.merge(
        create_observations_df(
            spark, [update(1, "A", ts_2021, "1000"), update(1, "A", ts_2022, "1")]
        ),
        1,
    )
    partition_dirs_2021 = restated_means.table.version().folders_of({"2021"})
    for _ in range(2):
        restated_means.merge(
            create_observations_df(
                spark, [update(2, "A", ts_2022, "2"), update(2, "B", ts_2022, "3")]
            ),
            2,
        )
    assert restated_means.table.version().folders_of({"2021"}) == partition_dirs_2021
    assert sorted(to_tuples(restated_means.latest_restatement())) == [
        ("A", ts_2021.date(), 1.0, 1.0, 0, "kept"),
        ("A", ts_2022.date(), 1.0, 1.5, 1, "restated"),
        ("B", ts_2022.date(), None, 3.0, 1, "inserted"),
    ]


@pytest.mark.parametrize("order", ["abc", "cbaa"])
def test_current_prices_are_independent_of_batch_order(spark, tmp_path, order):
    batches = {
        "a": update(1, "A", NOW, "1.5"),
        "b": update(1, "A", NOW, "1.6"),
        "c": update(1, "A", EARLIER, "1.9"),
    }
    prices = CurrentPrices(spark, str(tmp_path))
    for batch_id in order:
        prices.merge(create_observations_df(spark, [batches[batch_id]]), batch_id)
    assert to_tuples(prices.read()) == [(1, "A", NOW, 1.6)]
    assert prices.table.version().number == 3
