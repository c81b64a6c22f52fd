"""Tests for repairing rejected observations. The malformed values are synthetic."""

from datetime import date, datetime
from decimal import Decimal

from pricefeed.operators.observations import rejected
from pricefeed.quality.queries import repaired_observations
from pricefeed.quality.repairs import repaired
from pricefeed.schemas import PRICE_UPDATES
from pricefeed.sources.inputs import read_input
from tests.support import assert_same_rows, create_df, to_tuples

NOON = datetime(2022, 1, 5, 12)
NOON_TEXT = "2022-01-05T12:00:00"

VALID_ENTRIES = [("Gazole", "1", NOON_TEXT, "1.5")] * 2 + [
    ("gazole", "1", NOON_TEXT, "1.5")
]
REPAIRABLE_ENTRIES = {
    (None, "1", NOON_TEXT, "1.5"): ("Gazole", NOON, "1.5", "nom"),
    ("GPL", None, NOON_TEXT, "0.8"): ("GPL", NOON, "0.8", "id"),
    **{
        ("E10", "5", f"{year}-01-05 12:00:00", price): (
            "E10",
            NOON.replace(year=year),
            "1.659",
            "valeur",
        )
        for year in (2021, 2022)
        for price in ("1.659 €", "1,659 €", "1,659", "1 659")
    },
    (None, "1", NOON_TEXT, "1500"): ("Gazole", NOON, "1.5", "nom,valeur"),
    ("E10", "5", "2021-01-05T11:00:00Z", "1500"): (
        "E10",
        NOON.replace(year=2021),
        "1.5",
        "maj",
    ),
    ("E10", "5", "2021-01-05T11:00:00Z", "1.5"): (
        "E10",
        NOON.replace(year=2021),
        "1.5",
        "maj,valeur",
    ),
    ("E10", "5", "2022-01-05T11:00:00Z", "1.5"): ("E10", NOON, "1.5", "maj"),
    ("E10", "5", "2022-07-05T04:30:00.25-05:30", "1"): (
        "E10",
        datetime(2022, 7, 5, 12, 0, 0, 250_000),
        "1",
        "maj",
    ),
    (None, "1", "2021-12-31T23:30:00Z", "1,5"): (
        "Gazole",
        datetime(2022, 1, 1, 0, 30),
        "1.5",
        "nom,maj,valeur",
    ),
}
UNREPAIRABLE_ENTRIES = [
    (None, None, NOON_TEXT, "1.5"),
    (None, "9", NOON_TEXT, "1.5"),
    ("E10", "5", None, "1.5"),
    *(
        ("E10", "5", time, "1.5")
        for time in ["hier", "2022-02-30T08:00:00Z", f"{NOON_TEXT}+25:00", ""]
    ),
    *(
        ("E10", "5", NOON_TEXT, price)
        for price in [None, "", "n/d", "1.659,5", "1 65", "1 6590", "€"]
    ),
    *(("E10", None, NOON_TEXT, price) for price in ["1 659 €", "16,59", "0", "-1.5"]),
]


def test_repairs_only_unambiguous_rejected_rows(spark):
    rows = [
        (1, *entry, date(2022, 1, 5), NOON)
        for entry in [*VALID_ENTRIES, *REPAIRABLE_ENTRIES, *UNREPAIRABLE_ENTRIES]
    ]
    actual_df = repaired(create_df(spark, rows, PRICE_UPDATES)).select(
        "fuel_type", "updated_at", "price", "repaired"
    )
    assert_same_rows(
        actual_df,
        [
            (fuel, time, Decimal(price), fields)
            for fuel, time, price, fields in REPAIRABLE_ENTRIES.values()
        ],
    )


def test_sample_feed_covers_all_repair_types(spark, sample_dir):
    repaired_df = repaired_observations(spark, sample_dir)
    assert repaired_df.filter("price NOT BETWEEN 0.2 AND 5").isEmpty()
    repair_counts = dict(to_tuples(repaired_df.groupBy("repaired").count()))
    assert {
        "nom",
        "id",
        "maj",
        "valeur",
    } <= repair_counts.keys() and "" not in repair_counts
    assert (
        sum(repair_counts.values())
        < rejected(read_input(spark, sample_dir, "price_updates")).count()
    )
