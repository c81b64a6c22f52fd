"""Tests for flattening daily archives into tables."""

from dataclasses import astuple
from datetime import date, datetime

from pyspark.sql.types import StructType

from pricefeed.schemas import PRICE_UPDATES, STATION_SNAPSHOTS
from pricefeed.sources import queries
from tests import brute_force as plain
from tests.awkward import write_table
from tests.support import build_xml_archive, assert_same_rows, daily_path

DAY = date(2022, 6, 30)


def has_schema(df, schema):
    return df.schema.simpleString() == StructType.fromDDL(schema).simpleString()


def test_flatten_price_updates(spark, data_dir):
    arrival_times = {
        path: timestamp
        for path, timestamp, _ in plain.table(data_dir, "daily_archives")
    }
    expected = [
        (
            int(station) if station else None,
            *astuple(observation),
            file.day,
            arrival_times[file.path],
        )
        for file in plain.archives(data_dir, "daily")
        for (station, _), observation in zip(file.elements, file.observations)
    ]
    updates_df = queries.flatten_price_updates(spark, data_dir)
    assert has_schema(updates_df, PRICE_UPDATES)
    assert_same_rows(updates_df, expected)


def test_snapshots_are_deduplicated_per_station_day_and_require_numeric_id(
    spark, tmp_path
):
    xml_by_sector = {
        "zuid": '<s id="1" cp="early"/><s id="2" cp="first"/><s id="02" cp="second"/><s id="1.5"/><s cp="no id"/>',
        "nord": '<s id="1" latitude="4550000" pop="A"><ville>V</ville><services><service>a</service></services></s>',
    }
    rows = [
        (
            path := daily_path(sector, DAY),
            datetime(2022, 7, 1, hour),
            build_xml_archive(path, f"<r>{stations_xml}</r>".encode()),
        )
        for hour, (sector, stations_xml) in enumerate(xml_by_sector.items())
    ]
    write_table(tmp_path, "daily_archives", rows)
    snapshots_df = queries.flatten_station_snapshots(spark, str(tmp_path))
    assert has_schema(snapshots_df, STATION_SNAPSHOTS)
    assert_same_rows(
        snapshots_df,
        [
            (1, DAY, 45.5, None, None, "A", None, "V", ["a"]),
            (2, DAY, None, None, "second", None, None, None, []),
        ],
    )
