"""Tests for detecting late deliveries and volume drops."""

import os
from datetime import UTC, date, datetime, timedelta
from statistics import median

from pricefeed.quality import deliveries, queries
from pricefeed.sources.feeds import DAILY
from pricefeed.sources.landing import Landing
from tests import brute_force as plain
from tests.support import (
    build_xml_archive,
    assert_same_rows,
    daily_path,
    document,
    to_tuples,
    write_files,
)

DAY = date(2022, 6, 1)


def test_morning_run_shortfall(spark, data_dir):
    arrival_times = {
        path: timestamp
        for path, timestamp, _ in plain.table(data_dir, "daily_archives")
    }
    files = plain.archives(data_dir, "daily")
    expected = []
    for key, source_files in plain.group_by_key(
        (key, file) for file in files for key in plain.prices_by_day([file])
    ).items():
        deadline = datetime.combine(key[1], datetime.min.time()) + timedelta(hours=30)
        on_time_files = [
            file for file in source_files if arrival_times[file.path] <= deadline
        ]
        if late_count := len(source_files) - len(on_time_files):
            means = (
                plain.mean(plain.prices_by_day(subset).get(key, []))
                for subset in (on_time_files, source_files)
            )
            expected.append((*key, len(source_files), late_count, *means))
    assert expected
    assert_same_rows(queries.morning_run_shortfall(spark, data_dir), expected)


def test_archive_volume_drops(spark, sample_dir):
    readable_files = (
        file for file in plain.archives(sample_dir, "daily") if file.root is not None
    )
    expected = []
    for files in plain.group_by_key(
        (file.path.split("/")[0], file) for file in readable_files
    ).values():
        row_counts = []
        for file in sorted(files, key=lambda file: file.day):
            if row_counts and len(file.observations) < median(row_counts[-7:]) / 2:
                expected.append(
                    (
                        file.path,
                        file.day,
                        len(file.observations),
                        float(median(row_counts[-7:])),
                    )
                )
            row_counts.append(len(file.observations))
    assert expected
    assert_same_rows(queries.archive_volume_drops(spark, sample_dir), expected)


def test_volume_drops_flag_small_or_empty_archives_and_ignore_corrupt_ones(
    spark, tmp_path
):
    paths = [daily_path("nord", DAY + timedelta(days=offset)) for offset in range(7)]
    price_entry = ("A", "1", "2022-06-01 08:00:00", "1.5")
    files = {
        path: build_xml_archive(path, document([price_entry] * row_count))
        for path, row_count in zip(paths, [10, 0, 10, 10, 5, 4, 0])
    }
    # Intentionally truncate this archive.
    files[paths[1]] = files[paths[1]][:-9]
    drops_df = deliveries.find_volume_drops(
        Landing(spark, write_files(tmp_path, files), DAILY).deliveries()
    )
    assert_same_rows(drops_df.drop("date"), [(paths[5], 4, 10.0), (paths[6], 0, 10.0)])


def test_arrival_time_is_file_mtime_in_local_timezone(spark, tmp_path):
    path = daily_path("nord", DAY)
    landing = Landing(
        spark, write_files(tmp_path, {path: b"x", "nord/notes.txt": b"x"}), DAILY
    )
    mtime_0730_paris = datetime(2022, 6, 2, 5, 30, tzinfo=UTC).timestamp()
    os.utime(tmp_path / path, (mtime_0730_paris, mtime_0730_paris))
    assert to_tuples(deliveries.delivery_timeliness(landing.deliveries())) == [
        ("nord", 1, 1, 0, 1.5)
    ]


def test_days_after_sector_stops_delivering_count_as_skipped(spark, tmp_path):
    days_by_sector = {"nord": range(6), "stopped": [0, 2], "newcomer": [4, 5]}
    paths = [
        daily_path(sector, DAY + timedelta(days=day))
        for sector, days in days_by_sector.items()
        for day in days
    ]
    landing = Landing(spark, write_files(tmp_path, dict.fromkeys(paths, b"x")), DAILY)
    skipped_days_df = deliveries.delivery_timeliness(landing.deliveries()).select(
        "sector", "skipped_days"
    )
    assert dict(to_tuples(skipped_days_df)) == {"nord": 0, "stopped": 4, "newcomer": 0}
