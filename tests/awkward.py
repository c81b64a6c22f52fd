"""Generate a small synthetic test dataset with many ties, boundary values and malformed records."""

import random
import zipfile
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from pricefeed.schemas import INPUT_TABLES
from tests.support import (
    build_xml_archive,
    daily_path,
    document,
    update,
    yearly_path,
    build_zip,
)

ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "binary": pa.binary(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<string>": pa.list_(pa.string()),
}

FUELS = ["Gazole", "SP95", "Éthanol"]
EDGE_CASE_FUELS = [
    "gazole",
    "SP 95",
    "Éthanol",
    "",
    " ",
    "\U0001f697",
    "Ｇ",
    'a,"b"\n',
]
GOOD_PRICES = [
    "nan",
    " NaN ",
    "0",
    "-0",
    "-1",
    " 1.5",
    "1.500000 ",
    "001650",
    "0.000001",
    "99999",
    "200",
    "0.005",
]
BAD_PRICES = [
    "",
    " ",
    "1,5",
    "1.",
    ".5",
    "+1",
    "1e3",
    "1.5d",
    "inf",
    "-nan",
    "\t1",
    "1\n",
    "1.1234567",
    "١",
    "1" * 10,
]
GOOD_TIMES = [
    "1970-01-01 00:00:00",
    "1969-12-31T23:59:59.999999",
    "2020-02-29T12:00:00.5",
    "2022-07-04T08:00:00",
]
BAD_TIMES = [
    "",
    "2022-01-05",
    "2022-1-05T08:00:00",
    "2021-02-29T08:00:00",
    "2022-01-05T24:00:00",
    "2022-01-05T08:00:60",
    "2022-01-05t08:00:00",
    " 2022-01-05T08:00:00",
    "2022-01-05T08:00:00\n",
    "2022-01-05T08:00:00.",
    "2022-01-05T08:00:00.1234567",
    "2022-01-05T08:00:00Z",
    "2022-01-05T08:00:00+01:00",
    "0000-01-01T00:00:00",
]

# Month and year boundaries, the price unit change, and the hours that daylight saving time skips or repeats.
BOUNDARY_TIMES = [
    datetime(2021, 1, 1),
    datetime(2021, 3, 28, 2),
    datetime(2021, 6, 1),
    datetime(2021, 10, 31, 2),
    datetime(2021, 12, 27),
    datetime(2022, 1, 1),
    datetime(2022, 3, 1),
    datetime(2022, 3, 27, 2),
    datetime(2022, 4, 1),
    datetime(2022, 6, 1),
    datetime(2022, 6, 17),
    datetime(2022, 7, 1),
]
STATIONS = range(-2, 28)
OPEN_END = datetime(1970, 1, 1)


def _format_price(time: datetime, thousandths: int) -> str:
    return str(thousandths) if time.year < 2022 else f"{thousandths / 1000:.3f}"


def _generate_price_updates(rng: random.Random) -> list[tuple]:
    rows = []
    for _ in range(4000):
        time = rng.choice(BOUNDARY_TIMES) + timedelta(
            minutes=30 * rng.randint(-30, 30), microseconds=rng.choice([0, 0, 0, 1])
        )
        price = _format_price(
            time, rng.choice([750, 1350, 1500, 1500, 1500, 1501, 1650, 1651, 3000])
        )
        delay = timedelta(days=rng.choice([-2, 1, 1, 3, 4, 200]))
        received_at = datetime.combine(time.date(), datetime.min.time()) + delay
        rows.append(
            update(
                rng.choice([None, *STATIONS]),
                rng.choice(FUELS),
                time,
                price,
                received_at,
            )
        )
    for minute in range(0, 3000, 7):
        time = datetime(2021, 12, 31) + timedelta(minutes=minute)
        rows.append(
            update(
                3, "Gazole", time, _format_price(time, rng.choice([1500] * 4 + [1700]))
            )
        )

    edge_case_overrides = [
        *((1, fuel) for fuel in [*EDGE_CASE_FUELS, None]),
        *((2, code) for code in ["", "01", "2", None]),
        *((3, time) for time in [*GOOD_TIMES, *BAD_TIMES, None]),
        *((4, price) for price in [*GOOD_PRICES, *BAD_PRICES, None]),
        (5, date(2022, 1, 1)),
    ]
    for column_index, value in edge_case_overrides * 4:
        row = list(rng.choice(rows))
        row[column_index] = value
        rows.append(tuple(row))
    rows.append(update(1, "Unpriced", datetime(2022, 2, 2), "nan"))
    return rows + rng.choices(rows, k=400)


def _generate_station_snapshots(rng: random.Random) -> list[tuple]:
    locations = [(45.0, 2.0)] * 3 + [(45.0 + 0.04 * step, 2.0) for step in range(1, 8)]
    locations += [
        (10.0, 179.99),
        (10.0, -179.99),
        (10.0, 180.0),
        (90.0, 0.0),
        (89.99, 135.0),
        (0.0, 0.01),
        (-0.01, 0.0),
    ]
    locations += [
        (48.0 + rng.uniform(0, 0.1), 3.0 + rng.uniform(0, 0.1)) for _ in range(8)
    ]
    locations += [(0.0, 0.0), (4500000.0, 200000.0), (None, 2.0), (float("nan"), 2.0)]
    services = [
        None,
        [],
        [None],
        ["b", "a"],
        ["a", "b", "a", None],
        ["", "\U0001f697", "Ｇ"],
    ]
    rows = []
    for station, location in zip(STATIONS, locations):
        days = sorted(rng.sample([boundary.date() for boundary in BOUNDARY_TIMES], 6))
        for day in days:
            coordinates = (
                location
                if day == days[-1]
                else rng.choice(
                    [location, location, location, (45.0, 2.0), (None, None)]
                )
            )
            postcode = rng.choice(
                ["75001"] * 9 + ["01000", "01000", "7500", "75001\n", "٧" * 5, None]
            )
            road = rng.choice(["R"] * 9 + ["A", "a", None])
            town = rng.choice(["Ville", " ville", None])
            rows.append(
                (
                    station,
                    day,
                    *coordinates,
                    postcode,
                    road,
                    "1 rue",
                    town,
                    rng.choice(services),
                )
            )
    return rows + rng.choices(rows, k=20)


def _generate_daily_prices(rng: random.Random) -> list[tuple]:
    rows = [
        (
            "Gazole",
            date(2021, 12, 28),
            None,
            4,
            datetime(2021, 12, 29, 6),
            datetime(2021, 12, 29, 6),
        )
    ]
    for _ in range(150):
        day = rng.choice([date(2020, 12, 20), date(2021, 12, 10)]) + timedelta(
            days=rng.randint(0, 18)
        )
        started_at = rng.choice(BOUNDARY_TIMES[:5])
        triggered_at = started_at - timedelta(seconds=rng.randint(0, 1))
        price = rng.choice([1.5, 1.6, None, float("nan")])
        rows.append(
            (
                rng.choice(FUELS),
                day,
                price,
                rng.choice([4, 4, 4, 5]),
                triggered_at,
                started_at,
            )
        )
    return rows + rng.choices(rows, k=20)


def _generate_run_events(rng: random.Random) -> list[tuple]:
    messages = [
        None,
        "",
        'it\'s "quoted"\r\non two lines ',
        "déjà \U0001f697",
        "long " * 9000,
    ]
    run_ids = [
        "a",
        "A",
        "a ",
        "",
        "\U0001f697",
        "Ｇ",
        "x" * 600,
        *(f"run-{number}" for number in range(300)),
    ]
    start_times = [*BOUNDARY_TIMES, datetime(2022, 6, 2), datetime(2022, 6, 30)]
    rows = []
    for run_id in run_ids:
        source = rng.choice([4, 4, 4, 4, 5, rng.randint(6, 30)])
        start = rng.choice(start_times)
        start += rng.choice(
            [
                timedelta(0),
                timedelta(seconds=0.5),
                timedelta(minutes=rng.randint(-90, 90)),
            ]
        )
        for seq in rng.sample(range(-1, 6), rng.randint(1, 3)):
            status = rng.choice(["WIP", "OK", "OK", "FAILED", "FAILED", "ok"])
            end, error = OPEN_END, (None, None)
            if status != "WIP":
                end = start + timedelta(
                    minutes=rng.choice([1, 15, 70]), microseconds=rng.randint(0, 1)
                )
            if status == "FAILED":
                error = rng.choice(messages), rng.choice(
                    [None, "", "KeyError", "OSError"]
                )
            rows.append(
                (
                    run_id,
                    seq,
                    source,
                    start,
                    start,
                    end,
                    status,
                    rng.randint(0, 2),
                    *error,
                )
            )
    rows += rng.choices(rows, k=60)
    rng.shuffle(rows)
    return rows


def _generate_backfill_runs(rng: random.Random) -> list[tuple]:
    rows = [
        (
            source,
            start,
            start,
            OPEN_END,
            rng.choice(["WIP", "OK"]),
            rng.randint(0, 30),
            rng.choice([None, ""]),
        )
        for source in (4, 5, 99)
        for start in BOUNDARY_TIMES[:3]
    ]
    return rows + rng.choices(rows, k=4)


def _generate_price_entries(rng: random.Random, days: list[date]) -> list[tuple]:
    times = [
        datetime.combine(day, datetime.min.time()) + timedelta(hours=rng.randint(0, 23))
        for day in days
    ]
    entries = [
        (
            rng.choice(FUELS),
            "1",
            time.isoformat(),
            _format_price(time, rng.randint(1500, 1503)),
        )
        for time in times
    ]
    return [
        *entries,
        entries[0],
        ("Unpriced", "", entries[0][2], "nan"),
        ("Gazole", None, "unread", "unread"),
    ]


def _generate_edge_case_archives(
    paths: list[str], rng: random.Random, day: date
) -> dict[str, bytes]:
    """Build eight archives, each with a different kind of corruption or edge case."""
    valid_xml = document(_generate_price_entries(rng, [day] * 3))
    xml_names = [Path(path).with_suffix(".xml").name for path in paths]
    malformed_entries = [
        *_generate_price_entries(rng, [day] * 3),
        ("SP95", "2", "2017-01-01T00:00:00", "1,5"),
        ("SP95", "2", "hier", "1"),
    ]
    zip_with_note = build_zip(
        [(xml_names[5], valid_xml), ("note.txt", b"checksum")], zipfile.ZIP_STORED
    )
    contents = [
        b"",
        build_xml_archive(paths[1], valid_xml)[:-30],
        build_zip(
            [(f"old/{xml_names[2]}", valid_xml), ("old/", b""), ("empty.txt", b"")]
        ),
        build_xml_archive(paths[3], valid_xml[:-3]),
        build_xml_archive(paths[4], document([])),
        zip_with_note.replace(b"checksum", b"CHECKSUM"),
        build_xml_archive(paths[6], document(malformed_entries)),
        build_zip([(xml_names[7], b"<superseded"), (xml_names[7], valid_xml)]),
    ]
    return dict(zip(paths, contents, strict=True))


def _build_landing_rows(files: dict[str, bytes], rng: random.Random) -> list[tuple]:
    base_time = datetime(2022, 1, 1)
    return [
        (path, base_time + timedelta(days=rng.randint(0, 60)), content)
        for path, content in files.items()
    ]


def _generate_daily_archives(rng: random.Random) -> list[tuple]:
    files = {}
    for day in (date(2021, 12, 26) + timedelta(days=offset) for offset in range(37)):
        for sector, encoding in [("nord", "ISO-8859-1"), ("süd 2%", "UTF-8")][
            : rng.randint(1, 2)
        ]:
            entries = _generate_price_entries(
                rng, [day] * 4 + [day - timedelta(days=1), day + timedelta(days=1)]
            )
            files[daily_path(sector, day)] = build_xml_archive(
                daily_path(sector, day), document(entries, encoding)
            )
    edge_case_day = date(2021, 12, 23)
    files |= _generate_edge_case_archives(
        [daily_path(f"spoiled{number}", edge_case_day) for number in range(8)],
        rng,
        edge_case_day,
    )
    valid_path = daily_path("nord", date(2022, 1, 5))
    invalid_paths = [
        valid_path + ".tmp",
        valid_path + "\n",
        f"deep/{valid_path}",
        valid_path[4:],
        valid_path[5:],
    ]
    invalid_paths += [valid_path.replace("0105", "0230"), yearly_path("nord", 2021)]
    return _build_landing_rows(
        files | dict.fromkeys(invalid_paths, files[valid_path]), rng
    )


def _generate_yearly_archives(rng: random.Random) -> list[tuple]:
    files = {}
    for year in range(2018, 2023):
        for sector in ("nord", "est"):
            days = [
                day + timedelta(days=rng.randint(-9, 9))
                for day in [date(year, 1, 5), date(year, 12, 20)] * 20
            ]
            files[yearly_path(sector, year)] = build_xml_archive(
                yearly_path(sector, year), document(_generate_price_entries(rng, days))
            )
    files |= _generate_edge_case_archives(
        [yearly_path(f"spoiled{number}", 2018) for number in range(8)],
        rng,
        date(2018, 5, 5),
    )
    stations_xml = """<liste><prix nom="top"/><relais id="1" latitude="-4500000.5" longitude="1e5" cp=""><adresse/>
        <adresse>second</adresse><ville> A &amp; <![CDATA[B]]><!-- note --> &#233;</ville><prix/><x><prix/></x>
        <services><service>b</service><service/><service>b</service></services><service>loose</service>
        <services><service> </service></services></relais><pdv latitude=" 1" longitude="12"/></liste>"""
    files[yearly_path("ouest", 2017)] = build_xml_archive(
        yearly_path("ouest", 2017), stations_xml.encode("utf-8-sig")
    )
    files["nord/Releves_annuel_2019 (1).zip"] = files[yearly_path("nord", 2019)]
    return _build_landing_rows(files, rng)


def write_table(folder: Path, name: str, rows: list[tuple]) -> None:
    columns = [column.split(" ") for column in INPUT_TABLES[name].split(", ")]
    schema = pa.schema(
        [(column, ARROW_TYPES[data_type]) for column, data_type in columns]
    )
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    pq.write_table(pa.Table.from_pylist(records, schema), folder / f"{name}.parquet")


def write_tables(folder: Path, seed: int = 1) -> None:
    builders = {
        "price_updates": _generate_price_updates,
        "station_snapshots": _generate_station_snapshots,
        "daily_prices": _generate_daily_prices,
        "run_events": _generate_run_events,
        "backfill_runs": _generate_backfill_runs,
        "daily_archives": _generate_daily_archives,
        "yearly_archives": _generate_yearly_archives,
    }
    for name, build in builders.items():
        write_table(folder, name, build(random.Random(seed)))
