"""Tests for archive parsing and data quality audits."""

import hashlib
import random
import re
from collections import Counter
from dataclasses import astuple
from datetime import date, timedelta
from zipfile import ZIP_STORED

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pricefeed.quality import queries as audits
from pricefeed.sources import queries as extractions
from pricefeed.sources import unzip
from pricefeed.sources.archives import (
    raw_observations,
    scan_archives,
    station_descriptions,
    unpack_members,
)
from pricefeed.sources.feeds import DAILY, Feed
from pricefeed.sources.landing import Landing, daily_landing
from tests import brute_force as plain
from tests.support import (
    build_xml_archive,
    assert_same_rows,
    daily_path,
    document,
    create_df,
    to_tuples,
    write_files,
    build_zip,
)

PATH = daily_path("nord", date(2022, 6, 30))
ARCHIVE_SCHEMA = "path string, content binary"


def read_all_archives(data_dir):
    return plain.archives(data_dir, "daily") + plain.archives(data_dir, "yearly")


@pytest.mark.parametrize(
    "declared, codec",
    [
        ("ISO-8859-1", "latin-1"),
        ("UTF-8", "utf-8"),
        ("UTF-8", "utf-8-sig"),
        ("UTF-16", "utf-16"),
    ],
)
def test_reads_only_prices_that_are_direct_children_of_a_station(
    spark, declared, codec
):
    xml = f"""<?xml version="1.0" encoding="{declared}"?>
        <root>
          <s id="1"><v>Mé</v>
            <prix nom="Aé" id='1' maj="2022-06-30 08:00:00" valeur=" 1.5"/>
            <x><prix nom="nested" id="9" maj="m" valeur="9"/></x>
            <!-- <prix nom="comment"/> --><![CDATA[<prix nom="text"/>]]></s>
          <t><prix nom="&#201;&amp;" id="3" Valeur="2"/><prix nom="D" id="" maj="z" valeur="" extra="q"/><prix/></t>
          <u/>
          <prix nom="top" id="4" maj="m" valeur="3"/>
        </root>"""
    archives_df = create_df(
        spark, [(PATH, build_xml_archive(PATH, xml.encode(codec)))], ARCHIVE_SCHEMA
    )
    assert to_tuples(raw_observations(archives_df)) == [
        (PATH, 1, "1", "Aé", "1", "2022-06-30 08:00:00", " 1.5"),
        (PATH, 2, None, "É&", "3", None, None),
        (PATH, 3, None, "D", "", "z", ""),
        (PATH, 4, None, None, None, None, None),
    ]


def test_price_updates_round_trip_through_large_document(spark, sample_dir):
    price_entries = [row[1:5] for row in plain.table(sample_dir, "price_updates")]
    xml = document(price_entries)
    assert len(xml) > 3 * unzip.CHUNK_BYTES
    observations_df = raw_observations(
        create_df(spark, [(PATH, build_xml_archive(PATH, xml))], ARCHIVE_SCHEMA)
    )
    assert (
        to_tuples(
            observations_df.orderBy("ordinal").select("nom", "id", "maj", "valeur")
        )
        == price_entries
    )


def test_document_truncated_at_last_byte_yields_no_observations(spark):
    truncated_xml = document([("A", "1", "2022-06-30 08:00:00", "1.5")] * 40_000)[:-1]
    scanned_df = scan_archives(
        create_df(
            spark, [(PATH, build_xml_archive(PATH, truncated_xml))], ARCHIVE_SCHEMA
        )
    )
    assert to_tuples(scanned_df.select("path", "fault", "ordinal")) == [
        (PATH, "bad_xml", None)
    ]


def build_multi_chunk_document(
    extra_station_xml="", prices=True, codec="latin-1", declared="ISO-8859-1"
):
    """Build a station document of about three chunks, each of which needs the prolog and root element to parse."""
    price_template = (
        '<prix nom="&fuel;" id="{0}" maj="m" valeur="{0}" n:note="é"/>' * 2 * prices
    )
    station_template = f'<pdv id="{{0}}"><ville>{"é" * 3000}</ville>{extra_station_xml}{price_template}</pdv>\n'
    prolog = f'<?xml version="1.0" encoding="{declared}"?><!DOCTYPE r [<!ENTITY fuel "Gazole">]>'
    stations_xml = "".join(
        station_template.format(station_id) for station_id in range(1000)
    )
    return f'{prolog}<n:r xmlns:n="n"><prix/>{stations_xml}<relais/></n:r><!-- end -->'.encode(
        codec
    )


def test_split_document_parses_to_same_rows_as_unsplit():
    archive = build_xml_archive(PATH, build_multi_chunk_document())
    chunks = [content for _, content in unzip.document_pieces(PATH, archive)]
    assert len(chunks) > 3 and max(map(len, chunks)) < 1.1 * unzip.CHUNK_BYTES
    rows = [
        row
        for chunk in chunks
        for row in unzip.price_rows(PATH, chunk)
        if row[0] != unzip.EMPTY
    ]
    assert [row[2:] for row in rows] == [
        row[2:] for row in unzip.price_rows(PATH, archive)
    ]


@pytest.mark.parametrize("scan", [scan_archives, station_descriptions])
def test_chunked_scan_matches_whole_file_scan(spark, awkward_dir, monkeypatch, scan):
    """Most of these archives are intentionally corrupt or contain misleading split boundaries."""
    zip_with_note = build_zip(
        [
            (unzip.document_name(PATH), build_multi_chunk_document()),
            ("note", b"checksum"),
        ],
        ZIP_STORED,
    )
    contents = {
        "sound": build_xml_archive(PATH, build_multi_chunk_document()),
        "comments": build_xml_archive(
            PATH, build_multi_chunk_document(f"<!-- </pdv> {' ' * 9000}-->")
        ),
        "nested": build_xml_archive(
            PATH, build_multi_chunk_document(f"<pdv></pdv>{' ' * 9000}")
        ),
        "wide": build_xml_archive(
            PATH, build_multi_chunk_document(codec="utf-16", declared="UTF-16")
        ),
        "priceless": build_xml_archive(PATH, build_multi_chunk_document(prices=False)),
        "unclosed": build_xml_archive(PATH, build_multi_chunk_document()[:-20]),
        "two_roots": build_xml_archive(
            PATH,
            build_multi_chunk_document().replace(
                b'<pdv id="500"', b"</n:r><n:r xmlns:n='n'><pdv"
            ),
        ),
        "blank": build_xml_archive(PATH, b""),
        "bad_note": zip_with_note.replace(b"checksum", b"CHECKSUM"),
    }
    files = [
        (f"{sector}/{PATH.split('/')[1]}", content)
        for sector, content in contents.items()
    ]
    archives_df = create_df(
        spark,
        files + [(file.path, file.content) for file in read_all_archives(awkward_dir)],
        ARCHIVE_SCHEMA,
    )
    whole_file_rows = to_tuples(scan(archives_df))
    monkeypatch.setattr(
        "pricefeed.sources.archives._largest_read_whole", lambda fair_share: -1
    )
    assert_same_rows(scan(archives_df), whole_file_rows)


@pytest.mark.parametrize("encoding", ["no-such-encoding", "Shift_JIS", "UTF-8"])
def test_undecodable_document_is_reported_as_bad_xml(encoding):
    xml = f'<?xml version="1.0" encoding="{encoding}"?><r><s><prix nom="É"/></s></r>'.encode(
        "latin-1"
    )
    assert list(unzip.price_rows(PATH, build_xml_archive(PATH, xml))) == [
        ("bad_xml", None, None, None)
    ]


@settings(max_examples=1500, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.tuples(st.integers(0, 999), st.integers(0, 255)), min_size=1, max_size=3
    )
)
def test_zip_corruption_is_reported_or_leaves_rows_unchanged(mutations):
    """Intentionally corrupted bytes must never raise an exception or alter a price."""
    valid_zip = build_xml_archive(
        PATH, document([("A", "1", "2022-06-30 08:00:00", "1.5")])
    )
    corrupt_zip = bytearray(valid_zip)
    for position, value in mutations:
        corrupt_zip[position % len(corrupt_zip)] = value
    rows = list(unzip.price_rows(PATH, bytes(corrupt_zip)))
    assert (
        rows == list(unzip.price_rows(PATH, valid_zip))
        or rows[0][0] in unzip.UNREADABLE
    )


def test_unpacked_chunks_reassemble_into_original_members(spark):
    members = [
        ("big.bin", random.Random(0).randbytes(2 * unzip.CHUNK_BYTES + 5)),
        ("none", b""),
        ("none", b"twin"),
    ]
    chunks_df = unpack_members(
        create_df(spark, [(PATH, build_zip(members))], ARCHIVE_SCHEMA)
    ).orderBy("member_no", "chunk_no")
    chunks_by_member = plain.group_by_key(
        (row[:2], row[2])
        for row in to_tuples(chunks_df.select("member_no", "member_name", "bytes"))
    )
    assert [
        (name, b"".join(chunks)) for (_, name), chunks in chunks_by_member.items()
    ] == members


def test_landing_directory_matches_landing_table(spark, awkward_dir, tmp_path):
    files = {
        file.path: file.content
        for file in plain.landed(awkward_dir, "daily")
        if file.path[0] != "/"
    }
    dir_landing = Landing(spark, write_files(tmp_path / "landing zone+é", files), DAILY)
    table_landing = daily_landing(spark, awkward_dir)
    assert_same_rows(dir_landing.files().select("path", "content"), files.items())
    for periods in (None, [], ["20211223", "20220105"]):
        assert_same_rows(dir_landing.archives(periods), table_landing.archives(periods))


def test_feed_supports_custom_prefix(spark, tmp_path):
    files = {"all/day.1-20220630.zip": b"x", "all/dayX1-20220630.zip": b"x", PATH: b"x"}
    landing = Landing(
        spark, write_files(tmp_path, files), Feed("daily", "day.1-", is_daily=True)
    )
    assert to_tuples(landing.archives().select("path", "period")) == [
        ("all/day.1-20220630.zip", "20220630")
    ]


def test_archive_members(spark, data_dir):
    expected = [
        (
            file.feed,
            file.path,
            name,
            len(content),
            hashlib.sha256(content).hexdigest(),
            name == file.document_name,
        )
        for file in read_all_archives(data_dir)
        for name, content in file.members or []
    ]
    assert_same_rows(extractions.archive_members(spark, data_dir), expected)


def test_extract_observations(spark, data_dir):
    expected = [
        (file.path, ordinal, station, *astuple(observation))
        for file in read_all_archives(data_dir)
        for ordinal, ((station, _), observation) in enumerate(
            zip(file.elements, file.observations), start=1
        )
    ]
    assert_same_rows(extractions.extract_observations(spark, data_dir), expected)


def test_extract_stations(spark, data_dir):
    def parse_degrees(text):
        return (
            float(text) / 100_000
            if re.fullmatch(r"-?[0-9]+(\.[0-9]+)?", text or "")
            else None
        )

    expected = [
        (
            file.path,
            ordinal,
            station.get("id"),
            parse_degrees(station.get("latitude")),
            parse_degrees(station.get("longitude")),
            station.get("cp"),
            station.get("pop"),
            station.findtext("adresse") or None,
            station.findtext("ville") or None,
            [
                service.text
                for service in station.findall("services/service")
                if service.text
            ],
            len(station.findall("prix")),
        )
        for file in plain.archives(data_dir, "yearly")
        if file.root is not None
        for ordinal, station in enumerate(
            (child for child in file.root if child.tag != "prix"), start=1
        )
    ]
    assert_same_rows(extractions.extract_stations(spark, data_dir), expected)


def test_archive_validation(spark, data_dir):
    expected = []
    for file in plain.landed(data_dir, "daily") + plain.landed(data_dir, "yearly"):
        reasons = Counter(observation.reason for observation in file.observations)
        counts = (
            reasons.total(),
            reasons["incomplete"],
            reasons["bad_price"] + reasons["bad_time"],
        )
        is_readable = file.status in ("empty", "malformed", "ok")
        expected.append(
            (
                file.feed,
                file.path,
                file.status,
                *(counts if is_readable else [None] * 3),
            )
        )
    assert_same_rows(audits.archive_validation(spark, data_dir), expected)


def test_daily_run_outcomes(spark, data_dir):
    files_by_day = plain.group_by_key(
        (file.day, file) for file in plain.archives(data_dir, "daily")
    )
    expected = []
    for offset in range((max(files_by_day) - min(files_by_day)).days + 1):
        day = min(files_by_day) + timedelta(days=offset)
        files = files_by_day.get(day, [])
        invalid_count = sum(file.status != "ok" for file in files)
        outcome = (
            ("OK", len(plain.prices_by_day(files)))
            if files and not invalid_count
            else ("FAILED", 0)
        )
        expected.append((day, len(files), invalid_count, *outcome))
    assert_same_rows(audits.daily_run_outcomes(spark, data_dir), expected)


def test_attribute_drift(spark, data_dir):
    elements_by_period = plain.group_by_key(
        ((file.feed, file.period), attributes)
        for file in read_all_archives(data_dir)
        for _, attributes in file.elements
    )
    expected = []
    for period, elements in elements_by_period.items():
        for name, values in plain.group_by_key(
            item for element in elements for item in element.items()
        ).items():
            counts = len(values), values.count(""), len(elements) - len(values)
            expected.append(
                (*period, name, *counts, name in ("nom", "id", "maj", "valeur"))
            )
    assert_same_rows(audits.attribute_drift(spark, data_dir), expected)


def test_daily_vs_yearly_feed(spark, data_dir):
    days = [file.day for file in plain.archives(data_dir, "daily")]
    first_day, last_day = min(days), max(days)
    feeds = [
        plain.prices_by_day(plain.archives(data_dir, feed))
        for feed in ("daily", "yearly")
    ]
    expected = []
    for key in {
        key for feed in feeds for key in feed if first_day <= key[1] <= last_day
    }:
        daily, yearly = (
            [price for price in feed.get(key, []) if price is not None]
            for feed in feeds
        )
        if daily and yearly:
            match_status = (
                "equal" if plain.mean(daily) == plain.mean(yearly) else "different"
            )
        else:
            match_status = "daily_only" if daily else "yearly_only"
        if daily or yearly:
            expected.append(
                (
                    *key,
                    len(daily),
                    len(yearly),
                    plain.mean(daily),
                    plain.mean(yearly),
                    match_status,
                )
            )
    assert_same_rows(audits.daily_vs_yearly_feed(spark, data_dir), expected)
