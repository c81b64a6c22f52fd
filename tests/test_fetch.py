"""Tests for archive downloads, using a local directory as the remote server."""

import io
from datetime import date
from unittest.mock import Mock
from urllib.error import HTTPError

import pytest
from pyarrow.fs import LocalFileSystem
from pricefeed.sources import archives, fetch
from pricefeed.sources.feeds import DAILY
from pricefeed.sources.landing import Landing
from pricefeed.sources.listing import with_distributed_listing
from tests.support import (
    build_xml_archive,
    assert_same_rows,
    daily_path,
    document,
    create_df,
    write_files,
    yearly_path,
    build_zip,
)

DAY = date(2022, 6, 30)
YEAR_PATH = yearly_path("nord", 2022)
ZIP = build_zip([("member", b"content")])
# Fake response body simulating a server outage.
ERROR_PAGE = b"<html>Back soon</html>"


def test_only_missing_archives_are_downloaded(spark, tmp_path):
    new_path = daily_path("île 2%", DAY)
    existing_path = daily_path("nord", DAY)
    write_files(
        tmp_path / "remote",
        {new_path: ZIP, existing_path: ZIP, daily_path("est", DAY): ERROR_PAGE},
    )
    landing = Landing(
        spark, write_files(tmp_path / "landing zone", {existing_path: b"old"}), DAILY
    )
    remote = fetch.Remote((tmp_path / "remote").as_uri() + "/{path}")
    sectors = ["île 2%", "île 2%", "nord", "sud", "est", "..", "a/b"]
    requested_df = create_df(
        spark,
        [(sector, "20220630") for sector in sectors],
        "sector string, period string",
    )

    statuses = {
        "nord": "present",
        "sud": "unavailable",
        "est": "broken",
        "..": "failed",
        "a/b": "failed",
    }
    other_outcomes = [(*pair, None) for pair in statuses.items()]
    for outcome in [("île 2%", "downloaded", len(ZIP)), ("île 2%", "present", None)]:
        report_df = fetch.fetch_archives(requested_df, remote, landing)
        assert_same_rows(
            report_df.select("sector", "status", "size_bytes"),
            [outcome, *other_outcomes],
        )
        assert_same_rows(
            landing.files().select("path", "content"),
            [(new_path, ZIP), (existing_path, b"old")],
        )


@pytest.fixture
def site(spark, tmp_path):
    sectors_df = create_df(spark, [["nord"]], "sector string")
    return fetch.Site(
        fetch.Remote((tmp_path / "remote").as_uri() + "/{path}"), sectors_df
    )


def serve_2022(tmp_path, prices):
    """Write the 2022 archive to the fake remote. `prices` holds (fuel, price) pairs for a single day."""
    xml = document((fuel, "1", f"{DAY} 08:00:00", price) for fuel, price in prices)
    write_files(tmp_path / "remote", {YEAR_PATH: build_xml_archive(YEAR_PATH, xml)})


def test_distributed_listing_matches_scan_and_reports_archive_sizes(spark, tmp_path):
    matching_files = {daily_path("île 2%", DAY): ZIP, daily_path("nord", DAY): b""}
    other_files = {
        daily_path("nord", date(2022, 6, 1)): ZIP,
        daily_path("sud/deeper", DAY): ZIP,
        "notes.txt": b"text",
    }
    landing = Landing(
        spark,
        write_files(tmp_path / "landing zone", matching_files | other_files),
        DAILY,
    )
    archives_df = with_distributed_listing(landing).archives(["20220630"])
    assert_same_rows(archives_df, landing.archives(["20220630"]))
    assert_same_rows(archives_df.select("path", "content"), matching_files.items())
    assert archives._collect_size_stats(
        archives_df, archives._split_size_info(archives_df)
    )[0] == len(ZIP)


def make_response(body, content_length=len(ZIP)):
    stream = io.BytesIO(body)
    stream.headers = {"Content-Length": str(content_length)}
    return stream


def make_http_error(code):
    return HTTPError("https://feed.invalid", code, "refused", None, None)


@pytest.mark.parametrize(
    "answers, status, landed",
    [
        (
            [TimeoutError(), make_response(ZIP[:9]), make_response(ZIP)],
            "downloaded",
            [ZIP],
        ),
        (
            [make_http_error(503), make_response(ZIP[:9]), make_response(ZIP[:9])],
            "failed",
            [],
        ),
        ([make_response(ERROR_PAGE, len(ERROR_PAGE))], "broken", []),
        ([make_http_error(404)], "unavailable", []),
    ],
)
def test_downloads_are_retried_and_leave_no_partial_files(
    tmp_path, monkeypatch, answers, status, landed
):
    monkeypatch.setattr(fetch, "urlopen", Mock(side_effect=answers))
    remote = fetch.Remote("https://feed.invalid/{period}", pause_seconds=0)
    assert (
        fetch._download_with_retries(
            remote, remote.url, LocalFileSystem(), str(tmp_path / "a.zip")
        )[0]
        == status
    )
    assert fetch.urlopen.call_count == len(answers)
    assert [file.read_bytes() for file in tmp_path.iterdir()] == landed
