"""Download archives into a landing directory, in parallel across executors."""

import os
import shutil
import time
import uuid
from collections.abc import Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from http import HTTPStatus
from http.client import HTTPException
from typing import BinaryIO
from urllib.error import ContentTooShortError, HTTPError
from urllib.parse import quote, urlsplit
from urllib.request import urlopen
from zipfile import BadZipFile

import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricefeed.sources import files, unzip
from pricefeed.sources.landing import Landing
from pricefeed.sources.listing import resolve_file_system, with_distributed_listing
from pricefeed.workspace import materialize

PRESENT = "present"
DOWNLOADED = "downloaded"
UNAVAILABLE = "unavailable"
BROKEN = "broken"
FAILED = "failed"

REPORT_SCHEMA = "sector string, period string, path string, status string, size_bytes bigint, error string"


@dataclass(frozen=True)
class Remote:
    """The location of a remote feed, with its concurrency limits and retry settings.

    `url` is a template that may use `{sector}`, `{period}` and `{path}`. It points to a website, or a mirror on a
    file system accessible to all executors. At most `tasks` times `connections` requests run concurrently.
    """

    url: str
    tasks: int = 8
    connections: int = 4
    attempts: int = 3
    timeout_seconds: float = 60.0
    pause_seconds: float = 1.0

    def url_of(self, sector: str, period: str, path: str) -> str:
        return self.url.format(sector=quote(sector), period=period, path=quote(path))


@dataclass(frozen=True)
class Site:
    """A `remote` and the `sectors` to fetch from it, given as a DataFrame with a `sector` column."""

    remote: Remote
    sectors: DataFrame


def fetch_periods(
    site: Site,
    landing: Landing,
    periods: Sequence[str],
    refresh_periods: Sequence[str] = (),
) -> DataFrame:
    """Run `fetch_archives` for the given periods across all sectors of a site."""
    requested_df = site.sectors.withColumn(
        "period", F.explode(F.lit(list(periods)).cast("array<string>"))
    )
    return fetch_archives(requested_df, site.remote, landing, refresh_periods)


def fetch_archives(
    requested_df: DataFrame,
    remote: Remote,
    landing: Landing,
    refresh_periods: Sequence[str] = (),
) -> DataFrame:
    """Download the requested archives (`sector`, `period`) that are missing or whose period is in `refresh_periods`.

    Returns one row per requested archive with its `status`: present, downloaded, unavailable, broken (the response
    was not a valid zip) or failed. A file is moved to its final path, replacing any existing copy, only once it
    is complete and verified, so task failures and reruns are safe.
    """
    files.make_folder(landing.spark, landing.location)
    landing_url = files.url_of(landing.spark, landing.location)
    path = landing.feed.path(F.col("sector"), F.col("period")).alias("path")
    reusable_periods = sorted(
        set(requested_df.agg(F.collect_set("period")).first()[0]).difference(
            refresh_periods
        )
    )
    archives = with_distributed_listing(landing).archives(reusable_periods)
    existing_df = archives.where(F.col("size") > 0).select(
        "path", F.lit(True).alias("is_present")
    )
    worklist = (
        requested_df.select("sector", "period", path)
        .distinct()
        .join(existing_df, "path", "left")
        .fillna(False)
    )

    def download_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        file_system, root = resolve_file_system(landing_url)

        def download_archive(
            sector: str, period: str, relative_path: str, is_present: bool
        ) -> tuple:
            if is_present:
                return PRESENT, None, None
            if sector in ("", ".", "..") or relative_path.count("/") != 1:
                return FAILED, None, "The path does not lie in a sector's folder."
            return _download_with_retries(
                remote,
                remote.url_of(sector, period, relative_path),
                file_system,
                f"{root}/{relative_path}",
            )

        with ThreadPoolExecutor(remote.connections) as pool:
            for batch in batches:
                results = pool.map(
                    download_archive,
                    batch["sector"],
                    batch["period"],
                    batch["path"],
                    batch.pop("is_present"),
                )
                yield batch.join(
                    pd.DataFrame(
                        results, batch.index, ["status", "size_bytes", "error"]
                    )
                )

    report = materialize(
        worklist.repartition(remote.tasks, "path").mapInPandas(
            download_partition, REPORT_SCHEMA
        ),
        "fetched",
    )
    return report.select(F.lit(landing.feed.name).alias("feed"), "*")


class NotPublishedError(Exception):
    """The remote file does not exist, so the request should not be retried."""


def _download_with_retries(
    remote: Remote, url: str, system: fs.FileSystem, target: str
) -> tuple[str, int | None, str | None]:
    """Download `url`, retrying with exponential backoff, and return (status, bytes written, last error)."""
    last_error = None
    for attempt in range(remote.attempts):
        if attempt:
            time.sleep(remote.pause_seconds * 2 ** (attempt - 1))
        try:
            return (
                DOWNLOADED,
                _download_and_verify(url, remote.timeout_seconds, system, target),
                None,
            )
        except NotPublishedError:
            return UNAVAILABLE, None, None
        except BadZipFile as error:
            return BROKEN, None, str(error)
        except (OSError, HTTPException) as error:
            last_error = f"{type(error).__name__}: {error}"
    return FAILED, None, last_error


def _open(url: str, timeout: float) -> tuple[BinaryIO, int]:
    """Open `url` and return its content stream and minimum expected size in bytes (0 if unknown)."""
    try:
        if urlsplit(url).scheme not in ("http", "https"):
            file_system, path = resolve_file_system(url)
            return file_system.open_input_stream(path, compression=None), 0
        response = urlopen(url, timeout=timeout)
    except FileNotFoundError as error:
        raise NotPublishedError from error
    except HTTPError as error:
        if error.code in (HTTPStatus.NOT_FOUND, HTTPStatus.GONE):
            raise NotPublishedError from error
        raise
    content_length = response.headers.get("Content-Length", "")
    return response, int(content_length) if content_length.isdigit() else 0


def _download_and_verify(
    url: str, timeout: float, system: fs.FileSystem, target: str
) -> int:
    """Stream `url` to a hidden temporary file next to `target`, verify the zip, then rename it to `target`."""
    target_dir = os.path.dirname(target)
    temp_path = f"{target_dir}/.{uuid.uuid4().hex}.part"
    source, expected_size = _open(url, timeout)
    with source:
        system.create_dir(target_dir)
        sink = system.open_output_stream(temp_path)
        try:
            with sink:
                shutil.copyfileobj(source, sink)
                size = sink.tell()
            if size < expected_size:
                raise ContentTooShortError(
                    f"Received {size} of {expected_size} bytes.", None
                )
            with system.open_input_file(temp_path) as downloaded_file:
                if not unzip.is_intact(downloaded_file):
                    raise BadZipFile(f"The {size} bytes received are no intact zip.")
        except BaseException:
            system.delete_file(temp_path)
            raise
    system.move(temp_path, target)
    return size
