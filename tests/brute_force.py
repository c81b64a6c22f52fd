"""Unoptimized pure-Python reference implementation of the feed's rules, used to verify the Spark jobs."""

import io
import math
import re
import zipfile
from collections import defaultdict
from collections.abc import Collection, Iterable, Iterator
from dataclasses import dataclass
from datetime import date, datetime, timedelta
from fractions import Fraction
from functools import cache, cached_property
from pathlib import Path
from xml.etree import ElementTree

import pyarrow.parquet as pq

FILE_NAME_PATTERNS = {
    "daily": r"[^/]+/Releves_quotidien_([0-9]{8})\.zip",
    "yearly": r"[^/]+/Releves_annuel_([0-9]{4})\.zip",
}


@cache
def table(data_dir: str, name: str) -> list[tuple]:
    return [
        tuple(row.values())
        for row in pq.read_table(Path(data_dir, f"{name}.parquet")).to_pylist()
    ]


@dataclass
class Observation:
    nom: str | None
    code: str | None
    maj: str | None
    valeur: str | None

    @cached_property
    def time(self) -> datetime | None:
        if not re.fullmatch(
            r"\d{4}-\d\d-\d\d[T ]([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,6})?",
            self.maj,
            re.ASCII,
        ):
            return None
        try:
            return datetime.fromisoformat(self.maj)
        except ValueError:
            return None

    @cached_property
    def reason(self) -> str | None:
        if None in (self.nom, self.code, self.maj, self.valeur):
            return "incomplete"
        if not re.fullmatch(
            r"nan|-?\d{1,9}(\.\d{1,6})?",
            self.valeur.strip(" "),
            re.ASCII | re.IGNORECASE,
        ):
            return "bad_price"
        return None if self.time else "bad_time"

    @property
    def is_malformed(self) -> bool:
        return self.reason in ("bad_price", "bad_time")

    @cached_property
    def price(self) -> Fraction | None:
        if "nan" in self.valeur.lower():
            return None
        return Fraction(self.valeur) / (1000 if self.time.year < 2022 else 1)


@dataclass
class LandedFile:
    feed: str
    path: str
    content: bytes

    @cached_property
    def period(self) -> str | None:
        match = re.fullmatch(FILE_NAME_PATTERNS[self.feed], self.path)
        try:
            return match and date.fromisoformat((match[1] + "0101")[:8]) and match[1]
        except ValueError:
            return None

    @property
    def day(self) -> date:
        return date.fromisoformat(self.period)

    @property
    def document_name(self) -> str:
        return Path(self.path).with_suffix(".xml").name

    @cached_property
    def members(self) -> list[tuple[str, bytes]] | None:
        try:
            archive = zipfile.ZipFile(io.BytesIO(self.content))
            return [
                (member.filename, archive.read(member))
                for member in archive.infolist()
                if not member.is_dir()
            ]
        except zipfile.BadZipFile:
            return None

    @cached_property
    def root(self) -> ElementTree.Element | None:
        try:
            return ElementTree.fromstring(
                dict(self.members or []).get(self.document_name, b"")
            )
        except ElementTree.ParseError:
            return None

    @cached_property
    def elements(self) -> list[tuple[str | None, dict[str, str]]]:
        stations = [] if self.root is None else self.root
        return [
            (station.get("id"), child.attrib)
            for station in stations
            for child in station
            if child.tag == "prix"
        ]

    @cached_property
    def observations(self) -> list[Observation]:
        return [
            Observation(*map(attributes.get, ("nom", "id", "maj", "valeur")))
            for _, attributes in self.elements
        ]

    @property
    def status(self) -> str:
        if self.period is None:
            return "stray"
        if self.members is None:
            return "bad_zip"
        if self.document_name not in dict(self.members):
            return "no_document"
        if self.root is None:
            return "bad_xml"
        if not self.observations:
            return "empty"
        return (
            "malformed"
            if any(observation.is_malformed for observation in self.observations)
            else "ok"
        )

    def counted(self) -> Iterator[Observation]:
        for observation in self.observations:
            if not observation.reason and (
                self.feed == "yearly" or observation.time.date() == self.day
            ):
                yield observation


@cache
def landed(data_dir: str, feed: str) -> list[LandedFile]:
    return [
        LandedFile(feed, path, content)
        for path, _, content in table(data_dir, f"{feed}_archives")
    ]


def archives(
    data_dir: str, feed: str, periods: Iterable[str] | None = None
) -> list[LandedFile]:
    return [
        file
        for file in landed(data_dir, feed)
        if file.period and (periods is None or file.period in periods)
    ]


def prices_by_day(
    files: Iterable[LandedFile],
) -> dict[tuple[str, date], list[Fraction | None]]:
    groups = defaultdict(list)
    for file in files:
        for observation in file.counted():
            groups[observation.nom, observation.time.date()].append(observation.price)
    return dict(groups)


def mean(prices: Iterable[Fraction | None]) -> float | None:
    non_null_prices = [price for price in prices if price is not None]
    return (
        float(round(sum(non_null_prices) / len(non_null_prices), 3))
        if non_null_prices
        else None
    )


def fact_rows(files: Iterable[LandedFile], now: datetime) -> list[tuple]:
    return [
        (*key, mean(prices), 4, now, now)
        for key, prices in prices_by_day(files).items()
    ]


def years(first_year: int, last_year: int) -> list[str]:
    return [str(year) for year in range(first_year, last_year + 1)]


def strict_load(
    data_dir: str, feed: str, periods: list[str], now: datetime
) -> list[tuple] | None:
    """Return the rows that a run appends, or None if it fails."""
    files = archives(data_dir, feed, periods)
    is_valid = {file.period for file in files} == set(periods) and all(
        file.status == "ok" for file in files
    )
    return fact_rows(files, now) if is_valid else None


def catch_up(data_dir: str, facts: list[tuple], now: datetime) -> list[tuple] | None:
    if not facts:
        return None
    days_behind = min(29, (now.date() - max(row[1] for row in facts)).days)
    periods = [
        f"{now - timedelta(days=offset + 1):%Y%m%d}" for offset in range(days_behind)
    ]
    return strict_load(data_dir, "daily", periods, now)


@cache
def priced_updates(data_dir: str) -> list[tuple[int | None, str, datetime, Fraction]]:
    rows = (
        (row[0], Observation(*row[1:5])) for row in table(data_dir, "price_updates")
    )
    accepted_rows = (
        (station, obs.nom, obs.time, obs.price)
        for station, obs in rows
        if not obs.reason
    )
    return [row for row in accepted_rows if row[-1] is not None]


@cache
def quotes(data_dir: str) -> list[tuple[int, str, datetime, Fraction]]:
    """Return sorted (station, fuel, time, price) tuples, keeping the highest price per station, fuel and time."""
    valid_rows = sorted(
        row for row in priced_updates(data_dir) if row[0] is not None and row[3] > 0
    )
    return list({row[:3]: row for row in valid_rows}.values())


def group_by_key(pairs: Iterable[tuple]) -> dict:
    groups = defaultdict(list)
    for key, value in pairs:
        groups[key].append(value)
    return dict(groups)


def haversine_km(point_a: tuple[float, float], point_b: tuple[float, float]) -> float:
    lat_a, lon_a, lat_b, lon_b = map(math.radians, (*point_a, *point_b))
    hav_lat = math.sin((lat_a - lat_b) / 2) ** 2
    hav_lon = math.sin((lon_a - lon_b) / 2) ** 2
    return (
        2
        * 6371
        * math.asin(
            math.sqrt(min(1, hav_lat + math.cos(lat_a) * math.cos(lat_b) * hav_lon))
        )
    )


def page_rank(
    nodes: Collection[int], edges: list[tuple[int, int, int]], iterations: int
) -> dict[int, float]:
    outgoing_weights = group_by_key((source, weight) for source, _, weight in edges)
    scores = dict.fromkeys(nodes, 1 / len(nodes))
    for _ in range(iterations):
        dangling_mass = sum(
            score for node, score in scores.items() if node not in outgoing_weights
        )
        next_scores = dict.fromkeys(nodes, (0.15 + 0.85 * dangling_mass) / len(nodes))
        for source, target, weight in edges:
            next_scores[target] += (
                0.85 * scores[source] * weight / sum(outgoing_weights[source])
            )
        scores = next_scores
    return scores
