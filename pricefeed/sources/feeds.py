"""The daily and yearly feeds and their file naming conventions.

Each sector delivers `<sector>/<prefix><period>.zip`, which contains an `.xml` document with the same
stem. Any other file in a landing directory is treated as unexpected.
"""

import re
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Feed:
    """A feed of archives that each cover one day (`yyyyMMdd`) or one year (`yyyy`)."""

    name: str
    prefix: str
    is_daily: bool

    def file_name(self, period: Column) -> Column:
        return F.concat(F.lit(self.prefix), period, F.lit(".zip"))

    def path(self, sector: Column, period: Column) -> Column:
        return F.concat(sector, F.lit("/"), self.file_name(period))

    def period_of(self, path: Column) -> Column:
        """Extract the period digits from an archive path, or return null for an unexpected file."""
        width = 8 if self.is_daily else 4
        digits = F.regexp_extract(
            path, rf"\A[^/]+/{re.escape(self.prefix)}(?!0000)(\d{{{width}}})\.zip\z", 1
        )
        return F.when(
            day_of_period(digits).isNotNull() if self.is_daily else digits != "", digits
        )


DAILY = Feed("daily", "Releves_quotidien_", is_daily=True)
YEARLY = Feed("yearly", "Releves_annuel_", is_daily=False)


def sector_of(path: Column) -> Column:
    return F.substring_index(path, "/", 1)


def day_of_period(period: Column) -> Column:
    """Parse a `yyyyMMdd` period as a date, returning null if it is invalid."""
    year = F.substring(period, 1, 4)
    month = F.substring(period, 5, 2)
    day = F.substring(period, 7, 2)
    return F.concat_ws("-", year, month, day).try_cast("date")


def period_of_day(day: Column) -> Column:
    return F.replace(day.cast("string"), F.lit("-"))


def day_period(day: date) -> str:
    return day.isoformat().replace("-", "")


def year_period(year: int) -> str:
    return f"{year:04d}"
