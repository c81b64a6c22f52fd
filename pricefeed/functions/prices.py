"""Exact decimal prices and their means, rounded half to even.

Decimal sums are order-independent, so a mean is deterministic regardless of how rows are split
across tasks, batches or restarts, even when it falls exactly on a rounding tie.
"""

from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

PRICE_TYPE = "decimal(18,9)"
PRICE_SUM_TYPE = "decimal(32,9)"
NANOS_PER_EURO = 10**9
PUBLISHED_DECIMALS = 3

# Plausible price bounds in euros. No fuel has been sold outside this range.
VALID_PRICE_RANGE = Decimal("0.2"), Decimal("5")

# The two valid price formats: a plain decimal number, or "nan" for a missing price.
NUMBER_FORMAT = r"\A *-?\d{1,9}(?:\.\d{1,6})? *\z"
MISSING_PRICE_FORMAT = r"\A *(?i:nan) *\z"


@dataclass(frozen=True)
class UnitChange:
    """Prices set before `year` are expressed in units of 1/`divisor` euro."""

    year: int = 2022
    divisor: int = 1000

    def __post_init__(self) -> None:
        if self.divisor < 1 or 1000 % self.divisor:
            raise ValueError(
                "The divisor must divide 1000, so that prices in euros stay exact."
            )


def parse_amount(text: Column) -> Column:
    """Parse `text` as a decimal amount in the feed's unit, or return null if it is not a valid number."""
    return F.when(text.rlike(NUMBER_FORMAT), text.try_cast(PRICE_TYPE))


def is_missing_price(text: Column) -> Column:
    return text.rlike(MISSING_PRICE_FORMAT)


def is_plausible(price: Column) -> Column:
    return price.between(*VALID_PRICE_RANGE)


def convert_to_euros(
    amount: Column, timestamp: Column, units: UnitChange = UnitChange()
) -> Column:
    """Convert an amount to euros, rescaling it if `timestamp` predates the unit change."""
    rescaled = (amount * F.lit(1 / Decimal(units.divisor))).cast(PRICE_TYPE)
    cutover = F.lit(f"{units.year:04d}-01-01").cast("timestamp_ntz")
    return F.when(timestamp < cutover, rescaled).otherwise(amount)


def multiply_by_count(price: Column, count: Column) -> Column:
    """Multiply `price` by `count`. Multiplying by a plain BIGINT would lose one digit of decimal scale."""
    return price * count.cast("decimal(13,0)")


def compute_mean(total: Column, count: Column) -> Column:
    """Return the unrounded mean from an exact total, or null if `count` is 0."""
    return F.try_divide(total.cast("double"), count)


def compute_rounded_mean(
    total: Column, count: Column, decimals: int = PUBLISHED_DECIMALS
) -> Column:
    """Return `total / count` rounded half to even, or null if `count` is 0.

    Ties are detected from the remainder of an integer division. Rounding a quotient instead would
    cause double rounding, which could give the wrong result for very large counts.
    """
    scale_factor = 10**decimals
    scaled_total = F.abs(total).cast(PRICE_SUM_TYPE) * scale_factor
    divisor = F.when(count > 0, count)
    quotient = F.call_function("div", scaled_total, divisor)
    twice_remainder = (scaled_total % divisor) * 2
    should_round_up = (twice_remainder > divisor) | (
        (twice_remainder == divisor) & (quotient % 2 == 1)
    )
    magnitude = quotient + should_round_up.cast("long")
    return F.when(total < 0, -magnitude).otherwise(magnitude) / scale_factor
