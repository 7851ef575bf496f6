"""Exact money arithmetic.

Prices arrive as doubles with at most four decimals.  Summing doubles makes
totals depend on row order and loses cents on large inputs, so line revenue is
carried as an integer count of ten-thousandths of a pound (a bigint product of
two integers), summed as a decimal, and only turned back into a double at the
end.  Rounding to cents is half away from zero on the exact decimal value.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

# Ten-thousandths of a pound per pound.
UNITS_PER_POUND = 10_000
# Type of exact money totals in pounds: up to 10^24 pounds, four decimals.
MONEY = DecimalType(28, 4)


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def price_units(price: str | Column = "UnitPrice") -> Column:
    """Unit price in ten-thousandths of a pound (bigint); NaN and null give null."""
    return F.round(_col(price) * F.lit(UNITS_PER_POUND)).try_cast("bigint")


def line_units(qty: str | Column = "Quantity", price: str | Column = "UnitPrice") -> Column:
    """Exact line revenue, Quantity x UnitPrice, in ten-thousandths of a pound."""
    return _col(qty).cast("bigint") * price_units(price)


def units_to_money(units: Column) -> Column:
    """Integer ten-thousandths (any integral or decimal(_, 0) type) to pounds as MONEY."""
    return (units.cast(DecimalType(28, 0)) / F.lit(UNITS_PER_POUND)).cast(MONEY)


def money_sum(qty: str | Column = "Quantity", price: str | Column = "UnitPrice") -> Column:
    """Aggregate: exact sum of Quantity x UnitPrice in pounds, as MONEY."""
    return units_to_money(F.sum(line_units(qty, price).cast(DecimalType(20, 0))))


def round_half_away(c: str | Column, digits: int = 2) -> Column:
    """Round half away from zero (Spark's HALF_UP), keeping the input type."""
    return F.round(_col(c), digits)


def round2(c: str | Column) -> Column:
    """Round half away from zero to two decimals and return a double."""
    return F.round(_col(c), 2).cast("double")


def money_double(c: str | Column) -> Column:
    """An exact money value as a double, unrounded."""
    return _col(c).cast("double")


def mean_money(total: str | Column, count: str | Column) -> Column:
    """Exact total divided by a row count, still a decimal; null when count is 0."""
    return F.try_divide(_col(total), _col(count).cast(DecimalType(20, 0)))


def share_pct(part: str | Column, whole: str | Column) -> Column:
    """part / whole x 100 on exact values; null when whole is 0.

    Totals below 10^18 pounds leave the quotient 12 decimals; with wider types Spark
    would keep 6, and rounding those to cents could round up twice.
    """
    narrow = DecimalType(22, 4)
    return F.try_divide(_col(part).cast(narrow) * F.lit(100).cast(DecimalType(3, 0)), _col(whole).cast(narrow))


def growth_pct(current: str | Column, previous: str | Column) -> Column:
    """(current - previous) / previous x 100 on exact values; null when previous is 0."""
    return share_pct(_col(current) - _col(previous), previous)
