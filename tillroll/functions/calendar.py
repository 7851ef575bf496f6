"""Calendar parts of a timestamp, in the session time zone (UTC)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def day_of_week(ts: str | Column) -> Column:
    """Monday = 0 ... Sunday = 6."""
    return F.weekday(_col(ts))


def day_name(ts: str | Column) -> Column:
    """Full English day name, e.g. Monday."""
    return F.date_format(_col(ts), "EEEE")


def iso_week(ts: str | Column) -> Column:
    """ISO 8601 week number; it is paired with the calendar year as is."""
    return F.weekofyear(_col(ts))


def month_label(ts: str | Column) -> Column:
    """yyyy-MM label of the month."""
    return F.date_format(_col(ts), "yyyy-MM")


# Column name -> expression builder, in the order they are added to a table.
CALENDAR_COLUMNS = {
    "Hour": lambda ts: F.hour(ts),
    "DayOfWeek": day_of_week,
    "DayName": day_name,
    "Month": lambda ts: F.month(ts),
    "Year": lambda ts: F.year(ts),
    "WeekOfYear": iso_week,
    "Date": lambda ts: F.to_date(ts),
    "MonthStr": month_label,
}


def calendar_columns(ts: str | Column = "InvoiceDate", names=None) -> dict[str, Column]:
    """Expressions for the requested calendar columns (all of them by default)."""
    t = _col(ts)
    names = list(CALENDAR_COLUMNS) if names is None else list(names)
    return {n: CALENDAR_COLUMNS[n](t) for n in names}


def shift(ts: str | Column, months: int | Column = 0, hours: int | Column = 0) -> Column:
    """Move a timestamp by calendar months (day clamped to the month's end, time
    of day kept) and then by whole hours."""
    m = months if isinstance(months, Column) else F.lit(months)
    h = hours if isinstance(hours, Column) else F.lit(hours)
    return F.timestamp_add("HOUR", h, F.timestamp_add("MONTH", m, _col(ts)))


def week_label(year: str | Column, week: str | Column) -> Column:
    """yyyy-Www label of a calendar year and ISO week, e.g. 2023-W07."""
    return F.concat(_col(year).cast("string"), F.lit("-W"), F.lpad(_col(week).cast("string"), 2, "0"))
