"""Calendar expressions. They operate only on dates, so they are independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from panelspark.functions.columns import ColumnOrName, as_column

DAYS_PER_WEEK = 7
# Warehouse reports number January to June as semester 2, and July to December as semester 1.
FIRST_HALF_SEMESTER = 2
MONTHS_IN_PERIOD = {"year": 12, "semester": 6, "trimester": 3, "month": 1}


def format_iso_date(date: ColumnOrName) -> Column:
    """Format the date as yyyy-MM-dd."""
    return as_column(date).cast("string")


def week_start(date: ColumnOrName) -> Column:
    """Return the Monday on or before the date. Unlike a week number, it is unambiguous across year boundaries."""
    return F.trunc(date, "week")


def period_start(date: ColumnOrName, period: str) -> Column:
    """Return the first day of the date's year, semester, trimester or month."""
    months_into_period = (F.month(date) - 1) % MONTHS_IN_PERIOD[period]
    return F.add_months(F.trunc(date, "month"), -months_into_period)


def days_from_to(first: ColumnOrName, last: ColumnOrName) -> Column:
    """Return an array of dates from `first` to `last` inclusive, or null if the range is empty."""
    first, last = as_column(first), as_column(last)
    return F.when(first <= last, F.sequence(first, last))


def calendar_parts(
    date: ColumnOrName, first_half: int = FIRST_HALF_SEMESTER
) -> dict[str, Column]:
    """Extract the ISO week, month, trimester, semester and calendar year. January to June is semester `first_half`."""
    if first_half not in (1, 2):
        raise ValueError(f"first_half must be 1 or 2, got {first_half}")
    second_half = 3 - first_half
    return {
        "week": F.weekofyear(date),
        "month": F.month(date),
        "trimester": F.quarter(date),
        "semester": F.when(F.month(date) <= 6, first_half).when(
            F.month(date) > 6, second_half
        ),
        "year": F.year(date),
    }
