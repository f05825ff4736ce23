"""Date parsing and calendar attributes."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spark's cast also accepts signed years, longer years and control-character padding, which are invalid in feeds.
_DATE_TEXT = r"(?s)\A\s*[0-9]{4}(?:-[0-9]{1,2}(?:-[0-9]{1,2}(?:[ T].*)?)?)?\s*\z"


def parse_date(value: Column) -> Column:
    """Parse year-month-day, year-month or year as a date, ignoring surrounding whitespace and any time component.

    Accepts strings, dates and timestamps. Returns null for other formats and invalid dates.
    """
    text = value.cast("string")
    # Fast path: most values have no sign, long year or padding and skip the regex, which costs far more than the cast.
    is_plain = (
        text.substr(1, 1).between("0", "9")
        & (text.substr(5, 1) == "-")
        & text.substr(-1, 1).between("0", "9")
    )
    return F.when(is_plain | text.rlike(_DATE_TEXT), text.try_cast("date"))


def month_key(day: Column | str) -> Column:
    """Format a date as ``yyyy-MM``, which sorts chronologically."""
    return F.date_format(day, "yyyy-MM")


def month_index(day: Column | str) -> Column:
    """Return a sequential month number for computing differences in months."""
    return F.year(day) * 12 + F.month(day)


def date_parts(day: Column | str) -> dict[str, Column]:
    """Extract the year, month, day of month and quarter."""
    return {
        "year": F.year(day),
        "month": F.month(day),
        "day": F.dayofmonth(day),
        "quarter": F.quarter(day),
    }


def date_names(day: Column | str) -> dict[str, Column]:
    """Return the full English month and weekday names."""
    return {
        "month_name": F.date_format(day, "MMMM"),
        "day_name": F.date_format(day, "EEEE"),
    }


def timestamp_ntz_literal(value: datetime | date | str) -> Column:
    """Create a ``timestamp_ntz`` literal that is unaffected by the session or system time zone."""
    return F.lit(str(value)).cast("timestamp_ntz")
