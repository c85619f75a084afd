"""Text cleaning and date parsing for player biographies."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

WHITE_SPACE = " \t\n\v\f\r"
# month/day/four-digit-year, one or two digits for month and day
MDY_PATTERN = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip(c: str | Column) -> Column:
    """Text without surrounding white space: blanks, tabs and line ends."""
    return F.btrim(_col(c), F.lit(WHITE_SPACE))


def clean_text(c: str | Column) -> Column:
    """Trim surrounding white space; empty text becomes NULL."""
    t = strip(c)
    return F.when(t != F.lit(""), t)


def parse_month_day_year(c: str | Column) -> Column:
    """Date from ``M/D/YYYY`` text (padded or not); anything else is NULL.

    The shape is checked first so that ISO dates, long years or trailing text
    never parse; ``try_to_date`` then rejects impossible calendar dates.
    """
    t = strip(c)
    return F.when(t.rlike(MDY_PATTERN), F.try_to_date(t, "M/d/yyyy"))
