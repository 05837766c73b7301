"""Date expressions for ledgers whose dates were typed in several layouts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerlens.functions.text import col_of

# The accepted layouts, tried in this order; the first full match wins.
# Month and day may be padded or not, the year has four digits.  Slashes with
# the year last are month first; dashes with the year last are day first.
DATE_LAYOUTS = (
    (r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$", "yyyy-M-d"),
    (r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$", "M/d/yyyy"),
    (r"^[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}$", "d-M-yyyy"),
    (r"^[0-9]{4}/[0-9]{1,2}/[0-9]{1,2}$", "yyyy/M/d"),
)


def parse_mixed_date(c: Column | str) -> Column:
    """Parse date text in any of the accepted layouts; NULL when none matches.

    A regular expression checks that the whole text has the layout, and
    try_to_date validates the calendar date, so '2023-02-30', date-times,
    junk and empty text give NULL instead of an error.
    """
    s = col_of(c)
    return F.coalesce(
        *[F.when(s.rlike(rx), F.try_to_date(s, fmt)) for rx, fmt in DATE_LAYOUTS]
    )


def utc_date(c: Column | str) -> Column:
    """The UTC date of a timestamp, whatever time zone the session shows it in."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(col_of(c)) / 86400).cast("int"))


def calendar_parts(date: Column | str) -> dict[str, Column]:
    """month, quarter and year of a date column, NULL for NULL."""
    d = col_of(date)
    return {"month": F.month(d), "quarter": F.quarter(d), "year": F.year(d)}
