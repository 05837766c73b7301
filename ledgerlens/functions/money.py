"""Money expressions: strict decimal parsing, rounding and guarded ratios.

Money is decimal throughout, so sums do not depend on how rows are
partitioned or in which order partial sums are merged.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerlens.functions.text import col_of, strip_ws

PLAIN_DECIMAL = r"^[+-]?[0-9]+(\.[0-9]+)?$"
PARSED_TYPE = "decimal(24,6)"
MONEY_TYPE = "decimal(18,2)"
SUM_TYPE = "decimal(38,2)"
PCT_TYPE = "decimal(38,1)"


def parse_plain_decimal(c: Column | str, to_type: str = PARSED_TYPE) -> Column:
    """Text to an exact decimal when, after trimming, it is a plain number.

    A plain number is an optional sign, digits and an optional point with
    digits.  Everything else (separators, currency signs, words, NaN,
    parentheses, empty text) is NULL.
    """
    s = strip_ws(c)
    return F.when(s.rlike(PLAIN_DECIMAL), s.try_cast(to_type))


def round_even(c: Column | str, places: int = 2, to_type: str = MONEY_TYPE) -> Column:
    """Round half to even, then fit the money type (NULL if it overflows)."""
    return F.bround(col_of(c), places).try_cast(to_type)


def round_half_up(c: Column | str, places: int, to_type: str) -> Column:
    """Round half away from zero, as SQL ROUND does."""
    return F.round(col_of(c), places).try_cast(to_type)


def pct_of(part: Column | str, whole: Column | str, places: int = 1, half_even: bool = False) -> Column:
    """part x 100 / whole, rounded to `places`; NULL when whole is 0 or NULL."""
    p, w = col_of(part), col_of(whole)
    raw = F.try_divide(p * F.lit(100), F.nullif(w, F.lit(0)))
    rounded = F.bround(raw, places) if half_even else F.round(raw, places)
    return rounded.try_cast(PCT_TYPE)


def money_sum(c: Column | str) -> Column:
    """Sum of money, NULL when every value is NULL."""
    return F.sum(col_of(c)).cast(SUM_TYPE)


def money_sum0(c: Column | str) -> Column:
    """Sum of money, 0 when nothing counts."""
    return F.coalesce(F.sum(col_of(c)), F.lit(0)).cast(SUM_TYPE)
