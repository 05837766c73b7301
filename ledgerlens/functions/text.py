"""Text expressions: white-space handling, title case and display labels.

All of these are built from native Spark SQL functions so they stay inside
whole-stage code generation (title case uses a higher-order function, which
Spark evaluates without codegen but still on the JVM).
"""

from __future__ import annotations

from functools import lru_cache

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode white space as Python's str.strip understands it: every code point
# whose isspace() is true (all lie below U+3001).  Spark's trim with an
# explicit character set strips them without a regular expression.
WHITESPACE = "".join(ch for ch in map(chr, range(0x3001)) if ch.isspace())


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c: Column | str) -> Column:
    """Remove Unicode white space (spaces, tabs, no-break spaces) at both ends."""
    return F.trim(col_of(c), F.lit(WHITESPACE))


@lru_cache(maxsize=1)
def folded_letters() -> dict[str, str]:
    """Letters whose Unicode case folding is more than their lower case, such as 'ß' (ss), 'ς' (σ) and 'ﬁ' (fi)."""
    return {c: c.casefold() for c in map(chr, range(0x110000)) if c.casefold() != c.lower()}


def fold_case(c: Column | str) -> Column:
    """Unicode case folding, which makes texts equal that differ in case only."""
    folded = F.create_map(*[F.lit(x) for kv in folded_letters().items() for x in kv])
    letters = F.regexp_extract_all(col_of(c), F.lit(r"(?s)."), F.lit(0))
    return F.array_join(F.transform(letters, lambda x: F.coalesce(F.try_element_at(folded, x), F.lower(x))), "")


def is_blank(c: Column | str) -> Column:
    """True for NULL, empty or white-space-only text; never NULL."""
    return F.coalesce(strip_ws(c) == F.lit(""), F.lit(True))


def title_case(c: Column | str) -> Column:
    """Title case: each run of letters starts upper case and continues lower case.

    Non-letters separate words, so 'r&d' becomes 'R&D' and 'h.r.' becomes
    'H.R.'; Spark's initcap only splits on spaces and would give 'R&d'.
    """
    parts = F.regexp_extract_all(col_of(c), F.lit(r"(\p{L}+|\P{L}+)"), 1)
    return F.array_join(
        F.transform(
            parts,
            lambda p: F.concat(F.upper(F.substring(p, 1, 1)), F.lower(F.substring(p, 2, 1 << 30))),
        ),
        "",
    )


# Canonical department names for known spellings, keyed by the stripped,
# lower-cased raw text.  Anything else is title-cased.
DEPARTMENT_ALIASES = {
    "marketing": "Marketing",
    "engineering": "Engineering",
    "eng": "Engineering",
    "operations": "Operations",
    "ops": "Operations",
    "hr": "HR",
    "human resources": "HR",
    "sales": "Sales",
    "finance": "Finance",
}


def canonical_department(c: Column | str, aliases: dict[str, str] | None = None) -> Column:
    """Strip, lower-case, look up the alias, else title-case. NULL stays NULL."""
    aliases = DEPARTMENT_ALIASES if aliases is None else aliases
    key = F.lower(strip_ws(c))
    lookup = F.create_map(*[F.lit(x) for kv in aliases.items() for x in kv])
    return F.coalesce(F.try_element_at(lookup, key), title_case(key))


UNKNOWN_VENDOR = "Unknown Vendor"


def fill_vendor(c: Column | str, fill: str = UNKNOWN_VENDOR) -> Column:
    """Replace a NULL or empty vendor with the placeholder; white space stays."""
    return F.coalesce(F.nullif(col_of(c), F.lit("")), F.lit(fill))


def month_label(month: Column | str) -> Column:
    """Three-letter English month name for a month number 1..12, else NULL."""
    m = col_of(month)
    return F.when(
        m.between(1, 12), F.date_format(F.make_date(F.lit(2000), m, F.lit(1)), "MMM")
    )


def signed_pct_label(pct: Column | str) -> Column:
    """'+16.3%', '-4.0%', '+0.0%'; NULL for NULL."""
    p = col_of(pct)
    return F.when(p.isNotNull(), F.format_string("%+.1f%%", p.cast("double")))


def currency_text(amount: Column | str, symbol: str = "₱") -> Column:
    """Money as display text with thousands separators and no places, e.g. '₱801,334'."""
    return F.concat(F.lit(symbol), F.format_number(col_of(amount), 0))
