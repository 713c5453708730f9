"""Column expressions of the cleaning rules.

All are built-in Spark expressions, so they stay inside whole-stage code
generation; no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading or trailing whitespace as Python's str.strip() sees it: every Unicode
# White_Space character plus the separators U+001C..U+001F.
EDGE_WHITESPACE = r"(?U)^[\s\x{1c}-\x{1f}]+|[\s\x{1c}-\x{1f}]+\z"

# Raw postal-code values that mean "no postal code" (exact, case-sensitive).
POSTAL_PLACEHOLDERS = ["", "NA", "N/A", "n/a", "NULL", "null", "NaN", "nan", "None", "UNKNOWN"]

# A plain decimal number: optional sign, digits with an optional fraction, or a
# leading point such as ".2". No exponent, no suffix, no NaN or Infinity.
PLAIN_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"

# Accepted date layouts, tried in this order on the trimmed text: month first,
# then day first (which only succeeds when the first number exceeds 12, since
# a month-first failure with a first number of 12 or less means the second
# number is above 28), then ISO; each optionally followed by a time of day
# that is dropped. Spark's parser requires the whole text to match, a
# four-digit year and a valid time.
DATE_LAYOUTS = [
    "M/d/yyyy",
    "M/d/yyyy H:mm",
    "M/d/yyyy H:mm:ss",
    "d/M/yyyy",
    "d/M/yyyy H:mm",
    "d/M/yyyy H:mm:ss",
    "yyyy-M-d",
    "yyyy-M-d H:mm",
    "yyyy-M-d H:mm:ss",
]


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_whitespace(c) -> Column:
    """Remove leading and trailing Unicode whitespace; NULL stays NULL."""
    return F.regexp_replace(_col(c), EDGE_WHITESPACE, "")


def has_edge_whitespace(c) -> Column:
    col = _col(c)
    return col.isNotNull() & (strip_whitespace(col) != col)


def postal_code_or_null(c) -> Column:
    """NULL for missing or placeholder values, the raw text otherwise."""
    col = _col(c)
    return F.when(col.isNull() | col.isin(POSTAL_PLACEHOLDERS), F.lit(None).cast("string")).otherwise(col)


def is_plain_decimal(c) -> Column:
    return F.coalesce(F.trim(_col(c)).rlike(PLAIN_DECIMAL), F.lit(False))


def discount_or_zero(c) -> Column:
    """The discount text as a double; 0.0 for blank or unparseable text."""
    text = F.trim(_col(c))
    return F.when(is_plain_decimal(c), text.try_cast("double")).otherwise(F.lit(0.0))


def parse_mixed_date(c) -> Column:
    """Date text in one of the accepted layouts as a date; NULL otherwise.

    A slash date is month first unless its first number exceeds 12. Impossible
    dates such as 2/30/2023, two-digit years and other text give NULL.
    """
    text = F.trim(_col(c))
    return F.coalesce(*[F.try_to_date(text, layout) for layout in DATE_LAYOUTS])


def is_zero(c) -> Column:
    """Exactly zero (also -0.0); NULL and NaN are not zero."""
    col = _col(c)
    return F.coalesce((col == F.lit(0.0)) & ~F.isnan(col), F.lit(False))


def round_half_even(c, places: int) -> Column:
    """x * 10^p rounded to the nearest integer, ties to even, divided by 10^p, on the double."""
    scale = float(10**places)
    return F.rint(_col(c).cast("double") * F.lit(scale)) / F.lit(scale)
