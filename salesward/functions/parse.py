"""Lenient parsing of delivered text into typed values.

Every value read from the XML feeds is text.  These helpers turn it into
numbers and dates without ever raising: text that is not a well-formed value
becomes NULL, so that validation can report it instead of failing a task.
All of them are plain Spark SQL expressions and stay inside whole-stage
codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A number: optional sign, digits, optionally '.' and digits.  Nothing else --
# no spaces, no thousands separators, no line end behind it.
NUMBER_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?\z"
# A rate may also begin with '.' ('.08').
RATE_PATTERN = r"^[+-]?([0-9]+(\.[0-9]+)?|\.[0-9]+)\z"
# A whole number: optional sign and digits only.
WHOLE_NUMBER_PATTERN = r"^[+-]?[0-9]+\z"
# White space removed around a date: space, tab, newline, vertical tab, form feed, return.
WHITE_SPACE = " \t\n\x0b\f\r"
# A sale date after normalisation: month/day/four-digit year.
SALE_DATE_PATTERN = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_whole_number(text: Column | str) -> Column:
    """Read text as a bigint; NULL unless it is an optional sign and digits."""
    t = _col(text)
    return F.when(t.rlike(WHOLE_NUMBER_PATTERN), t.try_cast("bigint"))


def strip_rep_prefix(rid: Column | str) -> Column:
    """Remove the first 'r' of a roster rID wherever it stands ('r100' -> '100')."""
    return F.regexp_replace(_col(rid), r"^([^r]*)r", "$1")


def parse_quantity(text: Column | str) -> Column:
    """Read a quantity as an int, truncated toward zero ('12.7' -> 12).

    The integer part is taken from the text itself, so no rounding can
    happen on the way; values beyond the int range become NULL.
    """
    t = _col(text)
    whole = F.regexp_extract(t, r"^[+-]?[0-9]*", 0)
    return F.when(t.rlike(NUMBER_PATTERN), whole.try_cast("int"))


def parse_money(text: Column | str) -> Column:
    """Read an amount as decimal(18,2), rounded to cents with halves away from zero.

    Rounding to two places depends only on the third decimal, so the text
    is cut after it before the exact decimal cast; a direct cast to a
    coarser scale would round twice.
    """
    t = _col(text)
    cut = F.regexp_extract(t, r"^[+-]?[0-9]*(\.[0-9]{0,3})?", 0)
    exact = cut.try_cast("decimal(38,3)")
    return F.when(t.rlike(NUMBER_PATTERN), F.round(exact, 2).try_cast("decimal(18,2)"))


def parse_commission(text: Column | str) -> Column:
    """Read a commission rate as a double ('.08' -> 0.08)."""
    t = _col(text)
    return F.when(t.rlike(RATE_PATTERN), t.try_cast("double"))


def parse_sale_date(text: Column | str) -> Column:
    """Parse a delivered sale date, month first.

    Surrounding white space is removed and every '-' becomes '/'; then only
    M/D/YYYY with one- or two-digit month and day and a real calendar date
    is accepted.  ISO text, two-digit years, 2/30, month 13 or empty text
    give NULL.  The calendar check is plain arithmetic, so no row ever
    takes an exception path.
    """
    t = F.translate(F.trim(_col(text), F.lit(WHITE_SPACE)), "-", "/")
    parts = F.split(t, "/")
    month = F.get(parts, 0).try_cast("int")
    day = F.get(parts, 1).try_cast("int")
    year = F.get(parts, 2).try_cast("int")
    leap = ((year % 4 == 0) & (year % 100 != 0)) | (year % 400 == 0)
    days_in_month = (
        F.when(month == 2, F.when(leap, 29).otherwise(28))
        .when(month.isin(4, 6, 9, 11), 30)
        .otherwise(31)
    )
    valid = t.rlike(SALE_DATE_PATTERN) & month.between(1, 12) & day.between(1, days_in_month)
    return F.when(valid, F.make_date(year, month, day))


def sentinel_to_null(value: Column | str, sentinel: str = "NA") -> Column:
    """NULL where a value holds a missing-value marker ('NA' by default)."""
    return F.nullif(_col(value), F.lit(sentinel))
