"""Derived columns of the facts and the reports: periods, names and labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Quarter labels in report order; undated sales fall in 'Unknown', year 0.
QUARTER_LABELS = ["Q1", "Q2", "Q3", "Q4", "Unknown"]
UNKNOWN_QUARTER = "Unknown"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def sale_year(sale_date: Column | str) -> Column:
    """Calendar year of the sale, 0 when the date is missing or invalid."""
    return F.coalesce(F.year(_col(sale_date)), F.lit(0)).cast("int")


def quarter_label(sale_date: Column | str) -> Column:
    """'Q1'..'Q4' by calendar month, 'Unknown' when the date is missing."""
    return F.coalesce(F.concat(F.lit("Q"), F.quarter(_col(sale_date)).cast("string")), F.lit(UNKNOWN_QUARTER))


def quarter_rank(quarter: Column | str) -> Column:
    """Sort key for quarter labels: Q1..Q4, then Unknown."""
    q = _col(quarter)
    return F.when(q == UNKNOWN_QUARTER, F.lit(5)).otherwise(F.substring(q, 2, 1).cast("int"))


def rep_name(first_name: Column | str, last_name: Column | str) -> Column:
    """'first last'; a NULL part is left out with its space, two NULLs give ''."""
    return F.concat_ws(" ", _col(first_name), _col(last_name))


def money_label(amount: Column | str) -> Column:
    """'$' and the amount with thousands separators and two decimals: '$12,889.00'."""
    return F.concat(F.lit("$"), F.format_number(_col(amount), 2))
