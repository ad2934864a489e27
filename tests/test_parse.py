"""Lenient parsing of delivered text, including malformed values."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from salesward.functions import (
    money_label,
    parse_commission,
    parse_money,
    parse_quantity,
    parse_sale_date,
    parse_whole_number,
    quarter_label,
    rep_name,
    sale_year,
    sentinel_to_null,
    strip_rep_prefix,
)


def one_column(spark, values, expr):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    return [r.out for r in df.select("i", expr(F.col("v")).alias("out")).orderBy("i").collect()]


def test_whole_numbers(spark):
    values = ["100", "+7", "-3", "N/A", "r12", "", None, "12.0", " 5", "99999999999999999999"]
    assert one_column(spark, values, parse_whole_number) == [100, 7, -3, None, None, None, None, None, None, None]


def test_rep_prefix(spark):
    values = ["r100", "100", "x9100006", "ar5", "rr7"]
    assert one_column(spark, values, strip_rep_prefix) == ["100", "100", "x9100006", "a5", "r7"]
    got = one_column(spark, values, lambda c: parse_whole_number(strip_rep_prefix(c)))
    assert got == [100, 100, None, None, None]


def test_quantities_truncate_toward_zero(spark):
    values = ["12", "12.7", "-12.7", ".5", "1,200", "n/a", "abc", "", None, "12.", "3000000000", "12\n"]
    assert one_column(spark, values, parse_quantity) == [12, 12, -12, None, None, None, None, None, None, None, None, None]


def test_money_rounds_half_away_from_zero(spark):
    values = ["12.5", "1.005", "-1.005", "1.0049", "497.935", "1234567.89", "7", "1,200", "", None, ".5", "7\n"]
    expected = [Decimal("12.50"), Decimal("1.01"), Decimal("-1.01"), Decimal("1.00"), Decimal("497.94"),
                Decimal("1234567.89"), Decimal("7.00"), None, None, None, None, None]
    assert one_column(spark, values, parse_money) == expected


def test_commission(spark):
    values = ["0.1", ".08", "1.250", "n/a", "0,15", "", None]
    assert one_column(spark, values, parse_commission) == [0.1, 0.08, 1.25, None, None, None, None]


@pytest.mark.parametrize("text,expected", [
    ("1/15/2021", dt.date(2021, 1, 15)),
    ("12-31-2021", dt.date(2021, 12, 31)),
    ("01/05/2020", dt.date(2020, 1, 5)),
    (" 11/22/2021", dt.date(2021, 11, 22)),
    ("2/29/2020", dt.date(2020, 2, 29)),
    ("2/30/2021", None),
    ("13/1/2021", None),
    ("4/6/22", None),
    ("2022-11-16", None),
    ("", None),
    (None, None),
    ("1/2/2021x", None),
])
def test_sale_dates(spark, text, expected):
    assert one_column(spark, [text], parse_sale_date) == [expected]


def test_periods_and_names(spark):
    df = spark.createDataFrame(
        [(dt.date(2021, 3, 31), "Ada", "Lane"), (dt.date(2021, 4, 1), None, "Kim"), (None, None, None)],
        "d date, f string, l string")
    rows = df.select(sale_year("d").alias("y"), quarter_label("d").alias("q"), rep_name("f", "l").alias("n")).collect()
    assert [tuple(r) for r in rows] == [(2021, "Q1", "Ada Lane"), (2021, "Q2", "Kim"), (0, "Unknown", "")]


def test_money_label(spark):
    df = spark.createDataFrame([(Decimal("12889.00"),), (Decimal("5.5"),)], "x decimal(38,2)")
    assert [r[0] for r in df.select(money_label("x")).collect()] == ["$12,889.00", "$5.50"]


def test_sentinel_to_null(spark):
    assert one_column(spark, ["NA", "na", "", None, "3/1/2020"], sentinel_to_null) == [None, "na", "", None, "3/1/2020"]

