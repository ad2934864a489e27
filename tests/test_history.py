"""Rep history, territory moves, restated facts and retention on a few hand-checked rows.

The reps, customers and sales are made up for the test.
"""

import datetime as dt
from decimal import Decimal

import pytest

from salesward import jobs
from salesward.plans import reports

REPS = "rep_id bigint, first_name string, last_name string, territory string, commission double"
ROSTERS = f"path string, src_pos bigint, received_at timestamp, {REPS}"
SALES = ("rep_id bigint, customer_name string, country string, product_name string, sale_date date, quantity int, "
         "total_amount decimal(18,2)")
FEED = f"path string, received_at timestamp, {SALES}"


def day(month, number, year=2025):
    return dt.date(year, month, number)


def moment(month, number):
    return dt.datetime(2025, month, number, 12)


@pytest.fixture(scope="module")
def tables(spark):
    reps = spark.createDataFrame([(1, "Ada", "Lane", "North", 0.1), (2, "Bo", "Kim", None, 0.2)], REPS)
    rosters = spark.createDataFrame([
        ("b", 1, moment(2, 1), 1, "Ada", "Lane", "West", 0.1),
        ("b", 2, moment(2, 1), 1, "Ada", "Lane", "South", 0.1),
        ("a", 1, moment(3, 1), 1, "Ada", "Lane", "South", 0.1),
        ("c", 1, moment(3, 1), 1, "Ada", "Lane", "North", 0.1),
        ("c", 2, moment(3, 1), 2, "Bo", "Kim", None, 0.3),
        ("c", 3, moment(3, 1), 3, "Cy", "Roy", "East", 0.1),
        ("d", 1, moment(4, 1), 3, "Cy", "Roy", None, 0.1),
    ], ROSTERS)
    sales = spark.createDataFrame([
        (1, "Acme", "US", "Alpha", day(1, 5), 2, Decimal("10.00")),
        (1, "Acme", "US", None, day(1, 6), 1, Decimal("99.00")),
        (2, "Acme", "DE", "Alpha", None, 1, Decimal("5.00")),
        (9, "Bolt", "US", "Alpha", day(1, 7), 1, Decimal("7.00")),
    ], SALES)
    feed_sales = spark.createDataFrame([
        ("s1", moment(2, 10), 1, "Acme", "US", "Alpha", day(2, 1), 3, Decimal("20.00")),
        ("s2", moment(3, 2), 1, "Bolt", "US", "Beta", day(4, 2), 4, Decimal("40.00")),
    ], FEED)
    return reps, rosters, sales, feed_sales


def rows(df):
    return sorted((tuple(row) for row in df.collect()), key=str)


def test_retention_follows_each_cohort(spark):
    sales = spark.createDataFrame([
        (1, "Acme", "US", None, day(1, 5), 1, Decimal("1.00")),
        (1, "Acme", "US", None, day(2, 5), 1, Decimal("2.00")),
        (1, "Acme", "DE", None, day(3, 5), 1, None),
        (None, "Acme", "US", None, day(1, 1, 2026), 1, Decimal("4.00")),
        (1, "Bolt", "US", None, day(4, 1), 1, Decimal("8.00")),
        (1, "Bolt", None, None, day(7, 1), 1, Decimal("16.00")),
        (1, "Bolt", "US", None, None, 1, Decimal("32.00")),
    ], SALES)
    assert rows(reports.customer_retention(sales)) == sorted([
        (2025, "Q1", 0, 2, 2, 1.0, Decimal("3.00")),
        (2025, "Q1", 4, 2, 1, 0.5, Decimal("4.00")),
        (2025, "Q2", 0, 1, 1, 1.0, Decimal("8.00")),
    ], key=str)


def test_reports_in_one_table_show_the_same_figures(spark, small):
    table = jobs.run_reports(spark, small).cache()
    assert {row.report for row in table.select("report").distinct().collect()} == {
        "rep sales by year", "product sales by quarter", "product units by territory", "rep average by year"}
    ranking = jobs.rep_sales_by_year(spark, small).collect()
    shown = table.where("report = 'rep sales by year'").select("panel", "series", "y").collect()
    assert sorted((str(r.sale_year), r.rep_name, float(r.total_sales)) for r in ranking) == sorted(map(tuple, shown))
    table.unpersist()


def test_restatements_lead_from_old_to_new_territory_totals(spark, small):
    """On delivered files: both assignments add up alike in every quarter."""
    totals = jobs.territory_sales_as_sold(spark, small).groupBy("sale_year", "quarter").sum("amount_as_sold", "amount_now")
    found = totals.collect()
    assert found and all(row[2] == row[3] for row in found)
