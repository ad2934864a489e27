"""The four standard sales reports and the data behind their charts.

Reports read only the two fact tables.  Each chart is expressed as a table
of (panel, series, x, y, position, label) rows; periods without sales stay
absent.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesward.functions import money_label, quarter_rank
from salesward.operators.numbering import number_within_groups

TOP_N = 5
DEFAULT_RANKING_YEAR = 2021


def rep_sales_by_year(rep_facts: DataFrame, descending: bool = True) -> DataFrame:
    """Every rep's yearly total, ordered by year, then total (descending for
    the ranking table, ascending for a chart), then name."""
    totals = rep_facts.groupBy("rep_name", "sale_year").agg(
        F.sum("total_amount_sold").cast("decimal(38,2)").alias("total_sales")
    )
    by_total = F.col("total_sales").desc() if descending else F.col("total_sales").asc()
    return totals.select("rep_name", "total_sales", "sale_year").orderBy(
        F.col("sale_year").asc(), by_total, F.col("rep_name").asc()
    )


def product_sales_by_quarter(product_facts: DataFrame) -> DataFrame:
    """Amount per product, year and quarter, summed over territories."""
    return product_facts.groupBy("product_name", "sale_year", "quarter").agg(
        F.sum("total_amount_sold").cast("decimal(38,2)").alias("total_sold")
    )


def product_units_by_territory(product_facts: DataFrame) -> DataFrame:
    """Units per product and rep territory over all periods."""
    return product_facts.groupBy("product_name", "territory").agg(
        F.sum("total_units_sold_per_region").cast("bigint").alias("total_units_sold")
    )


def rep_average_by_year(rep_facts: DataFrame) -> DataFrame:
    """Yearly total, active quarters and mean quarterly total per rep.

    number_of_sales counts rep_facts rows -- quarters with sales, the
    'Unknown' quarter counting as one -- not transactions.
    """
    yearly = rep_facts.groupBy("rep_name", "sale_year").agg(
        F.sum("total_amount_sold").cast("decimal(38,2)").alias("total_sales"),
        F.count(F.lit(1)).alias("number_of_sales"),
    )
    return yearly.select(
        "rep_name",
        "sale_year",
        "total_sales",
        "number_of_sales",
        (F.col("total_sales").cast("double") / F.col("number_of_sales")).alias("average_sales"),
    ).orderBy("rep_name", "sale_year")


def top_reps_by_year(rep_facts: DataFrame, n: int = TOP_N) -> DataFrame:
    """The n best reps of each year, ties broken by name.

    A rank filter over a window lets Spark insert a per-task group limit
    before the exchange, so each year's window sees at most n rows per
    task rather than every rep of the year.
    """
    totals = rep_facts.groupBy("rep_name", "sale_year").agg(
        F.sum("total_amount_sold").cast("decimal(38,2)").alias("total_sales")
    )
    w = Window.partitionBy("sale_year").orderBy(F.col("total_sales").desc(), F.col("rep_name").asc())
    ranked = totals.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)
    return ranked.select("sale_year", F.col("rank").cast("int").alias("rank"), "rep_name", "total_sales")


def report_years(rep_facts: DataFrame) -> DataFrame:
    """The years present in the rep facts: one report panel each."""
    return rep_facts.select("sale_year").distinct()


def rep_ranking_for_year(rep_facts: DataFrame, year: int = DEFAULT_RANKING_YEAR) -> DataFrame:
    """One year's rep totals, positioned from the smallest total, ties by name."""
    totals = rep_facts.where(F.col("sale_year") == year).groupBy("rep_name", "sale_year").agg(
        F.sum("total_amount_sold").cast("decimal(38,2)").alias("total_sales")
    )
    ranked = number_within_groups(totals, ["sale_year"], ["total_sales", "rep_name"], "position")
    return ranked.select("rep_name", "total_sales", "sale_year", "position")


def series_rep_ranking(rep_facts: DataFrame) -> DataFrame:
    """Bars per year: reps ordered by total, labelled in dollars."""
    totals = rep_facts.groupBy("rep_name", "sale_year").agg(
        F.sum("total_amount_sold").cast("decimal(38,2)").alias("total_sales")
    )
    ranked = number_within_groups(totals, ["sale_year"], ["total_sales", "rep_name"], "position")
    return ranked.select(
        F.col("sale_year").cast("string").alias("panel"),
        F.col("rep_name").alias("series"),
        F.col("rep_name").alias("x"),
        F.col("total_sales").alias("y"),
        "position",
        money_label("total_sales").alias("label"),
    )


def series_product_quarter(product_facts: DataFrame) -> DataFrame:
    """Lines per product over quarters, one panel per year.

    The position window holds at most five quarters per (year, product).
    """
    sold = product_sales_by_quarter(product_facts)
    w = Window.partitionBy("sale_year", "product_name").orderBy(quarter_rank("quarter"))
    return sold.select(
        F.col("sale_year").cast("string").alias("panel"),
        F.col("product_name").alias("series"),
        F.col("quarter").alias("x"),
        F.col("total_sold").alias("y"),
        F.row_number().over(w).cast("int").alias("position"),
        money_label("total_sold").alias("label"),
    )


def series_product_territory(product_facts: DataFrame) -> DataFrame:
    """Units per product over territories, labelled as plain unit counts."""
    units = product_units_by_territory(product_facts)
    w = Window.partitionBy("product_name").orderBy(F.col("territory").asc_nulls_first())
    return units.select(
        F.lit("all").alias("panel"),
        F.col("product_name").alias("series"),
        F.col("territory").alias("x"),
        F.col("total_units_sold").alias("y"),
        F.row_number().over(w).cast("int").alias("position"),
        F.col("total_units_sold").cast("string").alias("label"),
    )


def series_rep_average(rep_facts: DataFrame) -> DataFrame:
    """Each rep's mean quarterly total over the years, labelled in dollars."""
    averages = rep_average_by_year(rep_facts)
    w = Window.partitionBy("rep_name").orderBy("sale_year")
    # The label rounds the exact decimal mean, not its binary double.
    exact_mean = F.col("total_sales") / F.col("number_of_sales")
    return averages.select(
        F.lit("all").alias("panel"),
        F.col("rep_name").alias("series"),
        F.col("sale_year").alias("x"),
        F.col("average_sales").alias("y"),
        F.row_number().over(w).cast("int").alias("position"),
        money_label(F.round(exact_mean, 2)).alias("label"),
    )


def run_reports(product_facts: DataFrame, rep_facts: DataFrame) -> dict[str, DataFrame]:
    """All four reports and their chart series, by name."""
    return {
        "rep_sales_by_year": rep_sales_by_year(rep_facts),
        "product_sales_by_quarter": product_sales_by_quarter(product_facts),
        "product_units_by_territory": product_units_by_territory(product_facts),
        "rep_average_by_year": rep_average_by_year(rep_facts),
        "series_rep_ranking": series_rep_ranking(rep_facts),
        "series_product_quarter": series_product_quarter(product_facts),
        "series_product_territory": series_product_territory(product_facts),
        "series_rep_average": series_rep_average(rep_facts),
    }


def report_table(product_facts: DataFrame, rep_facts: DataFrame) -> DataFrame:
    """The four reports in one table, one row per bar or point of their charts.

    ``y`` is the reported figure as a number, ``label`` the same as shown.
    """
    parts = {
        "rep sales by year": series_rep_ranking(rep_facts),
        "product sales by quarter": series_product_quarter(product_facts),
        "product units by territory": series_product_territory(product_facts),
        "rep average by year": series_rep_average(rep_facts),
    }
    rows = [
        part.select(F.lit(name).alias("report"), "panel", "series", F.col("x").cast("string").alias("x"),
                    F.col("y").cast("double").alias("y"), "position", "label")
        for name, part in parts.items()
    ]
    return reduce(DataFrame.unionByName, rows)


def customer_retention(sales: DataFrame) -> DataFrame:
    """How many customers of each first quarter buy in later quarters, and for how much.

    Sales without a customer, country or date don't count.  Amounts are added
    up per customer and quarter first, so a customer is a few rows from then on.
    """
    known = sales.dropna(subset=["customer_name", "country", "sale_date"])
    bought = known.groupBy(
        "customer_name", "country", (F.year("sale_date") * 4 + F.quarter("sale_date") - 1).alias("bought")
    ).agg(F.sum("total_amount").alias("amount"))
    first = F.min("bought").over(Window.partitionBy("customer_name", "country"))
    quarters = bought.withColumn("cohort", first).groupBy("cohort", "bought").agg(
        F.count(F.lit(1)).alias("active_customers"), F.sum("amount").alias("amount")
    )
    # All customers of a cohort buy in its own quarter, which is its first row.
    size = F.first("active_customers").over(Window.partitionBy("cohort").orderBy("bought"))
    return quarters.withColumn("cohort_customers", size).select(
        F.floor(F.col("cohort") / 4).cast("int").alias("cohort_year"),
        F.concat(F.lit("Q"), F.col("cohort") % 4 + 1).alias("cohort_quarter"),
        (F.col("bought") - F.col("cohort")).cast("int").alias("quarters_since"),
        "cohort_customers", "active_customers",
        (F.col("active_customers") / F.col("cohort_customers")).alias("retention"),
        F.coalesce(F.col("amount"), F.lit(0)).cast("decimal(38,2)").alias("total_amount"),
    )
