"""What to expect and what to offer: demand forecasts and products bought together."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesward.sinks.publish import written

#: Numbers of past quarters whose mean may serve as forecast; the first stands for all of them.
FORECAST_SPANS = (0, 8, 4)


def forecast_product_demand(product_facts: DataFrame) -> DataFrame:
    """Units of each product in the coming quarter, and the forecast for the last one beside its actual units.

    A forecast is the product's mean units over its past quarters, those
    without sales included: over all of them, the last eight or the last four,
    whichever would have forecast all products best in the quarters before (by
    squared error).  Only earlier quarters count, so the last quarter can't
    influence its own forecast.  A product first sold in the last quarter has a
    forecast for the coming one only.  Undated sales are left out.
    """
    number = F.col("sale_year") * 4 + F.substring("quarter", 2, 1).cast("int") - 1
    dated = product_facts.where(F.col("sale_year") > 0).select("product_name", number.alias("n"), "total_units_sold_per_region")
    sold = written(dated.groupBy("product_name", "n").agg(F.sum("total_units_sold_per_region").alias("units")))
    last = sold.agg(F.max("n")).first()[0] or 0

    first = sold.groupBy("product_name").agg(F.min("n").alias("first"))
    series = first.select("product_name", F.explode(F.sequence("first", F.lit(last + 1))).alias("n")).join(sold, ["product_name", "n"], "left")
    units = F.when(F.col("n") <= last, F.coalesce("units", F.lit(0)))
    order = Window.partitionBy("product_name").orderBy("n")
    mean = lambda span: F.greatest(F.avg("units").over(order.rowsBetween(-span or Window.unboundedPreceding, -1)), F.lit(0.0))
    means = series.withColumn("units", units).select(
        "*", F.row_number().over(order).alias("nth"), F.array(*[mean(span) for span in FORECAST_SPANS]).alias("means")
    )
    tried = written(means.where("nth > 1").select("product_name", "n", "units", F.posexplode("means").alias("span", "forecast")))

    # One row per quarter and span: how well the span did in all quarters before.
    missed = tried.groupBy("n", "span").agg(F.sum(F.pow(F.col("forecast") - F.col("units"), 2)).alias("error"))
    before = Window.partitionBy("span").orderBy("n").rowsBetween(Window.unboundedPreceding, -1)
    record = missed.select("n", "span", F.coalesce(F.sum("error").over(before), F.lit(0.0)).alias("error"))
    best = record.where(F.col("n") >= last).groupBy("n").agg(F.min_by("span", F.struct("error", "span")).alias("span"))
    return tried.join(best, ["n", "span"]).select(
        "product_name", F.floor(F.col("n") / 4).cast("int").alias("sale_year"),
        F.concat(F.lit("Q"), (F.col("n") % 4 + 1).cast("string")).alias("quarter"),
        F.col("forecast").alias("forecast_units"), F.col("units").cast("bigint").alias("actual_units"),
    )


def products_bought_together(sales: DataFrame) -> DataFrame:
    """Pairs of products with customers who bought both, and how much more often than chance (``lift``).

    ``sales`` have customer_name, country and product_name; rows lacking one
    don't count, nor does buying a product again.  Customers with the same
    products are counted once, and the pairs of such a set add up within each
    task before they are exchanged.
    """
    bought = sales.select("customer_name", "country", "product_name").dropna()
    products = F.array_sort(F.collect_set("product_name")).alias("products")
    sets = written(bought.groupBy("customer_name", "country").agg(products).groupBy("products").agg(F.count(F.lit(1)).alias("n")))
    customers = sets.agg(F.sum("n")).first()[0]
    # Each product is also paired with itself, which counts its own customers.
    first = sets.select("products", "n", F.posexplode("products").alias("at", "product_a"))
    both = F.explode(F.slice("products", F.col("at") + 1, F.size("products"))).alias("product_b")
    pairs = written(first.select("product_a", both, "n").groupBy("product_a", "product_b").agg(F.sum("n").alias("customers_both")))
    own = pairs.where("product_a = product_b")
    counted = pairs.where("product_a <> product_b").join(
        own.select("product_a", F.col("customers_both").alias("customers_a")), "product_a"
    ).join(own.select("product_b", F.col("customers_both").alias("customers_b")), "product_b")
    lift = F.col("customers_both") * F.lit(customers).cast("double") / (F.col("customers_a").cast("double") * F.col("customers_b"))
    return counted.select("product_a", "product_b", "customers_a", "customers_b", "customers_both", lift.alias("lift"))
