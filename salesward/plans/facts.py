"""Quarterly product and rep fact tables.

Rep facts first add up the sales per rep number and quarter, so a rep that
carries a large share of all sales reaches the join as a handful of rows.
Per product that would hardly shrink them; there the territory is joined to
the single sales, and each rep's sales are split by product, so that the
sales are shuffled once and no rep fills a task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesward.functions import quarter_label, rep_name, sale_year


#: Parts that the sales of one rep are split into, by product, where they are joined to the reps.
REP_PARTS = 32


def with_period(sales: DataFrame) -> DataFrame:
    """Add sale_year (0 when undated) and quarter ('Unknown' when undated)."""
    return sales.withColumn("sale_year", sale_year("sale_date")).withColumn("quarter", quarter_label("sale_date"))


def territory_facts(sales: DataFrame, reps: DataFrame, product: str) -> DataFrame:
    """Amount and units per product (a column of the sales), year, quarter and rep territory.

    A sale without a product or without a matching rep drops out; a NULL
    territory is a group of its own.
    """
    sold = with_period(sales.where(F.col(product).isNotNull() & F.col("rep_id").isNotNull())).select(
        "rep_id", F.pmod(F.hash(product), F.lit(REP_PARTS)).alias("part"), product, "sale_year", "quarter", "total_amount", "quantity"
    )
    parts = F.explode(F.sequence(F.lit(0), F.lit(REP_PARTS - 1))).alias("part")
    joined = sold.join(reps.select("rep_id", "territory", parts), ["rep_id", "part"])
    return joined.groupBy(product, F.col("sale_year").cast("int").alias("sale_year"), "quarter", "territory").agg(
        F.sum("total_amount").cast("decimal(28,2)").alias("total_amount_sold"),
        F.sum("quantity").cast("bigint").alias("total_units_sold_per_region"),
    )


def build_product_facts(sales: DataFrame, products: DataFrame, reps: DataFrame) -> DataFrame:
    """The product fact table of loaded sales; the names join the finished facts."""
    return territory_facts(sales, reps, "product_id").join(products, "product_id").select(
        "product_id", "product_name", "total_amount_sold", "quarter", "sale_year",
        "total_units_sold_per_region", "territory",
    )


def build_rep_facts(sales: DataFrame, reps: DataFrame) -> DataFrame:
    """Total and mean sale amount per rep name, year and quarter.

    Reps sharing a name merge into one group; the mean is the exact sum
    divided by the number of sales, as a double.
    """
    partial = (
        with_period(sales.where(F.col("rep_id").isNotNull()))
        .groupBy("rep_id", "sale_year", "quarter")
        .agg(F.sum("total_amount").alias("amount"), F.count(F.lit(1)).alias("sales"))
    )
    named = partial.join(reps.select("rep_id", rep_name("first_name", "last_name").alias("rep_name")), "rep_id")
    facts = named.groupBy("rep_name", "sale_year", "quarter").agg(
        F.sum("amount").cast("decimal(28,2)").alias("total_amount_sold"),
        F.sum("sales").alias("sales"),
    )
    return facts.select(
        "rep_name",
        "total_amount_sold",
        (F.col("total_amount_sold").cast("double") / F.col("sales")).alias("average_amount_sold"),
        "quarter",
        F.col("sale_year").cast("int").alias("sale_year"),
    )


def product_name_facts(sales: DataFrame, reps: DataFrame) -> DataFrame:
    """Product facts keyed by product name, from sales that carry the name.

    The products dimension holds every non-null product name of every
    non-roster file, so grouping by name gives the same groups as grouping
    by product id -- without waiting for the id numbering.  Reports that
    show names only read this.
    """
    return territory_facts(sales, reps, "product_name")


def product_facts_from_names(sales: DataFrame, products: DataFrame, reps: DataFrame) -> DataFrame:
    """The product fact table, ids attached after aggregating by name.

    The join to the products dimension meets one row per fact group
    instead of one per sale.
    """
    named = product_name_facts(sales, reps).join(products, "product_name")
    return named.select(
        "product_id", "product_name", "total_amount_sold", "quarter", "sale_year",
        "total_units_sold_per_region", "territory",
    )
