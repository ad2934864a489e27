"""Append accepted feed files to a loaded star schema.

Accepted feed files follow the loaded record files as further files, in
order of arrival (received_at, ties by path).  Their products and customer
mentions are numbered exactly as the load numbers them, continuing after
the largest number given so far; a name or pair already present keeps its
id and a new one takes its smallest number.  Their sales take sale ids
after the current largest.  Existing rows are never rewritten.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesward.operators.dedup import first_seen, lowest_ids
from salesward.operators.numbering import number_by_position, number_kinds
from salesward.plans.star import SALES_COLUMNS, IdState, resolve_sales
from salesward.sinks.publish import written


@dataclass
class Appended:
    """Rows a feed append adds to each star table (lazy), and the largest numbers after it."""

    products: DataFrame
    customers: DataFrame
    sales: DataFrame
    state: IdState


def append_feed(products: DataFrame, customers: DataFrame, state: IdState, accepted_txns: DataFrame) -> Appended:
    """Plan the rows that appending accepted feed files adds to the star tables.

    ``accepted_txns`` are the typed transaction rows of accepted
    dimension-feeding files (with ``received_at`` and ``feeds_sales``).  They
    are numbered once, customers' mentions and sales together, and written.
    """
    arrival = ["received_at", "path"]
    mention = F.col("customer_name").isNotNull() & F.col("country").isNotNull()
    txns = written(number_kinds(accepted_txns, arrival, "src_pos", {
        "mention": (mention, state.customer_number + 1), "sale_id": (F.col("feeds_sales"), state.sale_id + 1),
    }))

    names = txns.where(F.col("product_name").isNotNull())
    pairs = first_seen(names, [*arrival, "product_name"], "src_pos", "first_pos")
    pairs = written(number_by_position(pairs, arrival, "first_pos", "number", start=state.product_number + 1))
    fresh_products = lowest_ids(pairs, ["product_name"], "number", "product_id").join(
        products.select("product_name"), "product_name", "left_anti"
    ).select("product_id", "product_name")
    fresh_customers = lowest_ids(txns.where("mention is not null"), ["customer_name", "country"], "mention", "customer_id").join(
        customers.select("customer_name", "country"), ["customer_name", "country"], "left_anti"
    ).select("customer_id", "customer_name", "country")

    sales = resolve_sales(
        txns.where("sale_id is not null"), products.select("product_id", "product_name").unionByName(fresh_products),
        customers.select("customer_id", "customer_name", "country").unionByName(fresh_customers),
    )
    return Appended(fresh_products, fresh_customers, sales.select(*SALES_COLUMNS, F.col("path").alias("_file")), state.after(pairs, txns))
