"""Load roster and transaction records into the star schema.

Tables: products, reps, customers and sales, with load-order surrogate keys:

* products -- each file's distinct product names, in order of first
  appearance, are numbered across files (binary order of file name); a
  name keeps the lowest number it received, so ids have gaps;
* customers -- every (customer, country) mention with both parts present is
  numbered by file and position; a pair keeps its lowest number;
* reps -- one row per rep number, the last listing within a file winning;
* sales -- one row per element of a sales file, numbered 1..n by file and
  position without gaps; product and customer ids are resolved by exact
  text.

Ids depend only on file names and positions, never on partitioning or run.
"""

from __future__ import annotations

from dataclasses import astuple, dataclass
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesward.operators.dedup import first_seen, keep_last, lowest_ids, removed_numbers
from salesward.operators.numbering import number_by_position, number_in_place, ranks_at
from salesward.sinks.publish import written
from salesward.sources.records import ROSTER_MARKER, SALES_MARKER, stage_rosters, stage_transactions

REP_COLUMNS = ["rep_id", "first_name", "last_name", "territory", "commission"]
#: Customers whose hashes and ids are sent to every executor, about 50 bytes each there.
BROADCAST_CUSTOMERS = 3_000_000
SALES_COLUMNS = ["sale_id", "txn_id", "product_id", "rep_id", "customer_id", "sale_date", "quantity", "total_amount"]


# ---------------------------------------------------------------- reps

def roster_listings(rep_records: DataFrame) -> DataFrame:
    """Typed roster rows of roster files (see ``stage_rosters``)."""
    return stage_rosters(rep_records)


def current_listings(rosters: DataFrame) -> DataFrame:
    """Last listing of each rep number within each file."""
    rows = rosters.where(F.col("rep_id").isNotNull())
    return keep_last(rows, ["src_file", "rep_id"], "src_pos")


def build_reps(rosters: DataFrame) -> DataFrame:
    """The reps dimension: one row per rep number.

    A rep number kept in two files is a key violation that the load
    rejects (``rep_key_violations``); here the later file wins so that the
    plan stays a function, and the gate decides whether it is published.
    """
    kept = current_listings(rosters)
    best = kept.groupBy("rep_id").agg(
        F.max_by(F.struct("first_name", "last_name", "territory", "commission"), F.col("src_file")).alias("r")
    )
    return best.select("rep_id", "r.first_name", "r.last_name", "r.territory", "r.commission")


def rep_key_violations(rosters: DataFrame) -> DataFrame:
    """Rep numbers that remain in more than one roster file after last-wins."""
    per_file = rosters.where(F.col("rep_id").isNotNull()).select("rep_id", "src_file").distinct()
    return (
        per_file.groupBy("rep_id").agg(F.count(F.lit(1)).alias("file_count"))
        .where(F.col("file_count") > 1)
    )


def invalid_roster_rows(rosters: DataFrame) -> DataFrame:
    """Roster rows whose rID or commission is missing or not a number."""
    return rosters.where(F.col("rep_id").isNull() | F.col("commission").isNull())


def superseded_listings(rosters: DataFrame) -> DataFrame:
    """Roster rows that a later listing of the same rep in the same file overrides."""
    rows = rosters.where(F.col("rep_id").isNotNull())
    last = rows.groupBy("src_file", "rep_id").agg(
        F.max_by(F.struct("src_pos", "territory", "raw_commission"), F.col("src_pos")).alias("k")
    )
    joined = rows.join(last, ["src_file", "rep_id"]).where(F.col("src_pos") < F.col("k.src_pos"))
    return joined.select(
        "src_file",
        "src_pos",
        "rep_id",
        F.col("k.src_pos").alias("kept_pos"),
        (~F.col("territory").eqNullSafe(F.col("k.territory"))).alias("territory_changed"),
        (~F.col("raw_commission").eqNullSafe(F.col("k.raw_commission"))).alias("commission_changed"),
    )


# ---------------------------------------------------------------- products

def dimension_rows(txn_records: DataFrame) -> DataFrame:
    """Transaction records that feed products and customers (every non-roster file)."""
    return txn_records.where(~F.col("src_file").contains(ROSTER_MARKER))


def first_seen_product_pairs(txn_records: DataFrame) -> DataFrame:
    """Each file's distinct non-null product names with their first position."""
    names = dimension_rows(txn_records).select("src_file", "src_pos", F.col("sale.product").alias("product_name"))
    return first_seen(names.where(F.col("product_name").isNotNull()), ["src_file", "product_name"], "src_pos", "first_pos")


def numbered_product_pairs(txn_records: DataFrame, start: int = 1) -> DataFrame:
    """Number each file's distinct product names by file, then first position.

    Returns (src_file, product_name, first_pos, number).  The names are written
    before they are numbered, so that the transactions are searched for them once.
    """
    return number_by_position(written(first_seen_product_pairs(txn_records)), ["src_file"], "first_pos", "number", start=start)


def products_from_pairs(pairs: DataFrame) -> DataFrame:
    return lowest_ids(pairs, ["product_name"], "number", "product_id").select("product_id", "product_name")


def duplicate_products_from_pairs(pairs: DataFrame) -> DataFrame:
    removed = removed_numbers(pairs, ["product_name"], "number")
    return removed.select(F.col("number").alias("product_id"), "product_name")


# ---------------------------------------------------------------- customers

def customer_mention_rows(txn_records: DataFrame) -> DataFrame:
    """(customer, country) mentions with both parts present, located by file and position."""
    return dimension_rows(txn_records).select(
        "src_file", "src_pos", F.col("customer").alias("customer_name"), "country"
    ).where(F.col("customer_name").isNotNull() & F.col("country").isNotNull())


def numbered_customer_mentions(txn_records: DataFrame, start: int = 1) -> DataFrame:
    """Number every (customer, country) mention with both parts present.

    Returns (src_file, src_pos, customer_name, country, number).
    """
    return number_by_position(customer_mention_rows(txn_records), ["src_file"], "src_pos", "number", start=start)


def customers_from_mentions(mentions: DataFrame) -> DataFrame:
    return lowest_ids(mentions, ["customer_name", "country"], "number", "customer_id").select(
        "customer_id", "customer_name", "country"
    )


def customers_by_first_mention(txn_records: DataFrame) -> DataFrame:
    """The customers dimension, as ``customers_from_mentions`` gives it, without numbering every mention.

    Rows are numbered where they are; a pair's lowest row is its first
    mention, and the rank of that row among all mentions is the pair's id.
    """
    rows = dimension_rows(txn_records).select("src_file", "src_pos", F.col("customer").alias("customer_name"), "country")
    mentions = number_in_place(rows, ["src_file"], "src_pos", "row").where("customer_name is not null and country is not null")
    first = lowest_ids(mentions, ["customer_name", "country"], "row", "row")
    return ranks_at(first, mentions.select("row"), "row", "customer_id").select("customer_id", "customer_name", "country")


def duplicate_customers_from_mentions(mentions: DataFrame) -> DataFrame:
    removed = removed_numbers(mentions, ["customer_name", "country"], "number")
    return removed.select(F.col("number").alias("customer_id"), "customer_name", "country")


# ---------------------------------------------------------------- sales

def sales_rows(staged: DataFrame) -> DataFrame:
    """Staged rows of sales files: each becomes one sale, repeats included."""
    return staged.where(F.col("src_file").contains(SALES_MARKER))


def resolve_sales(sales: DataFrame, products: DataFrame, customers: DataFrame) -> DataFrame:
    """Replace product and customer texts by their ids (NULL when unmatched).

    Plain equi-joins: adaptive execution broadcasts the products table
    when it measures small and splits skewed customer partitions.
    """
    with_product = sales.join(products, "product_name", "left")
    return with_product.join(customers, ["customer_name", "country"], "left")


def invalid_sales_rows(staged: DataFrame) -> DataFrame:
    """Sales rows whose quantity or total is missing or not a number."""
    return sales_rows(staged).where(F.col("quantity").isNull() | F.col("total_amount").isNull())


@dataclass
class IdState:
    """Largest numbers given so far: product pairs, customer mentions, sale ids."""

    product_number: int
    customer_number: int
    sale_id: int

    def after(self, pairs: DataFrame, transactions: DataFrame) -> IdState:
        """The state once these product pairs (``number``) and transactions (``mention``, ``sale_id``) are numbered too."""
        given = (*pairs.agg(F.max("number")).first(), *transactions.agg(F.max("mention"), F.max("sale_id")).first())
        return IdState(*[before if number is None else int(number) for number, before in zip(given, astuple(self), strict=True)])


def customer_hash(customers: DataFrame) -> Column:
    """A 64-bit hash of customer_name and country that no two of ``customers`` share; null where one of them is."""
    for seed in count():
        hashed = F.when(F.col("customer_name").isNotNull() & F.col("country").isNotNull(), F.xxhash64("customer_name", "country", F.lit(seed)))
        if customers.groupBy(hashed).count().where("count > 1").isEmpty():
            return hashed


def located_sales(staged: DataFrame, products: DataFrame, customers: DataFrame) -> DataFrame:
    """Sales of staged transactions with all ids, and the (src_file, src_pos) of their element.

    Sales look up a hash of their customer instead of the texts.  So the
    customers of many sales are small enough to be sent to the sales; where
    there are more, every sale moves to its customer.  ``customers`` holds each
    pair once.
    """
    sales = number_in_place(sales_rows(staged), ["src_file"], "src_pos", "sale_id")
    hashed = customer_hash(customers).alias("customer_hash")
    sold = sales.join(products, "product_name", "left").select("*", hashed).drop("customer_name", "country")
    known = customers.select(hashed, "customer_id")
    if customers.count() <= BROADCAST_CUSTOMERS:
        known = F.broadcast(known)
    return sold.join(known, "customer_hash", "left").select("src_file", "src_pos", *SALES_COLUMNS)


@dataclass
class StarSchema:
    """The four star tables, with the located sales, the typed transactions and the typed rosters behind them."""

    products: DataFrame
    reps: DataFrame
    customers: DataFrame
    sales: DataFrame
    located_sales: DataFrame
    transactions: DataFrame
    rosters: DataFrame
    state: IdState


def plan_star_schema(rep_records: DataFrame, txn_records: DataFrame) -> StarSchema:
    """Build the star tables from the record tables.

    The products and customers that the sales look up are written; reps and
    sales stay lazy.  Sales are typed and numbered where they are read, so only
    the look-up of their customers moves them.
    """
    transactions, pairs = stage_transactions(txn_records), written(numbered_product_pairs(txn_records))
    products, customers = written(products_from_pairs(pairs)), written(customers_by_first_mention(txn_records))
    rosters = roster_listings(rep_records)
    located = located_sales(transactions, products, customers)
    return StarSchema(
        products=products,
        reps=build_reps(rosters),
        customers=customers,
        sales=located.select(*SALES_COLUMNS, F.col("src_file").alias("_file")),
        located_sales=located,
        transactions=transactions,
        rosters=rosters,
        state=IdState(pairs.agg(F.max("number")).first()[0] or 0, customer_mention_rows(txn_records).count(), sales_rows(txn_records).count()),
    )
