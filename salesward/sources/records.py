"""Roster and transaction records, and their typed staging.

The record tables hold one row per <rep> or <txn> element exactly as
delivered: every value is text, located by (src_file, src_pos).  Staging
types the values with the lenient parsers of ``salesward.functions`` and
keeps the text itself untouched.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesward.functions import (
    parse_commission,
    parse_money,
    parse_quantity,
    parse_sale_date,
    parse_whole_number,
    strip_rep_prefix,
)

# File-name markers that route records (matched case-sensitively on the name).
ROSTER_MARKER = "pharmaReps"
SALES_MARKER = "pharmaSalesTxn"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one Parquet table ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def read_rep_records(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "rep_records")


def read_txn_records(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "txn_records")


def is_roster_file(name: Column | str) -> Column:
    """Roster files feed the reps dimension (matched on the name, case-sensitive)."""
    return (F.col(name) if isinstance(name, str) else name).contains(ROSTER_MARKER)


def is_sales_file(name: Column | str) -> Column:
    """Sales files feed the sales table."""
    return (F.col(name) if isinstance(name, str) else name).contains(SALES_MARKER)


def stage_transactions(txn_records: DataFrame) -> DataFrame:
    """Type every transaction element into one staged row.

    Ids are whole numbers, dates month-first, quantities truncated, amounts
    rounded to cents; anything unreadable is NULL.  Customer, country,
    product and currency stay exactly as delivered.
    """
    return txn_records.select(
        "src_file",
        "src_pos",
        parse_whole_number("txn_id").alias("txn_id"),
        parse_whole_number("rep_id").alias("rep_id"),
        F.col("customer").alias("customer_name"),
        F.col("country"),
        F.col("sale.product").alias("product_name"),
        parse_sale_date("sale.date").alias("sale_date"),
        parse_quantity("sale.qty").alias("quantity"),
        parse_money("sale.total.value").alias("total_amount"),
        F.col("sale.total.currency").alias("currency"),
    )


def stage_rosters(rep_records: DataFrame) -> DataFrame:
    """Type the roster records of files named like roster files.

    rep_id is rID with its first 'r' removed, read as a whole number;
    names and territory are kept as text; commission is read as a number.
    The delivered rID and commission text is kept for validation.
    """
    return rep_records.where(is_roster_file("src_file")).select(
        "src_file",
        "src_pos",
        F.col("rid"),
        parse_whole_number(strip_rep_prefix("rid")).alias("rep_id"),
        F.col("first_name"),
        F.col("sur_name").alias("last_name"),
        F.col("territory"),
        parse_commission("commission").alias("commission"),
        F.col("commission").alias("raw_commission"),
    )
