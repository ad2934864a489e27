"""Read a folder of roster or transaction XML files into record tables.

The result has the shape of ``rep_records`` / ``txn_records``: one row per
<rep> or <txn> element, every value the delivered text, located by
(src_file, src_pos).  Only '*.xml' files directly in the folder are read.
Leaves are read as arrays so that the first of repeated tags wins, text is
never trimmed, and a file that is not well-formed fails the read
(FAILFAST): a permissive read would silently drop records next to the
fault.  XML files are not splittable, so each file is read by one task and
its elements arrive in document order; ``src_pos`` numbers them within the
file from that order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salesward.schemas import REP_ELEMENT, TXN_ELEMENT

XML_READ_OPTIONS = {
    "mode": "FAILFAST",
    "ignoreSurroundingSpaces": "false",
    "pathGlobFilter": "*.xml",
    "recursiveFileLookup": "false",
}


def _read(spark: SparkSession, folder: str, row_tag: str, schema) -> DataFrame:
    reader = spark.read.format("xml").option("rowTag", row_tag).schema(schema)
    for key, value in XML_READ_OPTIONS.items():
        reader = reader.option(key, value)
    df = reader.load(folder)
    # The scan keeps each file's elements together and in order: the id
    # taken right on the scan follows document order within a file.
    df = df.withColumn("src_file", F.col("_metadata.file_name")).withColumn("_scan_order", F.monotonically_increasing_id())
    w = Window.partitionBy("src_file").orderBy("_scan_order")
    return df.withColumn("src_pos", F.row_number().over(w).cast("bigint")).drop("_scan_order")


def _first(arr) -> F.Column:
    return F.get(arr, 0)


def _first_in(structs: str, field: str) -> F.Column:
    lists = F.transform(F.col(structs), lambda s: F.coalesce(s[field], F.array().cast("array<string>")))
    return F.get(F.flatten(lists), 0)


def read_rep_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Roster elements of every '*.xml' file in ``folder`` as rep records."""
    df = _read(spark, folder, "rep", REP_ELEMENT)
    return df.select(
        "src_file", "src_pos",
        F.col("_rID").alias("rid"),
        _first_in("name", "first").alias("first_name"),
        _first_in("name", "sur").alias("sur_name"),
        _first(F.col("territory")).alias("territory"),
        _first(F.col("commission")).alias("commission"),
    )


def read_txn_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Transaction elements of every '*.xml' file in ``folder`` as txn records."""
    df = _read(spark, folder, "txn", TXN_ELEMENT)
    totals = F.flatten(F.transform(F.col("sale"), lambda s: F.coalesce(
        s["total"], F.array().cast("array<struct<_VALUE:string,_currency:string>>"))))
    first_total = F.get(totals, 0)
    return df.select(
        "src_file", "src_pos",
        F.col("_txnID").alias("txn_id"),
        F.col("_repID").alias("rep_id"),
        _first(F.col("customer")).alias("customer"),
        _first(F.col("country")).alias("country"),
        F.struct(
            _first_in("sale", "date").alias("date"),
            _first_in("sale", "product").alias("product"),
            _first_in("sale", "qty").alias("qty"),
            F.struct(
                # An element with attributes but no text is present: its text is ''.
                F.when(F.size(totals) > 0, F.coalesce(first_total["_VALUE"], F.lit(""))).alias("value"),
                first_total["_currency"].alias("currency"),
            ).alias("total"),
        ).alias("sale"),
    )
