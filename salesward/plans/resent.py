"""Find sales files that were delivered twice and take them out of the warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesward.plans import history
from salesward.plans.facts import territory_facts
from salesward.plans.history import PRODUCT_FACT_KEY
from salesward.plans.refresh import APPEND_TABLES, STAR_TABLES, refresh_fact_tables
from salesward.sinks.publish import Warehouse, written
from salesward.sources.records import SALES_MARKER


def resent_files(txn_records: DataFrame, feed_files: DataFrame) -> DataFrame:
    """(file, kept): sales files with the content of another one, and the first of those, which stays.

    Record files are equal if they hold equal elements at equal positions, feed
    files if their bodies are.  Each element gets two 64-bit hashes; a file's
    sums of them don't depend on order and are combined before the shuffle.
    """
    element = F.to_json(F.struct("src_pos", *[c for c in txn_records.columns if c not in ("src_file", "src_pos")]), {"ignoreNullFields": "false"})
    hashes = [F.sum(F.xxhash64(element, F.lit(seed)).cast("decimal(38,0)")).cast("string") for seed in (1, 2)]
    loaded = txn_records.where(F.col("src_file").contains(SALES_MARKER)).groupBy(F.col("src_file").alias("file")).agg(
        F.concat_ws(" ", F.lit("records"), F.count(F.lit(1)), *hashes).alias("content"))
    delivered = feed_files.where(F.col("path").contains(SALES_MARKER)).select(
        F.col("path").alias("file"), F.sha2(F.encode("body", "UTF-8"), 256).alias("content"))
    files = written(loaded.unionByName(delivered))
    several = files.groupBy("content").agg(F.min("file").alias("kept"), F.count(F.lit(1)).alias("n")).where("n > 1")
    return files.join(several, "content").where("file <> kept").select("file", "kept")


def withdraw_files(warehouse: Warehouse, withdrawn: DataFrame) -> DataFrame:
    """Take all sales of ``withdrawn`` (file, kept) out of the published sales, and restate the facts.

    The star tables are written anew without these sales and published
    together, with the list as ``withdrawn_files``; all other ids stay.
    Returns the product facts that lost a sale, before and after; a fact
    without sales is gone, and null.
    """
    spark, old, new = warehouse.spark, warehouse.published("sales"), warehouse.new_tables()
    withdrawn = new.create("withdrawn_files", withdrawn)
    files = withdrawn.select(F.col("file").alias("_file"))
    facts_before = warehouse.table("product_facts")
    for name in STAR_TABLES + APPEND_TABLES:
        rows = spark.read.parquet(old.path(name))
        new.create(name, rows.join(files, "_file", "left_anti").select(rows.columns) if name == "sales" else rows, ["batch"])
    warehouse.publish(new, [*STAR_TABLES, *APPEND_TABLES, "withdrawn_files"])
    refresh_fact_tables(warehouse)

    reps = history.newest_reps(warehouse.table("reps"), warehouse.table("rep_updates"))
    lost = territory_facts(old.read("sales").join(files, "_file", "left_semi"), reps, "product_id")
    lost = lost.join(warehouse.table("products"), "product_id")
    figure = F.struct(F.col("total_amount_sold").cast("decimal(38,2)").alias("amount"), F.col("total_units_sold_per_region").alias("units"))
    sides = None
    for side, facts in (("lost", lost), ("old", facts_before), ("new", warehouse.table("product_facts"))):
        rows = facts.select(*PRODUCT_FACT_KEY, F.lit(side).alias("side"), figure.alias("figure"))
        sides = rows if sides is None else sides.unionByName(rows)
    # One fact per side and group, so max only picks it.
    picked = [F.max(F.when(F.col("side") == side, F.col("figure"))).alias(side) for side in ("lost", "old", "new")]
    return sides.groupBy(*PRODUCT_FACT_KEY).agg(*picked).where(F.col("lost").isNotNull()).select(
        *PRODUCT_FACT_KEY, F.col("old.amount").alias("old_amount"), F.col("new.amount").alias("new_amount"),
        F.col("old.units").alias("old_units"), F.col("new.units").alias("new_units"),
    )
