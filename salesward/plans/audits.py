"""Audits of the records and the warehouse: what the load keeps, merges or loses.

Every audit is an aggregation or a semi/anti join over the staged records,
the star tables or the facts; large groups are reduced map-side before they
are exchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesward.functions import parse_sale_date, rep_name, sale_year
from salesward.sinks.publish import written
from salesward.sources.records import SALES_MARKER


def orphan_sales(located_sales: DataFrame, reps: DataFrame) -> DataFrame:
    """Sales lacking a rep, product or customer; they stay in sales but leave some facts.

    Unknown rep numbers are found among the distinct ones.  They are few, so
    the join that marks their sales broadcasts them and moves no sale.
    """
    numbers = located_sales.where(F.col("rep_id").isNotNull()).select("rep_id").distinct()
    unknown = numbers.join(reps, "rep_id", "left_anti").withColumn("_unknown", F.lit(True))
    flagged = located_sales.join(unknown, "rep_id", "left").select(
        "sale_id",
        "src_file",
        "src_pos",
        (F.col("rep_id").isNull() | F.col("_unknown").isNotNull()).alias("missing_rep"),
        F.col("product_id").isNull().alias("missing_product"),
        F.col("customer_id").isNull().alias("missing_customer"),
    )
    return flagged.where(F.col("missing_rep") | F.col("missing_product") | F.col("missing_customer"))


def invalid_sale_dates(txn_records: DataFrame) -> DataFrame:
    """Sales elements whose date is missing or unreadable (year 0, quarter Unknown).

    One pass over the records: the delivered text and its parse sit side
    by side, so no join back to the raw rows is needed.
    """
    rows = txn_records.where(F.col("src_file").contains(SALES_MARKER))
    return rows.where(parse_sale_date("sale.date").isNull()).select(
        "src_file", "src_pos", F.col("sale.date").alias("raw_date")
    )


def reconcile_fact_totals(sales: DataFrame, product_facts: DataFrame, rep_facts: DataFrame) -> DataFrame:
    """Amounts per year in sales and in both facts; the gaps are orphan sales."""
    by_year = sales.groupBy(sale_year("sale_date").alias("sale_year")).agg(F.sum("total_amount").alias("s"))
    pf = product_facts.groupBy("sale_year").agg(F.sum("total_amount_sold").alias("p"))
    rf = rep_facts.groupBy("sale_year").agg(F.sum("total_amount_sold").alias("r"))
    zero = F.lit(0).cast("decimal(38,2)")
    return by_year.join(pf, "sale_year", "left").join(rf, "sale_year", "left").select(
        F.col("sale_year").cast("int").alias("sale_year"),
        F.coalesce(F.col("s").cast("decimal(38,2)"), zero).alias("sales_total"),
        F.coalesce(F.col("p").cast("decimal(38,2)"), zero).alias("product_facts_total"),
        F.coalesce(F.col("r").cast("decimal(38,2)"), zero).alias("rep_facts_total"),
    )


def sales_by_currency(staged: DataFrame) -> DataFrame:
    """Sales count and amount per delivered currency text; never converted."""
    rows = staged.where(F.col("src_file").contains(SALES_MARKER))
    return rows.groupBy("currency").agg(
        F.count(F.lit(1)).alias("sales"),
        F.coalesce(F.sum("total_amount").cast("decimal(38,2)"), F.lit(0).cast("decimal(38,2)")).alias("total_amount"),
    )


def file_load_audit(staged: DataFrame, reps: DataFrame) -> DataFrame:
    """Per transaction file: role, elements, undated elements, unknown reps, amount.

    Rows are first reduced to one per (file, rep number), so the join to
    the reps meets each rep number once per file.
    """
    per_rep = staged.groupBy("src_file", "rep_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.count(F.when(F.col("sale_date").isNull(), 1)).alias("undated"),
        F.sum("total_amount").alias("amount"),
    )
    known = reps.select("rep_id", F.lit(True).alias("_known"))
    tagged = per_rep.join(known, "rep_id", "left")
    out = tagged.groupBy("src_file").agg(
        F.sum("n").alias("elements"),
        F.sum("undated").alias("null_dates"),
        F.sum(F.when(F.col("_known").isNull(), F.col("n")).otherwise(0)).alias("unknown_reps"),
        F.sum("amount").alias("amount"),
    )
    return out.select(
        "src_file",
        F.when(F.col("src_file").contains(SALES_MARKER), "sales").otherwise("dimensions").alias("role"),
        F.col("elements").cast("bigint"),
        F.col("null_dates").cast("bigint"),
        F.col("unknown_reps").cast("bigint"),
        F.coalesce(F.col("amount").cast("decimal(38,2)"), F.lit(0).cast("decimal(38,2)")).alias("amount"),
    )


def shared_rep_names(reps: DataFrame) -> DataFrame:
    """Rep names held by several rep numbers; their sales merge in the rep facts."""
    named = reps.select(rep_name("first_name", "last_name").alias("rep_name"), "rep_id")
    grouped = named.groupBy("rep_name").agg(
        F.count(F.lit(1)).alias("rep_count"), F.array_sort(F.collect_list("rep_id")).alias("rep_ids")
    )
    return grouped.where(F.col("rep_count") > 1)


def reps_without_sales(reps: DataFrame, sales: DataFrame) -> DataFrame:
    """Reps of the roster with no sale at all: absent from every fact and report."""
    selling = sales.where(F.col("rep_id").isNotNull()).select("rep_id").distinct()
    return reps.join(selling, "rep_id", "left_anti")


def txn_id_reuse(staged: DataFrame) -> DataFrame:
    """Transaction ids carried by more than one sale: ids are not keys."""
    rows = staged.where(F.col("src_file").contains(SALES_MARKER) & F.col("txn_id").isNotNull())
    per_file = rows.groupBy("txn_id", "src_file").agg(F.count(F.lit(1)).alias("n"))
    out = per_file.groupBy("txn_id").agg(F.sum("n").cast("bigint").alias("sales"), F.count(F.lit(1)).alias("files"))
    return out.where(F.col("sales") > 1)


def repeated_txn_elements(txn_records: DataFrame) -> DataFrame:
    """Elements that exactly repeat an earlier element of the same file.

    Most elements are unique, and a short hash tells so: only those that share
    one with another element are compared, by the SHA-256 of their whole
    content (NULLs equal).  So no content is shuffled.  The first position per
    (file, content) is a map-side combined aggregation; the join back is an
    equi-join that adaptive execution splits if one group of copies is very large.
    """
    content = ["txn_id", "rep_id", "customer", "country", "sale"]
    short = F.xxhash64("src_file", *content).alias("short")
    several = written(txn_records.groupBy(short).agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("short"))
    text = F.to_json(F.struct(*content), {"ignoreNullFields": "false"})
    rows = txn_records.select("src_file", "src_pos", short, F.unhex(F.sha2(F.encode(text, "UTF-8"), 256)).alias("content"))
    alike = written(rows.join(several, "short", "left_semi").drop("short"))
    firsts = alike.groupBy("src_file", "content").agg(
        F.min("src_pos").alias("first_pos"), F.count(F.lit(1)).alias("copies")
    ).where(F.col("copies") > 1)
    joined = alike.join(firsts, ["src_file", "content"])
    return joined.where(F.col("src_pos") > F.col("first_pos")).select("src_file", "src_pos", "first_pos")


def product_case_collisions(products: DataFrame) -> DataFrame:
    """Product names equal up to letter case and surrounding spaces; kept apart."""
    keyed = products.select(
        F.lower(F.regexp_replace("product_name", r"^\s+|\s+$", "")).alias("name_key"), "product_name"
    )
    grouped = keyed.groupBy("name_key").agg(
        F.count(F.lit(1)).alias("variant_count"), F.array_sort(F.collect_list("product_name")).alias("variants")
    )
    return grouped.where(F.col("variant_count") > 1)


def customer_country_conflicts(customers: DataFrame) -> DataFrame:
    """Customer names found with several countries, which become several customers."""
    grouped = customers.groupBy("customer_name").agg(
        F.count(F.lit(1)).alias("customers"), F.array_sort(F.collect_list("country")).alias("countries")
    )
    return grouped.where(F.col("customers") > 1)
