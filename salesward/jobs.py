"""Named warehouse jobs over a folder of record tables.

Each job takes a SparkSession and the folder that holds the record tables
(``rep_records``, ``txn_records`` and ``feed_files`` as Parquet) and returns
the job's result as a lazy DataFrame.  Jobs that must not publish a broken
load (the star schema) check their inputs first and raise ``LoadRejected``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesward.operators.quality import Check, LoadRejected, assert_loadable
from salesward.plans import audits, facts, feed, history, outlook, refresh, reports, resent, star
from salesward.plans.append import append_feed
from salesward.session import checkpoint_dir
from salesward.sinks.publish import Warehouse, new_version, written
from salesward.sources.feed import read_all_deliveries, read_feed_table
from salesward.sources.records import read_rep_records, read_txn_records, stage_transactions
from salesward.streaming.ingest import ingested_sales, latest_facts, start_feed_stream


# ---------------------------------------------------------------- shared plans

def star_schema(spark: SparkSession, folder: str) -> star.StarSchema:
    return star.plan_star_schema(read_rep_records(spark, folder), read_txn_records(spark, folder))


def product_facts_of(spark: SparkSession, folder: str) -> DataFrame:
    """Product facts of the star schema the records load into."""
    txn = read_txn_records(spark, folder)
    products = star.products_from_pairs(star.numbered_product_pairs(txn))
    reps = star.build_reps(star.roster_listings(read_rep_records(spark, folder)))
    return facts.product_facts_from_names(star.sales_rows(stage_transactions(txn)), products, reps)


def product_name_facts_of(spark: SparkSession, folder: str) -> DataFrame:
    """Product facts by name, for reports that show no product id."""
    reps = star.build_reps(star.roster_listings(read_rep_records(spark, folder)))
    return facts.product_name_facts(star.sales_rows(stage_transactions(read_txn_records(spark, folder))), reps)


def rep_facts_of(spark: SparkSession, folder: str) -> DataFrame:
    """Rep facts of the star schema the records load into (no product or customer ids needed)."""
    reps = star.build_reps(star.roster_listings(read_rep_records(spark, folder)))
    return facts.build_rep_facts(star.sales_rows(stage_transactions(read_txn_records(spark, folder))), reps)


def feed_batch(spark: SparkSession, folder: str) -> feed.FeedBatch:
    return feed.screen_feed(read_feed_table(spark, folder))


# ---------------------------------------------------------------- staging and dimensions

def staged_transactions(spark: SparkSession, folder: str) -> DataFrame:
    return stage_transactions(read_txn_records(spark, folder))


def build_reps_dim(spark: SparkSession, folder: str) -> DataFrame:
    rosters = star.roster_listings(read_rep_records(spark, folder))
    assert_loadable([
        Check("invalid roster rows", star.invalid_roster_rows(rosters)),
        Check("rep key violations", star.rep_key_violations(rosters)),
    ])
    return star.build_reps(rosters)


def build_products_dim(spark: SparkSession, folder: str) -> DataFrame:
    return star.products_from_pairs(star.numbered_product_pairs(read_txn_records(spark, folder)))


def build_customers_dim(spark: SparkSession, folder: str) -> DataFrame:
    return star.customers_from_mentions(star.numbered_customer_mentions(read_txn_records(spark, folder)))


def duplicate_product_rows(spark: SparkSession, folder: str) -> DataFrame:
    return star.duplicate_products_from_pairs(written(star.numbered_product_pairs(read_txn_records(spark, folder))))


def duplicate_customer_rows(spark: SparkSession, folder: str) -> DataFrame:
    return star.duplicate_customers_from_mentions(written(star.numbered_customer_mentions(read_txn_records(spark, folder))))


def load_star_schema(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the star tables and return the published sales."""
    warehouse = _warehouse(spark)
    refresh.load_star_schema(warehouse, read_rep_records(spark, folder), read_txn_records(spark, folder))
    return warehouse.table("sales")


def rep_key_violations(spark: SparkSession, folder: str) -> DataFrame:
    return star.rep_key_violations(star.roster_listings(read_rep_records(spark, folder)))


def superseded_rep_listings(spark: SparkSession, folder: str) -> DataFrame:
    return star.superseded_listings(star.roster_listings(read_rep_records(spark, folder)))


# ---------------------------------------------------------------- facts and reports

def build_product_facts(spark: SparkSession, folder: str) -> DataFrame:
    return product_facts_of(spark, folder)


def build_rep_facts(spark: SparkSession, folder: str) -> DataFrame:
    return rep_facts_of(spark, folder)


def rep_sales_by_year(spark: SparkSession, folder: str) -> DataFrame:
    return reports.rep_sales_by_year(rep_facts_of(spark, folder))


def product_sales_by_quarter(spark: SparkSession, folder: str) -> DataFrame:
    return reports.product_sales_by_quarter(product_name_facts_of(spark, folder))


def product_units_by_territory(spark: SparkSession, folder: str) -> DataFrame:
    return reports.product_units_by_territory(product_name_facts_of(spark, folder))


def rep_average_by_year(spark: SparkSession, folder: str) -> DataFrame:
    return reports.rep_average_by_year(rep_facts_of(spark, folder))


def top_reps_by_year(spark: SparkSession, folder: str) -> DataFrame:
    return reports.top_reps_by_year(rep_facts_of(spark, folder))


def report_years(spark: SparkSession, folder: str) -> DataFrame:
    return reports.report_years(rep_facts_of(spark, folder))


def rep_ranking_for_year(spark: SparkSession, folder: str, year: int = reports.DEFAULT_RANKING_YEAR) -> DataFrame:
    return reports.rep_ranking_for_year(rep_facts_of(spark, folder), year)


def series_rep_ranking(spark: SparkSession, folder: str) -> DataFrame:
    return reports.series_rep_ranking(rep_facts_of(spark, folder))


def series_product_quarter(spark: SparkSession, folder: str) -> DataFrame:
    return reports.series_product_quarter(product_name_facts_of(spark, folder))


def series_product_territory(spark: SparkSession, folder: str) -> DataFrame:
    return reports.series_product_territory(product_name_facts_of(spark, folder))


def series_rep_average(spark: SparkSession, folder: str) -> DataFrame:
    return reports.series_rep_average(rep_facts_of(spark, folder))


def run_reports(spark: SparkSession, folder: str) -> DataFrame:
    """The four sales reports in one table; the facts are built once, written and read back."""
    return reports.report_table(written(product_name_facts_of(spark, folder)), written(rep_facts_of(spark, folder)))


def customer_retention(spark: SparkSession, folder: str) -> DataFrame:
    return reports.customer_retention(star.sales_rows(stage_transactions(read_txn_records(spark, folder))))


def forecast_product_demand(spark: SparkSession, folder: str) -> DataFrame:
    return outlook.forecast_product_demand(product_name_facts_of(spark, folder))


def products_bought_together(spark: SparkSession, folder: str) -> DataFrame:
    return outlook.products_bought_together(star.sales_rows(stage_transactions(read_txn_records(spark, folder))))


# ---------------------------------------------------------------- rep history

def _history_inputs(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame, DataFrame, DataFrame]:
    """Loaded reps, accepted roster rows, loaded sales and accepted feed sales."""
    batch = feed.screen_feed(read_all_deliveries(spark, folder))
    return (
        star.build_reps(star.roster_listings(read_rep_records(spark, folder))),
        feed.accepted_rosters(batch),
        star.sales_rows(stage_transactions(read_txn_records(spark, folder))),
        feed.ingest_feed_folder(batch),
    )


def build_rep_history(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the rep history table and read it back."""
    reps, rosters, _, _ = _history_inputs(spark, folder)
    warehouse = _warehouse(spark)
    tables = warehouse.new_tables()
    tables.create("rep_history", history.build_rep_history(reps, rosters))
    warehouse.publish(tables, ["rep_history"])
    return warehouse.table("rep_history")


def rep_territory_changes(spark: SparkSession, folder: str) -> DataFrame:
    return history.rep_territory_changes(*_history_inputs(spark, folder))


def _history_and_sales(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame, str]:
    """The rep history, loaded and accepted feed sales, and the time zone that timestamps are shown in."""
    reps, rosters, sales, feed_sales = _history_inputs(spark, folder)
    columns = ["rep_id", "sale_date", "total_amount"]
    both = sales.select(columns).unionByName(feed_sales.select(columns))
    return history.build_rep_history(reps, rosters), both, spark.conf.get("spark.sql.session.timeZone")


def territory_sales_as_sold(spark: SparkSession, folder: str) -> DataFrame:
    return history.territory_sales_as_sold(*_history_and_sales(spark, folder))


def rep_commissions(spark: SparkSession, folder: str) -> DataFrame:
    return history.rep_commissions(*_history_and_sales(spark, folder))


def fact_restatements(spark: SparkSession, folder: str) -> DataFrame:
    return history.fact_restatements(*_history_inputs(spark, folder))


# ---------------------------------------------------------------- audits

def orphan_sales(spark: SparkSession, folder: str) -> DataFrame:
    schema = star_schema(spark, folder)
    return audits.orphan_sales(schema.located_sales, schema.reps)


def invalid_sale_dates(spark: SparkSession, folder: str) -> DataFrame:
    return audits.invalid_sale_dates(read_txn_records(spark, folder))


def reconcile_fact_totals(spark: SparkSession, folder: str) -> DataFrame:
    sales = star.sales_rows(stage_transactions(read_txn_records(spark, folder)))
    return audits.reconcile_fact_totals(sales, product_name_facts_of(spark, folder), rep_facts_of(spark, folder))


def sales_by_currency(spark: SparkSession, folder: str) -> DataFrame:
    return audits.sales_by_currency(stage_transactions(read_txn_records(spark, folder)))


def file_load_audit(spark: SparkSession, folder: str) -> DataFrame:
    reps = star.build_reps(star.roster_listings(read_rep_records(spark, folder)))
    return audits.file_load_audit(stage_transactions(read_txn_records(spark, folder)), reps)


def shared_rep_names(spark: SparkSession, folder: str) -> DataFrame:
    return audits.shared_rep_names(star.build_reps(star.roster_listings(read_rep_records(spark, folder))))


def reps_without_sales(spark: SparkSession, folder: str) -> DataFrame:
    reps = star.build_reps(star.roster_listings(read_rep_records(spark, folder)))
    return audits.reps_without_sales(reps, star.sales_rows(stage_transactions(read_txn_records(spark, folder))))


def txn_id_reuse(spark: SparkSession, folder: str) -> DataFrame:
    return audits.txn_id_reuse(stage_transactions(read_txn_records(spark, folder)))


def repeated_txn_elements(spark: SparkSession, folder: str) -> DataFrame:
    return audits.repeated_txn_elements(read_txn_records(spark, folder))


def product_case_collisions(spark: SparkSession, folder: str) -> DataFrame:
    return audits.product_case_collisions(build_products_dim(spark, folder))


def customer_country_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    return audits.customer_country_conflicts(build_customers_dim(spark, folder))


# ---------------------------------------------------------------- feed folder

def feed_file_listing(spark: SparkSession, folder: str) -> DataFrame:
    return feed.feed_file_listing(read_feed_table(spark, folder))


def route_feed_files(spark: SparkSession, folder: str) -> DataFrame:
    return feed.route_feed_files(read_feed_table(spark, folder))


def parse_feed_transactions(spark: SparkSession, folder: str) -> DataFrame:
    return feed.parse_feed_transactions(feed_batch(spark, folder))


def parse_feed_rosters(spark: SparkSession, folder: str) -> DataFrame:
    return feed.parse_feed_rosters(feed_batch(spark, folder))


def malformed_feed_files(spark: SparkSession, folder: str) -> DataFrame:
    return feed_batch(spark, folder).malformed.select("path", "received_at")


def invalid_feed_records(spark: SparkSession, folder: str) -> DataFrame:
    return feed_batch(spark, folder).invalid_records


def duplicate_feed_files(spark: SparkSession, folder: str) -> DataFrame:
    return feed.duplicate_feed_files(read_feed_table(spark, folder))


def ingest_feed_folder(spark: SparkSession, folder: str) -> DataFrame:
    return feed.ingest_feed_folder(feed_batch(spark, folder))


def late_feed_sales(spark: SparkSession, folder: str) -> DataFrame:
    tz = spark.conf.get("spark.sql.session.timeZone")
    return feed.late_feed_sales(feed.ingest_feed_folder(feed_batch(spark, folder)), tz)


def append_feed_sales(spark: SparkSession, folder: str) -> DataFrame:
    """The sales that appending the feed files adds to the star schema."""
    schema, batch = star_schema(spark, folder), feed_batch(spark, folder)
    return append_feed(schema.products, schema.customers, schema.state, feed.accepted_transactions(batch)).sales.drop("_file")


# ---------------------------------------------------------------- streaming

def _run_feed_stream(spark: SparkSession, folder: str) -> str:
    """Run the feed stream over ``feed_files.parquet`` of ``folder`` to completion.

    The source is a pattern, so that the table may be one file or a folder of
    part files.  Progress and outputs live in a fresh run folder under the session's
    checkpoint folder; returns the output root.
    """
    run = f"{checkpoint_dir(spark)}/feed-stream-{new_version()}"
    reps = star.build_reps(star.roster_listings(read_rep_records(spark, folder)))
    query = start_feed_stream(spark, f"{folder.rstrip('/')}/feed_files.parque[t]", f"{run}/out", f"{run}/checkpoint", reps)
    query.awaitTermination()
    return f"{run}/out"


def stream_ingest_feed(spark: SparkSession, folder: str) -> DataFrame:
    return ingested_sales(spark, _run_feed_stream(spark, folder))


def incremental_product_facts(spark: SparkSession, folder: str) -> DataFrame:
    facts_df = latest_facts(spark, _run_feed_stream(spark, folder), "product_facts")
    return facts_df.select("product_name", "sale_year", "quarter", "territory", "total_amount_sold", "total_units")


def incremental_rep_facts(spark: SparkSession, folder: str) -> DataFrame:
    facts_df = latest_facts(spark, _run_feed_stream(spark, folder), "rep_facts")
    return facts_df.select(
        "rep_name", "sale_year", "quarter", "total_amount_sold", "sales",
        (F.col("total_amount_sold").cast("double") / F.col("sales")).alias("average_amount_sold"),
    )


# ---------------------------------------------------------------- publishing pipelines

def _warehouse(spark: SparkSession) -> Warehouse:
    """Views in the current schema over tables in the session's shared work folder."""
    return Warehouse(spark, f"{checkpoint_dir(spark)}/warehouse")


def refresh_fact_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the star schema and both facts.

    One row per step and per published table; a rejected load is reported
    as such and the facts are not rebuilt.
    """
    warehouse = _warehouse(spark)
    try:
        published = refresh.load_star_schema(warehouse, read_rep_records(spark, folder), read_txn_records(spark, folder))
    except LoadRejected as rejected:
        return spark.createDataFrame(
            [("load star schema", "rejected", rejected.summary), ("rebuild facts", "skipped", "no star schema was published")],
            "step string, status string, detail string",
        )
    return _step_report(warehouse, published + refresh.refresh_fact_tables(warehouse), [
        ("load star schema", "published", "products, reps, customers, sales"),
        ("rebuild facts", "published", "product_facts, rep_facts")])


def _step_report(warehouse: Warehouse, published: list[str], steps: list[tuple[str, str, str]]) -> DataFrame:
    done = warehouse.spark.createDataFrame(steps, "step string, status string, detail string")
    sizes = refresh.published_sizes(warehouse, published).select(
        F.concat(F.lit("table "), "table").alias("step"), F.lit("current").alias("status"),
        F.concat(F.col("rows").cast("string"), F.lit(" row(s)")).alias("detail"))
    return done.unionByName(sizes)


def warehouse_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Run the whole refresh; one row per step and per published table."""
    warehouse = _warehouse(spark)
    result = refresh.warehouse_refresh(warehouse, read_rep_records(spark, folder), read_txn_records(spark, folder),
                                       read_feed_table(spark, folder))
    return _step_report(warehouse, result.published, result.steps)


def withdraw_resent_files(spark: SparkSession, folder: str) -> DataFrame:
    """Refresh the warehouse with all deliveries, take out sales files that came twice, and list the product facts that shrink."""
    warehouse, txns, deliveries = _warehouse(spark), read_txn_records(spark, folder), read_all_deliveries(spark, folder)
    batch = feed.screen_feed(deliveries)
    refresh.load_star_schema(warehouse, read_rep_records(spark, folder), txns)
    refresh.append_feed_files(warehouse.published("sales"), batch, "feed")
    refresh.refresh_fact_tables(warehouse)
    return resent.withdraw_files(warehouse, resent.resent_files(txns, deliveries.join(batch.accepted.select("path"), "path", "left_semi")))


#: Each sale that counts in a product fact, with its part of that fact and of its rep's.  Customers are the largest
#: table beside the sales: they are looked up first, while the sales carry no names.  Reps bring their facts along.
SALES_BEHIND_FACTS = """
SELECT s.sale_id, pf.product_name, s.customer_name, r.rep_name, s.total_amount,
       CAST(s.total_amount AS DOUBLE) / nullif(CAST(pf.total_amount_sold AS DOUBLE), 0) AS product_share,
       CAST(s.total_amount AS DOUBLE) / nullif(CAST(r.total_amount_sold AS DOUBLE), 0) AS rep_share
FROM (SELECT sale_id, product_id, rep_id, total_amount, customer_name,
             coalesce(year(sale_date), 0) AS sale_year, coalesce(concat('Q', quarter(sale_date)), 'Unknown') AS quarter
      FROM sales LEFT JOIN customers USING (customer_id)) s
JOIN (SELECT rep_id, territory, rep_name, sale_year, quarter, total_amount_sold
      FROM reps JOIN rep_facts ON concat_ws(' ', first_name, last_name) = rep_name) r
     ON s.rep_id = r.rep_id AND s.sale_year = r.sale_year AND s.quarter = r.quarter
JOIN product_facts pf ON s.product_id = pf.product_id AND s.sale_year = pf.sale_year AND s.quarter = pf.quarter
     AND r.territory <=> pf.territory
"""


def query_warehouse_in_sql(spark: SparkSession, folder: str, query: str = SALES_BEHIND_FACTS) -> DataFrame:
    """Publish the star schema and both facts, and answer an SQL query over these six tables."""
    warehouse = _warehouse(spark)
    refresh.load_star_schema(warehouse, read_rep_records(spark, folder), read_txn_records(spark, folder))
    refresh.refresh_fact_tables(warehouse)
    return spark.sql(query)


def feed_quarantine_report(spark: SparkSession, folder: str) -> DataFrame:
    """Picked feed files that were quarantined, with the reason for each."""
    return feed_batch(spark, folder).rejected
