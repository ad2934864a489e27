"""All-or-nothing publication, identical reruns and appends applied once."""

import pytest

from salesward import jobs
from salesward.operators.quality import LoadRejected
from salesward.plans import facts, refresh
from salesward.sinks.publish import Warehouse
from salesward.sources.feed import read_all_deliveries, read_feed_table
from salesward.sources.records import read_rep_records, read_txn_records


def names(spark, scratch, schema):
    """A warehouse whose views have a schema of their own."""
    spark.sql(f"CREATE SCHEMA IF NOT EXISTS {schema} LOCATION '{scratch}/{schema}'")
    return Warehouse(spark, scratch, schema)


def publish(wh, **tables):
    written = wh.new_tables()
    for name, df in tables.items():
        written.create(name, df)
    wh.publish(written, list(tables))


def test_views_move_only_when_told(spark, scratch):
    wh = names(spark, scratch, "moved")
    publish(wh, t=spark.range(3))
    later = wh.new_tables()
    later.create("t", spark.range(10))
    assert wh.table("t").count() == 3
    wh.publish(later, ["t"])
    assert wh.table("t").count() == spark.sql("SELECT * FROM moved.t").count() == 10
    with pytest.raises(Exception):
        wh.publish(later, ["t", "absent"])
    assert wh.table("t").count() == 10 and not wh.has_table("absent")


def test_a_batch_written_again_replaces_itself(spark, scratch):
    wh = names(spark, scratch, "batches")
    tables = wh.new_tables()
    tables.start("t", spark.range(3))
    wh.publish(tables, ["t"])
    for batch in ("a", "b", "a"):
        wh.published("t").put("t", spark.range(10, 15), batch)
    assert wh.table("t").columns == ["id"]
    assert wh.table("t").count() == 13 and tables.read("t", but="a").count() == 8


def test_empty_tables_keep_their_columns(spark, scratch):
    wh = names(spark, scratch, "nothing")
    tables = wh.new_tables()
    tables.create("t", spark.range(0).selectExpr("id", "id AS year"), ["year"])
    wh.publish(tables, ["t"])
    assert wh.table("t").columns == ["id", "year"] and wh.table("t").isEmpty()


def test_sql_over_all_six_tables(spark, small):
    shares = jobs.query_warehouse_in_sql(spark, small)
    total = spark.sql("""
        SELECT round(sum(share)) AS facts, count(*) AS groups, min(share) AS least, max(share) AS most FROM (
            SELECT sum(CAST(s.total_amount AS DOUBLE) / CAST(f.total_amount_sold AS DOUBLE)) AS share
            FROM sales s JOIN products p USING (product_id) JOIN reps r USING (rep_id)
            LEFT JOIN customers c ON s.customer_id = c.customer_id
            JOIN product_facts f ON f.product_id = s.product_id AND f.territory <=> r.territory
                AND f.sale_year = coalesce(year(s.sale_date), 0) AND f.quarter = coalesce('Q' || quarter(s.sale_date), 'Unknown')
            WHERE f.total_amount_sold <> 0 AND concat_ws(' ', r.first_name, r.last_name) IN (SELECT rep_name FROM rep_facts)
            GROUP BY f.product_id, f.sale_year, f.quarter, f.territory)""").first()
    assert total.facts == total.groups > 0 and total.least > 0.999999 and total.most < 1.000001
    assert shares.count() == shares.select("sale_id").distinct().count()
    assert jobs.query_warehouse_in_sql(spark, small, "SELECT count(*) AS n FROM customers").first().n == spark.table("customers").count()


def test_refresh_restates_facts_with_feed_sales_and_newest_listings(spark, small, scratch):
    reps, txns, files = read_rep_records(spark, small), read_txn_records(spark, small), read_all_deliveries(spark, small)
    wh = names(spark, scratch, "restated")
    result = refresh.warehouse_refresh(wh, reps, txns, files)
    assert {state for _, state, _ in result.steps} == {"published"}
    assert wh.table("reps").groupBy("rep_id").count().where("count > 1").isEmpty()
    assert not wh.table("rep_updates").isEmpty()

    columns = ["product_name", "sale_year", "quarter", "territory", "total_amount_sold", "total_units_sold_per_region"]
    key = lambda row: tuple(row)[:4]
    facts_now = {key(r): tuple(r)[4:] for r in jobs.product_name_facts_of(spark, small).select(columns).collect()}
    changes = jobs.fact_restatements(spark, small).collect()
    for change in changes:
        assert facts_now.pop(key(change), (None, None)) == (change.old_amount, change.old_units)
        if change.new_amount is not None:
            facts_now[key(change)] = (change.new_amount, change.new_units)
    published = wh.table("product_facts").select(columns).collect()
    assert changes and facts_now == {key(r): tuple(r)[4:] for r in published}


def test_rejected_load_publishes_nothing(spark, data_root, scratch):
    odd = f"{data_root}/odd"
    wh = names(spark, scratch, "kept")
    publish(wh, sales=spark.range(1))
    with pytest.raises(LoadRejected):
        refresh.load_star_schema(wh, read_rep_records(spark, odd), read_txn_records(spark, odd))
    assert wh.table("sales").count() == 1 and not wh.has_table("products")


def test_published_tables_keep_their_declared_layout(spark, small, scratch):
    from salesward.schemas import PUBLISHED

    wh = names(spark, scratch, "layout")
    refresh.load_star_schema(wh, read_rep_records(spark, small), read_txn_records(spark, small))
    refresh.refresh_fact_tables(wh)
    for name, schema in PUBLISHED.items():
        got = wh.table(name).schema
        if name.endswith("facts"):  # the partition column is read back last
            assert sorted(f.name for f in got.fields) == sorted(f.name for f in schema.fields)
            assert {f.name: f.dataType for f in got.fields} == {f.name: f.dataType for f in schema.fields}
        else:
            assert [(f.name, f.dataType) for f in got.fields] == [(f.name, f.dataType) for f in schema.fields]


def test_refresh_reports_a_rejected_load_and_keeps_the_feed_results(spark, data_root, scratch):
    odd = f"{data_root}/odd"
    wh = names(spark, scratch, "rejected")
    result = refresh.warehouse_refresh(wh, read_rep_records(spark, odd), read_txn_records(spark, odd),
                                       read_feed_table(spark, odd))
    status = {step: state for step, state, _ in result.steps}
    assert status["load star schema"] == "rejected"
    assert status["rebuild facts"] == "skipped"
    assert wh.has_table("feed_sales") and not wh.has_table("sales")
