"""Jobs over all transactions move little of them between tasks."""

import pytest

from salesward import jobs
from salesward.plans import audits, star
from salesward.sinks.publish import Tables

SALE = "struct<date: string, product: string, qty: string, total: struct<value: string, currency: string>>"
RECORDS = f"src_file string, src_pos bigint, txn_id string, rep_id string, customer string, country string, sale {SALE}"


def record(file, pos, txn="1", customer="A", sale=("1/2/2020", "P", "1", ("2.00", "USD"))):
    return file, pos, txn, "7", customer, "X", sale


def test_repeats_differ_in_nothing(spark):
    """The records are made up for the test."""
    bare = (None, None, None, None)
    rows = [
        record("f", 1), record("f", 2), record("f", 5), record("g", 3), record("f", 6, customer=None), record("f", 8, customer=None),
        record("f", 9, customer="null"), record("f", 10, customer="a"), record("f", 11, sale=None), record("f", 12, sale=bare),
        record("f", 13, sale=bare), record("f", 14, txn="1 "),
    ]
    found = audits.repeated_txn_elements(spark.createDataFrame(rows, RECORDS).repartition(4))
    assert {tuple(r) for r in found.collect()} == {("f", 2, 1), ("f", 5, 1), ("f", 8, 6), ("f", 13, 12)}
    exchanged = [line for line in found._jdf.queryExecution().executedPlan().toString().splitlines() if "Exchange" in line]
    assert exchanged and not any("customer" in line or "sale" in line for line in exchanged)


def test_sales_move_once_in_a_load(spark):
    """Numbering leaves the sales where they are read; only the look-up of customers may move them."""
    rows = [record("pharmaSalesTxn-1", p, customer=f"C{p % 7}") for p in range(1, 60)] + [record("txnOther", 1, customer="B")]
    txns = spark.createDataFrame(rows, RECORDS)
    reps = spark.createDataFrame([], "src_file string, src_pos bigint, rid string, first_name string, sur_name string, territory string, commission string")
    schema = star.plan_star_schema(reps, txns)
    assert "Window" not in schema.sales._jdf.queryExecution().optimizedPlan().toString()
    assert [r.sale_id for r in schema.sales.orderBy("sale_id").collect()] == list(range(1, 60))
    assert {(r.customer_name, r.customer_id) for r in schema.customers.collect()} == {(f"C{p % 7}", p) for p in range(1, 8)} | {("B", 60)}
    assert (schema.state.product_number, schema.state.customer_number, schema.state.sale_id) == (2, 60, 59)


def test_sales_find_their_customers_without_texts(spark):
    """The records are made up for the test."""
    rows = [record("pharmaSalesTxn-1", p, customer=None if p % 5 == 0 else f"C{p % 7}") for p in range(1, 40)]
    staged = star.stage_transactions(spark.createDataFrame(rows, RECORDS))
    products = spark.createDataFrame([(1, "P")], "product_id bigint, product_name string")
    customers = spark.createDataFrame([(p, f"C{p}", "X") for p in range(7)], "customer_id bigint, customer_name string, country string")
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        sales = star.located_sales(staged, products, customers)
        plan = sales._jdf.queryExecution().executedPlan().toString()
        found = {(r.src_pos, r.sale_id, r.customer_id) for r in sales.collect()}
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert found == {(p, p, None if p % 5 == 0 else p % 7) for p in range(1, 40)}
    exchanged = [line for line in plan.splitlines() if "Exchange" in line]
    assert exchanged and not any("customer_name" in line or "country" in line for line in exchanged)


@pytest.mark.parametrize(("limit", "moved"), [(7, False), (6, True)])
def test_sales_stay_where_they_are_while_customers_fit(spark, monkeypatch, limit, moved):
    """The records are made up for the test."""
    monkeypatch.setattr(star, "BROADCAST_CUSTOMERS", limit)
    rows = [record("pharmaSalesTxn-1", p, customer=None if p % 5 == 0 else f"C{p % 8}") for p in range(1, 40)]
    staged = star.stage_transactions(spark.createDataFrame(rows, RECORDS))
    products = spark.createDataFrame([(1, "P")], "product_id bigint, product_name string")
    customers = spark.createDataFrame([(p, f"C{p}", "X") for p in range(7)], "customer_id bigint, customer_name string, country string")
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        sales = star.located_sales(staged, products, customers)
        plan = sales._jdf.queryExecution().executedPlan().toString()
        found = {(r.src_pos, r.customer_id) for r in sales.collect()}
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert found == {(p, None if p % 5 == 0 or p % 8 == 7 else p % 8) for p in range(1, 40)}
    assert ("hashpartitioning(customer_hash" in plan) == moved


def test_stored_ids_in_load_order_take_little_room(spark, tmp_path):
    Tables(spark, str(tmp_path)).start("sales", spark.range(100_000))
    assert sum(file.stat().st_size for file in tmp_path.rglob("*.parquet")) < 100_000
    assert Tables(spark, str(tmp_path)).read("sales").agg({"id": "sum"}).first()[0] == 99_999 * 50_000


def test_products_are_found_once(spark):
    """Numbering reads the names that were found, not the transactions again."""
    pairs = star.numbered_product_pairs(spark.createDataFrame([record("f", 1), record("f", 2), record("g", 1)], RECORDS))
    assert "sale#" not in pairs._jdf.queryExecution().optimizedPlan().toString()
    assert {tuple(r) for r in pairs.collect()} == {("f", "P", 1, 1), ("g", "P", 1, 2)}


def test_sales_behind_facts_are_joined_three_times(spark, small):
    """To customers, to reps with their facts, and to product facts, which hold the product names."""
    plan = jobs.query_warehouse_in_sql(spark, small)._jdf.queryExecution().optimizedPlan().toString()
    assert sum("Join " in line for line in plan.splitlines()) == 4
