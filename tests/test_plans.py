"""Physical plans stay scalable: no Python UDFs, no cartesian products, pruned scans."""

import re

import pytest

from salesward import jobs
from salesward.sources.feed import list_feed_files, parse_documents, read_feed_table

FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython")
JOBS = [
    "staged_transactions", "build_products_dim", "build_customers_dim", "load_star_schema", "orphan_sales",
    "build_product_facts", "build_rep_facts", "rep_sales_by_year", "top_reps_by_year", "series_rep_ranking",
    "file_load_audit", "repeated_txn_elements", "ingest_feed_folder", "append_feed_sales", "txn_id_reuse",
]


def executed_plan(df) -> str:
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", JOBS)
def test_no_unscalable_operators(spark, small, name):
    plan = executed_plan(getattr(jobs, name)(spark, small))
    assert not [op for op in FORBIDDEN if op in plan]


def test_single_partition_exchanges_only_carry_offsets(spark, small):
    df = jobs.build_customers_dim(spark, small)
    plan = df._jdf.queryExecution().executedPlan().toString()
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString()
    for block in plan.split("Exchange SinglePartition")[1:]:
        # the exchange feeds a window over per-partition totals only
        assert "_sum_total" in block.split("Exchange")[0]


def test_facts_read_only_what_they_use(spark, small):
    df = jobs.build_rep_facts(spark, small)
    df.collect()
    formatted = df._jdf.queryExecution().executedPlan().toString()
    schemas = re.findall(r"ReadSchema: (struct<.*?>)[,\]\n ]", formatted)
    txn = [s for s in schemas if "sale" in s]
    assert txn and all("customer" not in s and "product" not in s for s in txn)


def test_top_reps_limits_each_task(spark, small):
    assert "WindowGroupLimit" in executed_plan(jobs.top_reps_by_year(spark, small))


def test_feed_files_are_parsed_once(spark, small):
    listed = list_feed_files(read_feed_table(spark, small))
    parsed = parse_documents(listed)._jdf.queryExecution().optimizedPlan().toString()
    assert parsed.count("from_xml") + parsed.count("xmltostructs") == 1
    assert "Xml" not in executed_plan(jobs.ingest_feed_folder(spark, small))


def test_sales_are_shuffled_once_for_the_product_facts(spark, small):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = jobs.product_name_facts_of(spark, small)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    # From the join down: one exchange on the side of the sales, those of the reps on the other.
    sales, reps = re.split(r"\n\s*\+- Sort \[rep_id#\d+L ASC NULLS FIRST, part", plan[plan.index("SortMergeJoin"):])
    assert sales.count("Exchange") == 1 and "part#" in sales.split("Exchange")[1].splitlines()[0]
