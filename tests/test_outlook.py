"""Commissions, forecasts and products bought together against plain Python, on made-up and given sales."""

import datetime as dt
from collections import defaultdict
from decimal import Decimal
from itertools import combinations

from salesward import jobs
from salesward.plans.outlook import forecast_product_demand, products_bought_together
from salesward.plans.star import sales_rows
from salesward.sources.records import read_txn_records, stage_transactions

FACTS = "product_name string, sale_year int, quarter string, territory string, total_units_sold_per_region long"


def test_pairs_equal_a_count_over_all_customers(spark, small):
    sales = sales_rows(stage_transactions(read_txn_records(spark, small)))
    baskets = defaultdict(set)
    for r in sales.select("customer_name", "country", "product_name").collect():
        if None not in tuple(r):
            baskets[r.customer_name, r.country].add(r.product_name)
    one, two = defaultdict(int), defaultdict(int)
    for products in baskets.values():
        for product in products:
            one[product] += 1
        for pair in combinations(sorted(products, key=str.encode), 2):
            two[pair] += 1
    found = {(r.product_a, r.product_b): (r.customers_a, r.customers_b, r.customers_both, round(r.lift, 9)) for r in products_bought_together(sales).collect()}
    assert found == {(a, b): (one[a], one[b], n, round(n * len(baskets) / (one[a] * one[b]), 9)) for (a, b), n in two.items()}


def test_forecast_of_made_up_series(spark):
    rows = [("Steady", 2023 + i // 4, f"Q{i % 4 + 1}", t, 5) for i in range(8) for t in ("N", "S")]
    rows += [("Gap", 2023, "Q1", None, 7), ("New", 2024, "Q4", "N", 3), ("Steady", 0, "Unknown", "N", 999)]
    found = {(r.product_name, r.sale_year, r.quarter): (r.forecast_units, r.actual_units) for r in forecast_product_demand(spark.createDataFrame(rows, FACTS)).collect()}
    assert found[("Steady", 2024, "Q4")] == (10.0, 10) and found[("Steady", 2025, "Q1")] == (10.0, None)
    assert found[("New", 2025, "Q1")] == (3.0, None) and ("New", 2024, "Q4") not in found
    assert found[("Gap", 2024, "Q4")][1] == 0 and len(found) == 5
    assert forecast_product_demand(spark.createDataFrame([], FACTS)).isEmpty()


def test_forecast_is_no_worse_than_the_mean_and_ignores_what_it_forecasts(spark, data_root):
    facts = jobs.product_name_facts_of(spark, f"{data_root}/sf0.01").collect()
    units = defaultdict(int)
    for r in facts:
        if r.sale_year:
            units[r.product_name, r.sale_year * 4 + int(r.quarter[1]) - 1] += r.total_units_sold_per_region
    last = max(n for _, n in units)
    first = {}
    for name, n in units:
        first[name] = min(n, first.get(name, n))

    def forecasts(factor):
        rows = [(*(r.product_name, r.sale_year, r.quarter, r.territory), r.total_units_sold_per_region * (factor if r.sale_year * 4 + int(r.quarter[-1:] if r.sale_year else 0) - 1 == last else 1)) for r in facts]
        return {r.product_name: (r.forecast_units, r.actual_units) for r in forecast_product_demand(spark.createDataFrame(rows, FACTS)).collect() if r.actual_units is not None}

    found, changed = forecasts(1), forecasts(3)
    assert {p: f for p, (f, _) in found.items()} == {p: f for p, (f, _) in changed.items()}
    assert found.keys() == {p for p, n in first.items() if n < last}
    error = plain = 0
    for product, (forecast, actual) in found.items():
        assert actual == units.get((product, last), 0) and forecast >= 0
        mean = sum(units.get((product, n), 0) for n in range(first[product], last)) / (last - first[product])
        error, plain = error + (forecast - actual) ** 2, plain + (mean - actual) ** 2
    assert error <= 1.1 * plain
