"""DuckDB SQL stating what each warehouse job returns, over the record tables.

These statements are an independent, single-machine formulation of the same
rules (global ``row_number()`` windows, ``QUALIFY``, ``try_strptime``); the
tests run them with DuckDB over views named ``rep_records``, ``txn_records``
and ``feed_files`` and compare the results with the Spark jobs.
"""

from __future__ import annotations

NUMBER = r"'^[+-]?[0-9]+(\.[0-9]+)?$'"
RATE = r"'^[+-]?([0-9]+(\.[0-9]+)?|\.[0-9]+)$'"
WHOLE = r"'^[+-]?[0-9]+$'"
DATE_SHAPE = r"'^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$'"

STAGED_CTE = rf"""
staged_text AS (
  SELECT *, replace(regexp_replace(sale.date, '^\s+|\s+$', '', 'g'), '-', '/') AS norm_date
  FROM txn_records
),
staged AS (
  SELECT src_file, src_pos,
    CASE WHEN regexp_matches(txn_id, {WHOLE}) THEN TRY_CAST(txn_id AS BIGINT) END AS txn_id,
    CASE WHEN regexp_matches(rep_id, {WHOLE}) THEN TRY_CAST(rep_id AS BIGINT) END AS rep_id,
    customer AS customer_name, country, sale.product AS product_name,
    CASE WHEN regexp_matches(norm_date, {DATE_SHAPE})
         THEN CAST(try_strptime(norm_date, '%m/%d/%Y') AS DATE) END AS sale_date,
    CASE WHEN regexp_matches(sale.qty, {NUMBER})
         THEN TRY_CAST(trunc(TRY_CAST(sale.qty AS DECIMAL(38,10))) AS INTEGER) END AS quantity,
    CASE WHEN regexp_matches(sale.total.value, {NUMBER})
         THEN TRY_CAST(round(TRY_CAST(sale.total.value AS DECIMAL(38,10)), 2) AS DECIMAL(18,2)) END AS total_amount,
    sale.total.currency AS currency
  FROM staged_text
)"""

ROSTER_CTE = rf"""
rosters AS (
  SELECT src_file, src_pos, rid,
    CASE WHEN regexp_matches(regexp_replace(rid, '^([^r]*)r', '\1'), {WHOLE})
         THEN TRY_CAST(regexp_replace(rid, '^([^r]*)r', '\1') AS BIGINT) END AS rep_id,
    first_name, sur_name AS last_name, territory,
    CASE WHEN regexp_matches(commission, {RATE}) THEN TRY_CAST(commission AS DOUBLE) END AS commission,
    commission AS raw_commission
  FROM rep_records WHERE contains(src_file, 'pharmaReps')
),
kept AS (
  SELECT * FROM rosters WHERE rep_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY src_file, rep_id ORDER BY src_pos DESC) = 1
),
reps AS (
  SELECT rep_id, first_name, last_name, territory, commission FROM kept
  QUALIFY row_number() OVER (PARTITION BY rep_id ORDER BY src_file DESC) = 1
)"""

PRODUCTS_CTE = r"""
pairs AS (
  SELECT src_file, sale.product AS product_name, min(src_pos) AS first_pos
  FROM txn_records WHERE NOT contains(src_file, 'pharmaReps') AND sale.product IS NOT NULL
  GROUP BY src_file, sale.product
),
numbered_pairs AS (SELECT *, row_number() OVER (ORDER BY src_file, first_pos) AS number FROM pairs),
products AS (SELECT min(number) AS product_id, product_name FROM numbered_pairs GROUP BY product_name)"""

CUSTOMERS_CTE = r"""
mentions AS (
  SELECT src_file, src_pos, customer AS customer_name, country,
         row_number() OVER (ORDER BY src_file, src_pos) AS number
  FROM txn_records
  WHERE NOT contains(src_file, 'pharmaReps') AND customer IS NOT NULL AND country IS NOT NULL
),
customers AS (SELECT min(number) AS customer_id, customer_name, country FROM mentions GROUP BY customer_name, country)"""

SALES_CTE = r"""
sales AS (
  SELECT row_number() OVER (ORDER BY s.src_file, s.src_pos) AS sale_id, s.src_file, s.src_pos,
         s.txn_id, p.product_id, s.rep_id, c.customer_id, s.sale_date, s.quantity, s.total_amount
  FROM staged s
  LEFT JOIN products p ON p.product_name = s.product_name
  LEFT JOIN customers c ON c.customer_name = s.customer_name AND c.country = s.country
  WHERE contains(s.src_file, 'pharmaSalesTxn')
)"""

FACTS_CTE = r"""
product_facts AS (
  SELECT s.product_id, p.product_name, CAST(sum(s.total_amount) AS DECIMAL(28,2)) AS total_amount_sold,
         coalesce('Q' || CAST(quarter(s.sale_date) AS VARCHAR), 'Unknown') AS quarter,
         CAST(coalesce(year(s.sale_date), 0) AS INTEGER) AS sale_year,
         CAST(sum(s.quantity) AS BIGINT) AS total_units_sold_per_region, r.territory
  FROM sales s JOIN products p ON p.product_id = s.product_id JOIN reps r ON r.rep_id = s.rep_id
  GROUP BY s.product_id, p.product_name, 4, 5, r.territory
),
rep_facts AS (
  SELECT concat_ws(' ', r.first_name, r.last_name) AS rep_name,
         CAST(sum(s.total_amount) AS DECIMAL(28,2)) AS total_amount_sold,
         CAST(sum(s.total_amount) AS DOUBLE) / count(*) AS average_amount_sold,
         coalesce('Q' || CAST(quarter(s.sale_date) AS VARCHAR), 'Unknown') AS quarter,
         CAST(coalesce(year(s.sale_date), 0) AS INTEGER) AS sale_year
  FROM sales s JOIN reps r ON r.rep_id = s.rep_id
  GROUP BY 1, 4, 5
),
rep_year AS (
  SELECT rep_name, CAST(sum(total_amount_sold) AS DECIMAL(38,2)) AS total_sales, sale_year,
         count(*) AS number_of_sales
  FROM rep_facts GROUP BY rep_name, sale_year
)"""

STAR = "WITH" + STAGED_CTE + "," + ROSTER_CTE + "," + PRODUCTS_CTE + "," + CUSTOMERS_CTE + "," + SALES_CTE
WAREHOUSE = STAR + "," + FACTS_CTE

STAGED_TRANSACTIONS = "WITH" + STAGED_CTE + "\nSELECT * FROM staged"

REPS_DIMENSION = "WITH" + ROSTER_CTE + "\nSELECT * FROM reps"

PRODUCTS_DIMENSION = "WITH" + PRODUCTS_CTE + "\nSELECT product_id, product_name FROM products"

CUSTOMERS_DIMENSION = "WITH" + CUSTOMERS_CTE + "\nSELECT customer_id, customer_name, country FROM customers"

REMOVED_PRODUCT_NUMBERS = "WITH" + PRODUCTS_CTE + r"""
SELECT number AS product_id, product_name FROM numbered_pairs
WHERE number NOT IN (SELECT product_id FROM products)"""

REMOVED_CUSTOMER_NUMBERS = "WITH" + CUSTOMERS_CTE + r"""
SELECT number AS customer_id, customer_name, country FROM mentions
WHERE number NOT IN (SELECT customer_id FROM customers)"""

STAR_SALES = STAR + r"""
SELECT sale_id, txn_id, product_id, rep_id, customer_id, sale_date, quantity, total_amount FROM sales"""

REP_KEY_VIOLATIONS = "WITH" + ROSTER_CTE + r"""
SELECT rep_id, count(DISTINCT src_file) AS file_count FROM rosters
WHERE rep_id IS NOT NULL GROUP BY rep_id HAVING count(DISTINCT src_file) > 1"""

ORPHAN_SALES = STAR + r"""
SELECT sale_id, src_file, src_pos,
       (rep_id IS NULL OR rep_id NOT IN (SELECT rep_id FROM reps)) AS missing_rep,
       product_id IS NULL AS missing_product, customer_id IS NULL AS missing_customer
FROM sales
WHERE rep_id IS NULL OR rep_id NOT IN (SELECT rep_id FROM reps) OR product_id IS NULL OR customer_id IS NULL"""

UNDATED_SALES = "WITH" + STAGED_CTE + r"""
SELECT s.src_file, s.src_pos, t.sale.date AS raw_date
FROM staged s JOIN txn_records t ON t.src_file = s.src_file AND t.src_pos = s.src_pos
WHERE contains(s.src_file, 'pharmaSalesTxn') AND s.sale_date IS NULL"""

PRODUCT_FACTS = WAREHOUSE + "\nSELECT * FROM product_facts"

REP_FACTS = WAREHOUSE + "\nSELECT * FROM rep_facts"

REP_YEARLY_TOTALS = WAREHOUSE + "\nSELECT rep_name, total_sales, sale_year FROM rep_year"

PRODUCT_QUARTERLY_SALES = WAREHOUSE + r"""
SELECT product_name, sale_year, quarter, CAST(sum(total_amount_sold) AS DECIMAL(38,2)) AS total_sold
FROM product_facts GROUP BY product_name, sale_year, quarter"""

PRODUCT_TERRITORY_UNITS = WAREHOUSE + r"""
SELECT product_name, territory, CAST(sum(total_units_sold_per_region) AS BIGINT) AS total_units_sold
FROM product_facts GROUP BY product_name, territory"""

REP_YEARLY_AVERAGES = WAREHOUSE + r"""
SELECT rep_name, sale_year, total_sales, number_of_sales,
       CAST(total_sales AS DOUBLE) / number_of_sales AS average_sales
FROM rep_year"""

TOP_FIVE_REPS = WAREHOUSE + r"""
SELECT sale_year, CAST(rank AS INTEGER) AS rank, rep_name, total_sales FROM (
  SELECT *, row_number() OVER (PARTITION BY sale_year ORDER BY total_sales DESC, rep_name) AS rank FROM rep_year
) WHERE rank <= 5"""

REPORT_YEARS = WAREHOUSE + "\nSELECT DISTINCT sale_year FROM rep_facts"

RANKING_2021 = WAREHOUSE + r"""
SELECT rep_name, total_sales, sale_year,
       CAST(row_number() OVER (ORDER BY total_sales, rep_name) AS INTEGER) AS position
FROM rep_year WHERE sale_year = 2021"""

RANKING_SERIES = WAREHOUSE + r"""
SELECT CAST(sale_year AS VARCHAR) AS panel, rep_name AS series, rep_name AS x, total_sales AS y,
       CAST(row_number() OVER (PARTITION BY sale_year ORDER BY total_sales, rep_name) AS INTEGER) AS position,
       '$' || format('{:,.2f}', total_sales) AS label
FROM rep_year"""

QUARTER_SERIES = WAREHOUSE + r"""
SELECT CAST(sale_year AS VARCHAR) AS panel, product_name AS series, quarter AS x, total_sold AS y,
       CAST(row_number() OVER (PARTITION BY sale_year, product_name
            ORDER BY CASE quarter WHEN 'Unknown' THEN 5 ELSE CAST(substr(quarter, 2, 1) AS INTEGER) END) AS INTEGER) AS position,
       '$' || format('{:,.2f}', total_sold) AS label
FROM (SELECT product_name, sale_year, quarter, CAST(sum(total_amount_sold) AS DECIMAL(38,2)) AS total_sold
      FROM product_facts GROUP BY ALL)"""

TERRITORY_SERIES = WAREHOUSE + r"""
SELECT 'all' AS panel, product_name AS series, territory AS x, total_units_sold AS y,
       CAST(row_number() OVER (PARTITION BY product_name ORDER BY territory NULLS FIRST) AS INTEGER) AS position,
       CAST(total_units_sold AS VARCHAR) AS label
FROM (SELECT product_name, territory, CAST(sum(total_units_sold_per_region) AS BIGINT) AS total_units_sold
      FROM product_facts GROUP BY ALL)"""

AVERAGE_SERIES = WAREHOUSE + r"""
SELECT 'all' AS panel, rep_name AS series, sale_year AS x, average_sales AS y,
       CAST(row_number() OVER (PARTITION BY rep_name ORDER BY sale_year) AS INTEGER) AS position,
       '$' || format('{:,.2f}', CAST(mean_cents AS DOUBLE) / 100) AS label
FROM (SELECT rep_name, sale_year, CAST(total_sales AS DOUBLE) / number_of_sales AS average_sales,
             CASE WHEN total_sales >= 0
                  THEN (2 * CAST(total_sales * 100 AS HUGEINT) + number_of_sales) // (2 * number_of_sales)
                  ELSE -((-2 * CAST(total_sales * 100 AS HUGEINT) + number_of_sales) // (2 * number_of_sales))
             END AS mean_cents
      FROM rep_year)"""

YEARLY_RECONCILIATION = WAREHOUSE + r"""
SELECT y.sale_year,
       CAST(y.s AS DECIMAL(38,2)) AS sales_total,
       CAST(coalesce((SELECT sum(total_amount_sold) FROM product_facts p WHERE p.sale_year = y.sale_year), 0) AS DECIMAL(38,2)) AS product_facts_total,
       CAST(coalesce((SELECT sum(total_amount_sold) FROM rep_facts r WHERE r.sale_year = y.sale_year), 0) AS DECIMAL(38,2)) AS rep_facts_total
FROM (SELECT CAST(coalesce(year(sale_date), 0) AS INTEGER) AS sale_year, coalesce(sum(total_amount), 0) AS s
      FROM sales GROUP BY 1) y"""

CURRENCY_TOTALS = "WITH" + STAGED_CTE + r"""
SELECT currency, count(*) AS sales, CAST(coalesce(sum(total_amount), 0) AS DECIMAL(38,2)) AS total_amount
FROM staged WHERE contains(src_file, 'pharmaSalesTxn') GROUP BY currency"""

FILE_AUDIT = "WITH" + STAGED_CTE + "," + ROSTER_CTE + r"""
SELECT src_file,
       CASE WHEN contains(src_file, 'pharmaSalesTxn') THEN 'sales' ELSE 'dimensions' END AS role,
       count(*) AS elements,
       count(*) FILTER (WHERE sale_date IS NULL) AS null_dates,
       count(*) FILTER (WHERE rep_id IS NULL OR rep_id NOT IN (SELECT rep_id FROM reps)) AS unknown_reps,
       CAST(coalesce(sum(total_amount), 0) AS DECIMAL(38,2)) AS amount
FROM staged GROUP BY src_file"""

SHARED_NAMES = "WITH" + ROSTER_CTE + r"""
SELECT concat_ws(' ', first_name, last_name) AS rep_name, count(*) AS rep_count, list_sort(list(rep_id)) AS rep_ids
FROM reps GROUP BY 1 HAVING count(*) > 1"""

IDLE_REPS = "WITH" + STAGED_CTE + "," + ROSTER_CTE + r"""
SELECT * FROM reps WHERE rep_id NOT IN (
  SELECT rep_id FROM staged WHERE contains(src_file, 'pharmaSalesTxn') AND rep_id IS NOT NULL)"""

REUSED_TXN_IDS = "WITH" + STAGED_CTE + r"""
SELECT txn_id, count(*) AS sales, count(DISTINCT src_file) AS files
FROM staged WHERE contains(src_file, 'pharmaSalesTxn') AND txn_id IS NOT NULL
GROUP BY txn_id HAVING count(*) > 1"""

REPEATED_ELEMENTS = r"""
SELECT src_file, src_pos, first_pos FROM (
  SELECT src_file, src_pos,
         min(src_pos) OVER (PARTITION BY src_file, txn_id, rep_id, customer, country, sale) AS first_pos
  FROM txn_records)
WHERE src_pos > first_pos"""

CASE_COLLISIONS = "WITH" + PRODUCTS_CTE + r"""
SELECT lower(regexp_replace(product_name, '^\s+|\s+$', '', 'g')) AS name_key, count(*) AS variant_count,
       list_sort(list(product_name)) AS variants
FROM products GROUP BY 1 HAVING count(*) > 1"""

COUNTRY_CONFLICTS = "WITH" + CUSTOMERS_CTE + r"""
SELECT customer_name, count(*) AS customers, list_sort(list(country)) AS countries
FROM customers GROUP BY customer_name HAVING count(*) > 1"""

SUPERSEDED_LISTINGS = "WITH" + ROSTER_CTE + r"""
SELECT r.src_file, r.src_pos, r.rep_id, k.src_pos AS kept_pos,
       r.territory IS DISTINCT FROM k.territory AS territory_changed,
       r.raw_commission IS DISTINCT FROM k.raw_commission AS commission_changed
FROM rosters r JOIN kept k ON k.src_file = r.src_file AND k.rep_id = r.rep_id
WHERE r.src_pos < k.src_pos"""

PICKED_FILES = r"""
picked AS (
  SELECT path, substr(path, 7) AS file_name, received_at, body FROM feed_files
  WHERE starts_with(path, 'inbox/') AND NOT contains(substr(path, 7), '/') AND ends_with(path, '.xml')
)"""

FEED_LISTING = "WITH" + PICKED_FILES + r"""
SELECT path, file_name, received_at, CAST(row_number() OVER (ORDER BY file_name) AS INTEGER) AS load_order FROM picked"""

FEED_ROUTES = "WITH" + PICKED_FILES + r"""
SELECT path, contains(file_name, 'pharmaReps') AS feeds_reps, NOT contains(file_name, 'pharmaReps') AS feeds_dimensions,
       contains(file_name, 'pharmaSalesTxn') AS feeds_sales FROM picked"""

IDENTICAL_FEED_FILES = "WITH" + PICKED_FILES + r"""
SELECT path,
       first_value(path) OVER (PARTITION BY body ORDER BY received_at, path) AS first_path,
       count(*) OVER (PARTITION BY body) AS group_size
FROM picked QUALIFY count(*) OVER (PARTITION BY body) > 1"""

BY_QUERY = {
    "staged_transactions": STAGED_TRANSACTIONS,
    "build_reps_dim": REPS_DIMENSION,
    "build_products_dim": PRODUCTS_DIMENSION,
    "build_customers_dim": CUSTOMERS_DIMENSION,
    "load_star_schema": STAR_SALES,
    "duplicate_product_rows": REMOVED_PRODUCT_NUMBERS,
    "duplicate_customer_rows": REMOVED_CUSTOMER_NUMBERS,
    "rep_key_violations": REP_KEY_VIOLATIONS,
    "orphan_sales": ORPHAN_SALES,
    "invalid_sale_dates": UNDATED_SALES,
    "build_product_facts": PRODUCT_FACTS,
    "build_rep_facts": REP_FACTS,
    "rep_sales_by_year": REP_YEARLY_TOTALS,
    "product_sales_by_quarter": PRODUCT_QUARTERLY_SALES,
    "product_units_by_territory": PRODUCT_TERRITORY_UNITS,
    "rep_average_by_year": REP_YEARLY_AVERAGES,
    "top_reps_by_year": TOP_FIVE_REPS,
    "report_years": REPORT_YEARS,
    "rep_ranking_for_year": RANKING_2021,
    "series_rep_ranking": RANKING_SERIES,
    "series_product_quarter": QUARTER_SERIES,
    "series_product_territory": TERRITORY_SERIES,
    "series_rep_average": AVERAGE_SERIES,
    "reconcile_fact_totals": YEARLY_RECONCILIATION,
    "sales_by_currency": CURRENCY_TOTALS,
    "file_load_audit": FILE_AUDIT,
    "shared_rep_names": SHARED_NAMES,
    "reps_without_sales": IDLE_REPS,
    "txn_id_reuse": REUSED_TXN_IDS,
    "repeated_txn_elements": REPEATED_ELEMENTS,
    "product_case_collisions": CASE_COLLISIONS,
    "customer_country_conflicts": COUNTRY_CONFLICTS,
    "superseded_rep_listings": SUPERSEDED_LISTINGS,
    "feed_file_listing": FEED_LISTING,
    "route_feed_files": FEED_ROUTES,
    "duplicate_feed_files": IDENTICAL_FEED_FILES,
}
