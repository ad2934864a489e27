"""A small hand-checked warehouse, read from XML files end to end.

The reps, customers, products and sales below are made up for the test.
"""

from decimal import Decimal

import pytest

from salesward.plans import facts, reports
from salesward.plans.star import plan_star_schema
from salesward.sources.xml_folder import read_rep_folder, read_txn_folder

ROSTER = """<?xml version="1.0" encoding="UTF-8"?>
<salesteam>
{}
</salesteam>
"""
REP = """  <rep rID="{}"><name><first>{}</first><sur>{}</sur></name><territory>{}</territory><commission>{}</commission></rep>"""
TXNS = """<?xml version="1.0" encoding="UTF-8"?>
<txns>
{}
</txns>
"""
TXN = """  <txn txnID="{}" repID="{}"><customer>{}</customer><country>{}</country>
    <sale>{}<product>{}</product><qty>{}</qty><total currency="USD">{}</total></sale></txn>"""

REPS = [
    ("r1", "Ada", "Lane", "North", "0.10"),
    ("r2", "Bo", "Kim", "South", "0.20"),
    ("r3", "Cy", "Ortiz", "North", "0.05"),
    ("r2", "Bo", "Kim", "West", "0.25"),
    ("r4", "Ada", "Lane", "South", "0.10"),
    ("r5", "Di", "Roy", "West", "0.15"),
]
FILE_1 = [
    (1, 1, "Acme", "US", "1/15/2021", "Alpha", 10, 100),
    (2, 1, "Acme", "US", "3/31/2021", "Alpha", 5, 50),
    (3, 2, "Acme", "DE", "4/1/2021", "Beta", 2, 40),
    (4, 1, "Bolt", "US", "12-31-2021", "Beta", 1, 30),
]
FILE_2 = [
    (1, 4, "Bolt", "US", "2/1/2021", "Alpha", 3, 60),
    (2, 3, "Core", "US", None, "Gamma", 4, 20),
    (3, 9, "Acme", "US", "7/4/2022", "Gamma", 7, 70),
    (4, 2, "Acme", "DE", "7/5/2022", "Beta", 6, 90),
]


def _txns(rows):
    parts = []
    for txn, rep, cust, country, date, product, qty, total in rows:
        date_tag = f"<date>{date}</date>" if date else ""
        parts.append(TXN.format(txn, rep, cust, country, date_tag, product, qty, total))
    return TXNS.format("\n".join(parts))


@pytest.fixture(scope="module")
def warehouse(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("golden")
    (folder / "pharmaReps-a.xml").write_text(ROSTER.format("\n".join(REP.format(*r) for r in REPS)))
    (folder / "pharmaSalesTxn-1.xml").write_text(_txns(FILE_1))
    (folder / "pharmaSalesTxn-2.xml").write_text(_txns(FILE_2))
    (folder / "notes.txt").write_text("not a feed file")
    reps = read_rep_folder(spark, str(folder))
    txns = read_txn_folder(spark, str(folder))
    star = plan_star_schema(reps, txns)
    pf = facts.build_product_facts(star.sales, star.products, star.reps)
    rf = facts.build_rep_facts(star.sales, star.reps)
    return star, pf, rf


def test_dimensions(warehouse):
    star, _, _ = warehouse
    assert sorted(map(tuple, star.products.collect())) == [(1, "Alpha"), (2, "Beta"), (4, "Gamma")]
    assert sorted(map(tuple, star.customers.collect())) == [
        (1, "Acme", "US"), (3, "Acme", "DE"), (4, "Bolt", "US"), (6, "Core", "US")]
    reps = {r.rep_id: r for r in star.reps.collect()}
    assert sorted(reps) == [1, 2, 3, 4, 5]
    assert reps[2].territory == "West" and reps[2].commission == 0.25


def test_sales(warehouse):
    star, _, _ = warehouse
    sales = sorted(star.sales.collect(), key=lambda r: r.sale_id)
    assert [r.sale_id for r in sales] == list(range(1, 9))
    assert sum(r.total_amount for r in sales) == Decimal("460")
    assert [r.product_id for r in sales] == [1, 1, 2, 2, 1, 4, 4, 2]
    assert [r.customer_id for r in sales] == [1, 1, 3, 4, 4, 6, 1, 3]
    assert sales[5].sale_date is None


def test_product_facts(warehouse):
    _, pf, _ = warehouse
    got = sorted((r.product_name, r.sale_year, r.quarter, r.territory, r.total_amount_sold, r.total_units_sold_per_region)
                 for r in pf.collect())
    assert got == [
        ("Alpha", 2021, "Q1", "North", Decimal("150.00"), 15),
        ("Alpha", 2021, "Q1", "South", Decimal("60.00"), 3),
        ("Beta", 2021, "Q2", "West", Decimal("40.00"), 2),
        ("Beta", 2021, "Q4", "North", Decimal("30.00"), 1),
        ("Beta", 2022, "Q3", "West", Decimal("90.00"), 6),
        ("Gamma", 0, "Unknown", "North", Decimal("20.00"), 4),
    ]


def test_rep_facts(warehouse):
    _, _, rf = warehouse
    got = sorted((r.rep_name, r.sale_year, r.quarter, r.total_amount_sold, r.average_amount_sold) for r in rf.collect())
    assert got == [
        ("Ada Lane", 2021, "Q1", Decimal("210.00"), 70.0),
        ("Ada Lane", 2021, "Q4", Decimal("30.00"), 30.0),
        ("Bo Kim", 2021, "Q2", Decimal("40.00"), 40.0),
        ("Bo Kim", 2022, "Q3", Decimal("90.00"), 90.0),
        ("Cy Ortiz", 0, "Unknown", Decimal("20.00"), 20.0),
    ]


def test_reports(warehouse):
    _, pf, rf = warehouse
    assert [tuple(r) for r in reports.rep_sales_by_year(rf).collect()] == [
        ("Cy Ortiz", Decimal("20.00"), 0),
        ("Ada Lane", Decimal("240.00"), 2021),
        ("Bo Kim", Decimal("40.00"), 2021),
        ("Bo Kim", Decimal("90.00"), 2022),
    ]
    assert sorted(tuple(r) for r in reports.product_sales_by_quarter(pf).collect()) == [
        ("Alpha", 2021, "Q1", Decimal("210.00")),
        ("Beta", 2021, "Q2", Decimal("40.00")),
        ("Beta", 2021, "Q4", Decimal("30.00")),
        ("Beta", 2022, "Q3", Decimal("90.00")),
        ("Gamma", 0, "Unknown", Decimal("20.00")),
    ]
    assert sorted(tuple(r) for r in reports.product_units_by_territory(pf).collect()) == [
        ("Alpha", "North", 15), ("Alpha", "South", 3), ("Beta", "North", 1), ("Beta", "West", 8), ("Gamma", "North", 4)]
    assert [tuple(r) for r in reports.rep_average_by_year(rf).collect()] == [
        ("Ada Lane", 2021, Decimal("240.00"), 2, 120.0),
        ("Bo Kim", 2021, Decimal("40.00"), 1, 40.0),
        ("Bo Kim", 2022, Decimal("90.00"), 1, 90.0),
        ("Cy Ortiz", 0, Decimal("20.00"), 1, 20.0),
    ]


def test_xml_read_keeps_first_tag_and_padding(spark, tmp_path):
    body = TXNS.format(
        '  <txn txnID="7" repID="1"><customer>  Padded &amp; Co </customer><customer>Second</customer>'
        "<country>US</country><sale><date>1/2/2021</date><product>Alpha </product><qty>12.7</qty>"
        '<total currency="EUR">1234567.89</total></sale></txn>')
    (tmp_path / "pharmaSalesTxn-x.xml").write_text(body)
    sub = tmp_path / "archive"
    sub.mkdir()
    (sub / "pharmaSalesTxn-y.xml").write_text(body)
    rows = read_txn_folder(spark, str(tmp_path)).collect()
    assert len(rows) == 1
    row = rows[0]
    assert row.customer == "  Padded & Co "
    assert row.sale.product == "Alpha "
    assert row.sale.total.currency == "EUR"
    assert row.src_file == "pharmaSalesTxn-x.xml" and row.src_pos == 1


def test_malformed_xml_fails_the_read(spark, tmp_path):
    (tmp_path / "pharmaSalesTxn-bad.xml").write_text('<txns><txn txnID="1"><customer>A</custmer></txn></txns>')
    with pytest.raises(Exception):
        read_txn_folder(spark, str(tmp_path)).collect()
