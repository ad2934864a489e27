"""Appending accepted feed files continues the load-order ids exactly."""

from collections import Counter

from salesward import jobs
from salesward.sources.feed import read_feed_table
from salesward.sources.records import read_txn_records
from tests.compare import rows_of_spark
from tests.test_feed import brute_force, rows_of_spark_like


def expected_appended_sales(spark, folder):
    records = sorted((r.src_file, r.src_pos, r.customer, r.country, r.sale.product)
                     for r in read_txn_records(spark, folder).collect() if "pharmaReps" not in r.src_file)
    products, customers, pairs_seen = {}, {}, set()
    number = mention = 0
    for f, _, cust, country, product in records:
        if product is not None and (f, product) not in pairs_seen:
            pairs_seen.add((f, product))
            number += 1
            products.setdefault(product, number)
        if cust is not None and country is not None:
            mention += 1
            customers.setdefault((cust, country), mention)
    sales = sum(1 for r in records if "pharmaSalesTxn" in r[0])

    feed_rows = [r.asDict() for r in read_feed_table(spark, folder).collect()]
    txns, _, malformed = brute_force(feed_rows)
    bad = set(malformed) | {t[0] for t in txns if "pharmaSalesTxn" in t[0] and (t[8] is None or t[9] is None)}
    received = {r["path"]: r["received_at"] for r in feed_rows}
    accepted = sorted({t[0] for t in txns if t[0] not in bad}, key=lambda p: (received[p], p))
    by_file = {}
    for t in txns:
        by_file.setdefault(t[0], []).append(t)
    out = []
    for path in accepted:
        rows = sorted(by_file[path], key=lambda t: t[1])
        seen_here = set()
        for t in rows:
            product, cust, country = t[6], t[4], t[5]
            if product is not None and product not in seen_here:
                seen_here.add(product)
                number += 1
                products.setdefault(product, number)
            if cust is not None and country is not None:
                mention += 1
                customers.setdefault((cust, country), mention)
        if "pharmaSalesTxn" in path:
            for t in rows:
                sales += 1
                out.append((sales, t[2], products.get(t[6]), t[3], customers.get((t[4], t[5])), t[7], t[8], t[9]))
    return out


def test_append_matches_brute_force(spark, data_root):
    small = f"{data_root}/sf0.01"
    expected = expected_appended_sales(spark, small)
    got = rows_of_spark(jobs.append_feed_sales(spark, small))
    assert got == rows_of_spark_like(expected)
    assert len(expected) > 0
    ids = [row[0] for row in expected]
    assert ids == list(range(ids[0], ids[0] + len(ids)))
    assert Counter(ids).most_common(1)[0][1] == 1
