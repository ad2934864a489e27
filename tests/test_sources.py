"""Round trips: record tables written as XML files read back unchanged; drop folders."""

import os
from xml.sax.saxutils import escape, quoteattr

import pytest

from pyspark.sql import functions as F

from salesward.plans import feed
from salesward.sources.feed import read_drop_folder
from salesward.sources.records import read_rep_records, read_txn_records
from salesward.sources.xml_folder import read_rep_folder, read_txn_folder
from tests.compare import rows_of_spark


def _elem(tag, text):
    return "" if text is None else f"<{tag}>{escape(text)}</{tag}>"


def _attr(name, value):
    return "" if value is None else f" {name}={quoteattr(value)}"


def _txn_xml(r):
    sale = r["sale"] or {}
    total = sale.get("total") or {}
    total_xml = ""
    if total.get("value") is not None or total.get("currency") is not None:
        total_xml = f"<total{_attr('currency', total.get('currency'))}>{escape(total.get('value') or '')}</total>"
    body = "".join([_elem("date", sale.get("date")), _elem("product", sale.get("product")),
                    _elem("qty", sale.get("qty")), total_xml])
    return (f"<txn{_attr('txnID', r['txn_id'])}{_attr('repID', r['rep_id'])}>"
            f"{_elem('customer', r['customer'])}{_elem('country', r['country'])}<sale>{body}</sale></txn>")


def _rep_xml(r):
    return (f"<rep{_attr('rID', r['rid'])}><name>{_elem('first', r['first_name'])}{_elem('sur', r['sur_name'])}</name>"
            f"{_elem('territory', r['territory'])}{_elem('commission', r['commission'])}</rep>")


def _write_files(folder, rows, root, render):
    by_file = {}
    for r in rows:
        by_file.setdefault(r["src_file"], []).append(r)
    for name, items in by_file.items():
        items.sort(key=lambda r: r["src_pos"])
        with open(os.path.join(folder, name), "w", encoding="utf-8") as out:
            out.write(f'<?xml version="1.0" encoding="UTF-8"?>\n<{root}>\n')
            out.writelines(render(r) + "\n" for r in items)
            out.write(f"</{root}>\n")


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_transaction_files_round_trip(spark, data_root, scratch, tables):
    records = read_txn_records(spark, f"{data_root}/{tables}")
    rows = [r.asDict(recursive=True) for r in records.collect()]
    # positions become dense 1..n per file when written out in order
    rank = {}
    for r in sorted(rows, key=lambda r: (r["src_file"], r["src_pos"])):
        rank[(r["src_file"], r["src_pos"])] = rank.get(("#", r["src_file"]), 0) + 1
        rank[("#", r["src_file"])] = rank[(r["src_file"], r["src_pos"])]
    _write_files(scratch, rows, "txns", _txn_xml)
    back = read_txn_folder(spark, scratch)
    expected = records.select(
        "src_file", "src_pos", "txn_id", "rep_id", "customer", "country",
        F.struct("sale.date", "sale.product", "sale.qty", F.struct(
            F.when(F.col("sale.total.currency").isNotNull(), F.coalesce("sale.total.value", F.lit("")))
            .otherwise(F.col("sale.total.value")).alias("value"),
            F.col("sale.total.currency").alias("currency")).alias("total")).alias("sale"))
    expected_rows = [(*r[:1], rank[(r[0], r[1])], *r[2:]) for r in expected.collect()]
    got = rows_of_spark(back)
    from tests.test_feed import rows_of_spark_like
    assert got == rows_of_spark_like(expected_rows)


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_roster_files_round_trip(spark, data_root, scratch, tables):
    records = read_rep_records(spark, f"{data_root}/{tables}")
    rows = [r.asDict() for r in records.collect()]
    _write_files(scratch, rows, "salesteam", _rep_xml)
    back = read_rep_folder(spark, scratch)
    assert rows_of_spark(back) == rows_of_spark(records)


def test_drop_folder_reader(spark, scratch):
    inbox = os.path.join(scratch, "inbox")
    os.makedirs(os.path.join(inbox, "archive"))
    files = {"inbox/pharmaSalesTxn-1.xml": "<txns><txn txnID='1'/></txns>", "inbox/readme.txt": "notes",
             "inbox/archive/pharmaSalesTxn-0.xml": "<txns/>", "inbox/pharmaReps-1.xml": "<salesteam/>"}
    for rel, body in files.items():
        with open(os.path.join(scratch, rel), "w") as out:
            out.write(body)
    dropped = read_drop_folder(spark, scratch)
    assert {r.path: r.body for r in dropped.collect()} == files
    listing = {r.path: r.load_order for r in feed.feed_file_listing(dropped).collect()}
    assert listing == {"inbox/pharmaReps-1.xml": 1, "inbox/pharmaSalesTxn-1.xml": 2}
