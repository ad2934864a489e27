"""Feed folder jobs against a brute-force reading with Python's XML parser."""

import datetime as dt
import re
import xml.etree.ElementTree as ET
from decimal import ROUND_DOWN, ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F

from salesward import jobs
from salesward.plans import feed
from salesward.sources.feed import read_feed_table
from tests.compare import rows_of_spark

NUMBER = re.compile(r"^[+-]?([0-9]+(\.[0-9]+)?|\.[0-9]+)$")
WHOLE = re.compile(r"^[+-]?[0-9]+$")
DATE = re.compile(r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})$")


def whole(text):
    return int(text) if text is not None and WHOLE.match(text) and abs(int(text)) < 2**63 else None


def quantity(text):
    if text is None or not NUMBER.match(text):
        return None
    value = int(Decimal(text).to_integral_value(rounding=ROUND_DOWN))
    return value if -2**31 <= value < 2**31 else None


def money(text):
    if text is None or not NUMBER.match(text):
        return None
    return Decimal(text).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)


def sale_date(text):
    if text is None:
        return None
    m = DATE.match(text.strip(" \t\n\r\f\v").replace("-", "/"))
    if not m:
        return None
    try:
        return dt.date(int(m.group(3)), int(m.group(1)), int(m.group(2)))
    except ValueError:
        return None


def first_text(elem, path):
    found = elem.find(path)
    if found is None:
        return None
    return found.text or ""


def picked(rows):
    out = []
    for r in rows:
        p = r["path"]
        if p.startswith("inbox/") and "/" not in p[len("inbox/"):] and p.endswith(".xml"):
            out.append(r)
    return out


def brute_force(rows):
    txns, reps, malformed = [], [], []
    for r in picked(rows):
        name = r["path"][len("inbox/"):]
        try:
            root = ET.fromstring(r["body"].encode("utf-8"))
        except ET.ParseError:
            malformed.append(r["path"])
            continue
        if "pharmaReps" in name:
            for i, rep in enumerate(root.findall("rep"), 1):
                rid = rep.get("rID")
                stripped = re.sub(r"^([^r]*)r", r"\1", rid, count=1) if rid is not None else None
                raw_c = first_text(rep, "commission")
                c = float(raw_c) if raw_c is not None and NUMBER.match(raw_c) else None
                reps.append((r["path"], i, rid, whole(stripped), first_text(rep, "name/first"),
                             first_text(rep, "name/sur"), first_text(rep, "territory"), c, raw_c))
        else:
            for i, t in enumerate(root.findall("txn"), 1):
                total = t.find("sale/total")
                raw_total = None if total is None else (total.text or "")
                raw_qty = first_text(t, "sale/qty")
                txns.append((r["path"], i, whole(t.get("txnID")), whole(t.get("repID")),
                             first_text(t, "customer"), first_text(t, "country"), first_text(t, "sale/product"),
                             sale_date(first_text(t, "sale/date")), quantity(raw_qty), money(raw_total),
                             None if total is None else total.get("currency"), raw_qty, raw_total))
    return txns, reps, malformed


@pytest.fixture(scope="module")
def feed_rows(spark, data_root):
    folder = f"{data_root}/sf0.01"
    rows = [r.asDict() for r in read_feed_table(spark, folder).collect()]
    return folder, rows, brute_force(rows)


def _normalise(rows):
    return rows_of_spark_like([tuple(r) for r in rows])


def rows_of_spark_like(tuples):
    from collections import Counter
    from tests.compare import _norm
    return Counter(tuple(_norm(v) for v in t) for t in tuples)


def test_parse_transactions(spark, feed_rows):
    folder, _, (txns, _, _) = feed_rows
    got = rows_of_spark(jobs.parse_feed_transactions(spark, folder))
    assert got == rows_of_spark_like(txns)


def test_parse_rosters(spark, feed_rows):
    folder, _, (_, reps, _) = feed_rows
    assert rows_of_spark(jobs.parse_feed_rosters(spark, folder)) == rows_of_spark_like(reps)


def test_malformed_files(spark, feed_rows):
    folder, _, (_, _, malformed) = feed_rows
    got = sorted(r.path for r in jobs.malformed_feed_files(spark, folder).collect())
    assert got == sorted(malformed) and got


def test_invalid_records_and_ingest(spark, feed_rows):
    folder, rows, (txns, reps, malformed) = feed_rows
    invalid = []
    for t in txns:
        if "pharmaSalesTxn" in t[0]:
            if t[8] is None:
                invalid.append((t[0], t[1], "qty", t[11]))
            if t[9] is None:
                invalid.append((t[0], t[1], "total", t[12]))
    for r in reps:
        if r[7] is None:
            invalid.append((r[0], r[1], "commission", r[8]))
        if r[3] is None:
            invalid.append((r[0], r[1], "rID", r[2]))
    assert rows_of_spark(jobs.invalid_feed_records(spark, folder)) == rows_of_spark_like(invalid)
    bad = {i[0] for i in invalid} | set(malformed)
    received = {r["path"]: r["received_at"] for r in rows}
    accepted = [(t[0], t[1], received[t[0]], *t[2:11]) for t in txns
                if "pharmaSalesTxn" in t[0] and t[0] not in bad]
    assert rows_of_spark(jobs.ingest_feed_folder(spark, folder)) == rows_of_spark_like(accepted)


def test_listing_and_routing_ignore_subfolders_and_other_files(spark):
    rows = [("inbox/b.xml", "<txns/>"), ("inbox/a-pharmaReps.xml", "<salesteam/>"), ("inbox/archive/c.xml", "<txns/>"),
            ("inbox/pharmaSalesTxn-1.XML", "<txns/>"), ("inbox/pharmaSalesTxn-notes.txt", "x"),
            ("other/pharmaSalesTxn-2.xml", "<txns/>"), ("inbox/pharmaSalesTxn-3.xml", "")]
    df = spark.createDataFrame([(p, dt.datetime(2025, 1, 1), b) for p, b in rows], "path string, received_at timestamp, body string")
    listing = {r.path: r.load_order for r in feed.feed_file_listing(df).collect()}
    assert listing == {"inbox/a-pharmaReps.xml": 1, "inbox/b.xml": 2, "inbox/pharmaSalesTxn-3.xml": 3}
    routes = {r.path: (r.feeds_reps, r.feeds_dimensions, r.feeds_sales) for r in feed.route_feed_files(df).collect()}
    assert routes["inbox/a-pharmaReps.xml"] == (True, False, False)
    assert routes["inbox/b.xml"] == (False, True, False)
    assert routes["inbox/pharmaSalesTxn-3.xml"] == (False, True, True)
    # an empty body is not well-formed; a root without records is
    screened = feed.screen_feed(df)
    assert [r.path for r in screened.malformed.collect()] == ["inbox/pharmaSalesTxn-3.xml"]


def test_late_sales(spark):
    body = ('<txns><txn txnID="1" repID="1"><customer>C</customer><country>X</country><sale><date>{}</date>'
            '<product>P</product><qty>1</qty><total currency="USD">1</total></sale></txn></txns>')
    rows = [("inbox/pharmaSalesTxn-1.xml", dt.datetime(2025, 1, 2, 0, 30), body.format("12/31/2024")),
            ("inbox/pharmaSalesTxn-2.xml", dt.datetime(2025, 1, 2), body.format("1/1/2025")),
            ("inbox/pharmaSalesTxn-3.xml", dt.datetime(2025, 4, 1), body.format("2/1/2024"))]
    df = spark.createDataFrame(rows, "path string, received_at timestamp, body string")
    late = feed.late_feed_sales(feed.ingest_feed_folder(feed.screen_feed(df)), "UTC")
    assert {r.path: r.quarters_late for r in late.collect()} == {
        "inbox/pharmaSalesTxn-1.xml": 1, "inbox/pharmaSalesTxn-3.xml": 5}


def test_duplicate_files(spark):
    rows = [("inbox/a.xml", dt.datetime(2025, 1, 3), "<txns/>"), ("inbox/b.xml", dt.datetime(2025, 1, 1), "<txns/>"),
            ("inbox/c.xml", dt.datetime(2025, 1, 1), "<txns/>"), ("inbox/d.xml", dt.datetime(2025, 1, 1), "<txns> </txns>")]
    df = spark.createDataFrame(rows, "path string, received_at timestamp, body string")
    got = {r.path: (r.first_path, r.group_size) for r in feed.duplicate_feed_files(df).collect()}
    assert got == {"inbox/a.xml": ("inbox/b.xml", 3), "inbox/b.xml": ("inbox/b.xml", 3), "inbox/c.xml": ("inbox/b.xml", 3)}


def test_quarantine_report(spark, feed_rows):
    folder, _, (txns, reps, malformed) = feed_rows
    bad_records = {t[0] for t in txns if "pharmaSalesTxn" in t[0] and (t[8] is None or t[9] is None)}
    bad_records |= {r[0] for r in reps if r[3] is None or r[7] is None}
    got = {r.path: r.reason for r in jobs.feed_quarantine_report(spark, folder).collect()}
    assert set(got) == set(malformed) | bad_records
    assert all(got[p] == "not well-formed XML" for p in malformed)


def test_content_after_the_root_is_not_well_formed(spark):
    bodies = {
        "inbox/ok.xml": '<?xml version="1.0"?>\n<txns>\n <txn txnID="1"/>\n</txns>\n<!-- end -->\n',
        "inbox/empty-root.xml": "<txns/>",
        "inbox/trailing-tag.xml": '<txns><txn txnID="1"/></txns><junk>',
        "inbox/trailing-text.xml": "<txns><txn/></txns>garbage",
        "inbox/two-roots.xml": "<txns></txns><other/>",
        "inbox/nested-same-name.xml": "<txns><txns></txns></txns>",
        "inbox/Ärger.xml": "<Bücher><txn/></Bücher>",
    }
    df = spark.createDataFrame([(p, dt.datetime(2025, 1, 1), b) for p, b in bodies.items()],
                               "path string, received_at timestamp, body string")
    bad = {r.path for r in feed.screen_feed(df).malformed.collect()}
    assert bad == {"inbox/trailing-tag.xml", "inbox/trailing-text.xml", "inbox/two-roots.xml"}


def test_well_formedness_is_a_parsers_verdict(spark):
    """Bodies made up for the test: whole documents, some with broken or doubled roots."""
    from salesward.sources.feed import _is_xml

    cases = {
        "<txns/>" + "\n" * 20_000: True,
        "<txns></txns><txns></txns>": False,
        "<!DOCTYPE txns [<!ELEMENT txns ANY>]><txns/>": True,
        "<txns></txn>": False,
        "<txns/> text": False,
        "": False,
    }
    rows = spark.createDataFrame([(body,) for body in cases], "body string")
    assert {r.body: r.ok for r in rows.select("body", _is_xml(rows.body).alias("ok")).collect()} == cases
