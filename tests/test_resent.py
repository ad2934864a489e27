"""Withdrawing sales files that came twice."""

from pyspark.sql import functions as F
from salesward.plans import facts
from salesward.plans.resent import resent_files
from salesward.sources.records import read_txn_records

FEED = "path string, received_at timestamp, body string"


def test_only_equal_files_are_resent(spark, small):
    """The files are changed copies, made up for the test."""
    txns = read_txn_records(spark, small)
    name = txns.where("src_file LIKE '%pharmaSalesTxn%'").agg(F.min("src_file")).first()[0]
    one = txns.where(F.col("src_file") == name)
    copy = lambda file, **new: one.withColumns({"src_file": F.lit(file)} | new)
    moved = {"country": F.when(F.col("src_pos") == 1, None).otherwise(F.col("country"))}
    files = one.unionByName(copy("zpharmaSalesTxn-same")).unionByName(copy("zpharmaSalesTxn-null", **moved)).unionByName(copy("other-same"))
    bodies = spark.createDataFrame([("inbox/pharmaSalesTxn-2", None, "a"), ("inbox/pharmaSalesTxn-1", None, "a"), ("inbox/pharmaSalesTxn-3", None, "A")], FEED)
    found = {tuple(r) for r in resent_files(files.repartition(5), bodies).collect()}
    assert found == {("zpharmaSalesTxn-same", name), ("inbox/pharmaSalesTxn-2", "inbox/pharmaSalesTxn-1")}
