"""Batch ingestion of a drop folder of XML feed files.

Each picked file is screened alone, as each file commits on its own: it is
quarantined whole when it is not well-formed or any of its records has a
missing or unreadable required number, and accepted whole otherwise.
Nothing is deduplicated: repeated elements and resent files load in full.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salesward.operators.numbering import number_rows
from salesward.schemas import STAGED_TRANSACTIONS
from salesward.sinks.publish import written
from salesward.sources.feed import (
    DROP_FOLDER,
    list_feed_files,
    parse_documents,
    roster_elements,
    transaction_elements,
    typed_transactions,
)

TRANSACTION_COLUMNS = [
    "path", "src_pos", "txn_id", "rep_id", "customer_name", "country", "product_name",
    "sale_date", "quantity", "total_amount", "currency", "raw_qty", "raw_total",
]
ROSTER_COLUMNS = [
    "path", "src_pos", "rid", "rep_id", "first_name", "last_name", "territory", "commission", "raw_commission",
]
INGESTED_COLUMNS = [
    "path", "src_pos", "received_at", "txn_id", "rep_id", "customer_name", "country", "product_name",
    "sale_date", "quantity", "total_amount", "currency",
]


def ingested_schema() -> T.StructType:
    """Schema of the accepted sales rows of a feed ingest."""
    return T.StructType([STAGED_TRANSACTIONS[c] if c in STAGED_TRANSACTIONS.fieldNames() else
                         T.StructField(c, T.StringType() if c == "path" else T.TimestampType())
                         for c in INGESTED_COLUMNS])


def feed_file_listing(feed: DataFrame, folder: str = DROP_FOLDER) -> DataFrame:
    """Picked files in load order: rank by file name in binary order."""
    listed = list_feed_files(feed, folder).select("path", "file_name", "received_at")
    ordered = number_rows(listed, ["file_name"], "load_order")
    return ordered.select("path", "file_name", "received_at", F.col("load_order").cast("int"))


def route_feed_files(feed: DataFrame, folder: str = DROP_FOLDER) -> DataFrame:
    """Which tables each picked file feeds, from its name alone."""
    return list_feed_files(feed, folder).select("path", "feeds_reps", "feeds_dimensions", "feeds_sales")


@dataclass
class FeedBatch:
    """Parsed and screened feed files, all read from the written ``documents``."""

    documents: DataFrame
    transactions: DataFrame
    rosters: DataFrame
    invalid_records: DataFrame
    malformed: DataFrame
    rejected: DataFrame
    accepted: DataFrame


def invalid_records(transactions: DataFrame, rosters: DataFrame) -> DataFrame:
    """(path, src_pos, field, raw_value) for each missing or unreadable required number."""
    def problem(name, test, raw):
        return F.when(test, F.struct(F.lit(name).alias("field"), raw.alias("raw_value")))

    txn = transactions.where(F.col("feeds_sales")).select(
        "path", "src_pos",
        F.array(
            problem("qty", F.col("quantity").isNull(), F.col("raw_qty")),
            problem("total", F.col("total_amount").isNull(), F.col("raw_total")),
        ).alias("_p"),
    )
    reps = rosters.select(
        "path", "src_pos",
        F.array(
            problem("commission", F.col("commission").isNull(), F.col("raw_commission")),
            problem("rID", F.col("rep_id").isNull(), F.col("rid")),
        ).alias("_p"),
    )
    both = txn.unionByName(reps).select("path", "src_pos", F.explode(F.filter("_p", lambda p: p.isNotNull())).alias("p"))
    return both.select("path", "src_pos", "p.field", "p.raw_value")


def screen_feed(feed: DataFrame, folder: str = DROP_FOLDER) -> FeedBatch:
    """Parse every picked file and decide, per file, accept or quarantine.

    The screening is made inside each file's row (see ``parse_documents``),
    so accepting or rejecting a file needs no join.  The parsed files are
    written once; all that follows reads them.
    """
    documents = written(parse_documents(list_feed_files(feed, folder)))
    transactions = typed_transactions(transaction_elements(documents))
    rosters = roster_elements(documents)
    invalid = invalid_records(transactions, rosters)
    malformed = documents.where(~F.col("well_formed")).select(
        "path", "received_at", F.lit("not well-formed XML").alias("reason")
    )
    with_records = documents.where(F.col("well_formed") & ~F.col("accepted")).select(
        "path", "received_at",
        F.concat(F.col("problems").cast("string"), F.lit(" element(s) with a missing or unreadable number")).alias("reason"),
    )
    rejected = malformed.unionByName(with_records)
    accepted = documents.where(F.col("accepted")).select(
        "path", "file_name", "received_at", "feeds_reps", "feeds_dimensions", "feeds_sales"
    )
    return FeedBatch(documents, transactions, rosters, invalid, malformed, rejected, accepted)


def parse_feed_transactions(batch: FeedBatch) -> DataFrame:
    return batch.transactions.select(*TRANSACTION_COLUMNS)


def parse_feed_rosters(batch: FeedBatch) -> DataFrame:
    return batch.rosters.select(*ROSTER_COLUMNS)


def accepted_transactions(batch: FeedBatch) -> DataFrame:
    """Transaction rows of accepted files (all dimension-feeding files)."""
    return batch.transactions.where(F.col("accepted"))


def accepted_rosters(batch: FeedBatch) -> DataFrame:
    return batch.rosters.where(F.col("accepted"))


def ingest_feed_folder(batch: FeedBatch) -> DataFrame:
    """Sales rows of accepted sales files, with their file's received_at."""
    rows = accepted_transactions(batch).where(F.col("feeds_sales"))
    return rows.select(*INGESTED_COLUMNS)


def duplicate_feed_files(feed: DataFrame, folder: str = DROP_FOLDER) -> DataFrame:
    """Picked files whose bodies are identical byte for byte to another picked file's.

    Bodies are grouped by their SHA-256 digest and length; each group's
    first file is the earliest received, ties by path.
    """
    listed = list_feed_files(feed, folder).select(
        "path", "received_at", F.sha2(F.encode("body", "UTF-8"), 256).alias("digest"),
        F.octet_length("body").alias("bytes"),
    )
    groups = listed.groupBy("digest", "bytes").agg(
        F.count(F.lit(1)).alias("group_size"),
        F.min(F.struct("received_at", "path")).alias("first"),
    ).where(F.col("group_size") > 1)
    joined = listed.join(groups, ["digest", "bytes"])
    return joined.select("path", F.col("first.path").alias("first_path"), F.col("group_size").cast("bigint"))


def _quarter_index(year_col: F.Column, quarter_col: F.Column) -> F.Column:
    return year_col * 4 + quarter_col - 1


def late_feed_sales(ingested: DataFrame, session_time_zone: str = "UTC") -> DataFrame:
    """Accepted sales that arrive after their sale quarter ended (quarters_late >= 1)."""
    received_utc = F.to_utc_timestamp(F.col("received_at"), session_time_zone)
    sale_q = _quarter_index(F.year("sale_date"), F.quarter("sale_date"))
    recv_q = _quarter_index(F.year(received_utc), F.quarter(received_utc))
    rows = ingested.where(F.col("sale_date").isNotNull()).select(
        "path", "src_pos", "sale_date", "received_at", (recv_q - sale_q).cast("int").alias("quarters_late")
    )
    return rows.where(F.col("quarters_late") >= 1)
