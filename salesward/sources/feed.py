"""Raw feed files: listing, routing and XML parsing of a drop folder.

A feed is a DataFrame of (path, received_at, body): one row per delivered
file, its path relative to the drop folder.  It comes from a Parquet table
of delivered files (``read_feed_table``) or straight from storage
(``read_drop_folder``).  Each body is parsed whole with ``from_xml`` and a
fixed schema, so a file that is not well-formed is recognised as a unit and
can be quarantined whole -- reading the folder with a row tag would mix the
records of good and bad files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesward.functions import (
    parse_commission,
    parse_money,
    parse_quantity,
    parse_sale_date,
    parse_whole_number,
    strip_rep_prefix,
)
from salesward.schemas import CORRUPT_COLUMN, FEED_DOCUMENT
from salesward.sources.records import ROSTER_MARKER, SALES_MARKER

DROP_FOLDER = "inbox"
XML_OPTIONS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": CORRUPT_COLUMN,
    # Keep delivered text exactly, padding included.
    "ignoreSurroundingSpaces": "false",
}


def read_feed_table(spark: SparkSession, folder: str) -> DataFrame:
    """The table of delivered files ``<folder>/feed_files.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/feed_files.parquet")


def read_all_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Delivered files with the later rosters, kept in ``<folder>/roster_files.parquet``."""
    return read_feed_table(spark, folder).unionByName(spark.read.parquet(f"{folder.rstrip('/')}/roster_files.parquet"))


BINARY_FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"


def relative_to(path_col: F.Column, root: str) -> F.Column:
    """The part of a file URI after ``root`` ('file:/a/drop/inbox/x.xml' -> 'inbox/x.xml')."""
    base = root.split("://", 1)[-1]
    base = base[len("file:"):] if base.startswith("file:") else base
    base = "/" + base.strip("/") + "/"
    return F.substring(path_col, F.instr(path_col, base) + len(base), 1 << 30)


def as_feed_rows(files: DataFrame, root: str) -> DataFrame:
    """Binary file rows as feed rows: (path relative to root, received_at, body)."""
    return files.select(
        relative_to(F.col("path"), root).alias("path"),
        F.col("modificationTime").alias("received_at"),
        F.decode(F.col("content"), "UTF-8").alias("body"),
    )


def read_drop_folder(spark: SparkSession, root: str) -> DataFrame:
    """Read every file under ``root`` as (path, received_at, body).

    ``path`` is relative to ``root``; ``received_at`` is the file's
    modification time.  Listing is recursive so that the picking rules of
    ``list_feed_files`` decide what loads.
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(root)
    return as_feed_rows(files, root)


def stream_drop_folder(spark: SparkSession, root: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A streaming DataFrame of files arriving anywhere under ``root``, as feed rows."""
    reader = spark.readStream.format("binaryFile").schema(BINARY_FILE_SCHEMA).option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return as_feed_rows(reader.load(root), root)


def list_feed_files(feed: DataFrame, folder: str = DROP_FOLDER) -> DataFrame:
    """Files a non-recursive scan of ``folder`` picks: '*.xml' directly inside it.

    Adds file_name (the part after the folder) and the routing flags:
    feeds_reps for roster files, feeds_dimensions (products and customers)
    for every other file, feeds_sales for sales files.  Matching is on the
    file name only and case-sensitive.
    """
    prefix = folder.rstrip("/") + "/"
    picked = feed.where(
        F.col("path").startswith(prefix) & F.col("path").endswith(".xml")
        & ~F.substring(F.col("path"), len(prefix) + 1, 1 << 30).contains("/")
    )
    name = F.substring(F.col("path"), len(prefix) + 1, 1 << 30)
    return picked.select(
        "path",
        name.alias("file_name"),
        "received_at",
        "body",
        name.contains(ROSTER_MARKER).alias("feeds_reps"),
        (~name.contains(ROSTER_MARKER)).alias("feeds_dimensions"),
        name.contains(SALES_MARKER).alias("feeds_sales"),
    )


def _first(arr: F.Column) -> F.Column:
    return F.get(arr, 0)


def _first_of(structs: F.Column, field: str) -> F.Column:
    """Text of the first ``<structs>/<field>`` element in document order."""
    lists = F.transform(structs, lambda s: F.coalesce(s[field], F.array().cast("array<string>")))
    return F.get(F.flatten(lists), 0)


def txn_fields(t: F.Column) -> dict[str, F.Column]:
    """Delivered text of one <txn> element: first element at each path, NULL when absent."""
    totals = F.flatten(F.transform(t["sale"], lambda s: F.coalesce(s["total"], F.array().cast(
        "array<struct<_VALUE:string,_currency:string>>"))))
    first_total = F.get(totals, 0)
    return {
        "raw_txn_id": t["_txnID"],
        "raw_rep_id": t["_repID"],
        "customer_name": _first(t["customer"]),
        "country": _first(t["country"]),
        "product_name": _first_of(t["sale"], "product"),
        "raw_date": _first_of(t["sale"], "date"),
        "raw_qty": _first_of(t["sale"], "qty"),
        # An element with attributes but no text is present: its text is ''.
        "raw_total": F.when(F.size(totals) > 0, F.coalesce(first_total["_VALUE"], F.lit(""))),
        "currency": first_total["_currency"],
    }


def rep_fields(r: F.Column) -> dict[str, F.Column]:
    """Delivered text of one <rep> element."""
    return {
        "rid": r["_rID"],
        "first_name": _first_of(r["name"], "first"),
        "last_name": _first_of(r["name"], "sur"),
        "territory": _first(r["territory"]),
        "raw_commission": _first(r["commission"]),
    }


def txn_is_invalid(t: F.Column) -> F.Column:
    """A sales element whose quantity or total is missing or not a number."""
    f = txn_fields(t)
    return parse_quantity(f["raw_qty"]).isNull() | parse_money(f["raw_total"]).isNull()


def rep_is_invalid(r: F.Column) -> F.Column:
    """A roster element whose rID or commission is missing or not a number."""
    f = rep_fields(r)
    return parse_whole_number(strip_rep_prefix(f["rid"])).isNull() | parse_commission(f["raw_commission"]).isNull()


def _is_xml(body: F.Column) -> F.Column:
    """Whether a whole text is well-formed XML.

    Spark's parser stops at the end of the root element and SQL patterns can't
    judge what follows, so a real parser reads each file once more.
    """

    def well_formed(bodies: "pd.Series") -> "pd.Series":
        from xml.parsers import expat

        def check(body: str | None) -> bool:
            try:
                expat.ParserCreate("utf-8").Parse((body or "").encode("utf-8", "surrogatepass"), True)
            except (expat.ExpatError, ValueError):
                return False
            return True

        return bodies.map(check).astype(bool)

    return F.pandas_udf(well_formed, "boolean", F.PandasUDFType.SCALAR)(body)


def parse_documents(listed: DataFrame) -> DataFrame:
    """Parse each picked body whole and screen the file in its own row.

    ``well_formed`` is false for broken XML; ``problems`` counts the
    elements with a missing or unreadable required number (sales elements
    of sales files, rep elements of roster files); a file is ``accepted``
    when it is well-formed without problems.  Each file is one row, so the
    screening needs no join or shuffle.
    """
    doc = F.from_xml(F.col("body"), FEED_DOCUMENT, XML_OPTIONS)
    parsed = listed.withColumn("_doc", doc)
    parsed = parsed.withColumn(
        "well_formed", F.col(f"_doc.{CORRUPT_COLUMN}").isNull() & _is_xml(F.col("body"))
    ).drop("body")
    bad_txns = F.size(F.filter(F.coalesce(F.col("_doc.txn"), F.array()), txn_is_invalid))
    bad_reps = F.size(F.filter(F.coalesce(F.col("_doc.rep"), F.array()), rep_is_invalid))
    problems = F.when(F.col("feeds_sales"), bad_txns).when(F.col("feeds_reps"), bad_reps).otherwise(F.lit(0))
    parsed = parsed.withColumn("problems", F.when(F.col("well_formed"), problems))
    return parsed.withColumn("accepted", F.col("well_formed") & (F.col("problems") == 0))


def transaction_elements(documents: DataFrame) -> DataFrame:
    """One row per <txn> child of the root of well-formed dimension-feeding files."""
    rows = documents.where(F.col("well_formed") & F.col("feeds_dimensions")).select(
        "path", "received_at", "feeds_sales", "accepted", F.posexplode("_doc.txn").alias("_i", "t")
    )
    fields = txn_fields(F.col("t"))
    return rows.select(
        "path", (F.col("_i") + 1).cast("bigint").alias("src_pos"), "received_at", "feeds_sales", "accepted",
        *[c.alias(name) for name, c in fields.items()],
    )


def typed_transactions(elements: DataFrame) -> DataFrame:
    """Feed transaction rows typed exactly like staged transactions."""
    return elements.select(
        "path",
        "src_pos",
        "received_at",
        "feeds_sales",
        "accepted",
        parse_whole_number("raw_txn_id").alias("txn_id"),
        parse_whole_number("raw_rep_id").alias("rep_id"),
        "customer_name",
        "country",
        "product_name",
        parse_sale_date("raw_date").alias("sale_date"),
        parse_quantity("raw_qty").alias("quantity"),
        parse_money("raw_total").alias("total_amount"),
        "currency",
        "raw_qty",
        "raw_total",
    )


def roster_elements(documents: DataFrame) -> DataFrame:
    """One typed row per <rep> child of the root of well-formed roster files."""
    rows = documents.where(F.col("well_formed") & F.col("feeds_reps")).select(
        "path", "received_at", "accepted", F.posexplode("_doc.rep").alias("_i", "r")
    )
    f = rep_fields(F.col("r"))
    return rows.select(
        "path",
        (F.col("_i") + 1).cast("bigint").alias("src_pos"),
        "received_at",
        "accepted",
        f["rid"].alias("rid"),
        parse_whole_number(strip_rep_prefix(f["rid"])).alias("rep_id"),
        f["first_name"].alias("first_name"),
        f["last_name"].alias("last_name"),
        f["territory"].alias("territory"),
        parse_commission(f["raw_commission"]).alias("commission"),
        f["raw_commission"].alias("raw_commission"),
    )
