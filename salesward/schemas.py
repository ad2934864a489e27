"""Schemas of the record tables, the XML feeds and the published tables."""

from __future__ import annotations

from pyspark.sql import types as T

S = T.StringType()


def _arr(t: T.DataType) -> T.ArrayType:
    return T.ArrayType(t)


# Staged transaction rows (one per <txn> element).
STAGED_TRANSACTIONS = T.StructType([
    T.StructField("src_file", S),
    T.StructField("src_pos", T.LongType()),
    T.StructField("txn_id", T.LongType()),
    T.StructField("rep_id", T.LongType()),
    T.StructField("customer_name", S),
    T.StructField("country", S),
    T.StructField("product_name", S),
    T.StructField("sale_date", T.DateType()),
    T.StructField("quantity", T.IntegerType()),
    T.StructField("total_amount", T.DecimalType(18, 2)),
    T.StructField("currency", S),
])

# The four star-schema tables.
PRODUCTS = T.StructType([
    T.StructField("product_id", T.LongType()),
    T.StructField("product_name", S),
])
REPS = T.StructType([
    T.StructField("rep_id", T.LongType()),
    T.StructField("first_name", S),
    T.StructField("last_name", S),
    T.StructField("territory", S),
    T.StructField("commission", T.DoubleType()),
])
CUSTOMERS = T.StructType([
    T.StructField("customer_id", T.LongType()),
    T.StructField("customer_name", S),
    T.StructField("country", S),
])
SALES = T.StructType([
    T.StructField("sale_id", T.LongType()),
    T.StructField("txn_id", T.LongType()),
    T.StructField("product_id", T.LongType()),
    T.StructField("rep_id", T.LongType()),
    T.StructField("customer_id", T.LongType()),
    T.StructField("sale_date", T.DateType()),
    T.StructField("quantity", T.IntegerType()),
    T.StructField("total_amount", T.DecimalType(18, 2)),
])

# The two quarterly fact tables.
PRODUCT_FACTS = T.StructType([
    T.StructField("product_id", T.LongType()),
    T.StructField("product_name", S),
    T.StructField("total_amount_sold", T.DecimalType(28, 2)),
    T.StructField("quarter", S),
    T.StructField("sale_year", T.IntegerType()),
    T.StructField("total_units_sold_per_region", T.LongType()),
    T.StructField("territory", S),
])
REP_FACTS = T.StructType([
    T.StructField("rep_name", S),
    T.StructField("total_amount_sold", T.DecimalType(28, 2)),
    T.StructField("average_amount_sold", T.DoubleType()),
    T.StructField("quarter", S),
    T.StructField("sale_year", T.IntegerType()),
])

# XML read schemas.  Every element leaf is an array so that the FIRST
# occurrence of a repeated tag can be taken (Spark would otherwise keep the
# last); attributes carry a leading '_' and element text with attributes
# lands in '_VALUE'.
TXN_ELEMENT = T.StructType([
    T.StructField("_txnID", S),
    T.StructField("_repID", S),
    T.StructField("customer", _arr(S)),
    T.StructField("country", _arr(S)),
    T.StructField("sale", _arr(T.StructType([
        T.StructField("date", _arr(S)),
        T.StructField("product", _arr(S)),
        T.StructField("qty", _arr(S)),
        T.StructField("total", _arr(T.StructType([
            T.StructField("_VALUE", S),
            T.StructField("_currency", S),
        ]))),
    ]))),
])
REP_ELEMENT = T.StructType([
    T.StructField("_rID", S),
    T.StructField("name", _arr(T.StructType([
        T.StructField("first", _arr(S)),
        T.StructField("sur", _arr(S)),
    ]))),
    T.StructField("territory", _arr(S)),
    T.StructField("commission", _arr(S)),
])
CORRUPT_COLUMN = "_corrupt_record"
# A whole feed document: the root holds repeated <txn> or <rep> children.
FEED_DOCUMENT = T.StructType([
    T.StructField("txn", _arr(TXN_ELEMENT)),
    T.StructField("rep", _arr(REP_ELEMENT)),
    T.StructField(CORRUPT_COLUMN, S),
])

# The sales as they are stored, with the file that each came in.
STORED_SALES = T.StructType([*SALES, T.StructField("_file", S)])

PUBLISHED = {
    "products": PRODUCTS,
    "reps": REPS,
    "customers": CUSTOMERS,
    "sales": SALES,
    "product_facts": PRODUCT_FACTS,
    "rep_facts": REP_FACTS,
}


def conform(df, schema: T.StructType):
    """Select ``schema``'s columns in its order, cast to its types.

    Publishing goes through this so a table's layout never drifts with the
    plan that produced it; a missing column fails before anything is written.
    """
    from pyspark.sql import functions as F

    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
