"""Keep-first / keep-last selection and keep-lowest-id deduplication.

All of these are aggregations, so Spark combines map-side before the
shuffle: a key that holds a large share of the rows is reduced to one
partial row per task before it is exchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def keep_last(df: DataFrame, key_cols: list[str], order_col: str) -> DataFrame:
    """One row per key: the row with the largest ``order_col`` (last listing wins)."""
    others = [c for c in df.columns if c not in key_cols]
    packed = F.max_by(F.struct(*[F.col(c) for c in others]), F.col(order_col)).alias("_kept")
    return df.groupBy(*key_cols).agg(packed).select(*key_cols, *[F.col(f"_kept.{c}").alias(c) for c in others])


def first_seen(df: DataFrame, key_cols: list[str], order_col: str, as_col: str) -> DataFrame:
    """Distinct keys with the smallest ``order_col`` at which each was seen."""
    return df.groupBy(*key_cols).agg(F.min(order_col).alias(as_col))


def lowest_ids(numbered: DataFrame, key_cols: list[str], number_col: str, id_col: str) -> DataFrame:
    """Keep the lowest number per key: the surviving id of each distinct key."""
    return numbered.groupBy(*key_cols).agg(F.min(number_col).alias(id_col))


def removed_numbers(numbered: DataFrame, key_cols: list[str], number_col: str) -> DataFrame:
    """The rows whose number keep-lowest deduplication deletes: all but the lowest of each key."""
    lowest = lowest_ids(numbered, key_cols, number_col, "_lowest")
    return numbered.join(lowest, key_cols).where(F.col(number_col) > F.col("_lowest")).drop("_lowest")
