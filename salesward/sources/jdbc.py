"""Read fact tables back from an external relational database over JDBC.

Reads are split into parallel range queries on a numeric column
(``sale_year`` for both facts); filters and column selections on the
result are pushed into the database's SQL by Spark.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, url: str, table: str, properties: dict[str, str] | None = None,
               partition_column: str | None = None, lower: int | None = None, upper: int | None = None,
               partitions: int = 8) -> DataFrame:
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    if partition_column is not None and lower is not None and upper is not None:
        reader = (reader.option("partitionColumn", partition_column).option("lowerBound", lower)
                  .option("upperBound", upper).option("numPartitions", partitions))
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    return reader.load()


def read_facts(spark: SparkSession, url: str, properties: dict[str, str] | None = None, prefix: str = "",
               first_year: int = 0, last_year: int = 2100) -> tuple[DataFrame, DataFrame]:
    """(product_facts, rep_facts) as stored in the database, read in parallel by year."""
    return (
        read_table(spark, url, f"{prefix}product_facts", properties, "sale_year", first_year, last_year),
        read_table(spark, url, f"{prefix}rep_facts", properties, "sale_year", first_year, last_year),
    )
