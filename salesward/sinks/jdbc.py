"""Export the fact tables to an external relational database over JDBC.

Rows are written by the executors in parallel, ``batchsize`` rows per
statement.  Each partition commits on its own, so a failed export can
leave part of a table behind: export into new tables and switch readers
over afterwards, or truncate and rerun -- the export is idempotent because
the facts are rebuilt whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

FACT_COLUMN_TYPES = {
    "product_facts": (
        "product_id BIGINT, product_name VARCHAR(400), total_amount_sold DECIMAL(28,2), quarter VARCHAR(8), "
        "sale_year INTEGER, total_units_sold_per_region BIGINT, territory VARCHAR(200)"
    ),
    "rep_facts": (
        "rep_name VARCHAR(400), total_amount_sold DECIMAL(28,2), average_amount_sold DOUBLE PRECISION, "
        "quarter VARCHAR(8), sale_year INTEGER"
    ),
}


def write_table(df: DataFrame, url: str, table: str, properties: dict[str, str] | None = None,
                column_types: str | None = None, batch_size: int = 10000, mode: str = "overwrite",
                partitions: int | None = None) -> None:
    """Write ``df`` into ``table`` at ``url``; connection settings come from the caller."""
    out = df.repartition(partitions) if partitions else df
    writer = out.write.format("jdbc").option("url", url).option("dbtable", table).option("batchsize", batch_size)
    if column_types:
        writer = writer.option("createTableColumnTypes", column_types)
    for key, value in (properties or {}).items():
        writer = writer.option(key, value)
    writer.mode(mode).save()


def export_facts(product_facts: DataFrame, rep_facts: DataFrame, url: str,
                 properties: dict[str, str] | None = None, prefix: str = "") -> None:
    """Copy both fact tables into the database, replacing earlier copies."""
    write_table(product_facts, url, f"{prefix}product_facts", properties, FACT_COLUMN_TYPES["product_facts"])
    write_table(rep_facts, url, f"{prefix}rep_facts", properties, FACT_COLUMN_TYPES["rep_facts"])
