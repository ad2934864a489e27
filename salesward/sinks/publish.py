"""Publish warehouse tables as views of the session catalog.

An overwrite in place can leave a table with half of its files.  So a load
writes its tables to a folder of its own, and only when all are written and
checked do the views of their names point there: readers see the old tables
until then, and a load that fails changes nothing.  Anyone can then query the
tables by name with ``spark.sql``.

Tables that grow are partitioned by ``batch``.  Writing a batch replaces the
partition of that name, so a batch that is written again changes nothing.

Views last as long as the session's catalog: with a Hive metastore across
sessions, else until the application ends.
"""

from __future__ import annotations

import datetime as dt
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesward.session import checkpoint_dir

FIRST_BATCH = "load"
#: How tables are stored: numbers as differences to the one before, which suits ids given in load order.
COMPACT = {"compression": "zstd", "parquet.writer.version": "v2"}


def new_version() -> str:
    """A folder name that sorts by creation time and never repeats."""
    now = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{now}-{uuid.uuid4().hex[:8]}"


def written(df: DataFrame) -> DataFrame:
    """Write ``df`` once to the shared work folder and read it back, for results that several steps use."""
    path = f"{checkpoint_dir(df.sparkSession)}/written-{new_version()}"
    df.write.options(**COMPACT).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@dataclass
class Tables:
    """Parquet tables in one folder, published or not."""

    spark: SparkSession
    folder: str

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}"

    def create(self, name: str, df: DataFrame, partition_by: list[str] | None = None) -> DataFrame:
        """Write a table that stays as it is, and read it back."""
        df.write.options(**COMPACT).partitionBy(*partition_by or []).parquet(self.path(name))
        rows = self.spark.read.schema(df.schema).parquet(self.path(name))
        if partition_by and rows.isEmpty():  # without partitions, a file must tell the columns
            df.limit(0).write.options(**COMPACT).mode("append").parquet(self.path(name))
        return rows

    def start(self, name: str, df: DataFrame) -> None:
        """Write the first batch of a table that grows."""
        df.write.options(**COMPACT).parquet(f"{self.path(name)}/batch={FIRST_BATCH}")

    def put(self, name: str, df: DataFrame, batch: str | int) -> None:
        """Add a batch to a table that grows, in place of an earlier one of that name."""
        writer = df.withColumn("batch", F.lit(batch)).write.partitionBy("batch").mode("overwrite")
        writer.options(**COMPACT, partitionOverwriteMode="dynamic").parquet(self.path(name))

    def read(self, name: str, but: str | None = None) -> DataFrame:
        """A table that grows, if need be without the batch ``but``."""
        rows = self.spark.read.parquet(self.path(name))
        return (rows if but is None else rows.where(F.col("batch") != but)).drop("batch")


@dataclass
class Warehouse:
    """Published tables: views in ``schema`` (by default the current one) over folders below ``root``."""

    spark: SparkSession
    root: str
    schema: str | None = None

    def _view(self, name: str) -> str:
        return ".".join(f"`{part}`" for part in (self.schema, name) if part)

    def new_tables(self) -> Tables:
        """A new folder for the tables of one load."""
        return Tables(self.spark, f"{self.root.rstrip('/')}/{new_version()}")

    def publish(self, tables: Tables, names: list[str]) -> None:
        """Point the views of these names to ``tables``.  Call it when all of them are written and checked.

        The views leave out ``batch`` and columns that begin with an underscore.
        """
        statements = []
        for name in names:
            columns = [f"`{c}`" for c in self.spark.read.parquet(tables.path(name)).columns if c != "batch" and c[0] != "_"]
            statements.append(
                f"CREATE OR REPLACE VIEW {self._view(name)} TBLPROPERTIES ('folder' = '{tables.folder}') "
                f"AS SELECT {', '.join(columns)} FROM parquet.`{tables.path(name)}`"
            )
        for statement in statements:
            self.spark.sql(statement)

    def has_table(self, name: str) -> bool:
        return self.spark.catalog.tableExists(self._view(name))

    def table(self, name: str) -> DataFrame:
        return self.spark.table(self._view(name))

    def published(self, name: str) -> Tables:
        """The tables that were published with ``name``, to add batches to them."""
        row = self.spark.sql(f"SHOW TBLPROPERTIES {self._view(name)} ('folder')").first()
        return Tables(self.spark, row["value"])
