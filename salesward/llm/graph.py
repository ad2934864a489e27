"""Connected components of an edge table, by rounds of joins and minima."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesward.session import checkpoint_dir

#: Rows of ids and numbers that may be broadcast.
BROADCAST_ROWS = 400_000


def settled(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into the shared checkpoint folder and continue from there."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def small(df: DataFrame) -> DataFrame:
    """Mark a computed table of a few narrow columns for broadcast if it has few rows; longer ones are joined by a shuffle."""
    return F.broadcast(df) if df.count() <= BROADCAST_ROWS else df


def _signature(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("node", "low").cast("decimal(38,0)"))).first())


def connected_components(edges: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """(node, component) for every node of an undirected edge table.

    ``component`` is the smallest node that can be reached.  Each round links
    every node to the smallest neighbour of its neighbours, first upward, then
    downward (alternating large and small stars); the table never grows, and a
    node with very many links only meets them in aggregations and in joins
    that adaptive execution can split.  Null and self links are ignored.
    """
    links = settled(
        edges.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("low"))
        .where(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col("node") != F.col("low")))
        .distinct()
    )
    seen = _signature(links)
    while True:
        both = links.unionByName(links.select(F.col("low").alias("node"), F.col("node").alias("low")))
        lowest = both.groupBy("node").agg(F.min("low").alias("m")).select("node", F.least("node", "m").alias("m"))
        large = both.where("low > node").join(lowest, "node").select(F.col("low").alias("node"), F.col("m").alias("low")).distinct()
        lowest = large.groupBy("node").agg(F.min("low").alias("m"))
        small = large.join(lowest, "node").where("low != m").select(F.col("low").alias("node"), F.col("m").alias("low"))
        links = settled(small.unionByName(lowest.withColumnRenamed("m", "low")).distinct())
        now = _signature(links)
        if now == seen:
            break
        seen = now
    roots = links.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct()
    return links.withColumnRenamed("low", "component").unionByName(roots)
