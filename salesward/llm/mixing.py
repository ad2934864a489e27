"""Mix sources to target weights by systematic sampling."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesward.llm.graph import settled

WORD = r"[^\x20\x09-\x0D]+"
#: Blocks that a source's documents are ranked in: by size (16 bands per doubling), then by a hash of the id.
BANDS_PER_DOUBLING, SALTS = 16, 32


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = (3, 1, 2), share: float = 1.5, most: float = 2.0) -> DataFrame:
    """Target size of each source: (source, source_size, target).

    ``sizes`` has one row per document (source, size).  Sources in code point
    order, null last, take the weights in turn and split ``share`` times the
    total size by weight.  No target passes ``most`` times its source's size;
    what is cut off goes to the other sources by weight.  The common level per
    weight is found among the sources sorted by the level at which each fills up.
    """
    names = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    turn = F.pmod(F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1, F.lit(len(weights)))
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (turn + 1).cast("int"))
    named = names.withColumn("weight", weight).withColumn("cap", most * F.col("source_size"))
    filling = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    earlier, every = filling.rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy()
    left = F.sum("source_size").over(every) * share - F.coalesce(F.sum("cap").over(earlier), F.lit(0.0))
    weights_left = F.sum("weight").over(every) - F.coalesce(F.sum("weight").over(earlier), F.lit(0.0))
    level = named.withColumn("level", left / weights_left)
    level = level.withColumn("level", F.min(F.when(F.col("level") <= F.col("cap") / F.col("weight"), F.struct(F.col("cap") / F.col("weight"), "level"))).over(every)["level"])
    target = F.least(F.col("cap"), F.coalesce(F.col("level"), F.lit(float("inf"))) * F.col("weight"))
    return level.select("source", "source_size", target.alias("target"))


def _offset(source: Column, seed: int) -> Column:
    """One number in [0, 1) for each source and seed."""
    return F.pmod(F.xxhash64(F.coalesce(source, F.lit("")), source.isNull(), F.lit(seed)), F.lit(1 << 30)) / float(1 << 30)


def mix_sources(documents: DataFrame, weights: tuple[float, ...] = (3, 1, 2), share: float = 1.5, most: float = 2.0, seed: int = 7, carried: tuple[str, ...] = ()) -> DataFrame:
    """How often each document enters the mix: (doc_id, source, size, source_size, target, copies) and the columns named in ``carried``.

    ``size`` is the number of words of the text (null: 0).  Within a source
    every document expects target / source_size copies; running sums of these
    expectations start at one random offset per source, and a document enters
    once for every whole number that its step crosses.  Documents are summed in
    order of size, so the words taken stay within about one document of the
    target.  A null source is a source of its own; repeated ids count as separate
    documents; a source without words takes nothing; an empty table gives no rows.
    """
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    sized = settled(documents.select("doc_id", "source", size.alias("size"), *carried))
    targets = source_targets(sized, weights, share, most)
    band = F.floor(F.log2(F.col("size") + 1) * BANDS_PER_DOUBLING).cast("int")
    blocked = sized.withColumns({"band": band, "salt": F.pmod(F.xxhash64("doc_id"), F.lit(SALTS)).cast("int")})
    block = ["source", "band", "salt"]
    counts = blocked.groupBy(block).agg(F.count("*").alias("n"))
    before = F.sum("n").over(Window.partitionBy("source").orderBy("band", "salt")) - F.col("n")
    starts = (
        counts.select(*block, before.alias("before")).alias("c")
        .join(targets.alias("t"), F.col("c.source").eqNullSafe(F.col("t.source")))
        .select("c.*", "t.source_size", "t.target")
    )
    ranked = blocked.withColumn("place", F.row_number().over(Window.partitionBy(block).orderBy("size", "doc_id")))
    placed = (
        ranked.alias("r")
        .join(starts.alias("s"), F.col("r.source").eqNullSafe(F.col("s.source")) & (F.col("r.band") == F.col("s.band")) & (F.col("r.salt") == F.col("s.salt")))
        .select("r.doc_id", "r.source", "r.size", "s.source_size", "s.target", (F.col("s.before") + F.col("r.place")).alias("rank"), *[f"r.{name}" for name in carried])
    )
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    step = lambda rank: F.floor(rank * rate + _offset(F.col("source"), seed))
    copies = (step(F.col("rank")) - step(F.col("rank") - 1)).cast("int")
    return placed.select("doc_id", "source", "size", "source_size", "target", copies.alias("copies"), *carried)
