"""Gap-free load-order numbering that scales with the data.

A surrogate key in load order is the rank of a row in a total order such as
(src_file, src_pos).  ``row_number()`` over an unpartitioned window would
push every row through one task, and a window per file would put a whole
file -- which may hold a large share of all rows -- into one task.  Instead:

* ``prefix_sums`` range-partitions rows on the order columns into a fixed
  number of partitions (range bounds come from a sample, so a hot key range
  is split), takes a running sum inside each partition, and adds each
  partition's offset -- the totals of the partitions before it, one row per
  partition, broadcast with a size bounded by the partition count;
* ``number_rows`` is the running count of that scheme;
* ``number_kinds`` serves rows located by a group and an integer position (a
  file and the element's place in it): positions are cut into bounded chunks,
  only the one-row-per-chunk size table goes through ``prefix_sums``, and rows
  are counted inside their chunk.  It gives several numbers in one pass, each
  to its own kind of rows; ``number_by_position`` gives one to all;
* ``number_in_place`` gives the same numbers without moving the rows of chunks
  whose positions follow each other: there, the first number of the chunk and
  the position tell the number;
* ``ranks_at`` ranks a few of the numbered rows among others, of which it moves
  one bit each.

The range-partitioned rows are persisted once so that the totals and the
running sums read the very same partitioning (range bounds drawn from a
sample of shuffled input could differ between two evaluations); a lost block
is recomputed through the same exchange, whose bounds are fixed once drawn.
The fixed partition count keeps adaptive execution from coalescing it.
Numbers depend only on the order columns, never on partitioning or run.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesward.sinks.publish import written


def _partition_count(df: DataFrame, requested: int | None) -> int:
    if requested:
        return int(requested)
    conf = df.sparkSession.conf
    return max(1, int(conf.get("spark.sql.shuffle.partitions")))


def number_rows(
    df: DataFrame,
    order_cols: list[str],
    id_col: str,
    start: int = 1,
    num_partitions: int | None = None,
) -> DataFrame:
    """Add ``id_col`` = start, start+1, ... following ``order_cols``, without gaps.

    ``order_cols`` must order the rows totally (ties get arbitrary but
    distinct numbers).  NULLs sort first.
    """
    counted = prefix_sums(df.withColumn("_row_one", F.lit(1)), order_cols, {"_row_before": "_row_one"}, num_partitions)
    return counted.withColumn(id_col, (F.col("_row_before") + F.lit(start)).cast("bigint")).drop(
        "_row_one", "_row_before"
    )


def number_within_groups(
    df: DataFrame,
    group_cols: list[str],
    order_cols: list[str],
    id_col: str,
    num_partitions: int | None = None,
) -> DataFrame:
    """Rank rows 1, 2, 3 ... within each group, following ``order_cols``.

    For groups that may be very large (all reps of a year).  The rows are
    numbered globally by (group, order) with ``number_rows``; each group's
    first number comes from a grouped ``min`` -- one row per group -- and is
    subtracted.  No group is ever gathered into one task.
    """
    numbered = number_rows(df, group_cols + order_cols, "_grp_n", num_partitions=num_partitions)
    firsts = numbered.groupBy(*group_cols).agg(F.min("_grp_n").alias("_grp_first"))
    joined = numbered.join(firsts, [numbered[c].eqNullSafe(firsts[c]) for c in group_cols])
    for c in group_cols:
        joined = joined.drop(firsts[c])
    return joined.withColumn(id_col, (F.col("_grp_n") - F.col("_grp_first") + 1).cast("int")).drop(
        "_grp_n", "_grp_first"
    )


CHUNK_POSITIONS = 1 << 16


def prefix_sums(df: DataFrame, order_cols: list[str], sums: dict[str, str],
                num_partitions: int | None = None) -> DataFrame:
    """Add, for each ``sums`` entry, the sum of its column over all rows before this one in ``order_cols``.

    ``sums`` names the new columns and those they add up.  Rows are
    range-partitioned on the order and persisted; the running sum inside a
    partition is a window over that partition alone, and each partition's
    offset comes from the per-partition totals (one row per partition,
    broadcast).  See the module docstring.
    """
    n = _partition_count(df, num_partitions)
    ranged = (
        df.repartitionByRange(n, *order_cols)
        .withColumn("_sum_part", F.spark_partition_id())
        .persist(StorageLevel.MEMORY_AND_DISK)
    )
    totals = ranged.groupBy("_sum_part").agg(*[F.sum(column).alias(f"_sum_total_{out}") for out, column in sums.items()])
    earlier = Window.orderBy("_sum_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("_sum_part", *[
        F.coalesce(F.sum(f"_sum_total_{out}").over(earlier), F.lit(0)).alias(f"_sum_offset_{out}") for out in sums
    ])
    inside = Window.partitionBy("_sum_part").orderBy(*order_cols).rowsBetween(Window.unboundedPreceding, -1)
    before = {
        out: (F.col(f"_sum_offset_{out}") + F.coalesce(F.sum(column).over(inside), F.lit(0))).cast("bigint")
        for out, column in sums.items()
    }
    return ranged.join(F.broadcast(offsets), "_sum_part").select(*df.columns, *[c.alias(out) for out, c in before.items()])


def number_kinds(
    df: DataFrame,
    group_cols: list[str],
    pos_col: str,
    kinds: dict[str, tuple[Column, int]],
    chunk_positions: int = CHUNK_POSITIONS,
) -> DataFrame:
    """Number several kinds of rows in one pass, each by (group_cols, pos_col).

    ``kinds`` gives, for each new column, which rows it numbers and its first
    number; other rows have null there.  Rows are located by a group (such as
    a file) and an integer position in it, neither of them null.  Positions
    are cut into chunks of ``chunk_positions``; the rows of one chunk are
    counted by a window over that chunk alone, and each chunk's offset is a
    prefix sum over the chunk sizes -- a table with one row per chunk.
    Nothing is sampled or persisted at row level, every expression is
    deterministic, and a group holding a large share of the rows is spread
    over many chunks instead of one task.
    """
    keys = [*group_cols, "_pos_chunk"]
    counts = {name: F.coalesce(condition, F.lit(False)).cast("bigint") for name, (condition, _) in kinds.items()}
    chunked = df.select("*", F.floor(F.col(pos_col) / chunk_positions).alias("_pos_chunk"),
                        *[c.alias(f"_is_{name}") for name, c in counts.items()])
    sizes = chunked.groupBy(*keys).agg(*[F.sum(f"_is_{name}").alias(f"_size_{name}") for name in kinds])
    offsets = prefix_sums(sizes, keys, {f"_before_{name}": f"_size_{name}" for name in kinds})
    in_chunk = Window.partitionBy(*keys).orderBy(pos_col).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    counted = chunked.select("*", *[F.sum(f"_is_{name}").over(in_chunk).alias(f"_nth_{name}") for name in kinds])
    # Plain equality, so that the join reuses the partitioning of the window.
    joined = counted.join(offsets.select(*keys, *[f"_before_{name}" for name in kinds]), keys)
    numbers = {
        name: F.when(F.col(f"_is_{name}") == 1, F.col(f"_before_{name}") + F.col(f"_nth_{name}") + F.lit(first - 1))
        for name, (_, first) in kinds.items()
    }
    return joined.select(*df.columns, *[c.cast("bigint").alias(name) for name, c in numbers.items()])


def number_by_position(
    df: DataFrame,
    group_cols: list[str],
    pos_col: str,
    id_col: str,
    start: int = 1,
    chunk_positions: int = CHUNK_POSITIONS,
) -> DataFrame:
    """Number rows 1..n (from ``start``) by (group_cols, pos_col), deterministically; see ``number_kinds``."""
    return number_kinds(df, group_cols, pos_col, {id_col: (F.lit(True), start)}, chunk_positions)


def _shifted(bits: Column | str, places: Column) -> Column:
    """``bits`` (a bigint) moved left by a number of places that differs by row."""
    return F.call_function("shiftleft", F.col(bits) if isinstance(bits, str) else bits, places)


def number_in_place(df: DataFrame, group_cols: list[str], pos_col: str, id_col: str,
                    chunk_positions: int = CHUNK_POSITIONS) -> DataFrame:
    """Number rows 1..n by (group_cols, pos_col), as ``number_by_position`` does, but leave most rows where they are.

    A chunk is even if it holds each position from its first to its last once.
    A bit for each of 64 neighbouring positions shows that, so only one row per
    64 is shuffled.  The chunks are written, so that Spark sees how small they
    are and broadcasts them; only rows of uneven chunks are gathered and counted.
    """
    keys = [*group_cols, "_pos_chunk"]
    position = F.col(pos_col)
    chunked = df.withColumn("_pos_chunk", F.floor(position / chunk_positions))
    bit = _shifted(F.lit(1).cast("bigint"), F.pmod(position, F.lit(64)).cast("int"))
    marks = chunked.groupBy(*keys, F.floor(position / 64).alias("_mark")).agg(
        F.count(F.lit(1)).alias("_n"), F.bit_or(bit).alias("_bits"), F.min(position).alias("_first"), F.max(position).alias("_last"))
    length = F.max("_last") - F.min("_first") + 1
    chunks = marks.groupBy(*keys).agg(
        F.sum("_n").alias("_size"), F.min("_first").alias("_first"),
        ((F.sum(F.bit_count("_bits")) == F.sum("_n")) & (length == F.sum("_n"))).alias("_even"))
    chunks = written(prefix_sums(chunks, keys, {"_before": "_size"}).select(*keys, "_before", "_first", "_even"))

    placed = chunked.join(chunks, keys)
    in_chunk = Window.partitionBy(*keys).orderBy(pos_col)
    numbered = lambda rows, nth: rows.select(*df.columns, (F.col("_before") + nth).cast("bigint").alias(id_col))
    even = numbered(placed.where("_even"), position - F.col("_first") + 1)
    if chunks.where("not _even").isEmpty():
        return even
    return even.unionByName(numbered(placed.where("not _even"), F.row_number().over(in_chunk)))


def ranks_at(points: DataFrame, df: DataFrame, number_col: str, rank_col: str) -> DataFrame:
    """Add to each of ``points`` the rank of its ``number_col`` among those of ``df``, which hold no number twice.

    Of ``df``, only a bit for each number is kept, in one row per 64 numbers:
    the rank is the count of bits in the rows before and up to the number's own.
    """
    place = F.pmod(number_col, F.lit(64)).cast("int")
    row = F.floor(F.col(number_col) / 64).alias("_mark")
    marks = df.groupBy(row).agg(F.bit_or(_shifted(F.lit(1).cast("bigint"), place)).alias("_bits")).withColumn("_n", F.bit_count("_bits"))
    before = prefix_sums(marks, ["_mark"], {"_before": "_n"}).drop("_n")
    up_to = F.bit_count(_shifted("_bits", F.lit(63) - place))  # the bits of higher numbers fall out
    found = points.select("*", row).join(before, "_mark")
    return found.select(*points.columns, (F.col("_before") + up_to).cast("bigint").alias(rank_col))
