"""Near-duplicate embeddings by iterative quantisation and multi-index Hamming tables.

Learned rotations turn vectors into balanced binary codes.  Every 16 bits of
code index one table; vectors that share a cell of any table are candidates,
and the original vectors decide.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesward.llm.graph import connected_components, settled, small
from salesward.llm.near_copies import whole_groups

ROTATION_BITS, ROTATIONS = 64, 6
TABLES = ROTATION_BITS * ROTATIONS // 16
#: Vectors of one cell that are compared in one group.
GROUP_ROWS = 1000


def learn_rotations(sample: np.ndarray, rounds: int = 30, seed: int = 3) -> np.ndarray:
    """Projections to ROTATIONS x 64 bits whose signs lose least: each alternates between codes and the best rotation to them."""
    rng = np.random.default_rng(seed)
    found = []
    for _ in range(ROTATIONS):
        size = sample.shape[1]
        start = rng.normal(size=(size, ROTATION_BITS))
        start = np.linalg.qr(start)[0] if size >= ROTATION_BITS else start / np.sqrt(size)
        projected, rotation = sample @ start, np.linalg.qr(rng.normal(size=(ROTATION_BITS, ROTATION_BITS)))[0]
        for _ in range(rounds if len(sample) else 0):
            left, _, right = np.linalg.svd(projected.T @ np.where(projected @ rotation >= 0, 1.0, -1.0))
            rotation = left @ right
        found.append(start @ rotation)
    return np.concatenate(found, 1)


def _unit_vectors(column: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows that hold a usable vector of ``size`` numbers, and those vectors at length 1."""
    lengths = column.value_lengths().fill_null(-1).to_numpy(zero_copy_only=False)
    rows = np.flatnonzero(lengths == size)
    flat = column.take(pa.array(rows)).flatten().cast(pa.float64()).fill_null(np.nan).to_numpy(zero_copy_only=False).reshape(-1, size)
    with np.errstate(all="ignore"):
        scale = np.abs(flat).max(1) if size and len(rows) else np.zeros(len(rows))
        good = np.isfinite(scale) & (scale > 0)
    flat = flat[good] / scale[good, None]
    return rows[good], flat / np.linalg.norm(flat, axis=1)[:, None]


def _by_length(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Usable vectors of each length, with their rows."""
    for size in filter(None, pc.unique(column.value_lengths()).to_pylist()):
        rows, vectors = _unit_vectors(column, size)
        if len(rows):
            yield size, rows, vectors


def _roots(count: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Smallest row joined to each row by the links (a, b)."""
    label = np.arange(count)
    while True:
        least = np.minimum(label[a], label[b])
        now = label.copy()
        np.minimum.at(now, a, least)
        np.minimum.at(now, b, least)
        now = now[now]
        if (now == label).all():
            return label
        label = now


def _links(groups: np.ndarray, table: np.ndarray, parts: np.ndarray, crossing: np.ndarray, codes: np.ndarray, vectors: np.ndarray, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of rows in one group whose cosine reaches the threshold; a pair counts only in the first table it shares."""
    left, right = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    rows, distance = np.arange(len(groups)), 0
    earlier = np.arange(TABLES) < table[:, None]
    while len(rows):
        distance += 1
        rows = rows[rows + distance < len(groups)]
        rows = rows[groups[rows] == groups[rows + distance]]
        a = rows[~crossing[rows] | (parts[rows] != parts[rows + distance])]
        a = a[~((codes[a] == codes[a + distance]) & earlier[a]).any(1)]
        a = a[np.einsum("ij,ij->i", vectors[a], vectors[a + distance]) >= threshold]
        left.append(a)
        right.append(a + distance)
    return np.concatenate(left), np.concatenate(right)


def near_embeddings(embeddings: DataFrame, threshold: float = 0.95, sample_rows: int = 20_000) -> DataFrame:
    """Links between vectors by cosine: (vec_id, n_links, component_id, kept).

    The rotations are learned from at most ``sample_rows`` vectors, drawn by a
    hash of the id; all vectors are indexed and searched, each length apart.
    At a cosine of 0.95 a pair shares a cell of some table in over 99 of 100
    cases, above that more often.  Equal vectors are linked and compared with
    others once.  ``component_id`` is the smallest vec_id reachable by links,
    itself included.  Null vectors, empty ones, those with null or non-finite
    numbers and zero vectors link with nothing.  Ids should be unique.  Cells
    with many vectors are compared in parts.
    """
    spark = embeddings.sparkSession
    rows = embeddings.select("vec_id", "embedding")
    sample = rows.where("size(embedding) > 0").orderBy(F.xxhash64("vec_id"), "vec_id").limit(sample_rows).select("embedding").toArrow()
    learned = {size: learn_rotations(vectors) for size, _, vectors in _by_length(sample["embedding"].combine_chunks()) if len(vectors) >= ROTATION_BITS}
    shared = spark.sparkContext.broadcast(learned)
    id_type = embeddings.schema["vec_id"].dataType.simpleString()

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rotations = dict(shared.value)
        for batch in batches:
            for size, kept, vectors in _by_length(batch.column("embedding")):
                if size not in rotations:
                    rotations = shared.value | {size: learn_rotations(np.zeros((0, size)))}
                codes = np.packbits(vectors @ rotations[size] >= 0, axis=1).view("<u2")
                cells = codes.astype(np.int64) + (np.arange(TABLES) << 16) + (size << 24)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("vec_id").take(pa.array(kept)),
                        pa.array([v.tobytes() for v in vectors], pa.binary()),
                        pa.array([c.tobytes() for c in codes], pa.binary()),
                        pa.array(cells.tolist(), pa.list_(pa.int64())),
                    ],
                    ["vec_id", "vector", "code", "cells"],
                )

    coded = rows.mapInArrow(code, f"vec_id {id_type}, vector binary, code binary, cells array<long>")
    coded = settled(coded.withColumn("digest", F.md5("vector")))
    equal = settled(coded.groupBy("digest").agg(F.min("vec_id").alias("head"), F.count("*").alias("copies")).where("copies > 1"))
    coded = coded.join(small(equal), "digest", "left").withColumns({"head": F.coalesce("head", "vec_id"), "copies": F.coalesce("copies", F.lit(1))})
    heads = coded.where("vec_id = head")
    cells = heads.select("vec_id", F.explode("cells").alias("cell"))
    large = cells.groupBy("cell").count().where(F.col("count") > GROUP_ROWS)
    spread = heads.withColumn("cell", F.explode("cells")).drop("cells").join(large, "cell", "left")
    parts = F.ceil(F.coalesce("count", F.lit(1)) / (GROUP_ROWS / 2)).cast("int")
    spread = spread.withColumn("part", F.pmod(F.xxhash64("vec_id"), parts).cast("int"))
    spread = spread.withColumn("other", F.explode(F.sequence(F.lit(0), parts - 1)))
    tiles = spread.select(
        F.xxhash64("cell", F.least("part", "other"), F.greatest("part", "other")).alias("group_key"),
        (F.shiftright("cell", 16) % 256).alias("table"), "part", (F.col("part") != F.col("other")).alias("crossing"), "vec_id", "copies", "vector", "code",
    )

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in whole_groups(batches, "group_key"):
            lengths = pc.binary_length(whole["vector"])
            for length in pc.unique(lengths).to_pylist():
                table = whole.filter(pc.equal(lengths, length))
                column = lambda name: table[name].to_numpy()
                vectors = np.frombuffer(b"".join(table["vector"].to_pylist())).reshape(len(table), -1)
                codes = np.frombuffer(b"".join(table["code"].to_pylist()), "<u2").reshape(-1, TABLES)
                a, b = _links(column("group_key"), column("table"), column("part"), column("crossing"), codes, vectors, threshold)
                counts, copies = np.zeros(len(vectors), np.int64), column("copies")
                np.add.at(counts, a, copies[b])
                np.add.at(counts, b, copies[a])
                linked = np.flatnonzero(counts)
                root = _roots(len(vectors), a, b)[linked]
                ids = table["vec_id"].combine_chunks()
                yield pa.RecordBatch.from_arrays([ids.take(pa.array(linked)), ids.take(pa.array(root)), pa.array(counts[linked])], ["a", "b", "n"])

    ready = tiles.repartition("group_key").sortWithinPartitions("group_key")
    links = settled(ready.mapInArrow(compare, f"a {id_type}, b {id_type}, n long"))
    counts = links.groupBy(F.col("a").alias("head")).agg(F.sum("n").alias("n_links"))
    components = connected_components(links).withColumnRenamed("node", "head")
    of_heads = small(settled(counts.join(components, "head", "left")))
    found = coded.select("vec_id", "head", "copies").join(of_heads, "head", "left")
    found = rows.select("vec_id").join(found, "vec_id", "left")
    component = F.coalesce("component", "head", "vec_id")
    n_links = F.coalesce("n_links", F.lit(0)) + F.coalesce("copies", F.lit(1)) - 1
    return found.select("vec_id", n_links.alias("n_links"), component.alias("component_id"), (F.col("vec_id") == component).alias("kept"))
