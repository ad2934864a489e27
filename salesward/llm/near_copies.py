"""Near-duplicate documents by HyperMinHash sketches, confirmed on full shingle sets.

A document's shingle hashes fall into 256 buckets; each register keeps the
leading zeros and four mantissa bits of the smallest hash of its bucket.
Documents that agree on a band of registers become candidates.  Candidates
travel with their texts to groups of bounded size, where the Jaccard
similarity is first estimated from the registers, corrected for chance
agreement, and then computed on the full sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salesward.llm.graph import connected_components, settled, small
from salesward.llm.text import hash_shingles, hash_words, mix, text_slices

REGISTERS = 256
#: Chance that two different smallest hashes leave the same register: equal leading zeros and equal mantissa.
_COLLISION = 1 / 3 / 16
#: Members of one group whose texts are compared, and whose sketches are.
GROUP_ROWS, SKETCH_ROWS = 400, 4000


def shingle_sets(texts: pa.Array, size: int) -> Iterator[np.ndarray]:
    """Sorted distinct shingle hashes of each text."""
    for _, _, data, offsets in text_slices(texts):
        words, before = hash_words(data, offsets)
        hashes, after = hash_shingles(words, before, size)
        for a, b in zip(after[:-1].tolist(), after[1:].tolist(), strict=True):
            found = np.sort(hashes[a:b])
            yield found[np.append(True, found[1:] != found[:-1])] if b > a else found


def registers(sets: list[np.ndarray]) -> np.ndarray:
    """One row of registers per set; 0 is an empty bucket."""
    out = np.zeros((len(sets), REGISTERS), np.uint8)
    row = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    if len(row):
        hashes = np.concatenate(sets)
        cell = row * REGISTERS + (hashes >> np.uint64(56)).astype(np.int64)
        first = np.flatnonzero(np.append(True, cell[1:] != cell[:-1]))
        mantissa, exponent = np.frexp((hashes[first] << np.uint64(8)).astype(np.float64) + 1)
        zeros = np.clip(65 - exponent, 1, 15)
        out.reshape(-1)[cell[first]] = zeros << 4 | np.minimum((mantissa - 0.5) * 32, 15).astype(np.int64)
    return out


def band_keys(sets: list[np.ndarray], table: np.ndarray, threshold: float) -> list[np.ndarray]:
    """Keys on which sets as similar as ``threshold`` agree at least once.

    Sets of up to 7 shingles differ by one at most: their keys are the whole
    set and the set without each shingle.  Larger sets are banded by size
    class, with more bands than shingles that may differ as long as 32 bands
    suffice; a set near the next class is banded there too.
    """
    keys: list[list[np.ndarray]] = [[] for _ in sets]
    counts = np.array([len(s) for s in sets], np.int64)
    for i in np.flatnonzero((counts > 1) & (counts < 8)):
        whole = mix(sets[i])
        keys[i].append(mix(np.append(whole.sum(), whole.sum() - whole)))
    kind = np.clip(np.frexp(counts.astype(float))[1] - 1, 0, 7)
    near = (counts >= threshold * 2.0 ** (kind + 1)) & (kind < 7)
    for level, bands in ((3, 8), (4, 16), (5, 16), (6, 32), (7, 32)):
        rows = np.flatnonzero((kind == level) | near & (kind == level - 1))
        if len(rows):
            words = table[rows].view(np.uint64).reshape(len(rows), bands, -1)
            weights = mix(np.arange(1, words.shape[2] + 1, dtype=np.uint64)) | np.uint64(1)
            hashed = mix((mix(words) * weights).sum(2) + np.arange(bands, dtype=np.uint64) + np.uint64(1000 * level))
            filled = words.any(2)
            for i, h, full in zip(rows.tolist(), hashed, filled, strict=True):
                keys[i].append(h[full])
    return [np.concatenate(k) if k else np.zeros(0, np.uint64) for k in keys]


def sketch(documents: DataFrame, size: int, threshold: float) -> DataFrame:
    """(doc_id, n_shingles, low, high, registers, keys): set size, a 128-bit sum of the set, its sketch and band keys."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), 1000):
                part = batch.slice(start, 1000)
                sets = list(shingle_sets(part.column("text"), size))
                table = registers(sets)
                keys = band_keys(sets, table, threshold)
                ends = np.cumsum([0, *map(len, keys)])
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column("doc_id"),
                        pa.array([len(s) for s in sets], pa.int64()),
                        pa.array(np.array([s.sum(dtype=np.uint64) for s in sets], np.uint64).view(np.int64)),
                        pa.array(np.array([mix(s).sum(dtype=np.uint64) for s in sets], np.uint64).view(np.int64)),
                        pa.array([r.tobytes() for r in table], pa.binary()),
                        pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(keys).view(np.int64))),
                    ],
                    ["doc_id", "n_shingles", "low", "high", "registers", "keys"],
                )

    id_type = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(run, f"doc_id {id_type}, n_shingles long, low long, high long, registers binary, keys array<long>")


def whole_groups(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Join batches sorted by ``key`` so that no group is cut; each table ends with a group."""
    waiting: list[pa.RecordBatch] = []
    for batch in batches:
        if not len(batch):
            continue
        keys = batch.column(key)
        last = pc.index(keys, keys[-1]).as_py()
        if last or waiting and waiting[-1].column(key)[-1] != keys[0]:
            ready = [*waiting, batch.slice(0, last)] if last else waiting
            yield pa.Table.from_batches(ready)
            waiting = []
        waiting.append(batch.slice(last))
    if waiting:
        yield pa.Table.from_batches(waiting)


def _may_link(a: np.ndarray, b: np.ndarray, count_a: np.ndarray, count_b: np.ndarray, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Whether sizes and estimate (within four standard errors) let sets be similar enough, and the estimate."""
    filled = ((a | b) > 0).sum(1)
    estimate = (((a == b) & (a > 0)).sum(1) / np.maximum(filled, 1) - _COLLISION) / (1 - _COLLISION)
    fits = np.minimum(count_a, count_b) >= threshold * np.maximum(count_a, count_b) - 1e-9
    return fits & (estimate >= threshold - 4 * np.sqrt(threshold * (1 - threshold) / np.maximum(filled, 1))), estimate


def _links(sets: list[np.ndarray], labels: list, threshold: float) -> list[tuple[int, int]]:
    """Links that join the members of one group as far as similar pairs do, most similar first.

    Members with equal labels count as joined.  A pair is skipped only if it is
    joined already, or if sizes or estimate rule it out.
    """
    parent = list(range(len(sets)))

    def root(i: int) -> int:
        while parent[i] != i:
            parent[i] = i = parent[parent[i]]
        return i

    first: dict = {}
    for i, label in enumerate(labels):
        parent[i] = first.setdefault(label, i)
    counts = np.array([len(s) for s in sets], float)
    table = registers(sets)
    found = []
    for i in range(len(sets) - 1):
        likely, estimate = _may_link(table[i + 1 :], table[i : i + 1], counts[i + 1 :], counts[i], threshold)
        close = np.flatnonzero(likely)
        found.append((np.full(len(close), i), close + i + 1, estimate[close]))
    if not found:
        return []
    a, b, estimate = (np.concatenate(x) for x in zip(*found, strict=True))
    links = []
    for k in np.argsort(-estimate, kind="stable").tolist():
        i, j = int(a[k]), int(b[k])
        if root(i) != root(j):
            both = np.sort(np.concatenate([sets[i], sets[j]]))
            shared = int((both[1:] == both[:-1]).sum())
            if 1000 * shared >= round(1000 * threshold) * (len(both) - shared):
                parent[root(j)] = root(i)
                links.append((i, j))
    return links


def _verified(groups: DataFrame, documents: DataFrame, size: int, threshold: float) -> DataFrame:
    """Links (a, b) within groups of (group_key, doc_id, label), confirmed on the full texts."""
    rows = documents.select("doc_id", "text").join(small(groups), "doc_id").repartition("group_key").sortWithinPartitions("group_key")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "group_key"):
            keys = table["group_key"].to_numpy()
            cuts = [0, *(np.flatnonzero(keys[1:] != keys[:-1]) + 1).tolist(), len(keys)]
            ids, labels = table["doc_id"], table["label"].to_pylist()
            pairs = []
            for start, end in zip(cuts[:-1], cuts[1:], strict=True):
                if end > start + 1:
                    sets = list(shingle_sets(table["text"].slice(start, end - start), size))
                    pairs += [(start + i, start + j) for i, j in _links(sets, labels[start:end], threshold)]
            left, right = (pa.array([p[k] for p in pairs], pa.int64()) for k in (0, 1))
            yield pa.RecordBatch.from_arrays([pc.take(ids, left).combine_chunks(), pc.take(ids, right).combine_chunks()], ["a", "b"])

    id_type = documents.schema["doc_id"].dataType.simpleString()
    return settled(rows.select("group_key", "doc_id", "label", "text").mapInArrow(run, f"a {id_type}, b {id_type}"))


def _plausible(groups: DataFrame, sketches: DataFrame, threshold: float) -> DataFrame:
    """The rows of (group_key, doc_id, label) whose sketch may link with that of another label in the group, with their number ``n`` in it."""
    rows = groups.join(sketches.select("doc_id", "n_shingles", "registers").dropDuplicates(["doc_id"]), "doc_id")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "group_key"):
            keys, counts = table["group_key"].to_numpy(), table["n_shingles"].to_numpy()
            labels = table["label"].combine_chunks().dictionary_encode().indices.to_numpy()
            sketch = np.frombuffer(b"".join(table["registers"].to_pylist()), np.uint8).reshape(-1, REGISTERS)
            likely, rows, distance = np.zeros(len(keys), bool), np.arange(len(keys)), 0
            while len(rows):
                distance += 1
                rows = rows[rows + distance < len(keys)]
                rows = rows[keys[rows] == keys[rows + distance]]
                apart = rows[labels[rows] != labels[rows + distance]]
                for start in range(0, len(apart), 4096):
                    a = apart[start : start + 4096]
                    a = a[_may_link(sketch[a], sketch[a + distance], counts[a], counts[a + distance], threshold)[0]]
                    likely[a] = likely[a + distance] = True
            cuts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
            number = np.repeat(np.add.reduceat(likely.astype(np.int64), cuts), np.diff(np.append(cuts, len(keys))))
            found = table.select(["group_key", "doc_id", "label"]).append_column("n", pa.array(number))
            yield from found.filter(pa.array(likely)).to_batches()

    ready = rows.repartition("group_key").sortWithinPartitions("group_key")
    return settled(ready.select("group_key", "doc_id", "label", "n_shingles", "registers").mapInArrow(run, T.StructType([*groups.schema, T.StructField("n", T.LongType())])))


def _parts(column: str, count: str):
    return F.pmod(F.xxhash64(column, F.lit(3)), F.greatest(F.lit(1), F.ceil(F.col(count) / (GROUP_ROWS / 2)))).cast("int")


def _tiles(groups: DataFrame, limit: int) -> DataFrame:
    """Deal groups of (group_key, n, doc_id, label) with ``n`` rows, more than ``limit``, out to smaller ones in which rows of different labels still meet.

    The rows of a group's most frequent label need not meet each other: each
    goes to as many groups as the other labels fill, mostly one, and only the
    others are repeated.
    """
    large = groups.where(F.col("n") > limit)
    labels = large.groupBy("group_key", "n", "label").agg(F.count("*").alias("same"))
    common = labels.groupBy("group_key", "n").agg(F.max("same").alias("same"), F.max_by("label", F.struct("same", "label")).alias("common"))
    inner, outer = (F.ceil(rows / (limit / 2)).cast("int") for rows in (F.col("same"), F.col("n") - F.col("same")))
    common = settled(common.where("same < n").select("group_key", "common", inner.alias("inner"), outer.alias("outer")))

    dealt = large.join(small(common), "group_key").withColumn("inside", F.col("label") == F.col("common"))
    spread = F.xxhash64("doc_id", F.lit(3))
    part = F.when(F.col("inside"), F.pmod(spread, "inner")).otherwise(F.col("inner") + F.pmod(spread, "outer")).cast("int")
    others = F.sequence(F.when(F.col("inside"), F.col("inner")).otherwise(0), F.col("inner") + F.col("outer") - 1)
    met = dealt.withColumn("part", part).withColumn("other", F.explode(F.array_remove(others, F.col("part"))))
    tiles = met.select(F.xxhash64("group_key", F.least("part", "other"), F.greatest("part", "other")).alias("group_key"), "doc_id", "label")
    return groups.where(F.col("n") <= limit).select(tiles.columns).unionByName(tiles)


def near_copies(documents: DataFrame, threshold: float = 0.8, size: int = 5) -> DataFrame:
    """Components of near-duplicate documents: (doc_id, n_shingles, component_id, kept).

    Documents link if the Jaccard similarity of their sets of ``size``-word
    shingles reaches ``threshold`` (0.8 at least).  ``component_id`` is the
    smallest doc_id reachable by links, and ``kept`` marks that document.  A
    shorter text is one shingle; a null text or one without words links with
    nothing.  Ids should be unique; of equal ids with different texts one
    stands for both.  An empty table gives no rows.

    Documents with equal sets are joined first and go on as one.  Candidates
    that share a band are then compared in two steps: with the head that each
    shares most bands with, and, where a band still holds several components,
    all members with each other, by their sketches first and on the texts of
    those that may link; both in groups of bounded size.
    """
    sketches = settled(sketch(documents, size, threshold))
    sets = ["n_shingles", "low", "high"]
    firsts = sketches.where("n_shingles > 0").groupBy(sets).agg(F.min("doc_id").alias("first"))
    members = settled(sketches.select("doc_id", *sets).join(firsts, sets, "left").select("doc_id", "n_shingles", F.coalesce("first", "doc_id").alias("first")))
    banded = sketches.join(firsts.select(F.col("first").alias("doc_id")), "doc_id", "left_semi").select("doc_id", F.explode("keys").alias("key")).distinct()
    shared = banded.groupBy("key").agg(F.min("doc_id").alias("head"), F.count("*").alias("n")).where("n > 1")
    candidates = settled(banded.join(shared, "key"))

    heads = candidates.where("doc_id != head").groupBy("doc_id", "head").count()
    stars = heads.groupBy("doc_id").agg(F.max_by("head", F.struct("count", "head")).alias("head"))
    sizes = stars.groupBy("head").agg(F.count("*").alias("n"))
    spread = stars.join(sizes, "head").select("head", "doc_id", _parts("doc_id", "n").alias("part"))
    spread = spread.unionByName(spread.select("head", F.col("head").alias("doc_id"), "part").distinct())
    groups = settled(spread.select(F.xxhash64("head", "part").alias("group_key"), "doc_id", F.col("doc_id").alias("label")))
    links = _verified(groups, documents, size, threshold)

    joined = connected_components(links)
    labelled = candidates.join(joined.withColumnRenamed("node", "doc_id"), "doc_id", "left").select("key", "n", "doc_id", F.coalesce("component", "doc_id").alias("label"))
    open_bands = labelled.groupBy("key").agg(F.min("label").alias("least"), F.max("label").alias("most")).where("least != most")
    left = labelled.join(open_bands, "key").select(F.col("key").alias("group_key"), "n", "doc_id", "label")
    likely = _plausible(_tiles(left, SKETCH_ROWS), sketches, threshold)
    more = _verified(_tiles(likely, GROUP_ROWS), documents, size, threshold)

    components = connected_components(links.unionByName(more)).withColumnRenamed("node", "first")
    found = members.join(components, "first", "left").withColumn("component_id", F.coalesce("component", "first"))
    return found.select("doc_id", "n_shingles", "component_id", F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"))
