"""Score texts with n-gram counts kept in a log-frequency Bloom filter.

Counts are quantised to powers of two.  A word or word pair of level q is
entered in the filter q times, once per level, so its count is found by probing
level after level until one is missing.  The filter is built in shards by word
and broadcast in passes of bounded size; exact counts of the frequent words, a
bounded table, travel along, and exact counts of all other words are joined.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesward.llm.graph import settled
from salesward.llm.text import hash_words, mix, text_slices

BITS_PER_ENTRY, PROBES = 10, 4
#: Words whose exact counts are broadcast, and filter bytes broadcast in one pass over the texts.
FREQUENT_WORDS, PASS_BYTES = 400_000, 96 << 20
_END = np.uint64(0x5EED)
_PAIR = np.uint64(0xD6E8FEB86659FD93)
_GATHERED = 2_000_000


def _tokens(texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Word hashes with an end token behind each text, and the number of tokens before each text."""
    for first, last, data, offsets in text_slices(texts):
        words, before = hash_words(data, offsets)
        yield first, last, np.insert(words, before[1:], _END), before + np.arange(len(before))


def _pairs(tokens: np.ndarray, before: np.ndarray) -> np.ndarray:
    """Hash of each token with the one before it; a text begins behind an end."""
    previous = np.concatenate([[_END], tokens[:-1]]).astype(np.uint64)
    return mix(previous * _PAIR + tokens)


def _shards(words: np.ndarray, count: int) -> np.ndarray:
    return ((words >> np.uint64(40)) * np.uint64(count) >> np.uint64(24)).astype(np.int64)


def _counted(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(keys)
    keys = keys[order]
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])) if len(keys) else np.zeros(0, np.int64)
    return keys[first], np.add.reduceat(counts[order], first) if len(first) else counts


def _expected(levels: np.ndarray) -> np.ndarray:
    """Middle of the counts that share a level: 0, 1, 2.5, 5.5, ..."""
    return np.where(levels > 0, (3 * 2.0 ** (levels - 1) - 1) / 2, 0)


def _places(keys: np.ndarray, level: int, sizes: np.ndarray, probe: int) -> np.ndarray:
    hashed = mix(keys + np.uint64(level * PROBES + probe + 1))
    return ((hashed >> np.uint64(32)) * sizes >> np.uint64(32)).astype(np.int64)


def _filter_bits(keys: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Filter of one shard: each key entered at every level up to the logarithm of its count."""
    levels = np.frexp(counts.astype(float))[1]
    bits = np.zeros(max(64, -(-int(levels.sum()) * BITS_PER_ENTRY // 8) * 8), bool)
    for level in range(1, int(levels.max(initial=0)) + 1):
        entered = keys[levels >= level]
        for probe in range(PROBES):
            bits[_places(entered, level, np.uint64(len(bits)), probe)] = True
    return np.packbits(bits, bitorder="little")


def count_ngrams(documents: DataFrame, shards: int) -> tuple[DataFrame, DataFrame]:
    """Counts over all texts: (word, n) for every word, and (shard, pairs, size, bits), the filters of words and of word pairs."""

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[tuple[np.ndarray, np.ndarray]] = []

        def counted() -> pa.RecordBatch:
            words, pairs = (np.concatenate(x) for x in zip(*waiting, strict=True))
            rows = []
            kept, counts = _counted(words, np.ones(len(words), np.int64))
            pair_shards = _shards(words, shards)
            word_shards = _shards(kept, shards)
            for shard in range(shards):
                own = word_shards == shard
                keys, n = _counted(pairs[pair_shards == shard], np.ones((pair_shards == shard).sum(), np.int64))
                rows += [(shard, False, kept[own], counts[own]), (shard, True, keys, n)]
            return pa.RecordBatch.from_arrays(
                [
                    pa.array([r[0] for r in rows], pa.int32()),
                    pa.array([r[1] for r in rows]),
                    pa.array([r[2].tobytes() for r in rows], pa.binary()),
                    pa.array([r[3].astype("<u4").tobytes() for r in rows], pa.binary()),
                ],
                ["shard", "pairs", "keys", "counts"],
            )

        for batch in batches:
            for _, _, tokens, before in _tokens(batch.column("text")):
                waiting.append((tokens, _pairs(tokens, before)))
                if sum(len(w) for w, _ in waiting) > _GATHERED:
                    yield counted()
                    waiting = []
        if waiting:
            yield counted()

    def merge(key: tuple, parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, counts = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        for part in parts:
            more = b"".join(part.column("keys").to_pylist()), b"".join(part.column("counts").to_pylist())
            keys, counts = _counted(np.concatenate([keys, np.frombuffer(more[0], np.uint64)]), np.concatenate([counts, np.frombuffer(more[1], "<u4")]))
        shard, pairs = key[0].as_py(), key[1].as_py()
        bits = _filter_bits(keys, counts).tobytes()
        listed = (np.zeros(0, np.uint64), counts[:0]) if pairs else (keys, counts)
        yield pa.RecordBatch.from_arrays(
            [pa.array([shard], pa.int32()), pa.array([pairs]), pa.array([bits], pa.binary()), pa.array([listed[0].view(np.int64)], pa.list_(pa.int64())), pa.array([listed[1]], pa.list_(pa.int64()))],
            ["shard", "pairs", "bits", "words", "counts"],
        )

    gathered = documents.select("text").mapInArrow(gather, "shard int, pairs boolean, keys binary, counts binary")
    merged = settled(gathered.groupBy("shard", "pairs").applyInArrow(merge, "shard int, pairs boolean, bits binary, words array<long>, counts array<long>"))
    words = merged.where("not pairs").select(F.explode(F.arrays_zip("words", "counts")).alias("w")).select(F.col("w.words").alias("word"), F.col("w.counts").alias("n"))
    return words, merged.select("shard", "pairs", F.length("bits").alias("size"), "bits")


def _frequent(words: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Sorted words that occur at least so often that FREQUENT_WORDS suffice, and their counts."""
    level = F.floor(F.log2("n") * 4)
    taken, lowest = 0, -1
    for row in words.groupBy(level.alias("level")).agg(F.count("*").alias("words")).orderBy(F.desc("level")).collect():
        taken += row["words"]
        if taken > FREQUENT_WORDS:
            lowest = row["level"] + 1
            break
    table = words.where(level >= lowest).toArrow()
    keys, counts = table["word"].to_numpy().view(np.uint64), table["n"].to_numpy()
    order = np.argsort(keys)
    return keys[order], counts[order]


def score_texts(documents: DataFrame, training: Column, strength: float = 50.0) -> DataFrame:
    """(doc_id, training, n_tokens, n_known, train_tokens, base_score, score) for every text.

    The model learns from all rows where ``training`` holds.  ``base_score``
    adds log10((c + 1) / (N + V + 1)) over the words and one end token, from
    exact counts; ``score`` is the model's log10 probability: the count of each
    word behind the one before it, smoothed by the word's own probability times
    ``strength``.  These counts are the middle of their level, 0 for what was
    never seen; the filter takes about one in a hundred such pairs or words
    for one that occurs once.  Null and empty texts are one end token; every row
    is scored.  Without training rows all words are unknown.
    """
    spark = documents.sparkSession
    shards = max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    words, filters = count_ngrams(documents.where(training), shards)
    level = F.length(F.bin("n"))
    total = words.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n"), F.count("*").alias("v"), F.coalesce(F.sum((3 * F.pow(2.0, level - 1) - 1) / 2), F.lit(0.0)).alias("expected")).first()
    keys, counts = _frequent(words)
    sizes = {row["shard"]: row["size"] for row in filters.groupBy("shard").agg(F.sum("size").alias("size")).collect()}
    passes: list[list[int]] = [[]]
    for shard in range(shards):
        if passes[-1] and sum(sizes.get(s, 0) for s in passes[-1]) + sizes.get(shard, 0) > PASS_BYTES:
            passes.append([])
        passes[-1].append(shard)
    id_type = documents.schema["doc_id"].dataType.simpleString()
    rows = documents.select("doc_id", "text", F.coalesce(training, F.lit(False)).alias("training"), F.monotonically_increasing_id().alias("row"))
    if len(passes) > 1:
        rows = settled(rows)  # numbered once, so that all passes name a row alike
    denominator, mass = total["n"] + total["v"] + 1, total["expected"] + total["v"] + 1

    def scored(own: list[int], main: bool) -> DataFrame:
        # Filters of the words of a shard at twice its number, of its pairs one behind.
        parts = {2 * row["shard"] + row["pairs"]: bytes(row["bits"]) for row in filters.where(F.col("shard").between(own[0], own[-1])).toLocalIterator()}
        lengths = np.array([8 * len(parts.get(place, b"")) for place in range(2 * shards)], np.uint64)
        starts = np.concatenate([[0], np.cumsum(lengths)[:-1]]).astype(np.int64)
        model = spark.sparkContext.broadcast((keys, counts, lengths, starts, b"".join(parts[place] for place in sorted(parts))))

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            keys, counts, lengths, starts, data = model.value
            bits = np.frombuffer(data, np.uint8)

            def probed(hashes: np.ndarray, filters: np.ndarray) -> np.ndarray:
                levels, size, start = np.zeros(len(hashes), np.int64), lengths[filters], starts[filters]
                alive = np.flatnonzero(size > 0)
                for level in range(1, 64):
                    for probe in range(PROBES):
                        at = start[alive] + _places(hashes[alive], level, size[alive], probe)
                        alive = alive[bits[at >> 3] >> (at & 7).astype(np.uint8) & 1 == 1]
                    if not len(alive):
                        break
                    levels[alive] = level
                return levels

            for batch in batches:
                for first, last, tokens, before in _tokens(batch.column("text")):
                    distinct, which = np.unique(tokens, return_inverse=True)
                    place = np.minimum(np.searchsorted(keys, distinct), max(len(keys) - 1, 0))
                    found = keys[place] == distinct if len(keys) else np.zeros(len(distinct), bool)
                    exact = np.where(found, counts[place] if len(keys) else 0, -1)
                    levels = np.frexp(np.maximum(exact, 0).astype(float))[1].astype(np.int64)
                    levels[~found] = probed(distinct[~found], 2 * _shards(distinct[~found], shards))
                    exact, alone = exact[which], _expected(levels)[which]
                    text = np.repeat(np.arange(last - first), np.diff(before))
                    shard = _shards(tokens, shards)
                    together = _expected(probed(_pairs(tokens, before), 2 * shard + 1))
                    # A text begins behind an end and ends with one, so the words that stand before others are the text's own
                    # tokens: each divides by its own count here, and the sum over the text stays the same.
                    logs = np.log10((together + strength * (alone + 1) / mass) / (alone + strength))
                    logs *= (shard >= own[0]) & (shard <= own[-1])
                    n = last - first
                    rare = np.flatnonzero(exact < 0) if main else np.zeros(0, np.int64)
                    ends = np.searchsorted(rare, before)
                    yield pa.RecordBatch.from_arrays(
                        [
                            batch.column("doc_id")[first:last],
                            batch.column("training")[first:last],
                            batch.column("row")[first:last],
                            pa.array(np.diff(before), pa.int64()),
                            pa.array(np.bincount(text, exact > 0, n).astype(np.int64)),
                            pa.array(np.bincount(text, np.log10(np.maximum(exact, 0) + 1.0), n)),
                            pa.array(np.bincount(text, logs, n)),
                            pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(tokens[rare].view(np.int64))),
                        ],
                        ["doc_id", "training", "row", "n_tokens", "known", "logs", "score", "rare"],
                    )

        return rows.mapInArrow(run, f"doc_id {id_type}, training boolean, row long, n_tokens long, known long, logs double, score double, rare array<long>")

    texts = settled(scored(passes[0], True))
    other = texts.select("row", F.explode("rare").alias("word")).join(words, "word")
    other = other.groupBy("row").agg(F.count("*").alias("more_known"), F.sum(F.log10(F.col("n") + 1.0)).alias("more_logs"))
    result = texts.join(other, "row", "left")
    if len(passes) > 1:
        further = [scored(own, False).select("row", "score") for own in passes[1:]]
        summed = further[0]
        for part in further[1:]:
            summed = summed.unionByName(part)
        result = result.join(summed.groupBy("row").agg(F.sum("score").alias("more_score")), "row", "left")
    else:
        result = result.withColumn("more_score", F.lit(0.0))
    more = lambda name: F.coalesce(name, F.lit(0))
    return result.select(
        "doc_id",
        "training",
        "n_tokens",
        (F.col("known") + more("more_known")).alias("n_known"),
        F.lit(total["n"]).cast("long").alias("train_tokens"),
        (F.col("logs") + more("more_logs") - F.col("n_tokens") * F.log10(F.lit(float(denominator)))).alias("base_score"),
        (F.col("score") + more("more_score")).alias("score"),
    )
