"""Find benchmark items inside documents by SimHash over windows of each item's size."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesward.llm.text import hash_shingles, hash_words, mix, text_slices

#: Fingerprint bits, and how many of them may differ between an item and a window that is compared with it.
BITS, RADIUS = 256, 64
#: Items searched for in one pass over the documents.
ITEMS_PER_PASS = 1000


@dataclass
class _Items:
    """Benchmark items ready for search: shingles with counts, and fingerprints."""

    ids: list
    shingles: list[np.ndarray]
    known: np.ndarray
    #: Items that hold each known shingle and how often: holders[i], times[i] for i from held[k] to held[k + 1].
    held: np.ndarray
    holders: np.ndarray
    times: np.ndarray
    prints: np.ndarray


def _bit_sums(shingles: np.ndarray) -> np.ndarray:
    """For every bit, the running sum of +1 or -1 of each shingle."""
    words = np.stack([mix(shingles + np.uint64(k + 1)) for k in range(BITS // 64)], 1)
    bits = np.unpackbits(words.view(np.uint8), axis=1, bitorder="little")
    sums = np.zeros((len(shingles) + 1, BITS), np.int32)
    np.cumsum(bits.astype(np.int32) * 2 - 1, 0, out=sums[1:])
    return sums


def _fingerprints(sums: np.ndarray, starts: np.ndarray, size: int) -> np.ndarray:
    return np.packbits(sums[starts + size] - sums[starts] > 0, axis=1, bitorder="little").view("<u8")


def _prepare(rows: list[tuple]) -> _Items:
    ids, shingles = [], []
    for item_id, text in rows:
        for _, _, data, offsets in text_slices(pa.array([text], pa.string())):
            found, _ = hash_shingles(*hash_words(data, offsets))
            if len(found):
                ids.append(item_id)
                shingles.append(found)
    prints = np.concatenate([np.zeros((0, BITS // 64), "<u8"), *(_fingerprints(_bit_sums(s), np.array([0]), len(s)) for s in shingles)])
    known, which = np.unique(np.concatenate([np.zeros(0, np.uint64), *shingles]), return_inverse=True)
    owner = np.repeat(np.arange(len(ids)), [len(s) for s in shingles])
    held_by, times = np.unique(which * max(len(ids), 1) + owner, return_counts=True)
    held = np.searchsorted(held_by, np.arange(len(known) + 1) * max(len(ids), 1))
    return _Items(ids, shingles, known, held, held_by % max(len(ids), 1), times, prints)


def _near(windows: np.ndarray, items: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of window and item whose fingerprints differ in at most RADIUS bits."""
    differing = np.zeros((len(windows), len(items)), np.uint16)
    for word in range(BITS // 64):
        differing += np.bitwise_count(windows[:, word, None] ^ items[:, word])
    return np.nonzero(differing <= RADIUS)


def _similarity(a: np.ndarray, b: np.ndarray) -> float:
    """Weighted Jaccard similarity of two shingle lists, each shingle weighing as often as it occurs."""
    kinds, which = np.unique(np.concatenate([a, b]), return_inverse=True)
    left, right = np.bincount(which[: len(a)], minlength=len(kinds)), np.bincount(which[len(a) :], minlength=len(kinds))
    return float(np.minimum(left, right).sum() / np.maximum(left, right).sum())


def _search(text: np.ndarray, hit: np.ndarray, items: _Items, threshold: float) -> dict[int, tuple[float, int, int]]:
    """Best window (similarity, start, size) of each item found in one text's shingles."""
    best: dict[int, tuple[float, int, int]] = {}
    hits = np.concatenate([[0], np.cumsum(hit)])
    lengths = np.array([len(s) for s in items.shingles])
    place = np.searchsorted(items.known, np.unique(text[hit]))
    first, counts = items.held[place], items.held[place + 1] - items.held[place]
    held = np.repeat(first - np.cumsum(counts) + counts, counts) + np.arange(int(counts.sum()))
    # an item that shares fewer shingles with the whole text can't reach the threshold in any window
    shared = np.bincount(items.holders[held], items.times[held], len(lengths))
    able = shared >= threshold * (np.minimum(lengths, len(text)) + lengths) / (1 + threshold) - 1e-9
    for length in np.unique(lengths[able]).tolist():
        size = min(length, len(text))
        same = np.flatnonzero(able & (lengths == length))
        # a window needs this many shingles of the benchmark to reach the threshold with any item
        enough = threshold * (size + length) / (1 + threshold) - 1e-9
        starts = np.flatnonzero(hits[size:] - hits[:-size] >= enough)
        for part in np.array_split(starts, -(-len(starts) // 2000)) if len(starts) else []:
            runs = np.split(part, np.flatnonzero(np.diff(part) > size) + 1)
            for run in runs:
                sums = _bit_sums(text[run[0] : run[-1] + size])
                prints = _fingerprints(sums, run - run[0], size)
                windows, found = _near(prints, items.prints[same])
                for start, item in zip(run[windows].tolist(), same[found].tolist(), strict=True):
                    similarity = _similarity(items.shingles[item], text[start : start + size])
                    if similarity >= threshold and similarity > best.get(item, (0,))[0]:
                        best[item] = (similarity, start, size)
    return best


def find_benchmark_items(documents: DataFrame, benchmark: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Benchmark items that documents contain: (doc_id, item_id, similarity, first_word, n_words).

    Each document is read in windows as long as the item (or whole, where it
    is shorter).  A window matches if the weighted Jaccard similarity of its
    five-word shingles with the item's reaches ``threshold``; the best window
    of each document and item is returned, words counted from 0.  An item of
    fewer than five words matches only a text of just these words.  Case is
    ignored.  Null or empty texts and items match nothing; repeated rows are found each.  The
    benchmark is searched for in blocks of items, one pass over the documents each.
    """
    id_type = documents.schema["doc_id"].dataType.simpleString()
    item_type = benchmark.schema["item_id"].dataType.simpleString()
    schema = f"doc_id {id_type}, item_id {item_type}, similarity double, first_word long, n_words long"
    item_field = pa.int64() if item_type in ("int", "bigint") else pa.string()

    def matches(rows: list[tuple]) -> DataFrame:
        shared = documents.sparkSession.sparkContext.broadcast(_prepare(rows))

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            items = shared.value
            sieve = np.zeros(1 << 20, bool)
            sieve[(items.known >> np.uint64(44)).astype(np.int64)] = True
            fewest = min((len(s) for s in items.shingles), default=1)
            for batch in batches:
                found = []
                for first, _, data, offsets in text_slices(batch.column("text")):
                    shingles, after = hash_shingles(*hash_words(data, offsets))
                    hit = sieve[(shingles >> np.uint64(44)).astype(np.int64)]
                    maybe = np.flatnonzero(hit)
                    if not len(maybe):
                        continue
                    place = np.minimum(np.searchsorted(items.known, shingles[maybe]), len(items.known) - 1)
                    hit[maybe] = items.known[place] == shingles[maybe]
                    sums = np.concatenate([[0], np.cumsum(hit)])
                    for row in np.flatnonzero(sums[after[1:]] - sums[after[:-1]] >= threshold * threshold * fewest).tolist():
                        a, b = after[row], after[row + 1]
                        found += [(first + row, item, *match) for item, match in _search(shingles[a:b], hit[a:b], items, threshold).items()]
                rows = pa.array([f[0] for f in found], pa.int64())
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("doc_id").take(rows),
                        pa.array([items.ids[f[1]] for f in found], item_field),
                        pa.array([f[2] for f in found], pa.float64()),
                        pa.array([f[3] for f in found], pa.int64()),
                        pa.array([f[4] + 4 for f in found], pa.int64()),
                    ],
                    ["doc_id", "item_id", "similarity", "first_word", "n_words"],
                )

        return documents.select("doc_id", F.lower("text").alias("text")).mapInArrow(run, schema)

    found, waiting = None, []
    for row in benchmark.select("item_id", F.lower(F.coalesce("text", F.lit(""))).alias("text")).toLocalIterator():
        waiting.append(tuple(row))
        if len(waiting) == ITEMS_PER_PASS:
            found = matches(waiting) if found is None else found.unionByName(matches(waiting))
            waiting = []
    if waiting or found is None:
        found = matches(waiting) if found is None else found.unionByName(matches(waiting))
    return found
