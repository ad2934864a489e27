"""Group the spellings of a word: rare words one edit away from a much more frequent one.

Words are compared by Gram matrices: the product of two blocks of letter
counts gives the squared distance of every pair, which is two at most for
words one edit apart.  Such words share the letters that are left when each
loses one letter (or only the longer one does), so every word goes to the
blocks of what it can lose, counted by sets of letters; blocks join words of
two adjacent lengths.
"""

from __future__ import annotations

import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesward.llm.graph import settled
from salesward.llm.near_copies import whole_groups

#: Sets of letters whose counts name a block; a word goes to one block more than there are sets.
LETTER_SETS = 5
#: Words of a block compared at once; a larger block is dealt out in parts that all meet each other.
PART_WORDS = 2048
_COLUMNS = 32
_PAIR_CELLS = 1 << 22


def letter_runs(documents: DataFrame) -> DataFrame:
    """(doc_id, word): every run of Latin letters, with A-Z lower-cased.  A null text has none."""
    text = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    return documents.select("doc_id", F.explode(F.regexp_extract_all(text, F.lit("([a-zÀ-ÿ]+)"), F.lit(1))).alias("word"))


def _letters(words: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Code points of all words in a row, the start and the length of each."""
    lengths = pc.utf8_length(words).to_numpy(zero_copy_only=False).astype(np.int64)
    points = np.frombuffer("".join(words.to_pylist()).encode("utf-32-le"), np.uint32)
    return points, np.cumsum(lengths) - lengths, lengths


def _counts(points: np.ndarray, lengths: np.ndarray, columns: int) -> np.ndarray:
    row = np.repeat(np.arange(len(lengths)), lengths)
    return np.bincount(row * columns + points % columns, minlength=len(lengths) * columns).reshape(-1, columns)


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each word once with its own counts (lost = -1) and once per set it can lose a letter of."""
    shifts = np.int64(1) << (np.arange(LETTER_SETS) * (60 // LETTER_SETS))
    for batch in batches:
        points, _, lengths = _letters(batch.column("word"))
        counts = _counts(points, lengths, LETTER_SETS)
        own = (counts * shifts).sum(1)
        row, lost = np.nonzero(counts)
        rows = np.concatenate([np.arange(len(own)), row])
        yield pa.RecordBatch.from_arrays(
            [
                pa.array(np.concatenate([own, own[row] - shifts[lost]])),
                pa.array(np.concatenate([np.full(len(own), -1), lost]).astype(np.int32)),
                pa.array(np.concatenate([np.zeros(len(own), bool), np.append(True, row[1:] != row[:-1])[: len(row)]])),
                batch.column("word").take(pa.array(rows)),
                batch.column("n").take(pa.array(rows)),
            ],
            ["block", "lost", "first", "word", "n"],
        )


def _one_edit(points: np.ndarray, starts: np.ndarray, lengths: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Whether word b, which is as long as word a or one letter longer, is one edit away from it."""
    found = np.zeros(len(a), bool)
    width = int(lengths[b].max(initial=0)) + 1
    column = np.arange(width)
    for at in range(0, len(a), max(1, _PAIR_CELLS // width)):
        i, j = a[at : at + max(1, _PAIR_CELLS // width)], b[at : at + max(1, _PAIR_CELLS // width)]
        read = lambda k, shift: points[np.minimum(starts[k, None] + column + shift, len(points) - 1)]
        inside, left = column < lengths[i, None], read(i, 0)
        differs = (left != read(j, 0)) | ~inside
        first = differs.argmax(1)
        longer = (lengths[j] > lengths[i])[:, None]
        # Behind the first difference the rest must agree: in place, or shifted by the inserted letter.
        rest = np.where(longer, (left != read(j, 1)) & (column >= first[:, None]), differs & (column > first[:, None]))
        found[at : at + len(i)] = ~(rest & inside).any(1) & (longer[:, 0] | (first < lengths[i]))
    return found


def _near(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each word of a tile with near words in it: how many, and the most frequent one."""
    for table in whole_groups(batches, "tile"):
        words = table["word"].combine_chunks()
        points, starts, lengths = _letters(words)
        counts = _counts(points, lengths, _COLUMNS)
        norms = (counts * counts).sum(1)
        exact = np.float32 if norms.max() < 1 << 22 else np.float64
        counts, norms = counts.astype(exact), norms.astype(exact)
        tile, block, lost, first, part, alone = (table[c].to_numpy() for c in ("tile", "block", "lost", "first", "part", "alone"))
        cuts = np.flatnonzero(np.append(True, (tile[1:] != tile[:-1]) | (block[1:] != block[:-1])))
        pairs = []
        for start, end in zip(cuts.tolist(), [*cuts[1:].tolist(), len(tile)], strict=True):
            longer = start + np.flatnonzero(lost[start:end] >= 0)
            if not len(longer) or end - start < 2:
                continue
            for at in range(start, end, PART_WORDS):
                rows = slice(at, min(end, at + PART_WORDS))
                distance = norms[rows, None] + norms[longer] - 2 * (counts[rows] @ counts[longer].T)
                i, j = np.nonzero(distance <= 2)
                i, j = i + at, longer[j]
                # Words that lose a letter of the same set meet once for each set: the first counts.
                fits = (lost[i] < 0) | (i < j) & ((lost[i] != lost[j]) | first[i])
                fits &= ((part[i] != part[j]) | alone[i]) & (lengths[j] - lengths[i] >> 1 == 0)
                pairs.append((i[fits], j[fits]))
        if not pairs:
            continue
        a, b = (np.concatenate(side) for side in zip(*pairs, strict=True))
        near = _one_edit(points, starts, lengths, a, b)
        a, b = np.concatenate([a[near], b[near]]), np.concatenate([b[near], a[near]])
        order = pc.sort_indices(table.select(["n", "word"]), [("n", "descending"), ("word", "ascending")]).to_numpy()
        rank, best = np.empty(len(order), np.int64), np.full(len(order), len(order))
        rank[order] = np.arange(len(order))
        np.minimum.at(best, a, rank[b])
        number = np.bincount(a, minlength=len(order))
        found = np.flatnonzero(number)
        top = pa.array(order[best[found]])
        yield pa.RecordBatch.from_arrays(
            [words.take(pa.array(found)), pa.array(number[found]), words.take(top), table["n"].combine_chunks().take(top)],
            ["word", "n_near", "near", "near_n"],
        )


def near_words(words: DataFrame) -> DataFrame:
    """(word, n_near, near, near_n) for every word of (word, n) one edit away from others: how many there are, and the most frequent."""
    blocks = words.mapInArrow(_blocks, "block long, lost int, first boolean, word string, n long")
    large = blocks.groupBy("block").count().where(F.col("count") > PART_WORDS)
    parts = F.coalesce(F.ceil(F.col("count") / PART_WORDS), F.lit(1)).cast("int")
    dealt = blocks.join(large, "block", "left").withColumn("parts", parts).withColumn("part", F.pmod(F.xxhash64("word"), "parts").cast("int"))
    tiles = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))).select(
        F.xxhash64("block", F.least("part", "other"), F.greatest("part", "other")).alias("tile"),
        "block", "lost", "first", "part", (F.col("part") == F.col("other")).alias("alone"), "word", "n",
    )
    found = tiles.repartition("tile").sortWithinPartitions("tile", "block").mapInArrow(_near, "word string, n_near long, near string, near_n long")
    best = F.min_by(F.struct("near", "near_n"), F.struct(-F.col("near_n"), "near")).alias("best")
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best).select("word", "n_near", "best.*")


def _roots(forms: DataFrame) -> DataFrame:
    """(word, root) for (word, form): the end of each chain of forms, by doubling the steps."""
    steps = settled(forms.select("word", F.col("form").alias("root")))
    while True:
        onward = steps.select(F.col("word").alias("root"), F.col("root").alias("next"))
        if not steps.join(onward, "root", "left_semi").limit(1).count():
            return steps
        steps = settled(steps.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root")))


def group_spellings(occurrences: DataFrame, least_length: int = 5, least_count: int = 3, dominance: int = 2) -> DataFrame:
    """(word, form, root, n, n_near, form_n) for every word of at least ``least_length`` letters and ``least_count`` occurrences.

    ``occurrences`` has a column ``word``, one row each time a word occurs; other
    columns, null and short words don't matter.  Two words are near if one
    inserted, deleted or replaced letter turns one into the other.  ``form`` is
    the most frequent near word (ties: the first in binary order) if it occurs
    ``dominance`` times as often (2 at least, so that chains end), else null;
    ``root`` ends the chain of forms.  An empty table gives no rows.
    """
    counted = occurrences.where(F.length("word") >= least_length).groupBy("word").agg(F.count("*").alias("n"))
    words = settled(counted.where(F.col("n") >= least_count))
    compared = words.join(near_words(words), "word", "left")
    is_form = F.col("near_n") >= dominance * F.col("n")
    spelled = settled(compared.select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(is_form, F.col("near")).alias("form"), F.when(is_form, F.col("near_n")).alias("form_n")
    ))
    rooted = spelled.join(_roots(spelled.where("form is not null")), "word", "left")
    return rooted.select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
