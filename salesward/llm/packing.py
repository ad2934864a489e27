"""Pack documents into training sequences by vector best fit.

Each sequence has room for a number of tokens, of documents and of attention
cost (the sum of squared lengths).  Longest pieces first, each piece goes to
the open sequence that it leaves with the smallest weighted norm of what is
still free, among those that it fits in every respect.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesward.llm.graph import settled
from salesward.llm.near_copies import whole_groups
from salesward.llm.token_files import TextEncoder

#: Pieces packed by one task; each such group leaves about one sequence partly empty.
GROUP_PIECES = 1 << 17
#: Letters that the encoder meets after lower-casing, and how the tokenizer splits them from other characters.
_LETTERS = "a-zªµºß-öø-ɏⱥⱦ"
_WORDS = re.compile(rf"'s|'t|'re|'ve|'m|'ll|'d|[{_LETTERS}]+|[0-9]|[^\s{_LETTERS}0-9]+")


class LowerCaseEncoder(TextEncoder):
    """Token ids for models that lower-case texts and drop white space."""

    def _by_word(self, text: str) -> bytes:
        return b"".join(map(self.words.__getitem__, _WORDS.findall(text.lower())))


@lru_cache(maxsize=1)
def _encoder(model: str) -> LowerCaseEncoder:
    return LowerCaseEncoder(model)


def token_pieces(documents: DataFrame, tokenizer_path: str, length: int = 2048, end_id: int = 0) -> DataFrame:
    """(doc_id, piece, start, length, ids_crc32): the token ids of every text and ``end_id``, cut only where they exceed ``length``."""
    model = Path(tokenizer_path).read_text()
    end = np.array([end_id], "<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(model)
        for batch in batches:
            rows = []
            for row, text in enumerate(batch.column("text")):
                ids = encoder.encode(text.as_py() or "") + end
                for piece, start in enumerate(range(0, len(ids), 4 * length)):
                    part = ids[start : start + 4 * length]
                    rows.append((row, piece, start // 4, len(part) // 4, zlib.crc32(part)))
            row, piece, start, size, check = np.array(rows, np.int64).reshape(-1, 5).T
            columns = [batch.column("doc_id").take(pa.array(row)), pa.array(piece.astype(np.int32)), *map(pa.array, (start, size, check))]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "piece", "start", "length", "ids_crc32"])

    id_type = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(run, f"doc_id {id_type}, piece int, start long, length long, ids_crc32 long")


def best_fit(lengths: np.ndarray, room: tuple[int, int, int], weights: tuple[float, float, float]) -> tuple[np.ndarray, np.ndarray]:
    """Sequence and offset of each piece; ``room`` is what a sequence holds: tokens, documents, attention cost.

    Pieces of one length are placed together: the sequence that fits the first
    of them best stays the best for the next until it is full.
    """
    whole = np.array(room, np.int64)
    order = np.argsort(-lengths, kind="stable")
    values, counts = np.unique(lengths, return_counts=True)
    chosen, placed = np.empty(len(lengths), np.int64), 0
    numbers, free, used = np.zeros(0, np.int64), np.zeros((0, 3), np.int64), 0
    for size, count in zip(values[::-1].tolist(), counts[::-1].tolist(), strict=True):
        need = np.array([size, 1, size * size], np.int64)
        fits = (free // need).min(1)
        open_ = np.flatnonzero(fits)
        left = (free[open_] - need) / whole
        open_ = open_[np.argsort((left * left) @ np.array(weights), kind="stable")]
        taken = np.diff(np.minimum(np.cumsum(fits[open_]), count), prepend=0)
        free[open_] -= taken[:, None] * need
        rest, each = count - int(taken.sum()), int((whole // need).min())
        fresh = np.full(-(-rest // each), each, np.int64)
        if rest:
            fresh[-1] = rest - each * (len(fresh) - 1)
        new = used + np.arange(len(fresh))
        used += len(fresh)
        chosen[order[placed : placed + count]] = np.repeat(np.concatenate([numbers[open_], new]), np.concatenate([taken, fresh]))
        placed += count
        numbers, free = np.concatenate([numbers, new]), np.concatenate([free, whole - fresh[:, None] * need])
        kept = free.min(1) > 0
        numbers, free = numbers[kept], free[kept]
    by_sequence = np.lexsort((-lengths, chosen))
    before = np.cumsum(lengths[by_sequence]) - lengths[by_sequence]
    first = np.append(True, np.diff(chosen[by_sequence]) > 0)[: len(chosen)]
    offsets = np.empty(len(chosen), np.int64)
    offsets[by_sequence] = before - before[first][np.cumsum(first) - 1] if len(chosen) else before
    return chosen, offsets


def pack_pieces(
    pieces: DataFrame,
    tokens: int = 2048,
    documents: int | None = None,
    attention: int | None = None,
    weights: tuple[float, float, float] = (1.0, 0.01, 0.01),
) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces with a ``length`` from 1 to ``tokens``.

    No sequence holds more than ``tokens`` tokens, ``documents`` pieces or an
    ``attention`` cost (sum of squared lengths); left out, the last two don't
    bind.  Equal rows are packed each; an empty table gives no rows.  Pieces are
    dealt out evenly to groups of bounded size, which are packed apart.
    """
    room = (tokens, documents or tokens, attention or tokens * tokens)
    if room[2] < tokens * tokens:
        raise ValueError(f"a piece of {tokens} tokens costs {tokens * tokens}, more than the attention cost {attention} of a sequence")
    pieces = settled(pieces)
    groups = -(-pieces.count() // GROUP_PIECES) or 1

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "pack_group"):
            keys = table["pack_group"].to_numpy()
            cuts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])).tolist()
            for start, end in zip(cuts, [*cuts[1:], len(keys)], strict=True):
                group = table.slice(start, end - start)
                sequence, offset = best_fit(group["length"].to_numpy().astype(np.int64), room, weights)
                packed = group.drop(["pack_group"]).append_column("sequence_id", pa.array((int(keys[start]) << 32) + sequence))
                yield from packed.append_column("offset", pa.array(offset)).to_batches()

    taken = [c for c in pieces.columns if c not in ("sequence_id", "offset", "pack_group")]
    dealt = pieces.select(*taken, F.pmod(F.monotonically_increasing_id(), F.lit(groups)).alias("pack_group"))
    schema = ", ".join(f"`{c}` {pieces.schema[c].dataType.simpleString()}" for c in taken)
    return dealt.repartition("pack_group").sortWithinPartitions("pack_group").mapInArrow(run, f"{schema}, sequence_id long, offset long")


def pack_documents(documents: DataFrame, tokenizer_path: str, length: int = 2048, end_id: int = 0) -> DataFrame:
    """Pack all documents into as few sequences of ``length`` tokens as best fit finds: the columns of ``token_pieces``, sequence_id and offset.

    A null or empty text has only its end id; repeated ids are packed each.
    """
    return pack_pieces(token_pieces(documents, tokenizer_path, length, end_id), length)
