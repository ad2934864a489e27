"""Packing of documents into sequences, on made-up texts and lengths."""

import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest

from salesward.llm import packing
from salesward.llm.packing import best_fit, pack_documents, pack_pieces

ODD = [None, "", " \n", "x", "Twice.", "Twice.", "É İ Ⱥ 日本 🙂 \x00 ²½", "It's 12,5 DON'T we'll", "a" * 9_000, "To be " * 9_000, "<|endoftext|> <|ENDOFTEXT|>"]


def one_by_one(lengths, room, weights):
    """Best fit of single pieces, longest first: the residuals of each sequence."""
    bins = []
    for size in sorted(lengths, reverse=True):
        need = (size, 1, size * size)
        left = [[r - n for r, n in zip(b, need, strict=True)] for b in bins]
        norm = lambda b: sum(w * (r / c) ** 2 for r, c, w in zip(left[b], room, weights, strict=True))
        open_ = [b for b in range(len(bins)) if min(left[b]) >= 0]
        if open_:
            best = min(open_, key=norm)
            bins[best] = left[best]
        else:
            bins.append([c - n for c, n in zip(room, need, strict=True)])
    return bins


@pytest.mark.parametrize("room", [(100, 100, 10_000), (100, 3, 10_000), (100, 100, 4_000)])
def test_best_fit_keeps_all_limits(room):
    rng = random.Random(room[1])
    for count in (0, 1, 7, 300):
        lengths = np.array([rng.randrange(1, 60) for _ in range(count)], np.int64)
        sequence, offset = best_fit(lengths, room, (1.0, 0.01, 0.01))
        held = defaultdict(list)
        for s, o, size in zip(sequence.tolist(), offset.tolist(), lengths.tolist(), strict=True):
            held[s].append((o, size))
        for pieces in held.values():
            at = 0
            for start, size in sorted(pieces):
                assert start == at
                at += size
            assert at <= room[0] and len(pieces) <= room[1] and sum(size * size for _, size in pieces) <= room[2]
        assert len(held) == len(one_by_one(lengths.tolist(), room, (1.0, 0.01, 0.01)))


def test_documents_are_packed_whole(spark):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    rng = random.Random(1)
    texts = ODD + [" ".join(rng.choice(["Word", "é", "12", "don't", "x_y", "(z)"]) for _ in range(rng.randrange(3000))) for _ in range(60)]
    table = spark.createDataFrame([(i, t, 1, "p") for i, t in enumerate(texts)], "doc_id long, text string, length int, piece string")
    rows, expected = pack_documents(table, path).collect(), {}
    for doc_id, text in enumerate(texts):
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 0]
        for piece, start in enumerate(range(0, len(ids), 2048)):
            part = np.array(ids[start : start + 2048], "<u4")
            expected[doc_id, piece] = start, len(part), zlib.crc32(part)
    assert {(r.doc_id, r.piece): (r.start, r.length, r.ids_crc32) for r in rows} == expected
    assert len(rows) == len(expected)
    assert len({r.sequence_id for r in rows}) == len(one_by_one([r.length for r in rows], (2048, 2048, 2048**2), (1.0, 0.01, 0.01)))


def test_groups_are_packed_apart(spark, monkeypatch):
    monkeypatch.setattr(packing, "GROUP_PIECES", 50)
    lengths = [random.Random(i).randrange(1, 65) for i in range(400)]
    pieces = spark.createDataFrame([(None, n, "kept") for n in lengths], "doc_id long, length long, offset string")
    rows = pack_pieces(pieces, 64, documents=5).collect()
    assert sorted(r.length for r in rows) == sorted(lengths)
    held = defaultdict(list)
    for r in rows:
        held[r.sequence_id].append(r.length)
    assert max(map(sum, held.values())) <= 64 and max(map(len, held.values())) <= 5
    assert len(held) <= sum(lengths) / 64 * 1.1 + 8


def test_nothing_to_pack(spark):
    assert pack_pieces(spark.createDataFrame([], "doc_id long, length long")).count() == 0
    with pytest.raises(ValueError):
        pack_pieces(spark.createDataFrame([], "doc_id long, length long"), 64, attention=100)
