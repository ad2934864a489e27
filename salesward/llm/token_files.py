"""Write documents as coded token ids, and read them back."""

from __future__ import annotations

import os
import re
import uuid
import zlib
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path
from struct import pack

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from salesward.llm.coder import decode, encode
from salesward.session import checkpoint_dir

#: Ids coded together; a longer document makes a longer segment.
SEGMENT_IDS = 1 << 22
#: Words whose ids a worker remembers, about 50 MB that it keeps after its task.
_CACHED_WORDS = 300_000
_LETTERS = "A-Za-zªµºÀ-ÖØ-öø-ɏ"
#: How byte-level tokenizers split a text before they merge, for ASCII and accented Latin.
_WORDS = re.compile(rf"'s|'t|'re|'ve|'m|'ll|'d| ?[{_LETTERS}]+| ?[0-9]+| ?[^\s{_LETTERS}0-9]+|\s+(?!\S)|\s+")
#: Other characters, and those that count as numbers or spaces there.
_RARE = re.compile("[^\\t\\n\\r -~¡-±´-¸º»¿-ɏ]")
#: The characters that byte-level models use for bytes: printable ones stand for themselves, the rest follow from U+0100.
_PLAIN = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_BYTE_CHARS = dict(zip([b for b in range(256) if b not in _PLAIN], range(0x100, 0x200)))

_SEGMENTS = "part int, segment int, n_tokens long, doc_ids array<{id}>, doc_tokens array<long>, block_bytes array<long>, block_crc32 array<long>, data binary"


class TextEncoder:
    """Token ids of texts; the ids of each word are asked of the tokenizer once."""

    def __init__(self, model: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_str(model)
        self.added = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        merge = self.tokenizer.model.tokenize

        class Words(dict):
            def __missing__(self, word: str) -> bytes:
                if word.isascii() and word.isprintable():
                    symbols = word.replace(" ", chr(_BYTE_CHARS[0x20]))
                else:
                    symbols = word.encode().decode("latin-1").translate(_BYTE_CHARS)
                ids = [token.id for token in merge(symbols)]
                self[word] = found = pack(f"<{len(ids)}I", *ids)
                return found

        self.words = Words()
        probe = "It's 12 cats,  don't\n\n göé!"
        self.by_word = self._by_word(probe) == self._whole(probe)

    def _whole(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def _by_word(self, text: str) -> bytes:
        return b"".join(map(self.words.__getitem__, _WORDS.findall(text)))

    def encode(self, text: str) -> bytes:
        """Ids as little-endian 32-bit numbers."""
        if not self.by_word or _RARE.search(text) or any(token in text for token in self.added):
            return self._whole(text)
        if len(self.words) > _CACHED_WORDS:
            self.words.clear()
        return self._by_word(text)


@lru_cache(maxsize=1)
def _encoder(model: str) -> TextEncoder:
    return TextEncoder(model)


def write_token_files(documents: DataFrame, path: str, tokenizer_path: str, end_id: int = 0) -> None:
    """Write the ids of every text in ascending doc_id order to coded files at ``path``.

    Each document's ids end with ``end_id``; a null text has only that.  The
    files are Parquet: one row per segment of whole documents, holding their
    ids and lengths, and the coded blocks with sizes and checksums.  File
    parts follow each other in doc_id order.  Repeated ids are written each.
    """
    model = Path(tokenizer_path).read_text()
    end = np.array([end_id], "<u4").tobytes()
    id_type = documents.schema["doc_id"].dataType.simpleString()

    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, number = _encoder(model), TaskContext.get().partitionId(), 0
        doc_ids, parts, waiting = [], [], 0

        def segment() -> pa.RecordBatch:
            ids = np.frombuffer(b"".join(parts), "<u4")
            data, sizes, checks = encode(ids)
            columns = [[part], [number], [len(ids)], [doc_ids], [[len(p) // 4 for p in parts]], [sizes], [checks], [data]]
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names)

        for batch in batches:
            types = [pa.int32(), pa.int32(), pa.int64(), pa.list_(batch.column("doc_id").type), *[pa.list_(pa.int64())] * 3, pa.binary()]
            names = ["part", "segment", "n_tokens", "doc_ids", "doc_tokens", "block_bytes", "block_crc32", "data"]
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text"), strict=True):
                doc_ids.append(doc_id)
                parts.append(encoder.encode(text.as_py() or "") + end)
                waiting += len(parts[-1]) // 4
                if waiting >= SEGMENT_IDS:
                    yield segment()
                    number += 1
                    doc_ids, parts, waiting = [], [], 0
        if parts:
            yield segment()

    ordered = documents.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    coded = ordered.mapInArrow(segments, _SEGMENTS.format(id=id_type))
    coded.write.option("parquet.block.size", 16 << 20).option("compression", "none").parquet(path)


def read_token_files(spark: SparkSession, path: str, with_ids: bool = True) -> DataFrame:
    """Documents of coded token files: (doc_id, start, n_tokens, ids_crc32[, ids]).

    ``start`` counts the ids of all documents before it, ``ids_crc32`` is the
    checksum of its ids as little-endian 32-bit numbers.  Damaged blocks raise an error.
    """
    files = spark.read.parquet(path)
    totals = files.groupBy("part").agg(F.sum("n_tokens").alias("n"))
    parts = totals.select("part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("before_part"))
    within = F.sum("n_tokens").over(Window.partitionBy("part").orderBy("segment")) - F.col("n_tokens")
    starts = files.select("part", "segment", within.alias("before")).join(parts, "part")
    starts = starts.select("part", "segment", (F.col("before") + F.col("before_part")).alias("before"))
    id_type = files.schema["doc_ids"].dataType.elementType.simpleString()

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                get = lambda name: batch.column(name)[row]
                sizes, checks = get("block_bytes").values.to_numpy(), get("block_crc32").values.to_numpy()
                ids = decode(get("data").as_py(), sizes, checks, get("n_tokens").as_py())
                counts = get("doc_tokens").values.to_numpy()
                ends = np.cumsum(counts)
                spans = list(zip((ends - counts).tolist(), ends.tolist(), strict=True))
                found = {
                    "part": pa.array(np.full(len(counts), get("part").as_py(), np.int32)),
                    "segment": pa.array(np.full(len(counts), get("segment").as_py(), np.int32)),
                    "doc_id": get("doc_ids").values,
                    "within": pa.array(ends - counts),
                    "n_tokens": pa.array(counts),
                    "ids_crc32": pa.array([zlib.crc32(ids[a:b]) for a, b in spans], pa.int64()),
                }
                if with_ids:
                    found["ids"] = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], ends]), pa.int32()), pa.array(ids.astype(np.int32)))
                yield pa.RecordBatch.from_pydict(found)

    schema = f"part int, segment int, doc_id {id_type}, within long, n_tokens long, ids_crc32 long" + ", ids array<int>" * with_ids
    read = files.select("part", "segment", "n_tokens", "doc_ids", "doc_tokens", "block_bytes", "block_crc32", "data").mapInArrow(documents, schema)
    columns = ["doc_id", (F.col("before") + F.col("within")).alias("start"), "n_tokens", "ids_crc32", *["ids"] * with_ids]
    return read.join(starts, ["part", "segment"]).select(columns)


def token_folder(spark: SparkSession) -> str:
    """A new folder for token files in the shared checkpoint folder."""
    return f"{checkpoint_dir(spark)}/tokens-{uuid.uuid4().hex}"
