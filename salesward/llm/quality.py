"""Score text quality with a small convolutional network over bytes, trained and run in NumPy.

Learned filters slide over the bytes of the whole text.  Their strongest
answers in each of the overlapping chunks of 512 bytes go through a hidden
layer to one value per chunk; the values of all chunks of a document combine
into one probability.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesward.llm.text import text_slices

BLOCK = 256
WIDTH, FILTERS, HIDDEN = 6, 24, 16


@dataclass
class QualityModel:
    """Weights: filters (byte position, byte, filter), hidden layer, output, and how chunk values combine."""

    filters: np.ndarray
    hidden: np.ndarray
    hidden_bias: np.ndarray
    out: np.ndarray
    combine: np.ndarray

    def chunk_values(self, pooled: np.ndarray) -> np.ndarray:
        return np.maximum(pooled @ self.hidden + self.hidden_bias, 0) @ self.out[:-1] + self.out[-1]


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _document_features(values: np.ndarray, text: np.ndarray, count: int) -> np.ndarray:
    """Mean chunk value, mean chunk probability and a constant, for each document."""
    chunks = np.maximum(np.bincount(text, minlength=count), 1)
    mean = np.bincount(text, np.clip(values, -8, 8), count) / chunks
    return np.stack([mean, np.bincount(text, _sigmoid(values), count) / chunks, np.ones(count)], 1)


def train(texts: pa.Array, labels: np.ndarray, steps: int = 1500, batch: int = 48, seed: int = 1) -> QualityModel:
    """Fit the network to whole texts with labels 0 or 1.

    Every step reads one chunk of each drawn text, from any byte on; how chunk
    values combine is then fitted to all chunks of all texts.
    """
    rng = np.random.default_rng(seed)
    size = 2 * BLOCK
    _, _, data, offsets = next(text_slices(texts, 1 << 62))
    data = np.append(data, np.zeros(size + WIDTH, np.uint8))
    window = np.arange(size + WIDTH)
    weights = [
        rng.normal(0, 0.3, (WIDTH, 256, FILTERS)).astype(np.float32),
        rng.normal(0, 0.3, (FILTERS, HIDDEN)).astype(np.float32),
        np.zeros(HIDDEN, np.float32),
        rng.normal(0, 0.3, HIDDEN + 1).astype(np.float32),
    ]
    weights[0][:, 0] = 0
    moments = [(np.zeros_like(w), np.zeros_like(w)) for w in weights]
    places = np.arange(size)
    groups = [np.flatnonzero(labels == label) for label in (0, 1)]
    for step in range(1, steps + 1):
        filters, hidden, bias, out = weights
        rows = np.concatenate([rng.choice(g, batch // 2) for g in groups])
        starts = offsets[rows] + rng.integers(0, np.maximum(offsets[rows + 1] - offsets[rows] - size, 0) + 1)
        places_read = starts[:, None] + window
        shifted = data[places_read] * (places_read < offsets[rows + 1][:, None])
        answers = filters[0][shifted[:, places]]
        for k in range(1, WIDTH):
            answers += filters[k][shifted[:, places + k]]
        best = answers.argmax(1)
        pooled = np.maximum(np.take_along_axis(answers, best[:, None], 1)[:, 0], 0)
        inner = np.maximum(pooled @ hidden + bias, 0)
        error = ((_sigmoid(inner @ out[:-1] + out[-1]) - labels[rows]) / len(rows)).astype(np.float32)
        back = error[:, None] * out[:-1] * (inner > 0)
        to_pool = back @ hidden.T * (pooled > 0)
        slopes = [np.zeros_like(filters), pooled.T @ back, back.sum(0), np.append(inner.T @ error, error.sum())]
        columns = np.broadcast_to(np.arange(FILTERS), best.shape)
        for k in range(WIDTH):
            np.add.at(slopes[0][k], (np.take_along_axis(shifted, places[best] + k, 1), columns), to_pool)
        slopes[0][:, 0] = 0
        for w, slope, (m, v) in zip(weights, slopes, moments, strict=True):
            m += 0.1 * (slope - m)
            v += 0.01 * (slope**2 - v)
            w -= 0.01 * (1 - step / (steps + 1)) * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-7)
    model = QualityModel(*weights, np.array([1.0, 0.0, 0.0]))
    features = np.concatenate(list(_features(texts, _pairs(model), model)))
    for _ in range(50):
        p = _sigmoid(features @ model.combine)
        balance = np.where(labels == 1, 0.5 / max(labels.mean(), 1e-9), 0.5 / max(1 - labels.mean(), 1e-9))
        curve = (features * (balance * p * (1 - p))[:, None]).T @ features + 1e-1 * np.eye(3)
        model.combine = model.combine - np.linalg.solve(curve, features.T @ (balance * (p - labels)) + 1e-1 * model.combine)
    return model


def _features(texts: pa.Array, pairs: np.ndarray, model: QualityModel) -> Iterator[np.ndarray]:
    """What the chunks of each whole text say, slice by slice; ``pairs`` holds the filters by two bytes at a time."""
    for _, _, data, offsets in text_slices(texts, 1 << 19):
        sizes = np.diff(offsets)
        blocks = (sizes + WIDTH) // BLOCK + 1
        first = np.cumsum(blocks) - blocks
        padded = np.zeros(int(blocks.sum()) * BLOCK + WIDTH, np.uint8)
        for at, start, size in zip((first * BLOCK).tolist(), offsets.tolist(), sizes.tolist()):
            padded[at : at + size] = data[start : start + size]
        # Two bytes at a time, from every even and every odd byte on.
        units = padded.view("<u2"), padded[1:-1].view("<u2").copy()
        pooled = np.empty((int(blocks.sum()), FILTERS), np.float32)
        for start in range(0, len(pooled), 64):
            end = min(len(pooled), start + 64)
            a, b = start * BLOCK // 2, end * BLOCK // 2
            best = []
            for shifted in units:
                answers = pairs[0].take(shifted[a:b], 0)
                for k in range(1, WIDTH // 2):
                    answers += pairs[k].take(shifted[a + k : b + k], 0)
                best.append(answers.reshape(end - start, -1, FILTERS).max(1))
            pooled[start:end] = np.maximum(*best)
        np.maximum(pooled, 0, out=pooled)
        text = np.repeat(np.arange(len(sizes)), blocks)
        joined = np.flatnonzero(text[1:] == text[:-1])
        pooled[joined] = np.maximum(pooled[joined], pooled[joined + 1])
        last = (first + blocks - 1)[blocks > 1]
        keep = np.ones(len(text), bool)
        keep[last] = False
        yield _document_features(model.chunk_values(pooled)[keep], text[keep], len(sizes))


def _scores(texts: pa.Array, pairs: np.ndarray, model: QualityModel) -> np.ndarray:
    return np.concatenate([np.zeros(0), *(_sigmoid(features @ model.combine) for features in _features(texts, pairs, model))])


def labelled_sample(documents: DataFrame, labels: DataFrame, label: str, usable: Column, per_label: int = 3000) -> tuple[pa.Array, np.ndarray]:
    """The whole texts of up to ``per_label`` documents of each label, drawn by a hash of their id.

    Only these reach the driver.
    """
    ids = [labels.where(usable & (F.col(label) == value)).select("doc_id").distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_label).withColumn("label", F.lit(value)) for value in (0, 1)]
    texts = documents.where("text != ''").select("doc_id", "text").join(F.broadcast(ids[0].unionByName(ids[1])), "doc_id")
    found = texts.orderBy("doc_id", "label", "text").select("text", "label").toArrow()
    return found["text"].combine_chunks(), found["label"].to_numpy()


def train_quality(documents: DataFrame, labels: DataFrame, label: str = "quality", usable: Column | None = None, per_label: int = 3000) -> QualityModel:
    """Train on a bounded sample of labelled documents; ``usable`` is a condition on the label rows.

    If they don't show both labels, the model gives every text 0.5.
    """
    texts, values = labelled_sample(documents, labels, label, F.lit(True) if usable is None else usable, per_label)
    if len(set(values.tolist())) < 2:
        shapes = ((WIDTH, 256, FILTERS), (FILTERS, HIDDEN), HIDDEN, HIDDEN + 1, 3)
        return QualityModel(*[np.zeros(shape, np.float32) for shape in shapes])
    return train(texts, values)


def _pairs(model: QualityModel) -> np.ndarray:
    low, high = np.arange(1 << 16) & 255, np.arange(1 << 16) >> 8
    return np.stack([model.filters[k][low] + model.filters[k + 1][high] for k in range(0, WIDTH, 2)])


def keep_quality(documents: DataFrame, model: QualityModel, least: float = 0.5) -> DataFrame:
    """The documents whose score reaches ``least``, with all their columns."""
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = _pairs(shared.value)
        for batch in batches:
            scores = _scores(batch.column("text"), pairs, shared.value)
            yield batch.filter(pa.array(scores >= least))

    return documents.mapInArrow(run, documents.schema)


def score_quality(documents: DataFrame, model: QualityModel) -> DataFrame:
    """(doc_id, score): the probability that each whole text is good.

    Null and empty texts get the score of no evidence; every row is scored,
    repeated ones too; other columns are ignored.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = _pairs(shared.value)
        for batch in batches:
            scores = _scores(batch.column("text"), pairs, shared.value)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(scores)], ["doc_id", "score"])

    id_type = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(run, f"doc_id {id_type}, score double")
