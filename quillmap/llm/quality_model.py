"""Quality scores from random-indexing word vectors and a small neural network.

Every token, hashed to one of a fixed number of slots, has a sparse random index
vector; its word vector adds up the index vectors of the tokens found next to it
in the texts learned from.  A document is the mean of its tokens' word vectors.
A network with one hidden layer turns it into a probability, whose temperature
is set on texts that the network was not trained on.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quillmap.llm.shingles import SPACE, span_hashes, text_buffer
from quillmap.sources.storage import stored

#: Labelled texts learned from, at most.
LABELLED_TEXTS = 8_000
SLOTS = 1 << 14
DIMENSIONS = 48
NEAR = 2  # tokens on each side
TOKENS = 20_000  # handled at a time, so that long texts take no more memory
COUNTED = 32  # texts whose tokens are counted by slot at a time
HIDDEN = 24
EPOCHS = 300

#: Kinds of bytes: white space 0, letters 1, digits 2, other signs 3. A token is a run of one kind.
KINDS = np.full(256, 3, dtype=np.uint8)
KINDS[[*range(65, 91), *range(97, 123), *range(128, 256)]] = 1
KINDS[48:58] = 2
KINDS[SPACE] = 0
CODES = np.arange(1, 257, dtype=np.uint64)


def token_slots(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The slot of every token in reading order, letter case kept, and the n + 1 token offsets of the texts."""
    data, offsets = text_buffer(texts)
    if not len(data):
        return np.zeros(0, dtype=np.int64), np.zeros(len(offsets), dtype=np.int64)
    kinds = KINDS[data]
    change = np.ones(len(data) + 1, dtype=bool)
    change[1:-1] = kinds[1:] != kinds[:-1]
    change[offsets] = True
    starts = np.flatnonzero(change[:-1] & (kinds > 0))
    ends = np.flatnonzero(change[1:] & (kinds > 0)) + 1
    slots = (span_hashes(data, starts, ends, CODES) % np.uint64(SLOTS)).astype(np.int64)
    return slots, np.searchsorted(starts, offsets, "left")


def index_vectors() -> np.ndarray:
    """Four random signs in each slot's vector."""
    rng = np.random.default_rng(11)
    vectors = np.zeros((SLOTS, DIMENSIONS), dtype=np.float32)
    at = np.argsort(rng.random((SLOTS, DIMENSIONS)), axis=1)[:, :4]
    np.put_along_axis(vectors, at, rng.choice([-0.5, 0.5], size=at.shape).astype(np.float32), axis=1)
    return vectors


def neighbour_sums(slots: np.ndarray, offsets: np.ndarray, index: np.ndarray) -> np.ndarray:
    """For every slot, the index vectors of all tokens near its own tokens, added up."""
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    total = np.zeros((DIMENSIONS, SLOTS))
    for low in range(0, len(slots), TOKENS):
        at = np.arange(low, min(low + TOKENS, len(slots)))
        near = np.zeros((len(at), DIMENSIONS), dtype=np.float32)
        for step in (*range(-NEAR, 0), *range(1, NEAR + 1)):
            other = np.clip(at + step, 0, len(slots) - 1)
            beside = np.flatnonzero((other == at + step) & (text[other] == text[at]))
            near[beside] += index[slots[other[beside]]]
        for d in range(DIMENSIONS):
            total[d] += np.bincount(slots[at], weights=near[:, d], minlength=SLOTS)
    return total.T


def pooled(texts: pa.Array, vectors: np.ndarray) -> np.ndarray:
    """The mean word vector of each text; zeros for a text without tokens."""
    slots, offsets = token_slots(texts)
    sizes = np.diff(offsets)
    sums = np.zeros((len(sizes), DIMENSIONS), dtype=np.float32)
    for low in range(0, len(sizes), COUNTED):
        own = sizes[low: low + COUNTED]
        places = np.repeat(np.arange(len(own)) * SLOTS, own) + slots[offsets[low]: offsets[low + len(own)]]
        counts = np.bincount(places, minlength=len(own) * SLOTS).reshape(-1, SLOTS).astype(np.float32)
        sums[low: low + len(own)] = counts @ vectors
    return sums / np.maximum(sizes, 1)[:, None]


@dataclass
class QualityModel:
    """Word vectors and network weights."""

    vectors: np.ndarray
    centre: np.ndarray
    scale: np.ndarray
    layers: list[np.ndarray]
    temperature: float = 1.0

    def logits(self, documents: np.ndarray) -> np.ndarray:
        w1, b1, w2, b2 = self.layers
        return (np.maximum((documents - self.centre) / self.scale @ w1 + b1, 0) @ w2 + b2)[:, 0]

    def scores(self, documents: np.ndarray) -> np.ndarray:
        """Probability of label 1."""
        return _sigmoid(self.logits(documents) / self.temperature)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _train(model: QualityModel, x: np.ndarray, y: np.ndarray) -> None:
    """Adam on the cross-entropy, over all texts at once; both labels weigh as much as they are frequent."""
    x = (x - model.centre) / model.scale
    first, second = ([np.zeros_like(p) for p in model.layers] for _ in range(2))
    for epoch in range(1, EPOCHS + 1):
        w1, b1, w2, b2 = model.layers
        hidden = np.maximum(x @ w1 + b1, 0)
        error = (_sigmoid((hidden @ w2 + b2)[:, 0]) - y)[:, None] / len(y)
        back = error @ w2.T * (hidden > 0)
        slopes = [x.T @ back + 1e-4 * w1, back.sum(0), hidden.T @ error + 1e-4 * w2, error.sum(0)]
        for p, slope, m, v in zip(model.layers, slopes, first, second, strict=True):
            m += 0.1 * (slope - m)
            v += 0.001 * (slope * slope - v)
            p -= 0.02 * (m / (1 - 0.9**epoch)) / (np.sqrt(v / (1 - 0.999**epoch)) + 1e-8)


def fit_quality(documents: DataFrame, labels: DataFrame) -> QualityModel | None:
    """Learn from at most LABELLED_TEXTS documents with a `quality` of 0 or 1; None without both kinds."""
    known = labels.where("quality is not null and doc_id is not null").groupBy("doc_id").agg(F.max("quality").alias("quality"))
    known = F.broadcast(known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(LABELLED_TEXTS))
    texts = stored(documents.select("doc_id", "text").join(known, "doc_id").select("quality", "text", "doc_id"), "labelled-texts")
    context = texts.sparkSession.sparkContext

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, index = np.zeros((SLOTS, DIMENSIONS)), index_vectors()
        for batch in batches:
            for low in range(0, batch.num_rows, 200):
                total += neighbour_sums(*token_slots(batch.column(0).slice(low, 200)), index)
        yield pa.RecordBatch.from_arrays([pa.array([total.astype(np.float32).tobytes()], pa.binary())], ["sums"])

    parts = texts.select("text").coalesce(8).mapInArrow(sums, "sums binary").toArrow().column(0)
    near = sum((np.frombuffer(p.as_buffer(), dtype=np.float32).reshape(SLOTS, DIMENSIONS) for p in parts), np.zeros((SLOTS, DIMENSIONS)))
    vectors = (index_vectors() + near / np.maximum(np.linalg.norm(near, axis=1, keepdims=True), 1)).astype(np.float32)
    shared = context.broadcast(vectors)

    def pool(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low in range(0, batch.num_rows, 200):
                part = batch.slice(low, 200)
                rows = [r.tobytes() for r in pooled(part.column(1), shared.value).astype(np.float32)]
                yield pa.RecordBatch.from_arrays([part.column(0), part.column(2), pa.array(rows, pa.binary())], ["quality", "doc_id", "vector"])

    rows = texts.mapInArrow(pool, "quality int, doc_id long, vector binary").toArrow().sort_by("doc_id")
    y = np.array(rows.column(0).to_pylist(), dtype=np.float64)
    if len(set(y.tolist())) < 2:
        return None
    x = np.stack([np.frombuffer(v.as_buffer(), dtype=np.float32) for v in rows.column(2)]).astype(np.float64)
    rng = np.random.default_rng(12)
    layers = [rng.normal(0, DIMENSIONS**-0.5, (DIMENSIONS, HIDDEN)), np.zeros(HIDDEN), rng.normal(0, HIDDEN**-0.5, (HIDDEN, 1)), np.zeros(1)]
    model = QualityModel(vectors, x.mean(0), x.std(0) + 1e-6, layers)
    held = np.arange(len(y)) % 5 == 0
    _train(model, x[~held], y[~held])
    logits, truth = model.logits(x[held]), y[held]

    def loss(t: float) -> float:
        p = np.clip(_sigmoid(logits / t), 1e-9, 1 - 1e-9)
        return -float(np.mean(truth * np.log(p) + (1 - truth) * np.log(1 - p)))

    model.temperature = min((2.0 ** (k / 2) for k in range(-4, 9)), key=loss)
    return model


def score_quality(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """(doc_id, score) of every document: the probability of label 1, judged by its whole text alone.

    `labels` (doc_id, quality) are the labels to learn from.  Null and empty
    texts get the score of a text without tokens; if the labels are not of both
    kinds, every score is 0.5.
    """
    model = documents.sparkSession.sparkContext.broadcast(fit_quality(documents, labels))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = model.value
        for batch in batches:
            for low in range(0, batch.num_rows, 200):
                part = batch.slice(low, 200)
                found = np.full(part.num_rows, 0.5) if known is None else known.scores(pooled(part.column(1), known.vectors))
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(found, pa.float64())], ["doc_id", "score"])

    id_type = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(score, f"doc_id {id_type}, score double")
