"""Quality classifier: random-indexing word vectors, pooled per document, and a small network.

Every word, and every way to write one (in capitals, with which signs at its end, or the same
word again), hashes to one of a fixed number of slots. A slot has a sparse random index vector; its word vector is that
plus the index vectors of its neighbours, summed over all documents. The table of word vectors
has a fixed size, so it can be broadcast however large the corpus is. A document is the
weighted mean of its words' vectors beside that of their written forms. A network with one
hidden layer, trained in numpy on a bounded sample of labelled documents, turns this into a
probability, whose temperature is fitted on labelled documents kept out of the training.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from goldenlake.llm.arrays import bounded, mixed, text_hashes
from goldenlake.sources.tables import read_table

SLOTS = 1 << 14
SIZE = 64
NONZERO = 2
WINDOW = 2
SAMPLE = 8000
HIDDEN = 32
KEEP = 0.7


@dataclass(frozen=True)
class QualityModel:
    """Word vectors with pooling weights, scaling of the pooled vectors, and the network."""

    vectors: np.ndarray
    weights: np.ndarray
    mean: np.ndarray
    scale: np.ndarray
    layers: tuple
    temperature: float

    def probability(self, pooled: np.ndarray) -> np.ndarray:
        logits = _forward(self.layers, (pooled - self.mean) / self.scale)[1]
        return 1 / (1 + np.exp(-np.clip(logits / self.temperature, -30, 30)))


def _forms(distinct: pa.Array) -> np.ndarray:
    """A number for how each word is written: in capitals or not, and its last two bytes, where
    all letters count as one sign and all digits as another."""
    signs = np.arange(256, dtype=np.uint64)
    signs[[*range(65, 91), *range(97, 123), *range(128, 256)]] = 97
    signs[48:58] = 48
    ends = np.frombuffer(distinct.buffers()[1], np.int32)[
        distinct.offset:distinct.offset + len(distinct) + 1]
    data = np.frombuffer(distinct.buffers()[2] or b"", np.uint8)
    lengths = np.diff(ends)
    form = (pc.utf8_is_upper(distinct).to_numpy(zero_copy_only=False) & (lengths > 1)
            ).astype(np.uint64)
    for back in (1, 2):
        has = lengths >= back
        sign = np.zeros(len(distinct), np.uint64)
        sign[has] = signs[data[ends[1:][has] - back]]
        form = form * np.uint64(256) + sign
    return mixed(form + np.uint64(1))


def _slots(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text index, word slot and form slot of every word of ``texts``."""
    split = pc.utf8_split_whitespace(pc.fill_null(texts, ""))
    text = np.repeat(np.arange(len(texts)), pc.list_value_length(split).to_numpy())
    coded = split.flatten().dictionary_encode()
    code = coded.indices.to_numpy(zero_copy_only=False)
    distinct = coded.dictionary.cast(pa.string())
    filled = pc.greater(pc.binary_length(distinct), 0).to_numpy(zero_copy_only=False)
    words = text_hashes(pc.utf8_lower(distinct)) % np.uint64(SLOTS)
    forms = _forms(distinct) % np.uint64(SLOTS)
    if len(code):
        kept = filled[code]
        text, code = text[kept], code[kept]
    again = np.zeros(len(code), bool)
    again[1:] = (code[1:] == code[:-1]) & (text[1:] == text[:-1])
    return text, words[code].astype(np.int64), np.where(again, 0, forms[code].astype(np.int64))


def _index_vectors() -> tuple[np.ndarray, np.ndarray]:
    """Where each slot's index vector is not zero, and the signs there."""
    drawn = mixed(np.arange(SLOTS * NONZERO, dtype=np.uint64) + np.uint64(1)).reshape(
        SLOTS, NONZERO)
    return ((drawn >> np.uint64(8)) % np.uint64(SIZE)).astype(np.int64), \
        np.where(drawn & np.uint64(1), 1.0, -1.0)


def _context_sums(batches):
    """One row per slot seen in the partition: its count and its neighbours' index vectors."""
    place, sign = _index_vectors()
    sums, counts = np.zeros(SLOTS * SIZE), np.zeros(SLOTS)
    for batch in bounded(batches, "text"):
        text, words, forms = _slots(batch.column("text"))
        for slots in (words, forms):
            counts += np.bincount(slots, minlength=SLOTS)
            for step in range(1, WINDOW + 1):
                near = text[step:] == text[:-step]
                one, two = slots[:-step][near] if len(near) else slots[:0], \
                    slots[step:][near] if len(near) else slots[:0]
                for k in range(NONZERO):
                    for own, other in ((one, two), (two, one)):
                        sums += np.bincount(own * SIZE + place[other, k], sign[other, k],
                                            minlength=SLOTS * SIZE)
    seen = np.flatnonzero(counts)
    yield pa.RecordBatch.from_arrays(
        [pa.array(seen), pa.array(counts[seen]),
         pa.FixedSizeListArray.from_arrays(sums.reshape(SLOTS, SIZE)[seen].ravel(), SIZE)
         .cast(pa.list_(pa.float64()))], ["slot", "n", "v"])


def word_vectors(texts: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """(vectors, pooling weights) of all slots from every row of ``texts`` (column text). The
    driver gets one row per slot."""
    sums = texts.select("text").mapInArrow(_context_sums, "slot long, n double, v array<double>")
    rows = sums.groupBy("slot").agg(
        F.sum("n").alias("n"), *[F.sum(F.col("v")[k]).alias(f"v{k}") for k in range(SIZE)]
    ).toArrow()
    vectors, counts = np.zeros((SLOTS, SIZE)), np.zeros(SLOTS)
    slot = rows["slot"].to_numpy()
    counts[slot] = rows["n"].to_numpy()
    for k in range(SIZE):
        vectors[slot, k] = rows[f"v{k}"].to_numpy()
    usual = vectors.sum(axis=0) / max(counts.sum(), 1)
    vectors = vectors - counts[:, None] * usual
    vectors /= np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)
    place, sign = _index_vectors()
    for k in range(NONZERO):
        vectors[np.arange(SLOTS), place[:, k]] += sign[:, k] / np.sqrt(NONZERO)
    share = counts / max(counts.sum(), 1)
    return vectors.astype(np.float32), (1e-3 / (1e-3 + share)).astype(np.float32)


def _pooled(texts: pa.Array, vectors: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Two means per text: over its words, weighted against frequent ones, and over its forms,
    where every word counts alike. Zero for a text without words."""
    text, words, forms = _slots(texts)
    out = np.zeros((len(texts), 2 * SIZE))
    present, first = np.unique(text, return_index=True)
    ends = np.append(first[1:], len(text))
    for row, start, end in zip(present, first, ends):
        w, f = words[start:end], forms[start:end]
        out[row, :SIZE] = weights[w] @ vectors[w] / weights[w].sum()
        distinct, n = np.unique(f, return_counts=True)
        out[row, SIZE:] = n @ vectors[distinct] / len(f)
    return out


def _forward(layers: tuple, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    hidden = np.maximum(x @ layers[0] + layers[1], 0)
    return hidden, hidden @ layers[2] + layers[3]


def train_network(x: np.ndarray, y: np.ndarray, epochs: int = 60, seed: int = 5) -> tuple:
    """Weights of the two layers by Adam on the cross-entropy, with light weight decay."""
    rng = np.random.default_rng(seed)
    layers = [rng.normal(0, x.shape[1] ** -0.5, (x.shape[1], HIDDEN)), np.zeros(HIDDEN),
              rng.normal(0, HIDDEN ** -0.5, HIDDEN), np.zeros(1)]
    first, second = ([np.zeros_like(w) for w in layers] for _ in range(2))
    step = 0
    for _ in range(epochs):
        order = rng.permutation(len(x))
        for rows in np.array_split(order, max(1, len(x) // 128)):
            step += 1
            hidden, logits = _forward(layers, x[rows])
            error = (1 / (1 + np.exp(-np.clip(logits, -30, 30))) - y[rows]) / len(rows)
            back = np.outer(error, layers[2]) * (hidden > 0)
            slopes = [x[rows].T @ back, back.sum(0), hidden.T @ error, error.sum(keepdims=True)]
            for w, g, m, v in zip(layers, slopes, first, second):
                g = g + 1e-4 * w
                m += 0.1 * (g - m)
                v += 0.001 * (g * g - v)
                w -= 0.003 * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.999 ** step)) + 1e-8)
    return tuple(layers)


def fit_quality(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> QualityModel:
    """Fit on ``docs`` (doc_id, text) and ``labels`` (doc_id, quality 0 or 1).

    Word vectors come from all documents; the network from at most ``sample`` labelled ones,
    the first in the order of a hash of their ids. Null labels and texts are left out. Without
    any usable label every document scores a half."""
    vectors, weights = word_vectors(docs)
    chosen = (labels.where(F.col("quality").isin(0, 1) & F.col("doc_id").isNotNull())
              .select("doc_id", F.col("quality").cast("double").alias("label"))
              .orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(sample))

    def features(batches):
        for batch in bounded(batches, "text"):
            pooled = _pooled(batch.column("text"), vectors, weights)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").cast(pa.string()), batch.column("label"),
                 pa.ListArray.from_arrays(np.arange(
                     0, pooled.size + 1, 2 * SIZE, dtype=np.int32), pooled.ravel())],
                ["doc_id", "label", "pooled"])

    rows = (docs.select("doc_id", "text").where(F.col("text").isNotNull()).join(chosen, "doc_id")
            .mapInArrow(features, "doc_id string, label double, pooled array<double>")
            .toArrow().sort_by("doc_id"))
    if not len(rows):
        blank = (np.zeros((2 * SIZE, HIDDEN)), np.zeros(HIDDEN), np.zeros(HIDDEN), np.zeros(1))
        return QualityModel(vectors, weights, np.zeros(2 * SIZE), np.ones(2 * SIZE), blank, 1.0)
    x = rows["pooled"].combine_chunks().flatten().to_numpy().reshape(-1, 2 * SIZE)
    y = rows["label"].to_numpy()
    mean, scale = x.mean(axis=0), x.std(axis=0) + 1e-3
    x = (x - mean) / scale
    order = np.random.default_rng(3).permutation(len(x))
    kept_out, rest = order[:len(x) // 5], order[len(x) // 5:]
    layers = train_network(x[rest], y[rest])
    return QualityModel(vectors, weights, mean, scale, layers,
                        _temperature(_forward(layers, x[kept_out])[1], y[kept_out]))


def _temperature(logits: np.ndarray, y: np.ndarray) -> float:
    """The divisor of the logits under which the labels are likeliest."""
    if not len(y):
        return 1.0
    tried = np.geomspace(0.25, 16, 60)
    losses = [np.logaddexp(0, np.where(y > 0, -1, 1) * logits / t).mean() for t in tried]
    return float(tried[int(np.argmin(losses))])


def quality_scores(docs: DataFrame, model: QualityModel) -> DataFrame:
    """doc_id and ``score`` (0 to 1, higher is better) of every document. Null and empty texts
    get the score of a text without words; repeated rows are each scored."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def scored(batches):
        model = shared.value
        for batch in bounded(batches, "text"):
            pooled = _pooled(batch.column("text"), model.vectors, model.weights)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(model.probability(pooled))],
                ["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        scored, "doc_id long, score double")


def held_out(doc_id: str = "doc_id") -> Column:
    """A quarter of all documents, by a checksum of the id, whose labels are never learnt."""
    return F.crc32(F.col(doc_id).cast("string")) % 4 == 2


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document: doc_id, held_out, score, and predicted (1 from 0.7 on)."""
    docs = read_table(spark, tables_dir, "documents")
    labels = read_table(spark, tables_dir, "labels").where(~held_out())
    scores = quality_scores(docs, fit_quality(docs, labels))
    return scores.select("doc_id", held_out().alias("held_out"), "score",
                         (F.col("score") >= KEEP).cast("int").alias("predicted"))
