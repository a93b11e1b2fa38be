"""Document fingerprints from improbable features.

A feature is a window of bytes. Windows are ranked by how rarely their entropy occurs among
all windows of the corpus, and a window is selected when it is the rarest of its surroundings
often enough. Selected features go into a chain of Bloom filters, a new one when the last is
full. Two fingerprints are alike by the overlap of their filters' bits beyond what chance
gives, from 0 to 1.
"""

from __future__ import annotations

import base64

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from goldenlake.llm.arrays import bounded, mixed
from goldenlake.session import stored
from goldenlake.sources.tables import read_table

FEATURE_BYTES = 16
SURROUNDINGS = 16
POPULAR = 8
LEVELS = 1000
FILTER_BITS = 2048
FILTER_FEATURES = 128
HASHES = 5
# n * log2(n) for the number of times a byte occurs in a window, as integers so that running
# sums are exact.
_SCALE = 1 << 24
_TERMS = np.array([0] + [round(n * np.log2(n) * _SCALE) for n in range(1, FEATURE_BYTES + 1)])


def entropy_levels(data: np.ndarray) -> np.ndarray:
    """The entropy of every window of ``data`` (bytes) in ``LEVELS`` steps.

    A window differs from the one before by a byte that left and one that came, so the sum of
    n log n over its bytes follows from how often each of these occurs near it."""
    size = FEATURE_BYTES
    if len(data) < size:
        return np.zeros(0, np.int64)
    after, before = np.zeros(len(data), np.uint8), np.zeros(len(data), np.uint8)
    for step in range(1, size):
        same = data[step:] == data[:-step]
        after[:-step] += same
        before[step:] += same
    left = after[:len(data) - size].astype(np.int64) + 1
    came = before[size:].astype(np.int64)
    change = _TERMS[left - 1] - _TERMS[left] + _TERMS[came + 1] - _TERMS[came]
    start = _TERMS[np.unique(data[:size], return_counts=True)[1]].sum()
    total = np.concatenate(([start], start + np.cumsum(change)))
    whole = _TERMS[size]
    return (whole - total) * LEVELS // whole


def _popular(ranks: np.ndarray) -> np.ndarray:
    """Windows that are the leftmost rarest of their surroundings ``POPULAR`` times or more, or
    the most frequent such windows if none is so often."""
    span = min(SURROUNDINGS, len(ranks))
    best = (ranks.astype(np.int64) << 32) | np.arange(len(ranks))
    width = 1
    while width < span:
        step = min(width, span - width)
        best = np.minimum(best[:-step], best[step:])
        width += step
    times = np.bincount(best & 0xFFFFFFFF, minlength=len(ranks))
    return np.flatnonzero(times >= min(POPULAR, times.max()))


def _hashes(data: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Hashes of the windows that begin at ``at``."""
    words = np.lib.stride_tricks.sliding_window_view(data, FEATURE_BYTES)[at].copy().view("<u8")
    out = np.zeros(len(at), np.uint64)
    for k in range(words.shape[1]):
        out = mixed(out ^ words[:, k])
    return out


def fingerprint(text: bytes, rarity: np.ndarray) -> bytes:
    """The chained filters of ``text``; ``rarity`` ranks the entropy levels. A text shorter than
    a feature is one feature itself; the empty text has no filter."""
    data = np.frombuffer(text, np.uint8)
    if not len(data):
        return b""
    if len(data) < FEATURE_BYTES:
        data = np.concatenate((data, np.zeros(FEATURE_BYTES - len(data), np.uint8)))
    features = _hashes(data, _popular(rarity[entropy_levels(data)]))
    _, first = np.unique(features, return_index=True)
    features = features[np.sort(first)]
    chain = np.arange(len(features)) // FILTER_FEATURES
    bits = np.zeros((chain[-1] + 1, FILTER_BITS), bool)
    for k in range(HASHES):
        bits[chain, (features >> np.uint64(11 * k)) % np.uint64(FILTER_BITS)] = True
    return np.packbits(bits, axis=1).tobytes()


def likeness(one: bytes, other: bytes) -> float:
    """From 0 for what chance gives to 1 for equal: each filter of the shorter chain is held
    against all of the other chain, and the best overlaps are averaged by the filters' bits.
    Two empty fingerprints are equal; an empty one is unlike any other."""
    if one == other:
        return 1.0
    if not one or not other:
        return 0.0
    a, b = (np.unpackbits(np.frombuffer(x, np.uint8).reshape(-1, FILTER_BITS // 8), axis=1)
            .astype(np.float32) for x in (one, other))
    if (len(a), a.sum()) > (len(b), b.sum()):
        a, b = b, a
    size_a, size_b = a.sum(axis=1), b.sum(axis=1)
    most = np.minimum(size_a[:, None], size_b)
    chance = size_a[:, None] * size_b / FILTER_BITS
    over = (a @ b.T - chance) / np.maximum(most - chance, 1e-6)
    return float(np.clip((over.max(axis=1) * size_a).sum() / size_a.sum(), 0, 1))


def _level_counts(batches):
    counts = np.zeros(LEVELS + 1, np.int64)
    for batch in bounded(batches, "text"):
        for text in batch.column("text"):
            counts += np.bincount(entropy_levels(np.frombuffer(text.as_buffer() or b"", np.uint8)),
                                  minlength=LEVELS + 1)
    yield pa.RecordBatch.from_arrays([pa.array(np.arange(LEVELS + 1)), pa.array(counts)],
                                     ["level", "n"])


def entropy_rarity(texts: DataFrame) -> np.ndarray:
    """Rank of each entropy level, 0 for the rarest, from all windows of ``text``; levels that
    never occur come last, and ties go to the lower level. The driver gets one row per level."""
    rows = (texts.where(F.col("text").isNotNull()).select("text")
            .mapInArrow(_level_counts, "level long, n long")
            .groupBy("level").agg(F.sum("n").alias("n")).toArrow())
    counts = np.zeros(LEVELS + 1, np.int64)
    counts[rows["level"].to_numpy()] = rows["n"].to_numpy()
    order = np.lexsort((np.arange(LEVELS + 1), np.where(counts > 0, counts, counts.sum() + 1)))
    ranks = np.empty(LEVELS + 1, np.int64)
    ranks[order] = np.arange(LEVELS + 1)
    return ranks


def with_following(docs: DataFrame) -> DataFrame:
    """``docs`` (doc_id, text) in order of their ids, dealt out by ranges of ids: columns range,
    ahead, doc_id, text.

    The last row of a range (``ahead`` true) is a copy of the document that comes next: the
    first of the following range, and after the last range the first of all. So every task
    sees each document together with its successor, and the texts are shuffled once."""
    ids = docs.select("doc_id")
    count = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    edges = ids.agg(F.percentile_approx(
        "doc_id", [k / count for k in range(1, count)] or [0.5], 10000)).first()[0] or []
    number = F.size(F.filter(F.array(*[F.lit(e) for e in sorted(set(edges))]),
                             lambda e: e <= F.col("doc_id")))
    ranged = F.when(F.col("doc_id").isNull() | F.lit(not edges), 0).otherwise(number)
    before = Window.orderBy("range")
    firsts = ids.where(F.col("doc_id").isNotNull()).groupBy(ranged.alias("range")).agg(
        F.min("doc_id").alias("doc_id"))
    firsts = stored(firsts.select("doc_id", F.coalesce(
        F.lag("range").over(before), F.max("range").over(Window.partitionBy())).alias("also")),
        "first-documents")
    places = F.array(F.struct(ranged.alias("range"), F.lit(False).alias("ahead")))
    copied = F.array(F.struct(F.col("also").alias("range"), F.lit(True).alias("ahead")))
    places = F.when(F.col("also").isNull(), places).otherwise(F.concat(places, copied))
    return (docs.select("doc_id", "text").join(firsts, "doc_id", "left")
            .select(F.explode(places).alias("place"), "doc_id", "text")
            .select("place.range", "place.ahead", "doc_id", "text")
            .repartitionByRange(count, "range"))


def _fingerprints(rarity: np.ndarray):
    """Adds both fingerprints and their likeness. Rows arrive in order, so a document's is
    compared with the next one's as soon as that is known."""
    def compared(batches):
        held = None
        for batch in bounded(batches, "text"):
            done = []
            for row in batch.to_pylist():
                mark = fingerprint(row["text"].encode(), rarity)
                if held and held["range"] == row["range"]:
                    held["near_next"] = likeness(held["mark"], mark)
                    done.append(held)
                held = None
                if not row["ahead"]:
                    edited = fingerprint(row["edited"].encode(), rarity)
                    held = {"range": row["range"], "doc_id": row["doc_id"], "mark": mark,
                            "n_chars": row["n_chars"], "edited_sha256": row["edited_sha256"],
                            "edited_mark": edited, "near_edited": likeness(mark, edited)}
            yield _rows(done)
    return compared


def _rows(done: list[dict]) -> pa.RecordBatch:
    columns = {c: [row[c] for row in done] for c in (
        "doc_id", "n_chars", "edited_sha256", "near_edited", "near_next")}
    for name, mark in (("fingerprint", "mark"), ("edited_fingerprint", "edited_mark")):
        columns[name] = [base64.b64encode(row[mark]).decode() for row in done]
    return pa.RecordBatch.from_arrays(
        [pa.array(columns[f.name], f.type) for f in _SCHEMA], schema=_SCHEMA)


_SCHEMA = pa.schema([
    ("doc_id", pa.int64()), ("n_chars", pa.int64()), ("edited_sha256", pa.string()),
    ("fingerprint", pa.string()), ("edited_fingerprint", pa.string()),
    ("near_edited", pa.float64()), ("near_next", pa.float64())])


def edited_likeness(docs: DataFrame) -> DataFrame:
    """How alike each document is to an edited version of itself and to the next document.

    The edited text keeps the first half, and continues with the beginning of the next document
    by id (after the last, the first). Returns doc_id, n_chars, edited_sha256, fingerprint,
    edited_fingerprint (base64), near_edited and near_next. Null texts count as empty; a single
    document is its own successor; rows with one id follow each other in the order of their
    texts; a null id comes first of all. Other columns are not read."""
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"),
                       F.coalesce("text", F.lit("")).alias("text"))
    rarity = entropy_rarity(docs)
    ordered = Window.partitionBy("range").orderBy("ahead", "doc_id", "text")
    half = F.floor(F.length("text") / 2).cast("int")
    following = F.coalesce(F.lead("text").over(ordered), F.lit(""))
    pairs = with_following(docs).withColumn("following", following)
    edited = F.concat(F.substring("text", F.lit(1), F.length("text") - half),
                      F.substring("following", F.lit(1), half))
    rows = pairs.select("range", "ahead", "doc_id", "text", F.length("text").cast("long").alias(
        "n_chars"), edited.alias("edited")).withColumn("edited_sha256", F.sha2("edited", 256))
    return rows.mapInArrow(_fingerprints(rarity), from_arrow_schema(_SCHEMA))


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of all ``documents`` and of their edited versions, with their likeness."""
    return edited_likeness(read_table(spark, tables_dir, "documents"))
