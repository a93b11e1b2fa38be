"""Near-duplicate documents by ProbMinHash signatures, banding and exact verification.

A document is the multiset of its five-word shingles, each weighted by how often it occurs.
Two documents are linked when the *probability Jaccard* similarity of these weighted sets is
0.8 or more; for texts without repeated shingles that is the ordinary Jaccard similarity.

1. Equal texts are grouped by digest; one of each group goes on.
2. Every shingle sends arrivals of a Poisson process, with its weight as the rate, to random
   registers of the document's signature. The first arrival owns a register. A shingle stops
   as soon as its next arrival comes later than the last owner's. Two signatures agree in a
   register with a probability equal to the similarity.
3. Bands of registers are bucket keys; each register is in two bands, and no two bands have more
   than one in common. Each document is compared with the one in its buckets
   that has the most company there. In a group of copies this is the text most like all the
   others, so one comparison each settles nearly all members of a large group.
4. The rest are documents that are in different classes so far, and whose nearest such texts share
   a bucket. One minus the similarity is a metric, so the distances to these texts rule out whole
   blocks of documents exactly. Blocks that can't be ruled out are compared as arrays: shared
   shingles give an upper bound on each similarity, and only pairs that reach 0.8 by it are
   computed in full. A block reports no more links than join its classes.
5. Classes are the connected components of the links.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from goldenlake.llm.arrays import bounded, mixed, text_hashes, words
from goldenlake.operators.components import connected_components
from goldenlake.session import stored
from goldenlake.sources.tables import read_table

SHINGLE_WORDS = 5
SIMILARITY = 0.8
# Long bands keep texts that share only a part, such as one passage, out of common buckets. At a
# similarity of 0.8 a pair is missed about twice in 10,000 times, at 0.85 practically never.
BANDS = 64
BAND_REGISTERS = 8
REGISTERS = BANDS * BAND_REGISTERS // 2
# A document belongs to the group of the text it was compared with from this similarity on.
GROUP_SIMILARITY = 0.6
BLOCK_BYTES = 1 << 16
_HASH_BITS = np.uint64(48)
_HASH_MASK = np.uint64((1 << 48) - 1)
_FACTOR = 0x9E3779B97F4A7C15


def weighted_shingles(texts: pa.Array, size: int = SHINGLE_WORDS
                      ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(text index, shingle hash, count) of each text's distinct shingles, in that order.
    A text of fewer words than ``size`` has one shingle of all its words; one without words
    has none."""
    flat, starts = words(texts)
    hashes = text_hashes(flat)
    lengths = np.diff(starts)
    text = np.repeat(np.arange(len(texts)), lengths)
    rolled = np.zeros(len(hashes), np.uint64)
    for j in range(size):
        rolled[:len(hashes) - j] += mixed(hashes[j:] + np.uint64(j + 1))
    left = starts[1:][text] - np.arange(len(hashes))
    rolled = rolled[left >= size]
    text = text[left >= size]
    short = np.flatnonzero((lengths > 0) & (lengths < size))
    if len(short):
        whole = [mixed(hashes[starts[i]:starts[i + 1]] + np.arange(
            1, lengths[i] + 1, dtype=np.uint64)).sum(dtype=np.uint64) for i in short]
        rolled = np.concatenate((rolled, np.array(whole, np.uint64)))
        text = np.concatenate((text, short))
    keys = np.sort((text.astype(np.uint64) << _HASH_BITS) | (rolled >> np.uint64(16)))
    first = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1]))) if len(keys) else \
        np.zeros(0, np.int64)
    counts = np.diff(np.concatenate((first, [len(keys)])))
    keys = keys[first]
    return (keys >> _HASH_BITS).astype(np.int64), keys & _HASH_MASK, counts


def prob_minhash(text: np.ndarray, shingles: np.ndarray, weights: np.ndarray, n_texts: int,
                 registers: int) -> np.ndarray:
    """Signatures (``n_texts`` x ``registers``): the shingle that owns each register."""
    owner = np.zeros(n_texts * registers, np.uint64)
    reached = np.full(n_texts * registers, np.inf)
    last = np.full(n_texts, np.inf)
    arrival = np.zeros(len(text))
    rounds = 0
    while len(text):
        rounds += 1
        drawn = mixed(shingles + np.uint64(rounds * _FACTOR & (1 << 64) - 1))
        arrival = arrival - np.log(((drawn >> np.uint64(24)) + 0.5) * 2.0 ** -40) / weights
        register = text * registers + ((drawn & np.uint64(0xFFFFFF)) % np.uint64(registers)
                                       ).astype(np.int64)
        earlier = np.flatnonzero(arrival < reached[register])
        at, when = register[earlier], arrival[earlier]
        np.minimum.at(reached, at, when)
        won = reached[at] == when
        owner[at[won]] = shingles[earlier[won]]
        live = text[np.concatenate(([True], text[1:] != text[:-1]))]
        last[live] = reached.reshape(n_texts, registers)[live].max(axis=1)
        go_on = arrival < last[text]
        text, shingles, weights, arrival = (
            x[go_on] for x in (text, shingles, weights, arrival))
    return owner.reshape(n_texts, registers)


def probability_jaccard(x: np.ndarray, y: np.ndarray, both: np.ndarray) -> float:
    """Similarity of two weighted sets given over the union of their elements, 0 where absent;
    ``both`` marks the elements of the intersection. For an element i of both it adds
    1 / sum_j max(x_j / x_i, y_j / y_i)."""
    if not both.any():
        return 0.0
    with np.errstate(divide="ignore"):
        ratio = np.where(y > 0, x / np.where(y > 0, y, 1), np.inf)
    order = np.argsort(ratio, kind="stable")
    ratio, xs, ys = ratio[order], x[order], y[order]
    below = np.concatenate(([0], np.cumsum(ys)))
    above = np.concatenate((np.cumsum(xs[::-1])[::-1], [0]))
    cut = np.searchsorted(ratio, ratio, side="left")
    both = both[order]
    total = above[cut[both]] / xs[both] + below[cut[both]] / ys[both]
    return float((1 / total).sum())


def _band_keys(batches):
    seeds = np.arange(1, BANDS + 1, dtype=np.uint64) * np.uint64(_FACTOR)
    for batch in bounded(batches, "text"):
        text, shingles, counts = weighted_shingles(batch.column("text"))
        signatures = prob_minhash(text, shingles, counts.astype(float), batch.num_rows, REGISTERS)
        rows = signatures.reshape(batch.num_rows, BANDS // 2, BAND_REGISTERS)
        columns = signatures.reshape(batch.num_rows, BAND_REGISTERS, BANDS // 2)
        keys = np.broadcast_to(seeds, (batch.num_rows, BANDS)).copy()
        for j in range(BAND_REGISTERS):
            keys = mixed(keys ^ np.concatenate((rows[:, :, j], columns[:, j]), axis=1))
        some = np.isin(np.arange(batch.num_rows), text)
        bands = pa.ListArray.from_arrays(
            np.concatenate(([0], np.cumsum(some * BANDS))).astype(np.int32),
            keys[some].ravel().view(np.int64))
        yield pa.RecordBatch.from_arrays(
            [batch.column("id"), batch.column("digest"), bands], ["id", "digest", "bands"])


def _similarity(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray]) -> float:
    """Similarity of two texts given as their sorted shingles and counts."""
    union = np.union1d(a[0], b[0])
    x, y = np.zeros(len(union)), np.zeros(len(union))
    x[np.searchsorted(union, a[0])] = a[1]
    y[np.searchsorted(union, b[0])] = b[1]
    return probability_jaccard(x, y, (x > 0) & (y > 0))


def _by_text(texts: pa.Array) -> list[tuple[np.ndarray, np.ndarray]]:
    """The sorted shingles of each text with their counts."""
    text, shingles, counts = weighted_shingles(texts)
    cuts = np.searchsorted(text, np.arange(len(texts) + 1))
    return [(shingles[i:j], counts[i:j]) for i, j in zip(cuts, cuts[1:])]


def _pair_similarities(batches):
    for batch in bounded(batches, "text_b"):
        a, b = (_by_text(batch.column(c)) for c in ("text_a", "text_b"))
        found = [_similarity(x, y) for x, y in zip(a, b)]
        yield pa.RecordBatch.from_arrays(
            [batch.column("a"), batch.column("b"), pa.array(found, pa.float64())],
            ["a", "b", "similarity"])


def possible_similarities(one: tuple[np.ndarray, np.ndarray],
                          many: tuple[np.ndarray, np.ndarray, np.ndarray], n: int) -> np.ndarray:
    """Upper bounds on the similarity of one text to each of ``n`` others, given as
    ``weighted_shingles``. Where shared shingles occur equally often in both, it is exact."""
    shingles, counts = one
    text, others, other_counts = many
    total, totals = counts.sum(), np.bincount(text, other_counts, n)
    if not total:
        return np.zeros(n)
    at = np.minimum(np.searchsorted(shingles, others), len(shingles) - 1)
    hit = shingles[at] == others
    text, x, y = text[hit], counts[at[hit]], other_counts[hit]
    union = total + totals - np.bincount(text, np.minimum(x, y), n)
    same = x == y
    unequal = np.minimum(x / total, y / totals[text])
    return (np.bincount(text[same], x[same], n) / union
            + np.bincount(text[~same], unequal[~same], n))


def block_links(left: pa.StructArray, right: pa.StructArray, similarity: float
                ) -> list[tuple[int, int]]:
    """Links between the documents (doc, class, text) of two blocks that join different classes.
    Classes joined by an earlier link count as one."""
    (doc_a, class_a, text_a), (doc_b, class_b, text_b) = left.flatten(), right.flatten()
    class_a, class_b = (np.array(x.to_numpy(zero_copy_only=False)) for x in (class_a, class_b))
    a, b, together = _by_text(text_a), _by_text(text_b), weighted_shingles(text_b)
    links = []
    for i, one in enumerate(a):
        possible = possible_similarities(one, together, len(b)) >= similarity - 1e-9
        for j in np.flatnonzero(possible & (class_b != class_a[i])):
            if class_a[i] != class_b[j] and _similarity(one, b[j]) >= similarity:
                links.append((doc_a[i].as_py(), doc_b[int(j)].as_py()))
                old, new = class_b[j], class_a[i]
                class_a[class_a == old] = new
                class_b[class_b == old] = new
    return links


def _compared(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """``pairs`` (a, b) with the exact similarity of their texts."""
    both = (pairs.join(texts.select(F.col("id").alias("a"), F.col("text").alias("text_a")), "a")
            .join(texts.select(F.col("id").alias("b"), F.col("text").alias("text_b")), "b"))
    return stored(both.select("a", "b", "text_a", "text_b").mapInArrow(
        _pair_similarities, "a long, b long, similarity double"), "compared")


def near_duplicate_classes(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                           similarity: float = SIMILARITY) -> DataFrame:
    """One row per document: its id, ``class_id`` (the smallest id of its class) and
    ``class_size``. Ids must be distinct integers.

    Equal texts are always of one class, so all empty texts are one; null texts and null ids
    are alone in theirs (``class_id`` null for a null id). Words are compared without case
    and white space. An empty table gives an empty result; other columns are not read."""
    docs = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    usable = docs.where(F.col("id").isNotNull() & F.col("text").isNotNull())
    signed = stored(usable.select("id", F.unhex(F.md5("text")).alias("digest"), "text")
                    .mapInArrow(_band_keys, "id long, digest binary, bands array<long>"),
                    "signatures")
    first = signed.groupBy("digest").agg(F.min("id").alias("first"))
    copies = stored(signed.join(first, "digest").select(
        "id", "first", F.when(F.col("id") == F.col("first"), F.col("bands")).alias("bands")),
        "copies")
    bands = copies.select(F.col("id").alias("doc"), F.explode("bands").alias("band"))
    shared = (bands.groupBy("band").agg(F.count(F.lit(1)).alias("members"))
              .where(F.col("members") > 1))
    entries = stored(bands.join(shared, "band"), "buckets")
    texts = stored(usable.join(entries.select(F.col("doc").alias("id")).distinct().hint("merge"), "id",
                               "left_semi"), "candidate-texts")

    company = entries.groupBy("doc").agg(F.sum("members").alias("company"))
    rank = F.struct("company", (-F.col("doc")).alias("doc"))
    ranked = stored(entries.select("band", "doc").join(company, "doc").select(
        "band", "doc", rank.alias("rank")), "ranked-buckets")
    centres = ranked.groupBy("band").agg(F.max("rank").alias("centre"))
    nearest = (ranked.join(centres, "band").groupBy(F.col("doc").alias("a"))
               .agg((-F.max("centre").getField("doc")).alias("b")).where(F.col("a") != F.col("b")))
    compared = _compared(nearest, texts)
    links = compared.where(F.col("similarity") >= similarity)
    more = _remaining_links(entries, compared, texts, similarity)
    classes = connected_components(
        copies.select(F.col("id").alias("a"), F.col("first").alias("b"))
        .unionByName(links.select("a", "b")).unionByName(more))
    classes = stored(classes, "classes")
    sizes = classes.groupBy("component").agg(F.count(F.lit(1)).alias("class_size"))
    alone = docs.where(F.col("id").isNull() | F.col("text").isNull()).select(
        F.col("id").alias(id_col), F.col("id").alias("class_id"),
        F.lit(1).cast("long").alias("class_size"))
    return classes.join(sizes, "component").select(
        F.col("node").alias(id_col), F.col("component").alias("class_id"), "class_size"
    ).unionByName(alone)


def _remaining_links(entries: DataFrame, compared: DataFrame, texts: DataFrame,
                     similarity: float) -> DataFrame:
    """Links that join documents of different classes so far.

    Each document is in the group of the text it was ``compared`` with, at a known distance from
    it, or in its own if they are far apart. Members linked to that text are settled: they are of
    one class. Groups that meet in a bucket are compared block by block, where distances leave room."""
    reach = 1 - similarity
    groups = compared.where(F.col("similarity") >= min(GROUP_SIMILARITY, similarity)).select(
        F.col("a").alias("doc"), F.col("b").alias("centre"), (1 - F.col("similarity")).alias("radius"),
        (F.col("similarity") >= similarity).alias("settled"))
    classes = connected_components(compared.where(F.col("similarity") >= similarity).select("a", "b"))
    placed = stored(
        entries.select("band", "doc").join(groups, "doc", "left")
        .join(classes.withColumnRenamed("node", "doc"), "doc", "left")
        .select("band", "doc", F.coalesce("centre", "doc").alias("centre"),
                F.coalesce("radius", F.lit(0.0)).alias("radius"),
                F.coalesce("settled", F.lit(True)).alias("settled"),
                F.coalesce("component", "doc").alias("class")), "placed")
    open_buckets = placed.groupBy("band").agg(
        F.min("class").alias("low"), F.max("class").alias("high")) \
        .where(F.col("low") < F.col("high")).select("band")
    placed = stored(placed.join(open_buckets, "band"), "open-buckets")

    meeting = placed.select("band", F.col("centre").alias("a")).distinct()
    pairs = (meeting.join(meeting.withColumnRenamed("a", "b"), "band")
             .where(F.col("a") > F.col("b")).select("a", "b").distinct())
    centre_pairs = _compared(pairs, texts)
    own = placed.where(~F.col("settled")).select(
        F.col("centre").alias("a"), F.col("centre").alias("b"), F.lit(1.0).alias("similarity")).distinct()

    members = placed.drop("band").distinct().join(texts.withColumnRenamed("id", "doc"), "doc")
    sizes = members.groupBy("centre", "settled").agg(
        F.ceil(F.sum(F.octet_length("text")) / BLOCK_BYTES).alias("parts"))
    blocks = stored(
        members.join(sizes, ["centre", "settled"])
        .withColumn("part", F.pmod(F.xxhash64("doc"), F.greatest("parts", F.lit(1))))
        .groupBy("centre", "settled", "part")
        .agg(F.max("radius").alias("widest"), F.collect_list(F.struct("doc", "class", "text")).alias("docs")),
        "blocks")
    left, right = (blocks.select(
        F.col("centre").alias(side), F.struct("settled", "part").alias(f"block_{side}"),
        F.col("widest").alias(f"widest_{side}"), F.col("docs").alias(f"docs_{side}")) for side in "ab")
    # Documents can be linked only if their centres are no further apart than the threshold and
    # both documents' distances from them together.
    one_class = (F.col("block_a.settled") & F.col("block_b.settled") & (F.col("similarity") >= similarity))
    room = 1 - F.col("similarity") - reach <= F.col("widest_a") + F.col("widest_b") + 1e-9
    twice = (F.col("a") == F.col("b")) & (F.col("block_a") > F.col("block_b"))

    def links(batches):
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1)
                found = block_links(row.column("docs_a").flatten(), row.column("docs_b").flatten(), similarity)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([x[k] for x in found], pa.int64()) for k in (0, 1)], ["a", "b"])

    # Pairs of blocks are few bytes but much work, so they are dealt out evenly, by their names. A
    # partition count that is given stays as it is, where small partitions would be merged.
    tasks = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    between = (centre_pairs.unionByName(own).join(left, "a").join(right, "b")
               .where(room & ~one_class & ~twice)
               .repartition(tasks, "a", "b", "block_a", "block_b").select("docs_a", "docs_b")
               .mapInArrow(links, "a long, b long"))
    return centre_pairs.where(F.col("similarity") >= similarity).select("a", "b").unionByName(
        stored(between, "block-links"))


def document_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate classes of all ``documents``: doc_id, class_id, class_size."""
    return near_duplicate_classes(read_table(spark, tables_dir, "documents"))
