"""Duplicate detection and record matching.

* exact duplicates and keep-first deduplication on raw key columns,
* match keys and clusters of records that agree after normalisation,
* duplicate id pairs, and transitive entities (connected components),
* fuzzy name matching with a lossless blocking scheme, so only plausible pairs are scored.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from goldenlake.functions.similarity import (character_masks, common_length, common_lengths,
                                             round_like_python, similarity)
from goldenlake.functions.text import empty_key, match_key
from goldenlake.session import stored
from goldenlake.sources.tables import SOURCE_FILE, SOURCE_ROW

MATCH_KEY = "match_key"
LONE_FILE = "_lone_file"
LONE_ROW = "_lone_row"
# Rows of one key that meet in one block of a join of a table with itself, roughly.
PAIR_ROWS = 2000
# Names of up to 32 characters that make a block for comparison, and slots for counting bigrams.
BLOCK_NAMES, SLOTS = 8192, 256
# A cluster is identified by its match key, plus the record's own position when its key is
# empty (such records never merge with anything).
CLUSTER_COLS = (MATCH_KEY, LONE_FILE, LONE_ROW)


def keep_first(df: DataFrame, keys: Sequence[str], order: Column) -> DataFrame:
    """The first row per ``keys`` (nulls equal) by ``order``, all columns kept.

    A ``min_by`` aggregate: combined map-side, so a key repeated many times shrinks before
    the shuffle and no group is ever sorted."""
    others = [c for c in df.columns if c not in keys]
    best = df.groupBy(*keys).agg(F.min_by(F.struct(*others), order).alias("_first"))
    return best.select(*[F.col(f"_first.{c}").alias(c) if c in others else F.col(c)
                         for c in df.columns])


def exact_duplicates(df: DataFrame, keys: Sequence[str],
                     count_name: str = "occurrences") -> DataFrame:
    """Every row whose ``keys`` (raw, nulls equal) occur in two or more rows, with that
    number. Counts are aggregated first and joined back only for repeated keys, so a hot
    key is one row on the small side."""
    repeated = (df.groupBy(*keys).agg(F.count(F.lit(1)).alias(count_name))
                .where(F.col(count_name) > 1)
                .select(*[F.col(k).alias(f"_d_{k}") for k in keys], count_name))
    cond = [df[k].eqNullSafe(repeated[f"_d_{k}"]) for k in keys]
    return df.join(repeated, cond, "inner").drop(*[f"_d_{k}" for k in keys])


def assign_match_keys(df: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Add ``match_key`` (normalised ``fields`` joined by "|") and the cluster identity.

    Records whose key is empty in every field stay alone: their position fills
    ``_lone_file``/``_lone_row``. Needs the stored-position columns."""
    empty = empty_key(len(fields))
    key = match_key(*fields)
    lone = key == F.lit(empty)
    return df.withColumns({
        MATCH_KEY: key,
        LONE_FILE: F.when(lone, F.col(SOURCE_FILE)),
        LONE_ROW: F.when(lone, F.col(SOURCE_ROW)),
    })


def cluster_members(keyed: DataFrame, id_col: str) -> DataFrame:
    """Each record with ``cluster_id`` (smallest id in its cluster) and ``cluster_size``.

    Clusters are aggregated once, then joined back on the key; lone records need no join."""
    grouped = keyed.where(F.col(LONE_FILE).isNull())
    alone = keyed.where(F.col(LONE_FILE).isNotNull())
    stats = grouped.groupBy(MATCH_KEY).agg(
        F.min(id_col).alias("cluster_id"), F.count(F.lit(1)).alias("cluster_size"))
    return (grouped.join(stats, MATCH_KEY, "inner")
            .unionByName(alone.withColumns({"cluster_id": F.col(id_col),
                                            "cluster_size": F.lit(1).cast("bigint")})))


def pair_sides(rows: DataFrame, keys: Sequence[str], by: str) -> tuple[DataFrame, DataFrame]:
    """``rows`` twice, for joining them with themselves on ``keys`` and ``_cell``.

    A key that many rows share is cut into blocks by the value of ``by``, and every two of its
    blocks meet in a cell of their own, so its pairs are spread over all tasks. Each pair of rows
    still meets exactly once. The list of such keys is broadcast: it has at most one entry per
    ``PAIR_ROWS`` rows."""
    busy = stored(rows.groupBy(*keys).agg(F.ceil(F.count(F.lit(1)) / PAIR_ROWS).cast("int").alias("_blocks"))
                  .where(F.col("_blocks") > 1), "busy-keys")
    blocks = F.coalesce("_blocks", F.lit(1))
    dealt = rows.join(F.broadcast(busy), list(keys), "left").withColumns({
        "_own": F.pmod(F.xxhash64(by), blocks), "_other": F.explode(F.sequence(F.lit(0), blocks - 1))})
    left, right = F.col("_own") * blocks + F.col("_other"), F.col("_other") * blocks + F.col("_own")
    return tuple(dealt.withColumn("_cell", cell).select(*rows.columns, "_cell")
                 .repartition(_pair_partitions(rows), *keys, "_cell") for cell in (left, right))


def duplicate_id_pairs(keyed: DataFrame, id_col: str) -> DataFrame:
    """Distinct (left_id, right_id, match_key) with left_id < right_id for ids that share a
    non-empty match key. The output is by definition every id pair within a key."""
    ids = (keyed.where(F.col(LONE_FILE).isNull() & F.col(id_col).isNotNull())
           .select(MATCH_KEY, F.col(id_col).alias("_id")).distinct())
    left, right = pair_sides(ids, [MATCH_KEY], "_id")
    left = left.select(MATCH_KEY, F.col("_id").alias("left_id"), "_cell")
    right = right.select(F.col(MATCH_KEY).alias("_rk"), F.col("_id").alias("right_id"),
                         F.col("_cell").alias("_rc"))
    return (left.join(right, (F.col(MATCH_KEY) == F.col("_rk")) & (F.col("_cell") == F.col("_rc"))
                      & (F.col("left_id") < F.col("right_id")), "inner")
            .select("left_id", "right_id", MATCH_KEY))


# --- fuzzy matching -------------------------------------------------------------------

_PAD_START = "\u0001"
_PAD_END = "\u0002"


def _rational(threshold: float) -> tuple[int, int]:
    frac = Fraction(str(threshold)).limit_denominator(10 ** 6)
    return frac.numerator, frac.denominator


def _bigrams(name: Column) -> Column:
    """Padded bigrams of ``name`` in order (a name of n characters has n + 1)."""
    padded = F.concat(F.lit(_PAD_START), name, F.lit(_PAD_END))
    return F.transform(F.sequence(F.lit(1), F.length(padded) - 1),
                       lambda i: F.substring(padded, i, 2))


def _bits(grams: Column) -> Column:
    """A number with a bit set for each of ``grams``; several may share one."""
    return F.aggregate(grams, F.lit(0).cast("long"), lambda seen, g: seen.bitwiseOR(
        F.pow(F.lit(2.0), F.pmod(F.xxhash64(g), F.lit(62))).cast("long")))


def _pair_partitions(df: DataFrame) -> int:
    """Partitions for pair-expanding joins: a few per core of the cluster."""
    return max(8, 4 * df.sparkSession.sparkContext.defaultParallelism)


def _most_unmatched(total: Column | int, num: int, den: int) -> Column | int:
    """How many of the ``total`` characters of two names may stay unmatched at ``num / den``."""
    return (den - num) * total // den if isinstance(total, int) else F.floor(
        F.lit(den - num) * total / F.lit(den))


def _bigram_counts(codes: np.ndarray) -> np.ndarray:
    """How many padded bigrams of each name fall into each slot."""
    padded = np.pad(codes, ((0, 0), (1, 1))).astype(np.uint64)
    slots = (padded[:, :-1] * np.uint64(2654435761) + padded[:, 1:] * np.uint64(1255623)) >> np.uint64(9)
    rows = np.arange(len(codes))[:, None] * SLOTS
    return np.bincount((rows + (slots % np.uint64(SLOTS)).astype(np.int64)).ravel(),
                       minlength=len(codes) * SLOTS).reshape(-1, SLOTS).astype(np.float32)


def _close_names(num: int, den: int):
    """Compares the names of two blocks, those of a block having one length."""
    def compare(row: dict) -> Iterator[pa.RecordBatch]:
        sizes = row["a_len"], row["b_len"]
        total = sum(sizes)
        unmatched = _most_unmatched(total, num, den)
        unmatched -= (total - unmatched) % 2
        needed = (total - unmatched) // 2 + 1 - unmatched
        texts = row["a_text"], row["b_text"]
        codes = [np.frombuffer(text.encode("utf-32-le"), np.uint32).reshape(-1, size) + np.uint32(1)
                 for text, size in zip(texts, sizes)]
        names = pa.array([text[i:i + size] for text, size in zip(texts, sizes)
                          for i in range(0, len(text), size)], pa.string())
        numbers = np.array(row["a_numbers"]), np.array(row["b_numbers"])
        counts = [_bigram_counts(side) for side in codes]
        masks = character_masks(*codes) if sizes[0] <= 64 else None
        same = (row["a_len"], row["a_block"]) == (row["b_len"], row["b_block"])
        for start in range(0, len(codes[0]), 512):
            shared = counts[0][start:start + 512] @ counts[1].T
            a, b = np.divmod(np.flatnonzero(shared >= needed), len(codes[1]))
            a += start
            if same:
                a, b = a[a < b], b[a < b]
            if masks:
                close = 2 * den * common_lengths(*masks, a, b) >= num * total
                a, b = a[close], b[close]
            later = numbers[0][a] > numbers[1][b]
            b = b + len(codes[0])
            left, right = np.where(later, b, a), np.where(later, a, b)
            order = np.argsort(right, kind="stable")
            for at in range(0, len(order), 1 << 14):
                some = order[at:at + (1 << 14)]
                yield pa.RecordBatch.from_arrays([names.take(pa.array(left[some])),
                                                  names.take(pa.array(right[some]))], ["left", "right"])

    def compare_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                yield from compare(batch.slice(i, 1).to_pylist()[0])
    return compare_all


def fuzzy_candidates(names: DataFrame, threshold: float) -> DataFrame:
    """Pairs (left, right) of names that *may* reach ``threshold``, left earlier by ``ord``.

    Loses no match. With ``T = len(a) + len(b)`` and M matched characters, ``2M/T >= t`` implies
    (1) ``2 * min(len) >= t * T``, (2) at most ``u = floor((1 - t) * T)`` unmatched characters, (3)
    at least ``M + 1 - u`` shared padded bigrams, as each unmatched character parts two of them, and
    (4) a common subsequence of M characters.

    Names built from the same few syllables share most bigrams, so no bigram is rare enough to
    join on. Names of one length are therefore gathered in blocks, and each two blocks whose
    lengths fit meet once: a product of their bigram counts gives a bound for (3), and the few
    pairs within it are held to (4). The work grows with the square of the names, at a few
    nanoseconds a pair, and is dealt out over all tasks.

    ``names`` has columns ``name`` (distinct, non-null) and ``ord`` (comparable, distinct).
    """
    if threshold < 0.75 or threshold > 1:
        raise ValueError("thresholds must be in [0.75, 1]: below, most names are candidates")
    num, den = _rational(threshold)
    numbered = stored(names.where(F.length("name") > 0).orderBy("ord").select(
        "name", F.length("name").alias("len"), F.monotonically_increasing_id().alias("number")), "names")
    # Long names take longer to compare, so fewer of them make a block.
    weight = F.greatest(F.lit(1.0), F.pow(F.col("len") / 32, F.lit(2)))
    sizes = stored(numbered.groupBy("len").agg(F.count(F.lit(1)).alias("n")).select(
        "len", F.ceil(F.col("n") * weight / BLOCK_NAMES).cast("int").alias("blocks")), "name-lengths")
    blocks = stored(
        numbered.join(F.broadcast(sizes), "len")
        .groupBy("len", F.pmod(F.xxhash64("name"), "blocks").cast("int").alias("block"))
        .agg(F.collect_list(F.struct("number", "name")).alias("_m"))
        .select("len", "block", F.col("_m.number").alias("numbers"), F.array_join("_m.name", "").alias("text")),
        "name-blocks")
    a, b = (sizes.select(F.col("len").alias(f"{side}_len"), F.explode(F.sequence(
        F.lit(0), F.col("blocks") - 1)).alias(f"{side}_block")) for side in "ab")
    fits = F.lit(2 * den) * F.col("a_len") >= F.lit(num) * (F.col("a_len") + F.col("b_len"))
    cells = stored(a.join(b, (F.struct("a_len", "a_block") <= F.struct("b_len", "b_block")) & fits), "cells")
    parts = max(_pair_partitions(names), cells.count() // 64)
    left, right = (
        cells.join(blocks.select(*[F.col(c).alias(f"{side}_{c}") for c in blocks.columns]),
                   [f"{side}_len", f"{side}_block"]).repartition(parts, *cells.columns) for side in "ab")
    return left.join(right.hint("merge"), cells.columns).mapInArrow(
        _close_names(num, den), "left string, right string")


def fuzzy_matches(names: DataFrame, threshold: float = 0.85, digits: int = 3) -> DataFrame:
    """Name pairs with ``threshold <= similarity(left, right) < 1``: left_name is the name
    with the smaller ``ord``; score rounded to ``digits`` like Python's ``round``. Reports
    only; nothing is merged."""
    return _scored(fuzzy_candidates(names, threshold), threshold, digits)


def _scored(pairs: DataFrame, threshold: float, digits: int) -> DataFrame:
    """Those of ``pairs`` (left, right) that reach ``threshold``, with their score."""
    scored = (pairs.withColumn("_score", similarity("left", "right"))
              .where((F.col("_score") >= F.lit(threshold)) & (F.col("_score") < F.lit(1.0))))
    return scored.select(F.col("left").alias("left_name"), F.col("right").alias("right_name"),
                         round_like_python(F.col("_score"), digits).alias("score"))


def hashed_candidates(names: DataFrame, threshold: float, hash_tables: int = 40,
                      rows_per_band: int = 4, seed: int = 7) -> DataFrame:
    """Most of ``fuzzy_candidates``, found by MinHash locality-sensitive hashing of each name's set
    of padded bigrams (Spark ML).

    Names collide in a band only if all its ``rows_per_band`` min-hashes agree; any of the
    ``hash_tables`` bands colliding makes a candidate. Four hashes keep apart names that share
    only an ending, and 40 bands still find nearly every pair with two thirds of its bigrams in
    common."""
    from pyspark.ml.feature import HashingTF, MinHashLSH
    from pyspark.ml.functions import vector_to_array

    num, den = _rational(threshold)
    grams = names.where(F.length("name") > 0).select(
        "name", "ord", F.length("name").alias("len"), F.array_distinct(_bigrams(F.col("name"))).alias("grams"))
    vectors = HashingTF(inputCol="grams", outputCol="features", numFeatures=1 << 18,
                        binary=True).transform(grams.repartition(_pair_partitions(names)))
    model = MinHashLSH(inputCol="features", outputCol="hashes",
                       numHashTables=hash_tables * rows_per_band, seed=seed).fit(vectors)
    # The bigrams as bits of four numbers: an unmatched character changes three bits at most.
    bits = [_bits(F.filter("grams", lambda g: F.pmod(F.hash(g), F.lit(4)) == word)).alias(f"bits{word}")
            for word in range(4)]
    flat = F.transform("hashes", lambda v: vector_to_array(v)[0])
    hashed = stored(model.transform(vectors).select("name", "ord", "len", *bits, flat.alias("_f")), "name-hashes")
    signatures = stored(hashed.select(
        "name", "ord", "len", "bits0", "bits1", "bits2", "bits3", F.explode(F.transform(
            F.sequence(F.lit(0), F.lit(hash_tables - 1)), lambda b: F.xxhash64(
                b, F.slice("_f", b * rows_per_band + 1, rows_per_band)))).alias("_band")), "signatures")
    a, b = pair_sides(signatures, ["_band"], "name")
    a, b = (side.select(*[F.col(c).alias(f"{which}_{c}") for c in side.columns])
            for side, which in ((a, "a"), (b, "b")))
    total = F.col("a_len") + F.col("b_len")
    changed = sum(F.bit_count(F.col(f"a_bits{k}").bitwiseXOR(F.col(f"b_bits{k}"))) for k in range(4))
    pairs = (a.join(b.hint("merge"), (F.col("a__band") == F.col("b__band")) & (F.col("a__cell") == F.col("b__cell"))
                    & (F.col("a_ord") < F.col("b_ord"))
                    & (F.lit(2 * den) * F.least("a_len", "b_len") >= F.lit(num) * total)
                    & (changed <= 3 * _most_unmatched(total, num, den)))
             .select(F.col("a_name").alias("left"), F.col("b_name").alias("right")).distinct())
    return pairs.withColumn("_common", common_length.asNondeterministic()("left", "right")).where(
        F.lit(2 * den) * F.col("_common") >= F.lit(num) * (F.length("left") + F.length("right"))).select(
            "left", "right")


def fuzzy_matches_lsh(names: DataFrame, threshold: float = 0.85, digits: int = 3, **hashing: int) -> DataFrame:
    """Approximate ``fuzzy_matches``: candidates come from ``hashed_candidates``, which takes
    ``hashing``, and every one is verified with the exact score. A pair can be missed if its bigram
    sets hash apart, but a reported pair is always a true match with its exact score."""
    return _scored(hashed_candidates(names, threshold, **hashing), threshold, digits)
