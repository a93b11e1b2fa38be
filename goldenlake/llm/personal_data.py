"""Personal data by fixed patterns and by bootstrapped contexts.

Fixed patterns find e-mail and IP addresses, card and phone numbers. These are the seeds. The
two words before a seed, with the signs after each, are a lexical pattern, and patterns and the identifiers that they
introduce form a graph. Spark scores it in turns: a pattern is as sure of a kind as the
identifiers it introduces, out of all places where its words occur; an identifier is as sure as
its patterns together. Identifiers that no fixed pattern accepts, such as a phone number without
a country code, are found when sure patterns introduce them. Those found make further patterns
sure in the next turn, until a turn changes nothing.
"""

from __future__ import annotations

import re
import unicodedata
from bisect import bisect_left
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from goldenlake.llm.arrays import bounded, mixed, text_hashes
from goldenlake.session import stored
from goldenlake.sources.tables import read_table

KINDS = ("email", "ip", "card", "phone")
SURE = 0.8
SEEDS = 5
# Scores of identifiers are whole numbers of this part of 1. They never fall from turn to turn, so
# their sum tells when the turns are over.
STEP = 1000
# Contexts are looked up in a bit map of this size before they are shuffled. It lets some others
# through, more with many patterns, which the join on patterns then drops.
FILTER_BITS = 1 << 25
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
_LOCAL_SIGNS = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_IP = re.compile(r"(?<![0-9])[0-9]++(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
_CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
# Numbers of six digits and more with the usual separators, which may be identifiers although
# no fixed pattern fits.
_NUMBER = re.compile(r"(?<![\w.+-])\(?[0-9](?:[\x20().-]{0,2}[0-9]){5,18}(?!\w)")
_WORD = re.compile(r"""[^\s@<>()\[\]:;,"']+""")
# Contexts are made of words, numbers and single signs, each with the white space before it, and
# of the end of the text.
_SIGNS = [c for c in map(chr, range(1 << 16)) if unicodedata.category(c)[0] in "PS"]
_UNIT = re.compile(rf"\s*(?:[^\s0-9{re.escape(''.join(_SIGNS))}]+|[0-9]+|\S|\Z)")
_FACTOR = 0x9E3779B97F4A7C15


def _luhn(digits: str) -> bool:
    doubled = (int(d) * 2 for d in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(d - 9 * (d > 9) for d in doubled)) % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """The signs before an at sign and the domain behind it. Going from one at sign to the next
    keeps long words without any from being tried at each of their characters."""
    end, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > end and text[start - 1] in _LOCAL_SIGNS:
            start -= 1
        found = _DOMAIN.match(text, at) if start < at else None
        if found:
            yield start, found.end()
            end = found.end()
        at = text.find("@", max(end, at + 1))


def fixed_spans(text: str) -> list[tuple[int, int, int]]:
    """(kind, start, end) of all matches of the fixed patterns, by kind and start."""
    found = [(0, *span) for span in _emails(text)]
    for m in _IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part) <= 255 for part in m[0].split(".")):
            found.append((1, *m.span()))
    for m in _CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 13 <= len(digits) <= 19 and _luhn(digits):
            found.append((2, *m.span()))
    for m in _PHONE.finditer(text) if "+" in text else ():
        if 9 <= sum(c.isdigit() for c in m[0]) <= 15:
            found.append((3, *m.span()))
    return found


def _likely_spans(text: str) -> Iterator[tuple[int, int]]:
    """What may be an identifier: long numbers, and words with an at sign inside."""
    yield from (m.span() for m in _NUMBER.finditer(text))
    end, at = 0, text.find("@")
    while at >= 0:
        start, found = at, _WORD.match(text, at + 1)
        while start > end and _WORD.match(text[start - 1]):
            start -= 1
        end = found.end() if found else at + 1
        if found and start < at:
            yield start, end
        at = text.find("@", end)


_SPAN = pa.struct([("kind", pa.int32()), ("start", pa.int32()), ("stop", pa.int32())])
_MENTION = pa.struct([("kind", pa.int32()), ("start", pa.int32()), ("stop", pa.int32()),
                      ("entity", pa.int64()), ("pattern", pa.int64())])


def _overlaps(taken: list[tuple[int, int]], start: int, stop: int) -> bool:
    """Whether a span meets one of ``taken``, which are sorted."""
    near = bisect_left(taken, (stop, 0))
    return any(b > start for _, b in taken[max(0, near - len(KINDS)):near])


def _contexts(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(patterns, places, ends, starts) of the units of all texts, one after another.

    ``patterns`` has a hash of what stands before each unit: two words or numbers and the signs
    after each, or less where the text begins. ``places`` are the units that an identifier may
    begin with; signs attached to what precedes them belong to the context instead, other than
    those that open a number. ``ends`` says after how many characters of all texts each unit
    ends, ``starts`` where each text's units begin (one entry more than texts)."""
    found = [_UNIT.findall(text.rstrip()) for text in texts]
    sizes = np.array([len(units) for units in found], np.int64)
    starts = np.concatenate(([0], np.cumsum(sizes)))
    first = np.repeat(starts[:-1], sizes)
    coded = pa.array(list(chain.from_iterable(found)), pa.string()).dictionary_encode()
    codes, spelt = coded.indices.to_numpy(), coded.dictionary
    bare = pc.utf8_lower(pc.utf8_ltrim_whitespace(spelt))
    sign = pc.is_in(bare, value_set=pa.array(_SIGNS)).to_numpy(zero_copy_only=False)
    opening = pc.is_in(spelt, value_set=pa.array([c for c in _SIGNS if c not in "+("]))
    place = ~opening.to_numpy(zero_copy_only=False)[codes] & (np.arange(len(codes)) > first)
    # A polynomial of the units' hashes; dividing by a power makes it the same at every place.
    powers, inverse = (np.cumprod(np.full(len(codes) + 1, x, np.uint64))
                       for x in (_FACTOR, pow(_FACTOR, -1, 1 << 64)))
    sums = np.concatenate((np.zeros(1, np.uint64),
                           np.cumsum(text_hashes(bare)[codes] * powers[:-1], dtype=np.uint64)))
    word = ~sign[codes]
    # Behind two zeros, so that the entry at the number of words so far is the last but one.
    words = np.concatenate(([0, 0], np.flatnonzero(word)))
    begin = np.maximum(first, words[np.cumsum(word) - word])
    patterns = mixed((sums[:-1] - sums[begin]) * inverse[begin]).view(np.int64)
    ends = np.cumsum(pc.utf8_length(spelt).to_numpy().astype(np.int64)[codes])
    return patterns, np.flatnonzero(place), ends, starts


def _patterns_before(texts: list[str], rows: np.ndarray, at: np.ndarray) -> tuple[
        np.ndarray, np.ndarray]:
    """The pattern before character ``at`` of text ``rows``, and whether there is any. An
    identifier that begins inside a unit has the pattern before that unit, so every pattern is
    one of those that ``_pattern_counts`` counts."""
    patterns, places, ends, starts = _contexts(texts)
    if not len(places):
        return np.zeros(len(rows), np.int64), np.zeros(len(rows), bool)
    before = np.concatenate(([0], ends))[starts[rows]]
    unit = np.searchsorted(ends, before + at, side="right")
    place = places[np.maximum(np.searchsorted(places, unit, side="right") - 1, 0)]
    return patterns[place], (place >= starts[rows]) & (place <= unit)


def _mentions(batches):
    """Per text, its fixed spans, and every seed and likely identifier that has a context."""
    for batch in bounded(batches, "text"):
        spans, rows, texts = [], [], batch.column("text").to_pylist()
        for i, text in enumerate(texts):
            fixed = fixed_spans(text)
            spans.append([dict(zip(("kind", "start", "stop"), s)) for s in fixed])
            taken = sorted((start, stop) for _, start, stop in fixed)
            likely = [(-1, start, stop) for start, stop in _likely_spans(text)
                      if not _overlaps(taken, start, stop)]
            rows += [(i, kind, start, stop, text[start:stop]) for kind, start, stop in fixed + likely]
            if not fixed and not likely:
                texts[i] = ""
        row, kind, start, stop, entity = (list(c) for c in zip(*rows)) if rows else [[]] * 5
        row = np.array(row, np.int64)
        pattern, found = _patterns_before(texts, row, np.array(start, np.int64))
        values = [pa.array(c, t).filter(pa.array(found)) for c, t in (
            (kind, pa.int32()), (start, pa.int32()), (stop, pa.int32()),
            (text_hashes(pa.array(entity, pa.string())).view(np.int64), pa.int64()),
            (pattern, pa.int64()))]
        counts = np.bincount(row[found], minlength=len(texts))
        mentions = pa.ListArray.from_arrays(
            np.concatenate(([0], np.cumsum(counts))).astype(np.int32),
            pa.StructArray.from_arrays(values, fields=list(_MENTION)))
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(spans, pa.list_(_SPAN)), mentions],
            ["doc_id", "fixed", "mentions"])


def _pattern_counts(bits: np.ndarray):
    """How often each pattern occurs, whatever follows, of those whose bit is set."""
    def count(batches):
        for batch in bounded(batches, "text"):
            patterns, places, _, _ = _contexts(batch.column("text").to_pylist())
            patterns = patterns[places]
            bit = patterns & (FILTER_BITS - 1)
            wanted = bits[bit >> 3] >> (bit & 7).astype(np.uint8) & 1
            distinct, total = np.unique(patterns[wanted == 1], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(distinct), pa.array(total)],
                                             ["pattern", "total"])
    return count


def _pattern_totals(docs: DataFrame, patterns: DataFrame) -> DataFrame:
    """(pattern, total) for the distinct ``patterns``."""
    bit = F.col("pattern").bitwiseAND(F.lit(FILTER_BITS - 1))
    parts = patterns.groupBy(F.shiftright(bit, 6).alias("part")).agg(
        F.bit_or(F.expr("shiftleft(1L, cast(pattern & 63 as int))")).alias("bits")).toArrow()
    bits = np.zeros(FILTER_BITS // 64, "<i8")
    bits[parts["part"].to_numpy()] = parts["bits"].to_numpy()
    counts = docs.select("text").mapInArrow(_pattern_counts(bits.view(np.uint8)),
                                            "pattern long, total long")
    return counts.groupBy("pattern").agg(F.sum("total").alias("total")).join(patterns, "pattern")


def _trust(members: DataFrame) -> DataFrame:
    """(pattern, kind, trust) of patterns that introduce enough identifiers of some kind.
    ``members``: pattern, kind, how many identifiers, their weight, and the pattern's total."""
    most = F.max("members").over(Window.partitionBy("pattern"))
    return (members.groupBy("pattern", "kind").agg(
        F.sum("members").alias("members"),
        F.least(F.lit(1 - 1e-9), F.sum("weight") / F.max("total")).alias("trust"))
        .withColumn("most", most).where(F.col("most") >= SEEDS).select("pattern", "kind", "trust"))


def _sure_entities(docs: DataFrame, mentions: DataFrame) -> DataFrame:
    """(entity, kind) of identifiers that only their patterns give away."""
    edges = stored(mentions.groupBy("pattern", "entity", "kind").agg(
        F.count(F.lit(1)).alias("n")), "pattern-graph")
    # Only these can ever have enough identifiers, whichever of them turn out to be sure.
    patterns = stored(edges.groupBy("pattern").agg(F.count(F.lit(1)).alias("members"))
                      .where(F.col("members") >= SEEDS).select("pattern"), "patterns")
    if patterns.isEmpty():
        return edges.where(F.lit(False)).select("entity", "kind")
    totals = stored(_pattern_totals(docs, patterns), "pattern-totals")
    unknown = stored(edges.where(F.col("kind") < 0).drop("kind").join(totals, "pattern"),
                     "pattern-edges")

    def members(graph: DataFrame, weight: Column) -> DataFrame:
        return graph.groupBy("pattern", "kind").agg(
            F.count(F.lit(1)).alias("members"), F.sum(weight).alias("weight"),
            F.max("total").alias("total"))

    seeds = stored(members(edges.where(F.col("kind") >= 0).join(totals, "pattern"), F.col("n")),
                   "seed-patterns")
    known, reached, last = seeds, 0, -1
    while reached > last:
        score = 1 - F.exp(F.sum(F.log(1 - F.col("trust"))))
        sure = stored(unknown.join(_trust(known), "pattern").groupBy("entity", "kind").agg(
            F.floor(score * STEP + 1e-6).alias("score")).where(F.col("score") >= SURE * STEP),
            "entity-scores")
        last, reached = reached, sure.agg(F.coalesce(F.sum("score"), F.lit(0))).first()[0]
        known = seeds.unionByName(members(unknown.join(sure, "entity"),
                                          F.col("n") * F.col("score") / STEP))
    return sure.groupBy("entity").agg(
        F.max_by("kind", F.struct("score", -F.col("kind"))).alias("kind"))


def personal_spans(docs: DataFrame) -> DataFrame:
    """doc_id, ``fixed`` and ``spans`` for every row of ``docs`` (doc_id, text): arrays of (kind,
    start, stop) by kind (its number in ``KINDS``) and start, in code points, ``stop`` exclusive.
    ``spans`` are the fixed ones and those found by context.

    Null texts are empty. Rows that share an id each keep their own fixed spans, and what
    context adds to any of them."""
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"),
                       F.coalesce("text", F.lit("")).alias("text"))
    mention = "array<struct<kind:int,start:int,stop:int,entity:long,pattern:long>>"
    found = stored(docs.mapInArrow(_mentions, "doc_id long, fixed array<struct<kind:int,"
                                   f"start:int,stop:int>>, mentions {mention}"), "mentions")
    mentions = found.select("doc_id", F.explode("mentions").alias("m")).select("doc_id", "m.*")
    sure = _sure_entities(docs, mentions)
    added = (mentions.where(F.col("kind") < 0).drop("kind").join(sure, "entity")
             .groupBy("doc_id").agg(F.collect_set(F.struct("kind", "start", "stop")).alias("added")))
    spans = F.when(F.col("added").isNull(), F.col("fixed")).otherwise(
        F.array_sort(F.concat("fixed", "added")))
    return found.select("doc_id", "fixed").join(added, "doc_id", "left").select(
        "doc_id", "fixed", spans.alias("spans"))


def written_spans(spans: str) -> Column:
    """Spans as ``kind:start:stop``, joined by commas."""
    names = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", names[s.kind], s.start.cast("string"), s.stop.cast("string"))), ",")


def document_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in all ``documents``: doc_id, the number of fixed matches of each kind, a
    checksum of these, and all spans."""
    found = personal_spans(read_table(spark, tables_dir, "documents"))

    def count(kind: int) -> Column:
        return F.size(F.filter("fixed", lambda s: s.kind == kind)).cast("long")

    counts = [count(kind).alias(f"n_{name}") for kind, name in enumerate(KINDS)]
    return found.select("doc_id", *counts, F.sha2(written_spans("fixed"), 256).alias("base_sha256"),
                        written_spans("spans").alias("spans"))


def _masked(text: pd.Series, spans: pd.Series) -> pd.Series:
    """Each text with its spans, which may overlap, replaced by their kinds."""
    def one(text, spans):
        if spans is None:
            return text
        parts, upto = [], 0
        for start, stop, kind in sorted((s["start"], s["stop"], s["kind"]) for s in spans):
            if start >= upto:
                parts += [text[upto:start], f"[{KINDS[kind]}]"]
            upto = max(upto, stop)
        return "".join(parts) + text[upto:]
    return pd.Series([one(t, s) for t, s in zip(text, spans)], dtype=object)


def mask_personal_data(docs: DataFrame) -> DataFrame:
    """``docs`` (doc_id, text and any other columns) with every personal span of ``text``
    replaced by its kind, as ``[email]``; of overlapping spans the first counts. Rows without
    such spans, and null texts, stay as they are."""
    found = stored(personal_spans(docs.select("doc_id", "text")).where(F.size("spans") > 0)
                   .select(F.col("doc_id").alias("found_id"), "spans"), "personal-spans").hint("merge")
    row = F.struct(*docs.columns).alias("row")
    both = docs.select(row, "doc_id").join(found, F.col("doc_id") == F.col("found_id"), "left")
    text = F.pandas_udf(_masked, "string")("row.text", "spans")
    return both.select(*[text.alias(c) if c == "text" else F.col("row").getField(c).alias(c)
                         for c in docs.columns])
