"""Removing repeated runs of lines by a suffix array over line ids, with built-in functions only.

Each document is its sequence of non-blank lines, and each line its id: a hash of the text
without case and surplus white space. Prefix doubling names the runs of 1, 2, 4, 8, ... lines
that begin at every line: a run of twice the length is the pair of two names. Names are hashes,
so no round needs a global sort, and all rounds share one shuffle by document. Copies must agree
in a second, independent hash of their lines too, as text is deleted on the strength of names. Two suffixes of
the array share a prefix of n lines exactly when the names of its first and last power-of-two
parts agree.

What matters are the intervals of suffixes whose longest common prefix holds at least
``min_words`` words. Grouping suffixes by the name of the shortest such prefix finds them
without ordering all suffixes in one place. The first suffix of an interval is the original;
the others begin a later copy. The same is done for runs that end at a line, and overlapping
copies are joined, which gives the maximal repeated runs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from goldenlake.session import stored
from goldenlake.sources.tables import read_table

MIN_WORDS = 50


def _lines(docs: DataFrame) -> DataFrame:
    """(doc, version, line, id, mark, words) of all non-blank lines; a row that is repeated in the
    table counts once. ``mark`` is a second hash of 40 bits, so sums of it fit."""
    lines = docs.select("doc", F.xxhash64("text").alias("version"),
                        F.posexplode(F.split("text", "\n")).alias("line", "content"))
    words = F.regexp_replace(F.trim(F.lower("content")), r"\s+", " ")
    return (lines.select("doc", "version", "line", words.alias("content"))
            .where(F.col("content") != "")
            .select("doc", "version", "line", F.xxhash64("content").alias("id"),
                    F.shiftrightunsigned(F.xxhash64(F.lit("mark"), "content"), 24).alias("mark"),
                    (F.length("content") - F.length(F.translate("content", " ", "")) + 1)
                    .cast("long").alias("words"))
            .groupBy("doc", "version", "line")
            .agg(*[F.min(name).alias(name) for name in ("id", "mark", "words")]))


def _run_name(levels: int, first: str, last: str) -> Column:
    """The name of a run from its length and the names of the longest power-of-two runs at its
    start and at its end."""
    level = F.floor(F.log2("run_lines")).cast("int")
    return F.xxhash64("run_lines", "run_words", F.col(first)[level], F.col(last)[level])


def repeated_runs(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Later copies of runs of at least ``min_words`` words: (doc, version, first_line,
    last_line), maximal and not overlapping; line numbers count from 0 with blank lines.

    ``docs`` has ``doc`` (comparable) and ``text``. The original is the copy in the smallest
    document, then the highest up. Every line has a word, so no run that matters is longer
    than ``min_words`` lines, which bounds the rounds of doubling."""
    levels = max(1, min_words).bit_length()
    by_doc = Window.partitionBy("doc", "version").orderBy("line")
    runs = _lines(docs).withColumn("upto", F.sum("words").over(by_doc)).withColumns(
        {"before": F.col("upto") - F.col("words"), "marks": F.sum("mark").over(by_doc), "from_0": F.col("id"), "to_0": F.col("id")})
    for level in range(1, levels):
        half = 1 << (level - 1)
        runs = runs.withColumns({
            f"from_{level}": F.xxhash64(f"from_{level - 1}", F.lead(
                f"from_{level - 1}", half).over(by_doc)),
            f"to_{level}": F.xxhash64(F.lag(f"to_{level - 1}", half).over(by_doc),
                                      f"to_{level - 1}")})
    runs = runs.select(
        "doc", "version", "line", "before", "upto", "mark", "marks",
        F.array(*[f"from_{k}" for k in range(levels)]).alias("names_from"),
        F.array(*[f"to_{k}" for k in range(levels)]).alias("names_to"))
    parts = Window.partitionBy("doc", "version")
    ahead = parts.orderBy("before").rangeBetween(Window.currentRow, min_words - 1)
    back = parts.orderBy("upto").rangeBetween(1 - min_words, Window.currentRow)
    row = F.struct("line", "before", "upto", "mark", "marks", "names_from", "names_to")
    starting = runs.select(
        "doc", "version", row.alias("first"), F.last(row).over(ahead).alias("last"),
        F.count("line").over(ahead).alias("run_lines"))
    ending = runs.select(
        "doc", "version", F.first(row).over(back).alias("first"), row.alias("last"),
        F.count("line").over(back).alias("run_lines"))
    named = stored(
        starting.unionByName(ending)
        .withColumn("run_words", F.col("last.upto") - F.col("first.before"))
        .where(F.col("run_words") >= min_words)
        .select(_run_name(levels, "first.names_from", "last.names_to").alias("name"),
                (F.col("last.marks") - F.col("first.marks") + F.col("first.mark")).alias("marks"),
                F.struct("doc", "version", F.col("first.line").alias("first_line"),
                         F.col("last.line").alias("last_line")).alias("place")), "line-runs")
    originals = (named.groupBy("name", "marks").agg(F.min("place").alias("original"),
                                           F.max("place").alias("latest"))
                 .where(F.col("original") < F.col("latest")).select("name", "marks", "original"))
    copies = (named.join(originals, ["name", "marks"]).where(F.col("place") > F.col("original"))
              .select("place.*").distinct())
    return _joined(copies)


def _joined(runs: DataFrame) -> DataFrame:
    """Overlapping and touching runs of a document as one."""
    by_doc = Window.partitionBy("doc", "version").orderBy("first_line", "last_line")
    reached = F.max("last_line").over(by_doc.rowsBetween(Window.unboundedPreceding, -1))
    begins = F.coalesce(F.col("first_line") > reached + 1, F.lit(True)).cast("int")
    return (runs.withColumn("begins", begins).withColumn("run", F.sum("begins").over(by_doc))
            .groupBy("doc", "version", "run")
            .agg(F.min("first_line").alias("first_line"), F.max("last_line").alias("last_line"))
            .drop("run"))


def remove_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          min_words: int = MIN_WORDS, report: str = "removed") -> DataFrame:
    """``docs`` without later copies of repeated line runs in ``text_col``, and with a column
    ``report``, the runs taken out (first_line, last_line; null if none).

    Other columns stay as they are, whatever their names; an existing column ``report`` is
    replaced. Documents with a null id or text, and an empty table, come back unchanged; a
    document that only repeats others keeps an empty text."""
    names = [c for c in docs.columns if c != report]
    docs = docs.select(F.struct(*names).alias("row"), F.col(id_col).alias("doc"),
                       F.col(text_col).alias("text"))
    runs = repeated_runs(docs.where(F.col("doc").isNotNull()).select("doc", "text"), min_words)
    removed = stored(runs.groupBy("doc", "version").agg(
        F.sort_array(F.collect_list(F.struct("first_line", "last_line"))).alias("removed")),
        "removed-runs").hint("merge")  # as many as documents: never broadcast
    out = docs.withColumn("version", F.xxhash64("text")).join(removed, ["doc", "version"], "left")
    kept = F.array_join(F.filter(
        F.split("text", "\n"),
        lambda _, i: ~F.exists("removed", lambda r: i.between(r.first_line, r.last_line))), "\n")
    text = F.when(F.col("removed").isNull(), F.col("text")).otherwise(kept)
    return out.select(*[text.alias(c) if c == text_col else F.col("row").getField(c).alias(c)
                        for c in names], F.col("removed").alias(report))


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All ``documents`` without later copies of repeated runs of 50 words and more: doc_id,
    text, and the removed runs by their line numbers."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return remove_repeated_lines(docs)
