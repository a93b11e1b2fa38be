"""The corpus pipeline: from raw documents to packed training sequences.

Each stage takes ``(spark, docs, tables_dir)`` and returns a table, which is written and read
again as the next stage's documents. All stages but the last keep the columns of the documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from goldenlake.llm import line_runs, near_duplicates, packing, personal_data, quality
from goldenlake.session import stored
from goldenlake.sources.tables import read_table


def keep_good_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts. It learns from the table ``labels``."""
    labels = read_table(spark, tables_dir, "labels").where(~quality.held_out())
    scores = quality.quality_scores(docs, quality.fit_quality(docs, labels))
    rejected = scores.where(F.col("score") < quality.KEEP).select("doc_id")
    return docs.join(stored(rejected, "rejected").hint("merge"), "doc_id", "left_anti").select(*docs.columns)


def remove_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without later copies of repeated passages. One that held nothing else goes."""
    report = "_".join(["removed", *docs.columns])  # the name of no column
    cleaned = line_runs.remove_repeated_lines(docs, report=report)
    emptied = F.col(report).isNotNull() & (F.trim("text") == "")
    return cleaned.where(~emptied).select(*docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near-duplicates."""
    classes = near_duplicates.near_duplicate_classes(docs)
    copies = stored(classes.where(F.col("doc_id") != F.col("class_id")).select("doc_id"), "dropped")
    return docs.join(copies.hint("merge"), "doc_id", "left_anti").select(*docs.columns)


def mask_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, with personal data in their texts replaced by its kind."""
    return personal_data.mask_personal_data(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents' pieces with their places in training sequences."""
    return packing.pack_documents(docs)


STAGES = [
    ("quality", keep_good_documents),
    ("line-dedup", remove_repeated_passages),
    ("near-dedup", keep_one_of_each_group),
    ("personal-data", mask_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to ``documents``."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, tables_dir), name)
    return STAGES[-1][1](spark, docs, tables_dir)
