"""Streaming deduplication of glucose uploads and per-patient statistics.

Deduplication is a streaming aggregation keyed by (patientid, timeof) that keeps the best
upload seen so far (earliest upload, then larger value, then smaller transmitter id), so the
result does not depend on arrival order or micro-batch boundaries. Each micro-batch appends the
readings that it saw first as a folder of its own, and reads nothing back; a batch that is replayed
after a restart replaces its folder. Only uploads that overtook earlier ones append a reading
again, and readers keep the better of both.

Statistics per patient need the patients' other readings too. The folders are split by patient, so
only the files of patients that a batch touched are read again.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from goldenlake.operators.analytics import value_stats
from goldenlake.plans.glucose import first_uploaded_readings
from goldenlake.session import new_run_dir
from goldenlake.sources import merge
from goldenlake.sources.tables import read_if_exists
from goldenlake.streaming.trips import stream_of

VALUE = "glucosevaluemgdl"
BUCKETS = 16
KEYS = ["patientid", "timeof"]
COLUMNS = ["patientid", "timeof", VALUE, "transmitter_id", "uploaded_at"]


def upload_order():
    """Smaller is better: earliest upload, then larger value (null last), then transmitter."""
    return F.struct(F.col("uploaded_at"), F.col(VALUE).isNull(), -F.col(VALUE),
                    F.col("transmitter_id"))


def best_uploads(stream: DataFrame) -> DataFrame:
    """The best upload per (patientid, timeof) among the rows that arrived so far. No reading is
    too late, so the state keeps every key, on the executors' disks."""
    rows = stream.where(F.col("timeof").isNotNull())
    others = [c for c in COLUMNS if c not in KEYS]
    best = rows.groupBy(*KEYS).agg(
        F.min_by(F.struct(*[F.col(c) for c in others]), upload_order()).alias("_b"))
    return best.select(*KEYS, *[F.col(f"_b.{c}").alias(c) for c in others])


def append_first_seen(stream: DataFrame, path: str, checkpoint: str,
                      then: Callable[[DataFrame, int], None] | None = None) -> None:
    """Append every reading of ``stream`` that is new, or was uploaded before the one known so far,
    to the table at ``path``. ``then`` is called with the rows and the number of each batch."""
    def append(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select(*COLUMNS, merge.bucket_of(["patientid"], BUCKETS).alias(merge.BUCKET))
        rows.write.mode("overwrite").partitionBy(merge.BUCKET).parquet(f"{path}/batch={batch_id}")
        if then:
            then(batch.sparkSession.read.schema(rows.schema).parquet(f"{path}/batch={batch_id}"), batch_id)

    query = (best_uploads(stream).writeStream.outputMode("update")
             .option("checkpointLocation", checkpoint).foreachBatch(append)
             .trigger(availableNow=True).start())
    query.awaitTermination()


def maintain_stats(stream: DataFrame, readings_path: str, stats_path: str, checkpoint: str) -> None:
    """Append the readings of ``stream`` and merge the statistics of their patients into a table."""
    def recompute(batch: DataFrame, batch_id: int) -> None:
        touched = batch.select("patientid").distinct()
        buckets = [row[merge.BUCKET] for row in batch.select(merge.BUCKET).distinct().collect()]
        seen = batch.sparkSession.read.schema(batch.schema).parquet(readings_path).where(
            F.col(merge.BUCKET).isin(buckets)).join(touched, "patientid", "left_semi")
        stats = first_uploaded_readings(seen).groupBy("patientid").agg(
            F.count(VALUE).alias("readings"), *value_stats(VALUE), F.lit(batch_id).alias("_batch"))
        merge.merge_into(stats, stats_path, ["patientid"], F.col("_batch"), buckets=BUCKETS)

    append_first_seen(stream, readings_path, checkpoint, recompute)


def cgm_stream_dedup(spark: SparkSession, tables_dir: str, root: str | None = None,
                     source: tuple[str, str] | None = None) -> DataFrame:
    """Deduplicate glucose readings as uploads stream in; first upload wins."""
    root = root or new_run_dir(spark, "cgm-stream-dedup")
    stream = stream_of(spark, tables_dir, "cgm_readings", source)
    append_first_seen(stream, f"{root}/cgm_readings", f"{root}/_checkpoints/first-seen")
    seen = read_if_exists(spark, f"{root}/cgm_readings", stream.select(*COLUMNS).schema)
    return first_uploaded_readings(
        spark.createDataFrame([], stream.select(*COLUMNS).schema) if seen is None else seen)


def cgm_stream_patient_stats(spark: SparkSession, tables_dir: str, root: str | None = None,
                             source: tuple[str, str] | None = None) -> DataFrame:
    """Per-patient statistics over deduplicated readings, maintained as uploads stream in."""
    root = root or new_run_dir(spark, "cgm-stream-stats")
    stream = stream_of(spark, tables_dir, "cgm_readings", source)
    maintain_stats(stream, f"{root}/cgm_readings", f"{root}/patient_stats",
                   f"{root}/_checkpoints/first-seen")
    return merge.read_table(spark, f"{root}/patient_stats",
                            ["patientid", "readings", "avg_glucose", "min_glucose",
                             "max_glucose"])
