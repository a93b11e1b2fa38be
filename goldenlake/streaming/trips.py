"""Streaming trip jobs: landing arriving files into bronze, and running counts.

* Landing uses the Parquet file sink, which commits each micro-batch's files to its own
  log: readers of the sink folder see exactly the committed batches, and a restart replays
  an uncommitted batch into new files that replace the uncommitted ones.
* Running counts are streaming aggregations whose state is checkpointed; each micro-batch
  rewrites the small result table (one row per day or per rule) as a whole, so replaying a
  batch after a restart writes the same table again instead of counting twice. Late rows
  simply update their day: no watermark drops anything.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from goldenlake.plans.trips import RULE_FLAGS, TRIP_COLUMNS, flag_trips
from goldenlake.session import new_run_dir
from goldenlake.sources.tables import read_table, table_path


def file_stream(spark: SparkSession, folder: str, pattern: str = "*.parquet",
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Rows of Parquet files arriving in ``folder`` whose names match ``pattern``. The schema is
    taken from the files present at start. ``max_files_per_trigger`` bounds a micro-batch."""
    schema = spark.read.option("pathGlobFilter", pattern).parquet(folder).schema
    reader = spark.readStream.schema(schema).option("pathGlobFilter", pattern)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def stream_of(spark: SparkSession, tables_dir: str, name: str,
              source: tuple[str, str] | None) -> DataFrame:
    """The stream of table ``name``: the files of its folder, or the single file that it is, or
    the (folder, pattern) given as ``source``."""
    if source:
        return file_stream(spark, *source)
    path = spark._jvm.org.apache.hadoop.fs.Path(table_path(tables_dir, name))
    files = path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf())
    if files.getFileStatus(path).isDirectory():
        return file_stream(spark, table_path(tables_dir, name))
    return file_stream(spark, tables_dir, f"{name}.parquet")


def land_stream(stream: DataFrame, sink_path: str, checkpoint: str) -> None:
    """Append every arriving row to a Parquet table, exactly once; runs until the input
    available now is consumed."""
    query = (stream.writeStream.format("parquet").option("checkpointLocation", checkpoint)
             .outputMode("append").trigger(availableNow=True).start(sink_path))
    query.awaitTermination()


def _overwrite_each_batch(path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(path)
    return write


def run_complete_aggregate(result: DataFrame, path: str, checkpoint: str) -> None:
    """Run a streaming aggregation, rewriting its (small) result table every batch."""
    query = (result.writeStream.outputMode("complete")
             .option("checkpointLocation", checkpoint)
             .foreachBatch(_overwrite_each_batch(path))
             .trigger(availableNow=True).start())
    query.awaitTermination()


def daily_counts(stream: DataFrame) -> DataFrame:
    return (stream.where(F.col("tpep_pickup_datetime").isNotNull())
            .groupBy(F.to_date("tpep_pickup_datetime").alias("pickup_date"))
            .agg(F.count(F.lit(1)).alias("trips"), F.sum("fare_amount").alias("fare_total")))


def rule_counts(stream: DataFrame, vendor_codes: DataFrame, zone_ids: DataFrame) -> DataFrame:
    """Running checked / failed counts per quality rule over a trip stream, the lookups
    joined as static tables."""
    flagged = flag_trips(stream, vendor_codes, zone_ids, zone_ids, "LocationID")
    return flagged.agg(F.count(F.lit(1)).alias("checked"),
                       *[F.count_if(~F.col(f)).alias(f"_f_{name}")
                         for name, f in RULE_FLAGS.items()])


def rule_rows(counts: DataFrame) -> DataFrame:
    return counts.select(F.explode(F.array(*[
        F.struct(F.lit(name).alias("rule"), F.col("checked"), F.col(f"_f_{name}")
                 .alias("failed")) for name in RULE_FLAGS])).alias("_r")).select("_r.*")


def trips_stream_bronze(spark: SparkSession, tables_dir: str, root: str | None = None,
                        source: tuple[str, str] | None = None) -> DataFrame:
    """Land arriving trip files into a bronze table, exactly once across restarts."""
    root = root or new_run_dir(spark, "trips-stream-bronze")
    land_stream(stream_of(spark, tables_dir, "trips", source),
                f"{root}/bronze/yellow_tripdata", f"{root}/_checkpoints/bronze")
    return spark.read.parquet(f"{root}/bronze/yellow_tripdata").select(*TRIP_COLUMNS)


def trips_stream_daily_counts(spark: SparkSession, tables_dir: str, root: str | None = None,
                              source: tuple[str, str] | None = None) -> DataFrame:
    """Trips and fare totals per pickup date, maintained while trips stream in."""
    root = root or new_run_dir(spark, "trips-stream-daily")
    stream = stream_of(spark, tables_dir, "trips", source)
    run_complete_aggregate(daily_counts(stream), f"{root}/daily_counts",
                           f"{root}/_checkpoints/daily_counts")
    return spark.read.parquet(f"{root}/daily_counts")


def trips_stream_quality_counts(spark: SparkSession, tables_dir: str, root: str | None = None,
                                source: tuple[str, str] | None = None) -> DataFrame:
    """Running checked and failed counts of the trip quality rules."""
    root = root or new_run_dir(spark, "trips-stream-quality")
    stream = stream_of(spark, tables_dir, "trips", source)
    codes = read_table(spark, tables_dir, "trip_codes").where(
        F.col("code_type") == "vendor").select("code")
    zone_ids = read_table(spark, tables_dir, "zone_lookup").select("LocationID")
    run_complete_aggregate(rule_counts(stream, codes, zone_ids), f"{root}/quality_counts",
                           f"{root}/_checkpoints/quality_counts")
    return rule_rows(spark.read.parquet(f"{root}/quality_counts"))
