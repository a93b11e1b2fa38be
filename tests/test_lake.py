"""Versioned lake tables: create, add columns, mark rows, history, as-of reads, errors."""

import pytest
from pyspark.sql import functions as F

from goldenlake.plans import lake as L
from goldenlake.sources import lake


def test_three_trip_versions(spark, data_root, scratch):
    tables_dir = f"{data_root}/sf0.001"
    path = L.build_trip_versions(spark, tables_dir, scratch)
    trips = spark.read.parquet(f"{tables_dir}/trips.parquet")
    v0, v1, v2 = (lake.read_version(spark, path, v) for v in range(3))
    assert v0.columns == trips.columns
    assert v1.columns == trips.columns + ["processed"]
    assert v1.where("processed").count() == 0
    assert v2.where("processed").count() == 10
    assert v0.exceptAll(trips).count() == 0 and trips.exceptAll(v0).count() == 0
    assert v2.drop("processed").exceptAll(trips).count() == 0
    first_ten = trips.limit(10)
    assert v2.where("processed").drop("processed").exceptAll(first_ten).count() == 0
    hist = lake.history(spark, path).collect()
    assert [h.version for h in hist] == [2, 1, 0]
    assert all(h.row_count == trips.count() for h in hist)
    assert lake.version_at(spark, path, "2024-03-02 12:00:00") == 1
    with pytest.raises(ValueError):
        lake.read_version(spark, path, 3)
    with pytest.raises(ValueError):
        lake.version_at(spark, path, "2024-02-01 00:00:00")


def test_create_refuses_existing_table_and_schema_changes(spark, scratch):
    path = f"{scratch}/t"
    df = spark.createDataFrame([(1, "a"), (2, "b")], "id bigint, v string")
    lake.write_version(df, path, "2024-01-01 00:00:00", create=True)
    with pytest.raises(lake.TableExistsError):
        lake.write_version(df, path, "2024-01-02 00:00:00", create=True)
    with pytest.raises(lake.SchemaMismatchError):
        lake.write_version(df.withColumn("x", F.lit(1)), path, "2024-01-02 00:00:00")
    with pytest.raises(lake.SchemaMismatchError):
        lake.write_version(df.withColumn("id", F.col("id").cast("int")), path,
                           "2024-01-02 00:00:00")
    assert lake.current_version(spark, path) == 0


def test_uncommitted_version_is_invisible_and_replaced(spark, scratch):
    path = f"{scratch}/t"
    df = spark.createDataFrame([(1,)], "id bigint")
    lake.write_version(df, path, "2024-01-01 00:00:00", create=True)
    # A writer that died after writing data but before committing version 1.
    spark.createDataFrame([(9,), (9,)], "id bigint").write.parquet(f"{path}/version=1")
    assert lake.current_version(spark, path) == 0
    lake.write_version(spark.createDataFrame([(5,)], "id bigint"), path, "2024-01-02 00:00:00")
    assert [r.id for r in lake.read_version(spark, path, 1).collect()] == [5]


def test_batch_refresh_rerun_gives_same_tables(spark, data_root, scratch):
    tables_dir = f"{data_root}/sf0.001"
    first = {r.table_path: r.row_count for r in L.refresh_lake(spark, tables_dir, scratch).collect()}
    # Simulate a stop half-way: one table left partial, then rerun.
    spark.createDataFrame([(1,)], "x int").write.mode("overwrite").parquet(
        f"{scratch}/gold/daily_metrics")
    second = {r.table_path: r.row_count for r in L.refresh_lake(spark, tables_dir, scratch).collect()}
    assert first == second and len(first) == 6
