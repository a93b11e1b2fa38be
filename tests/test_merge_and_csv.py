"""Keyed upserts and CSV round trips."""

import datetime as dt

from pyspark.sql import functions as F

from goldenlake.sources import merge
from goldenlake.sources.csv import read_csv, write_csv
from goldenlake.plans.zones import ZONE_SCHEMA


def _feed(spark, rows):
    return spark.createDataFrame(rows, "id bigint, v string, ts timestamp_ntz, seq bigint")


def test_upserts_read_current_rows_only(spark, scratch):
    path = f"{scratch}/m"
    for batch in range(4):
        merge.merge_into(_feed(spark, [(i, f"v{batch}", None, batch) for i in range(50)]), path, ["id"],
                         F.col("seq"), buckets=2)
    table = merge.read_table(spark, path)
    assert {r.v for r in table.collect()} == {"v3"} and table.count() == 50
    assert all("batch=3" in file for file in table.inputFiles())
    merge.merge_into(_feed(spark, []), path, ["id"], F.col("seq"))
    assert merge.read_table(spark, path).count() == 50


def test_upsert_keeps_newest_and_is_idempotent(spark, scratch):
    path = f"{scratch}/m"
    t1, t2 = dt.datetime(2024, 1, 1), dt.datetime(2024, 2, 1)
    feed = _feed(spark, [(1, "old", t1, 0), (1, "new", t2, 1), (2, "only", None, 2),
                         (3, "tie-first", t1, 3), (3, "tie-later", t1, 4)])
    prefer = F.struct(F.col("ts").isNotNull(), F.col("ts"), F.col("seq"))
    merge.merge_into(feed, path, ["id"], prefer, buckets=4)
    first = sorted(merge.read_table(spark, path).collect())
    assert {(r.id, r.v) for r in first} == {(1, "new"), (2, "only"), (3, "tie-later")}
    merge.merge_into(feed, path, ["id"], prefer, buckets=4)
    merge.merge_into(feed.where("id = 1"), path, ["id"], prefer, buckets=4)
    assert sorted(merge.read_table(spark, path).collect()) == first
    merge.merge_into(_feed(spark, [(2, "newer", t2, 9), (4, "new id", t1, 10)]), path, ["id"],
                     prefer, buckets=4)
    assert {(r.id, r.v) for r in merge.read_table(spark, path).collect()} == {
        (1, "new"), (2, "newer"), (3, "tie-later"), (4, "new id")}


def test_csv_round_trip_keeps_text_and_maps_tokens(spark, scratch):
    # Made-up zone rows with awkward text for the test.
    rows = [(1, " Northmere ", 'Quote "this", please', "N/A", dt.datetime(2024, 1, 2, 3, 4, 5)),
            (2, "", "Pipe|Slash/Apostrophe's", None, None),
            (3, "Unknown", "Ünïcode Straße", "NaN", dt.datetime(2020, 5, 6, 7, 8, 9)),
            (4, "  ", "n/a", "None", None)]
    df = spark.createDataFrame(rows, ZONE_SCHEMA)
    path = f"{scratch}/zones.csv"
    assert write_csv(df, path) == 4
    back = sorted(read_csv(spark, path, ZONE_SCHEMA).collect())
    assert [tuple(r) for r in back] == [
        (1, " Northmere ", 'Quote "this", please', None, dt.datetime(2024, 1, 2, 3, 4, 5)),
        (2, None, "Pipe|Slash/Apostrophe's", None, None),
        (3, "Unknown", "Ünïcode Straße", None, dt.datetime(2020, 5, 6, 7, 8, 9)),
        (4, "  ", None, None, None)]
    assert len([p for p in spark.read.text(path).inputFiles()]) == 1


def test_csv_files_are_split_unless_values_hold_line_breaks(spark, scratch):
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        for name, text, tasks in (("plain", 'say "hi", all', True), ("breaks", 'two\nlines "x"', False)):
            rows = [(i, text, None, None, None) for i in range(1000)]
            write_csv(spark.createDataFrame(rows, ZONE_SCHEMA), f"{scratch}/{name}.csv")
            found = read_csv(spark, f"{scratch}/{name}.csv", ZONE_SCHEMA)
            assert sorted(map(tuple, found.collect())) == rows
            assert (found.rdd.getNumPartitions() > 3) == tasks
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
