"""Small inline cases for the semantic edge cases of the operators."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from goldenlake.functions.numeric import rounded_mean
from goldenlake.functions.text import apply_missing_tokens, match_key
from goldenlake.operators import analytics as A
from goldenlake.operators import golden as G
from goldenlake.operators import matching as M
from goldenlake.operators import quality as Q
from goldenlake.operators.profiling import profile_tables
from goldenlake.sources.tables import SOURCE_FILE, SOURCE_ROW


def test_rank_puts_null_readings_first_and_leaves_gaps(spark):
    rows = spark.createDataFrame(
        [("F", None), ("F", Decimal("120.00")), ("F", Decimal("120.00")), ("F", Decimal("90.00")),
         (None, Decimal("80.00")), (None, None), ("f", Decimal("99.00"))],
        "gender string, v decimal(6,2)")
    got = sorted((r.gender or "", float(r.v) if r.v is not None else -1, r.rank)
                 for r in A.rank_desc_nulls_first(rows, ["gender"], "v").collect())
    assert got == [("", -1, 1), ("", 80.0, 2), ("F", -1, 1), ("F", 90.0, 4), ("F", 120.0, 2),
                   ("F", 120.0, 2), ("f", 99.0, 1)]


def test_null_gender_group_counts_zero_readings(spark):
    readings = spark.createDataFrame([(1, Decimal("100.00")), (1, None), (2, Decimal("50.00"))],
                                     "patientid bigint, v decimal(6,2)")
    patients = spark.createDataFrame([(1, None), (2, "M")], "patientid bigint, gender string")
    got = {r.gender: (r.reading_count, r.avg_glucose)
           for r in A.joined_group_summary(readings, patients, "patientid", "gender",
                                           "v").collect()}
    assert got == {None: (0, Decimal("100.00")), "M": (1, Decimal("50.00"))}


def test_rounded_mean_is_exact_half_away_from_zero(spark):
    df = spark.createDataFrame([(Decimal("0.05"), 2), (Decimal("-0.05"), 2),
                                (Decimal("200001.00"), 40000), (Decimal("1.00"), 0)],
                               "s decimal(20,2), n bigint")
    got = [r.m for r in df.select(rounded_mean(F.col("s"), F.col("n")).alias("m")).collect()]
    # 0.025 -> 0.03, -0.025 -> -0.03, 5.000025 -> 5.00, empty group -> null
    assert got == [Decimal("0.03"), Decimal("-0.03"), Decimal("5.00"), None]


def test_missing_tokens_and_match_keys(spark):
    df = spark.createDataFrame([("N/A", "Unknown"), ("", " x "), ("NULL", None),
                                ("Corona.", "QUEENS"), ("Gov's  Island/Ellis", "Manhattan")],
                               "zone string, borough string")
    cleaned = apply_missing_tokens(df, ["zone", "borough"])
    got = [(r.zone, r.borough, r.k) for r in cleaned.select(
        "zone", "borough", match_key("zone", "borough").alias("k")).collect()]
    assert got == [(None, "Unknown", "|unknown"), (None, " x ", "|x"), (None, None, "|"),
                   ("Corona.", "QUEENS", "corona|queens"),
                   ("Gov's  Island/Ellis", "Manhattan", "govs islandellis|manhattan")]


def _records(spark, rows):
    df = spark.createDataFrame(rows, "LocationID bigint, Borough string, Zone string, "
                                     "service_zone string, updated_at timestamp_ntz, pos bigint")
    df = df.withColumns({SOURCE_FILE: F.lit("f"), SOURCE_ROW: F.col("pos")}).drop("pos")
    return M.assign_match_keys(df, ["Zone", "Borough"])


def test_survivorship_rules_and_ties(spark):
    t1, t2 = dt.datetime(2024, 1, 1), dt.datetime(2024, 2, 1)
    keyed = _records(spark, [
        (56, "Queens", "Corona", "Boro Zone", t1, 0),
        (57, "Queens", "Corona", None, t2, 1),
        (58, "queens", "CORONA", "Airports", None, 2),
        (90, None, None, "X", t1, 3),
        (91, None, None, "Y", t1, 4),
    ])
    golden = {r.golden_key: r for r in G.golden_records(keyed, G.ZONE_RULES).collect()}
    corona = golden["corona|queens"]
    assert (corona.source_count, corona.LocationID, corona.Borough, corona.Zone,
            corona.service_zone) == (3, 56, "Queens", "Corona", "Airports")
    assert sorted(r.LocationID for r in G.golden_records(keyed, G.ZONE_RULES).collect()
                  if r.golden_key is None) == [90, 91]
    recent = {r.golden_key: r for r in G.golden_records(
        keyed, {"LocationID": G.MINIMUM, "service_zone": G.MOST_RECENT,
                "Zone": G.MOST_RECENT}, recency="updated_at").collect()}
    assert recent["corona|queens"].service_zone == "Boro Zone"
    assert recent["corona|queens"].Zone == "Corona"
    positional = {r.golden_key: r for r in G.golden_records(
        keyed, {"LocationID": G.MAXIMUM, "Zone": G.FIRST, "service_zone": G.LAST}).collect()}
    assert (positional["corona|queens"].LocationID, positional["corona|queens"].Zone,
            positional["corona|queens"].service_zone) == (58, "Corona", "Airports")


def test_crosswalk_merges_three_ids(spark):
    keyed = _records(spark, [(103, "Manhattan", "Governor's Island", "Yellow Zone", None, 0),
                             (104, "Manhattan", "Governor's Island", "Yellow Zone", None, 1),
                             (105, "Manhattan", "Governor's Island", "Yellow Zone", None, 2),
                             (106, "Manhattan", "Other", None, None, 3)])
    golden = G.golden_records(keyed, G.ZONE_RULES)
    got = {r.source_id: r.golden_id for r in G.crosswalk(keyed, golden, "LocationID").collect()}
    assert got == {103: 103, 104: 103, 105: 103, 106: 106}
    report = G.merge_report(golden).first()
    assert tuple(report) == (4, 2, 2, 1, 3)


def test_rules_fail_when_undecidable(spark):
    trips = spark.createDataFrame(
        [(dt.datetime(2024, 2, 1, 10), dt.datetime(2024, 2, 1, 10), 0.0),
         (None, dt.datetime(2024, 2, 1, 10), -1.0),
         (dt.datetime(2024, 2, 1, 10), dt.datetime(2024, 2, 1, 11), None)],
        "p timestamp_ntz, d timestamp_ntz, fare double")
    got = [tuple(r) for r in trips.select(Q.decided(F.col("d") > F.col("p")),
                                          Q.decided(F.col("fare") >= 0)).collect()]
    assert got == [(False, True), (False, False), (True, False)]


def test_meal_windows_count_repeats_and_edges(spark):
    meals = spark.createDataFrame([(1, dt.datetime(2024, 2, 1, 8), "egg"),
                                   (1, dt.datetime(2024, 2, 1, 8), "egg"),
                                   (2, dt.datetime(2024, 2, 1, 8), "tea")],
                                  "pid bigint, t timestamp_ntz, food string")
    readings = spark.createDataFrame(
        [(1, dt.datetime(2024, 2, 1, 8), Decimal("100.00")),
         (1, dt.datetime(2024, 2, 1, 9, 59, 59), Decimal("140.00")),
         (1, dt.datetime(2024, 2, 1, 10), Decimal("300.00")),
         (1, dt.datetime(2024, 2, 1, 9), None)],
        "pid bigint, rt timestamp_ntz, v decimal(6,2)")
    got = sorted(tuple(r) for r in A.events_window_stats(
        meals, readings.withColumnRenamed("rt", "t"), "pid", "t", "t", "v", 7200).select(
        "pid", "readings", "peak_glucose", "mean_glucose").collect())
    assert got == [(1, 2, Decimal("140.00"), 120.0), (1, 2, Decimal("140.00"), 120.0),
                   (2, 0, None, None)]


def test_profile_counts_filled_values_per_column(spark):
    table = spark.createDataFrame([(1, "a", None), (2, None, None), (None, "", None)],
                                  "id long, `a name` string, at timestamp_ntz")
    found = profile_tables({"t": table, "empty": table.limit(0)}).collect()
    assert sorted(map(tuple, found)) == [
        (name, column, place, kind, filled if name == "t" else 0, 3 if name == "t" else 0)
        for name in ("empty", "t") for column, place, kind, filled in (
            ("a name", 2, "string", 2), ("at", 3, "timestamp_ntz", 0), ("id", 1, "bigint", 2))]
