"""Continuous glucose monitoring jobs: per-patient and per-day statistics, rankings,
food-log views, readings after meals, and deduplication of device uploads."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from goldenlake.functions.numeric import exact_mean_double
from goldenlake.functions.text import NORMALIZED_SQL, normalize
from goldenlake.functions.time import microseconds, ntz_literal, to_seconds
from goldenlake.operators import analytics as A
from goldenlake.operators.approx import approx_quantiles
from goldenlake.operators.episodes import episodes, longest_gaps
from goldenlake.operators.fitting import robust_lines
from goldenlake.operators.quantiles import exact_quantiles
from goldenlake.session import new_run_dir, stored
from goldenlake.sources.tables import read_table

VALUE = "glucosevaluemgdl"

# SQL of the same results, over views named like the input tables (DuckDB dialect). Means
# are rounded half away from zero in exact integer arithmetic, as the jobs do.
_ROUNDED_MEAN = ("CAST(CAST(sign(sum({v})) * ((2 * abs(sum({v} * 100)::HUGEINT) + count({v}))"
                 " // (2 * count({v}))) AS DECIMAL(38,0)) / 100 AS DECIMAL(10,2))")

PATIENT_GLUCOSE_STATS_SQL = f"""
SELECT patientid, {_ROUNDED_MEAN.format(v='glucosevaluemgdl')} AS avg_glucose,
       min(glucosevaluemgdl) AS min_glucose, max(glucosevaluemgdl) AS max_glucose
FROM cgm_readings GROUP BY patientid
"""

GENDER_GLUCOSE_SUMMARY_SQL = f"""
SELECT p.gender, count(p.gender) AS reading_count,
       {_ROUNDED_MEAN.format(v='r.glucosevaluemgdl')} AS avg_glucose
FROM cgm_readings r JOIN patients p ON r.patientid = p.patientid GROUP BY p.gender
"""

DAILY_GLUCOSE_RANK_SQL = """
SELECT r.patientid, p.gender, r.glucosevaluemgdl,
       CAST(rank() OVER (PARTITION BY p.gender
                         ORDER BY r.glucosevaluemgdl DESC NULLS FIRST) AS INTEGER) AS glucose_rank
FROM cgm_readings r JOIN patients p ON r.patientid = p.patientid
WHERE r.timeof >= DATE '2024-02-13' AND r.timeof < DATE '2024-02-13' + INTERVAL 1 DAY
"""

PATIENT_FOOD_TIMELINE_SQL = """
SELECT patientid, timeof, logged_food, calorie, total_carb FROM food_log WHERE patientid = 1
"""

TOP_GLUCOSE_PATIENTS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY max_glucose DESC, patientid) AS INTEGER) AS position,
       patientid, max_glucose, avg_glucose
FROM ({PATIENT_GLUCOSE_STATS_SQL}) s WHERE max_glucose IS NOT NULL
ORDER BY max_glucose DESC, patientid LIMIT 10
"""

PATIENT_DAILY_GLUCOSE_SQL = f"""
SELECT patientid, CAST(timeof AS DATE) AS reading_date, count(*) AS readings,
       {_ROUNDED_MEAN.format(v='glucosevaluemgdl')} AS avg_glucose,
       min(glucosevaluemgdl) AS min_glucose, max(glucosevaluemgdl) AS max_glucose
FROM cgm_readings WHERE timeof IS NOT NULL GROUP BY 1, 2
"""

ALL_DAYS_GLUCOSE_RANK_SQL = """
SELECT CAST(r.timeof AS DATE) AS reading_date, r.patientid, p.gender, r.glucosevaluemgdl,
       CAST(rank() OVER (PARTITION BY CAST(r.timeof AS DATE), p.gender
                         ORDER BY r.glucosevaluemgdl DESC NULLS FIRST) AS INTEGER) AS glucose_rank
FROM cgm_readings r JOIN patients p ON r.patientid = p.patientid
WHERE r.timeof IS NOT NULL
"""

DAILY_FOOD_INTAKE_SQL = """
SELECT patientid, CAST(timeof AS DATE) AS intake_date, count(*) AS entries,
       sum(calorie) AS calories, sum(total_carb) AS carbs
FROM food_log GROUP BY 1, 2
"""

GLUCOSE_AFTER_MEALS_SQL = """
SELECT f.patientid, f.timeof, f.logged_food,
       count(r.glucosevaluemgdl) AS readings, max(r.glucosevaluemgdl) AS peak_glucose,
       CAST(sum(r.glucosevaluemgdl) AS DOUBLE) / nullif(count(r.glucosevaluemgdl), 0) AS mean_glucose
FROM (SELECT *, row_number() OVER () AS meal_row FROM food_log) f
LEFT JOIN cgm_readings r
  ON r.patientid = f.patientid AND r.glucosevaluemgdl IS NOT NULL
 AND r.timeof >= f.timeof AND r.timeof < f.timeof + INTERVAL 2 HOUR
GROUP BY f.meal_row, f.patientid, f.timeof, f.logged_food
"""

FIRST_UPLOADED_READINGS_SQL = """
SELECT patientid, timeof, glucosevaluemgdl, transmitter_id, uploaded_at FROM (
  SELECT *, row_number() OVER (PARTITION BY patientid, timeof
      ORDER BY uploaded_at, glucosevaluemgdl DESC NULLS LAST, transmitter_id) AS rn
  FROM cgm_readings WHERE timeof IS NOT NULL) WHERE rn = 1
"""

LOW_EPISODES_SQL = f"""
WITH r AS (SELECT * FROM ({FIRST_UPLOADED_READINGS_SQL}) WHERE glucosevaluemgdl IS NOT NULL),
s AS (SELECT *, glucosevaluemgdl < 70 AS low, coalesce(
    NOT (lag(glucosevaluemgdl) OVER p < 70) OR timeof - lag(timeof) OVER p > INTERVAL 15 MINUTE, true) AS opens
  FROM r WINDOW p AS (PARTITION BY patientid ORDER BY timeof)),
n AS (SELECT *, sum(opens::INT) OVER (PARTITION BY patientid ORDER BY timeof) AS run FROM s)
SELECT patientid, min(timeof) AS started_at, max(timeof) AS ended_at, count(*) AS readings,
  min(glucosevaluemgdl) AS lowest
FROM n WHERE low GROUP BY patientid, run HAVING max(timeof) - min(timeof) >= INTERVAL 15 MINUTE
"""

FOOD_RESPONSE_SQL = f"""
WITH r AS (SELECT * FROM ({FIRST_UPLOADED_READINGS_SQL}) WHERE glucosevaluemgdl IS NOT NULL),
m AS (SELECT *, row_number() OVER () AS meal, {NORMALIZED_SQL.format(c='logged_food')} AS food
      FROM (SELECT DISTINCT * FROM food_log) WHERE logged_food IS NOT NULL),
b AS (SELECT m.meal, arg_max(r.glucosevaluemgdl, r.timeof) AS baseline FROM m JOIN r
      ON r.patientid = m.patientid AND r.timeof >= m.timeof - INTERVAL 30 MINUTE AND r.timeof < m.timeof
      GROUP BY m.meal),
p AS (SELECT m.meal, max(r.glucosevaluemgdl) AS peak FROM m JOIN r
      ON r.patientid = m.patientid AND r.timeof >= m.timeof AND r.timeof < m.timeof + INTERVAL 2 HOUR
      GROUP BY m.meal)
SELECT food, count(*) AS meals, count(peak - baseline) AS measured,
  CAST(sum(peak - baseline) AS DOUBLE) / nullif(count(peak - baseline), 0) AS mean_rise
FROM m LEFT JOIN b USING (meal) LEFT JOIN p USING (meal) WHERE food <> '' GROUP BY food
"""

SENSOR_SESSIONS_SQL = f"""
WITH r AS ({FIRST_UPLOADED_READINGS_SQL}),
g AS (SELECT patientid, transmitter_id, max(gap) AS gap FROM (
    SELECT *, epoch(timeof) - epoch(lag(timeof) OVER (PARTITION BY patientid, transmitter_id ORDER BY timeof)) AS gap
    FROM r WHERE glucosevaluemgdl IS NOT NULL) GROUP BY ALL),
s AS (SELECT patientid, transmitter_id, min(timeof) AS started_at, max(timeof) AS ended_at, count(*) AS readings,
    count(*) - count(glucosevaluemgdl) AS faults,
    1 + CAST(floor((epoch(max(timeof)) - epoch(min(timeof))) / 300 + 0.5) AS BIGINT) AS expected FROM r GROUP BY ALL)
SELECT s.*, (readings - faults) / expected AS coverage, CAST(g.gap AS BIGINT) AS longest_gap_seconds
FROM s LEFT JOIN g USING (patientid, transmitter_id)
"""

HOURLY_PROFILE_SQL = f"""
SELECT patientid, CAST(hour(timeof) AS INTEGER) AS hour, count(DISTINCT CAST(timeof AS DATE)) AS days,
  count(*) AS readings, {', '.join(
    f"quantile_cont(CAST(glucosevaluemgdl AS DOUBLE), {share / 100}) AS p{share:02d}" for share in (5, 25, 50, 75, 95))}
FROM ({FIRST_UPLOADED_READINGS_SQL}) WHERE glucosevaluemgdl IS NOT NULL GROUP BY ALL
"""


def _readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "cgm_readings")


def _stats(readings: DataFrame) -> DataFrame:
    return A.group_value_stats(readings, ["patientid"], VALUE)


def glucose_patient_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-patient rounded mean, minimum and maximum glucose, highest maximum first."""
    return _stats(_readings(spark, tables_dir)).orderBy(F.desc_nulls_first("max_glucose"))


def glucose_gender_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings and rounded mean glucose per gender as stored, lowest mean first."""
    patients = read_table(spark, tables_dir, "patients")
    return A.joined_group_summary(_readings(spark, tables_dir), patients, "patientid",
                                  "gender", VALUE).orderBy(F.asc_nulls_last("avg_glucose"))


def _with_gender(readings: DataFrame, patients: DataFrame) -> DataFrame:
    return readings.join(patients.select("patientid", "gender"), "patientid", "inner")


def glucose_daily_rank(spark: SparkSession, tables_dir: str,
                       day: str | dt.date = "2024-02-13") -> DataFrame:
    """One day's readings ranked within gender, highest first, null readings first."""
    start = ntz_literal(f"{day} 00:00:00" if isinstance(day, str) else day)
    readings = _readings(spark, tables_dir).where(
        (F.col("timeof") >= start) & (F.col("timeof") < start + F.expr("INTERVAL 1 DAY")))
    joined = _with_gender(readings, read_table(spark, tables_dir, "patients")) \
        .select("patientid", "gender", VALUE)
    return A.rank_desc_nulls_first(joined, ["gender"], VALUE, "glucose_rank")


def glucose_rank_all_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every day's readings ranked within (day, gender), in one pass for all days."""
    readings = _readings(spark, tables_dir).where(F.col("timeof").isNotNull())
    joined = _with_gender(readings, read_table(spark, tables_dir, "patients")).select(
        F.to_date("timeof").alias("reading_date"), "patientid", "gender", VALUE)
    return A.rank_desc_nulls_first(joined, ["reading_date", "gender"], VALUE, "glucose_rank")


def patient_food_timeline(spark: SparkSession, tables_dir: str, patient: int = 1) -> DataFrame:
    """One patient's food log in time order."""
    food = read_table(spark, tables_dir, "food_log")
    return (food.where(F.col("patientid") == F.lit(patient))
            .select("patientid", "timeof", "logged_food", "calorie", "total_carb")
            .orderBy(F.asc_nulls_last("timeof")))


def glucose_top_patients(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The k patients with the highest maximum glucose (ties by patient id)."""
    stats = _stats(_readings(spark, tables_dir)).where(F.col("max_glucose").isNotNull())
    top = A.top_k_by(stats, [F.desc("max_glucose"), F.asc("patientid")], k)
    return top.select("position", "patientid", "max_glucose", "avg_glucose")


def glucose_patient_daily_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings and glucose statistics per patient and calendar day."""
    readings = _readings(spark, tables_dir).where(F.col("timeof").isNotNull())
    return readings.groupBy("patientid", F.to_date("timeof").alias("reading_date")).agg(
        F.count(F.lit(1)).alias("readings"), *A.value_stats(VALUE))


def food_daily_intake(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Food entries, calories and carbohydrates per patient and day."""
    food = read_table(spark, tables_dir, "food_log")
    return food.groupBy("patientid", F.to_date("timeof").alias("intake_date")).agg(
        F.count(F.lit(1)).alias("entries"), F.sum("calorie").alias("calories"),
        F.sum("total_carb").alias("carbs"))


def glucose_after_meals(spark: SparkSession, tables_dir: str,
                        window: int | dt.timedelta = dt.timedelta(hours=2)) -> DataFrame:
    """For every logged meal: readings of that patient in the window after it, their peak
    and mean."""
    food = read_table(spark, tables_dir, "food_log").select("patientid", "timeof",
                                                            "logged_food")
    out = A.events_window_stats(food, _readings(spark, tables_dir), "patientid", "timeof",
                                "timeof", VALUE, to_seconds(window))
    return out.select("patientid", "timeof", "logged_food", "readings", "peak_glucose",
                      "mean_glucose")


def first_uploaded_readings(readings: DataFrame) -> DataFrame:
    """One reading per (patientid, timeof): the first upload, with tie rules."""
    return A.earliest_upload(readings.where(F.col("timeof").isNotNull()),
                             ["patientid", "timeof"], "uploaded_at", VALUE, "transmitter_id") \
        .select("patientid", "timeof", VALUE, "transmitter_id", "uploaded_at")


def cgm_readings_dedup(spark: SparkSession, tables_dir: str,
                       output_path: str | None = None) -> DataFrame:
    """Deduplicate readings (repeats and re-sent uploads), write them, return the table."""
    path = output_path or f"{new_run_dir(spark, 'cgm-dedup')}/cgm_readings_dedup"
    first_uploaded_readings(_readings(spark, tables_dir)).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def _measured(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deduplicated readings that have a value."""
    return first_uploaded_readings(_readings(spark, tables_dir)).where(F.col(VALUE).isNotNull())


def glucose_low_episodes(spark: SparkSession, tables_dir: str, below: int = 70,
                         lasting: dt.timedelta = dt.timedelta(minutes=15)) -> DataFrame:
    """Each patient's episodes of glucose under ``below`` mg/dL: successive readings at most 15
    minutes apart, the last one ``lasting`` or more after the first."""
    found = episodes(_measured(spark, tables_dir), "patientid", "timeof", VALUE,
                     F.col(VALUE) < below, dt.timedelta(minutes=15))
    least = F.make_dt_interval(secs=F.lit(to_seconds(lasting)))
    return found.where(F.col("ended_at") >= F.col("started_at") + least)


def cgm_sensor_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each sensor's wear with its faults, longest gap and coverage: the share of the readings
    that one every five minutes would have given."""
    sensor = ["patientid", "transmitter_id"]
    readings = first_uploaded_readings(_readings(spark, tables_dir))
    minutes = F.timestamp_diff("MICROSECOND", F.col("started_at"), F.col("ended_at")) / F.lit(60_000_000)
    worn = readings.groupBy(*sensor).agg(
        F.min("timeof").alias("started_at"), F.max("timeof").alias("ended_at"),
        F.count(F.lit(1)).alias("readings"), F.count_if(F.col(VALUE).isNull()).alias("faults"))
    gaps = longest_gaps(readings.where(F.col(VALUE).isNotNull()), sensor, "timeof")
    expected = F.floor(minutes / 5 + 0.5) + 1
    return worn.join(gaps, sensor, "left").select(
        *sensor, "started_at", "ended_at", "readings", "faults", expected.alias("expected"),
        ((F.col("readings") - F.col("faults")) / expected).alias("coverage"),
        F.col("longest_gap").cast("long").alias("longest_gap_seconds"))


def food_glucose_response(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Average glucose rise after eating each food, highest first: from the last reading of the
    half hour before a meal to the highest one of the two hours after it."""
    meals = read_table(spark, tables_dir, "food_log").distinct().where(
        F.col("logged_food").isNotNull()).withColumn("food", normalize("logged_food")).where("food <> ''")
    around = A.readings_around(meals, _measured(spark, tables_dir), "patientid", "timeof", "timeof",
                               VALUE, before=30 * 60, after=2 * 60 * 60)
    earlier = F.col("_rt") < F.col("timeof")
    rises = around.groupBy("patientid", "timeof").agg((
        F.max(F.when(~earlier, F.col("_v"))) - F.max_by("_v", F.when(earlier, F.col("_rt")))).alias("rise"))
    return (meals.join(rises, ["patientid", "timeof"], "left").groupBy("food").agg(
        F.count(F.lit(1)).alias("meals"), F.count("rise").alias("measured"),
        exact_mean_double(F.sum("rise"), F.count("rise")).alias("mean_rise"))
        .orderBy(F.desc_nulls_last("mean_rise"), "food"))


def glucose_hourly_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each patient's typical day: the spread of glucose in every hour, over all days."""
    hour = ["patientid", "hour"]
    readings = _measured(spark, tables_dir).withColumn("hour", F.hour("timeof"))
    counts = readings.groupBy(*hour, VALUE).agg(F.count(F.lit(1)).alias("n"))
    shares = {"p05": 0.05, "p25": 0.25, "p50": 0.5, "p75": 0.75, "p95": 0.95}
    days = readings.groupBy(*hour, F.to_date("timeof").alias("day")).agg(F.count(F.lit(1)).alias("n")) \
        .groupBy(*hour).agg(F.count("day").alias("days"), F.sum("n").alias("readings"))
    return days.join(exact_quantiles(counts, hour, VALUE, "n", shares), hour).select(
        *hour, "days", "readings", *shares)


def forecast_glucose(readings: DataFrame, split: str) -> DataFrame:
    """patientid, timeof, glucose, forecast and actual of the ``readings`` (one per patient and time,
    with a value) from ``split`` on. ``forecast`` is the value expected half an hour later, and
    ``actual`` the first one that was read 30 to 40 minutes later.

    Sensors are noisy, so what counts is how far a reading lies from the patient's averages over the
    minutes and hours before. How much each difference tells about the next half hour is learnt from all
    patients' readings before ``split``; without any, no change is expected."""
    minute = 60_000_000
    by_time = Window.partitionBy("patientid").orderBy("_at")
    value, start = F.col(VALUE).cast("double"), ntz_literal(split)
    spans = {f"from_{minutes}": minutes for minutes in (10, 20, 40, 90, 240)}
    known = stored(readings.withColumn("_at", microseconds("timeof")).select(
        "patientid", "timeof", F.col(VALUE).alias("glucose"), value.alias("level"),
        *[(value - F.avg(value).over(by_time.rangeBetween(-minutes * minute, Window.currentRow))).alias(name)
          for name, minutes in spans.items()],
        F.first(F.struct("timeof", VALUE)).over(by_time.rangeBetween(30 * minute, 40 * minute - 1)).alias("later")),
        "glucose-history")
    learnt = known.where(F.col("later.timeof") < start).select(
        F.lit(1).alias("all"), "level", *spans, (F.col("later")[VALUE] - F.col("glucose")).alias("change"))
    fit = robust_lines(learnt, "all", ["level", *spans], "change").first()
    weights = fit["weights"] if fit else [0.0] * (len(spans) + 2)
    change = sum((F.col(name) * weight for name, weight in zip(["level", *spans], weights[1:])), F.lit(weights[0]))
    return known.where(F.col("timeof") >= start).select(
        "patientid", "timeof", "glucose", (F.col("level") + change).alias("forecast"),
        F.col("later")[VALUE].alias("actual"))


def glucose_forecast(spark: SparkSession, tables_dir: str, split: str = "2024-02-15 00:00:00") -> DataFrame:
    """Each patient's glucose half an hour ahead, so that lows and highs can be warned of early."""
    return forecast_glucose(_measured(spark, tables_dir), split)


def glucose_median_approx(spark: SparkSession, tables_dir: str,
                          accuracy: int = 10000) -> DataFrame:
    """Approximate median glucose per patient (an actual reading value)."""
    return approx_quantiles(_readings(spark, tables_dir), "patientid", VALUE, [0.5],
                            ["median_glucose"], accuracy)


def glucose_time_in_range(spark: SparkSession, tables_dir: str, low: int = 70,
                          high: int = 180) -> DataFrame:
    """Shares of each patient's readings per day within, below and above the range from ``low``
    to ``high`` mg/dL (both within), over deduplicated readings. Null on days without values."""
    value = F.col(VALUE)
    counts = cgm_readings_dedup(spark, tables_dir).groupBy(
        "patientid", F.to_date("timeof").alias("reading_date")).agg(
            F.count(value).alias("readings"),
            F.count_if(value.between(low, high)).alias("within"),
            F.count_if(value < low).alias("below"), F.count_if(value > high).alias("above"))

    def share(part: str):
        return F.when(F.col("readings") > 0, F.col(part) / F.col("readings"))

    return counts.select("patientid", "reading_date", "readings", share("within").alias("in_range"),
                         share("below").alias("below_range"), share("above").alias("above_range"))
