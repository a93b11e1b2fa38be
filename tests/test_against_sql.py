"""Every job with reference SQL returns the same rows as DuckDB running that SQL."""

import pytest

from goldenlake.plans import glucose, lake, trips, zones
from tests.oracle import assert_same_rows, connect

CASES = [
    (glucose.glucose_patient_stats, glucose.PATIENT_GLUCOSE_STATS_SQL),
    (glucose.glucose_gender_summary, glucose.GENDER_GLUCOSE_SUMMARY_SQL),
    (glucose.glucose_daily_rank, glucose.DAILY_GLUCOSE_RANK_SQL),
    (glucose.patient_food_timeline, glucose.PATIENT_FOOD_TIMELINE_SQL),
    (glucose.glucose_top_patients, glucose.TOP_GLUCOSE_PATIENTS_SQL),
    (glucose.glucose_patient_daily_stats, glucose.PATIENT_DAILY_GLUCOSE_SQL),
    (glucose.glucose_rank_all_days, glucose.ALL_DAYS_GLUCOSE_RANK_SQL),
    (glucose.food_daily_intake, glucose.DAILY_FOOD_INTAKE_SQL),
    (glucose.glucose_after_meals, glucose.GLUCOSE_AFTER_MEALS_SQL),
    (glucose.cgm_readings_dedup, glucose.FIRST_UPLOADED_READINGS_SQL),
    (trips.trip_used_zone_ids, trips.USED_ZONE_IDS_SQL),
    (trips.trip_orphan_zone_ids, trips.ORPHAN_ZONE_IDS_SQL),
    (trips.zone_unused_ids, trips.UNUSED_ZONE_IDS_SQL),
    (trips.trip_zone_id_counts, trips.ZONE_ID_COUNTS_SQL),
    (trips.zone_integrity_report, trips.ZONE_INTEGRITY_SQL),
    (trips.trip_duplicate_rows, trips.DUPLICATE_TRIP_ROWS_SQL),
    (trips.reference_code_lists, trips.OBSERVED_CODE_LISTS_SQL),
    (trips.trip_rule_flags, trips.TRIP_RULE_FLAGS_SQL),
    (trips.trip_quality_report, trips.TRIP_QUALITY_REPORT_SQL),
    (trips.master_code_tables, trips.MASTER_CODE_TABLES_SQL),
    (trips.trips_expire_rows, trips.EXPIRED_TRIP_ROWS_SQL),
    (trips.trips_expire_columns, trips.EXPIRED_TRIP_COLUMNS_SQL),
    (zones.zone_master_cleanup, zones.CLEANED_ZONE_MASTER_SQL),
    (zones.zone_exact_duplicates, zones.ZONE_EXACT_DUPLICATES_SQL),
    (zones.borough_counts, zones.BOROUGH_COUNTS_SQL),
    (zones.master_dimensions, zones.MASTER_DIMENSIONS_SQL),
    (zones.zone_completeness, zones.ZONE_COMPLETENESS_SQL),
    (zones.zone_match_clusters, zones.ZONE_MATCH_CLUSTERS_SQL),
    (zones.zone_golden_records, zones.GOLDEN_ZONES_SQL),
    (zones.zone_merge_report, zones.ZONE_MERGE_REPORT_SQL),
    (zones.zone_duplicate_pairs, zones.ZONE_DUPLICATE_PAIRS_SQL),
    (zones.zone_id_crosswalk, zones.ZONE_ID_CROSSWALK_SQL),
    (zones.zone_golden_positional, zones.ZONE_GOLDEN_POSITIONAL_SQL),
    (zones.zone_golden_most_recent, zones.ZONE_GOLDEN_MOST_RECENT_SQL),
    (zones.zone_master_upsert, zones.ZONE_MASTER_UPSERT_SQL),
    (zones.publish_master_tables, zones.PUBLISHED_MASTER_COUNTS_SQL),
    (lake.zone_master_refresh, lake.ZONE_MASTER_REFRESH_SQL),
    (trips.trips_rekeyed, trips.REKEYED_TRIPS_SQL),
    (trips.trips_cleaned, trips.CLEANED_TRIPS_SQL),
    (trips.trips_rejected, trips.REJECTED_TRIPS_SQL),
    (trips.zones_standardized, trips.STANDARDIZED_ZONES_SQL),
    (trips.daily_metrics, trips.DAILY_METRICS_SQL),
    (trips.zone_analytics, trips.ZONE_ANALYTICS_SQL),
    (zones.zone_master_history, zones.ZONE_MASTER_HISTORY_SQL),
    (zones.zone_merge_sources, zones.ZONE_MERGE_SOURCES_SQL),
    (zones.zone_lineage_summary, zones.ZONE_LINEAGE_SUMMARY_SQL),
    (trips.trips_zone_at_pickup, trips.TRIPS_ZONE_AT_PICKUP_SQL),
    (trips.zone_travel_times, trips.ZONE_TRAVEL_TIMES_SQL),
    (glucose.glucose_low_episodes, glucose.LOW_EPISODES_SQL),
    (glucose.food_glucose_response, glucose.FOOD_RESPONSE_SQL),
    (glucose.cgm_sensor_sessions, glucose.SENSOR_SESSIONS_SQL),
    (glucose.glucose_hourly_profile, glucose.HOURLY_PROFILE_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, data_root, folder, job, sql):
    tables_dir = f"{data_root}/{folder}"
    assert_same_rows(job(spark, tables_dir), connect(tables_dir), sql)
