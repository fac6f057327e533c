"""Each job against its DuckDB reference SQL, on the small data folders."""

from __future__ import annotations

import os

import pytest

from airlake.plans import catalog_jobs, ledger_jobs, pull_jobs, report_jobs
from tests.compare import bag_diff, duck_rows, duckdb_for, spark_rows

CASES = {
    "region_sensor_counts": (catalog_jobs.region_sensor_counts, catalog_jobs.REGION_SENSOR_COUNTS_SQL),
    "locations_in_wide_box": (catalog_jobs.locations_in_wide_box, catalog_jobs.LOCATIONS_IN_WIDE_BOX_SQL),
    "locations_in_tight_box": (catalog_jobs.locations_in_tight_box, catalog_jobs.LOCATIONS_IN_TIGHT_BOX_SQL),
    "us_pm25_locations": (catalog_jobs.us_pm25_locations, catalog_jobs.US_PM25_LOCATIONS_SQL),
    "parameter_catalog": (catalog_jobs.parameter_catalog, catalog_jobs.PARAMETER_CATALOG_SQL),
    "country_list": (catalog_jobs.country_list, catalog_jobs.COUNTRY_LIST_SQL),
    "accepted_pages": (pull_jobs.accepted_pages, pull_jobs.ACCEPTED_PAGES_SQL),
    "pull_report": (pull_jobs.pull_report, pull_jobs.PULL_REPORT_SQL),
    "flatten_hourly": (pull_jobs.flatten_hourly, pull_jobs.FLATTEN_HOURLY_SQL),
    "raw_measurements": (pull_jobs.raw_measurements, pull_jobs.RAW_MEASUREMENTS_SQL),
    "readings_in_range": (pull_jobs.readings_in_range, pull_jobs.READINGS_IN_RANGE_SQL),
    "hourly_backfill": (pull_jobs.hourly_backfill, pull_jobs.HOURLY_BACKFILL_SQL),
    "trial_first_five": (pull_jobs.trial_first_five, pull_jobs.TRIAL_FIRST_FIVE_SQL),
    "union_batches": (pull_jobs.union_batches, pull_jobs.UNION_BATCHES_SQL),
    "first_measurements": (pull_jobs.first_measurements, pull_jobs.FIRST_MEASUREMENTS_SQL),
    "page_result_counts": (pull_jobs.page_result_counts, pull_jobs.PAGE_RESULT_COUNTS_SQL),
    "malformed_pages": (pull_jobs.malformed_pages, pull_jobs.MALFORMED_PAGES_SQL),
    "refetched_pages": (pull_jobs.refetched_pages, pull_jobs.REFETCHED_PAGES_SQL),
    "http_status_summary": (pull_jobs.http_status_summary, pull_jobs.HTTP_STATUS_SUMMARY_SQL),
    "request_rate_peaks": (pull_jobs.request_rate_peaks, pull_jobs.REQUEST_RATE_PEAKS_SQL),
    "quota_report": (pull_jobs.quota_report, pull_jobs.QUOTA_REPORT_SQL),
    "csv_round_trip": (pull_jobs.csv_round_trip, pull_jobs.FLATTEN_HOURLY_SQL),
    "parquet_round_trip": (pull_jobs.parquet_round_trip, pull_jobs.FLATTEN_HOURLY_SQL),
    "coverage_report": (report_jobs.coverage_report, report_jobs.COVERAGE_REPORT_SQL),
    "coverage_report_tight": (report_jobs.coverage_report_tight, report_jobs.COVERAGE_REPORT_TIGHT_SQL),
    "coverage_by_month": (report_jobs.coverage_by_month, report_jobs.COVERAGE_BY_MONTH_SQL),
    "location_coverage": (report_jobs.location_coverage, report_jobs.LOCATION_COVERAGE_SQL),
    "missing_hour_gaps": (report_jobs.missing_hour_gaps, report_jobs.MISSING_HOUR_GAPS_SQL),
    "sensor_hour_gaps_by_cause": (report_jobs.sensor_hour_gaps_by_cause, report_jobs.SENSOR_HOUR_GAPS_BY_CAUSE_SQL),
    "records_per_sensor": (report_jobs.records_per_sensor, report_jobs.RECORDS_PER_SENSOR_SQL),
    "dataset_shape": (report_jobs.dataset_shape, report_jobs.DATASET_SHAPE_SQL),
    "top_sensors": (report_jobs.top_sensors, report_jobs.TOP_SENSORS_SQL),
    "table_preview": (report_jobs.table_preview, report_jobs.TABLE_PREVIEW_SQL),
    "daily_sensor_means": (report_jobs.daily_sensor_means, report_jobs.DAILY_SENSOR_MEANS_SQL),
    "hourly_mean_from_measurements": (report_jobs.hourly_mean_from_measurements,
                                      report_jobs.HOURLY_MEAN_FROM_MEASUREMENTS_SQL),
    "value_quality_summary": (report_jobs.value_quality_summary, report_jobs.VALUE_QUALITY_SUMMARY_SQL),
    "unit_inventory": (report_jobs.unit_inventory, report_jobs.UNIT_INVENTORY_SQL),
    "dst_repeated_local_hours": (report_jobs.dst_repeated_local_hours,
                                 report_jobs.DST_REPEATED_LOCAL_HOURS_SQL),
    "duplicate_reading_keys": (report_jobs.duplicate_reading_keys, report_jobs.DUPLICATE_READING_KEYS_SQL),
    "revised_values": (report_jobs.revised_values, report_jobs.REVISED_VALUES_SQL),
    "late_readings": (report_jobs.late_readings, report_jobs.LATE_READINGS_SQL),
    "recent_jobs": (ledger_jobs.recent_jobs, ledger_jobs.RECENT_JOBS_SQL),
    "job_current_state": (ledger_jobs.job_current_state, ledger_jobs.JOB_CURRENT_STATE_SQL),
    "ledger_validation": (ledger_jobs.ledger_validation, ledger_jobs.LEDGER_VALIDATION_SQL),
    "start_job_tracking": (ledger_jobs.start_job_tracking, ledger_jobs.START_JOB_TRACKING_SQL),
}

FOLDERS = ["sf0.001", "odd"]


@pytest.fixture(scope="module", params=FOLDERS)
def folder(request):
    path = os.path.join(os.environ["TEST_DATA_DIR"], request.param)
    if not os.path.isdir(path):
        path = os.path.join(os.path.dirname(os.environ["TEST_DATA_DIR"].rstrip("/")), request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} folder")
    return path


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_reference_sql(spark, folder, name):
    job, sql = CASES[name]
    expected = duck_rows(duckdb_for(folder), sql)
    got = spark_rows(job(spark, folder))
    assert bag_diff(got, expected) == ""


def test_ordered_reports_keep_their_order(spark, sf_small):
    con = duckdb_for(sf_small)
    for job, sql in (CASES["top_sensors"], CASES["table_preview"], CASES["recent_jobs"],
                     CASES["records_per_sensor"]):
        assert spark_rows(job(spark, sf_small)) == duck_rows(con, sql)
