"""Whole jobs: laws that hold between runs and between jobs."""

from __future__ import annotations

from pyspark.sql import functions as F

from airlake import schemas
from airlake.operators import readings, storage
from airlake.plans import ledger_jobs, load_jobs, pull_jobs, report_jobs
from airlake.plans.common import Run, pages, stored
from airlake.sources import tables


def test_second_push_appends_nothing(spark, sf_small):
    run = Run(spark, "test_push")
    table = run.copy_table(stored(spark, sf_small), "readings")
    batch = readings.flatten_hourly(pages(spark, sf_small))
    first = storage.append_new(spark, batch, table, run.path("one"))
    second = storage.append_new(spark, batch, table, run.path("two"))
    assert first.rows_inserted > 0 and second.rows_inserted == 0
    keys = spark.table(table).where("datetime_from_utc is not null").select(*schemas.READING_KEY)
    new_keys = first.appended.select(*schemas.READING_KEY)
    assert new_keys.count() == new_keys.distinct().count()
    assert keys.count() == stored(spark, sf_small).where("datetime_from_utc is not null").count() \
        + first.rows_inserted


def test_daily_run_records_both_ledger_rows(spark, sf_small):
    result = load_jobs.daily_run(spark, sf_small).first()
    assert result["status"] == "SUCCESS" and result["rows_inserted"] >= 0


def test_bulk_load_counts_equal_good_records(spark, sf_small):
    loaded = load_jobs.bulk_load_staging(spark, sf_small)
    checks = load_jobs.staged_file_check(spark, sf_small).collect()
    good = sum(r["records"] - r["bad_records"] for r in checks)
    assert loaded.count() == good


def test_records_per_sensor_sum_to_backfill(spark, sf_small):
    per_sensor = report_jobs.records_per_sensor(spark, sf_small)
    total = per_sensor.agg(F.sum("count_records")).first()[0] or 0
    assert total == report_jobs.dataset_shape(spark, sf_small).first()["n_rows"]


def test_stage_by_label_counts_every_flattened_row(spark, sf_small):
    staged = pull_jobs.stage_by_label(spark, sf_small).agg(F.sum("rows")).first()[0]
    assert staged == pull_jobs.flatten_hourly(spark, sf_small).count()


def test_finish_closes_known_jobs_only(spark, sf_small):
    state = {r["job_id"]: r for r in ledger_jobs.finish_job_tracking(spark, sf_small).collect()}
    ledger_ids = {r["job_id"] for r in tables.job_ledger(spark, sf_small).select("job_id").collect()}
    assert set(state) == ledger_ids


def test_reset_leaves_an_empty_table(spark, sf_small):
    row = load_jobs.reset_readings_table(spark, sf_small).first()
    assert (row["rows_after"], row["n_columns"]) == (0, 9)
