"""Lasting tables, and the catch-up against a replay of every day.

All sensors, pages and values of the small cases are made up for the tests.
"""

from __future__ import annotations

from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from airlake import schemas
from airlake.operators import missed_runs, pulls, readings, storage
from airlake.plans import load_jobs
from airlake.plans.common import Run, pages
from tests.builders import BASE, body, hourly_result, pages_df


def rows_of(df):
    return sorted(map(repr, df.select(*schemas.READING_COLUMNS).collect()))


@pytest.fixture(scope="module")
def replayed(spark, sf_small):
    """The table after an append for each day, and how many rows each appended."""
    run = Run(spark, "replay")
    table, landed = load_jobs.readings_table(spark, sf_small, run), pages(spark, sf_small).where("endpoint = 'hours'")
    days = sorted(r[0] for r in landed.select(F.to_date("fetched_at")).distinct().collect())
    counts = {}
    for day in days:
        batch = readings.flatten_hourly(landed.where(F.to_date("fetched_at") <= F.lit(day)))
        counts[day] = storage.append_new(spark, batch, table, run.path(f"day-{day}")).rows_inserted
    return table, counts


def test_catch_up_equals_a_run_each_day(spark, sf_small, replayed):
    table, counts = replayed
    run = Run(spark, "catch_up")
    names = run.table("readings"), run.table("runs")
    report = load_jobs.catch_up_runs(spark, sf_small, *names).collect()
    assert {r.run_date: r.rows_inserted for r in report} == counts
    assert rows_of(spark.table(names[0])) == rows_of(spark.table(table))
    assert max(r.table_rows for r in report) == spark.table(table).count()
    own = spark.table(names[1]).where("job_name = 'catch_up_runs'").groupBy("status").count().collect()
    assert {r["status"]: r["count"] for r in own} == {"RUNNING": len(counts), "SUCCESS": len(counts)}
    assert sum(r.rows_inserted for r in load_jobs.catch_up_runs(spark, sf_small, *names).collect()) == 0


def test_catch_up_goes_on_where_it_stopped(spark, sf_small, replayed):
    table, counts = replayed
    run = Run(spark, "catch_up")
    names, stop = (run.table("readings"), run.table("runs")), sorted(counts)[len(counts) // 2]
    first = load_jobs.catch_up_runs(spark, sf_small, *names, until=stop).collect()
    rest = load_jobs.catch_up_runs(spark, sf_small, *names, since=stop + timedelta(days=1)).collect()
    assert {r.run_date: r.rows_inserted for r in first + rest} == counts
    assert rows_of(spark.table(names[0])) == rows_of(spark.table(table))


def test_refetched_pages_count_from_day_to_day(spark):
    def page(number, day, *results, **more):
        return dict(sensor_id=1, page=number, body=body(list(results)), fetched_at=BASE + timedelta(days=day), **more)

    landed = pages_df(spark, [
        page(1, 0, hourly_result(0, 1.0)), page(1, 3, hourly_result(0, 9.0), hourly_result(5)),
        page(2, 1, status=500), page(2, 2, hourly_result(1, 2.0)), page(2, 2, hourly_result(1, 1.0), hourly_result(2)),
        page(3, 0, hourly_result(3)), page(2, 4, status=500)])
    parsed = pulls.landed_readings(landed)
    found = lambda since: {(r.datetime_from_utc.hour, r.value): (r.run_date - BASE.date()).days
                           for r in missed_runs.first_counted(parsed, since).collect()}
    assert found(BASE.date()) == {(0, 1.0): 0, (1, 1.0): 2, (2, 1.0): 2, (3, 1.0): 2, (5, 1.0): 3}
    assert found(date(2030, 1, 1)) == {(0, 9.0): (date(2030, 1, 1) - BASE.date()).days, (5, 1.0): (date(2030, 1, 1) - BASE.date()).days}


def test_daily_jobs_share_a_lasting_table(spark, sf_small):
    run = Run(spark, "two-days")
    names = run.table("readings"), run.table("runs")
    first, second = (load_jobs.daily_run(spark, sf_small, *names).first() for _ in range(2))
    assert first["rows_inserted"] > 0 and (second["status"], second["rows_inserted"]) == ("SUCCESS", 0)
    assert load_jobs.push_new_readings(spark, sf_small, *names).count() == 0
    assert load_jobs.daily_latest_pull(spark, sf_small, names[0]).where("datetime_from_utc is not null").count() == 0
    assert spark.table(names[1]).where("job_name = 'daily_run'").count() == 4


def test_appends_read_only_the_months_of_the_batch(spark, sf_small):
    run = Run(spark, "months")
    table = load_jobs.readings_table(spark, sf_small, run, run.table("readings"))
    month = spark.table(table).agg(F.max("month")).first()[0]
    batch = storage.materialize(spark.table(table).where(F.col("month") == month).select(*schemas.READING_COLUMNS), run.path("one"))
    files = storage.stored_beside(spark, table, batch).select(F.input_file_name()).distinct().collect()
    plan = storage.stored_beside(spark, table, batch)._jdf.queryExecution().executedPlan().toString()
    assert files and all(f"month={month}" in f[0] for f in files) and "PartitionFilters: [isnotnull(month" in plan


def test_failed_daily_run_is_reported(spark, sf_small, monkeypatch):
    def fail(*_):
        raise RuntimeError("no space left")     # made up for the test
    monkeypatch.setattr(storage, "append_new", fail)
    run = Run(spark, "failing")
    names = run.table("readings"), run.table("runs")
    assert tuple(load_jobs.daily_run(spark, sf_small, *names).first()) == ("FAILED", 0, None, None)
    assert spark.table(names[1]).where("error_message = 'no space left'").count() == 1
