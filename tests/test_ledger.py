"""Job ledger rows: start, close, current state and validation."""

from __future__ import annotations

from datetime import datetime

from airlake import schemas
from airlake.operators import ledger


def _requests(spark):
    rows = [(1, "pm25_daily_push", datetime(2024, 1, 2, 3, 4, 5), "n", None),
            (2, "   ", datetime(2024, 1, 2, 3, 4, 6), None, None),
            (3, None, datetime(2024, 1, 2, 3, 4, 7), None, None),
            (5, "\t\n", datetime(2024, 1, 2, 3, 4, 7), None, None),
            (4, "Backfill", datetime(2024, 1, 2, 3, 4, 5), None, "chosen-id")]
    return spark.createDataFrame(
        rows, "request_id bigint, job_name string, requested_at timestamp, notes string, job_id string")


def test_start_rows_and_rejections(spark):
    rows, rejected = ledger.start_rows(_requests(spark))
    got = {r["request_id"]: r for r in rows.collect()}
    assert got[1]["job_id"] == "job_20240102_030405" and got[1]["status"] == "RUNNING"
    assert got[1]["end_time"] is None
    assert got[4]["job_id"] == "chosen-id"
    assert sorted(r["request_id"] for r in rejected.collect()) == [2, 3, 5]


def _ledger(spark):
    t = datetime
    rows = [("j1", "a", t(2024, 1, 1), None, "RUNNING", None, None, None, None, None),
            ("j1", "a", t(2024, 1, 1), t(2024, 1, 1, 1), "SUCCESS", None, None, 5, None, None),
            ("j2", "b", t(2024, 1, 2), None, "RUNNING", None, None, None, None, None),
            ("j3", None, t(2024, 1, 3), None, "RUNNING", None, None, None, None, None)]
    return spark.createDataFrame(rows, schemas.LEDGER)


def test_current_state_prefers_closing_rows(spark):
    got = {r["job_id"]: r["status"] for r in ledger.current_state(_ledger(spark)).collect()}
    assert got == {"j1": "SUCCESS", "j2": "RUNNING", "j3": "RUNNING"}


def test_closing_rows_normalise_status_and_reject_unknown_jobs(spark):
    t = datetime
    outcomes = spark.createDataFrame(
        [(1, "j2", t(2024, 1, 2, 5), " success ", None, 3, None, None),
         (2, "j2", t(2024, 1, 2, 4), "FAILED", "boom", None, None, None),
         (3, "nope", t(2024, 1, 2, 5), "SUCCESS", None, 1, None, None),
         (4, "j1", t(2024, 1, 2, 5), "maybe", None, 1, None, None)],
        "outcome_id bigint, job_id string, ended_at timestamp, status string, error_message string, "
        "rows_inserted bigint, source_start_time timestamp, source_end_time timestamp")
    rows, rejected = ledger.closing_rows(outcomes, _ledger(spark))
    closing = rows.collect()
    assert [(r["job_id"], r["status"], r["rows_inserted"], r["job_name"]) for r in closing] == [
        ("j2", "SUCCESS", 3, "b")]
    assert sorted(r["outcome_id"] for r in rejected.collect()) == [3, 4]


def test_validation_names_first_missing_field(spark):
    _, bad = ledger.validate(_ledger(spark))
    assert [(r["job_id"], r["reason"]) for r in bad.collect()] == [("j3", "job_name")]


def test_equal_end_times_prefer_a_final_status(spark):
    end = datetime(2024, 1, 2)
    rows = [("j", "a", datetime(2024, 1, 1, 5), end, "RUNNING", None, None, None, None, None),
            ("j", "a", datetime(2024, 1, 1), end, "SUCCESS", None, None, 5, None, None)]
    state = ledger.current_state(spark.createDataFrame(rows, schemas.LEDGER)).collect()
    assert [r["status"] for r in state] == ["SUCCESS"]


def test_a_job_without_a_start_time_can_be_closed(spark):
    jobs = spark.createDataFrame([("j", "a", None, None, "RUNNING", None, None, None, None, None)], schemas.LEDGER)
    outcomes = spark.createDataFrame(
        [(1, "j", datetime(2024, 1, 2), "SUCCESS", None, 3, None, None)],
        "outcome_id bigint, job_id string, ended_at timestamp, status string, error_message string, "
        "rows_inserted bigint, source_start_time timestamp, source_end_time timestamp")
    rows, rejected = ledger.closing_rows(outcomes, jobs)
    assert [(r["job_id"], r["job_name"]) for r in rows.collect()] == [("j", "a")] and rejected.count() == 0
