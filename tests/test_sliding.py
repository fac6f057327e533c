"""Sliding windows, time-weighted hours and the refresh, against brute force.

All requests, sensors and values are made up for the tests.
"""

from __future__ import annotations

import random
from datetime import datetime, timedelta

import pytest

from airlake import schemas
from airlake.operators import quality
from airlake.plans import load_jobs
from airlake.plans.common import Run
from tests.test_readings import _reading

START = datetime(2024, 1, 30)


def test_refresh_adds_revises_and_keeps(spark):
    page = lambda row, day, number=1: (*row, START + timedelta(days=day), number)
    stored = [_reading(1, 0, value=1.0), _reading(1, 1, value=2.0), _reading(1, 1, value=2.0), _reading(1, 2, value=3.0), _reading(1, 5, value=None)]
    landed = [page(_reading(1, 0, value=1.0), 1), page(_reading(1, 1, value=None), 9), page(_reading(1, 2, value=8.0), 1),
              page(_reading(1, 2, value=4.0), 2), page(_reading(1, 2, value=5.0), 2, 2), page(_reading(1, 3, value=None), 1), page(_reading(1, 5, value=6.0), 1)]
    new = spark.createDataFrame(landed, ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in schemas.READINGS) + ", fetched_at timestamp, response_id long")
    got = quality.refreshed_readings(spark.createDataFrame(stored, schemas.READINGS), new).collect()
    assert {r.datetime_from_utc.hour: (r.value, r.change) for r in got} == {
        0: (1.0, "kept"), 1: (2.0, "kept"), 2: (5.0, "revised"), 3: (None, "added"), 5: (6.0, "revised")}


def test_second_refresh_keeps_everything(spark, sf_small):
    run = Run(spark, "refresh")
    first, second = (load_jobs.refresh_stored_readings(spark, sf_small, run.table("readings")) for _ in range(2))
    assert {r["change"] for r in first.select("change").distinct().collect()} > {"added", "kept"}
    assert [r["change"] for r in second.select("change").distinct().collect()] == ["kept"]
    assert first.drop("change").exceptAll(second.drop("change")).isEmpty() and first.count() == second.count()
