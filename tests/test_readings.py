"""Flattening, time parsing and coverage on hand-built readings."""

from __future__ import annotations

from datetime import datetime

from airlake import schemas
from airlake.operators import coverage, readings
from tests.builders import body, hourly_result, pages_df


def _flatten(spark, results):
    rows = [dict(sensor_id=1, page=1, body=body(results)), dict(sensor_id=1, page=2, body=body([]))]
    return readings.flatten_hourly(pages_df(spark, rows)).collect()


def test_absent_and_null_period_give_null_times(spark):
    got = _flatten(spark, [hourly_result(0, period=False), hourly_result(1, period=None)])
    assert len(got) == 2
    assert all(r["datetime_from_utc"] is None and r["datetime_to_local"] is None for r in got)


def test_z_and_offset_texts_give_the_same_instant(spark):
    a, b = hourly_result(0), hourly_result(0)
    b["period"]["datetimeFrom"]["utc"] = b["period"]["datetimeFrom"]["utc"].replace("Z", "+00:00")
    got = _flatten(spark, [a, b])
    assert got[0]["datetime_from_utc"] == got[1]["datetime_from_utc"] == datetime(2024, 1, 1, 0, 0)


def test_repeated_autumn_hour_keeps_local_text(spark):
    first = hourly_result(8, day="2016-11-06")
    first["period"]["datetimeFrom"]["local"] = "2016-11-06T01:00:00-07:00"
    second = hourly_result(9, day="2016-11-06")
    second["period"]["datetimeFrom"]["local"] = "2016-11-06T01:00:00-08:00"
    got = sorted(_flatten(spark, [first, second]), key=lambda r: r["datetime_from_utc"])
    assert [r["datetime_from_utc"].hour for r in got] == [8, 9]
    assert [r["datetime_from_local"] for r in got] == ["2016-11-06T01:00:00-07:00",
                                                        "2016-11-06T01:00:00-08:00"]


def test_values_and_units_pass_through_uncleaned(spark):
    # A sentinel, a negative and an escaped unit text, made up for the test.
    results = [hourly_result(0, value=-999), hourly_result(1, value=-5.0, units="µg/m³"),
               hourly_result(2, value=None, name="PM25")]
    got = _flatten(spark, results)
    assert [r["value"] for r in got] == [-999.0, -5.0, None]
    assert {r["units"] for r in got} == {"µg/m³"}
    assert got[2]["pollutant"] == "PM25"


def _reading(sensor, hour, value=1.0, local="x"):
    ts = datetime(2024, 1, 1, hour)
    return (sensor, value, "u", "pm25", ts, local, ts, local, 100.0)


def test_coverage_counts_rows_with_local_time(spark):
    rows = ([_reading(1, h) for h in range(5)]
            + [_reading(2, 0), _reading(2, 0), _reading(2, 1, value=None)]
            + [_reading(3, 0, value=-5.0, local=None)])
    df = spark.createDataFrame(rows, schemas.READINGS)
    got = coverage.sensor_coverage(df, "2024-01-01T00:00:00Z", "2024-01-01T04:00:00Z").collect()
    assert [(r["sensor_id"], r["observations"], r["max_expected"], r["presence_pct"]) for r in got] == [
        (1, 5, 4, 125.0), (2, 3, 4, 75.0), (3, 0, 4, 0.0)]


def test_empty_input_keeps_schema(spark):
    empty = spark.createDataFrame([], schemas.READINGS)
    shape = coverage.dataset_shape(empty).collect()[0]
    assert (shape["n_rows"], shape["n_columns"]) == (0, 9)
    assert readings.union_batches(empty, empty).schema == empty.schema


def test_time_range_is_closed_and_drops_null_times(spark):
    rows = [_reading(1, 0), _reading(1, 3), (1, 1.0, "u", "p", None, None, None, None, None)]
    df = spark.createDataFrame(rows, schemas.READINGS)
    got = readings.filter_time_range(df, "2024-01-01T00:00:00Z", "2024-01-01T03:00:00Z").count()
    assert got == 2
    assert readings.filter_time_range(df).count() == 3


def test_missing_hour_gaps(spark):
    df = spark.createDataFrame([_reading(1, 0), _reading(1, 1), _reading(1, 5), _reading(1, 5)],
                               schemas.READINGS)
    got = coverage.missing_hour_gaps(df).collect()
    assert [(r["gap_start"].hour, r["gap_hours"]) for r in got] == [(2, 3)]
