"""Causes of missing hours, against a version that looks at every hour.

All sensors, pulls and values are made up for the tests.
"""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from airlake.operators import gaps
from tests.builders import body, hourly_result, pages_df

FIRST = datetime(2024, 1, 1, tzinfo=timezone.utc)


def page(sensor, number, hours=(), window=(None, None), **more):
    request = {k: v for k, v in zip(("datetime_from", "datetime_to"), window) if v is not None}
    return dict(sensor_id=sensor, page=number, body=body([hourly_result(h) for h in hours]), request=request, **more)


def gaps_of(spark, rows, sensors, hours):
    ids = spark.createDataFrame([(s,) for s in sensors], "sensor_id long")
    got = gaps.gaps_by_cause(ids, gaps.accepted_times(pages_df(spark, rows)), FIRST, hours).collect()
    return sorted((r.sensor_id, (r.gap_start - datetime(2024, 1, 1)) // timedelta(hours=1), r.gap_hours, r.cause) for r in got)


def test_causes_of_missing_hours(spark):
    day = ("2024-01-01T00:30:00Z", "2024-01-01T09:00:00Z")
    rows = [
        # Read to its end: what it lacks isn't there. Hour 0 begins before the window.
        page(1, 1, [2, 3, 5], day), page(1, 2, window=day),
        # Stopped by an error after hour 4; another pull, over all days, never got its first page.
        page(2, 1, [1, 4], ("2024-01-01", "2024-01-01")), page(2, 2, status=429, window=("2024-01-01", "2024-01-01")),
        page(2, 2, [9]),
        # Two failed pulls cover an hour; windows with an offset, an unreadable bound and no reading.
        page(3, 1, status=500, window=("2024-01-01T02:00:00+01:00", "no time")),
        dict(page(3, 1, window=("2024-01-01T05:00:00Z", "2024-01-01T06:00:00Z")), body="cut"),
    ]
    assert gaps_of(spark, rows, [1, 2, 3, 4], 30) == [
        (1, 0, 1, "not_requested"), (1, 1, 1, "no_data"), (1, 4, 1, "no_data"), (1, 6, 4, "no_data"), (1, 10, 20, "not_requested"),
        (2, 0, 1, "no_data"), (2, 2, 2, "no_data"), (2, 5, 19, "http_error"), (2, 24, 6, "missing_page"),
        (3, 0, 1, "not_requested"), (3, 1, 4, "http_error"), (3, 5, 2, "bad_body"), (3, 7, 23, "http_error"),
        (4, 0, 30, "not_requested")]


def test_gaps_and_present_hours_fill_the_range(spark):
    rows = [page(1, 1, [-3, 0, 0, 7, 40]), page(1, 2)]
    got = gaps_of(spark, rows, [1], 24)
    assert got == [(1, 1, 6, "no_data"), (1, 8, 16, "no_data")]
    assert gaps_of(spark, [], [1], 24) == [(1, 0, 24, "not_requested")]
