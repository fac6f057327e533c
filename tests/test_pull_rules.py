"""Stop rules of paged pulls, on hand-built pages (page cap 3)."""

from __future__ import annotations

from datetime import timedelta

from airlake.operators import pulls, readings
from tests.builders import BASE, body, hourly_result, pages_df


def _pages(spark):
    two, one = body([hourly_result(0), hourly_result(1)]), body([hourly_result(2)])
    empty = body([])
    rows = [
        # sensor 1: two rows, one row, empty page
        dict(sensor_id=1, page=1, body=two), dict(sensor_id=1, page=2, body=one),
        dict(sensor_id=1, page=3, body=empty),
        # sensor 2: rate limited on page 2, page 3 never counts
        dict(sensor_id=2, page=1, body=two),
        dict(sensor_id=2, page=2, status=429, body='{"detail":"Too many requests"}',
             quota_remaining=0),
        dict(sensor_id=2, page=3, body=two),
        # sensor 3: empty first page
        dict(sensor_id=3, page=1, body=empty),
        # sensor 4: more pages than the cap
        *[dict(sensor_id=4, page=p, body=one) for p in (1, 2, 3, 4)],
        # sensor 5: a cut body (made up for the test)
        dict(sensor_id=5, page=1, body=one), dict(sensor_id=5, page=2, body='{"meta":{"page":2},"res'),
        # sensor 6: page 2 never landed
        dict(sensor_id=6, page=1, body=one), dict(sensor_id=6, page=3, body=one),
    ]
    return pages_df(spark, rows)


def _report(spark):
    rows = pulls.pull_report(_pages(spark), max_pages=3).collect()
    return {r["sensor_id"]: r for r in rows}


def test_stop_reasons_and_counts(spark):
    report = _report(spark)
    expected = {1: (2, 3, "exhausted"), 2: (1, 2, "http_error"), 3: (0, 0, "exhausted"),
                4: (3, 3, "page_cap"), 5: (1, 1, "bad_body"), 6: (1, 1, "missing_page")}
    got = {s: (r["pages_accepted"], r["records"], r["stop_reason"]) for s, r in report.items()}
    assert got == expected


def test_last_status_is_the_stopping_page(spark):
    report = _report(spark)
    assert report[2]["last_status"] == 429 and report[2]["quota_remaining"] == 0
    assert report[4]["last_status"] == 200
    assert report[6]["last_status"] == 200


def test_flattened_rows_follow_accepted_pages(spark):
    rows = readings.flatten_hourly(_pages(spark), max_pages=3)
    counts = {r["sensor_id"]: r["count"] for r in rows.groupBy("sensor_id").count().collect()}
    assert counts == {1: 3, 2: 2, 4: 3, 5: 1, 6: 1}


def test_refetched_page_latest_landing_wins(spark):
    one = body([hourly_result(0)])
    rows = [
        dict(sensor_id=7, page=1, body=one),
        dict(sensor_id=7, page=2, status=500, body="error", fetched_at=BASE),
        dict(sensor_id=7, page=2, body=body([hourly_result(1), hourly_result(2)]),
             fetched_at=BASE + timedelta(days=2)),
        dict(sensor_id=7, page=3, body=body([])),
    ]
    report = pulls.pull_report(pages_df(spark, rows), max_pages=3).collect()[0]
    assert (report["pages_accepted"], report["records"], report["stop_reason"]) == (2, 3, "exhausted")


def test_pulls_are_separated_by_window_and_date_spelling(spark):
    one = body([hourly_result(0)])
    rows = [
        dict(sensor_id=8, page=1, body=one),
        dict(sensor_id=8, page=1, body=one, request={"date_from": "2024-02-01",
                                                      "date_to": "2024-02-02"}),
    ]
    report = pulls.pull_report(pages_df(spark, rows)).collect()
    windows = sorted((r["window_from"], r["window_to"]) for r in report)
    assert windows == [("2024-01-01T00:00:00Z", "2024-01-31T23:59:59Z"), ("2024-02-01", "2024-02-02")]
    assert all(r["stop_reason"] == "missing_page" for r in report)


def test_accepted_pages_lists_each_accepted_page(spark):
    got = pulls.accepted_pages(_pages(spark), max_pages=3).collect()
    assert sorted((r["sensor_id"], r["page"]) for r in got) == [
        (1, 1), (1, 2), (2, 1), (4, 1), (4, 2), (4, 3), (5, 1), (6, 1)]


def test_only_whole_json_bodies_count(spark):
    good = body([hourly_result(0)])
    bodies = [good, good.replace('"', "'"), good.replace('"value": 1.0', '"value": NaN'), good + "<html>",
              good + "," + good, '{"results":[1,2]}', "[]", None, good + "]", good + "] more",
              good + ',{"body_length":1}]', "]", f"{good}\n"]
    rows = pages_df(spark, [dict(sensor_id=i, page=1, body=b) for i, b in enumerate(bodies)])
    assert {r["sensor_id"]: r["n_results"] for r in pulls.accepted_pages(rows).collect()} == {0: 1, 5: 2, 12: 1}
    reasons = {r["sensor_id"]: r["stop_reason"] for r in pulls.pull_report(rows).collect()}
    assert {i for i, reason in reasons.items() if reason == "bad_body"} == set(range(len(bodies))) - {0, 5, 12}


def test_every_result_is_a_reading_even_if_it_is_no_object(spark):
    results = '{"results":[5,{"value":2.5},null,"text",[1]]}'
    rows = pages_df(spark, [dict(sensor_id=1, page=1, body=results)])
    values = [r["value"] for r in readings.flatten_hourly(rows).collect()]
    assert values == [None, 2.5, None, None, None]
    assert pulls.pull_report(rows).first()["records"] == len(values)
