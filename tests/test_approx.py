"""Approximate statistics against exact answers on the same rows."""

from __future__ import annotations

from pyspark.sql import functions as F

from airlake.operators import approx, readings
from airlake.sources import tables


def test_distinct_hours_within_five_percent(spark, sf_mid):
    rows = readings.flatten_hourly(tables.landed_pages(spark, sf_mid))
    est = approx.approx_distinct_hours(rows)
    exact = (rows.where("datetime_from_utc is not null").groupBy("sensor_id")
             .agg(F.count_distinct("datetime_from_utc").alias("exact")))
    joined = est.join(exact, "sensor_id").collect()
    within = [abs(r["distinct_hours"] - r["exact"]) <= 0.05 * r["exact"] for r in joined]
    assert joined and sum(within) >= 0.95 * len(within)


def test_quantiles_are_values_with_close_ranks(spark, sf_mid):
    rows = readings.flatten_hourly(tables.landed_pages(spark, sf_mid))
    q = {r["sensor_id"]: r for r in approx.approx_value_quantiles(rows).collect()}
    values = {}
    for r in rows.where("value is not null").select("sensor_id", "value").collect():
        values.setdefault(r["sensor_id"], []).append(r["value"])
    for sensor, vals in values.items():
        vals.sort()
        n = len(vals)
        for col, p in (("p50", 0.5), ("p95", 0.95)):
            v = q[sensor][col]
            assert v in vals
            lo = sum(x < v for x in vals)
            hi = sum(x <= v for x in vals)
            assert lo - 0.01 * n - 1 <= p * n <= hi + 0.01 * n + 1
        assert q[sensor]["n_values"] == n


def test_top_sensors_by_count(spark, sf_mid):
    rows = readings.raw_measurements(tables.landed_pages(spark, sf_mid))
    top = approx.approx_top_sensors(rows).collect()
    exact = {r["sensor_id"]: r["count"] for r in rows.groupBy("sensor_id").count().collect()}
    n = sum(exact.values())
    assert [r["rank"] for r in top] == list(range(1, len(top) + 1))
    for r in top:
        assert abs(r["est_count"] - exact[r["sensor_id"]]) <= 0.001 * n
    heavy = {s for s, c in exact.items() if c > n / 10}
    assert heavy <= {r["sensor_id"] for r in top}
