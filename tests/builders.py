"""Small hand-built inputs for edge-case tests.

All sensors, locations, values and texts here are made up for the tests.
"""

from __future__ import annotations

import json
from datetime import datetime, timedelta

from airlake import schemas

BASE = datetime(2025, 8, 1, 2, 0, 0)


def hourly_result(hour: int, value=1.0, units="µg/m³", name="pm25", day="2024-01-01",
                  offset="-08:00", period=True):
    start = datetime.fromisoformat(f"{day}T00:00:00") + timedelta(hours=hour)
    end = start + timedelta(hours=1)
    local_start = start - timedelta(hours=8)
    local_end = end - timedelta(hours=8)
    result = {"value": value, "parameter": {"id": 2, "name": name, "units": units}}
    if period is True:
        result["period"] = {
            "label": "1hour", "interval": "01:00:00",
            "datetimeFrom": {"utc": start.isoformat() + "Z",
                             "local": local_start.isoformat() + offset},
            "datetimeTo": {"utc": end.isoformat() + "Z", "local": local_end.isoformat() + offset}}
    elif period is None:
        result["period"] = None
    result["coverage"] = {"percentCoverage": 100.0}
    return result


def body(results) -> str:
    return json.dumps({"meta": {"page": 1}, "results": results})


def landed(rows) -> list[tuple]:
    """Landed-page tuples from dicts with defaults for the fields a test omits."""
    out = []
    for i, r in enumerate(rows, start=1):
        request = dict(r.get("request", {"datetime_from": "2024-01-01T00:00:00Z",
                                          "datetime_to": "2024-01-31T23:59:59Z"}))
        request.setdefault("page", str(r["page"]))
        out.append((r.get("response_id", i), r.get("endpoint", "hours"), r.get("sensor_id"),
                    r["page"], request, r.get("status", 200), 60, r.get("quota_remaining", 50),
                    30, r.get("fetched_at", BASE + timedelta(seconds=i)), r.get("body")))
    return out


def pages_df(spark, rows):
    return spark.createDataFrame(landed(rows), schemas.LANDED_PAGES)
