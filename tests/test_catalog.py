"""Locations, boxes and the sensor catalog, on hand-built location pages."""

from __future__ import annotations

import json
import random

from airlake.operators import catalog
from tests.builders import pages_df


def _loc(i, lat, lon, sensors, **extra):
    loc = {"id": i, "name": f"site {i}", "sensors": [
        {"id": s, "parameter": {"name": p}} for s, p in sensors]}
    loc["coordinates"] = None if lat == "none" else {"latitude": lat, "longitude": lon}
    loc.update(extra)
    return loc


# Made-up locations covering box edges, case, null and zero coordinates.
LOCATIONS = [
    _loc(1, 34.05, -118.24, [(11, "pm25"), (12, "pm10"), (13, "pm25")]),
    _loc(2, 32.5, -124.5, [(21, "pm25")]),
    _loc(3, 42.005, -120.0, [(31, "pm25")]),
    _loc(4, 36.17, -115.14, [(41, "pm25"), (42, "PM25")]),
    _loc(5, 40.71, -74.01, [(51, "pm25")]),
    _loc(6, None, -120.0, [(61, "pm25")]),
    _loc(7, 0.0, 0.0, [(71, "pm25")]),
    _loc(8, 42.0, -114.0, []),
]


def _pages(spark):
    rows = [dict(endpoint="locations", page=1, request={"country": "US"},
                 body=json.dumps({"results": LOCATIONS}))]
    return pages_df(spark, rows)


def test_wide_and_tight_catalogs(spark):
    locs = catalog.locations(_pages(spark))
    wide = catalog.sensor_catalog(catalog.filter_bbox(locs, catalog.WIDE_BOX))
    tight = catalog.sensor_catalog(catalog.filter_bbox(locs, catalog.TIGHT_BOX))
    assert sorted(r["sensor_id"] for r in wide.collect()) == [11, 13, 21, 41]
    assert sorted(r["sensor_id"] for r in tight.collect()) == [11, 13, 31, 41]


def test_region_counts_count_locations_without_sensors(spark):
    got = {r["box"]: (r["locations"], r["sensors"])
           for r in catalog.region_counts(catalog.locations(_pages(spark))).collect()}
    assert got == {"wide": (4, 4), "tight": (3, 4)}


def test_zero_coordinates_are_values(spark):
    world = catalog.Box("world", -90, 90, -180, 180)
    got = catalog.filter_bbox(catalog.locations(_pages(spark)), world)
    ids = sorted(r["location_id"] for r in got.collect())
    assert 7 in ids and 6 not in ids


def test_latest_status_200_landing_wins(spark):
    old = json.dumps({"results": [_loc(1, 34.0, -118.0, [(11, "pm25")])]})
    new = json.dumps({"results": [_loc(2, 34.0, -118.0, [(21, "pm25")])]})
    rows = [dict(endpoint="locations", page=1, request={"country": "US"}, body=old),
            dict(endpoint="locations", page=1, request={"country": "US"}, body=new),
            dict(endpoint="locations", page=1, request={"country": "US"}, status=500, body="x")]
    got = catalog.locations(pages_df(spark, rows)).collect()
    assert [r["location_id"] for r in got] == [2]


def test_many_areas_at_once(spark):
    draw = random.Random(5)
    corners = [sorted(draw.uniform(-100, 100) for _ in range(2)) + sorted(draw.uniform(-190, 190) for _ in range(2)) for _ in range(300)]
    areas = [(i, "US", "pm25", *c) for i, c in enumerate(corners)] + [
        (300, "US", "pm25", None, None, None, None), (301, "US", "PM25", None, None, None, None), (302, "MX", "pm25", None, None, None, None),
        (303, "US", "pm25", 32.5, 42.0, -124.5, -114.0), (304, "US", "pm25", 42.0, 32.5, -124.5, -114.0)]
    df = spark.createDataFrame(areas, "area long, country string, pollutant string, south double, north double, west double, east double")
    got = catalog.sensors_in_areas(_pages(spark), df).select("area", "sensor_id").collect()
    expected = set()
    for area, country, pollutant, south, north, west, east in areas:
        for place in LOCATIONS:
            lat, lon = place["coordinates"]["latitude"], place["coordinates"]["longitude"]
            if lat is not None and country == "US" and (south is None or south <= lat <= north and west <= lon <= east):
                expected |= {(area, s["id"]) for s in place["sensors"] if s["parameter"]["name"] == pollutant}
    assert sorted(map(tuple, got)) == sorted(expected) and len(expected) > 100
