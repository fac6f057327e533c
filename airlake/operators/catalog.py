"""Locations, sensor catalog, parameters and countries from landed catalog pages.

The catalog endpoints land a handful of pages: the latest landing of each
page is used. Positions are tested against a closed latitude/longitude box;
only a null coordinate is missing (0 is a value).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airlake import schemas
from airlake.sources.pages import for_endpoint, latest_landing, with_results


@dataclass(frozen=True)
class Box:
    """A closed latitude/longitude rectangle."""

    name: str
    south: float
    north: float
    west: float
    east: float


# The two California rectangles: the wide one the pull uses and the tight one
# the analysis uses. Neither contains the other.
WIDE_BOX = Box("wide", south=32.5, north=42.0, west=-124.5, east=-114.0)
TIGHT_BOX = Box("tight", south=32.53, north=42.01, west=-124.48, east=-114.13)


def location_pages(pages: DataFrame, country: str | None = "US") -> DataFrame:
    """Latest landing of each status-200 locations page of a country's requests."""
    rows = for_endpoint(pages, "locations").where(F.col("status") == 200)
    if country is not None:
        rows = rows.where(F.col("request").getItem("country") == F.lit(country))
    return latest_landing(rows, [F.col("request").getItem("country"), F.col("page")])


def locations(pages: DataFrame, country: str | None = "US") -> DataFrame:
    """One row per location element of the country's location pages, sensors nested."""
    rows = with_results(location_pages(pages, country), schemas.LOCATION_RESULT).select(
        F.explode("results").alias("loc"))
    return rows.select(
        F.col("loc.id").alias("location_id"), F.col("loc.name").alias("name"),
        F.col("loc.coordinates.latitude").alias("lat"),
        F.col("loc.coordinates.longitude").alias("lon"),
        F.col("loc.sensors").alias("sensors"), F.col("loc.datetimeLast").alias("datetimeLast"))


def in_box(box: Box, lat: str = "lat", lon: str = "lon"):
    """Both coordinates present and inside the closed box."""
    return (F.col(lat).isNotNull() & F.col(lon).isNotNull()
            & F.col(lat).between(box.south, box.north)
            & F.col(lon).between(box.west, box.east))


def filter_bbox(locs: DataFrame, box: Box = WIDE_BOX) -> DataFrame:
    """Locations with both coordinates inside the box, edges included."""
    return locs.where(in_box(box))


def _matching(sensors, pollutant: str):
    return F.filter(sensors, lambda s: (s.getField("parameter").getField("name") == pollutant)
                    & s.getField("id").isNotNull())


def sensor_catalog(locs: DataFrame, pollutant: str = "pm25") -> DataFrame:
    """One row per (sensor, location) whose parameter name is exactly ``pollutant``.

    The match is case-sensitive, sensors without an id are dropped, and a
    sensor listed under two locations gives two rows.
    """
    rows = locs.select("location_id", "name", "lat", "lon", "datetimeLast",
                       F.explode(_matching(F.col("sensors"), pollutant)).alias("s"))
    return rows.select(
        F.col("s.id").alias("sensor_id"), "location_id",
        F.col("name").alias("location_name"), "lat", "lon", "datetimeLast")


CELL_DEGREES = 10


def _cell(degrees, limit: int):
    """The cell of a coordinate; those beyond the earth's range lie in the outermost cells."""
    return F.floor(F.greatest(F.least(degrees, F.lit(float(limit))), F.lit(float(-limit))) / CELL_DEGREES)


def sensors_in_areas(pages: DataFrame, areas: DataFrame) -> DataFrame:
    """Each area with the sensors in it, each sensor once for an area.

    ``areas`` has ``country, pollutant, south, north, west, east`` and columns of its own. A
    null bound is none, but a sensor without both coordinates is nowhere. Places meet areas in
    the cells of a grid, so any number of areas is one join.
    """
    found = with_results(location_pages(pages, None), schemas.LOCATION_RESULT).select(
        F.col("request").getItem("country").alias("country"), F.explode("results").alias("loc"))
    places = found.select("country", F.col("loc.coordinates.latitude").alias("lat"), F.col("loc.coordinates.longitude").alias("lon"),
                          F.explode("loc.sensors").alias("s")).select(
        "country", F.col("s.parameter.name").alias("pollutant"), F.col("s.id").alias("sensor_id"), "lat", "lon",
        _cell(F.col("lat"), 90).alias("_row"), _cell(F.col("lon"), 180).alias("_column")).dropna(subset=["sensor_id", "lat", "lon"])

    def cells(low: str, high: str, limit: int):
        return F.explode(F.sequence(_cell(F.coalesce(low, F.lit(float(-limit))), limit), _cell(F.coalesce(high, F.lit(float(limit))), limit)))

    covered = areas.withColumn("_row", cells("south", "north", 90)).withColumn("_column", cells("west", "east", 180))
    inside = [F.coalesce(test, F.lit(True)) for test in (
        F.col("lat") >= F.col("south"), F.col("lat") <= F.col("north"), F.col("lon") >= F.col("west"), F.col("lon") <= F.col("east"))]
    met = covered.join(places, ["country", "pollutant", "_row", "_column"]).where(inside[0] & inside[1] & inside[2] & inside[3])
    return met.select("sensor_id", *areas.columns).distinct()


def region_counts(locs: DataFrame, boxes: tuple[Box, ...] = (WIDE_BOX, TIGHT_BOX),
                  pollutant: str = "pm25") -> DataFrame:
    """Per box: locations inside it, and their sensors of ``pollutant``.

    One pass over the locations computes every box at once; a location counts
    even when it has no matching sensor.
    """
    n_matching = F.coalesce(F.size(_matching(F.col("sensors"), pollutant)), F.lit(0))
    aggs = []
    for i, box in enumerate(boxes):
        inside = in_box(box)
        aggs.append(F.count_if(inside).alias(f"l{i}"))
        aggs.append(F.coalesce(F.sum(F.when(inside, n_matching)), F.lit(0)).alias(f"s{i}"))
    wide = locs.agg(*aggs)
    stacked = F.inline(F.array(*[
        F.struct(F.lit(box.name).alias("box"), F.col(f"l{i}").cast("bigint").alias("locations"),
                 F.col(f"s{i}").cast("bigint").alias("sensors"))
        for i, box in enumerate(boxes)]))
    return wide.select(stacked)


def pollutant_locations(locs: DataFrame, pollutant: str = "pm25") -> DataFrame:
    """Locations listing at least one sensor of ``pollutant``, sensors still nested."""
    has = F.exists(F.col("sensors"), lambda s: s.getField("parameter").getField("name") == pollutant)
    return locs.where(F.coalesce(has, F.lit(False))).select(
        "location_id", "name", F.col("lat").alias("latitude"), F.col("lon").alias("longitude"),
        F.coalesce(F.size("sensors"), F.lit(0)).cast("int").alias("n_sensors"))


def parameter_catalog(pages: DataFrame) -> DataFrame:
    """``id, name, displayName, units, description`` of the parameters list.

    Per page number the latest landing is used, and only if its status is 200.
    """
    latest = latest_landing(for_endpoint(pages, "parameters"), [F.col("page")])
    rows = with_results(latest.where(F.col("status") == 200), schemas.PARAMETER_RESULT).select(
        F.explode("results").alias("p"))
    return rows.select("p.id", "p.name", "p.displayName", "p.units", "p.description")


def country_list(pages: DataFrame) -> DataFrame:
    """``id, code, name`` of the countries list (latest status-200 landing per page)."""
    rows = for_endpoint(pages, "countries").where(F.col("status") == 200)
    latest = latest_landing(rows, [F.col("page")])
    return with_results(latest, schemas.COUNTRY_RESULT).select(F.explode("results").alias("c")).select("c.id", "c.code", "c.name")
