"""Jobs over the catalog endpoints: locations, sensors, parameters, countries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from airlake.operators import catalog
from airlake.plans import sql_fragments as sql
from airlake.plans.common import Run, pages, tight_catalog, wide_catalog


def discover_region_sensors(spark: SparkSession, root: str) -> DataFrame:
    """Find the PM2.5 sensors at US locations in the wide California box.

    Location pages are parsed with an explicit schema and the catalog is
    written as a table of the run, which later steps read back (its real
    size then drives the join strategy of the pull).
    """
    run = Run(spark, "discover_region_sensors")
    table = run.copy_table(wide_catalog(pages(spark, root)), "sensor_catalog")
    return spark.table(table)


def sensor_catalog_tight(spark: SparkSession, root: str) -> DataFrame:
    """The PM2.5 sensor catalog for the tight box."""
    return tight_catalog(pages(spark, root))


def locations_in_box(spark: SparkSession, root: str, box: catalog.Box) -> DataFrame:
    locs = catalog.filter_bbox(catalog.locations(pages(spark, root)), box)
    return locs.select("location_id", "name", "lat", "lon")


def locations_in_wide_box(spark: SparkSession, root: str) -> DataFrame:
    """US locations inside the wide California box, whatever their sensors."""
    return locations_in_box(spark, root, catalog.WIDE_BOX)


def locations_in_tight_box(spark: SparkSession, root: str) -> DataFrame:
    """US locations inside the tight California box."""
    return locations_in_box(spark, root, catalog.TIGHT_BOX)


def region_sensor_counts(spark: SparkSession, root: str) -> DataFrame:
    """Locations and PM2.5 sensors inside each California box."""
    return catalog.region_counts(catalog.locations(pages(spark, root)))


def us_pm25_locations(spark: SparkSession, root: str) -> DataFrame:
    """US locations listing a PM2.5 sensor, wherever they lie."""
    return catalog.pollutant_locations(catalog.locations(pages(spark, root)))


def parameter_catalog(spark: SparkSession, root: str) -> DataFrame:
    """The parameter list: id, name, displayName, units, description."""
    return catalog.parameter_catalog(pages(spark, root))


def country_list(spark: SparkSession, root: str) -> DataFrame:
    """The countries the API knows."""
    return catalog.country_list(pages(spark, root))


# Reference SQL (DuckDB, tables as views) stating what these jobs return.
DISCOVER_REGION_SENSORS_SQL = "WITH" + sql.WIDE_CATALOG_SQL + """
SELECT sensor_id, location_id, location_name, lat, lon FROM catalog"""

SENSOR_CATALOG_TIGHT_SQL = "WITH" + sql.TIGHT_CATALOG_SQL + """
SELECT sensor_id, location_id, location_name, lat, lon FROM catalog"""

LOCATIONS_IN_WIDE_BOX_SQL = "WITH" + sql.locations_sql() + """
SELECT location_id, name, lat, lon FROM locs
WHERE lat BETWEEN 32.5 AND 42.0 AND lon BETWEEN -124.5 AND -114.0"""

LOCATIONS_IN_TIGHT_BOX_SQL = "WITH" + sql.locations_sql() + """
SELECT location_id, name, lat, lon FROM locs
WHERE lat BETWEEN 32.53 AND 42.01 AND lon BETWEEN -124.48 AND -114.13"""

REGION_SENSOR_COUNTS_SQL = "WITH" + sql.locations_sql() + """,
per_loc AS (
  SELECT lat, lon,
         (SELECT count(*) FROM json_each(coalesce(sensors, '[]')) s
          WHERE s.value ->> '$.parameter.name' = 'pm25' AND s.value ->> '$.id' IS NOT NULL) AS n
  FROM locs)
SELECT 'wide' AS box, count(*) FILTER (WHERE lat BETWEEN 32.5 AND 42.0
                                         AND lon BETWEEN -124.5 AND -114.0) AS locations,
       coalesce(sum(n) FILTER (WHERE lat BETWEEN 32.5 AND 42.0
                               AND lon BETWEEN -124.5 AND -114.0), 0)::BIGINT AS sensors
FROM per_loc
UNION ALL
SELECT 'tight', count(*) FILTER (WHERE lat BETWEEN 32.53 AND 42.01 AND lon BETWEEN -124.48 AND -114.13),
       coalesce(sum(n) FILTER (WHERE lat BETWEEN 32.53 AND 42.01
                               AND lon BETWEEN -124.48 AND -114.13), 0)::BIGINT
FROM per_loc"""

US_PM25_LOCATIONS_SQL = "WITH" + sql.locations_sql() + """
SELECT location_id, name, lat AS latitude, lon AS longitude,
       coalesce(json_array_length(sensors), 0)::INTEGER AS n_sensors
FROM locs
WHERE EXISTS (SELECT 1 FROM json_each(coalesce(sensors, '[]')) s
              WHERE s.value ->> '$.parameter.name' = 'pm25')"""

PARAMETER_CATALOG_SQL = """
WITH latest AS (
  SELECT * FROM landed_pages WHERE endpoint = 'parameters'
  QUALIFY row_number() OVER (PARTITION BY page ORDER BY fetched_at DESC, response_id DESC) = 1)
SELECT (p.value ->> '$.id')::BIGINT AS id, p.value ->> '$.name' AS name,
       p.value ->> '$.displayName' AS displayName, p.value ->> '$.units' AS units,
       p.value ->> '$.description' AS description
FROM (SELECT * FROM latest WHERE status = 200) l, json_each(l.body, '$.results') p"""

COUNTRY_LIST_SQL = """
WITH latest AS (
  SELECT * FROM landed_pages WHERE endpoint = 'countries' AND status = 200
  QUALIFY row_number() OVER (PARTITION BY page ORDER BY fetched_at DESC, response_id DESC) = 1)
SELECT (c.value ->> '$.id')::BIGINT AS id, c.value ->> '$.code' AS code,
       c.value ->> '$.name' AS name
FROM latest l, json_each(l.body, '$.results') c"""
