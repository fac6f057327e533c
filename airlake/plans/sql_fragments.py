"""Shared pieces of the DuckDB reference SQL that the tests compare jobs against.

The reference SQL restates each job's rules in plain SQL over the input
tables, registered as views under their table names. It is a second,
independent statement of what a job returns, not a way to run the job.
"""

from __future__ import annotations

READING_COLUMNS_SQL = (
    "sensor_id, value, units, pollutant, datetime_from_utc, datetime_from_local, "
    "datetime_to_utc, datetime_to_local, coverage_pct")

# Result count of a body: null unless it is JSON with a results array.
RESULT_COUNT_SQL = (
    "CASE WHEN json_valid(body) AND json_type(body, '$.results') = 'ARRAY' "
    "THEN json_array_length(body, '$.results')::INTEGER END")


def page_rules_sql(endpoint: str) -> str:
    """CTEs ``meta`` and ``outcome``: landed pages of an endpoint with their outcome."""
    return f"""
meta AS (
  SELECT response_id, endpoint, sensor_id, page, status, quota_remaining, fetched_at, body,
         coalesce(request['datetime_from'], request['date_from']) AS window_from,
         coalesce(request['datetime_to'], request['date_to']) AS window_to,
         {RESULT_COUNT_SQL} AS n_results
  FROM landed_pages WHERE endpoint = '{endpoint}'),
latest AS (
  SELECT * FROM meta
  QUALIFY row_number() OVER (PARTITION BY endpoint, sensor_id, window_from, window_to, page
                             ORDER BY fetched_at DESC, response_id DESC) = 1),
in_range AS (
  SELECT *, (status <> 200 OR n_results IS NULL OR n_results = 0) AS bad
  FROM latest WHERE page BETWEEN 1 AND 100),
stops AS (
  SELECT endpoint, sensor_id, window_from, window_to,
         min(CASE WHEN bad THEN page END) AS first_bad
  FROM in_range GROUP BY ALL),
gaps AS (
  SELECT endpoint, sensor_id, window_from, window_to,
         min(CASE WHEN page <> pos THEN pos END) AS first_missing
  FROM (SELECT *, row_number() OVER (PARTITION BY endpoint, sensor_id, window_from, window_to
                                     ORDER BY page) AS pos FROM in_range)
  GROUP BY ALL),
outcome AS (
  SELECT r.*,
         r.page < least(coalesce(s.first_bad, 101), coalesce(g.first_missing, 101)) AS accepted,
         r.page = s.first_bad AND (g.first_missing IS NULL OR g.first_missing > r.page) AS stops
  FROM in_range r
  JOIN stops s ON r.endpoint = s.endpoint AND r.sensor_id IS NOT DISTINCT FROM s.sensor_id
       AND r.window_from IS NOT DISTINCT FROM s.window_from
       AND r.window_to IS NOT DISTINCT FROM s.window_to
  JOIN gaps g ON r.endpoint = g.endpoint AND r.sensor_id IS NOT DISTINCT FROM g.sensor_id
       AND r.window_from IS NOT DISTINCT FROM g.window_from
       AND r.window_to IS NOT DISTINCT FROM g.window_to)"""


def readings_sql(endpoint: str) -> str:
    """CTEs up to ``readings``: accepted results of an endpoint as reading rows."""
    return page_rules_sql(endpoint) + f""",
readings AS (
  SELECT o.sensor_id,
         TRY_CAST(j.value ->> '$.value' AS DOUBLE) AS value,
         j.value ->> '$.parameter.units' AS units,
         j.value ->> '$.parameter.name' AS pollutant,
         TRY_CAST(j.value ->> '$.period.datetimeFrom.utc' AS TIMESTAMPTZ) AS datetime_from_utc,
         j.value ->> '$.period.datetimeFrom.local' AS datetime_from_local,
         TRY_CAST(j.value ->> '$.period.datetimeTo.utc' AS TIMESTAMPTZ) AS datetime_to_utc,
         j.value ->> '$.period.datetimeTo.local' AS datetime_to_local,
         TRY_CAST(j.value ->> '$.coverage.percentCoverage' AS DOUBLE) AS coverage_pct
  FROM (SELECT * FROM outcome WHERE accepted) o, json_each(o.body, '$.results') j)"""


def locations_sql(country: str = "US") -> str:
    """CTE ``locs``: location elements of the latest status-200 pages of a country."""
    return f"""
loc_pages AS (
  SELECT * FROM landed_pages
  WHERE endpoint = 'locations' AND status = 200 AND request['country'] = '{country}'
  QUALIFY row_number() OVER (PARTITION BY page ORDER BY fetched_at DESC, response_id DESC) = 1),
locs AS (
  SELECT (l.value ->> '$.id')::BIGINT AS location_id, l.value ->> '$.name' AS name,
         TRY_CAST(l.value ->> '$.coordinates.latitude' AS DOUBLE) AS lat,
         TRY_CAST(l.value ->> '$.coordinates.longitude' AS DOUBLE) AS lon,
         l.value -> '$.sensors' AS sensors, l.value -> '$.datetimeLast' AS datetime_last
  FROM loc_pages p, json_each(p.body, '$.results') l)"""


def catalog_sql(south: float, north: float, west: float, east: float) -> str:
    """CTE ``catalog``: pm25 sensors of US locations inside a closed box."""
    return locations_sql() + f""",
catalog AS (
  SELECT (s.value ->> '$.id')::BIGINT AS sensor_id, location_id, name AS location_name, lat, lon
  FROM locs, json_each(locs.sensors) s
  WHERE lat IS NOT NULL AND lon IS NOT NULL
    AND lat BETWEEN {south} AND {north} AND lon BETWEEN {west} AND {east}
    AND s.value ->> '$.parameter.name' = 'pm25' AND s.value ->> '$.id' IS NOT NULL)"""


WIDE_CATALOG_SQL = catalog_sql(32.5, 42.0, -124.5, -114.0)
TIGHT_CATALOG_SQL = catalog_sql(32.53, 42.01, -124.48, -114.13)


def backfill_sql(catalog: str = WIDE_CATALOG_SQL) -> str:
    """CTEs up to ``backfill``: catalog sensors' hourly readings in the backfill range."""
    return readings_sql("hours") + "," + catalog + """,
backfill AS (
  SELECT * FROM readings
  WHERE sensor_id IN (SELECT sensor_id FROM catalog)
    AND datetime_from_utc BETWEEN TIMESTAMPTZ '2016-01-01 00:00:00+00'
                              AND TIMESTAMPTZ '2025-07-31 23:59:59+00')"""
