"""Reports: coverage, volumes, quality checks and approximate statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airlake.functions import parse_utc_literal, whole_hours_between
from airlake.operators import approx, coverage, gaps, history, neighbours, pulls, quality, readings, sliding, storage
from airlake.plans import sql_fragments as sql
from airlake.plans.common import Run, backfill_rows, pages, stored, wide_catalog


def coverage_report(spark: SparkSession, root: str) -> DataFrame:
    """How complete each wide-box PM2.5 sensor's hourly history is over the backfill."""
    return coverage.sensor_coverage(backfill_rows(spark, root))


def coverage_report_tight(spark: SparkSession, root: str) -> DataFrame:
    """The coverage report for the sensors of the tight box."""
    return coverage.sensor_coverage(backfill_rows(spark, root, tight=True))


def coverage_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Presence per catalog sensor and UTC calendar month of the backfill."""
    return coverage.coverage_by_month(backfill_rows(spark, root))


def location_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Completeness of each catalog location across its covered PM2.5 sensors."""
    landed = pages(spark, root)
    sensors = wide_catalog(landed)
    report = coverage.sensor_coverage(readings.backfill(landed, sensors))
    return coverage.location_coverage(report, sensors)


def missing_hour_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Runs of missing hours inside each catalog sensor's backfilled history."""
    return coverage.missing_hour_gaps(backfill_rows(spark, root))


def sensor_hour_gaps_by_cause(spark: SparkSession, root: str) -> DataFrame:
    """Missing hours of each catalog sensor over the backfill, by why they are missing."""
    run = Run(spark, "sensor_hour_gaps_by_cause")
    landed = pages(spark, root)
    sensors = storage.materialize(wide_catalog(landed).select("sensor_id").distinct(), run.path("sensors"))
    hours = readings.select_sensors(landed.where("endpoint = 'hours'"), sensors)
    outcomes = storage.materialize(gaps.accepted_times(hours), run.path("outcomes"))
    first, last = (parse_utc_literal(t) for t in (readings.BACKFILL_FROM, readings.BACKFILL_TO))
    return gaps.gaps_by_cause(sensors, outcomes, first, whole_hours_between(first, last) + 1)


def records_per_sensor(spark: SparkSession, root: str) -> DataFrame:
    """Backfill rows per sensor, ascending by sensor id."""
    return coverage.records_per_sensor(backfill_rows(spark, root))


def dataset_shape(spark: SparkSession, root: str) -> DataFrame:
    """Row and column count of the backfill."""
    return coverage.dataset_shape(backfill_rows(spark, root))


def top_sensors(spark: SparkSession, root: str) -> DataFrame:
    """The ten sensors with most rows in the stored readings table."""
    return coverage.top_sensors(stored(spark, root))


def table_preview(spark: SparkSession, root: str) -> DataFrame:
    """Ten stored readings in a checkable order."""
    return coverage.readings_preview(stored(spark, root))


def daily_sensor_means(spark: SparkSession, root: str) -> DataFrame:
    """Daily mean hourly value per sensor (UTC dates), nothing cleaned."""
    return coverage.daily_sensor_means(readings.flatten_hourly(pages(spark, root)))


def hourly_mean_from_measurements(spark: SparkSession, root: str) -> DataFrame:
    """Mean raw value per sensor and UTC hour, from raw measurements."""
    return coverage.hourly_mean(readings.raw_measurements(pages(spark, root)))


def value_quality_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per sensor: null, negative and sentinel values, and rows without a time."""
    return quality.value_quality_summary(readings.flatten_hourly(pages(spark, root)))


def unit_inventory(spark: SparkSession, root: str) -> DataFrame:
    """Pollutant spellings and unit texts of the hourly readings, and how often."""
    return quality.unit_inventory(readings.flatten_hourly(pages(spark, root)))


def dst_repeated_local_hours(spark: SparkSession, root: str) -> DataFrame:
    """Local wall-clock hours that map to two UTC instants for one sensor."""
    return quality.dst_repeated_local_hours(readings.flatten_hourly(pages(spark, root)))


def duplicate_reading_keys(spark: SparkSession, root: str) -> DataFrame:
    """Sensor hours stored more than once in the stored readings table."""
    return quality.duplicate_reading_keys(stored(spark, root))


def revised_values(spark: SparkSession, root: str) -> DataFrame:
    """Sensor hours whose landed values differ from the stored ones."""
    return quality.revised_values(stored(spark, root), readings.flatten_hourly(pages(spark, root)))


def late_readings(spark: SparkSession, root: str) -> DataFrame:
    """Landed readings older than their sensor's mark but missing from the table."""
    return quality.late_readings(readings.flatten_hourly(pages(spark, root)), stored(spark, root))


def approx_distinct_hours(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct hours per sensor over all landed hourly readings."""
    return approx.approx_distinct_hours(readings.flatten_hourly(pages(spark, root)))


def approx_value_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median and 95th percentile of hourly values per sensor."""
    return approx.approx_value_quantiles(readings.flatten_hourly(pages(spark, root)))


def approx_top_measurement_sensors(spark: SparkSession, root: str) -> DataFrame:
    """The ten sensors with most raw measurements, with their counts."""
    return approx.approx_top_sensors(readings.raw_measurements(pages(spark, root)))


def clean_pm25_history(spark: SparkSession, root: str) -> DataFrame:
    """One trusted PM2.5 value per sensor and hour, stored as a table of the run."""
    run = Run(spark, "clean_pm25_history")
    rows = history.clean_history(pulls.pull_results(pages(spark, root), "hours"), stored(spark, root))
    return spark.table(run.copy_table(rows, "pm25_history"))


def mark_pm25_spikes(spark: SparkSession, root: str) -> DataFrame:
    """The clean PM2.5 history with its spikes marked; the rest is stored as a table of the run."""
    run = Run(spark, "mark_pm25_spikes")
    marked = storage.materialize(sliding.mark_spikes(clean_pm25_history(spark, root)), run.path("marked"))
    run.copy_table(marked.where("not is_spike").select("sensor_id", "hour_utc", "value"), "pm25_history_without_spikes")
    return marked


def fill_hours_from_raw(spark: SparkSession, root: str) -> DataFrame:
    """PM2.5 hours that only raw measurements cover; stored with the history, marked as raw."""
    run = Run(spark, "fill_hours_from_raw")
    known = clean_pm25_history(spark, root)
    filled = storage.materialize(history.hours_from_raw(readings.raw_measurements(pages(spark, root)), known), run.path("filled"))
    whole = known.select("sensor_id", "hour_utc", "value", "source").union(
        filled.select("sensor_id", "hour_utc", "value", F.lit("raw")))
    run.copy_table(whole, "pm25_history_filled")
    return filled


def monthly_location_report(spark: SparkSession, root: str) -> DataFrame:
    """PM2.5 per wide-box location and month, against the region and the year before."""
    return history.monthly_location_report(clean_pm25_history(spark, root), wide_catalog(pages(spark, root)))


# Reference SQL (DuckDB, tables as views) stating what these jobs return.
def sensor_neighbour_check(spark: SparkSession, root: str) -> DataFrame:
    """How each wide-box PM2.5 sensor's whole history follows its five nearest neighbours."""
    return neighbours.neighbour_check(clean_pm25_history(spark, root), wide_catalog(pages(spark, root)))


COVERAGE_REPORT_SQL = "WITH" + sql.backfill_sql() + """
SELECT sensor_id, count(datetime_from_local) AS observations, 83999::BIGINT AS max_expected,
       count(datetime_from_local) / 83999.0 * 100 AS presence_pct
FROM backfill GROUP BY sensor_id"""

COVERAGE_REPORT_TIGHT_SQL = "WITH" + sql.backfill_sql(sql.TIGHT_CATALOG_SQL) + """
SELECT sensor_id, count(datetime_from_local) AS observations, 83999::BIGINT AS max_expected,
       count(datetime_from_local) / 83999.0 * 100 AS presence_pct
FROM backfill GROUP BY sensor_id"""

COVERAGE_BY_MONTH_SQL = "WITH" + sql.backfill_sql() + """
SELECT sensor_id, month_utc, observations, hours_in_month,
       observations / hours_in_month::DOUBLE * 100 AS presence_pct
FROM (SELECT sensor_id, date_trunc('month', datetime_from_utc) AS month_utc,
             count(datetime_from_local) AS observations,
             (epoch(date_trunc('month', datetime_from_utc) + INTERVAL 1 MONTH)
              - epoch(date_trunc('month', datetime_from_utc)))::BIGINT // 3600 AS hours_in_month
      FROM backfill GROUP BY ALL)"""

LOCATION_COVERAGE_SQL = "WITH" + sql.backfill_sql() + """,
cov AS (SELECT sensor_id, count(datetime_from_local) AS observations FROM backfill GROUP BY 1),
pairs AS (SELECT DISTINCT sensor_id, location_id FROM catalog)
SELECT location_id, count(DISTINCT cov.sensor_id) AS n_sensors,
       sum(observations)::BIGINT AS observations,
       sum(observations) / (count(DISTINCT cov.sensor_id) * 83999.0) * 100 AS presence_pct
FROM cov JOIN pairs USING (sensor_id) GROUP BY location_id"""

MISSING_HOUR_GAPS_SQL = "WITH" + sql.backfill_sql() + """,
hours AS (SELECT DISTINCT sensor_id, date_trunc('hour', datetime_from_utc) AS hour FROM backfill),
steps AS (SELECT sensor_id, hour,
                 lead(hour) OVER (PARTITION BY sensor_id ORDER BY hour) AS next_hour FROM hours)
SELECT sensor_id, hour + INTERVAL 1 HOUR AS gap_start,
       ((epoch(next_hour) - epoch(hour)) // 3600 - 1)::BIGINT AS gap_hours
FROM steps WHERE next_hour > hour + INTERVAL 1 HOUR"""

SENSOR_HOUR_GAPS_BY_CAUSE_SQL = "WITH" + sql.backfill_sql() + """,
span AS (SELECT unnest(generate_series(TIMESTAMPTZ '2016-01-01 00:00:00+00', TIMESTAMPTZ '2025-07-31 23:00:00+00',
                                       INTERVAL 1 HOUR)) AS hour),
present AS (SELECT DISTINCT sensor_id, date_trunc('hour', datetime_from_utc) AS hour FROM backfill),
per_pull AS (
  SELECT m.sensor_id, m.window_from, m.window_to, count(DISTINCT o.page) FILTER (WHERE o.accepted) AS pages,
         max(o.status) FILTER (WHERE o.stops) AS status, bool_or(o.stops AND o.n_results = 0) AS empty_page
  FROM (SELECT DISTINCT sensor_id, window_from, window_to FROM meta) m
  LEFT JOIN outcome o ON m.sensor_id = o.sensor_id AND m.window_from IS NOT DISTINCT FROM o.window_from
       AND m.window_to IS NOT DISTINCT FROM o.window_to GROUP BY ALL),
newest AS (
  SELECT o.sensor_id, o.window_from, o.window_to,
         max(TRY_CAST(j.value ->> '$.period.datetimeFrom.utc' AS TIMESTAMPTZ)) AS latest
  FROM (SELECT * FROM outcome WHERE accepted) o, json_each(o.body, '$.results') j GROUP BY ALL),
pulls AS (
  SELECT p.sensor_id, TRY_CAST(p.window_from AS TIMESTAMPTZ) AS low,
         TRY_CAST(p.window_to AS TIMESTAMPTZ) + CASE WHEN length(trim(p.window_to)) = 10
           THEN INTERVAL '23:59:59.999999' ELSE INTERVAL 0 SECOND END AS high, date_trunc('hour', l.latest) AS latest,
         CASE WHEN pages >= 100 THEN 'page_cap' WHEN status IS NULL THEN 'missing_page'
              WHEN status <> 200 THEN 'http_error' WHEN empty_page THEN 'exhausted' ELSE 'bad_body' END AS reason
  FROM per_pull p LEFT JOIN newest l ON p.sensor_id = l.sensor_id
       AND p.window_from IS NOT DISTINCT FROM l.window_from AND p.window_to IS NOT DISTINCT FROM l.window_to),
missing AS (
  SELECT s.sensor_id, span.hour FROM (SELECT DISTINCT sensor_id FROM catalog) s, span
  ANTI JOIN present ON present.sensor_id = s.sensor_id AND present.hour = span.hour),
causes AS (
  SELECT m.sensor_id, m.hour,
         CASE WHEN bool_or(p.reason = 'exhausted' OR m.hour <= p.latest) THEN 'no_data'
              ELSE coalesce(min(p.reason), 'not_requested') END AS cause
  FROM missing m LEFT JOIN pulls p ON m.sensor_id = p.sensor_id
       AND m.hour >= coalesce(p.low, m.hour) AND m.hour <= coalesce(p.high, m.hour) GROUP BY ALL)
SELECT sensor_id, min(hour) AS gap_start, count(*) AS gap_hours, cause
FROM (SELECT *, hour - INTERVAL 1 HOUR * row_number() OVER (PARTITION BY sensor_id, cause ORDER BY hour) AS run FROM causes)
GROUP BY sensor_id, cause, run"""

RECORDS_PER_SENSOR_SQL = "WITH" + sql.backfill_sql() + """
SELECT sensor_id, count(*) AS count_records FROM backfill GROUP BY 1 ORDER BY 1"""

DATASET_SHAPE_SQL = "WITH" + sql.backfill_sql() + """
SELECT count(*) AS n_rows, 9 AS n_columns FROM backfill"""

TOP_SENSORS_SQL = """
SELECT row_number() OVER (ORDER BY count_records DESC, sensor_id)::INTEGER AS rank,
       sensor_id, count_records
FROM (SELECT sensor_id, count(*) AS count_records FROM stored_readings GROUP BY 1)
ORDER BY count_records DESC, sensor_id LIMIT 10"""

TABLE_PREVIEW_SQL = f"""
SELECT {sql.READING_COLUMNS_SQL} FROM stored_readings
ORDER BY sensor_id NULLS FIRST, datetime_from_utc NULLS FIRST, value NULLS FIRST,
         units NULLS FIRST, pollutant NULLS FIRST, datetime_from_local NULLS FIRST,
         datetime_to_utc NULLS FIRST, datetime_to_local NULLS FIRST, coverage_pct NULLS FIRST
LIMIT 10"""

DAILY_SENSOR_MEANS_SQL = "WITH" + sql.readings_sql("hours") + """
SELECT sensor_id, (datetime_from_utc AT TIME ZONE 'UTC')::DATE AS day,
       avg(value) AS mean_value, count(value) AS n_values
FROM readings WHERE datetime_from_utc IS NOT NULL GROUP BY ALL"""

HOURLY_MEAN_FROM_MEASUREMENTS_SQL = "WITH" + sql.readings_sql("measurements") + """
SELECT sensor_id, date_trunc('hour', datetime_from_utc) AS hour_utc,
       avg(value) AS mean_value, count(value) AS n_values
FROM readings WHERE datetime_from_utc IS NOT NULL GROUP BY ALL"""

VALUE_QUALITY_SUMMARY_SQL = "WITH" + sql.readings_sql("hours") + """
SELECT sensor_id, count(*) AS rows, count(*) FILTER (WHERE value IS NULL) AS null_values,
       count(*) FILTER (WHERE value < 0) AS negative_values,
       count(*) FILTER (WHERE value = -999) AS sentinel_values,
       count(*) FILTER (WHERE datetime_from_utc IS NULL) AS null_times
FROM readings GROUP BY 1"""

UNIT_INVENTORY_SQL = "WITH" + sql.readings_sql("hours") + """
SELECT pollutant, units, count(*) AS rows, count(DISTINCT sensor_id) AS sensors
FROM readings GROUP BY ALL"""

DST_REPEATED_LOCAL_HOURS_SQL = "WITH" + sql.readings_sql("hours") + """
SELECT sensor_id, left(datetime_from_local, 19) AS local_wall,
       count(DISTINCT datetime_from_utc) AS n_instants
FROM readings WHERE datetime_from_local IS NOT NULL AND datetime_from_utc IS NOT NULL
GROUP BY ALL HAVING count(DISTINCT datetime_from_utc) > 1"""

DUPLICATE_READING_KEYS_SQL = f"""
SELECT sensor_id, datetime_from_utc, count(*) AS n_rows,
       count(DISTINCT ({sql.READING_COLUMNS_SQL})) = 1 AS exact
FROM stored_readings WHERE datetime_from_utc IS NOT NULL
GROUP BY ALL HAVING count(*) > 1"""

REVISED_VALUES_SQL = "WITH" + sql.readings_sql("hours") + """,
s AS (SELECT sensor_id, datetime_from_utc, list_sort(list_distinct(list(value))) AS vals,
             min(value) AS mn, max(value) AS mx
      FROM stored_readings WHERE datetime_from_utc IS NOT NULL GROUP BY ALL),
l AS (SELECT sensor_id, datetime_from_utc, list_sort(list_distinct(list(value))) AS vals,
             min(value) AS mn, max(value) AS mx
      FROM readings WHERE datetime_from_utc IS NOT NULL GROUP BY ALL)
SELECT s.sensor_id, s.datetime_from_utc, s.mn AS stored_min, s.mx AS stored_max,
       l.mn AS landed_min, l.mx AS landed_max
FROM s JOIN l USING (sensor_id, datetime_from_utc) WHERE s.vals <> l.vals"""

LATE_READINGS_SQL = "WITH" + sql.readings_sql("hours") + f""",
marks AS (SELECT sensor_id, max(datetime_from_utc) AS mark FROM stored_readings
          WHERE datetime_from_utc IS NOT NULL GROUP BY 1)
SELECT {sql.READING_COLUMNS_SQL} FROM readings r
WHERE r.datetime_from_utc IS NOT NULL
  AND r.datetime_from_utc <= (SELECT mark FROM marks m WHERE m.sensor_id = r.sensor_id)
  AND NOT EXISTS (SELECT 1 FROM stored_readings s WHERE s.sensor_id = r.sensor_id
                  AND s.datetime_from_utc = r.datetime_from_utc)"""

APPROX_DISTINCT_HOURS_SQL = "WITH" + sql.readings_sql("hours") + """
SELECT sensor_id, count(DISTINCT datetime_from_utc) AS distinct_hours
FROM readings WHERE datetime_from_utc IS NOT NULL GROUP BY 1"""
