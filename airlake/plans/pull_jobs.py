"""Jobs over landed hourly and raw pulls: page rules, flattening, staging."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from airlake import schemas
from airlake.operators import catalog, pulls, readings, sliding, storage
from airlake.operators.joins import semi_join_checked
from airlake.plans import sql_fragments as sql
from airlake.plans.common import Run, backfill_rows, pages, stored, wide_catalog
from airlake.sources import pages as page_source
from airlake.sources import staging

BACKFILL_LABEL_PREFIX = "hourly"
BACKFILL_REGION = "ca"


def accepted_pages(spark: SparkSession, root: str) -> DataFrame:
    """The landed hourly pages each pull accepts by the stop rules."""
    return pulls.accepted_pages(pages(spark, root), "hours")


def pull_report(spark: SparkSession, root: str) -> DataFrame:
    """Per hourly pull: pages and records accepted, stop reason, last status and quota."""
    return pulls.pull_report(pages(spark, root), "hours")


def flatten_hourly(spark: SparkSession, root: str) -> DataFrame:
    """Every landed hourly pull as nine-column readings."""
    return readings.flatten_hourly(pages(spark, root))


def raw_measurements(spark: SparkSession, root: str) -> DataFrame:
    """Every landed raw-measurements pull as nine-column readings."""
    return readings.raw_measurements(pages(spark, root))


def readings_in_range(spark: SparkSession, root: str) -> DataFrame:
    """Hourly readings of 2024 (both ends included)."""
    return readings.filter_time_range(readings.flatten_hourly(pages(spark, root)),
                                      "2024-01-01T00:00:00Z", "2024-12-31T23:59:59Z")


def hourly_backfill(spark: SparkSession, root: str) -> DataFrame:
    """The whole hourly pull of the wide-box catalog over the backfill range.

    Stages the readings as CSV under ``hourly_ca_20160101_to_20250731``
    (replacing only that label) and writes the pull report of the catalog
    sensors next to it. Returns the staged readings.
    """
    run = Run(spark, "hourly_backfill")
    landed = pages(spark, root)
    catalog_table = run.copy_table(wide_catalog(landed), "sensor_catalog")
    sensors = spark.table(catalog_table)
    rows = readings.backfill(landed, sensors)
    label = staging.staging_label(BACKFILL_LABEL_PREFIX, BACKFILL_REGION,
                                  F.lit(readings.BACKFILL_FROM), F.lit(readings.BACKFILL_TO))
    staging.stage_by_label(rows.withColumn("label", label), run.path("staging"))
    hours = semi_join_checked(landed.where(F.col("endpoint") == "hours"), sensors, ["sensor_id"])
    pulls.pull_report(hours).write.mode("overwrite").parquet(run.path("pull_report"))
    return staging.read_staged(spark, run.path("staging")).select(*schemas.READING_COLUMNS)


@dataclass(frozen=True)
class Extract:
    """Readings to pull: the sensors of one pollutant in a country or box, and a time range."""

    region: str
    country: str
    pollutant: str
    date_from: str
    date_to: str
    box: catalog.Box | None = None


EXTRACTS = (
    Extract("ca_tight", "US", "pm25", "2016-01-01T00:00:00Z", "2025-07-30T23:59:59Z", catalog.TIGHT_BOX),
    Extract("us_pm10", "US", "pm10", "2016-01-01T00:00:00Z", "2025-07-31T23:59:59Z"),
    Extract("mx", "MX", "pm25", "2025-07-01T00:00:00Z", "2025-08-10T23:59:59Z"),
)


def areas_of(spark: SparkSession, extracts: tuple[Extract, ...]) -> DataFrame:
    """The extracts as rows: area, label and time range."""
    rows = [(e.region, e.country, e.pollutant, e.date_from, e.date_to,
             *((e.box.south, e.box.north, e.box.west, e.box.east) if e.box else (None,) * 4)) for e in extracts]
    areas = spark.createDataFrame(rows, "region string, country string, pollutant string, date_from string, date_to string, "
                                        "south double, north double, west double, east double")
    label = staging.staging_label(BACKFILL_LABEL_PREFIX, F.col("region"), F.col("date_from"), F.col("date_to"))
    return areas.withColumn("label", label).drop("region").withColumns(
        {name: F.col(name).cast("timestamp") for name in ("date_from", "date_to")})


def region_extracts(spark: SparkSession, root: str, extracts: tuple[Extract, ...] = EXTRACTS,
                    staged: str | None = None) -> DataFrame:
    """Several extracts in one pass over the landed pages, each staged under its own label.

    ``staged`` is the folder that holds the labels, by default one of the run. Extracting
    again into the same folder replaces the labels of these extracts, and no others.
    """
    run = Run(spark, "region_extracts")
    landed = pages(spark, root)
    staged = staged or run.path("staging")
    areas = areas_of(spark, extracts)
    sensors = catalog.sensors_in_areas(landed, areas).select("sensor_id", "label", "date_from", "date_to")
    sensors = spark.table(run.copy_table(sensors, "sensors"))
    rows = readings.flatten_hourly(readings.select_sensors(landed.where(F.col("endpoint") == "hours"), sensors))
    rows = rows.join(sensors, "sensor_id").where(F.col("datetime_from_utc").between(F.col("date_from"), F.col("date_to")))
    labels = tuple(r["label"] for r in areas.select("label").distinct().collect())
    found = storage.materialize(rows.select(*schemas.READING_COLUMNS, "label"), run.path("found"))
    staging.stage_by_label(found, staged, labels=labels)
    return staging.read_staged(spark, staged).select("label", *schemas.READING_COLUMNS)


def trial_first_five(spark: SparkSession, root: str) -> DataFrame:
    """The backfill on the five smallest catalog sensor ids only."""
    return backfill_rows(spark, root, first_n=5)


def stage_by_label(spark: SparkSession, root: str) -> DataFrame:
    """Stage every hourly pull under its region/date label; rows per label."""
    run = Run(spark, "stage_by_label")
    rows = pulls.pull_results(pages(spark, root), "hours")
    label = staging.staging_label(BACKFILL_LABEL_PREFIX, BACKFILL_REGION,
                                  F.col("window_from"), F.col("window_to"))
    staged = rows.select(*schemas.READING_COLUMNS, label.alias("label"))
    staging.stage_by_label(staged, run.path("staging"))
    return (staging.read_staged(spark, run.path("staging"))
            .groupBy("label").agg(F.count(F.lit(1)).alias("rows")))


def csv_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Flattened hourly readings written as CSV staging and read back."""
    run = Run(spark, "csv_round_trip")
    path = run.path("readings_csv")
    staging.write_csv(readings.flatten_hourly(pages(spark, root)), path)
    return staging.read_csv(spark, path)


def parquet_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Flattened hourly readings staged as month-partitioned Parquet and read back."""
    run = Run(spark, "parquet_round_trip")
    path = run.path("readings_parquet")
    staging.stage_parquet(readings.flatten_hourly(pages(spark, root)), path)
    return staging.read_parquet_stage(spark, path).select(*schemas.READING_COLUMNS)


def union_batches(spark: SparkSession, root: str) -> DataFrame:
    """Stored readings and newly flattened readings as one bag, by column name."""
    return readings.union_batches(stored(spark, root),
                                  readings.flatten_hourly(pages(spark, root)))


def first_measurements(spark: SparkSession, root: str, n: int = 100) -> DataFrame:
    """Each sensor's n earliest raw measurements.

    ``row_number() <= n`` lets Spark cut every sensor to n rows inside each
    map task before the exchange, so a sensor with a huge share of the
    measurements sends at most n rows per task.
    """
    rows = readings.raw_measurements(pages(spark, root)).where(
        F.col("datetime_from_utc").isNotNull())
    order = Window.partitionBy("sensor_id").orderBy(
        F.col("datetime_from_utc"), F.col("value").asc_nulls_first())
    ranked = rows.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= n)
    return ranked.select("sensor_id", F.col("rank").cast("int"), "datetime_from_utc", "value")


def page_result_counts(spark: SparkSession, root: str) -> DataFrame:
    """Every landed response with the number of results it carries (null if none)."""
    return page_source.with_results(pages(spark, root)).select(
        "response_id", "endpoint", "sensor_id", "page", "status", F.array_size("results").alias("n_results"))


def malformed_pages(spark: SparkSession, root: str) -> DataFrame:
    """Status-200 responses whose body is not a readable page, written apart."""
    run = Run(spark, "malformed_pages")
    landed = pages(spark, root)
    sized = landed.where("status = 200").withColumn("body_chars", F.coalesce(F.length("body"), F.lit(0)).cast("int"))
    quarantined = page_source.with_results(sized).where("results is null").select(
        "response_id", "endpoint", "sensor_id", "page", "body_chars")
    quarantined.write.mode("overwrite").parquet(run.path("quarantine"))
    return spark.read.parquet(run.path("quarantine"))


def refetched_pages(spark: SparkSession, root: str) -> DataFrame:
    """Pages of hourly and raw pulls that landed more than once."""
    return pulls.refetched_pages(pages(spark, root))


def http_status_summary(spark: SparkSession, root: str) -> DataFrame:
    """Responses per endpoint and HTTP status, with the distinct sensors affected."""
    return pages(spark, root).groupBy("endpoint", "status").agg(
        F.count(F.lit(1)).alias("responses"), F.count_distinct("sensor_id").alias("sensors"))


def quota_report(spark: SparkSession, root: str) -> DataFrame:
    """API quota use per UTC hour of fetching."""
    return pages(spark, root).groupBy(F.date_trunc("hour", "fetched_at").alias("hour_utc")).agg(
        F.count(F.lit(1)).alias("responses"),
        F.count_if(F.col("status") == 429).alias("rate_limited"),
        F.min("quota_remaining").alias("min_remaining"))


def request_rate_peaks(spark: SparkSession, root: str) -> DataFrame:
    """Each day's busiest minute of requests, and the requests above 60 a minute."""
    return sliding.request_rate_peaks(pages(spark, root))


REQUEST_RATE_PEAKS_SQL = """
SELECT fetched_at::DATE AS day, count(*) AS requests, max(rate) AS peak_rate,
       arg_max(fetched_at, (rate, -epoch_us(fetched_at))) AS peak_at, count(*) FILTER (WHERE rate > 60) AS over_limit
FROM (SELECT fetched_at, count(*) OVER (ORDER BY fetched_at RANGE BETWEEN INTERVAL '59.999999' SECOND PRECEDING
                                                                    AND CURRENT ROW) AS rate FROM landed_pages)
GROUP BY day"""

# Reference SQL (DuckDB, tables as views) stating what these jobs return.
ACCEPTED_PAGES_SQL = "WITH" + sql.page_rules_sql("hours") + """
SELECT response_id, sensor_id, page, n_results FROM outcome WHERE accepted"""

PULL_REPORT_SQL = "WITH" + sql.page_rules_sql("hours") + """,
all_pulls AS (
  SELECT DISTINCT sensor_id, window_from, window_to FROM meta),
per_pull AS (
  SELECT sensor_id, window_from, window_to,
         count(*) FILTER (WHERE accepted)::INTEGER AS pages_accepted,
         coalesce(sum(n_results) FILTER (WHERE accepted), 0)::BIGINT AS records,
         max(page) FILTER (WHERE accepted) AS last_page,
         max(page) FILTER (WHERE stops) AS stop_page
  FROM outcome GROUP BY ALL)
SELECT a.sensor_id, a.window_from, a.window_to,
       coalesce(p.pages_accepted, 0) AS pages_accepted, coalesce(p.records, 0) AS records,
       CASE WHEN coalesce(p.pages_accepted, 0) >= 100 THEN 'page_cap'
            WHEN st.page IS NULL THEN 'missing_page'
            WHEN st.status <> 200 THEN 'http_error'
            WHEN st.n_results IS NULL THEN 'bad_body'
            ELSE 'exhausted' END AS stop_reason,
       CASE WHEN coalesce(p.pages_accepted, 0) < 100 AND st.page IS NOT NULL THEN st.status
            ELSE la.status END AS last_status,
       CASE WHEN coalesce(p.pages_accepted, 0) < 100 AND st.page IS NOT NULL
            THEN st.quota_remaining ELSE la.quota_remaining END AS quota_remaining
FROM all_pulls a
LEFT JOIN per_pull p ON a.sensor_id IS NOT DISTINCT FROM p.sensor_id
     AND a.window_from IS NOT DISTINCT FROM p.window_from AND a.window_to IS NOT DISTINCT FROM p.window_to
LEFT JOIN outcome st ON st.stops AND a.sensor_id IS NOT DISTINCT FROM st.sensor_id
     AND a.window_from IS NOT DISTINCT FROM st.window_from AND a.window_to IS NOT DISTINCT FROM st.window_to
LEFT JOIN outcome la ON la.accepted AND la.page = p.last_page
     AND a.sensor_id IS NOT DISTINCT FROM la.sensor_id
     AND a.window_from IS NOT DISTINCT FROM la.window_from AND a.window_to IS NOT DISTINCT FROM la.window_to"""

FLATTEN_HOURLY_SQL = "WITH" + sql.readings_sql("hours") + f"""
SELECT {sql.READING_COLUMNS_SQL} FROM readings"""

RAW_MEASUREMENTS_SQL = "WITH" + sql.readings_sql("measurements") + f"""
SELECT {sql.READING_COLUMNS_SQL} FROM readings"""

READINGS_IN_RANGE_SQL = "WITH" + sql.readings_sql("hours") + f"""
SELECT {sql.READING_COLUMNS_SQL} FROM readings
WHERE datetime_from_utc BETWEEN TIMESTAMPTZ '2024-01-01 00:00:00+00'
                            AND TIMESTAMPTZ '2024-12-31 23:59:59+00'"""

HOURLY_BACKFILL_SQL = "WITH" + sql.backfill_sql() + f"""
SELECT {sql.READING_COLUMNS_SQL} FROM backfill"""

TRIAL_FIRST_FIVE_SQL = "WITH" + sql.backfill_sql() + f"""
SELECT {sql.READING_COLUMNS_SQL} FROM backfill
WHERE sensor_id IN (SELECT DISTINCT sensor_id FROM catalog ORDER BY sensor_id LIMIT 5)"""

UNION_BATCHES_SQL = "WITH" + sql.readings_sql("hours") + f"""
SELECT {sql.READING_COLUMNS_SQL} FROM stored_readings
UNION ALL SELECT {sql.READING_COLUMNS_SQL} FROM readings"""

FIRST_MEASUREMENTS_SQL = "WITH" + sql.readings_sql("measurements") + """
SELECT sensor_id, rank::INTEGER AS rank, datetime_from_utc, value FROM (
  SELECT *, row_number() OVER (PARTITION BY sensor_id
                               ORDER BY datetime_from_utc, value NULLS FIRST) AS rank
  FROM readings WHERE datetime_from_utc IS NOT NULL) WHERE rank <= 100"""

PAGE_RESULT_COUNTS_SQL = f"""
SELECT response_id, endpoint, sensor_id, page, status, {sql.RESULT_COUNT_SQL} AS n_results
FROM landed_pages"""

MALFORMED_PAGES_SQL = f"""
SELECT response_id, endpoint, sensor_id, page, coalesce(length(body), 0)::INTEGER AS body_chars
FROM landed_pages WHERE status = 200 AND {sql.RESULT_COUNT_SQL} IS NULL"""

REFETCHED_PAGES_SQL = """
SELECT endpoint, sensor_id, window_from, window_to, page, count(*) AS landings,
       arg_max(response_id, (fetched_at, response_id)) AS final_response_id,
       arg_max(status, (fetched_at, response_id)) AS final_status
FROM (SELECT *, coalesce(request['datetime_from'], request['date_from']) AS window_from,
             coalesce(request['datetime_to'], request['date_to']) AS window_to
      FROM landed_pages WHERE endpoint IN ('hours', 'measurements'))
GROUP BY ALL HAVING count(*) > 1"""

HTTP_STATUS_SUMMARY_SQL = """
SELECT endpoint, status, count(*) AS responses, count(DISTINCT sensor_id) AS sensors
FROM landed_pages GROUP BY ALL"""

QUOTA_REPORT_SQL = """
SELECT date_trunc('hour', fetched_at) AS hour_utc, count(*) AS responses,
       count(*) FILTER (WHERE status = 429) AS rate_limited, min(quota_remaining) AS min_remaining
FROM landed_pages GROUP BY ALL"""
