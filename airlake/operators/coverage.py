"""Completeness and volume reports over reading tables.

All reports here are grouped aggregations: Spark computes them with a
partial aggregate before the exchange, so a sensor holding a large share of
the rows is collapsed on the map side and never lands in one task whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airlake import schemas
from airlake.functions import parse_utc_literal, whole_hours_between

# Bounds of the coverage analysis: whole hours between them are the
# denominator (83,999 for these bounds).
COVERAGE_FROM = "2016-01-01T00:00:00Z"
COVERAGE_TO = "2025-07-31T23:00:00Z"


def max_expected_hours(date_from: str = COVERAGE_FROM, date_to: str = COVERAGE_TO) -> int:
    return whole_hours_between(parse_utc_literal(date_from), parse_utc_literal(date_to))


def sensor_coverage(readings: DataFrame, date_from: str = COVERAGE_FROM,
                    date_to: str = COVERAGE_TO) -> DataFrame:
    """Per sensor: rows with a local time, hours expected, and their ratio in percent.

    Rows are counted, not distinct hours, and null values count; the ratio is
    not rounded or clamped, so it can exceed 100. Best first, ties by sensor.
    """
    expected = max_expected_hours(date_from, date_to)
    counts = readings.groupBy("sensor_id").agg(
        F.count("datetime_from_local").alias("observations"))
    return (counts.select(
        "sensor_id", "observations", F.lit(expected).cast("bigint").alias("max_expected"),
        (F.try_divide(F.col("observations").cast("double"), F.lit(expected).cast("double"))
         * F.lit(100.0)).alias("presence_pct"))
        .orderBy(F.col("presence_pct").desc_nulls_last(), F.col("sensor_id")))


def coverage_by_month(readings: DataFrame) -> DataFrame:
    """Presence per sensor and UTC calendar month; months without rows are absent."""
    month = F.date_trunc("month", F.col("datetime_from_utc"))
    counts = (readings.where(F.col("datetime_from_utc").isNotNull())
              .groupBy("sensor_id", month.alias("month_utc"))
              .agg(F.count("datetime_from_local").alias("observations")))
    hours = ((F.unix_seconds(F.add_months(F.col("month_utc"), 1).cast("timestamp"))
              - F.unix_seconds(F.col("month_utc"))) / 3600).cast("bigint")
    return counts.select(
        "sensor_id", "month_utc", "observations", hours.alias("hours_in_month"),
        (F.col("observations").cast("double") / hours * F.lit(100.0)).alias("presence_pct"))


def location_coverage(coverage: DataFrame, catalog: DataFrame,
                      max_expected: int | None = None) -> DataFrame:
    """Per location: covered sensors, their observations, presence over all of them."""
    expected = max_expected if max_expected is not None else max_expected_hours()
    pairs = catalog.select("sensor_id", "location_id").distinct()
    joined = coverage.select("sensor_id", "observations").join(pairs, "sensor_id")
    per_location = joined.groupBy("location_id").agg(
        F.count_distinct("sensor_id").alias("n_sensors"),
        F.sum("observations").cast("bigint").alias("observations"))
    return per_location.select(
        "location_id", "n_sensors", "observations",
        (F.col("observations").cast("double")
         / (F.col("n_sensors") * F.lit(expected)).cast("double") * F.lit(100.0))
        .alias("presence_pct"))


def missing_hour_gaps(readings: DataFrame) -> DataFrame:
    """Runs of hours with no reading between each sensor's first and last hour.

    Hours are made distinct with an aggregate first, so the window that pairs
    each hour with the next one sees at most one row per sensor hour: its
    largest partition is bounded by the hours in one sensor's span (84,000
    for the backfill range), not by how many readings the sensor has.
    """
    hours = (readings.where(F.col("datetime_from_utc").isNotNull())
             .select("sensor_id", F.date_trunc("hour", "datetime_from_utc").alias("hour"))
             .distinct())
    nxt = F.lead("hour").over(Window.partitionBy("sensor_id").orderBy("hour"))
    steps = hours.withColumn("next_hour", nxt)
    gap_hours = ((F.unix_seconds("next_hour") - F.unix_seconds("hour")) / 3600 - 1).cast("bigint")
    return (steps.where(gap_hours > 0)
            .select("sensor_id",
                    (F.col("hour") + F.expr("INTERVAL 1 HOUR")).alias("gap_start"),
                    gap_hours.alias("gap_hours")))


def records_per_sensor(readings: DataFrame) -> DataFrame:
    """Row count per sensor, ascending by sensor id."""
    return (readings.groupBy("sensor_id").agg(F.count(F.lit(1)).alias("count_records"))
            .orderBy("sensor_id"))


def top_sensors(readings: DataFrame, k: int = 10) -> DataFrame:
    """The k sensors with most rows, ranked; ties by sensor id.

    The sort-and-limit plans as a distributed top-k (``TakeOrderedAndProject``);
    the rank is numbered over the k rows only.
    """
    counts = readings.groupBy("sensor_id").agg(F.count(F.lit(1)).alias("count_records"))
    top = counts.orderBy(F.col("count_records").desc(), F.col("sensor_id")).limit(k)
    rank = F.row_number().over(Window.orderBy(F.col("count_records").desc(), F.col("sensor_id")))
    return top.select(rank.cast("int").alias("rank"), "sensor_id", "count_records")


def dataset_shape(df: DataFrame) -> DataFrame:
    """Row and column count of a DataFrame, as one row."""
    return df.agg(F.count(F.lit(1)).cast("bigint").alias("n_rows")).select(
        "n_rows", F.lit(len(df.columns)).cast("int").alias("n_columns"))


def daily_sensor_means(readings: DataFrame) -> DataFrame:
    """Mean of non-null values per sensor and UTC date; nothing is cleaned."""
    return (readings.where(F.col("datetime_from_utc").isNotNull())
            .groupBy("sensor_id", F.to_date("datetime_from_utc").alias("day"))
            .agg(F.avg("value").alias("mean_value"), F.count("value").alias("n_values")))


def hourly_mean(measurements: DataFrame) -> DataFrame:
    """Mean raw value per sensor and the UTC hour it falls in."""
    return (measurements.where(F.col("datetime_from_utc").isNotNull())
            .groupBy("sensor_id", F.date_trunc("hour", "datetime_from_utc").alias("hour_utc"))
            .agg(F.avg("value").alias("mean_value"), F.count("value").alias("n_values")))


def preview(df: DataFrame, n: int = 10, order_by: list[str] | None = None) -> DataFrame:
    """n rows of a table; with ``order_by`` (nulls first) the rows are checkable."""
    if order_by:
        df = df.orderBy(*[F.col(c).asc_nulls_first() for c in order_by])
    return df.limit(n)


def readings_preview(readings: DataFrame, n: int = 10) -> DataFrame:
    """First n readings by sensor, time, then the other columns (nulls first)."""
    rest = [c for c in schemas.READING_COLUMNS if c not in schemas.READING_KEY]
    return preview(readings, n, schemas.READING_KEY + rest)
