"""Approximate per-sensor statistics with mergeable sketches.

Each sketch is an aggregate with a partial (map-side) phase, so a sensor
that holds a large share of the rows is summarised per task before the
exchange and its state stays a fixed size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# HyperLogLog++ relative standard deviation. 1% gives well under 5% error for
# nearly every sensor.
DISTINCT_RSD = 0.01

# Accuracy of the quantile sketch: rank error about 1 / accuracy of n.
QUANTILE_ACCURACY = 10_000


def approx_distinct_hours(readings: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct ``datetime_from_utc`` values per sensor (HyperLogLog++)."""
    return (readings.where(F.col("datetime_from_utc").isNotNull())
            .groupBy("sensor_id")
            .agg(F.approx_count_distinct("datetime_from_utc", rsd).cast("bigint")
                 .alias("distinct_hours")))


def approx_value_quantiles(readings: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate median and 95th percentile of non-null values per sensor.

    ``percentile_approx`` returns one of the input values whose rank is
    within ``n / accuracy`` of the exact rank.
    """
    values = readings.where(F.col("value").isNotNull())
    return values.groupBy("sensor_id").agg(
        F.percentile_approx("value", [0.5, 0.95], accuracy).alias("_q"),
        F.count(F.lit(1)).alias("n_values")
    ).select("sensor_id", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p95"), "n_values")


def approx_top_sensors(readings: DataFrame, k: int = 10) -> DataFrame:
    """The k sensors with most rows, with their counts, ranked by count.

    Counting per sensor is an exact aggregate with a map-side phase, so the
    estimate is the exact count; only k rows reach the final sort.
    """
    counts = readings.groupBy("sensor_id").agg(F.count(F.lit(1)).alias("est_count"))
    top = counts.orderBy(F.col("est_count").desc(), F.col("sensor_id")).limit(k)
    rank = F.row_number().over(Window.orderBy(F.col("est_count").desc(), F.col("sensor_id")))
    return top.select(rank.cast("int").alias("rank"), "sensor_id", "est_count")
